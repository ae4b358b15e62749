"""WARC archives: written by Spark, and read back by verified record boundaries.

The marker that starts a record may also stand inside a payload. So every marker is only a
candidate; its header says where the next record must start. Following these successors from
the start of a file keeps the true records. Runs of candidates that follow each other directly
are one segment, so pointer jumping only has to join segments.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..sources.workspace import materialise, run_dir

MARKER, END = "WARC/1.1\r\n", "\r\n\r\n"
#: Bytes of a file within which pieces look for the record that they belong to.
STRETCH = 1 << 20
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
_FIELDS = ("page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string")
_CANDIDATE = ("file string, segment string, at bigint, size bigint, next bigint, whole boolean, " + _FIELDS)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), digits, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest id is
    stored; the others become revisit records that refer to it. Pages that share an id keep their own
    payloads; those without an id are always stored. A null html is an empty payload,
    a null url is left out of the header; line ends in a url are percent-encoded."""
    html = F.coalesce("html", F.lit(""))
    payload = [base32_sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("n")]
    digests = materialise(pages.select("page_id", *payload).where(F.col("n") >= least_bytes), "digests")
    equal = digests.groupBy("digest", "n").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    revisits = materialise(digests.join(equal.where("refers_to < last"), ["digest", "n"])
                           .where("page_id != refers_to").select("page_id", "digest", "n", "refers_to").distinct(), "revisits")
    records = pages.select("page_id", "url", "html", *payload).join(revisits, ["page_id", "digest", "n"], "left")
    again = F.col("refers_to").isNotNull()
    block = F.when(again, F.lit("")).otherwise(F.concat(F.lit(_HTTP), html))
    target = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    lines = [
        F.when(again, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("Payload-Length: "), F.col("n").cast("string")),
        F.when(again, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]  # concat_ws leaves out the null ones
    record = F.concat(F.lit(MARKER), F.concat_ws("\r\n", *lines), F.lit(END), block)
    records.select(record.alias("value")).write.option("lineSep", END).text(path)


def parse_record(data: bytes) -> tuple[int, tuple] | None:
    """Length of the record that ``data`` starts with (after the marker, up to the next one) and
    its fields; the payload's length and digest are missing if ``data`` ends before it does.
    None if it does not start with a header."""
    head, found, rest = data.partition(END.encode())
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n"))}
    length, kind = fields.get(b"content-length", b""), fields.get(b"warc-type", b"").decode("latin-1")
    if not found or not length.isdigit() or not kind:
        return None
    number = lambda name: int(n) if (n := fields.get(name, b"").rpartition(b":")[2].rstrip(b">")).isdigit() else None
    page, refers, size = number(b"warc-record-id"), number(b"warc-refers-to"), int(length)
    total = len(head) + len(found) + size + len(END)
    if kind == "revisit":
        digest = fields.get(b"warc-payload-digest", b"").rpartition(b":")[2].decode("latin-1")
        return total, (page, kind, refers, number(b"payload-length"), digest)
    if len(rest) < size:
        return total, (page, kind, refers, None, None)
    payload = rest[:size]
    if fields.get(b"content-type", b"").startswith(b"application/http"):
        payload = payload.partition(END.encode())[2]
    return total, (page, kind, refers, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What stands between the markers, with file and block; in order within a block."""
    found = spark.read.option("lineSep", MARKER).text(path)
    return found.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        F.col("value").cast("binary").alias("data"))


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """File, block, position after the block's first marker, and data of each piece."""
    now, at = None, 0
    for batch in batches:
        for file, block, data in zip(*(batch.column(i) for i in range(3))):
            key, data = (file.as_py(), block.as_py()), data.as_py()
            if key != now:
                now, at = key, 0
            yield *key, at, data
            at += len(data) + len(MARKER)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per piece: segment, position, successor's position, and fields of the record."""
    schema = pa.schema([("file", pa.string()), ("segment", pa.string()), ("block", pa.int64()), ("at", pa.int64()), ("size", pa.int64()),
                        ("next", pa.int64()), ("whole", pa.bool_()), ("page_id", pa.int64()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    rows, now, due, segment = [], None, None, 0
    for file, block, at, data in _placed(batches):
        parsed = parse_record(data)
        if (file, block) != now or at != due:
            segment = 0 if (file, block) != now else segment + 1
            now = (file, block)
        size = len(data) + len(MARKER)
        due = at + parsed[0] + len(MARKER) if parsed else None
        rows.append((file, f"{file}#{block}#{segment}", block, at, size, due, bool(parsed) and due <= at + size,
                     *(parsed[1] if parsed else (None,) * 5)))
        if len(rows) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _reached(candidates: DataFrame) -> DataFrame:
    """Segments that the chain from their file's start enters, and where (``entry``)."""
    ends = candidates.groupBy("file", "segment").agg(F.max_by("next", "at").alias("at"))
    jumps = materialise(ends.join(candidates.select("file", "at", F.col("segment").alias("then")), ["file", "at"])
                        .select("segment", "then", F.col("at").alias("entry")), "record-jumps")
    reached = materialise(candidates.where("at = 0").select("segment", F.col("at").alias("entry")), "record-chain")
    before, count = 0, reached.count()
    while count > before:
        further = reached.select("segment").join(jumps, "segment").select(F.col("then").alias("segment"), "entry")
        reached = materialise(reached.unionByName(further).distinct(), "record-chain")
        onward = jumps.select("segment", "then").join(
            jumps.select(F.col("segment").alias("then"), F.col("then").alias("later"), "entry"), "then")
        jumps = materialise(onward.select("segment", F.col("later").alias("then"), "entry"), "record-jumps")
        before, count = count, reached.count()
    return reached


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the uncompressed WARC files under ``path``.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` per record; the last two are computed from the payload, and for revisits
    taken from the header. Files are read in splits. What no chain from a file's start reaches
    is payload, whatever it looks like; after a broken record the rest of its file is unreachable.
    """
    found = materialise(_pieces(spark, path).mapInArrow(
        _candidates, _CANDIDATE.replace("at bigint", "block bigint, at bigint", 1)), "record-candidates")
    blocks = found.groupBy("file", "block").agg(F.sum("size").alias("length"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select("file", "block", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("base"))
    # What stands before a file's first marker is no candidate, but counts for the positions.
    shift = F.col("base") - len(MARKER)
    placed = materialise(found.join(bases, ["file", "block"]).withColumn("local", F.col("at"))
                         .withColumns({"at": F.col("at") + shift, "next": F.col("next") + shift}).where("at >= 0"), "record-candidates")
    true = placed.join(_reached(placed), "segment").where("at >= entry")
    names = [f.split()[0] for f in _FIELDS.split(", ")]

    # A payload with markers in it came in several pieces, which are put together again.
    # Pieces meet only the records that reach into their own stretch of the file.
    last = placed.groupBy("file").agg(F.max("at").alias("last"))
    torn = true.where("not whole").select("file", F.col("at").alias("first"), F.col("next").alias("end")).join(last, "file").select(
        "file", "first", "end", F.explode(F.expr(f"sequence(first div {STRETCH}, least(end - 1, last) div {STRETCH})")).alias("stretch"))
    parts = materialise(placed.withColumn("stretch", F.expr(f"at div {STRETCH}")).join(torn, ["file", "stretch"])
                        .where("at >= first and at < end")
                        .select("file", "block", "local", "first", "at"), "torn-records")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _placed(batches):
            yield pa.RecordBatch.from_pylist([dict(zip(("file", "block", "local", "data"), row))])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column(0):
                record = parse_record(MARKER.encode().join(p["data"] for p in row.as_py()))
                yield pa.RecordBatch.from_pylist([dict(zip(names, record[1]))])

    mended = (_pieces(spark, path).where(F.lit(parts.limit(1).count() > 0))
              .mapInArrow(pieces, "file string, block bigint, local bigint, data binary")
              .join(parts, ["file", "block", "local"]).groupBy("file", "first")
              .agg(F.sort_array(F.collect_list(F.struct("at", "data"))).alias("parts"))
              .select("parts").mapInArrow(joined, _FIELDS))
    return true.where("whole").select(names).unionByName(mended)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole ``pages`` table and list the records of the archives."""
    path = run_dir(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
