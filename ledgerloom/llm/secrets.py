"""Secrets in texts, judged by who else has them.

A value that many owners carry in many different texts is a copied example. Any other is a
live-looking credential, also where one document with it was copied to several owners. Only
hashes of the values leave a task.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..sources.workspace import materialise
from .word_shingles import ShingleHasher

#: Kinds that always count: pattern, group that holds the value, least characters of it.
FIXED = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: Long random-looking strings count only while they are no copied examples.
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}")
KINDS = [*FIXED, "random"]
_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.binary())])
_SCHEMA = ("_row bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, text_sha256 string, family bigint, "
           "found array<struct<start: bigint, kind: int, end: bigint, value: binary>>")


def bits_per_character(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def find_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind (its place in ``KINDS``), end and value of every candidate, in order."""
    found = []
    for kind, (pattern, group, least) in enumerate(FIXED.values()):
        found += [(m.start(), kind, m.end(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    taken = [(start, end) for start, _, end, _ in found]
    for m in RANDOM.finditer(text):
        classes = sum(bool(re.search(c, m[0])) for c in ("[a-z]", "[A-Z]", "[0-9]"))
        if classes == 3 and bits_per_character(m[0]) >= 3.5 and all(m.end() <= a or m.start() >= b for a, b in taken):
            found.append((m.start(), len(FIXED), m.end(), m[0]))
    return sorted(found)


def _family(hasher: ShingleHasher, text: bytes) -> int:
    """The least hash of a text's word shingles: the same for copies, and for most edited ones."""
    hashes, _ = hasher.shingles(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    return int(hashes.min().view(np.int64))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = ShingleHasher()
    for batch in batches:
        rows = []
        for text in batch.column(1):
            text = text.as_py() or ""
            spans, data = find_spans(text), text.encode()
            fixed = [s for s in spans if s[1] < len(FIXED)]
            listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in fixed)
            counts = Counter(s[1] for s in fixed)
            rows.append((*(counts[k] for k in range(len(FIXED))), hashlib.sha256(listed.encode()).hexdigest(),
                         hashlib.sha256(data).hexdigest(), _family(hasher, data) if spans else None,
                         [(a, k, b, hashlib.blake2b(v.encode(), digest_size=16).digest()) for a, k, b, v in spans]))
        if rows:
            types = (*[pa.int64()] * 3, pa.string(), pa.string(), pa.int64(), pa.list_(_SPAN))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(c), t) for c, t in zip(zip(*rows), types))],
                ["_row", "n_assign", "n_access", "n_hex", "base_sha256", "text_sha256", "family", "found"])


def find_secrets(docs: DataFrame, repository: str, owner: str, most_owners: int = 10, most_repositories: int = 10,
                 most_texts: int = 10) -> DataFrame:
    """Secrets of every row of ``docs`` (``text`` and the columns named by ``repository`` and
    ``owner``).

    Returns one row per row: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``,
    ``base_sha256`` (digest of these three kinds' spans), ``text_sha256`` (digest of the text),
    ``spans`` (text list of all spans, ``kind:start:end`` in code points), ``live`` (the live
    spans, as an array of start and end), ``n_copied`` (the other spans) and
    ``most_repositories`` (of any of the values). A ``random`` span is listed only while it is
    live.

    A value is a copied example if more than ``most_owners`` owners have it, in more than
    ``most_repositories`` repositories and more than ``most_texts`` different texts. Copies of
    one document count as one text, and so do most edited copies.

    A null text is empty and has no spans; null owners or repositories count as one. Rows
    that repeat a document add no owner, no repository and no text.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col("doc_id").alias("_doc"),
                       F.col(repository).cast("string").alias("_repo"), F.col(owner).cast("string").alias("_owner"), "text")
    # One pass over the texts; the row number ties both parts together in what is written.
    scanned = materialise(
        rows.select(F.struct("_row", "_doc", "_repo", "_owner").alias("_id"), "text").mapInArrow(
            _scan, _SCHEMA.replace("_row bigint", "_row struct<_row: bigint, _doc: bigint, _repo: string, _owner: string>"))
        .select("_row.*", "n_assign", "n_access", "n_hex", "base_sha256", "text_sha256", "family", "found"), "secret-candidates")
    each = scanned.select("_row", "_repo", "_owner", "family", F.explode("found").alias("s")).select(
        "_row", "_repo", "_owner", "family", "s.value", "s.start", "s.kind", "s.end")
    # Distinct holders first, so that a value in a third of all rows never meets in one task.
    holders = {"owners": F.xxhash64("_owner"), "repositories": F.xxhash64(F.struct("_owner", "_repo")), "texts": F.col("family")}
    use = (each.select("value", F.explode(F.array(*(F.struct(F.lit(k).alias("of"), v.alias("holder")) for k, v in holders.items()))).alias("h"))
           .select("value", "h.*").distinct().groupBy("value").agg(*(F.count_if(F.col("of") == k).alias(k) for k in holders)))
    copied = (F.col("owners") > most_owners) & (F.col("repositories") > most_repositories) & (F.col("texts") > most_texts)
    judged = (each.join(use, "value").withColumn("is_live", ~copied)
              .groupBy("_row").agg(
                  F.sort_array(F.collect_list(F.struct("start", "kind", "end", "is_live"))).alias("all"),
                  F.count_if(~F.col("is_live")).alias("n_copied"), F.max("repositories").alias("most_repositories")))
    names = F.array(*map(F.lit, KINDS))
    listed = F.filter("all", lambda s: (s["kind"] < len(FIXED)) | s["is_live"])
    text = F.array_join(F.transform(listed, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
    live = F.transform(F.filter("all", lambda s: s["is_live"]), lambda s: F.struct(s["start"], s["end"]))
    return scanned.drop("found").join(judged, "_row", "left").select(
        F.col("_doc").alias("doc_id"), "n_assign", "n_access", "n_hex", "base_sha256", "text_sha256",
        F.coalesce(text, F.lit("")).alias("spans"),
        F.coalesce(live, F.array().cast("array<struct<start: bigint, end: bigint>>")).alias("live"),
        F.coalesce("n_copied", F.lit(0)).cast("bigint").alias("n_copied"),
        F.coalesce("most_repositories", F.lit(0)).cast("bigint").alias("most_repositories"))


def mask_secrets(docs: DataFrame, found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with each live span of :func:`find_secrets` replaced by ``mask``; copied
    examples stay. Texts without live spans, null texts and other columns stay as they are.
    Overlapping spans become one mask. Spans belong to a text, whatever its row's id."""
    spans = (found.where("size(live) > 0").select(F.col("text_sha256").alias("_text"), F.col("live").alias("_live"))
             .dropDuplicates(["_text"]))
    # Each span adds the text between the mask before it and its own start.
    masked = F.expr("""aggregate(_live, struct('' as done, 0L as at),
        (a, s) -> if(s.end <= a.at, a, struct(
            concat(a.done, substring(text, cast(a.at + 1 as int), cast(greatest(s.start - a.at, 0L) as int)),
                   if(s.start < a.at, '', :mask)) as done, s.end as at)),
        a -> concat(a.done, substring(text, cast(a.at + 1 as int))))""".replace(":mask", "'" + mask.replace("'", "\\'") + "'"))
    return (docs.withColumn("_text", F.sha2("text", 256)).join(spans, "_text", "left")
            .withColumn("text", F.when(F.col("_live").isNull(), F.col("text")).otherwise(masked)).drop("_live", "_text"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of the whole ``documents`` table; each document is a repository of its source."""
    found = find_secrets(read_table(spark, root, "documents"), repository="doc_id", owner="source")
    return found.withColumn("n_live", F.size("live").cast("bigint")).drop("live", "text_sha256")
