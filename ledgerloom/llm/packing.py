"""Pack tokenised documents into sequences of a fixed length with little padding.

A document's full sequences stand alone. What is left of each document is packed first-fit
decreasing: longest first, each into the first sequence that still has room for all of it. A
tournament tree, whose nodes hold the most room of any sequence below, finds that sequence in
logarithmic time. Documents are dealt at random into groups that are packed independently.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..sources.workspace import materialise
from .batch_tokens import with_token_ids
from .byte_bpe import read_ranks, vocabulary_file

#: Tokens and documents of a group, on average.
GROUP_TOKENS, GROUP_DOCUMENTS = 1 << 21, 1 << 14
#: Room that stays empty rather than taking a sliver of a document.
LEAST_CUT = 16


class RoomTree:
    """The room in ``bins`` sequences. ``most[1]`` is the root, the children of ``i`` are
    ``2 * i`` and ``2 * i + 1``, and the leaves are the sequences."""

    def __init__(self, bins: int, room: int):
        self.width = 1 << max(0, bins - 1).bit_length()
        self.most = [room] * (2 * self.width)

    def place(self, size: int) -> int:
        """Take ``size`` from the first sequence with that much room; returns its number."""
        most, node = self.most, 1
        while node < self.width:
            node *= 2
            if most[node] < size:
                node += 1
        found = node - self.width
        most[node] -= size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def pack_sizes(sizes: list[int], room: int, least_cut: int = LEAST_CUT) -> list[tuple[int, int, int, int, int]]:
    """Pack pieces of 1 to ``room`` tokens: rows of piece, start in it, length, sequence and offset.

    After first-fit decreasing, the emptiest sequences are taken apart to fill the gaps of
    ``least_cut`` tokens or more in the others. The rest, less than ``room``, makes sequences
    whose lengths are powers of two."""
    tree, held = RoomTree(len(sizes), room), [[] for _ in sizes]
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        held[tree.place(sizes[piece])].append(piece)
    bins = sorted((b for b in held if b), key=lambda b: -sum(sizes[i] for i in b))
    out, gaps, loose = [], [], []
    free = [room - sum(sizes[i] for i in b) for b in bins]
    wanted = sum(f for f in free if f >= least_cut)
    have = 0
    while bins and have < wanted:
        last = free.pop()
        wanted -= last if last >= least_cut else 0
        have += room - last
        loose += bins.pop()
    for number, pieces in enumerate(bins):
        at = 0
        for piece in pieces:
            out.append((piece, 0, sizes[piece], number, at))
            at += sizes[piece]
        if room - at >= least_cut:
            gaps.append((number, at, room - at))
    rest = have - wanted
    gaps += [(len(bins) + k, 0, 1 << bit) for k, bit in enumerate(b for b in reversed(range(rest.bit_length())) if rest >> b & 1)]
    spaces = iter(gaps)
    number, at, left = 0, 0, 0
    for piece in loose:
        start = 0
        while start < sizes[piece]:
            if not left:
                number, at, left = next(spaces)
            n = min(left, sizes[piece] - start)
            out.append((piece, start, n, number, at))
            start, at, left = start + n, at + n, left - n
    return out


def _pack_group(length: int):
    def run(group: pa.Table) -> pa.Table:
        ids = group["ids"].to_pylist()
        rows = pack_sizes([len(i) // 4 for i in ids], length)
        piece, start, size, number, at = np.array(rows, np.int64).reshape(-1, 5).T
        cut = [ids[p][4 * s:4 * (s + n)] for p, s, n, _, _ in rows]
        base = group["_group"][0].as_py() << 32
        return pa.table({"doc_id": group["doc_id"].take(piece), "start": group["start"].to_numpy()[piece] + start, "length": size,
                         "ids": pa.array(cut, pa.binary()), "doc_tokens": group["doc_tokens"].take(piece),
                         "sequence_id": 2 * (base + number) + 1, "offset": at})
    return run


def pack_documents(docs: DataFrame, length: int = 1024, seed: int = 7) -> DataFrame:
    """Pack documents of token ids into sequences of ``length`` tokens.

    ``docs`` has ``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers). Returns one row
    per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``, its ``ids``,
    ``doc_tokens`` (the whole document's), ``sequence_id`` and ``offset`` (where it stands in the
    sequence). Every id is in one piece, and pieces fill a sequence from 0 without gaps. Sequences
    are full but for less than :data:`LEAST_CUT` tokens, or have a power of two of them.

    Each row is a document of its own, also when ids repeat or are null. Rows without ids have no
    pieces. Groups are dealt by lot, so no document, source or set of copies makes a large one.
    """
    size = F.octet_length("ids") / 4
    lots = materialise(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "ids", size.cast("bigint").alias("doc_tokens"),
                                   F.rand(seed).alias("_lot")), "token-ids")
    full = F.floor(F.col("doc_tokens") / length).cast("bigint")
    part = F.expr(f"substring(ids, cast(4 * start as int) + 1, {4 * length})")
    whole = (lots.where(F.col("doc_tokens") >= length)
             .select("*", F.explode(F.sequence(F.lit(0), full - 1)).alias("k")).withColumn("start", F.col("k") * length)
             .select("doc_id", "start", F.lit(length).cast("bigint").alias("length"), part.alias("ids"), "doc_tokens",
                     (2 * F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")))
    rest = lots.withColumn("start", full * length).where("start < doc_tokens")
    tokens, rows = rest.agg(F.coalesce(F.sum(F.col("doc_tokens") - F.col("start")), F.lit(0)), F.count(F.lit(1))).first()
    groups = 1 + max(tokens // GROUP_TOKENS, rows // GROUP_DOCUMENTS)
    packed = (rest.select(F.floor(F.col("_lot") * groups).cast("bigint").alias("_group"), "doc_id", "start", part.alias("ids"), "doc_tokens")
              .groupBy("_group").applyInArrow(_pack_group(length), whole.schema))
    return whole.unionByName(packed)


def packed_pieces(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Where each piece of the whole ``documents`` table lies, with a CRC-32 of its ids instead of
    them. A document's ids end with a 0. ``folder`` holds the vocabulary."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    packed = pack_documents(with_token_ids(docs, read_ranks(vocabulary_file(folder)), end=0))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
