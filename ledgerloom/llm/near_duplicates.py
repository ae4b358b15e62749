"""Near-duplicate documents by MinHash with sequential Bayesian verification.

A document is its set of distinct word shingles. Documents with equal sets collapse into one
first. The rest are banded by MinHash. Candidate pairs compare their signatures batch by
batch and are dropped as soon as the posterior probability that they reach the threshold
falls below the miss probability; the survivors are verified on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..sources.tables import read_table
from ..sources.workspace import materialise
from .word_shingles import ShingleHasher, mix, text_chunks

#: Bands of MinHash values. Two documents with 75 % of their shingles in common miss each
#: other in all bands with a probability of (1 - 0.75 ** ROWS) ** BANDS, about 2 in 100,000.
BANDS, ROWS = 40, 5
#: Hashes compared between two looks at the posterior.
BATCH = 40
#: Bits of a shingle set's bitmap, in words of 64.
BITS = 4096
_KEY = ["n_shingles", "set_a", "set_b"]
_SALTS = (0x5851F42D, 0x14057B7E)


def _signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values, a row for each document: the least 32-bit hash under each function."""
    top, low = (hashes >> np.uint64(32)).astype(np.uint32), hashes.astype(np.uint32) | np.uint32(1)
    out = np.empty((len(starts), BANDS * ROWS), np.uint32)
    for k in range(BANDS * ROWS):
        value = top + low * np.uint32((0x9E3779B1 * (2 * k + 1)) & 0xFFFFFFFF)
        value ^= value >> np.uint32(15)
        value *= np.uint32(0x2C1B3C6D)
        out[:, k] = np.minimum.reduceat(value, starts)
    return out


def _sketches(size: int):
    """Arrow function: id and text to set size, two sums that identify the set, signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(size)
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                hashes, at = hasher.shingles(data, offsets)
                sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
                n = np.array([len(s) for s in sets])
                starts = np.concatenate([[0], np.cumsum(n)])
                full = np.flatnonzero(n)
                keys, signs = np.zeros((2, len(n)), np.uint64), np.full(len(n), b"", object)
                if len(full):
                    members = np.concatenate(sets)
                    for row, salt in enumerate(_SALTS):
                        keys[row, full] = np.add.reduceat(mix(members, salt), starts[full])
                    signs[full] = [s.tobytes() for s in _signatures(members, starts[full])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(n, pa.int64()),
                     *(pa.array(k.view(np.int64)) for k in keys), pa.array(signs, pa.binary())],
                    ["doc_id", *_KEY, "signature"])
    return run


def least_matches(n: int, threshold: float, miss: float) -> int:
    """The fewest matches among ``n`` hashes with which a similarity of ``threshold`` or more
    still has a posterior probability of ``miss`` (uniform prior)."""
    below, m = 0.0, -1
    while below < miss:  # the posterior's tail is a binomial sum
        m += 1
        below += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
    return m


def _likely(threshold: float, miss: float):
    """Arrow function: pairs with two signatures to the pairs that stay likely to the end."""
    steps = [(n, least_matches(n, threshold, miss)) for n in range(BATCH, BANDS * ROWS + 1, BATCH)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32)
                           .reshape(-1, BANDS * ROWS) for c in (2, 3))
            alive, matches, done = np.arange(len(left)), np.zeros(len(left), int), 0
            for n, least in steps:
                matches = matches + (left[alive, done:n] == right[alive, done:n]).sum(axis=1)
                alive, matches, done = alive[matches >= least], matches[matches >= least], n
            yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(alive)) for c in (0, 1)], ["a", "b"])
    return run


def _sets(size: int):
    """Arrow function: id and text to the document's shingle set, its first key, a bitmap with
    a bit for each hashed shingle, and the number of shingles that met a bit already set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(size)
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                hashes, at = hasher.shingles(data, offsets)
                sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
                n = np.array([len(s) for s in sets])
                ends, members = np.concatenate([[0], np.cumsum(n)]), np.concatenate(sets)
                keys = np.array([mix(s, _SALTS[0]).sum(dtype=np.uint64) for s in sets], np.uint64)
                marks = np.zeros((len(sets), BITS), bool)
                marks[np.repeat(np.arange(len(sets)), n), members % np.uint64(BITS)] = True
                words = np.packbits(marks, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(keys.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(members.view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * (BITS // 64), pa.int32()),
                                              pa.array(words.ravel())),
                     pa.array(n - marks.sum(axis=1), pa.int64())],
                    ["doc_id", "set_a", "members", "bits", "hidden"])
    return run


class _Verifier:
    """Confirms candidate pairs (a, b) on signatures and then on full shingle sets."""

    def __init__(self, docs: DataFrame, sketches: DataFrame, size: int, percent: int, miss: float):
        self.docs, self.sketches, self.size, self.percent, self.miss = docs, sketches, size, percent, miss

    def sets(self, ids: DataFrame) -> DataFrame:
        """Shingle sets of the documents ``ids``, written once."""
        wanted = self.sketches.join(ids, "doc_id", "left_semi").select("doc_id", "set_a")
        found = self.docs.join(ids, "doc_id", "left_semi").mapInArrow(
            _sets(self.size), "doc_id bigint, set_a bigint, members array<bigint>, bits array<bigint>, hidden bigint")
        return materialise(found.join(wanted, ["doc_id", "set_a"], "left_semi").drop("set_a"), "shingle-sets")

    def links(self, pairs: DataFrame, sets: DataFrame | None = None) -> DataFrame:
        sign = self.sketches.select("doc_id", "signature", "n_shingles")
        both = (pairs.join(sign.toDF("a", "sign_a", "n_a"), "a").join(sign.toDF("b", "sign_b", "n_b"), "b")
                .where(100 * F.least("n_a", "n_b") >= self.percent * F.greatest("n_a", "n_b")))
        likely = materialise(both.select("a", "b", "sign_a", "sign_b").mapInArrow(
            _likely(self.percent / 100, self.miss), "a bigint, b bigint"), "likely-pairs")
        if sets is None:
            sets = self.sets(likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
        sets = sets.select("doc_id", "members")
        shared = F.size(F.array_intersect("set_a", "set_b"))
        union = F.size("set_a") + F.size("set_b") - shared
        return materialise(
            likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .where(100 * shared >= self.percent * union).select("a", "b").distinct(), "links")


def _centre_pairs(buckets: DataFrame) -> DataFrame:
    """Each document with the smallest id of every bucket it is in."""
    return (buckets.where("centre != doc_id")
            .select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct())


def _open_pairs(buckets: DataFrame, near: DataFrame, verifier: _Verifier) -> tuple[DataFrame, DataFrame]:
    """The pairs of a bucket that may still join two groups, and the sets of their documents.

    Two bounds on what a pair shares drop the many edited copies of one text that are too far
    from each other, and never a pair that reaches the threshold. A shingle that no other
    document here has counts for no pair, so documents with ``c`` other ones share ``min(c)``
    at most. And shared shingles set the same bits, so they are no more than the bits that both
    bitmaps have and the shingles hidden behind others in either.
    """
    groups = connected_components(near, "a", "b").withColumnRenamed("node", "doc_id")
    apart = materialise(buckets.join(groups, "doc_id", "left").select(
        "bucket", "doc_id", "centre", F.coalesce("component_id", "doc_id").alias("part")), "buckets")
    split = apart.groupBy("bucket").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo < hi")
    left = apart.where("doc_id != centre").join(split.select("bucket"), "bucket")
    sets = verifier.sets(left.select("doc_id").distinct())
    lone = (sets.select("doc_id", F.explode("members").alias("shingle")).groupBy("shingle")
            .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")).where("doc_id = last")
            .groupBy("doc_id").agg(F.count(F.lit(1)).alias("lone")))
    counted = (sets.select("doc_id", F.size("members").cast("bigint").alias("n"), "bits", "hidden")
               .dropDuplicates(["doc_id"]).join(lone, "doc_id", "left")
               .select("doc_id", "n", (F.col("n") - F.coalesce("lone", F.lit(0))).alias("c"), "bits", "hidden")
               .where(100 * F.col("c") >= verifier.percent * F.col("n")))
    left = materialise(left.join(counted, "doc_id").select("bucket", "doc_id", "part", "n", "c", "bits", "hidden"), "open-buckets")
    names = ("doc", "part", "n", "c", "bits", "hidden")
    same_bits = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseAND(y)).cast("bigint")),
                            F.lit(0).cast("bigint"), lambda total, bits: total + bits)

    def enough(shared: Column) -> Column:
        return 100 * shared >= verifier.percent * (F.col("n_a") + F.col("n_b") - shared)

    pairs = (left.toDF("bucket", *(f"{x}_a" for x in names)).join(left.toDF("bucket", *(f"{x}_b" for x in names)), "bucket")
             .where((F.col("doc_a") < F.col("doc_b")) & (F.col("part_a") != F.col("part_b"))
                    & enough(F.least("c_a", "c_b")) & enough(same_bits + F.least("hidden_a", "hidden_b"))))
    return pairs.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")).distinct(), sets


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75, miss: float = 1e-6) -> DataFrame:
    """Groups of documents linked by ``percent`` or more of common shingles of ``size`` words.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links lead
    to) and ``kept`` (true for that document).

    Candidates come in two steps, so that a large group of similar documents never meets as
    all its pairs. First, each document is compared with the smallest id of each band bucket
    it falls into. Then only documents of one bucket that are not connected yet and whose
    common shingles allow it are compared with each other.

    A text with fewer words than a shingle is one shingle; an empty or null text has none and
    is linked with nothing. Rows that repeat an id are one document; of different texts under
    one id, one with the most shingles counts. A row without an id stands alone and is kept.
    An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    nameless = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    sketches = materialise(
        docs.mapInArrow(_sketches(size),
                        "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature binary")
        .withColumn("nameless", nameless).groupBy("doc_id", "nameless")
        .agg(F.max(F.struct(*_KEY, "signature")).alias("s")).select("doc_id", "s.*"), "sketches")
    known = sketches.where("n_shingles > 0 and doc_id is not null")
    equal = known.groupBy(*_KEY).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = materialise(known.select("doc_id", *_KEY).join(equal.where("first < last"), _KEY)
                         .where("doc_id != first").select("doc_id", "first"), "equal-sets")
    single = known.join(copies, "doc_id", "left_anti")

    width = 4 * ROWS
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring("signature", i * width + 1, F.lit(width)))))
    banded = single.select("doc_id", band.alias("bucket"))
    centres = (banded.groupBy("bucket").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"))
               .where("centre < last").select("bucket", "centre"))
    buckets = materialise(banded.join(centres, "bucket"), "buckets")

    verifier = _Verifier(docs, single, size, percent, miss)
    near = verifier.links(_centre_pairs(buckets))
    more = verifier.links(*_open_pairs(buckets, near, verifier))

    edges = near.unionByName(more).unionByName(copies.select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    groups = connected_components(edges, "a", "b").withColumnRenamed("node", "doc_id")
    return sketches.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, root, "documents"))
