"""Connected components over an undirected edge list, as iterated DataFrame joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import materialise


def _large_star(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = pairs.select(*keys, F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
        pairs.select(*keys, F.col("lo").alias("node"), F.col("hi").alias("other")))
    least = both.groupBy(*keys, "node").agg(F.min("other").alias("least"))
    return (both.where(F.col("other") > F.col("node")).join(least, [*keys, "node"])
            .select(*keys, F.col("other").alias("hi"), F.least("least", "node").alias("lo")).distinct())


def _small_star(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy(*keys, "hi").agg(F.min("lo").alias("least"))
    moved = (pairs.join(least, [*keys, "hi"]).where(F.col("lo") != F.col("least"))
             .select(*keys, F.col("lo").alias("hi"), F.col("least").alias("lo")))
    return moved.unionByName(least.withColumnRenamed("least", "lo")).distinct()


def connected_components(edges: DataFrame, a: str, b: str, keys: Sequence[str] = ()) -> DataFrame:
    """Components of the graph with edges ``a`` - ``b``, within each value of ``keys``.

    Alternates the large-star and small-star steps, which turn every component into a star
    around its smallest node in a number of rounds that grows with the logarithm of the
    longest path. It runs until a round changes nothing. Each round is written once to the
    shared folder, so a lost executor costs a re-read. Returns ``keys``, ``node`` and
    ``component_id`` (the component's smallest node) for every node with an edge to another
    node; null ends and loops are no edges.
    """
    k = list(keys)

    def state(df: DataFrame) -> tuple:
        digest = F.xxhash64(*k, "hi", "lo").cast("decimal(38,0)")
        return tuple(df.agg(F.count(F.lit(1)), F.sum(digest)).first())

    pairs = materialise(
        edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(*k, F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "components")
    before, now = None, state(pairs)
    while now != before:
        pairs = materialise(_small_star(_large_star(pairs, k), k), "components")
        before, now = now, state(pairs)
    leaves = pairs.select(*k, F.col("hi").alias("node"), F.col("lo").alias("component_id"))
    return leaves.unionByName(
        pairs.select(*k, F.col("lo").alias("node"), F.col("lo").alias("component_id")).distinct())
