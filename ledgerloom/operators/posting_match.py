"""Postings of two reports, paired one to one."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import money

KEYS = ["corp", "acc_id", "amount"]


def nearest_pairs(left: list[tuple[dt.date, int]], right: list[tuple[dt.date, int]], days: int) -> Iterator[tuple]:
    """Pair counted dates: each of ``left``, earliest first, takes the earliest of ``right`` that is
    free and at most ``days`` away. Yields left date, right date, count; None for no partner."""
    span, at = dt.timedelta(days=days), 0
    free = [n for _, n in right]
    for day, n in left:
        while n and at < len(right) and right[at][0] <= day + span:
            pairs = min(n, free[at]) if right[at][0] >= day - span else 0
            if pairs:
                yield day, right[at][0], pairs
                n, free[at] = n - pairs, free[at] - pairs
            if n:  # used up, or too early for all that follow
                at += 1
        if n:
            yield day, None, n
    yield from ((None, day, n) for (day, _), n in zip(right, free) if n)


def _pair(days: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sides = None, ([], [])

        def done() -> list[tuple]:
            return [(*last, *pair) for pair in nearest_pairs(*sides, days)] if last else []

        for batch in batches:
            out = []
            for *key, day, pl, gl in zip(*(c.to_pylist() for c in batch.columns)):
                if key != last:
                    out += done()
                    last, sides = key, ([], [])
                for side, n in zip(sides, (pl, gl)):
                    if n:
                        side.append((day, n))
            if out:
                yield pack(out)
        if last:
            yield pack(done())

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string(), pa.string(), pa.decimal128(18, 2), pa.date32(), pa.date32(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [*KEYS, "pl_date", "gl_date", "postings"])

    return run


def match_postings(pl_silver: DataFrame, gl_silver: DataFrame, days: int = 3) -> DataFrame:
    """Profit-and-loss postings paired with ledger postings of the same company, account and amount.

    Postings of the same date pair first, then those up to ``days`` apart, earliest first. Returns a
    row per company, account, amount and pair of dates, with the number of ``postings``; one left alone
    has NULL as the other date. Undated postings, those without an amount, and accounts that the
    profit-and-loss report does not have, are left out.

    Postings are counted per date before anything is shuffled, so a group holds a row per day at most."""
    accounts = pl_silver.select("corp", "acc_id").distinct()

    def counted(silver: DataFrame, side: str) -> DataFrame:
        return (silver.select("corp", "acc_id", money(F.col("amount")).alias("amount"), F.col("date_parsed").alias("day"), F.lit(1).alias(side))
                .where("amount is not null and day is not null"))

    both = counted(pl_silver, "pl").unionByName(counted(gl_silver, "gl").join(accounts, ["corp", "acc_id"], "left_semi"), allowMissingColumns=True)
    days_of = both.groupBy(*KEYS, "day").agg(*(F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in ("pl", "gl")))
    same = F.least("pl", "gl")
    dated = (days_of.select(*KEYS, "day", same.alias("same"), (F.col("pl") - same).alias("pl"), (F.col("gl") - same).alias("gl"))
             .repartition(*KEYS).sortWithinPartitions(*KEYS, "day"))
    exact = dated.where("same > 0").select(*KEYS, F.col("day").alias("pl_date"), F.col("day").alias("gl_date"), F.col("same").alias("postings"))
    rest = dated.where("pl > 0 or gl > 0").select(*KEYS, "day", "pl", "gl").mapInArrow(
        _pair(days), "corp string, acc_id string, amount decimal(18,2), pl_date date, gl_date date, postings bigint")
    return exact.unionByName(rest)
