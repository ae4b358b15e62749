"""Stored tables survive a stop, keep their text and drop what is gone (made-up rows)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.money import share_of
from ledgerloom.operators import entities as E
from ledgerloom.sources import versions
from ledgerloom.streaming.jobs import fold_entities
from tests import fixtures as X


def _records(spark, first, last, amount):
    return E.parse_records(X.entities(spark, [X.entity_row(i, "007", "Invoice", {
        "Id": str(i), "SyncToken": "0", "TotalAmt": amount, "MetaData": {"LastUpdatedTime": "2025-11-01T00:00:00Z"}})
        for i in range(first, last)]))


def test_a_batch_that_stopped_is_run_again(spark, tmp_path):
    state = str(tmp_path / "state")
    fold_entities(_records(spark, 0, 3, 1), state, 0)
    # A stop in the middle of batch 1: part of its data is there, its mark is not.
    half = versions.read_newest(spark, state).limit(1).withColumn("_part", F.lit("007"))
    half.write.partitionBy("_part").parquet(f"{state}/data/version=1")
    assert versions.read_newest(spark, state).count() == 3
    fold_entities(_records(spark, 3, 5, 1), state, 1)
    fold_entities(_records(spark, 3, 5, 1), state, 1)
    got = versions.read_newest(spark, state)
    assert sorted(r["record_id"] for r in got.collect()) == list("01234")
    assert {r["corp"] for r in got.collect()} == {"007"}


@pytest.mark.parametrize("amount, part, total, want", [
    ("0.01", 10000, 20001, "0.00"), ("0.01", 10001, 20001, "0.01"), ("-0.01", 10001, 20001, "-0.01"),
    ("1.00", 1, 3, "0.33"), ("0.01", 1, 2, "0.01"), ("-9999999999.99", 1, 1, "-9999999999.99")])
def test_shares_are_rounded_once(spark, amount, part, total, want):
    df = spark.createDataFrame([(Decimal(amount), part, total)], "a decimal(18,2), p bigint, t bigint")
    assert df.select(share_of(F.col("a"), F.col("p"), F.col("t"))).first()[0] == Decimal(want)
