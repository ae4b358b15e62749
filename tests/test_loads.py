"""Incremental loads over a Bronze table that grows between runs (made-up records)."""

import datetime as dt
import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators import dimensions as D
from ledgerloom.plans import entities as PE
from ledgerloom.sources.versions import read_newest
from ledgerloom.streaming.jobs import load_arrivals
from tests import fixtures as X

MARKS = "corp string, entity string, mark timestamp"


def at(month: int, day: int = 1, year: int = 2025):
    return dt.datetime(year, month, day, tzinfo=X.UTC)


def invoice(raw_id, record, updated, pulled, total, corp="HQ", token=0, day="2024-12-01"):
    return X.entity_row(raw_id, corp, "Invoice", {"Id": record, "SyncToken": str(token), "TxnDate": day, "TotalAmt": total,
                                                  "MetaData": {"LastUpdatedTime": updated.isoformat()}}, pulled)


def state(df):
    return {(r["corp"], r["entity"], r["record_id"], r["raw_id"]) for r in df.collect()}


def totals(df):
    keys = ["corp", "entity", "fiscal_year"]
    return {tuple(r[k] for k in keys): (r["records"], r["amount"]) for r in df.where("records != 0 or amount != 0").collect()}


RUNS = "run_id long, corp string, source string, entity string, started_at timestamp, finished_at timestamp, status string, high_mark timestamp"


def test_large_partitions_are_not_made_of_compressed_payloads(spark, data_dir, monkeypatch):
    seen, summarise = [], PE.PS.summarise
    monkeypatch.setattr(PE.PS, "summarise", lambda records: seen.append(records) or summarise(records))
    PE.payload_drift(spark, f"{data_dir}/sf0.001")
    assert seen[0].select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_record_absent_from_a_snapshot_of_terms_has_ended(spark):
    rows = [X.snapshot_row(1, "HQ", "Item", {"Id": "1", "Name": "Hay"}, at(1)), X.snapshot_row(2, "HQ", "Term", {"Id": "1", "Name": "Net"}, at(2))]
    got = D.dimension_history(X.snapshots(spark, rows)).collect()
    assert len(got) == 1 and not got[0]["is_current"] and got[0]["valid_to"].astimezone(X.UTC) == at(2)


def test_payload_text_is_kept_in_the_state(spark, tmp_path):
    load_arrivals(X.entities(spark, [invoice(1, "1", at(1), at(1), 5)]), spark.createDataFrame([], MARKS), str(tmp_path / "s"), 0)
    assert json.loads(read_newest(spark, str(tmp_path / "s/state")).first()["payload"])["TotalAmt"] == 5
