"""Streaming jobs run to completion over the landed tables, with a restart in between."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import entities as E
from ..sources.tables import read_table
from ..sources.versions import read_newest
from ..sources.workspace import run_dir
from ..streaming import jobs as J

RESTART_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _land(df: DataFrame, landing: str) -> None:
    """Append rows to a landing folder as new files (a landing, not a change)."""
    df.write.mode("append").parquet(landing)


def entity_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    """Current state of entity records maintained by a stream over landed pulls.

    Pulls are landed in two rounds (before and after ``RESTART_AT``); the stream runs
    until it has consumed what landed, stops, and is started again from its checkpoint
    for the second round. The result is the current-state table."""
    out = run_dir(spark, "entity_stream")
    raw = read_table(spark, root, "entity_raw")
    landing, state, checkpoint = f"{out}/landing", f"{out}/state", f"{out}/checkpoint"
    for part in (F.col("pulled_at") < F.lit(RESTART_AT), F.col("pulled_at") >= F.lit(RESTART_AT)):
        _land(raw.where(part), landing)
        J.stream_entities(spark, landing, raw.schema, state, checkpoint)
    return E.current_state(read_newest(spark, state))


def report_stream_flatten(spark: SparkSession, root: str) -> DataFrame:
    """General-ledger Silver rows maintained by a stream over landed report files, with
    a restart between two landing rounds; invalid files are quarantined as they arrive."""
    out = run_dir(spark, "report_stream")
    files = read_table(spark, root, "report_files")
    landing, parts, checkpoint = f"{out}/landing", f"{out}/parts", f"{out}/checkpoint"
    for part in (F.col("fetched_at") < F.lit(RESTART_AT), F.col("fetched_at") >= F.lit(RESTART_AT)):
        _land(files.where(part), landing)
        J.stream_reports(spark, landing, files.schema, parts, checkpoint)
    return J.publish_silver(spark, parts, f"{out}/silver").select(
        "corp", "acc_id", "acc_full", "date", "amount", "fiscal_year")
