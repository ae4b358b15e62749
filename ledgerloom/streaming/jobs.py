"""Streaming current-state merge and streaming report flattening.

Both read a landing folder with the file source, so progress lives in the query's
checkpoint: a restart resumes after the last committed batch and neither loses nor repeats
files. Each micro-batch writes only under its own batch id and reads only what earlier batches
completed, so a batch that stopped half-way is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import entities as E
from ..operators import incremental as INC
from ..operators import report_silver as S
from ..operators import report_tree as T
from ..sources.versions import part_name, read_newest, write_version
from ..sources.workspace import materialise


def run_available(stream: DataFrame, fold, checkpoint: str) -> None:
    """Process everything that has landed, in micro-batches, then stop."""
    q = (stream.writeStream.foreachBatch(fold)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ---- current state of entity records -------------------------------------------------

def fold_entities(parsed: DataFrame, state: str, version: int, buckets: int = 2, feed: str | None = None) -> DataFrame:
    """Fold parsed records into the current state, as a new version.

    The state is kept by company and ``buckets`` hashes of the record's key, and only the parts
    with a new record are read and written. ``buckets`` must stay the same for one state; choose it
    so that a part of the largest company is well below what a task can hold.

    With ``feed``, a folder, what changes is written there as well (``changes``), together with the
    totals per company, entity and year that follow from it (``totals``), before the state is complete.
    Returns the records as written."""
    spark = parsed.sparkSession
    key = part_name("corp", F.pmod(F.xxhash64("entity", "record_id"), F.lit(buckets)))
    new = materialise(parsed.where(F.col("record_id").isNotNull()).drop("doc").withColumn("_part", key), "new-records")
    parts = [r[0] for r in new.select("_part").distinct().collect()]
    if version and not parts and not feed:
        return new
    current = read_newest(spark, state, below=version, parts=parts)
    if feed:
        changes = f"{feed}/changes/version={version}"
        INC.version_changes(current, new).write.mode("overwrite").parquet(changes)
        before = spark.read.parquet(f"{feed}/totals/version={version - 1}") if version else None
        INC.record_totals(spark.read.parquet(changes), before).write.mode("overwrite").parquet(f"{feed}/totals/version={version}")
    write_version(INC.merge_latest(current, new).withColumn("_part", key), state, version)
    return new


def load_arrivals(bronze: DataFrame, marks: DataFrame, store: str, run: int, feed: bool = False) -> None:
    """One run of an incremental load: fold what has landed in ``bronze`` since the run before.

    ``store`` keeps the state and, per run, the marks of each company and entity: of arrival, from which
    the next run starts, and of update (``mark``), from which the next pull does. ``marks`` are the update
    marks before the first run. They are written after the state, so a run that stopped is repeated
    under its number and gives the same tables."""
    spark, keys = bronze.sparkSession, ["corp", "entity"]
    if run:
        marks = spark.read.parquet(f"{store}/marks/run={run - 1}")
    new, arrived = INC.arrivals(bronze, marks.where("known is not null") if run else None)
    folded = fold_entities(E.parse_records(INC.one_per_raw_id(new)), f"{store}/state", run, feed=store if feed else None)
    moved = marks.select(*keys, "mark").unionByName(folded.select(*keys, F.col("last_updated").alias("mark")))
    (moved.unionByName(arrived, allowMissingColumns=True).groupBy(*keys)
     .agg(F.max("mark").alias("mark"), F.max("arrived").alias("arrived"), F.max("known").alias("known"))
     .write.mode("overwrite").parquet(f"{store}/marks/run={run}"))


def stream_entities(spark: SparkSession, landing: str, schema, state: str, checkpoint: str,
                    bytes_per_batch: int = 1 << 30) -> None:
    """Fold landed records into ``state``, in batches of about ``bytes_per_batch``."""
    stream = (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
              .parquet(landing))

    def fold(batch: DataFrame, batch_id: int) -> None:
        fold_entities(E.parse_records(batch.dropDuplicates(["raw_id"])), state, batch_id)

    run_available(stream, fold, checkpoint)


# ---- flattening of general-ledger reports --------------------------------------------

def report_fold(out: str, report: str = "gl"):
    """``foreachBatch`` function: walk the batch's files and store their landings, valid
    files, data nodes and rejections under the batch id."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        files = batch.where(F.col("report") == report)
        nodes = S.walk_files(files)
        rejected = T.quarantine(nodes)
        bad = rejected.select("file_id")
        parts = {
            "landings": files.select("path", "fetched_at", "file_id"),
            "rejected": rejected,
            "valid": T.files_of(nodes).join(bad, "file_id", "left_anti").select("file_id", "names"),
            "leaves": nodes.where(F.col("kind") == "data").join(bad, "file_id", "left_anti")
            .select("file_id", "corp", "acc_id", "acc_full", "names", "cells"),
        }
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")

    return fold


def stream_reports(spark: SparkSession, landing: str, schema, out: str, checkpoint: str,
                   bytes_per_batch: int = 1 << 30) -> None:
    stream = (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
              .parquet(landing))
    run_available(stream, report_fold(out), checkpoint)


def publish_silver(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Write the Silver table of what has streamed in so far to the new folder ``table``: the
    newest landing of each path counts, and exact duplicates collapse across files."""
    current = (spark.read.parquet(f"{out}/landings").groupBy("path")
               .agg(F.max_by("file_id", F.struct("fetched_at", "file_id")).alias("file_id")).select("file_id"))
    valid, leaves = (spark.read.parquet(f"{out}/{name}").join(current, "file_id", "left_semi")
                     for name in ("valid", "leaves"))
    columns = S.companion_columns(S.discover_names(valid))
    rows = S.silver_projection(leaves, columns).select(*columns).dropDuplicates(columns)
    silver = S.add_fiscal_year(rows)
    silver.hint("rebalance", "corp", "fiscal_year").write.partitionBy("corp", "fiscal_year").parquet(table)
    return spark.read.schema(silver.schema).parquet(table)
