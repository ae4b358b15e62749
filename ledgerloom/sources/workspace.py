"""Where jobs write their outputs and cut lineage.

Outputs of a run go under a fresh folder inside the shared directory the session names
in ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory). Only when neither
is set and Spark runs in local mode is a private temporary folder created and registered
as the checkpoint directory; on a cluster an unset directory is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return (sc.getCheckpointDir() or conf).rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="ledgerloom-")
        sc.setCheckpointDir(local)
        return (sc.getCheckpointDir() or local).rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty output folder for one run of ``name`` under the shared directory."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under a new folder of the shared directory and read it
    back.

    Used where one result feeds several outputs, or where its values must not change
    if it is computed again: the walked report nodes, the label model's counts, and rows
    numbered by partition. Writing cuts the lineage, so a lost executor costs a re-read,
    not a recomputation; readers prune to the columns they use (a reliable
    ``checkpoint`` of an uncached plan would compute it twice).
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
