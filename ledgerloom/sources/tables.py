"""Input tables, one Parquet dataset per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``{root}/{name}.parquet`` as a DataFrame (columns pruned and filters pushed by Spark)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, *keys: str, default: int | None = None) -> DataFrame:
    """Hash-distribute ``df`` on ``keys`` over ``spark.ledgerloom.spread`` partitions.

    Unless the session sets that number, ``default`` partitions are made, or none anew. It helps where a table is stored as a few large
    row groups and the JSON parsing that follows would otherwise run in a few tasks; a table
    in many files needs no shuffle."""
    partitions = df.sparkSession.conf.get("spark.ledgerloom.spread", None) or default
    return df.repartition(int(partitions), *keys) if partitions else df
