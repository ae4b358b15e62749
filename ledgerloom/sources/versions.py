"""A table kept as numbered versions, so that a stop never damages what is there.

The table is cut into parts. A version holds the new content of the parts it touches, whole, and
then a list of these parts, which marks it as complete; a part in the list without rows is empty
from then on. The table is the newest complete version of each part. Nothing is deleted or moved:
writing a version again replaces only that version, and it is built from those below it.

What no reader needs any more may be deleted by hand: the folder of a part in a version, once a
newer complete version lists that part and no job that began before it still runs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .sinks import is_missing


def part_name(*values: Column | str) -> Column:
    """The name of a part: text with a letter in front, as Spark reads folder names of digits as
    numbers; null and blank values stay apart."""
    texts = (F.coalesce(F.concat(F.lit("-"), F.col(v).cast("string") if isinstance(v, str) else v.cast("string")), F.lit("-~")) for v in values)
    return F.concat(F.lit("p"), *texts)


def write_version(df: DataFrame, path: str, version: int, touched: DataFrame | None = None) -> None:
    """Write ``df`` (with its part in ``_part``) as ``version``. ``touched`` lists the parts that it
    replaces (``_part``); without it, those that ``df`` has rows of."""
    spark, data = df.sparkSession, f"{path}/data/version={version}"
    df.hint("rebalance", "_part").write.mode("overwrite").partitionBy("_part").parquet(data)
    parts = spark.read.schema(df.schema).parquet(data) if touched is None else touched
    parts.select(F.col("_part").cast("string").alias("part")).distinct().write.mode("overwrite").parquet(f"{path}/complete/version={version}")


def complete_parts(spark: SparkSession, path: str, below: int) -> list[str]:
    """Names of the parts that versions under ``below`` have written."""
    try:
        rows = spark.read.parquet(f"{path}/complete").where(F.col("version") < below).select("part").distinct().collect()
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return []
    return [r[0] for r in rows]


def read_newest(spark: SparkSession, path: str, below: int | None = None, parts: list[str] | None = None) -> DataFrame | None:
    """The newest complete content of each part, of versions under ``below`` and of ``parts`` only
    if given; None before the first. Only a missing folder means that there is none; other errors
    are raised."""
    try:
        complete = spark.read.parquet(f"{path}/complete")
        data = spark.read.parquet(f"{path}/data")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    if below is not None:
        complete = complete.where(F.col("version") < below)
    if not complete.count():
        return None
    if parts is not None:  # only these folders are read
        data, complete = data.where(F.col("_part").isin(parts)), complete.where(F.col("part").isin(parts))
    newest = complete.groupBy(F.col("part").alias("_part")).agg(F.max("version").alias("version"))
    return data.join(newest, ["_part", "version"], "left_semi").drop("version", "_part")


def read_log(spark: SparkSession, path: str, through: int) -> DataFrame:
    """Rows appended by each version up to ``through`` under ``{path}/version=N``."""
    return spark.read.parquet(path).where(F.col("version") <= through).drop("version")
