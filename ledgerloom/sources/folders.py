"""Landed JSON files, read from the folders they lie in.

What a file holds is told by its place: the company, the report or entity, and the period.
Folder names may be plain (``007``) or of the form ``key=value``; company codes stay text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _decoded(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _place(level: int) -> Column:
    """Name of the ``level``-th last part of a row's file path."""
    part = _decoded(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -level))
    return F.when(part.contains("="), _decoded(F.substring_index(part, "=", -1))).otherwise(part)


def read_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Report files lying at ``{report}/{company}/{year}_{month}.json``, one row each. The path
    below ``folder`` identifies a file."""
    files = (spark.read.option("recursiveFileLookup", True).format("binaryFile").load(folder)
             .select(_place(3).alias("report"), _place(2).alias("corp"), _place(1).alias("name"),
                     F.col("content").cast("string").alias("payload")))
    period = F.split(F.regexp_replace("name", r"\.json$", ""), "_")
    path = F.concat_ws("/", "report", "corp", "name")
    return files.select(
        path.alias("file_id"), path.alias("path"), "corp", "report",
        F.try_to_date(F.concat_ws("-", F.get(period, 0), F.lpad(F.get(period, 1), 2, "0"), F.lit("01")))
        .alias("period_start"), "payload")


def read_entity_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Records lying in ``{company}/{entity}/*.json``, one JSON object per line."""
    return (spark.read.option("recursiveFileLookup", True).text(folder)
            .select(_place(3).alias("corp"), _place(2).alias("entity"), F.col("value").alias("payload")))
