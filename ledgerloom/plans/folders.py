"""Jobs over landed JSON files that lie in folders."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import headers as H
from ..operators import report_silver as S
from ..operators.periods import quarter_slices
from ..sources import sinks
from ..sources.folders import read_entity_folder, read_report_folder
from ..sources.workspace import run_dir

HEADER_TEXT = ["Id", "SyncToken", "TxnDate", "DocNumber", "CurrencyRef_value", "DepartmentRef_value",
               "DepartmentRef_name", "CustomerRef_value", "CustomerRef_name", "VendorRef_value", "VendorRef_name",
               "EntityRef_value", "EntityRef_name", "EntityRef_type", "PaymentType", "PrivateNote",
               "MetaData_CreateTime", "MetaData_LastUpdatedTime"]


def report_folder_silver(spark: SparkSession, folder: str, companies: DataFrame,
                         first: dt.date = dt.date(2022, 10, 1), last: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Flatten the report files of ``companies`` for the quarters from ``first`` to ``last``.

    Files that never arrived are skipped. Faulty files give no rows and are listed with their
    reason in a table beside the Silver tables, which are written by company and fiscal year."""
    out = run_dir(spark, "folder_silver")
    wanted = quarter_slices(companies, first, last).select("corp", "period_start").distinct()
    reports = ("pl", "gl")
    landed = read_report_folder(spark, folder).where(F.col("report").isin(*reports))
    # One walk for both reports, as every walk reads the content of all files in the folder. The files
    # are dealt over the tasks first: Spark reads the longest ones together.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes = S.walk_files(landed.join(wanted, ["corp", "period_start"], "left_semi").repartition(tasks, "file_id"))
    tables = []
    for report in reports:
        run = S.run_nodes(nodes.where(F.col("report") == report))
        run.rejected.write.parquet(f"{out}/rejected/{report}")
        if not run.columns[len(S.CONTEXT_COLUMNS):]:  # no usable file of this report
            continue
        silver = run.silver()
        sinks.write_partitions(silver, f"{out}/{report}", ["corp", "fiscal_year"])
        back = spark.read.schema(silver.schema).parquet(f"{out}/{report}")
        tables.append(back.select(F.lit(report).alias("report"), "corp", "acc_id", "acc_full", "date", "amount",
                                  "fiscal_year"))
    if not tables:
        return spark.createDataFrame([], "report string, corp string, acc_id string, acc_full string, date string, "
                                         "amount string, fiscal_year int")
    return reduce(DataFrame.unionByName, tables)


def entity_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the headers of all records in a folder into one table per entity, each with every
    field found in any of its records, and return their common columns."""
    out, records = run_dir(spark, "entity_headers"), run_dir(spark, "entity-records")
    docs = read_entity_folder(spark, folder).select(
        "corp", "entity", F.try_parse_json("payload").alias("doc")).where("doc is not null")
    docs.write.partitionBy("entity").parquet(records)  # so that a table reads its own entity's records only
    docs = spark.read.schema(docs.schema).parquet(records)
    tables = []
    for entity, fields in sorted(H.header_fields(docs).items()):
        path = f"{out}/{entity}"
        H.flat_headers(docs.where(F.col("entity") == entity), fields).write.parquet(path)
        tables.append(H.header_summary(spark.read.parquet(path), HEADER_TEXT, ["TotalAmt"], ["Line", "LinkedTxn"]))
    if not tables:
        return H.header_summary(docs.select("corp", "entity"), HEADER_TEXT, ["TotalAmt"], ["Line", "LinkedTxn"])
    return reduce(DataFrame.unionByName, tables)
