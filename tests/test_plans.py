"""Physical plans: flattening stays in the JVM with no shuffle, filters and column pruning
reach the Parquet scans, payloads stay out of the shuffles of narrow jobs, and the
skew-prone steps have no window over transactions or slices."""

import contextlib
import datetime as dt
import io
import re
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators import allocation as AL
from ledgerloom.operators import entities as E
from ledgerloom.operators import report_silver as S
from ledgerloom.operators import report_tree as T
from ledgerloom.plans import entities as PE
from ledgerloom.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def inputs_of(text: str, node: str) -> list[str]:
    """The ``Input [...]`` lists of every ``node`` in a formatted plan."""
    return re.findall(r"\(\d+\) " + node + r"\s*\n(?:Input|Output) \[\d+\]: \[([^\]]*)\]", text)


def test_report_walk_has_no_shuffle_or_python(spark, data_dir):
    files = read_table(spark, f"{data_dir}/sf0.001", "report_files")
    p = plan(T.walk(T.parse_reports(files)))
    assert "Scan parquet" in p
    assert "Exchange" not in p
    assert "ExistingRDD" not in p
    assert not any(n in p for n in PYTHON_NODES)


def test_report_jobs_generate_methods_that_the_jvm_compiles(spark, data_dir):
    """The JVM only interprets methods of more than 8,000 bytes, which is many times slower."""
    files = T.current_files(read_table(spark, f"{data_dir}/sf0.001", "report_files").where("report = 'gl'"))
    jobs = [T.walk(T.parse_reports(files)), S.run_report(files).leaves]
    adaptive, buf = spark.conf.get("spark.sql.adaptive.enabled"), io.StringIO()
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows no code before it runs
    try:
        with contextlib.redirect_stdout(buf):
            for df in jobs:
                df.select("*").explain(mode="codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", buf.getvalue())]
    assert sizes and max(sizes) < 8000


def test_line_explode_has_no_shuffle_or_python(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/sf0.001", "entity_raw")
    p = plan(E.record_lines(E.parse_records(raw), ("Invoice", "Bill")))
    assert "Generate" in p
    assert "Exchange" not in p
    assert not any(n in p for n in PYTHON_NODES)


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/sf0.001", "entity_raw")
    p = plan(raw.where(F.col("pull_mode") == "window").select("raw_id", "corp"))
    assert "EqualTo(pull_mode,window)" in p
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", p).group(1)
    assert "payload" not in schema and "raw_id" in schema


def planned_exchanges(text: str) -> list[str]:
    """Input lists of the exchanges the planner adds, leaving out explicit redistributions
    (a narrow scan is spread over the cores before parsing; wide scans are not)."""
    found = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]\nArguments: ([^\n]*)", text)
    return [cols for cols, args in found if "REPARTITION_BY_NUM" not in args]


def test_narrow_entity_jobs_shuffle_no_payload(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job in (PE.changed_since, PE.late_arrivals, PE.extract_window):
        exchanges = planned_exchanges(plan(job(spark, root)))
        assert not any("payload" in cols for cols in exchanges), job.__name__


def test_allocation_split_has_no_window(spark):
    herd = spark.createDataFrame([("L1", "2025-01", "Feedlot", 3), ("L1", "2025-01", "Cow/Calf", 1)],
                                 "location string, year_month_key string, operation_mode string, head_count long")
    tx = spark.createDataFrame(
        [("AA", "I-1-1", "L1", dt.date(2025, 1, 10), None, Decimal("10.00"))],
        "corp string, TransactionID string, location string, TxnDate date, Class string, "
        "Line_Amount decimal(18,2)")
    eligible = tx.withColumn("year_month_key", F.date_format("TxnDate", "yyyy-MM"))
    shares = AL.herd_shares(herd)
    p = plan(AL.allocate(eligible, shares))
    # herd_shares has one window over the small share table; the split itself adds none
    assert p.count("Window (") == plan(shares).count("Window (")


def test_top_parties_limit_rows_before_the_shuffle(spark, data_dir):
    p = plan(PE.top_customers_by_revenue(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"WindowGroupLimit \(\d+\)", p)
    assert "Partial" in p
