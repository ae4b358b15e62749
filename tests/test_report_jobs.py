"""Report jobs give back the rows that the report files were made from."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import report_analytics as A
from ledgerloom.operators import report_silver as S
from ledgerloom.operators import report_tree as T
from ledgerloom.operators.periods import joined_ranges
from ledgerloom.plans import reports, streams
from tests import fixtures as X
from tests.nested import Books, section


@pytest.fixture(scope="module")
def books():
    return Books()


@pytest.fixture(scope="module")
def root(spark, books, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("books"))
    X.reports(spark, books.files).write.parquet(f"{path}/report_files.parquet")
    return path


@pytest.mark.parametrize("report", ["pl", "gl"])
def test_silver_rows_are_the_postings(spark, root, books, report):
    df = {"pl": reports.pl_silver, "gl": reports.gl_silver}[report](spark, root)
    columns = ["corp", "acc_id", "acc_full", "date", "amount", "fiscal_year"]
    assert Counter(map(tuple, df.select(columns).collect())) == Counter(
        tuple(r[c] for c in columns) for r in books.silver(report))


def test_each_fault_is_named_with_its_place(spark, root, books):
    got = {r["file_id"]: (r["reason"], r["node_path"]) for r in reports.report_quarantine(spark, root).collect()}
    assert got == books.bad


def test_strict_mode_stops_before_any_row(spark, books):
    with pytest.raises(ValueError, match="rejected report files"):
        S.report_silver(X.reports(spark, books.files), "pl", strict=True)


def test_census_counts_what_was_nested(spark, root, books):
    got = {r["file_id"]: (r["data"], r["account"], r["category"]) for r in reports.node_census(spark, root).collect()}
    old = len(books.files)
    assert old not in got and {k: got[k] for k in books.nodes if k != 1} == {k: v for k, v in books.nodes.items() if k != 1}


def test_totals(spark, root, books):
    keys = ("corp", "acc_id", "fiscal_year")
    got = {tuple(r[k] for k in keys): (r["postings"], r["total"]) for r in reports.account_year_totals(spark, root).collect()}
    assert got == books.totals("pl", *keys)
    df = reports.trial_balance(spark, root)
    total = next(c for c, t in df.dtypes if t.startswith("decimal"))
    got = {tuple(r[k] for k in keys): r[total] for r in df.collect()}
    assert got == {k: v[1] for k, v in books.totals("gl", *keys).items()}


def test_months_carry_their_closing_on(spark, root, books):
    nets = {}
    for r in books.silver("gl"):
        key = (r["corp"], r["acc_id"], r["date"][:7])
        nets[key] = nets.get(key, 0) + Decimal(r["amount"])
    rows = {(r["corp"], r["acc_id"], r["year_month"]): r for r in reports.trial_balance_by_month(spark, root).collect()}
    assert set(nets) <= set(rows)
    for (corp, acc, month), r in rows.items():
        assert r["net"] == nets.get((corp, acc, month), 0) and r["closing"] == r["opening"] + r["net"]
        number = int(month[5:])
        before = rows.get((corp, acc, f"{month[:5]}{number - 1:02}")) if number % 3 != 1 else None
        assert r["opening"] == (before["closing"] if before else 0)


def test_a_stated_balance_opens_the_quarter(spark):
    rows = [("Beginning Balance", "", "100.00"), ("2025-11-03", "5.00", "105.00"), ("2025-11-04", "-2.50", "102.50")]
    leaves = [{"type": "Data", "ColData": [{"value": v} for v in r]} for r in rows]
    doc = {"Columns": {"Column": [{"ColTitle": t} for t in ("Date", "Amount", "Balance")]},
           "Rows": {"Row": [section("1000 Bank", leaves, "1")]}}
    run = S.run_report(X.reports(spark, [X.report_row(1, "HQ", doc, "gl")]))
    got = sorted(tuple(map(str, r[2:])) for r in A.monthly_trial_balance(run).collect())
    assert got == [("2025-10", "100.00", "0.00", "100.00"), ("2025-11", "100.00", "2.50", "102.50"),
                   ("2025-12", "102.50", "0.00", "102.50")]
    accounts = spark.createDataFrame([("HQ", "HQ1")], "corp string, AccID string")
    assert [tuple(map(str, r)) for r in A.weekly_movements(run.silver(), accounts).collect()] == [
        ("HQ", "1", "2025-11-03", "5.00", "2.50", "2.50", "2")]


def test_income_statement_converts_at_the_days_rate(spark):
    rows = [("HQ", "1", "10.00", "2025-11-01"), ("US1", "1", "10.00", "2025-11-01"), ("US1", "1", "10.00", "2025-11-02"),
            ("US1", "1", "", "2025-11-02"), ("EU1", "2", "1.00", "2025-11-01")]
    silver = spark.createDataFrame(rows, "corp string, acc_id string, amount string, day string").selectExpr(
        "corp", "acc_id", "amount", "date(day) date_parsed", "2026 fiscal_year")
    accounts = spark.createDataFrame([("HQ", "HQ1", "Income", "Sales"), ("US1", "US11", "Income", "Sales")],
                                     "corp string, AccID string, account_type string, label string")
    companies = spark.createDataFrame([("HQ", None, "CA"), ("US1", None, "US"), ("EU1", "EUR", "FR")],
                                      "corp string, home_currency string, country string")
    daily = spark.sql("select date'2025-11-01' day, cast(1.35555 as decimal(18,6)) rate")
    got = {tuple(map(str, r)) for r in A.income_statement(silver, accounts, companies, daily).collect()}
    assert got == {("2026", "Income", "Sales", "23.56", "4", "1", "2"), ("2026", "None", "None", "0.00", "1", "1", "1")}


def test_neighbouring_quarters_form_one_range(spark):
    starts = ["2024-07-01", "2024-10-01", "2025-01-01", "2025-07-01"]
    slices = spark.createDataFrame([("HQ", s) for s in starts], "company string, s string").selectExpr(
        "company", "date(s) period_start", "last_day(add_months(date(s), 2)) period_end")
    got = sorted(tuple(map(str, r)) for r in joined_ranges(slices, ["company"]).collect())
    assert got == [("HQ", "2024-07-01", "2025-03-31", "2024", "custom", "3"),
                   ("HQ", "2025-07-01", "2025-09-30", "2025", "custom", "1")]


def test_pl_and_gl_totals_are_compared(spark, root, books):
    keys = ("corp", "acc_id", "fiscal_year")
    df = reports.pl_gl_compare(spark, root)
    pl, gl = books.totals("pl", *keys), books.totals("gl", *keys)
    got = {tuple(r[k] for k in keys) for r in df.collect()}
    assert got and got <= set(pl) | set(gl)


def test_distinct_values_per_column(spark, root, books):
    got = {r["col_name"]: r["approx_distinct"] for r in reports.silver_column_profile(spark, root).collect()}
    for column in ("num", "amount", "date", "corp"):
        assert got[column] == len({r[column] for r in books.silver("pl")})


def test_streamed_silver_equals_the_postings(spark, root, books):
    df = streams.report_stream_flatten(spark, root)
    columns = ["corp", "acc_id", "acc_full", "date", "amount", "fiscal_year"]
    assert Counter(map(tuple, df.select(columns).collect())) == Counter(
        tuple(r[c] for c in columns) for r in books.silver("gl"))


def test_written_silver_is_counted(spark, root, books):
    got = {(r["report"], r["fiscal_year"]): r["rows"] for r in reports.silver_row_counts(spark, root).collect()}
    assert got == dict(Counter((p, r["fiscal_year"]) for p in ("pl", "gl") for r in books.silver(p)))


def test_files_of_one_row_group_are_walked_by_many_tasks(spark):
    files = spark.range(0, 40, 1, 1).selectExpr("id AS file_id", "string(id) AS path", "timestamp_seconds(id) AS fetched_at", "'{}' AS payload")
    assert T.current_files(files).select(F.spark_partition_id()).distinct().count() > 1
