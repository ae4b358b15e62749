"""Tables kept up as files land, matched postings and dated accounts (all input made up)."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import report_analytics as A
from ledgerloom.operators import report_silver as S
from ledgerloom.operators.payload_shape import drift, summarise
from ledgerloom.operators.posting_match import match_postings, nearest_pairs
from ledgerloom.plans import reports
from ledgerloom.streaming import landings as L
from tests import fixtures as X
from tests.nested import Books, nest


def at(day: int, month: int = 1):
    return dt.datetime(2026, month, day, tzinfo=X.UTC)


def test_each_landing_changes_only_its_own_rows(spark, tmp_path):
    draw, start = random.Random(3), dt.date(2025, 10, 1)  # a quarter of two fiscal years
    pool = {r: [Books.posting(draw, r, "007", start) for _ in range(9)] for r in ("pl", "gl")}
    files, held = [], {}
    for n in range(1, 15):
        report, path = draw.choice(["pl", "pl", "gl"]), f"file {draw.randint(1, 3)}"
        rows = draw.sample(pool[report], draw.randint(0, 7))
        broken = n in (6, 11)
        doc = "{" if broken else nest(report, rows + rows[:1])
        if n == 9 and report == "pl":
            doc["Columns"]["Column"].append({"ColTitle": "Class"})
        files.append(X.report_row(n, "007", doc, report, start, at(n), f"{report} {path}"))
        blank = n == 9 and report == "pl"  # its rows have an empty class, others none
        held[n] = (f"{report} {path}", report, [] if broken else [r | {"num": r["num"] + " " * blank} for r in rows])

    def content(now):
        return {(report, r["fiscal_year"], r["acc_id"], r["date"], r["num"], r["amount"]) for _, report, rows in now.values() for r in rows}

    want, current = {}, {}
    for n, file in held.items():
        before, current[file[0]] = content(current), file
        after = content(current)
        for year in {r[1] for r in before ^ after}:
            new, old = ([r for r in side if r[1] == year] for side in (after - before, before - after))
            want[n, year] = (len(new), len(old), sum((Decimal(r[5]) for r in new), Decimal(0)) - sum((Decimal(r[5]) for r in old), Decimal(0)))

    for name, cuts in (("one", [0, 14]), ("two", [0, 6, 14])):
        for run, (a, b) in enumerate(zip(cuts, cuts[1:])):
            for _ in range(2 if run == 1 else 1):  # a repeated run changes nothing
                L.land_reports(X.reports(spark, files[a:b]), str(tmp_path / name), run)
        got = {(r["file_id"], r["fiscal_year"]): (r["added"], r["removed"], r["amount_change"])
               for r in L.landing_log(spark, str(tmp_path / name), run).collect()}
        assert got == want
    for report in ("pl", "gl"):
        columns = ["corp", "acc_id", "acc_full", "date", "amount", "date_parsed", "fiscal_year"]
        kept, whole = (Counter(map(tuple, df.select(columns).collect())) for df in (
            L.kept_silver(spark, str(tmp_path / "two"), report), S.report_silver(X.reports(spark, files), report)))
        assert kept == whole and kept


def test_titles_are_parsed_once_and_layouts_compared(spark, tmp_path):
    def report(titles):
        return {"Columns": {"Column": [{"ColTitle": t} for t in titles]}}

    rows = [X.report_row(1, "HQ", report(["Date", "Num", "Amount"]), start=dt.date(2025, 1, 1)),
            X.report_row(2, "HQ", report(["Date", "#", "Class", "Amount", "Class"]), start=dt.date(2025, 7, 1)),
            X.report_row(3, "HQ", report(["Amount", "Date", "#", "Class"]), start=dt.date(2025, 10, 1)), X.report_row(4, "B", "{")]
    files = X.reports(spark, rows)
    L.store_titles(files.where("file_id < 3"), str(tmp_path / "t"), 0)
    titles = L.store_titles(files.withColumn("payload", F.when(F.col("file_id") > 2, F.col("payload"))), str(tmp_path / "t"), 1)
    got = L.layout_changes(files.drop("payload").join(titles, "file_id")).collect()
    assert sorted((r["period_start"].month, r["col_name"], r["change"], r["position"], r["previous_start"].month) for r in got) == [
        (7, "#", "added", 2, 1), (7, "class", "added", 3, 1), (7, "num", "removed", 2, 1)]


def test_nearest_pairs_equal_one_by_one():
    draw, first = random.Random(4), dt.date(2025, 1, 1)
    for _ in range(300):
        left, right = (sorted((first + dt.timedelta(days=d), draw.randint(1, 3)) for d in draw.sample(range(15), draw.randint(0, 6))) for _ in range(2))
        free, want = [d for d, n in right for _ in range(n)], Counter()
        for day in (d for d, n in left for _ in range(n)):
            partner = next((d for d in free if abs((d - day).days) <= 3), None)
            if partner:
                free.remove(partner)
            want[day, partner] += 1
        want.update((None, d) for d in free)
        got = defaultdict(int)
        for a, b, n in nearest_pairs(left, right, 3):
            got[a, b] += n
        assert dict(got) == dict(want)


def test_lone_postings_explain_each_difference(spark):
    draw, columns = random.Random(5), "corp string, acc_id string, acc_full string, amount string, date_parsed date, fiscal_year int"

    def silver(n):
        days = [dt.date(2025, 10, 20) + dt.timedelta(days=draw.randint(0, 20)) for _ in range(n)]
        return spark.createDataFrame([("HQ", draw.choice("12"), "x", draw.choice(["5.00", "7.10", "-3", "", "n/a"]), d, d.year + (d.month > 10)) for d in days]
                                     + [("HQ", "1", "x", "9", None, None)], columns)

    pl, gl = silver(60).where("acc_id != '2' or amount != ''"), silver(80).unionByName(silver(3).withColumn("acc_id", F.lit("9")))
    pairs = match_postings(pl, gl).collect()
    assert {r["acc_id"] for r in pairs} == {"1", "2"}
    numeric = "date_parsed is not null and try_cast(amount as decimal(18,2)) is not null and acc_id != '9'"
    assert sum(r["postings"] for r in pairs if r["pl_date"]) == pl.where(numeric).count()
    assert sum(r["postings"] for r in pairs if r["gl_date"]) == gl.where(numeric).count()
    lone = defaultdict(Decimal)
    for r in pairs:
        if not (r["pl_date"] and r["gl_date"]):
            lone[r["acc_id"]] += r["amount"] * r["postings"] * (1 if r["pl_date"] else -1)
    stated = {r["acc_id"]: r["d"] for r in A.pl_gl_compare(pl, gl).groupBy("acc_id").agg(F.sum("difference").alias("d")).collect()}
    assert {k: v for k, v in lone.items() if v} == {k: v for k, v in stated.items() if v}


def test_documents_that_break_with_earlier_ones(spark):
    docs = [("2025-01", "A", {"Id": "1", "Line": [{"Id": 1, "n": None}, {"Id": 2}], "Ref": {"v": "x"}}),
            ("2025-02", "A", {"Id": "1", "Line": [], "Ref": {"v": "x"}}), ("2025-02", "B", {"Id": 5, "Line": [{"n": "x", "Id": 3}], "New": 1, "Ref": {"v": "y"}}),
            ("2025-04", "B", {"Line": {"Id": "7"}, "Id": None, "New": "x"}), ("2025-04", "B", {"Ref": {}, "Line": [[{"x": 1}]], "Id": "2"}), ("2025-04", "B", [1])]
    rows = [("Bill", c, m, json.dumps(d)) for m, c, d in docs] + [("Bill", "A", "2025-04", "{"), ("Bill", "A", "2025-04", None)]
    got = drift(summarise(spark.createDataFrame(rows, "entity string, corp string, month string, payload string"))).collect()
    assert sorted(tuple(r)[1:] for r in got) == [
        ("B", "2025-02", "Id", "new_type", 1, 1), ("B", "2025-02", "Line.n", "new_type", 1, 1),
        ("B", "2025-04", "Id", "new_type", 1, 3), ("B", "2025-04", "Line", "new_type", 1, 3), ("B", "2025-04", "Line.Id", "missing", 1, 3),
        ("B", "2025-04", "Line.Id", "new_type", 1, 3), ("B", "2025-04", "New", "new_type", 1, 1),
        ("B", "2025-04", "Ref", "missing", 1, 3), ("B", "2025-04", "Ref.v", "missing", 1, 3)]


def test_balance_sheet_takes_the_last_closing(spark):
    monthly = spark.createDataFrame([("A", "1", "2023-02", Decimal(10)), ("A", "1", "2024-10", Decimal(20)), ("A", "1", "2024-11", Decimal(99)),
                                     ("B", "1", "2024-01", Decimal("1.01")), ("B", "2", "2024-01", Decimal(7)), ("C", "1", "2024-01", Decimal(4))],
                                    "corp string, acc_id string, year_month string, closing decimal(18,2)")
    accounts = spark.createDataFrame([("A", "A1", "Bank"), ("B", "B1", "Bank"), ("B", "B2", "Income")], "corp string, AccID string, account_type string")
    companies = spark.createDataFrame([("A", "CA", None), ("B", "US", "USD"), ("C", "US", "EUR")], "corp string, country string, home_currency string")
    rates = spark.createDataFrame([(dt.date(2024, 10, 31), Decimal("1.5"))], "day date, rate decimal(18,6)")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in A.balance_sheet(monthly, accounts, companies, rates, [2023, 2024]).collect()}
    assert got == {(2023, "Bank"): (Decimal(10), 1, 0, 1), (2024, "Bank"): (Decimal("21.52"), 2, 0, 2), (2024, None): (Decimal(0), 1, 1, 1)}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Two companies: HQ has a loaded, a restated and a broken slice, B has none."""
    path = str(tmp_path_factory.mktemp("closing"))
    q = [dt.date(2024, 10, 1), dt.date(2025, 1, 1), dt.date(2025, 4, 1)]
    row = {"corp": "HQ", "acc_id": "10", "date": "2025-01-05", "num": "1", "amount": "10.00", "balance": ""}
    files = [X.report_row(1, "HQ", nest("pl", [row, row]), "pl", q[1], at(1)), X.report_row(2, "HQ", nest("pl", [row, row, row | {"amount": "2"}]), "pl", q[1], at(2)),
             X.report_row(3, "HQ", "", "pl", q[0]), X.report_row(4, "HQ", nest("gl", [row]), "gl", q[1])]
    X.reports(spark, files).write.parquet(f"{path}/report_files.parquet")
    spark.createDataFrame([("HQ",), ("B",)], "corp string").write.parquet(f"{path}/company_realms.parquet")
    bill = {"Id": "1", "TxnDate": "2024-12-01", "MetaData": {"LastUpdatedTime": "2025-01-01T00:00:00Z"}, "TotalAmt": 5, "SyncToken": "0"}
    late = bill | {"MetaData": {"LastUpdatedTime": "2025-11-01T00:00:00Z"}, "TotalAmt": 6, "SyncToken": "1"}
    X.entities(spark, [X.entity_row(1, "HQ", "Bill", bill), X.entity_row(2, "HQ", "Bill", late)]).write.parquet(f"{path}/entity_raw.parquet")
    return path


def test_manifest_and_year_end_checklist(spark, root):
    manifest = {(r["corp"], r["report"], r["period_start"]): (r["status"], r["leaf_rows"], r["versions"]) for r in reports.load_manifest(spark, root).collect()}
    assert len(manifest) == 2 * 2 * 14 and manifest["HQ", "pl", dt.date(2025, 1, 1)] == ("loaded", 3, 2)
    assert manifest["HQ", "pl", dt.date(2024, 10, 1)] == ("rejected", 0, 1) and manifest["B", "gl", dt.date(2025, 1, 1)] == ("missing", 0, 0)
    got = {(r["corp"], r["fiscal_year"]): tuple(r)[2:] for r in reports.year_close_readiness(spark, root).collect()}
    zero = Decimal("0.00")
    assert got == {("B", 2023): (10, 0, 0, zero, 0), ("B", 2024): (10, 0, 0, zero, 0), ("B", 2025): (10, 0, 0, zero, 0), ("HQ", 2023): (10, 0, 0, zero, 0),
                   ("HQ", 2024): (9, 1, 0, zero, 0), ("HQ", 2025): (7, 1, 1, Decimal("2.00"), 1)}


def test_restatements_repeats_and_titles(spark, root):
    got = [tuple(r) for r in reports.report_restatements(spark, root).select("acc_id", "first_amount", "last_amount", "delta").collect()]
    assert got == [("10", Decimal(10), Decimal(12), Decimal(2))]
    got = [tuple(r) for r in reports.duplicate_posting_audit(spark, root).select("report", "acc_id", "removed_rows", "removed_amount").collect()]
    assert got == [("pl", "10", 1, Decimal(10))]
    got = {(r["report"], r["col_name"]): (r["first_period"], r["n_files"], r["n_companies"]) for r in reports.column_provenance(spark, root).collect()}
    first = dt.date(2025, 1, 1)
    assert got == {(r, c): (first, 1, 1) for r, names in (("pl", ("date", "num", "amount")), ("gl", ("date", "amount", "balance"))) for c in names}


def test_running_totals_quantiles_and_balance_check(spark):
    rows = [("HQ", "1", d, d.year + (d.month > 10), a) for d, a in ((dt.date(2025, 9, 1), "5"), (dt.date(2025, 10, 1), "7"), (dt.date(2025, 10, 2), "-1"), (dt.date(2025, 11, 1), "2"))]
    df = spark.createDataFrame([*rows, ("HQ", "1", None, None, "99")], "corp string, acc_id string, date_parsed date, fiscal_year int, amount string")
    assert {r["year_month"]: (r["month_net"], r["ytd_net"]) for r in A.monthly_running_total(df).collect()} == {
        "2025-09": (Decimal(5), Decimal(5)), "2025-10": (Decimal(6), Decimal(11)), "2025-11": (Decimal(2), Decimal(2))}
    assert [tuple(r) for r in A.amount_quantiles(df).collect()] == [("HQ", "1", 4, 2.0, 7.0)]
    rows = [{"acc_id": "10", "date": d, "amount": a, "balance": b} for d, a, b in (("Beginning Balance", "", "100"), ("2025-01-02", "5", "105"), ("2025-01-03", "7", "113"))]
    run = S.run_report(X.reports(spark, [X.report_row(1, "HQ", nest("gl", rows), "gl")]))
    assert [tuple(r)[3:] for r in A.gl_balance_check(run).collect()] == [(Decimal(100), Decimal(12), Decimal(113), Decimal(-1))]
