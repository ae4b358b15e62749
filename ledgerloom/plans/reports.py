"""Jobs over the landed report files: Silver tables, checks, audits and report analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import fiscal_year
from ..functions.money import sum_money
from ..operators import contracts as C
from ..operators import dimensions as D
from ..operators import entities as E
from ..operators import incremental as INC
from ..operators import posting_match as PM
from ..operators import report_analytics as A
from ..operators import report_silver as S
from ..operators import report_tree as T
from ..operators.periods import joined_ranges, quarter_slices
from ..sources import sinks
from ..sources.tables import read_table, spread
from ..sources.workspace import run_dir
from ..streaming import landings as L

SILVER_PARTITIONS = ["corp", "fiscal_year"]


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_files")


def _run(spark: SparkSession, root: str, report: str | None) -> S.ReportRun:
    return S.run_report(S.report_files_of(_files(spark, root), report))


def pl_silver(spark: SparkSession, root: str) -> DataFrame:
    """Profit-and-loss Silver rows of the current valid files, all fiscal years."""
    return _run(spark, root, "pl").silver()


def gl_silver(spark: SparkSession, root: str) -> DataFrame:
    """General-ledger Silver rows; Beginning Balance rows are kept with a NULL year."""
    return _run(spark, root, "gl").silver()


def write_silver(silver: DataFrame, path: str, scope: list[int] | None,
                 companies: list[str] | None = None) -> None:
    """Write Silver rows of the scope years partitioned by company and fiscal year,
    replacing only those partitions (rows outside the scope or without a year are not
    written)."""
    df = silver.where(F.col("fiscal_year").isNotNull())
    if scope is not None:
        df = df.where(F.col("fiscal_year").isin(scope))
    if companies is not None:
        df = df.where(F.col("corp").isin(companies))
    sinks.write_partitions(df, path, SILVER_PARTITIONS)


def account_year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total PL amount per company, account and fiscal year."""
    return A.account_year_totals(pl_silver(spark, root))


def trial_balance(spark: SparkSession, root: str) -> DataFrame:
    return A.trial_balance(gl_silver(spark, root))


def pl_gl_compare(spark: SparkSession, root: str) -> DataFrame:
    return A.pl_gl_compare(pl_silver(spark, root), gl_silver(spark, root))


def gl_monthly_running_total(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_running_total(gl_silver(spark, root))


def amount_quantiles_by_account(spark: SparkSession, root: str) -> DataFrame:
    return A.amount_quantiles(gl_silver(spark, root))


def silver_column_profile(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root, "pl")
    return A.column_profile(run.silver(), run.columns)


def report_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Current report files that fail structural validation, with the first reason."""
    files = T.current_files(_files(spark, root))
    return T.quarantine(S.walk_files(files))


def node_census(spark: SparkSession, root: str) -> DataFrame:
    files = T.current_files(_files(spark, root))
    return T.node_census(S.walk_files(files))


def column_provenance(spark: SparkSession, root: str) -> DataFrame:
    files = T.current_files(_files(spark, root))
    return A.column_provenance(T.parse_reports(files))


def duplicate_posting_audit(spark: SparkSession, root: str) -> DataFrame:
    return A.duplicate_postings(_run(spark, root, "pl"), "pl").unionByName(
        A.duplicate_postings(_run(spark, root, "gl"), "gl"))


def report_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return A.reconcile(_run(spark, root, "pl")).unionByName(A.reconcile(_run(spark, root, "gl")))


def gl_balance_check(spark: SparkSession, root: str) -> DataFrame:
    return A.gl_balance_check(_run(spark, root, "gl"))


def report_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Amount changes per account between the earliest and latest fetch of a path."""
    rf = _files(spark, root)
    order = F.struct("fetched_at", "file_id")
    first_last = (rf.groupBy("path")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.min_by("file_id", order).alias("first_id"),
                       F.max_by("file_id", order).alias("last_id"),
                       F.first("corp").alias("corp"), F.first("report").alias("report"))
                  .where(F.col("n") >= 2))
    ids = first_last.select(F.explode(F.array("first_id", "last_id")).alias("file_id"))
    chosen = rf.join(ids, "file_id", "left_semi")
    out = []
    for report in ("pl", "gl"):
        run = S.run_report(chosen.where(F.col("report") == report))
        fl = first_last.where(F.col("report") == report)
        fl = (fl.join(run.rejected.select(F.col("file_id").alias("first_id")), "first_id", "left_anti")
                .join(run.rejected.select(F.col("file_id").alias("last_id")), "last_id", "left_anti"))
        out.append(A.restatements(run, fl))
    return out[0].unionByName(out[1])


def load_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One status row per company, report and quarter from 2022-10-01 to 2026-01-01."""
    rf = _files(spark, root)
    companies = read_table(spark, root, "company_realms").select("corp")
    slices = quarter_slices(companies, dt.date(2022, 10, 1), dt.date(2026, 1, 1)).select(
        "corp", F.explode(F.array(F.lit("pl"), F.lit("gl"))).alias("report"),
        "period_start", "period_end")
    keys = ["corp", "report", "period_start"]
    order = F.struct("fetched_at", "file_id")
    current = (rf.groupBy(*keys)
               .agg(F.max_by("file_id", order).alias("file_id"),
                    F.count(F.lit(1)).alias("versions")))
    files = spread(rf.join(current.select("file_id"), "file_id", "left_semi"), "file_id")
    nodes = S.walk_files(files)
    rejected = T.quarantine(nodes)
    leaves = A.leaf_counts(nodes, rejected)
    meta = rf.select("file_id", "path", "fetched_at")
    out = (slices.join(current, keys, "left")
           .join(meta, "file_id", "left")
           .join(rejected.select("file_id", F.lit(True).alias("rej")), "file_id", "left")
           .join(leaves, "file_id", "left"))
    status = (F.when(F.col("file_id").isNull(), F.lit("missing"))
              .when(F.col("rej"), F.lit("rejected")).otherwise(F.lit("loaded")))
    return out.select("corp", "report", "period_start", "period_end", status.alias("status"),
                      F.when(status == "loaded", F.coalesce("leaf_rows", F.lit(0)))
                      .otherwise(F.lit(0)).cast("bigint").alias("leaf_rows"),
                      "path", "fetched_at",
                      F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"))


def silver_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Write PL and GL Silver for fiscal years 2023-2026, read them back with schema
    merging and count rows per report and fiscal year."""
    out = run_dir(spark, "silver")
    scope = [2023, 2024, 2025, 2026]
    for report in ("pl", "gl"):
        write_silver(_run(spark, root, report).silver(), f"{out}/{report}", scope)
    counts = []
    for report in ("pl", "gl"):
        back = spark.read.option("mergeSchema", True).parquet(f"{out}/{report}")
        counts.append(back.groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(report).alias("report"),
                              F.col("fiscal_year").cast("int"), "rows"))
    return counts[0].unionByName(counts[1])


def scoped_rewrite(spark: SparkSession, root: str, company: str = "HQ", year: int = 2025,
                   first: dt.date = dt.date(2024, 10, 1), last: dt.date = dt.date(2025, 10, 1),
                   not_landed: tuple[dt.date, ...] = (dt.date(2025, 1, 1),)) -> DataFrame:
    """Write PL Silver, then re-run one company's fiscal year from a partial re-pull and
    replace only that partition; return row counts per company and fiscal year. ``first`` and ``last``
    are the starts of the quarters that touch the year (November to October)."""
    out = run_dir(spark, "scoped")
    table = f"{out}/pl"
    write_silver(_run(spark, root, "pl").silver(), table, None)
    files = S.report_files_of(_files(spark, root), "pl").where(
        (F.col("corp") == company) & F.col("period_start").between(first, last)
        & ~F.col("period_start").isin(*not_landed))
    rerun = S.run_report(files).silver().where(F.col("fiscal_year") == year)
    sinks.scoped_overwrite(rerun, table, f"{out}/staging", SILVER_PARTITIONS, [(company, year)])
    back = spark.read.option("mergeSchema", True).parquet(table)
    return (back.groupBy("corp", F.col("fiscal_year").cast("int").alias("fiscal_year"))
            .agg(F.count(F.lit(1)).alias("rows")))



def trial_balance_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Opening balance, net movement and closing balance per company, account and month."""
    return A.monthly_trial_balance(_run(spark, root, "gl"))


def weekly_bank_movements(spark: SparkSession, root: str) -> DataFrame:
    """Money in and out of every bank account per company and week."""
    accounts = D.account_dim(read_table(spark, root, "dim_snapshots"))
    return A.weekly_movements(gl_silver(spark, root), accounts.where(F.col("account_type") == "Bank"))


def consolidated_income_statement(spark: SparkSession, root: str, rates_through: dt.date = dt.date(2026, 4, 30)) -> DataFrame:
    """Income statement of all companies together in Canadian dollars."""
    accounts = C.classify(D.account_dim(read_table(spark, root, "dim_snapshots")), read_table(spark, root, "class_rules"),
                          "acc_full").select("corp", "AccID", "account_type", "label")
    usd = read_table(spark, root, "fx_rates").where("base_currency = 'USD' and quote_currency = 'CAD'")
    return A.income_statement(pl_silver(spark, root), accounts, read_table(spark, root, "company_realms"),
                              C.daily_rates(usd, rates_through))


def backfill_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Date ranges to pull again: missing or rejected quarters, neighbours joined."""
    needed = load_manifest(spark, root).where(F.col("status").isin("missing", "rejected"))
    return joined_ranges(needed.select(F.col("corp").alias("company"), F.col("report").alias("dataset"),
                                       "period_start", "period_end"), ["company", "dataset"])


def consolidated_balance_sheet(spark: SparkSession, root: str, years: tuple[int, ...] = (2023, 2024, 2025),
                               rates_through: dt.date = dt.date(2026, 4, 30)) -> DataFrame:
    """Balance sheet of all companies together in Canadian dollars at each October's end."""
    accounts = D.account_dim(read_table(spark, root, "dim_snapshots")).select("corp", "AccID", "account_type")
    usd = read_table(spark, root, "fx_rates").where("base_currency = 'USD' and quote_currency = 'CAD'")
    return A.balance_sheet(trial_balance_by_month(spark, root), accounts, read_table(spark, root, "company_realms"),
                           C.daily_rates(usd, rates_through), list(years))


def posting_match(spark: SparkSession, root: str) -> DataFrame:
    """Profit-and-loss postings paired with ledger postings; those left alone explain each difference
    in :func:`pl_gl_compare`."""
    return PM.match_postings(pl_silver(spark, root), gl_silver(spark, root))


def silver_landing_changes(spark: SparkSession, root: str,
                           second: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """What each landed report file changed in Silver. Files land in two runs, before ``second`` and
    since, and the second builds on what the first has kept."""
    out, files = run_dir(spark, "landings"), spread(_files(spark, root), "file_id")
    earlier = F.col("fetched_at") < F.lit(second)
    for run, landed in enumerate((files.where(earlier), files.where(~earlier))):
        L.land_reports(landed, out, run)
    return L.landing_log(spark, out, through=1).select("file_id", "report", "corp", "fiscal_year", "added", "removed", "amount_change")


def report_layout_changes(spark: SparkSession, root: str,
                          second: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Columns that appeared or vanished from one quarter's report to the next. Titles are stored per
    file: a second run parses only what has landed since ``second``."""
    out, files = run_dir(spark, "titles"), _files(spark, root)
    L.store_titles(files.where(F.col("fetched_at") < F.lit(second)), out, 0)
    titles = L.store_titles(files, out, 1)
    current = T.current_files(files).select("file_id", "corp", "report", "period_start")
    return L.layout_changes(current.join(titles, "file_id"))


def year_close_readiness(spark: SparkSession, root: str, years: tuple[int, ...] = (2023, 2024, 2025)) -> DataFrame:
    """What stands in the way of trusting each company's closed years: report slices that are missing
    or rejected, accounts on which the reports disagree, and totals changed after the year's end."""
    year = F.explode(F.array(*map(F.lit, years))).alias("fiscal_year")
    start = F.col("period_start")
    touched = F.array_distinct(F.array(fiscal_year(start), fiscal_year(F.add_months(start, 2))))  # an October slice ends one year
    slices = load_manifest(spark, root).select("corp", F.explode(touched).alias("fiscal_year"), F.col("status"))
    differing = pl_gl_compare(spark, root).where("difference != 0").select("corp", "fiscal_year", F.abs("difference").alias("amount"))
    late = INC.closed_year_changes(E.parse_records(read_table(spark, root, "entity_raw"))).select("corp", "fiscal_year", F.lit(1).alias("late"))
    found = slices.unionByName(differing, allowMissingColumns=True).unionByName(late, allowMissingColumns=True)
    counts = found.groupBy("corp", "fiscal_year").agg(
        F.count_if(F.col("status") == "missing").alias("missing_slices"), F.count_if(F.col("status") == "rejected").alias("rejected_slices"),
        F.count("amount").alias("disagreeing_accounts"), sum_money(F.col("amount")).alias("disagreeing_amount"), F.count("late").alias("late_changes"))
    return read_table(spark, root, "company_realms").select("corp", year).join(counts, ["corp", "fiscal_year"], "left").fillna(0)
