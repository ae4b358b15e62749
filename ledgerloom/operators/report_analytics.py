"""Aggregates, checks and audits over report Silver rows and report nodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import year_month
from ..functions.money import MONEY, money, money_or_zero, round_cents, sum_money
from .report_silver import ReportRun, cell_arrays, cell_map, column_value


def account_year_totals(silver: DataFrame) -> DataFrame:
    """Total amount and posting count per company, account and fiscal year."""
    return (silver.where(F.col("fiscal_year").isNotNull())
            .groupBy("corp", "acc_id", "fiscal_year")
            .agg(F.max("acc_full").alias("acc_full"),
                 sum_money(money(F.col("amount"))).alias("total"),
                 F.count(F.lit(1)).alias("postings"))
            .select("corp", "acc_id", "acc_full", "fiscal_year", "total", "postings"))


def trial_balance(gl_silver: DataFrame) -> DataFrame:
    """Net general-ledger postings per company, account and fiscal year; rows without a
    fiscal year (Beginning Balance, bad dates) are left out."""
    return (gl_silver.where(F.col("fiscal_year").isNotNull())
            .groupBy("corp", "acc_id", "fiscal_year")
            .agg(sum_money(money(F.col("amount"))).alias("debit_credit_net"),
                 F.count(F.lit(1)).alias("postings")))


def pl_gl_compare(pl_silver: DataFrame, gl_silver: DataFrame) -> DataFrame:
    """PL total against GL net per company, account and fiscal year, for accounts that
    appear in the PL rows of their company."""
    keys = ["corp", "acc_id", "fiscal_year"]
    pl = account_year_totals(pl_silver).select(*keys, F.col("total").alias("pl_total"))
    gl = trial_balance(gl_silver).select(*keys, F.col("debit_credit_net").alias("gl_total"))
    pl_accounts = pl_silver.select("corp", "acc_id").distinct()
    both = pl.join(gl, keys, "full_outer").join(pl_accounts, ["corp", "acc_id"], "left_semi")
    diff = (F.coalesce("pl_total", F.lit(0).cast(MONEY))
            - F.coalesce("gl_total", F.lit(0).cast(MONEY))).cast(MONEY)
    return both.select(*keys, "pl_total", "gl_total", diff.alias("difference"))


def monthly_running_total(gl_silver: DataFrame) -> DataFrame:
    """Monthly net per account with a fiscal-year-to-date running total."""
    monthly = (gl_silver.where(F.col("date_parsed").isNotNull())
               .withColumn("year_month", year_month(F.col("date_parsed")))
               .groupBy("corp", "acc_id", "year_month", "fiscal_year")
               .agg(sum_money(money(F.col("amount"))).alias("month_net")))
    w = (Window.partitionBy("corp", "acc_id", "fiscal_year").orderBy("year_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("ytd_net", F.sum("month_net").over(w).cast(MONEY))


def amount_quantiles(gl_silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of numeric amounts per account.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot account never holds
    its values in one task; its rank error is at most ``n / accuracy``.
    """
    amt = money(F.col("amount"))
    q = F.percentile_approx(amt.cast("double"), [0.5, 0.9], accuracy)
    return (gl_silver.where(F.col("fiscal_year").isNotNull() & amt.isNotNull())
            .groupBy("corp", "acc_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("corp", "acc_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def distinct_count(value: Column | str) -> Column:
    """Aggregate: the number of distinct non-NULL values, by a Theta sketch. It is exact up to
    16,384 values and keeps a bounded size (an error of about 1 %) beyond."""
    sketch = F.theta_sketch_agg(value, 14)
    return F.coalesce(F.round(F.theta_sketch_estimate(sketch)), F.lit(0)).cast("bigint")


def column_profile(silver: DataFrame, columns: list[str]) -> DataFrame:
    """Filled and blank counts (exact) and distinct values (exact up to a bound)
    per Silver column."""
    counts = silver.agg(*[F.count(F.col(f"`{c}`")).alias(f"nn{i}") for i, c in enumerate(columns)],
                        *[F.count_if(F.col(f"`{c}`") == "").alias(f"bl{i}")
                          for i, c in enumerate(columns)])
    stacked = counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("col_name"), F.col(f"nn{i}").alias("non_null"),
                 F.col(f"bl{i}").alias("blank")) for i, c in enumerate(columns)])))
    long = silver.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("col_name"), F.col(f"`{c}`").alias("v")) for c in columns])))
    long = long.where(F.col("v").isNotNull() & (F.col("v") != ""))
    distinct = long.groupBy("col_name").agg(distinct_count("v").alias("approx_distinct"))
    return (stacked.join(distinct, "col_name", "left")
            .select("col_name", "non_null", "blank",
                    F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct")))


def duplicate_postings(run: ReportRun, report: str) -> DataFrame:
    """Rows and amount removed by exact-duplicate removal, per company and account."""
    cols = run.columns
    groups = (run.leaves.groupBy(*cols).agg(F.count(F.lit(1)).alias("k"))
              .where(F.col("k") > 1))
    return (groups.groupBy("corp", "acc_id")
            .agg(F.sum(F.col("k") - 1).alias("removed_rows"),
                 sum_money((F.col("k") - 1) * money_or_zero(F.col("amount"))).alias("removed_amount"))
            .select(F.lit(report).alias("report"), "corp", "acc_id",
                    F.col("removed_rows").cast("bigint"), "removed_amount"))


def _section_rows(run: ReportRun) -> DataFrame:
    kinds = ("account", "category", "parent_data", "unspecified")
    valid_ids = run.valid.select("file_id")
    return (run.nodes.where(F.col("kind").isin(*kinds))
            .join(valid_ids, "file_id", "left_semi"))


def reconcile(run: ReportRun) -> DataFrame:
    """Each visited section's stated total against the distinct kept leaves beneath it."""
    sections = _section_rows(run)
    summary_map = cell_map(F.col("names"), F.col("cells"))
    c0 = F.get(F.col("cells"), 0)
    first_summary = F.when(c0.getField("has"), c0.getField("v"))
    sec = sections.select(
        "file_id", "report", "corp", "pos", "node_path", "kind",
        F.coalesce(F.col("hval"), first_summary).alias("section_name"),
        money(F.try_element_at(summary_map, F.lit("amount"))).alias("summary_amount"))
    cols = run.columns
    # A digest stands for a row's content, so that wide rows are not copied per section above them.
    leaves = run.leaves.select("file_id", "pos", money_or_zero(F.col("amount")).alias("amount"),
                               F.unhex(F.md5(F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols])))).alias("row"))
    ancestors = leaves.select(
        "file_id", "row", "amount",
        F.explode(F.transform(F.sequence(F.lit(1), F.size("pos") - 1),
                              lambda k: F.slice(F.col("pos"), 1, k))).alias("anc"))
    kept = (ancestors.dropDuplicates(["file_id", "anc", "row"])
            .groupBy("file_id", F.col("anc").alias("pos"))
            .agg(sum_money(F.col("amount")).alias("kept")))
    out = sec.join(kept, ["file_id", "pos"], "left")
    kept_amount = F.when(F.col("kind") == "unspecified", F.lit(0).cast(MONEY)).otherwise(
        F.coalesce("kept", F.lit(0).cast(MONEY))).cast(MONEY)
    return out.select("file_id", "report", "corp", "node_path", "section_name", "summary_amount",
                      kept_amount.alias("kept_amount"),
                      (F.col("summary_amount") - kept_amount).cast(MONEY).alias("gap"))


def ledger_rows(run: ReportRun) -> DataFrame:
    """Data nodes of valid files with their first cell (``c0``), amount and balance."""
    cells = F.col("_a")
    return (run.nodes.where(F.col("kind") == "data")
            .join(run.rejected.select("file_id"), "file_id", "left_anti")
            .withColumn("_a", cell_arrays(F.col("names"), F.col("cells")))
            .select("file_id", "corp", "period_start", "pos", "acc_id", F.get(F.col("cells"), 0).getField("v").alias("c0"),
                    money(column_value(cells, "amount")).alias("amt"), money(column_value(cells, "balance")).alias("bal")))


def gl_balance_check(run: ReportRun) -> DataFrame:
    """Opening balance plus postings against the last running balance, per account section
    whose own row list starts with a Beginning Balance row."""
    accounts = (_section_rows(run).where(F.col("kind") == "account")
                .select("file_id", "corp", "pos", "acc_id"))
    leaves = ledger_rows(run).select(
        "file_id", "c0", "amt", "bal", F.slice("pos", 1, F.size("pos") - 1).alias("parent"),
        F.element_at("pos", -1).alias("idx"))
    opening = (leaves.where((F.col("idx") == 1) & (F.col("c0") == "Beginning Balance"))
               .select("file_id", F.col("parent").alias("pos"), F.col("bal").alias("opening")))
    others = (leaves.where(F.col("idx") > 1)
              .groupBy("file_id", F.col("parent").alias("pos"))
              .agg(sum_money(F.coalesce("amt", F.lit(0).cast(MONEY))).alias("postings"),
                   F.max_by("bal", F.when(F.col("bal").isNotNull(), F.col("idx"))).alias("last_bal")))
    out = (accounts.join(opening, ["file_id", "pos"])
           .join(others, ["file_id", "pos"], "left"))
    postings = F.coalesce("postings", F.lit(0).cast(MONEY))
    closing = F.coalesce("last_bal", "opening").cast(MONEY)
    return out.select("file_id", "corp", "acc_id", F.col("opening").cast(MONEY).alias("opening"),
                      postings.cast(MONEY).alias("postings"), closing.alias("closing"),
                      (F.col("opening") + postings - closing).cast(MONEY).alias("difference"))


def restatements(run: ReportRun, first_last: DataFrame) -> DataFrame:
    """Per path and account, the change in amount between the earliest and latest fetch.

    ``first_last`` has ``path, first_id, last_id``; ``run`` walked both fetches.
    """
    cols = run.columns
    per_fetch = (run.leaves.select("file_id", *cols).dropDuplicates(["file_id", *cols])
                 .groupBy("file_id", "acc_id")
                 .agg(sum_money(money_or_zero(F.col("amount"))).alias("amt")))
    first = per_fetch.join(first_last.select("path", F.col("first_id").alias("file_id")), "file_id") \
        .select("path", "acc_id", F.col("amt").alias("first_amount"))
    last = per_fetch.join(first_last.select("path", F.col("last_id").alias("file_id")), "file_id") \
        .select("path", "acc_id", F.col("amt").alias("last_amount"))
    zero = F.lit(0).cast(MONEY)
    both = first.join(last, ["path", "acc_id"], "full_outer").select(
        "path", "acc_id", F.coalesce("first_amount", zero).alias("first_amount"),
        F.coalesce("last_amount", zero).alias("last_amount"))
    meta = first_last.select("path", "corp", "report")
    return (both.join(meta, "path")
            .withColumn("delta", (F.col("last_amount") - F.col("first_amount")).cast(MONEY))
            .where(F.col("delta") != 0)
            .select("path", "corp", "report", "acc_id", "first_amount", "last_amount", "delta"))


def column_provenance(parsed: DataFrame) -> DataFrame:
    """Which files first introduced each column, and how widely it occurs."""
    has_cols = parsed.where(F.col("names").isNotNull())
    per = has_cols.select("report", "file_id", "corp", "period_start", "path",
                          F.explode(F.array_distinct("names")).alias("col_name"))
    return (per.groupBy("report", "col_name")
            .agg(F.min(F.struct("period_start", "path")).alias("first"),
                 F.count_distinct("file_id").alias("n_files"),
                 F.count_distinct("corp").alias("n_companies"))
            .select("report", "col_name", F.col("first.period_start").alias("first_period"),
                    F.col("first.path").alias("first_path"), "n_files", "n_companies"))


def leaf_counts(nodes: DataFrame, rejected: DataFrame) -> DataFrame:
    """Data nodes the walk emits per valid file, before duplicate removal."""
    return (nodes.where(F.col("kind") == "data")
            .join(rejected.select("file_id"), "file_id", "left_anti")
            .groupBy("file_id").agg(F.count(F.lit(1)).alias("leaf_rows")))



def monthly_trial_balance(run: ReportRun) -> DataFrame:
    """Opening balance, net movement and closing balance per company, account and month.

    A quarter opens with the balance its report file states for the account (0.00 without one);
    each further month opens with the closing of the month before. All months of a quarter are
    listed once the account has an opening balance or a posting in it."""
    stated = (ledger_rows(run).where(F.col("c0") == "Beginning Balance")
              .groupBy("corp", "acc_id", F.trunc("period_start", "quarter").alias("quarter"))
              .agg(F.min_by(F.struct("bal"), F.struct("file_id", "pos")).getField("bal").alias("opening")))
    day = F.col("date_parsed")
    nets = [sum_money(F.when((F.month(day) - 1) % 3 == i, money(F.col("amount")))).alias(f"net{i}") for i in range(3)]
    moved = (run.silver().where(day.isNotNull())
             .groupBy("corp", "acc_id", F.trunc(day, "quarter").alias("quarter")).agg(*nets))
    quarters = (stated.unionByName(moved, allowMissingColumns=True).groupBy("corp", "acc_id", "quarter")
                .agg(*[sum_money(F.col(c)).alias(c) for c in ("opening", "net0", "net1", "net2")]))
    opening, months = F.col("opening"), []
    for i in range(3):
        closing = (opening + F.col(f"net{i}")).cast(MONEY)
        months.append(F.struct(year_month(F.add_months("quarter", i)).alias("year_month"), opening.alias("opening"),
                               F.col(f"net{i}").alias("net"), closing.alias("closing")))
        opening = closing
    return quarters.select("corp", "acc_id", F.inline(F.array(*months)))


def weekly_movements(gl_silver: DataFrame, accounts: DataFrame) -> DataFrame:
    """Money in and out per company, account and week (from Monday) over the dated postings of
    ``accounts`` (``corp``, ``AccID``)."""
    amount = money_or_zero(F.col("amount"))
    sums = (gl_silver.where(F.col("date_parsed").isNotNull()).withColumn("AccID", F.concat("corp", "acc_id"))
            .join(accounts, ["corp", "AccID"], "left_semi")
            .groupBy("corp", "acc_id", F.trunc("date_parsed", "week").alias("week_start"))
            .agg(sum_money(F.when(amount > 0, amount)).alias("money_in"),
                 sum_money(F.when(amount < 0, -amount)).alias("money_out"), F.count(F.lit(1)).alias("postings")))
    return sums.select("corp", "acc_id", "week_start", "money_in", "money_out",
                       (F.col("money_in") - F.col("money_out")).cast(MONEY).alias("net"), "postings")


def home_currency() -> Column:
    """A company's currency: its own, else that of its country."""
    return F.coalesce("home_currency", F.when(F.col("country") == "US", F.lit("USD")).when(F.col("country") == "CA", F.lit("CAD")))


RESULT_TYPES = ("Income", "Cost of Goods Sold", "Expense", "Other Income", "Other Expense")


def balance_sheet(monthly: DataFrame, accounts: DataFrame, companies: DataFrame, daily_usd: DataFrame, years: list[int],
                  last_month: int = 10) -> DataFrame:
    """Balances of all companies in Canadian dollars at the end of ``last_month`` of each year, per
    account type.

    An account stands at the closing of its last month in ``monthly`` (:func:`monthly_trial_balance`) by
    then. Accounts whose type belongs to the income statement are left out; those of unknown type
    are a group. ``accounts`` has ``corp, AccID, account_type``; ``daily_usd`` a ``rate`` per ``day``."""
    ends = F.array(*[F.struct(F.lit(y).alias("fiscal_year"), F.last_day(F.make_date(F.lit(y), F.lit(last_month), F.lit(1))).alias("day")) for y in years])
    closing = (monthly.select("corp", "acc_id", "year_month", "closing", F.inline(ends))
               .where(F.col("year_month") <= year_month(F.col("day")))
               .groupBy("corp", "acc_id", "fiscal_year", "day").agg(F.max_by("closing", "year_month").alias("closing")))
    cad = F.when(F.col("currency") == "CAD", F.col("closing")).when(F.col("currency") == "USD", round_cents(F.col("closing") * F.col("rate")))
    return (closing.withColumn("AccID", F.concat("corp", "acc_id")).join(accounts, ["corp", "AccID"], "left")
            .where(F.col("account_type").isNull() | ~F.col("account_type").isin(*RESULT_TYPES))
            .join(companies.select("corp", home_currency().alias("currency")), "corp", "left")
            .join(daily_usd.select("day", "rate"), "day", "left").withColumn("cad", cad)
            .groupBy("fiscal_year", "account_type")
            .agg(sum_money(F.col("cad")).alias("balance_cad"), F.count(F.lit(1)).alias("accounts"),
                 F.count_if(F.col("cad").isNull()).alias("unconverted"), F.count_distinct("corp").alias("companies")))


def income_statement(pl_silver: DataFrame, accounts: DataFrame, companies: DataFrame, daily_usd: DataFrame) -> DataFrame:
    """All companies' postings in Canadian dollars per fiscal year, account type and label.

    ``accounts`` has ``corp, AccID, account_type, label``; ``daily_usd`` has a ``rate`` per
    ``day``. A company without a home currency uses that of its country. Amounts that cannot be
    converted are counted, not summed."""
    amount = money(F.col("amount"))
    cad = F.when(F.col("currency") == "CAD", amount).when(F.col("currency") == "USD", round_cents(amount * F.col("rate")))
    return (pl_silver.where(F.col("fiscal_year").isNotNull())
            .select("corp", "fiscal_year", "amount", F.col("date_parsed").alias("day"), F.concat("corp", "acc_id").alias("AccID"))
            .join(accounts, ["corp", "AccID"], "left")
            .join(companies.select("corp", home_currency().alias("currency")), "corp", "left")
            .join(daily_usd.select("day", "rate"), "day", "left")
            .groupBy("fiscal_year", "account_type", "label")
            .agg(sum_money(cad).alias("amount_cad"), F.count(F.lit(1)).alias("postings"),
                 F.count_if(amount.isNotNull() & cad.isNull()).alias("unconverted"),
                 F.count_distinct("corp").alias("companies")))
