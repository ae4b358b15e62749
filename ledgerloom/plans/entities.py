"""Jobs over pulled entity records: current state, fact tables, links and their reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import variant as V
from ..functions.dates import fiscal_year, utc_date, year_month
from ..functions.money import MONEY, sum_money
from ..operators import allocation as AL
from ..operators import contracts as C
from ..operators import dimensions as D
from ..operators import entities as E
from ..operators import graph as G
from ..operators import history as HI
from ..operators import incremental as INC
from ..operators import label_model as LM
from ..operators import payload_shape as PS
from ..operators.report_analytics import distinct_count
from ..sources import sinks
from ..sources.tables import read_table, spread
from ..sources.versions import read_log, read_newest
from ..sources.workspace import materialise, run_dir
from ..streaming.jobs import load_arrivals

UTC = dt.timezone.utc


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "entity_raw"), "raw_id")


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    """One row per ``raw_id``, parsed."""
    return E.parse_records(INC.one_per_raw_id(_raw(spark, root)))


def _narrow(spark: SparkSession, root: str, *extra) -> DataFrame:
    """One row per ``raw_id`` of the parsed narrow columns (payloads are not shuffled)."""
    return INC.narrow_records(E.parse_records(_raw(spark, root)), *extra)


def _current(spark: SparkSession, root: str) -> DataFrame:
    return E.current_records(_raw(spark, root))


def _items(spark: SparkSession, root: str) -> DataFrame:
    return D.item_dim(read_table(spark, root, "dim_snapshots"))


def _sales(spark: SparkSession, root: str, keep_links: bool = False) -> DataFrame:
    return E.sales_lines(_current(spark, root), _items(spark, root), keep_links)


def _expenses(spark: SparkSession, root: str, keep_links: bool = False) -> DataFrame:
    return E.expense_lines(_current(spark, root), _items(spark, root), keep_links)


def _write_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table, then return it as read back (so the result is what was stored)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    # With its schema, so that company codes of digits stay text.
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Current state per company, entity and ``Id``, maintained incrementally.

    The first run folds all of Bronze into an empty state; the next finds what has landed since
    by the arrival marks of the first, however old the records are, and rewrites only the parts
    of the state that change."""
    out, bronze = run_dir(spark, "current_state"), _raw(spark, root)
    marks = INC.load_marks(read_table(spark, root, "load_runs"))
    for run in range(2):
        load_arrivals(bronze, marks, out, run)
    return E.current_state(read_newest(spark, f"{out}/state"))


def record_change_feed(spark: SparkSession, root: str, second: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=UTC)) -> DataFrame:
    """Changes of the current records, written by two runs: of what was pulled before ``second``, and
    of the rest. Totals per company, entity and year are kept up from the changes alone."""
    out, bronze = run_dir(spark, "change_feed"), _raw(spark, root)
    marks = INC.load_marks(read_table(spark, root, "load_runs"))
    for run, landed in enumerate((bronze.where(F.col("pulled_at") < F.lit(second)), bronze)):
        load_arrivals(landed, marks, out, run, feed=True)
    return read_log(spark, f"{out}/changes", through=1)


def missed_by_load_marks(spark: SparkSession, root: str) -> DataFrame:
    """Per load run, the record changes that loading by marks alone has missed."""
    return INC.missed_changes(read_table(spark, root, "load_runs"), E.parse_records(_raw(spark, root)))


def pulled_window_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per company and entity, how many records the pulled transaction-date windows hold by their own
    dates, and how many lie outside all of them."""
    raw = _raw(spark, root)
    windows = raw.where("pull_mode = 'window' and window_end is not null").select("corp", "entity", "window_start", "window_end")
    parsed = E.parse_records(raw)
    inside = INC.within_windows(parsed, windows).groupBy("corp", "entity").agg(F.count(F.lit(1)).alias("inside"))
    return (parsed.select("corp", "entity", "raw_id").distinct().groupBy("corp", "entity").agg(F.count(F.lit(1)).alias("records"))
            .join(inside, ["corp", "entity"], "left")
            .select("corp", "entity", "records", F.coalesce("inside", F.lit(0)).alias("inside"), (F.col("records") - F.coalesce("inside", F.lit(0))).alias("outside")))


def changed_since(spark: SparkSession, root: str) -> DataFrame:
    """Records updated strictly after their company and entity's last load mark."""
    marks = INC.load_marks(read_table(spark, root, "load_runs"))
    return INC.changed_since(_narrow(spark, root), marks).select(
        "raw_id", "corp", "entity", "record_id", "last_updated", "mark")


def next_load_marks(spark: SparkSession, root: str) -> DataFrame:
    """The mark each company and entity advances to; stored after the state write."""
    parsed = _parsed(spark, root)
    marks = INC.load_marks(read_table(spark, root, "load_runs"))
    out = run_dir(spark, "marks")
    INC.merge_latest(None, parsed).write.mode("overwrite").partitionBy("corp").parquet(f"{out}/state")
    return _write_read(INC.next_marks(parsed, marks), f"{out}/marks")


def extract_window(spark: SparkSession, root: str) -> DataFrame:
    windows = [(dt.date(2025, 1, 1), dt.date(2025, 4, 1)), (dt.date(2025, 10, 1), dt.date(2026, 1, 1))]
    parsed = E.parse_records(_raw(spark, root)).withColumn(
        "txn_text", V.get_str(F.col("doc"), "TxnDate"))
    return INC.extract_window(INC.narrow_records(parsed, "txn_text"), windows)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return INC.late_arrivals(_narrow(spark, root))


def entity_version_audit(spark: SparkSession, root: str) -> DataFrame:
    return INC.version_audit(_parsed(spark, root))


def bronze_land(spark: SparkSession, root: str) -> DataFrame:
    """Land pulls unchanged in Bronze. Window-mode pulls are kept by entity, company, year, month and
    page, and landing a slice again replaces that slice; changed-mode pulls are appended as they came,
    repeated ones included."""
    out, raw = run_dir(spark, "bronze"), _raw(spark, root)
    pages = materialise(INC.bronze_pages(INC.one_per_raw_id(raw.where(F.col("pull_mode") == "window"))), "pages")
    sinks.land_slices(pages, f"{out}/window", ["entity", "corp", "year", "month"], "page")
    changed = raw.where(F.col("pull_mode") == "changed").select("raw_id", "entity", "corp", "pulled_at", "payload")
    changed.write.mode("append").partitionBy("entity", "corp").parquet(f"{out}/changed")
    return spark.read.schema(pages.schema).parquet(f"{out}/window").select(*pages.columns)


def json_required_keys(spark: SparkSession, root: str) -> DataFrame:
    template = {"Id": True, "TxnDate": True, "Line": True, "MetaData": {"LastUpdatedTime": True}}
    recs = _raw(spark, root).select("raw_id", "corp", "entity", "payload")
    return (C.required_keys(recs, template).select("raw_id", "corp", "entity", "path", "problem")
            .dropDuplicates(["raw_id", "path"]))


def sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales facts, written and read back."""
    return _write_read(_sales(spark, root, True), f"{run_dir(spark, 'sales_lines')}/fact", ["corp"]).drop("links")


def expense_lines(spark: SparkSession, root: str) -> DataFrame:
    return _write_read(_expenses(spark, root, True), f"{run_dir(spark, 'expense_lines')}/fact", ["corp"]).drop("links")


def journal_lines(spark: SparkSession, root: str) -> DataFrame:
    return _write_read(E.journal_lines(_current(spark, root)),
                       f"{run_dir(spark, 'journal_lines')}/fact", ["corp"])


def _bridge(spark: SparkSession, root: str) -> DataFrame:
    lines = _sales(spark, root, True).select("corp", "TransactionID", "AccID", "links").unionByName(
        _expenses(spark, root, True).select("corp", "TransactionID", "AccID", "links"))
    return E.linked_txn(lines)


def linked_txn(spark: SparkSession, root: str) -> DataFrame:
    return _write_read(_bridge(spark, root), f"{run_dir(spark, 'linked_txn')}/bridge")


def linked_txn_first(spark: SparkSession, root: str) -> DataFrame:
    return E.linked_txn_first(_bridge(spark, root))


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Sales facts as CSV with a header, read back as strings; dimensions exported to two
    CSV locations."""
    out = run_dir(spark, "csv")
    sales = _sales(spark, root)
    text = sales.select(*[
        (F.date_format(c, "yyyy-MM-dd") if c == "TxnDate" else F.col(c).cast("string")).alias(c)
        for c in sales.columns])
    sinks.write_csv(text, f"{out}/sales_lines")
    snaps = read_table(spark, root, "dim_snapshots")
    for name in ("account_dim", "item_dim", "party_dim", "class_location_dim", "term_dim"):
        for sub in ("dimensions", "exports"):
            sinks.write_csv(getattr(D, name)(snaps), f"{out}/{sub}/{name}")
    return sinks.read_csv(spark, f"{out}/sales_lines", sales.columns)


def _write_dimension(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    out = run_dir(spark, name)
    back = _write_read(df, f"{out}/dimensions/{name}")
    sinks.write_csv(back, f"{out}/exports/{name}")
    return back


def account_dim(spark: SparkSession, root: str) -> DataFrame:
    return _write_dimension(spark, D.account_dim(read_table(spark, root, "dim_snapshots")), "account_dim")


def item_dim(spark: SparkSession, root: str) -> DataFrame:
    return _write_dimension(spark, _items(spark, root), "item_dim")


def party_dim(spark: SparkSession, root: str) -> DataFrame:
    return _write_dimension(spark, D.party_dim(read_table(spark, root, "dim_snapshots")), "party_dim")


def class_location_dim(spark: SparkSession, root: str) -> DataFrame:
    return _write_dimension(spark, D.class_location_dim(read_table(spark, root, "dim_snapshots")),
                            "class_location_dim")


def term_dim(spark: SparkSession, root: str) -> DataFrame:
    return _write_dimension(spark, D.term_dim(read_table(spark, root, "dim_snapshots")), "term_dim")


def dimension_snapshot(spark: SparkSession, root: str,
                       as_of: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=UTC)) -> DataFrame:
    """Store full snapshots partitioned by company and snapshot time, then read each
    company's records as of a moment from the latest snapshot taken by then."""
    out = run_dir(spark, "snapshots")
    snaps = read_table(spark, root, "dim_snapshots")
    sinks.write_partitions(snaps, f"{out}/dim_snapshots", ["corp", "extracted_at"])
    stored = spark.read.schema(snaps.schema).parquet(f"{out}/dim_snapshots")
    return D.snapshot_as_of(stored, as_of)


def dimension_history(spark: SparkSession, root: str) -> DataFrame:
    return D.dimension_history(read_table(spark, root, "dim_snapshots"))


def account_tree_paths(spark: SparkSession, root: str) -> DataFrame:
    return D.account_tree_paths(read_table(spark, root, "dim_snapshots"))


def rule_classify(spark: SparkSession, root: str) -> DataFrame:
    acc = D.account_dim(read_table(spark, root, "dim_snapshots")).select("corp", "AccID", "acc_full")
    return C.classify(acc, read_table(spark, root, "class_rules"), "acc_full").select(
        "corp", "AccID", "acc_full", "label", "rule_id")


def reference_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Fact references that the company's latest snapshot does not contain."""
    snaps = read_table(spark, root, "dim_snapshots")
    dims = (D.parse_snapshots(D.latest_snapshot(snaps))
            .select("corp", F.lower("dimension").alias("ref_type"),
                    F.concat("corp", "record_id").alias("ref_id")).distinct())
    sales, exp = _sales(spark, root), _expenses(spark, root)
    refs = (sales.select("corp", F.inline(F.array(
        F.struct(F.lit("item").alias("ref_type"), F.col("ItemID").alias("ref_id")),
        F.struct(F.lit("customer").alias("ref_type"), F.col("CustomerID").alias("ref_id"))))))
    refs = refs.unionByName(exp.select("corp", F.inline(F.array(
        F.struct(F.lit("item").alias("ref_type"), F.col("ItemID").alias("ref_id")),
        F.struct(F.lit("account").alias("ref_type"), F.col("AccID").alias("ref_id")),
        F.struct(F.lit("vendor").alias("ref_type"), F.col("VendorID").alias("ref_id"))))))
    return (refs.where(F.col("ref_id").isNotNull())
            .join(dims, ["corp", "ref_type", "ref_id"], "left_anti")
            .groupBy("corp", "ref_type", "ref_id").agg(F.count(F.lit(1)).alias("lines")))


def lines_as_of_date(spark: SparkSession, root: str) -> DataFrame:
    """Sales and expense lines with the account as it stood on the transaction date."""
    current, items = _current(spark, root), _items(spark, root)
    cols = ["corp", "TransactionID", "TxnDate", "Line_Amount", "AccID", "ItemID", "account_ref"]
    sales = E.sales_lines(current, items).withColumn("account_ref", F.lit("IncomeAccountRef"))
    expenses = E.expense_lines(current, items, keep_type=True).withColumn(
        "account_ref", F.when(F.col("detail_type") == "ItemBasedExpenseLineDetail", "ExpenseAccountRef"))
    return HI.as_of_date(sales.select(*cols).unionByName(expenses.select(*cols)), read_table(spark, root, "dim_snapshots"))


def payload_drift(spark: SparkSession, root: str) -> DataFrame:
    """Missing keys and new types in entity documents, against all earlier months. What documents
    have is stored as a summary per entity and month."""
    month = F.date_format(utc_date(F.col("pulled_at")), "yyyy-MM")
    # Payloads compress well, so partitions joined by their compressed size would be large to sort.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    records = INC.one_per_raw_id(read_table(spark, root, "entity_raw").repartition(tasks, "raw_id"))
    summary = PS.summarise(records.withColumn("month", month)).hint("rebalance", "entity", "month")
    return PS.drift(_write_read(summary, run_dir(spark, "payload_shape"), ["entity", "month"]))


def invoice_status(spark: SparkSession, root: str) -> DataFrame:
    current = _current(spark, root)
    return _invoice_status(current)


def _invoice_status(current: DataFrame) -> DataFrame:
    d = F.col("doc")
    inv = current.where(F.col("entity") == "Invoice").select(
        "corp", F.col("record_id").alias("invoice_id"), "total_amt", "txn_date")
    pay_lines = (current.where(F.col("entity") == "Payment")
                 .withColumn("doc", F.try_parse_json("payload"))
                 .select("corp", F.explode(V.as_array(V.get(d, "Line"))).alias("line")))
    links = pay_lines.select("corp", (V.get_str(F.col("line"), "Amount")).try_cast(MONEY).alias("amt"),
                             F.explode(V.as_array(V.get(F.col("line"), "LinkedTxn"))).alias("l"))
    paid = (links.where(V.get_str(F.col("l"), "TxnType") == "Invoice")
            .select("corp", V.get_str(F.col("l"), "TxnId").alias("invoice_id"), "amt")
            .groupBy("corp", "invoice_id").agg(sum_money(F.col("amt")).alias("paid")))
    out = inv.join(paid, ["corp", "invoice_id"], "left")
    paid_c = F.coalesce("paid", F.lit(0).cast(MONEY)).cast(MONEY)
    open_c = (F.col("total_amt") - paid_c).cast(MONEY)
    status = F.when(open_c > 0, F.lit("open")).when(open_c == 0, F.lit("paid")).when(
        open_c < 0, F.lit("overpaid"))
    return out.select("corp", "invoice_id", F.col("total_amt").alias("total"), paid_c.alias("paid"),
                      open_c.alias("open"), status.alias("status"), "txn_date")


def invoice_payment_status(spark: SparkSession, root: str) -> DataFrame:
    """Open balance of each current invoice after the payments linked to it."""
    return invoice_status(spark, root).drop("txn_date")


def payment_account_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Each customer payment spread over the income accounts of the invoices it pays."""
    return E.payments_by_account(E.invoice_payments(_current(spark, root)), _sales(spark, root))


def closed_year_changes(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose total was changed after their fiscal year had ended."""
    return INC.closed_year_changes(E.parse_records(_raw(spark, root)))


def receivables_aging(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    st = invoice_status(spark, root).where(
        (F.col("open") > 0) & F.col("txn_date").isNotNull() & (F.col("txn_date") <= F.lit(as_of)))
    age = F.datediff(F.lit(as_of), F.col("txn_date"))
    bucket = (F.when(age <= 30, F.lit("0-30")).when(age <= 60, F.lit("31-60"))
              .when(age <= 90, F.lit("61-90")).otherwise(F.lit("90+")))
    return (st.withColumn("bucket", bucket).groupBy("corp", "bucket")
            .agg(F.count(F.lit(1)).alias("invoices"), sum_money(F.col("open")).alias("open_total")))


def linked_txn_chains(spark: SparkSession, root: str) -> DataFrame:
    """Connected chains of invoices, bills, payments and what they link to, per company."""
    current = _current(spark, root).where(F.col("entity").isin("Invoice", "Bill", "Payment"))
    d = F.col("doc")
    recs = current.withColumn("doc", F.try_parse_json("payload"))
    src = F.concat(F.col("entity"), F.lit(":"), F.col("record_id"))
    header = recs.select("corp", src.alias("a"), F.explode(V.as_array(V.get(d, "LinkedTxn"))).alias("l"))
    line_links = (recs.select("corp", src.alias("a"), F.explode(V.as_array(V.get(d, "Line"))).alias("ln"))
                  .select("corp", "a", F.explode(V.as_array(V.get(F.col("ln"), "LinkedTxn"))).alias("l")))
    edges = header.unionByName(line_links).select(
        "corp", "a", F.concat(V.get_str(F.col("l"), "TxnType"), F.lit(":"),
                              V.get_str(F.col("l"), "TxnId")).alias("b")).where(F.col("b").isNotNull())
    comps = G.connected_components(edges, "a", "b", keys=["corp"])
    sizes = comps.groupBy("corp", "component_id").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, ["corp", "component_id"]).select("corp", "node", "component_id", "size")


def distinct_counterparties_monthly(spark: SparkSession, root: str) -> DataFrame:
    current = _current(spark, root).where(F.col("txn_date").isNotNull())
    d = F.col("doc")
    rec = (current.withColumn("doc", F.try_parse_json("payload"))
           .select("corp", year_month(F.col("txn_date")).alias("year_month"), "entity",
                   F.when(F.col("entity").isin("Invoice", "SalesReceipt", "CreditMemo", "Payment"),
                          V.get_str(d, "CustomerRef", "value")).alias("customer"),
                   F.when(F.col("entity").isin("Bill", "VendorCredit"),
                          V.get_str(d, "VendorRef", "value")).alias("vendor")))
    return rec.groupBy("corp", "year_month").agg(
        distinct_count("customer").alias("customers_approx"), distinct_count("vendor").alias("vendors_approx"),
        F.count(F.lit(1)).alias("records"))


def mapping_check(spark: SparkSession, root: str) -> DataFrame:
    current = _current(spark, root)
    used = (current.withColumn("doc", F.try_parse_json("payload"))
            .select(V.get_str(F.col("doc"), "DepartmentRef", "name").alias("member")))
    return C.mapping_check(read_table(spark, root, "group_contract"), used, "location")


def contract_map(spark: SparkSession, root: str) -> DataFrame:
    exp = _expenses(spark, root).select("corp", "TransactionID", "location")
    return C.map_contract(exp, read_table(spark, root, "group_contract"), "location", "location") \
        .select("corp", "TransactionID", "location", "group_name")


def _signed_lines(spark: SparkSession, root: str) -> DataFrame:
    cols = ["corp", "TransactionID", "TxnDate", "location", "Class", "Line_Amount"]
    lines = _sales(spark, root).select(*cols).unionByName(_expenses(spark, root).select(*cols))
    # sales and vendor credits add; credit memos, bills and purchases subtract
    signs = {"I": 1, "S": 1, "V": 1, "C": -1, "B": -1, "P": -1}
    return (lines.where(F.col("TxnDate").isNotNull())
            .withColumn("signed", AL.signed(F.col("Line_Amount"), F.col("TransactionID"), signs))
            .withColumn("fiscal_year", fiscal_year(F.col("TxnDate"), 11)))


def location_group_pnl(spark: SparkSession, root: str) -> DataFrame:
    lines = C.map_contract(_signed_lines(spark, root), read_table(spark, root, "group_contract"),
                           "location", "location")
    return (lines.groupBy("group_name", "fiscal_year")
            .agg(sum_money(F.col("signed")).alias("net"), F.count(F.lit(1)).alias("lines")))


def commodity_group_pnl(spark: SparkSession, root: str) -> DataFrame:
    lines = C.map_contract(_signed_lines(spark, root), read_table(spark, root, "group_contract"),
                           "commodity", "Class")
    return (lines.groupBy("group_name", "fiscal_year")
            .agg(sum_money(F.col("signed")).alias("net"), F.count(F.lit(1)).alias("lines")))


def _fx_lines(spark: SparkSession, root: str) -> DataFrame:
    cols = ["corp", "TransactionID", "TxnDate", "currency", "Line_Amount"]
    lines = _sales(spark, root).select(*cols).unionByName(_expenses(spark, root).select(*cols))
    return C.convert(lines, read_table(spark, root, "fx_rates"))


def fx_convert(spark: SparkSession, root: str) -> DataFrame:
    return _fx_lines(spark, root).select("corp", "TransactionID", "currency", "Line_Amount",
                                         "rate", "amount_cad")


def sales_cad_by_year(spark: SparkSession, root: str) -> DataFrame:
    fx = _fx_lines(spark, root).where(
        F.substring("TransactionID", 1, 1).isin("I", "S", "C") & F.col("TxnDate").isNotNull())
    signed = F.when(F.substring("TransactionID", 1, 1) == "C", -F.col("amount_cad")).otherwise(
        F.col("amount_cad"))
    return (fx.withColumn("fiscal_year", fiscal_year(F.col("TxnDate"), 11))
            .groupBy("corp", "fiscal_year")
            .agg(sum_money(signed).alias("sales_cad"),
                 F.count_if(F.col("amount_cad").isNull()).alias("unconverted")))


def fx_daily_filled(spark: SparkSession, root: str, through: dt.date = dt.date(2026, 4, 30)) -> DataFrame:
    return C.daily_rates(read_table(spark, root, "fx_rates"), through).select(
        "day", "rate_date", "rate", "filled")


def _top(lines: DataFrame, party: str, value: str, negative: str, n: int = 5) -> DataFrame:
    """Top ``n`` parties per company and fiscal year by signed line amount. The rank filter
    lets Spark keep only ``n`` rows per group in each task before the shuffle."""
    amt = F.when(F.substring("TransactionID", 1, 1) == negative, -F.col("Line_Amount")).otherwise(
        F.col("Line_Amount"))
    per = (lines.where(F.col(party).isNotNull() & F.col("TxnDate").isNotNull())
           .withColumn("fiscal_year", fiscal_year(F.col("TxnDate"), 11))
           .groupBy("corp", "fiscal_year", party).agg(sum_money(amt).alias(value)))
    w = Window.partitionBy("corp", "fiscal_year").orderBy(F.col(value).desc(), F.col(party))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("corp", "fiscal_year", F.col("rank").cast("int"), party, value))


def top_customers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _top(_sales(spark, root), "CustomerID", "revenue", "C")


def top_vendors_by_spend(spark: SparkSession, root: str) -> DataFrame:
    return _top(_expenses(spark, root), "VendorID", "spend", "V")


def _cattle_lines(spark: SparkSession, root: str) -> DataFrame:
    cols = ["corp", "TransactionID", "Class", "location", "TxnDate", "Line_Amount"]
    return _sales(spark, root).select(*cols).unionByName(_expenses(spark, root).select(*cols))


def allocation_shares(spark: SparkSession, root: str) -> DataFrame:
    """Monthly herd shares, written once as a shared reference table."""
    shares = AL.herd_shares(read_table(spark, root, "herd_counts")).drop("total")
    return _write_read(shares, f"{run_dir(spark, 'reference')}/allocation_shares")


def cattle_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Originals plus traceable split and offset rows, written with lineage columns."""
    shares = AL.herd_shares(read_table(spark, root, "herd_counts"))
    alloc = AL.allocate(_cattle_lines(spark, root), shares)
    return _write_read(alloc, f"{run_dir(spark, 'allocation')}/cattle_allocation")


def allocation_coverage(spark: SparkSession, root: str) -> DataFrame:
    herd = read_table(spark, root, "herd_counts")
    return AL.coverage(_cattle_lines(spark, root), AL.herd_shares(herd),
                       herd.select("location").distinct())


def operation_profit(spark: SparkSession, root: str) -> DataFrame:
    herd = read_table(spark, root, "herd_counts")
    alloc = (AL.allocate(_cattle_lines(spark, root), AL.herd_shares(herd))
             .join(herd.select("location").distinct(), "location", "left_semi")
             .where(F.col("year_month_key").isNotNull()))
    return AL.operation_profit(alloc).select("corp", "fiscal_year", "operation", "profit", "rows")


def model_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sales and expense lines at counted cattle locations, with the model's inputs."""
    current, items = _current(spark, root), _items(spark, root)
    cols = ["corp", "TransactionID", "Class", "location", "TxnDate", "AccID", "party", "memo"]
    sales = E.sales_lines(current, items, keep_memo=True).withColumnRenamed("CustomerID", "party")
    exp = E.expense_lines(current, items, keep_memo=True).withColumnRenamed("VendorID", "party")
    herd = read_table(spark, root, "herd_counts").select("location").distinct()
    return (sales.select(*cols).unionByName(exp.select(*cols))
            .join(herd, "location", "left_semi")
            .withColumn("label", AL.label(F.col("Class"))))


def operation_label_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted operation for every unlabelled line at a cattle location, learned from
    the labelled lines (account, counterparty, location and memo words)."""
    lines = materialise(model_lines(spark, root), "model_lines")  # training reads them many times
    model = LM.train(lines.where(F.col("label").isNotNull()))
    return LM.predict(model, lines.where(F.col("label").isNull())).select(
        "corp", "TransactionID", "location", year_month(F.col("TxnDate")).alias("year_month_key"),
        "predicted", "probability")


def herd_gap_months(spark: SparkSession, root: str) -> DataFrame:
    return AL.gap_months(read_table(spark, root, "herd_counts"))


def load_health(spark: SparkSession, root: str) -> DataFrame:
    return INC.load_health(read_table(spark, root, "load_runs"), dt.datetime(2026, 4, 1, tzinfo=UTC))
