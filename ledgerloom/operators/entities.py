"""Pulled entity records to current state and line-grain fact tables.

Records are JSON objects (Invoice, Bill, JournalEntry, ...) with a header and a ``Line``
array. The current version of a record is chosen per ``(corp, entity, Id)`` with a
hash aggregate (``max_by`` under a total order), which combines map-side before the
shuffle instead of sorting every version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import variant as V
from ..functions.dates import instant, strict_date
from ..functions.money import MONEY, money, signed_share, sum_money
from ..functions.text import prefixed

# One-letter transaction type used in line keys.
ENTITY_INITIALS = {"Invoice": "I", "SalesReceipt": "S", "CreditMemo": "C", "Bill": "B",
                   "Purchase": "P", "VendorCredit": "V", "JournalEntry": "J", "Deposit": "D",
                   "Payment": "P"}
SALES_ENTITIES = ("Invoice", "SalesReceipt", "CreditMemo")
EXPENSE_ENTITIES = ("Bill", "Purchase", "VendorCredit")
JOURNAL_ENTITIES = ("JournalEntry", "Deposit")
SKIPPED_LINE_TYPES = ("DescriptionOnly", "SubTotalLineDetail")
LINE_DETAILS = ("SalesItemLineDetail", "ItemBasedExpenseLineDetail",
                "AccountBasedExpenseLineDetail", "DepositLineDetail", "JournalEntryLineDetail")


def initial(entity: Column) -> Column:
    m = F.create_map(*[x for k, v in ENTITY_INITIALS.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(m, entity)


def parse_records(entity_raw: DataFrame) -> DataFrame:
    """Adds the parsed payload and the fields that order versions."""
    d = F.col("doc")
    return (entity_raw.withColumn("doc", F.try_parse_json("payload"))
            .withColumn("record_id", V.get_str(d, "Id"))
            .withColumn("sync_token", (V.get_str(d, "SyncToken")).try_cast("int"))
            .withColumn("last_updated", instant(V.get_str(d, "MetaData", "LastUpdatedTime"))))


def version_order() -> Column:
    """Latest ``LastUpdatedTime`` (as an instant), then larger ``SyncToken``, later
    ``pulled_at``, larger ``raw_id``: a total order over versions of one record."""
    return F.struct("last_updated", "sync_token", "pulled_at", "raw_id")


def latest_versions(parsed: DataFrame, keys: tuple[str, ...] = ("corp", "entity", "record_id")
                    ) -> DataFrame:
    """One row per record key: the newest version's raw columns."""
    cols = ["raw_id", "pulled_at", "payload", "last_updated", "sync_token"]
    return (parsed.where(F.col("record_id").isNotNull())
            .groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), version_order()).alias("v"))
            .select(*keys, *[F.col("v").getField(c).alias(c) for c in cols]))


def current_state(versions: DataFrame) -> DataFrame:
    """The current-state Silver columns of chosen versions."""
    d = F.col("doc")
    return (versions.withColumn("doc", F.try_parse_json("payload"))
            .select("corp", "entity", "record_id", "sync_token", "last_updated",
                    strict_date(V.get_str(d, "TxnDate")).alias("txn_date"),
                    money(V.get_str(d, "TotalAmt")).alias("total_amt"),
                    F.coalesce(F.size(V.as_array(V.get(d, "Line"))), F.lit(0))
                    .cast("int").alias("line_count"),
                    "raw_id", "payload"))


def current_records(entity_raw: DataFrame) -> DataFrame:
    """Current state per company, entity and ``Id`` over all pulled records."""
    return current_state(latest_versions(parse_records(entity_raw)))


def _detail(line: Column, dtype: Column) -> Column:
    out = None
    for name in LINE_DETAILS:
        branch = V.get(line, name)
        out = F.when(dtype == name, branch) if out is None else out.when(dtype == name, branch)
    return out


def record_lines(current: DataFrame, entities: tuple[str, ...]) -> DataFrame:
    """One row per kept line of the current records of ``entities``, with the header
    fields every fact shares. Lines need an ``Id`` and a ``DetailType`` other than
    description-only or subtotal (a missing ``DetailType`` passes)."""
    d = F.col("doc")
    recs = (current.where(F.col("entity").isin(*entities))
            .withColumn("doc", F.try_parse_json("payload")))
    lines = recs.select("corp", "entity", "record_id", "doc",
                        F.explode(V.as_array(V.get(d, "Line"))).alias("line"))
    ln = F.col("line")
    dtype = V.get_str(ln, "DetailType")
    lines = lines.where(V.get_str(ln, "Id").isNotNull()
                        & (dtype.isNull() | ~dtype.isin(*SKIPPED_LINE_TYPES)))
    corp = F.col("corp")
    return lines.select(
        "corp", "entity", "record_id", "doc", "line",
        dtype.alias("detail_type"), _detail(ln, dtype).alias("detail"),
        F.concat(initial(F.col("entity")), F.lit("-"), F.col("record_id"), F.lit("-"),
                 V.get_str(ln, "Id")).alias("TransactionID"),
        prefixed(corp, F.col("record_id")).alias("TransactionID_partial"),
        prefixed(corp, V.get_str(d, "DocNumber"), "-").alias("DocNumber"),
        strict_date(V.get_str(d, "TxnDate")).alias("TxnDate"),
        V.get_str(d, "DepartmentRef", "name").alias("location"),
        V.get_str(d, "CurrencyRef", "value").alias("currency"),
        money(V.get_str(ln, "Amount")).alias("Line_Amount"))


def _class(corp: Column) -> list[Column]:
    det = F.col("detail")
    return [prefixed(corp, V.get_str(det, "ClassRef", "value")).alias("ClassID"),
            V.get_str(det, "ClassRef", "name").alias("Class")]


SALES_COLUMNS = ["corp", "entity", "TransactionID", "TransactionID_partial", "DocNumber",
                 "TxnDate", "CustomerID", "ItemID", "AccID", "ClassID", "Class", "location",
                 "currency", "Line_Amount"]
EXPENSE_COLUMNS = ["corp", "entity", "TransactionID", "TransactionID_partial", "DocNumber",
                   "TxnDate", "VendorID", "EmployeeID", "ItemID", "AccID", "ClassID", "Class",
                   "location", "currency", "Line_Amount"]
JOURNAL_COLUMNS = ["corp", "entity", "TransactionID", "TransactionID_partial", "DocNumber",
                   "TxnDate", "AccID", "posting_type", "VendorID", "CustomerID", "EmployeeID",
                   "ClassID", "location", "Line_Amount"]


def _extra(keep_links: bool, keep_memo: bool) -> list[Column]:
    out = [V.get(F.col("doc"), "LinkedTxn").alias("links")] if keep_links else []
    if keep_memo:
        out.append(V.get_str(F.col("line"), "Description").alias("memo"))
    return out


def sales_lines(current: DataFrame, items: DataFrame, keep_links: bool = False,
                keep_memo: bool = False) -> DataFrame:
    """Sales facts (Invoice, SalesReceipt, CreditMemo) with the item's income account."""
    corp = F.col("corp")
    d, det = F.col("doc"), F.col("detail")
    lines = record_lines(current, SALES_ENTITIES).select(
        "*", prefixed(corp, V.get_str(F.col("line"), "SalesItemLineDetail", "ItemRef", "value")
                      ).alias("ItemID"),
        prefixed(corp, V.get_str(d, "CustomerRef", "value")).alias("CustomerID"), *_class(corp))
    inc = items.select(F.col("Corp").alias("corp"), "ItemID", F.col("IncomeAccountID").alias("AccID"))
    out = lines.join(inc, ["corp", "ItemID"], "left")
    return out.select(*SALES_COLUMNS, *_extra(keep_links, keep_memo))


def expense_lines(current: DataFrame, items: DataFrame, keep_links: bool = False,
                  keep_memo: bool = False, keep_type: bool = False) -> DataFrame:
    """Expense facts (Bill, Purchase, VendorCredit): item lines take the item's expense
    account, other lines their own; the paying party comes from the vendor or the
    generic entity reference."""
    corp = F.col("corp")
    d, det = F.col("doc"), F.col("detail")
    etype = V.get_str(d, "EntityRef", "type")
    eref = prefixed(corp, V.get_str(d, "EntityRef", "value"))
    lines = record_lines(current, EXPENSE_ENTITIES).select(
        "*",
        prefixed(corp, V.get_str(F.col("line"), "ItemBasedExpenseLineDetail", "ItemRef", "value")
                 ).alias("ItemID"),
        prefixed(corp, V.get_str(F.col("line"), "AccountBasedExpenseLineDetail", "AccountRef",
                                 "value")).alias("own_acc"),
        F.coalesce(prefixed(corp, V.get_str(d, "VendorRef", "value")),
                   F.when(etype == "Vendor", eref)).alias("VendorID"),
        F.when(etype == "Employee", eref).alias("EmployeeID"), *_class(corp))
    exp = items.select(F.col("Corp").alias("corp"), "ItemID",
                       F.col("ExpenseAccountID").alias("item_acc"))
    out = lines.join(exp, ["corp", "ItemID"], "left").withColumn(
        "AccID", F.when(F.col("detail_type") == "ItemBasedExpenseLineDetail", F.col("item_acc"))
        .otherwise(F.col("own_acc")))
    return out.select(*EXPENSE_COLUMNS, *_extra(keep_links, keep_memo), *(["detail_type"] if keep_type else []))


def journal_lines(current: DataFrame) -> DataFrame:
    """Journal facts (JournalEntry, Deposit) with the generic entity split by type."""
    corp = F.col("corp")
    det = F.col("detail")
    etype = V.get_str(det, "Entity", "Type")
    eref = prefixed(corp, V.get_str(det, "Entity", "EntityRef", "value"))
    return record_lines(current, JOURNAL_ENTITIES).select(
        "corp", "entity", "TransactionID", "TransactionID_partial", "DocNumber", "TxnDate",
        prefixed(corp, V.get_str(det, "AccountRef", "value")).alias("AccID"),
        F.when(F.col("entity") == "JournalEntry", V.get_str(det, "PostingType")).alias("posting_type"),
        F.when(etype == "Vendor", eref).alias("VendorID"),
        F.when(etype == "Customer", eref).alias("CustomerID"),
        F.when(etype == "Employee", eref).alias("EmployeeID"),
        prefixed(corp, V.get_str(det, "ClassRef", "value")).alias("ClassID"),
        "location", "Line_Amount")


def linked_txn(fact_lines: DataFrame) -> DataFrame:
    """Bridge from fact lines (with their header ``links``) to linked transactions."""
    return (fact_lines.select("corp", "TransactionID", "AccID",
                              F.explode(V.as_array(F.col("links"))).alias("l"))
            .select(F.split_part(F.col("TransactionID"), F.lit("-"), F.lit(2)).alias("TransactionID"),
                    prefixed(F.col("corp"), V.get_str(F.col("l"), "TxnId")).alias("TxnId"),
                    V.get_str(F.col("l"), "TxnType").alias("TxnType"),
                    "AccID", F.col("corp").alias("Corp")))


def linked_txn_first(bridge: DataFrame) -> DataFrame:
    """One row per linked transaction: smallest ``AccID`` (NULL last), then smallest
    ``TransactionID`` and ``TxnType``. Lossy by design."""
    order = F.struct(F.col("AccID").isNull().alias("n"), "AccID", "TransactionID", "TxnType")
    return (bridge.groupBy("TxnId")
            .agg(F.min_by(F.struct("TransactionID", "TxnType", "AccID", "Corp"), order).alias("r"))
            .select("TxnId", "r.TransactionID", "r.TxnType", "r.AccID", "r.Corp"))


def invoice_payments(current: DataFrame) -> DataFrame:
    """What each current payment applies to each invoice, however often it links to it."""
    line, link = F.col("line"), F.col("link")
    lines = (current.where(F.col("entity") == "Payment")
             .select("corp", F.col("record_id").alias("payment_id"), F.col("txn_date").alias("paid_on"),
                     F.explode(V.as_array(V.get(F.try_parse_json("payload"), "Line"))).alias("line")))
    links = lines.select("corp", "payment_id", "paid_on", money(V.get_str(line, "Amount")).alias("amount"),
                         F.explode(V.as_array(V.get(line, "LinkedTxn"))).alias("link"))
    return (links.where(V.get_str(link, "TxnType") == "Invoice")
            .groupBy("corp", "payment_id", "paid_on", V.get_str(link, "TxnId").alias("invoice_id"))
            .agg(sum_money(F.col("amount")).alias("applied")))


def payments_by_account(payments: DataFrame, sales: DataFrame) -> DataFrame:
    """Spread :func:`invoice_payments` over the accounts of the invoice's sales lines in
    proportion to their amounts. Shares are rounded to cents; the largest account takes the
    residue. An invoice without lines, or whose lines sum to 0, gives one row without account."""
    by_account = (sales.where(F.col("entity") == "Invoice")
                  .groupBy("corp", F.split_part("TransactionID", F.lit("-"), F.lit(2)).alias("invoice_id"), "AccID")
                  .agg(sum_money(F.col("Line_Amount")).alias("sold")))
    # Largest first, then by account with NULL last; an invoice has few accounts.
    entry = F.struct((-F.col("sold")).alias("order"), F.col("AccID").isNull().alias("none"), "AccID", "sold")
    invoices = (by_account.groupBy("corp", "invoice_id")
                .agg(F.array_sort(F.collect_list(entry)).alias("accounts"), sum_money(F.col("sold")).alias("total")))
    applied = F.col("applied")
    shares = F.transform("accounts", lambda a: F.struct(
        a.getField("AccID").alias("AccID"), signed_share(applied, a.getField("sold"), F.col("total")).alias("amount")))
    rest = applied - F.aggregate("shares", F.lit(0).cast("decimal(28,2)"),
                                 lambda s, a: (s + a.getField("amount")).cast("decimal(28,2)"))
    whole = F.array(F.struct(F.lit(None).cast("string").alias("AccID"), applied.alias("amount")))
    settled = F.transform("shares", lambda a, i: F.struct(
        a.getField("AccID").alias("AccID"),
        (a.getField("amount") + F.when(i == 0, F.col("rest")).otherwise(F.lit(0))).cast(MONEY).alias("amount")))
    return (payments.join(invoices, ["corp", "invoice_id"], "left")
            .withColumn("shares", F.when(F.col("total") != 0, shares)).withColumn("rest", rest)
            .select("corp", "payment_id", "invoice_id", "paid_on", F.inline(F.coalesce(settled, whole)))
            .select("corp", "payment_id", "invoice_id", "AccID", "paid_on", "amount"))
