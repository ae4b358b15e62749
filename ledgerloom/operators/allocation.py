"""Time-aware cattle cost allocation by monthly herd shares.

Transactions labelled with an operation in their class keep it. Unlabelled ones at a
counted location, in a month with usable shares, are split across the operations by
head-count share, and an offset row cancels the original in the unassigned bucket, so
the original rows are never changed or dropped and every record's total is conserved to
the cent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import fiscal_year_of_key, year_month
from ..functions.money import MONEY, share_of

# Operation labels recognised in a transaction's class, in the spelling they are reported.
OPERATION_LABELS = ("Feedlot", "Cow/Calf")


def herd_shares(herd_counts: DataFrame) -> DataFrame:
    """Share of head count per location, month and operation mode.

    Repeated entries add up; a month whose modes total 0 (or only NULL) has no shares.
    Per location and month the shares sum to 1."""
    head = (herd_counts.groupBy("location", "year_month_key", "operation_mode")
            .agg(F.coalesce(F.sum("head_count"), F.lit(0)).cast("bigint").alias("head")))
    w = Window.partitionBy("location", "year_month_key")
    return (head.withColumn("total", F.sum("head").over(w))
            .where(F.col("total") > 0)
            .withColumn("perc", F.col("head") / F.col("total"))
            .select("location", "year_month_key", "operation_mode", "head", "perc", "total"))


def label(class_col: Column, labels: tuple[str, ...] = OPERATION_LABELS) -> Column:
    """First whole-word, case-insensitive label found in the class; NULL when none."""
    alternatives = "|".join(labels)
    found = F.regexp_extract(class_col, r"(?i)\b(" + alternatives + r")\b", 1)
    out = None
    for l in labels:
        cond = F.lower(found) == l.lower()
        out = F.when(cond, F.lit(l)) if out is None else out.when(cond, F.lit(l))
    return out


# Wide enough for the sum of a transaction's split amounts.
_SUM = "decimal(28,2)"


def allocate(transactions: DataFrame, shares: DataFrame) -> DataFrame:
    """Originals plus split and offset rows, with lineage columns.

    ``transactions`` needs ``corp, TransactionID, Class, location, TxnDate, Line_Amount``.
    Lines without a label are split where their location and month have shares: ``amount *
    share`` rounded half away from zero, with the residue on the largest share (ties by
    smallest mode name).

    The shares of a location and month are one short array, largest first, joined to the
    transactions. Each transaction then makes all its rows itself, so transactions are read
    once and never grouped or shuffled by their id."""
    ordered = (shares.groupBy("location", "year_month_key")
               .agg(F.sort_array(F.collect_list(F.struct(
                   (-F.col("head")).alias("neg_head"), "operation_mode", "head", "total")))
                   .alias("_shares")))
    amount, none = F.col("Line_Amount").cast(MONEY), F.lit(None).cast("string")
    source = F.concat("year_month_key", F.lit("_cattle_inventory"))

    def row(kind: str, operation: Column, value: Column, origin: Column) -> Column:
        return F.struct(F.lit(kind).alias("record_type"), operation.alias("operation"),
                        value.cast(MONEY).alias("amount"), origin.alias("source"))

    parts = F.transform("_shares", lambda s: share_of(amount, s["head"], s["total"]))
    total = F.aggregate("_parts", F.lit(0).cast(_SUM), lambda acc, p: (acc + p).cast(_SUM))
    splits = F.transform("_shares", lambda s, i: row(
        "synthetic_split", s["operation_mode"],
        F.get("_parts", i) + F.when(i == 0, amount - total).otherwise(F.lit(0)), source))
    original = F.array(row("original", F.col("label"), amount, none))
    made = F.concat(original, splits, F.array(row("synthetic_offset", none, -amount, source)))
    return (transactions
            .withColumn("label", label(F.col("Class")))
            .withColumn("year_month_key", year_month(F.col("TxnDate")))
            .join(ordered, ["location", "year_month_key"], "left")
            .withColumn("_parts", parts)
            .select("corp", "TransactionID", "location", "year_month_key",
                    F.inline(F.when(F.col("label").isNull() & F.col("_shares").isNotNull(), made).otherwise(original)))
            .select("corp", "TransactionID", "record_type", "operation", "location", "year_month_key", "amount", "source"))


def coverage(transactions: DataFrame, shares: DataFrame, herd_locations: DataFrame) -> DataFrame:
    """Per counted location and month: labelled, allocated and unallocated lines."""
    months = shares.select("location", "year_month_key").distinct().withColumn("has", F.lit(True))
    tx = (transactions.where(F.col("TxnDate").isNotNull())
          .join(herd_locations, "location", "left_semi")
          .withColumn("label", label(F.col("Class")))
          .withColumn("year_month_key", year_month(F.col("TxnDate")))
          .join(months, ["location", "year_month_key"], "left"))
    unlabelled = F.col("label").isNull()
    no_share = unlabelled & F.col("has").isNull()
    return (tx.groupBy("location", "year_month_key")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(~unlabelled).alias("labelled"),
                 F.count_if(unlabelled & F.col("has").isNotNull()).alias("allocated"),
                 F.count_if(no_share).alias("unallocated"),
                 F.coalesce(F.sum(F.when(no_share, F.col("Line_Amount"))), F.lit(0))
                 .cast(MONEY).alias("unallocated_amount")))


# Sign of a line's amount in profit: sales and vendor credits add, costs and credit
# memos subtract, by the initial of its TransactionID.
PROFIT_SIGN = {"I": 1, "S": 1, "V": 1, "C": -1, "B": -1, "P": -1}


def signed(amount: Column, transaction_id: Column, signs: dict[str, int] = PROFIT_SIGN) -> Column:
    first = F.substring(transaction_id, 1, 1)
    sign = None
    for k, v in signs.items():
        sign = F.when(first == k, F.lit(v)) if sign is None else sign.when(first == k, F.lit(v))
    return (amount * sign).cast(MONEY)


def operation_profit(allocated: DataFrame, cut_off: int = 11) -> DataFrame:
    """Profit per company, fiscal year and operation; NULL operation is the unassigned
    bucket where offsets cancel the unlabelled originals."""
    return (allocated.withColumn("fiscal_year", fiscal_year_of_key(F.col("year_month_key"), cut_off))
            .groupBy("corp", "fiscal_year", "operation")
            .agg(F.coalesce(F.sum(signed(F.col("amount"), F.col("TransactionID"))),
                            F.lit(0)).cast(MONEY).alias("profit"),
                 F.count(F.lit(1)).alias("rows")))


def gap_months(herd_counts: DataFrame) -> DataFrame:
    """Months inside each location's counted range with no usable share."""
    per_month = (herd_counts.groupBy("location", "year_month_key")
                 .agg(F.coalesce(F.sum("head_count"), F.lit(0)).alias("total")))
    bounds = herd_counts.groupBy("location").agg(
        F.to_date(F.concat(F.min("year_month_key"), F.lit("-01"))).alias("lo"),
        F.to_date(F.concat(F.max("year_month_key"), F.lit("-01"))).alias("hi"))
    months = (bounds.select("location", F.explode(F.sequence(
        "lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
        .select("location", F.date_format("m", "yyyy-MM").alias("year_month_key")))
    out = months.join(per_month, ["location", "year_month_key"], "left")
    reason = (F.when(F.col("total").isNull(), F.lit("no_rows"))
              .when(F.col("total") == 0, F.lit("zero_total")))
    return out.select("location", "year_month_key", reason.alias("reason")).where(
        F.col("reason").isNotNull())
