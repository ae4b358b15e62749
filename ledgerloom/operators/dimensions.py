"""Dimension snapshots: latest copies, as-of reads, validity intervals, account trees."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import variant as V
from ..functions.text import prefixed
from ..sources.workspace import shared_dir


def parse_snapshots(dim_snapshots: DataFrame) -> DataFrame:
    """Adds ``doc`` (the payload as VARIANT) and ``record_id`` (its ``Id`` as text)."""
    return (dim_snapshots.withColumn("doc", F.try_parse_json("payload"))
            .withColumn("record_id", V.get_str(F.col("doc"), "Id")))


def latest_snapshot(dim_snapshots: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Rows of each company's latest full snapshot (at or before ``as_of`` when given).

    The snapshot time per company is a tiny aggregate; rows are kept with a semi-join on
    ``(corp, extracted_at)``, so payloads are not shuffled to choose them.
    """
    snaps = dim_snapshots
    if as_of is not None:
        snaps = snaps.where(F.col("extracted_at") <= F.lit(as_of))
    chosen = snaps.groupBy("corp").agg(F.max("extracted_at").alias("extracted_at"))
    return snaps.join(chosen, ["corp", "extracted_at"], "left_semi")


def _records(latest: DataFrame, dimension: str | list[str]) -> DataFrame:
    dims = [dimension] if isinstance(dimension, str) else dimension
    return parse_snapshots(latest.where(F.col("dimension").isin(*dims)))


def account_dim(dim_snapshots: DataFrame) -> DataFrame:
    """Current accounts: prefixed ids, ``AcctNum Name`` and the parent account."""
    d = F.col("doc")
    corp = F.col("corp")
    return _records(latest_snapshot(dim_snapshots), "Account").select(
        "corp", prefixed(corp, F.col("record_id")).alias("AccID"),
        F.concat(V.get_str(d, "AcctNum"), F.lit(" "), V.get_str(d, "Name")).alias("acc_full"),
        V.get_str(d, "AccountType").alias("account_type"),
        prefixed(corp, V.get_str(d, "ParentRef", "value")).alias("parent_AccID"),
        V.get(d, "Active", type_="boolean").alias("active"), "extracted_at")


def item_dim(dim_snapshots: DataFrame) -> DataFrame:
    """Current items with the income and expense accounts that resolve line accounts."""
    d = F.col("doc")
    corp = F.col("corp")
    return _records(latest_snapshot(dim_snapshots), "Item").select(
        F.col("corp").alias("Corp"), prefixed(corp, F.col("record_id")).alias("ItemID"),
        prefixed(corp, V.get_str(d, "IncomeAccountRef", "value")).alias("IncomeAccountID"),
        prefixed(corp, V.get_str(d, "ExpenseAccountRef", "value")).alias("ExpenseAccountID"),
        V.get_str(d, "Name").alias("name"), V.get(d, "Active", type_="boolean").alias("active"))


def party_dim(dim_snapshots: DataFrame) -> DataFrame:
    """Current vendors and customers."""
    d = F.col("doc")
    return _records(latest_snapshot(dim_snapshots), ["Vendor", "Customer"]).select(
        "corp", F.col("dimension").alias("party_type"),
        prefixed(F.col("corp"), F.col("record_id")).alias("PartyID"),
        V.get_str(d, "DisplayName").alias("display_name"),
        V.get(d, "Active", type_="boolean").alias("active"))


def class_location_dim(dim_snapshots: DataFrame) -> DataFrame:
    """Current classes and locations (departments)."""
    d = F.col("doc")
    kind = F.when(F.col("dimension") == "Class", F.lit("class")).otherwise(F.lit("location"))
    return _records(latest_snapshot(dim_snapshots), ["Class", "Department"]).select(
        "corp", kind.alias("kind"), prefixed(F.col("corp"), F.col("record_id")).alias("DimID"),
        V.get_str(d, "Name").alias("name"), V.get(d, "Active", type_="boolean").alias("active"))


def snapshot_as_of(dim_snapshots: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each company's rows of its latest snapshot taken at or before ``as_of``."""
    return parse_snapshots(latest_snapshot(dim_snapshots, as_of)).select(
        "snap_row_id", "corp", "dimension", "record_id", "extracted_at", "payload")


def content_json(doc) -> F.Column:
    """Canonical JSON text of a record without ``MetaData``: VARIANT objects keep their
    keys sorted, so equal JSON values give equal text whatever the key order."""
    m = F.try_variant_get(doc, "$", "map<string,variant>")
    return F.to_json(F.map_filter(m, lambda k, v: k != "MetaData"))


def term_dim(dim_snapshots: DataFrame) -> DataFrame:
    """Current payment terms. Several terms of a company may share an ``Id``, so the key also
    holds the name; of records equal in both, the one with the larger ``snap_row_id`` counts."""
    d = F.col("doc")
    terms = _records(latest_snapshot(dim_snapshots), "Term").select(
        "corp", prefixed(F.col("corp"), F.col("record_id")).alias("TermID"), V.get_str(d, "Name").alias("name"),
        V.get(d, "Active", type_="boolean").alias("active"), "snap_row_id")
    return (terms.groupBy("corp", "TermID", "name").agg(F.max_by("active", "snap_row_id").alias("active"))
            .select("corp", F.concat("TermID", F.lit("-"), F.coalesce("name", F.lit(""))).alias("TermKey"),
                    "TermID", "name", "active"))


def dimension_history(dim_snapshots: DataFrame, skip: tuple[str, ...] = ("Term",)) -> DataFrame:
    """Validity intervals per record across a company's successive snapshots.

    An interval opens at a snapshot where the record is present and was absent or had
    other content in the previous snapshot; ``valid_to`` is the first later snapshot
    where it is absent or different, NULL (and ``is_current``) when it runs through the
    company's last snapshot. Windows are per record, so no company is a single group.
    """
    snaps = dim_snapshots.where(~F.col("dimension").isin(*skip))
    # Of all dimensions: a record has vanished also where a snapshot holds only skipped ones.
    times = (dim_snapshots.select("corp", "extracted_at").distinct()
             .withColumn("snap_no", F.row_number().over(
                 Window.partitionBy("corp").orderBy("extracted_at"))))
    last_no = times.groupBy("corp").agg(F.max("snap_no").alias("last_no"))
    d = F.col("doc")
    recs = (parse_snapshots(snaps)
            .select("corp", "dimension", "record_id", "extracted_at",
                    F.sha2(content_json(d), 256).alias("h"),
                    F.coalesce(V.get_str(d, "Name"), V.get_str(d, "DisplayName")).alias("name"),
                    V.get(d, "Active", type_="boolean").alias("active"))
            .join(times, ["corp", "extracted_at"]))
    w = Window.partitionBy("corp", "dimension", "record_id").orderBy("snap_no")
    starts = (F.lag("snap_no").over(w).isNull()
              | (F.lag("snap_no").over(w) != F.col("snap_no") - 1)
              | (F.lag("h").over(w) != F.col("h")))
    recs = recs.withColumn("starts", starts.cast("int"))
    recs = recs.withColumn("grp", F.sum("starts").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    intervals = (recs.groupBy("corp", "dimension", "record_id", "grp")
                 .agg(F.min("snap_no").alias("from_no"), F.max("snap_no").alias("to_no"),
                      F.min_by("name", "snap_no").alias("name"),
                      F.min_by("active", "snap_no").alias("active")))
    t_from = times.select("corp", F.col("snap_no").alias("from_no"),
                          F.col("extracted_at").alias("valid_from"))
    t_to = times.select("corp", (F.col("snap_no") - 1).alias("to_no"),
                        F.col("extracted_at").alias("valid_to"))
    out = (intervals.join(t_from, ["corp", "from_no"])
           .join(t_to, ["corp", "to_no"], "left")
           .join(last_no, "corp"))
    return out.select("corp", "dimension", "record_id", "valid_from", "valid_to",
                      (F.col("to_no") == F.col("last_no")).alias("is_current"), "name", "active")


def account_tree_paths(dim_snapshots: DataFrame) -> DataFrame:
    """Chain of parents to the root for every current account: ``depth`` (1 for a root),
    the root's ``Id`` and the ``AcctNum`` values from the root down joined by ':'.

    Pointer doubling: every round replaces each account's pending ancestor by that
    ancestor's own pending ancestor, prepending its path segment, so a chain of any length
    takes a number of rounds that grows with its logarithm. Each round is checkpointed to keep the plan
    flat. Every round resolves some account until only those on or below a loop are
    left, which get NULLs. A parent missing from the snapshot makes the account a root.
    """
    shared_dir(dim_snapshots.sparkSession)
    d = F.col("doc")
    acc = (_records(latest_snapshot(dim_snapshots), "Account")
           .select("corp", "record_id", V.get_str(d, "ParentRef", "value").alias("parent"),
                   V.get_str(d, "AcctNum").alias("num")))
    known = acc.select("corp", F.col("record_id").alias("parent"), F.lit(True).alias("known"))
    state = (acc.join(known, ["corp", "parent"], "left")
             .select("corp", "record_id",
                     F.when(F.col("known"), F.col("parent")).alias("anc"),
                     F.when(F.col("known").isNull(), F.col("record_id")).alias("root"),
                     F.lit(1).alias("depth"), F.array("num").alias("path")))
    left = None
    while True:
        state = state.checkpoint(eager=True)
        before, left = left, state.where(F.col("anc").isNotNull()).count()
        if left in (0, before):
            break
        other = state.select("corp", F.col("record_id").alias("anc"), F.col("anc").alias("anc2"),
                             F.col("root").alias("root2"), F.col("depth").alias("depth2"),
                             F.col("path").alias("path2"))
        pending = F.col("anc").isNotNull()
        state = (state.join(other, ["corp", "anc"], "left")
                 .select("corp", "record_id",
                         F.when(pending, F.col("anc2")).alias("anc"),
                         F.when(pending, F.col("root2")).otherwise(F.col("root")).alias("root"),
                         F.when(pending, F.col("depth") + F.col("depth2"))
                         .otherwise(F.col("depth")).alias("depth"),
                         F.when(pending, F.concat("path2", "path")).otherwise(F.col("path"))
                         .alias("path")))
    done = F.col("anc").isNull() & F.col("root").isNotNull()
    return state.select("corp", "record_id",
                        F.when(done, F.col("depth")).cast("int").alias("depth"),
                        F.when(done, F.col("root")).alias("root_id"),
                        F.when(done, F.array_join("path", ":")).alias("path"))
