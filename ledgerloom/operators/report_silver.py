"""Report nodes to Silver rows: schema discovery, cell extraction, dedup, fiscal year.

The Silver schema is discovered, then fixed for the run: the union of the normalised
column titles of every in-scope file, plus a ``{col}_id`` companion for each column that
may carry an id, sorted, behind the context columns ``corp, acc_id, acc_full``; then
``date_parsed``, ``is_valid_date`` and ``fiscal_year``. Every Silver column is a nullable
string. Only the column names are collected to the driver, never rows.

Cell rules: cells match columns by position. A column the file has but the row leaves
short, or a cell without ``value``, is ``''``; a column the file lacks, or an absent id,
is NULL. When two titles normalise to one name the last value wins, and so does the last
non-empty id. Bad structure rejects the whole file (see :mod:`report_tree`); bad values
only become NULL in the derived columns.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import variant as V
from ..functions.dates import fiscal_year, lenient_date
from ..sources.workspace import materialise
from . import report_tree as T

# Columns that never get an ``_id`` companion, as the report layout defines them.
NO_ID_COLUMNS = ("date", "num", "#", "memo_description", "amount", "balance")
CONTEXT_COLUMNS = ("corp", "acc_id", "acc_full")
DERIVED_COLUMNS = ("date_parsed", "is_valid_date", "fiscal_year")


def companion_columns(names: set[str], no_id: tuple[str, ...] = NO_ID_COLUMNS) -> list[str]:
    """Context columns, then the names and their ``_id`` companions, sorted."""
    clash = set(CONTEXT_COLUMNS) & names
    if clash:
        raise ValueError(f"report columns collide with context columns: {sorted(clash)}")
    ids = {f"{c}_id" for c in names - set(no_id) if not c.endswith("_id")}
    return list(CONTEXT_COLUMNS) + sorted(names | ids)


def discover_names(parsed_valid: DataFrame) -> set[str]:
    """Union of the normalised titles over the given files (names only are collected)."""
    rows = (parsed_valid.select(F.explode("names").alias("n")).distinct().collect())
    return {r["n"] for r in rows}


def cell_arrays(names: Column, cells: Column) -> Column:
    """Per row, the writes its cells make, reversed so that the first match of a key is
    the last write: ``rk`` keys and ``rv`` values of value writes, ``ik``/``iv`` of id
    writes (``{column}_id``), and the file's names (every one starts as ``''``). Cells
    beyond the file's columns have no column and are ignored."""
    n = F.least(F.size(cells), F.size(names))
    kept = F.slice(cells, 1, n)
    keys = F.slice(names, 1, n)
    id_keys = F.zip_with(keys, kept.getField("i"),
                         lambda k, i: F.when(i.isNotNull(), F.concat(k, F.lit("_id"))))
    return F.struct(F.reverse(keys).alias("rk"), F.reverse(kept.getField("v")).alias("rv"),
                    F.reverse(id_keys).alias("ik"), F.reverse(kept.getField("i")).alias("iv"),
                    names.alias("names"))


def column_value(arr: Column, name: str) -> Column:
    """Final value of one Silver column from :func:`cell_arrays`: the last write to it
    (a value write at the column's own position or an id write from its base column),
    ``''`` when the file has the column but no cell wrote it, NULL when the file lacks it.

    A select with a lambda is compiled in small pieces. Without one, many columns make a generated
    method so long that the JVM only interprets it."""
    key = F.lit(name)
    pv = F.array_position(arr.getField("rk"), key)
    pi = F.array_position(arr.getField("ik"), key)
    return (F.when((pv > 0) & ((pi == 0) | (pv < pi)), F.element_at(arr.getField("rv"), pv.cast("int")))
            .when(pi > 0, F.element_at(arr.getField("iv"), pi.cast("int")))
            .when(F.exists(arr.getField("names"), lambda n: n == key), F.lit(""))
            .otherwise(F.lit(None).cast("string")))


def cell_map(names: Column, cells: Column) -> Column:
    """``map<column, value>`` of one row's cells, written in cell order, last write wins
    (used where the set of columns is open, e.g. summary rows)."""
    arr = cell_arrays(names, cells)
    keys = F.array_distinct(F.filter(F.concat(names, arr.getField("ik")), lambda k: k.isNotNull()))
    return F.map_from_arrays(keys, F.transform(keys, lambda k: _value_of(arr, k)))


def _value_of(arr: Column, key: Column) -> Column:
    pv = F.array_position(arr.getField("rk"), key)
    pi = F.array_position(arr.getField("ik"), key)
    return (F.when((pv > 0) & ((pi == 0) | (pv < pi)), F.element_at(arr.getField("rv"), pv.cast("int")))
            .when(pi > 0, F.element_at(arr.getField("iv"), pi.cast("int")))
            .otherwise(F.lit("")))


@functools.lru_cache(maxsize=64)
def _projection(columns: tuple[str, ...], keys: tuple[str, ...], application: str) -> list[Column]:
    arr = F.col("_a")
    body = [column_value(arr, c).alias(c) for c in columns if c not in CONTEXT_COLUMNS]
    return [*[F.col(k) for k in keys], F.col("corp"), F.col("acc_id"), F.col("acc_full"), *body]


def silver_projection(data_nodes: DataFrame, columns: list[str]) -> DataFrame:
    """Wide Silver rows (before dedup) from data nodes, keeping the node's keys."""
    with_arr = data_nodes.withColumn("_a", cell_arrays(F.col("names"), F.col("cells")))
    keys = tuple(c for c in ("file_id", "report", "path", "period_start", "fetched_at", "pos",
                             "node_path") if c in data_nodes.columns)
    return with_arr.select(*_projection(tuple(columns), keys, data_nodes.sparkSession.sparkContext.applicationId))


def add_fiscal_year(df: DataFrame, date_col: str = "date", cut_off: int | None = 11) -> DataFrame:
    """``date_parsed``, ``is_valid_date`` and ``fiscal_year`` from a text date column.

    A missing column is an error; a bad date gives NULL and the row stays.
    """
    if date_col not in df.columns:
        raise KeyError(f"{date_col} is not a column of the frame")
    d = lenient_date(F.col(f"`{date_col}`"))
    return (df.withColumn("date_parsed", d)
              .withColumn("is_valid_date", F.col("date_parsed").isNotNull())
              .withColumn("fiscal_year", fiscal_year(F.col("date_parsed"), cut_off)))


@dataclass
class ReportRun:
    """The pieces of one flattening run over one report's files."""

    nodes: DataFrame         # file rows and every visited node (materialised once)
    rejected: DataFrame      # quarantine list
    valid: DataFrame         # file rows that passed every check
    columns: list[str]       # Silver columns before the derived ones
    leaves: DataFrame        # Silver rows per data node, before dedup, with node keys

    def silver(self, cut_off: int | None = 11) -> DataFrame:
        """Deduplicated Silver rows with the derived date columns, all fiscal years."""
        return add_fiscal_year(self.leaves.select(*self.columns).dropDuplicates(self.columns),
                               cut_off=cut_off)


def report_files_of(report_files: DataFrame, report: str | None) -> DataFrame:
    df = report_files if report is None else report_files.where(F.col("report") == report)
    return T.current_files(df)


def walk_files(files: DataFrame, levels: int = 6) -> DataFrame:
    """Parse and walk report files into a materialised node table, however deep they are.

    The walk takes ``levels`` levels at a time and goes on from the nodes still open, so
    shallow files never pay for deep ones and no node is visited twice. Only a count reaches
    the driver (one job, where an emptiness test would scan partitions in growing rounds when
    nothing matches)."""
    part = materialise(T.walk(T.parse_reports(files), levels), "nodes")
    nodes = part.where("rest is null")
    while part.where("rest is not null").count():
        part = materialise(T.walk_on(part, levels), "nodes")
        nodes = nodes.unionByName(part.where("rest is null"))
    return nodes.drop("rest")


def run_report(files: DataFrame, strict: bool = False) -> ReportRun:
    """Walk, validate and project already-chosen files of one report, as :func:`run_nodes` does."""
    return run_nodes(walk_files(files), strict)


def run_nodes(nodes: DataFrame, strict: bool = False) -> ReportRun:
    """Validate and project the walked nodes of one report's files.

    ``strict`` raises before anything is returned (and so before any write) when a file
    is rejected; otherwise rejected files are left out and listed in ``rejected``.
    """
    rejected = T.quarantine(nodes)
    if strict:
        bad = rejected.limit(5).collect()
        if bad:
            raise ValueError("rejected report files: " + "; ".join(
                f"{r['path']} ({r['reason']} at '{r['node_path']}')" for r in bad))
    valid = T.files_of(nodes).join(rejected.select("file_id"), "file_id", "left_anti")
    columns = companion_columns(discover_names(valid) or {"date", "amount", "balance"})  # without files, no rows
    data = nodes.where(F.col("kind") == "data").join(
        rejected.select("file_id"), "file_id", "left_anti")
    leaves = silver_projection(data, columns)
    return ReportRun(nodes, rejected, valid, columns, leaves)


def report_silver(report_files: DataFrame, report: str, cut_off: int | None = 11,
                  strict: bool = False) -> DataFrame:
    """Silver rows of one report (``pl`` or ``gl``) from its current valid files."""
    return run_report(report_files_of(report_files, report), strict).silver(cut_off)
