"""Report documents to a table of visited nodes, with structural validation.

A report is ``{Columns: {Column: [{ColTitle}]}, Rows?: {Row?: [Node]}}`` where a node is a
Data leaf (``ColData`` cells) or a Section (``Header``, ``Rows``, ``Summary``). The tree is
walked entirely inside Spark: each document is parsed once to VARIANT, then the same step
is applied a few times. A step classifies every open node and replaces it by its
finished self plus its open children, so the whole walk is one scan and a chain of
generators with no shuffle and no Python workers. Nodes still open after the last step keep
their subtree in ``rest``, from which the walk goes on.

Node types, first match wins (absent/``null``/empty are told apart as the rules need):

* ``data``: ``type`` is ``Data`` with a non-empty ``ColData`` list;
* ``summary_only``: a Section with neither ``Header`` nor ``Rows``;
* ``category_end``: a Section without ``Header`` whose ``Rows`` or ``Rows.Row`` is empty;
* ``parent_data``: a Section without ``Header`` holding its parent account's own postings;
* ``account``: a Section whose first header cell carries an ``id``;
* ``unspecified``: a Section headed exactly ``Not Specified`` (its subtree is skipped);
* ``category``: any other headed Section;
* ``invalid``: one of twenty presence, type and content checks failed.

Only ``account``, ``category`` and ``parent_data`` nodes are descended into.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import variant as V
from ..functions.text import normalise_title
from ..sources.tables import spread

DESCEND = ("account", "category", "parent_data")
NODE_KINDS = ("data", "account", "category", "parent_data", "summary_only",
              "category_end", "unspecified", "invalid")
NODE_COLUMNS = ("pos", "node_path", "depth", "kind", "err", "acc_id", "acc_full", "cells", "hval", "rest")
CELLS = "array<struct<v:string,i:string,obj:boolean,has:boolean>>"
# What the walk needs of a node; a part that is absent or of another type is NULL.
NODE_PARTS = ("struct<type:string,ColData:array<struct<value:variant,id:string>>,"
              "Header:struct<ColData:array<struct<value:variant,id:variant>>>,Rows:struct<Row:array<variant>>,"
              "Summary:struct<ColData:array<struct<value:variant,id:string>>>>")


def current_files(report_files: DataFrame) -> DataFrame:
    """The current landing of each path: latest ``fetched_at``, ties by larger ``file_id``.

    The winner is found on the narrow key columns only and joined back by ``file_id``,
    so payloads are never shuffled for the choice (AQE broadcasts the small winner list). The
    chosen files are then dealt over all tasks, as walking them costs far more than moving them and
    a table's row groups may hold very different numbers of long files.
    """
    winners = (report_files
               .groupBy("path")
               .agg(F.max_by("file_id", F.struct("fetched_at", "file_id")).alias("file_id"))
               .select("file_id"))
    tasks = 2 * report_files.sparkSession.sparkContext.defaultParallelism
    return spread(report_files.join(winners, "file_id", "left_semi"), "file_id", default=tasks)


def parse_reports(files: DataFrame) -> DataFrame:
    """Parse payloads and apply the file-level checks.

    Adds ``doc`` (VARIANT), ``names`` (normalised column titles in file order), ``ncols``
    and ``file_reason``: ``empty``, ``invalid_json``, ``no_columns`` or ``type`` (a
    top-level ``Rows`` of the wrong shape); NULL when the file passes.
    """
    doc = F.try_parse_json("payload")
    cols = V.as_array(V.get(F.col("doc"), "Columns", "Column"))
    bad_cols = cols.isNull() | F.exists(
        cols, lambda c: ~V.is_object(c) | V.get_str(c, "ColTitle").isNull())
    rows = V.get(F.col("doc"), "Rows")
    row = V.get(F.col("doc"), "Rows", type_="struct<Row:variant>").getField("Row")
    # A file whose rows are a list is fine; only the others are looked at closely.
    top_bad = V.get(F.col("doc"), "Rows", "Row", type_="array<struct<>>").isNull() & (
        (V.is_truthy(rows) & ~V.is_object(rows))
        | (V.is_object(rows) & V.is_truthy(row) & ~V.is_array(row)))
    return (files
            .withColumn("doc", doc)
            .withColumn("file_reason",
                        F.when(F.trim(F.coalesce("payload", F.lit(""))) == "", F.lit("empty"))
                        .when(F.col("doc").isNull(), F.lit("invalid_json"))
                        .when(bad_cols, F.lit("no_columns"))
                        .when(top_bad, F.lit("type")))
            .withColumn("names", F.when(~bad_cols, F.transform(
                cols, lambda c: normalise_title(V.get_str(c, "ColTitle")))))
            .withColumn("ncols", F.size("names")))


def _classify(n: Column, parts: Column) -> Column:
    """Node type or ``invalid:<class>`` for one node, following the checks in order.

    ``parts`` is the node as ``NODE_PARTS``. The node itself is only asked about a part that is
    NULL there, to tell an absent one from one of the wrong type: taking a part out of a VARIANT
    copies all that lies beneath it."""
    typ, coldata = parts.getField("type"), parts.getField("ColData")
    header, rows = parts.getField("Header"), parts.getField("Rows")
    hcd, children = header.getField("ColData"), rows.getField("Row")
    h0 = F.get(hcd, 0)
    bad = {k: F.lit("invalid:" + k) for k in ("presence", "type", "content", "not_object")}

    def lacking(*keys: str) -> Column:
        return F.when(V.present(n, *keys), bad["type"]).otherwise(bad["presence"])

    no_header = (F.when(rows.isNull(), F.when(V.present(n, "Rows"), bad["type"]).otherwise(F.lit("summary_only")))
                 .when(children.isNull(),
                       F.when(F.to_json(V.get(n, "Rows")) == "{}", F.lit("category_end"))
                       .otherwise(lacking("Rows", "Row")))
                 .when(F.size(children) == 0, F.lit("category_end"))
                 .otherwise(F.lit("parent_data")))
    return (F.when(parts.isNull(), bad["not_object"])
            .when((typ == "") | (typ.isNull() & ~V.present(n, "type")), bad["presence"])
            .when(typ == "Data",
                  F.when(coldata.isNull(), lacking("ColData"))
                  .when(F.size(coldata) == 0, bad["content"])
                  .otherwise(F.lit("data")))
            .when(typ.isNull() | (typ != "Section"), bad["content"])
            .when(parts.getField("Summary").getField("ColData").isNull() & ~V.is_truthy(V.get(n, "Summary")),
                  bad["presence"])
            .when(header.isNull(), F.when(V.present(n, "Header"), bad["type"]).otherwise(no_header))
            .when(hcd.isNull(), lacking("Header", "ColData"))
            .when(F.size(hcd) == 0, bad["content"])
            .when(rows.isNull(), lacking("Rows"))
            .when(children.isNull(), lacking("Rows", "Row"))
            .when(F.size(children) == 0, bad["content"])
            .when(h0.isNull(), bad["type"])
            .when(~V.is_truthy(h0.getField("value")), bad["presence"])
            .when(V.is_truthy(h0.getField("id")), F.lit("account"))
            .when(F.coalesce(V.get_str(h0.getField("value")) == "Not Specified", F.lit(False)),
                  F.lit("unspecified"))
            .otherwise(F.lit("category")))


@functools.lru_cache(maxsize=64)
def _step_columns(carry: tuple[str, ...], application: str) -> tuple[list[Column], list[Column], list[Column]]:
    """The three select lists of one walk step (built once per column layout and session;
    Columns are unresolved expressions, so they apply to every step's DataFrame)."""
    s, parts = F.col("s"), F.col("parts")
    n = s.getField("node")
    is_open = s.getField("open")
    header0 = F.get(parts.getField("Header").getField("ColData"), 0)
    opening = [*[F.col(c) for c in carry], s, F.when(is_open, V.get(n, type_=NODE_PARTS)).alias("parts")]
    first = [*[F.col(c) for c in carry], s, parts,
             F.when(is_open, _classify(n, parts)).alias("k"),
             # Also keeps this select out of one long generated method, which the JVM would only interpret.
             F.transform(F.when(parts.getField("type") == "Data", parts.getField("ColData"))
                         .otherwise(parts.getField("Summary").getField("ColData")), plain_cell).alias("cells"),
             V.get_str(header0.getField("id")).alias("h_id"),
             V.get_str(header0.getField("value")).alias("h_val")]
    k = F.col("k")
    invalid = k.startswith("invalid:")
    kind = F.when(invalid, F.lit("invalid")).otherwise(k)
    err = F.when(invalid, F.substring(k, 9, 20))
    is_account = k == "account"
    own_acc_id = F.when(is_account, F.col("h_id")).otherwise(s.getField("acc_id"))
    own_acc_full = F.when(is_account, F.col("h_val")).otherwise(s.getField("acc_full"))
    finished = F.struct(
        s.getField("pos").alias("pos"), F.lit(None).cast("variant").alias("node"),
        own_acc_id.alias("acc_id"), own_acc_full.alias("acc_full"),
        F.lit(False).alias("open"), kind.alias("kind"), err.alias("err"),
        F.when(~invalid, F.col("cells")).alias("cells"), F.col("h_val").alias("hval"))
    opened = F.transform(parts.getField("Rows").getField("Row"), lambda c, i: F.struct(
        F.concat(s.getField("pos"), F.array((i + 1).cast("int"))).alias("pos"),
        c.alias("node"), own_acc_id.alias("acc_id"), own_acc_full.alias("acc_full"),
        F.lit(True).alias("open"), F.lit(None).cast("string").alias("kind"),
        F.lit(None).cast("string").alias("err"),
        F.lit(None).cast(CELLS).alias("cells"),
        F.lit(None).cast("string").alias("hval")))
    out = (F.when(k.isin(*DESCEND), F.concat(F.array(finished), opened))
           .when(k.isNotNull(), F.array(finished))
           .otherwise(F.array(s)))
    second = [*[F.col(c) for c in carry], F.explode(out).alias("s")]
    return opening, first, second


def _step(df: DataFrame, carry: list[str]) -> DataFrame:
    """One level of the walk: finish every open node and open its children.

    The node's parts are taken out of it once, in a projection of their own, and its type
    is told from them; the generator only assembles the finished row and the child rows."""
    for columns in _step_columns(tuple(carry), df.sparkSession.sparkContext.applicationId):
        df = df.select(*columns)
    return df


def _state(pos: Column, node: Column, kind: Column, is_open: bool,
           acc_id: Column | None = None, acc_full: Column | None = None) -> Column:
    none = F.lit(None).cast("string")
    return F.struct(
        pos.alias("pos"), node.alias("node"),
        (none if acc_id is None else acc_id).alias("acc_id"),
        (none if acc_full is None else acc_full).alias("acc_full"),
        F.lit(is_open).alias("open"), kind.alias("kind"),
        F.lit(None).cast("string").alias("err"),
        F.lit(None).cast(CELLS).alias("cells"),
        F.lit(None).cast("string").alias("hval"))


def walk(parsed: DataFrame, levels: int = 6) -> DataFrame:
    """Every file as one ``kind = 'file'`` row, plus all visited nodes of parseable files.

    One row per node: the file's columns plus ``pos`` (1-based positions through the
    successive ``Row`` lists; empty for the file row), ``node_path`` (``pos`` joined by
    '.'), ``depth``, ``kind``, ``err`` (error class of an invalid node), ``acc_id`` and
    ``acc_full`` (for an account its own, otherwise the nearest account above),
    ``cells`` (``ColData`` of a data node, ``Summary.ColData`` of a section) and
    ``hval`` (first header value). ``rest`` is NULL but for nodes below the first ``levels``:
    they have no ``kind`` yet, and :func:`walk_on` continues from them.
    """
    carry = [c for c in parsed.columns if c not in ("doc", "payload")]
    top = V.get(F.col("doc"), "Rows", "Row", type_="array<variant>")
    file_row = _state(F.array().cast("array<int>"), F.lit(None).cast("variant"),
                      F.lit("file"), False)
    level0 = F.concat(F.array(file_row), F.transform(
        F.when(F.col("doc").isNotNull(), F.coalesce(top, F.array().cast("array<variant>")))
        .otherwise(F.array().cast("array<variant>")),
        lambda c, i: _state(F.array((i + 1).cast("int")), c,
                            F.lit(None).cast("string"), True)))
    return _walk(parsed.select(*carry, F.explode(level0).alias("s")), carry, levels)


def walk_on(nodes: DataFrame, levels: int = 6) -> DataFrame:
    """Continue a walk from its open nodes (``rest`` set), by ``levels`` more."""
    carry = [c for c in nodes.columns if c not in NODE_COLUMNS]
    start = _state(F.col("pos"), F.col("rest"), F.lit(None).cast("string"), True,
                   F.col("acc_id"), F.col("acc_full"))
    return _walk(nodes.where("rest is not null").select(*carry, start.alias("s")), carry, levels)


def _walk(df: DataFrame, carry: list[str], levels: int) -> DataFrame:
    for _ in range(levels):
        df = _step(df, carry)
    s = F.col("s")
    return df.select(
        *carry,
        s.getField("pos").alias("pos"),
        F.array_join(s.getField("pos"), ".").alias("node_path"),
        F.size(s.getField("pos")).alias("depth"),
        s.getField("kind").alias("kind"), s.getField("err").alias("err"),
        s.getField("acc_id").alias("acc_id"), s.getField("acc_full").alias("acc_full"),
        s.getField("cells").alias("cells"),
        s.getField("hval").alias("hval"),
        F.when(s.getField("open"), s.getField("node")).alias("rest"))


def plain_cell(c: Column) -> Column:
    """A cell of ``NODE_PARTS`` as ``struct<v, i, obj, has>``: its value (``''`` when absent, NULL
    for JSON null, else its text), its non-empty id, whether it is an object and whether it has
    a ``value`` key."""
    value, i = c.getField("value"), c.getField("id")
    return F.struct(F.when(value.isNull(), F.lit("")).otherwise(V.get_str(value)).alias("v"),
                    F.when(i != "", i).alias("i"), c.isNotNull().alias("obj"), value.isNotNull().alias("has"))


def files_of(nodes: DataFrame) -> DataFrame:
    """The file rows of a walk: one per file with its file-level columns."""
    return nodes.where(F.col("kind") == "file").drop(*NODE_COLUMNS)


def visited(nodes: DataFrame) -> DataFrame:
    """The node rows of a walk (file rows left out)."""
    return nodes.where(F.col("kind") != "file")


def data_fault(cells: Column, ncols: Column, acc_id: Column) -> Column:
    """Why a data node cannot become a row: a cell beyond the columns or not an object
    (whichever comes first), else no account above it; NULL when it is fine."""
    first_non_object = F.array_position(cells.getField("obj"), False)
    return (F.when((first_non_object > 0) & (first_non_object <= ncols), F.lit("not_object"))
            .when(F.size(cells) > ncols, F.lit("too_many_cells"))
            .when(acc_id.isNull(), F.lit("orphan_data")))


def node_faults(nodes: DataFrame) -> DataFrame:
    """Every visited node that rejects its file, with its reason."""
    fault = F.when(F.col("kind") == "invalid", F.col("err")).when(
        F.col("kind") == "data", data_fault(F.col("cells"), F.col("ncols"), F.col("acc_id")))
    return (nodes.withColumn("reason", fault)
            .where(F.col("reason").isNotNull())
            .select("file_id", "pos", "node_path", "reason"))


def quarantine(nodes: DataFrame) -> DataFrame:
    """Rejected files with the first reason: file-level, else the first faulty node in
    document order (``node_path`` '' for file-level reasons)."""
    first_node = (node_faults(visited(nodes))
                  .groupBy("file_id")
                  .agg(F.min_by(F.struct("reason", "node_path"), "pos").alias("f")))
    files = files_of(nodes).select("file_id", "path", "corp", "report", "file_reason")
    return (files.join(first_node, "file_id", "left")
            .where(F.col("file_reason").isNotNull() | F.col("f").isNotNull())
            .select("file_id", "path", "corp", "report",
                    F.coalesce("file_reason", F.col("f.reason")).alias("reason"),
                    F.when(F.col("file_reason").isNotNull(), F.lit(""))
                    .otherwise(F.col("f.node_path")).alias("node_path")))


def node_census(nodes: DataFrame) -> DataFrame:
    """Per parseable file, the number of visited nodes of each type."""
    counts = (visited(nodes).groupBy("file_id")
              .agg(*[F.count_if(F.col("kind") == k).alias(k) for k in NODE_KINDS]))
    files = (files_of(nodes)
             .where(~F.coalesce(F.col("file_reason"), F.lit("")).isin("empty", "invalid_json"))
             .select("file_id", "corp", "report"))
    return (files.join(counts, "file_id", "left")
            .select("file_id", "corp", "report",
                    *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in NODE_KINDS]))
