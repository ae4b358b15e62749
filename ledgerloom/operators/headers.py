"""Record headers of any shape to flat tables: one column per field, arrays kept whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import variant as V

PLACE = ("corp", "entity")


def header_fields(docs: DataFrame) -> dict[str, dict[tuple[str, ...], bool]]:
    """Per ``entity``, the path of every field that some record's ``doc`` has outside its
    arrays, and whether it only ever holds arrays. One pass per level of nesting; only the
    distinct names reach the driver."""
    found: dict[str, dict[tuple[str, ...], bool]] = {}
    value = F.col("doc")
    other = ~V.is_object(value) & ~V.is_json_null(value)
    level = docs.select("entity", F.array().cast("array<string>").alias("path"), "doc")
    deeper = True
    while deeper:
        level = (level.select("entity", "path", F.explode(F.try_variant_get("doc", "$", "map<string, variant>"))
                              .alias("key", "doc"))
                 .select("entity", F.concat("path", F.array("key")).alias("path"), "doc"))
        kinds = level.groupBy("entity", "path").agg(
            F.bool_or(V.is_object(value)).alias("nested"), F.bool_or(other & V.is_array(value)).alias("array"),
            F.bool_or(other & ~V.is_array(value)).alias("plain")).collect()
        for r in kinds:
            if r["array"] or r["plain"] or not r["nested"]:
                found.setdefault(r["entity"], {})[tuple(r["path"])] = r["array"] and not r["plain"]
        deeper = any(r["nested"] for r in kinds)
        level = level.where(V.is_object(value))
    return found


def _value(path: tuple[str, ...], array: bool) -> Column:
    value = V.get(F.col("doc"), *path)
    return V.as_array(value) if array else F.when(~V.is_object(value), V.get_str(F.col("doc"), *path))


def flat_headers(docs: DataFrame, fields: dict[tuple[str, ...], bool]) -> DataFrame:
    """One row per record: ``corp``, ``entity`` and a column per field, named by its path joined
    with ``_``. Arrays stay arrays; other values are text as given; absent fields and JSON null
    are NULL. Fields whose names differ in nothing but case share a column, which takes the
    first that has a value; a field named like a place column gets the prefix ``header_``."""
    columns: dict[str, tuple[str, list[tuple[str, ...]]]] = {}
    for path in sorted(fields):
        name = "_".join(path)
        name = f"header_{name}" if name.lower() in PLACE else name
        columns.setdefault(name.lower(), (name, []))[1].append(path)
    return docs.select(*PLACE, *[
        F.coalesce(*[_value(p, all(fields[q] for q in paths)) for p in paths]).alias(name)
        for name, paths in columns.values()])


def header_summary(headers: DataFrame, text: list[str], money: list[str], counted: list[str]) -> DataFrame:
    """The chosen columns of a flat header table: ``text`` as it is, ``money`` as decimals, and
    the number of elements of the ``counted`` arrays. A column the table lacks is NULL, or 0."""
    def column(name: str) -> Column:
        return F.col(f"`{name}`") if name in headers.columns else F.lit(None).cast("string")

    arrays = {f.name for f in headers.schema if f.dataType.typeName() == "array"}
    return headers.select(
        *PLACE, *[column(c).alias(c) for c in text],
        *[column(c).try_cast("decimal(18,2)").alias(c) for c in money],
        *[(F.coalesce(F.size(column(c) if c in arrays else V.as_array(F.try_parse_json(column(c)))), F.lit(0)))
          .cast("int").alias(f"{c}_count") for c in counted])
