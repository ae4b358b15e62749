"""Typed access to semi-structured JSON held as Spark VARIANT values.

``try_variant_get(v, path, 'variant')`` is SQL NULL only when the path is absent, while a
JSON ``null`` comes back as a variant null; casting to ``struct<>`` succeeds only for
objects and to ``array<variant>`` only for arrays. These helpers name those tests so the
structural rules read like the rules themselves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_path(*keys: str) -> str:
    """JSON path for a chain of object keys, quoted so any key name is safe."""
    return "$" + "".join("['" + k.replace("'", "\\'") + "']" for k in keys)


def get(v: Column, *keys: str, type_: str = "variant") -> Column:
    """Value under ``keys`` cast to ``type_``; NULL when absent or not castable."""
    return F.try_variant_get(v, key_path(*keys), type_)


def get_str(v: Column, *keys: str) -> Column:
    return get(v, *keys, type_="string")


def present(v: Column, *keys: str) -> Column:
    """True when the key path exists, even with a JSON null value."""
    return get(v, *keys).isNotNull()


def is_json_null(v: Column) -> Column:
    """True for a JSON null (not for an absent value, which is SQL NULL)."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def as_array(v: Column) -> Column:
    """``array<variant>`` when ``v`` is a JSON array, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_array(v: Column) -> Column:
    return as_array(v).isNotNull()


def is_truthy(v: Column) -> Column:
    """Python truthiness of a JSON value: not absent, null, empty, zero or false."""
    fields, items = F.try_variant_get(v, "$", "map<string, variant>"), as_array(v)
    # Only plain values are turned into text, never a whole object or array.
    return F.coalesce(
        F.when(fields.isNotNull(), F.size(fields) > 0).when(items.isNotNull(), F.size(items) > 0)
        .otherwise(~is_json_null(v) & ~F.to_json(v).isin('""', "false", "0", "0.0")), F.lit(False))
