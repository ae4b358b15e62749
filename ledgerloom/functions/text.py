"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_title(t: Column) -> Column:
    """Report column title to a Silver column name: blanks and '/' become '_', lower case.

    No trimming, so a trailing blank survives as a trailing '_'.
    """
    return F.lower(F.translate(t, " /", "__"))


def prefixed(prefix: Column, value: Column, sep: str = "") -> Column:
    """``prefix + sep + value``; NULL stays NULL."""
    if sep:
        return F.when(value.isNotNull(), F.concat(prefix, F.lit(sep), value))
    return F.concat(prefix, value)
