"""Date and instant parsing, fiscal years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def strict_date(s: Column) -> Column:
    """A ``yyyy-MM-dd`` string as a date; anything else (including impossible days) NULL."""
    return F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def lenient_date(s: Column) -> Column:
    """Spark's default string-to-date parse (accepts ``2025`` or ``2025-11-01 junk``)."""
    return F.try_to_date(s)


def instant(s: Column) -> Column:
    """ISO-8601 text with ``Z`` or an offset as a UTC instant; NULL when unparseable."""
    return F.try_to_timestamp(s)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def fiscal_year(d: Column, cut_off: int | Column | None = 11) -> Column:
    """``year + 1`` when the month is at or after ``cut_off``, else the year.

    ``cut_off=None`` means calendar years. NULL dates give NULL.
    """
    if cut_off is None:
        return F.year(d)
    c = cut_off if isinstance(cut_off, Column) else F.lit(cut_off)
    return (F.year(d) + F.when(F.month(d) >= c, 1).otherwise(0)).cast("int")


def year_month(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def fiscal_year_of_key(ym: Column, cut_off: int = 11) -> Column:
    """Fiscal year of a ``YYYY-MM`` key."""
    y = F.substring(ym, 1, 4).cast("int")
    m = F.substring(ym, 6, 2).cast("int")
    return (y + F.when(m >= cut_off, 1).otherwise(0)).cast("int")
