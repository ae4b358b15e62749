"""Load calendars and fiscal years.

Every calendar is generated per company row with ``sequence`` and ``explode``: no join,
no driver loop, and the output grows only with the number of companies and periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import fiscal_year


def _fy_start(year: Column | int, cut_off: Column | int) -> Column:
    """First day of fiscal year ``year``: day 1 of month ``cut_off`` of the year before
    (of the same year when ``cut_off`` is 1, so fiscal year Y is calendar year Y-1)."""
    y = year if isinstance(year, Column) else F.lit(year)
    c = cut_off if isinstance(cut_off, Column) else F.lit(cut_off)
    return F.make_date(y - 1, c, F.lit(1))


def quarter_slices(companies: DataFrame, first: dt.date, last: dt.date,
                   company_col: str = "corp") -> DataFrame:
    """One row per company and calendar quarter starting from ``first`` to ``last``."""
    starts = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 3 MONTHS"))
    return (companies.select(company_col, F.explode(starts).alias("period_start"))
            .withColumn("period_end", F.last_day(F.add_months("period_start", 2))))


def period_calendar(companies: DataFrame, scope: list[int], as_of: dt.date,
                    cut_off: int = 11, company_col: str = "corp") -> DataFrame:
    """Quarter slices needed to load the scope's fiscal years: every calendar quarter
    overlapping a scope year (so a lead-in quarter wherever a year starts mid-quarter)
    that has started on or before ``as_of``. Columns ``company, start, end``."""
    ranges = F.array(*[F.struct(_fy_start(y, cut_off).alias("s"),
                                F.date_sub(_fy_start(y + 1, cut_off), 1).alias("e"))
                       for y in sorted(set(scope))])
    quarters = F.array_distinct(F.flatten(F.transform(ranges, lambda r: F.sequence(
        F.trunc(r.getField("s"), "quarter"), F.trunc(r.getField("e"), "quarter"),
        F.expr("INTERVAL 3 MONTHS")))))
    return (companies.select(F.col(company_col).alias("company"),
                             F.explode(quarters).alias("start"))
            .where(F.col("start") <= F.lit(as_of))
            .withColumn("end", F.last_day(F.add_months("start", 2)))
            .select("company", "start", "end"))


_GRAIN_STEP = {"day": "INTERVAL 1 DAY", "month": "INTERVAL 1 MONTH",
               "quarter": "INTERVAL 3 MONTHS", "year": "INTERVAL 1 YEAR"}
_GRAIN_TRUNC = {"day": "day", "month": "month", "quarter": "quarter", "year": "year"}


def period_calendar_grain(companies: DataFrame, dataset: str, years: list[int],
                          grain: str = "month", start_month: int = 11,
                          company_col: str = "corp") -> DataFrame:
    """Load periods at a grain (day, month, quarter or year) covering the fiscal years,
    each with the fiscal year of its start. Periods are clipped to the fiscal range."""
    if grain not in _GRAIN_STEP:
        raise ValueError(f"unknown grain {grain!r}")
    lo = _fy_start(min(years), start_month)
    hi = F.date_sub(_fy_start(max(years) + 1, start_month), 1)
    step = F.expr(_GRAIN_STEP[grain])
    starts = F.sequence(F.trunc(lo, _GRAIN_TRUNC[grain]) if grain != "day" else lo, hi, step)
    period_start = F.greatest(F.col("p"), lo)
    if grain == "day":
        period_end = F.col("p")
    else:
        period_end = F.least(F.date_sub(F.add_months(F.col("p"), {"month": 1, "quarter": 3,
                                                                  "year": 12}[grain]), 1), hi)
    return (companies.select(F.col(company_col).alias("company"), F.explode(starts).alias("p"))
            .select("company", F.lit(dataset).alias("dataset"),
                    period_start.alias("period_start"), period_end.alias("period_end"))
            .withColumn("fiscal_year", fiscal_year(F.col("period_start"), start_month)))


def company_fiscal_years(companies: DataFrame, years: list[int], default_cut_off: int = 11,
                         company_col: str = "corp", cut_off_col: str = "fiscal_cutoff") -> DataFrame:
    """Fiscal-year boundaries per company from its own cut-off month (default when NULL)."""
    c = F.coalesce(F.col(cut_off_col), F.lit(default_cut_off)).cast("int")
    return (companies.select(F.col(company_col).alias("corp"), c.alias("cutoff"),
                             F.explode(F.array(*[F.lit(y) for y in years])).alias("fiscal_year"))
            .select("corp", F.col("fiscal_year").cast("int"), "cutoff",
                    _fy_start(F.col("fiscal_year"), F.col("cutoff")).alias("start"),
                    F.date_sub(_fy_start(F.col("fiscal_year") + 1, F.col("cutoff")), 1).alias("end")))


def joined_ranges(slices: DataFrame, keys: list[str], cut_off: int = 11) -> DataFrame:
    """Quarters (``period_start``, ``period_end``) that follow each other without a gap, joined
    into the longest possible ranges per ``keys``, each with its number of ``slices``."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("period_start"))
    run = F.add_months("period_start", -3 * place)  # equal for quarters in a row
    return (slices.withColumn("run", run).groupBy(*keys, "run")
            .agg(F.min("period_start").alias("period_start"), F.max("period_end").alias("period_end"),
                 F.count(F.lit(1)).alias("slices"))
            .select(*keys, "period_start", "period_end",
                    fiscal_year(F.col("period_start"), cut_off).alias("fiscal_year"),
                    F.lit("custom").alias("period_grain"), "slices"))
