"""Jobs over the company list: load calendars and fiscal-year boundaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import periods as P
from ..sources.tables import read_table


def period_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Quarter slices per company for fiscal years 2025-2026 as of 2026-05-10."""
    return P.period_calendar(read_table(spark, root, "company_realms"), [2025, 2026],
                             dt.date(2026, 5, 10), cut_off=11)


def period_calendar_grain(spark: SparkSession, root: str) -> DataFrame:
    """Monthly profit-and-loss load periods per company for fiscal years 2025-2026."""
    return P.period_calendar_grain(read_table(spark, root, "company_realms"), "pl", [2025, 2026],
                                   grain="month", start_month=11)


def company_fiscal_years(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal-year boundaries 2023-2026 per company from its own cut-off month."""
    return P.company_fiscal_years(read_table(spark, root, "company_realms"), [2023, 2024, 2025, 2026])
