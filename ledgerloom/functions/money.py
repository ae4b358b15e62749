"""Exact money: decimals, never doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATE = "decimal(18,6)"


def money(c: Column) -> Column:
    """Text or number as ``decimal(18,2)``; blank or non-numeric gives NULL."""
    return (c).try_cast(MONEY)


def money_or_zero(c: Column) -> Column:
    return F.coalesce(money(c), F.lit(0).cast(MONEY))


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def sum_money(c: Column) -> Column:
    """Sum of decimals that is 0.00 (not NULL) when every input is NULL."""
    return F.coalesce(F.sum(c), zero()).cast(MONEY)


def round_cents(c: Column) -> Column:
    """Round half away from zero to cents."""
    return F.round(c, 2).cast(MONEY)


def share_of(amount: Column, part: Column, total: Column) -> Column:
    """``amount * part / total`` in cents, half away from zero, by whole numbers only (a
    decimal quotient would be rounded twice)."""
    cents = (F.abs(amount) * 100).cast("decimal(20,0)")
    whole = F.call_function("div", 2 * cents * part.cast("decimal(12,0)") + total.cast("decimal(12,0)"),
                            2 * total.cast("decimal(12,0)"))
    return (F.signum(amount).cast("int") * whole.cast("decimal(18,0)") / 100).cast(MONEY)


def signed_share(amount: Column, part: Column, total: Column) -> Column:
    """``amount * part / total`` in cents, half away from zero, for money of any sign."""
    def cents(c: Column) -> Column:
        return (F.abs(c) * 100).cast("decimal(18,0)")

    whole = F.call_function("div", 2 * cents(amount) * cents(part) + cents(total), 2 * cents(total))
    sign = (F.signum(amount) * F.signum(part) * F.signum(total)).cast("int")
    return (sign * whole.cast("decimal(18,0)") / 100).cast(MONEY)
