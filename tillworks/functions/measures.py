"""Arithmetic for monetary amounts and measures, with the null handling shared by all reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.numbers import quotient_in_hundredths
from tillworks.schemas import MONEY, MONEY_TOTAL

TAX_RATE = Decimal("0.13")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts exactly to the cent, with the same null handling as `total`."""
    return total(amount).cast(MONEY_TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(amount: Column | str) -> Column:
    """Return the unrounded mean of the non-null amounts. Spark's `avg` would round a decimal mean."""
    return safe_divide(F.sum(amount), F.count(amount))


def rounded_quotient(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions exactly and round to two decimal places, half away from zero."""
    return F.expr(
        f"try_cast({quotient_in_hundredths(numerator, denominator)} * 0.01 AS {MONEY})"
    )


def apply_rate(amount: Column, rate: Decimal | Column, sql_type: str = MONEY) -> Column:
    """Multiply an amount by a tax, discount or margin rate and round to cents, half away from zero."""
    return (amount * F.lit(rate)).try_cast(sql_type)
