"""Date parts of store-local TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month labels used in the monthly store report.
SPANISH_MONTHS = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)


def weekday_name(date_col: Column | str) -> Column:
    return F.date_format(date_col, "EEEE")


def month_name(date_col: Column | str) -> Column:
    return F.date_format(date_col, "MMMM")


def spanish_month_name(month: Column) -> Column:
    return F.get(F.lit(list(SPANISH_MONTHS)), month - 1)


def month_index(timestamp: Column | str) -> Column:
    """Return a sequential month index for calendar month differences that ignore the day."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def ntz_to_unix_micros(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to epoch microseconds comparable with `unix_micros`."""
    return F.timestamp_diff(
        "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp
    )
