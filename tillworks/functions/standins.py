"""Deterministic synthetic values for attributes missing from the source data.

Each value is derived from a hash of the seed, attribute name and record key. It doesn't depend on row order or
partitioning, so task retries and reruns generate the same values.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# Use reserved domains so that synthetic addresses never reach a real mailbox.
EMAIL_DOMAINS = ("mail.example", "post.example", "inbox.example", "letters.example")
DEFAULT_REGISTRATION_DATE = date(2020, 1, 1)


def draw(key: str, attribute: str, low: int, high: int, seed: int) -> Column:
    """Generate a deterministic pseudorandom integer between `low` and `high`, inclusive."""
    digest = f"md5(concat('{seed}:{attribute}:', {key}))"
    return F.expr(
        f"{low} + cast(conv(left({digest}, 15), 16, 10) AS bigint) % {high - low + 1}"
    )


def stock(key: str, seed: int) -> Column:
    return draw(key, "stock", 50, 500, seed).cast("int")


def age(key: str, seed: int) -> Column:
    return draw(key, "age", 25, 65, seed).cast("int")


def phone(key: str, seed: int) -> Column:
    number = draw(key, "phone", 2_000_000_000, 9_999_999_999, seed)
    return F.concat(F.lit("+1"), number.cast("string"))


def email_domain(key: str, seed: int) -> Column:
    domain_index = draw(key, "domain", 1, len(EMAIL_DOMAINS), seed)
    return F.element_at(F.lit(list(EMAIL_DOMAINS)), domain_index.cast("int"))


def registration_date(key: str, first_order_date: str, seed: int) -> Column:
    """Generate a date 30 to 365 days before the first order, or use the default date if there is no order."""
    days_before = draw(key, "registration", 30, 365, seed).cast("int")
    return F.coalesce(
        F.date_sub(first_order_date, days_before), F.lit(DEFAULT_REGISTRATION_DATE)
    )


def opening_hours_time(key: str, date_col: str, seed: int) -> Column:
    """Generate a timestamp between 08:00:00 and 20:59:59 on the given date."""
    seconds = draw(key, "time", 8 * 3600, 21 * 3600 - 1, seed)
    return F.timestamp_add("SECOND", seconds, F.col(date_col).cast("timestamp_ntz"))


def header_discount_rate(key: str, seed: int) -> Column:
    """Generate a discount rate from 0 to 2%, in steps of one basis point."""
    return draw(key, "discount", 0, 200, seed).cast("decimal(3,0)") * F.lit(
        Decimal("0.0001")
    )
