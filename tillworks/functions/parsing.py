"""SQL expressions for strictly parsing strings into typed values, for use with `selectExpr`.

Spark's built-in casts are too lenient for exported data: they accept `NaN`, `12d` or `2024` (as a date).
Each conversion here validates the format first and returns null for invalid input.
"""

from __future__ import annotations

from tillworks.functions.numbers import first_finite

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}"
_ISO_TIMESTAMP_PATTERN = _ISO_DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
_MONTH_FIRST_DATE_PATTERN = r"[0-9]{1,2}/[0-9]{1,2}/" + _YEAR_PATTERN

_INTEGER_TYPES = ("int", "bigint")


def is_numeric(sql_type: str) -> bool:
    return sql_type in (*_INTEGER_TYPES, "double") or sql_type.startswith("decimal")


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({text}, '{WHITE_SPACE}')"


def to_id(text: str, sql_type: str = "bigint") -> str:
    """Parse an ID from digits with an optional minus sign, returning null on overflow."""
    return _if_matches(text, "-?[0-9]+", f"try_cast({text} AS {sql_type})")


def to_double(text: str) -> str:
    """Parse a finite double."""
    return _if_matches(
        text, _NUMBER_PATTERN, first_finite(f"try_cast({text} AS double)")
    )


def to_decimal(text: str, sql_type: str) -> str:
    """Parse a decimal, rounding half away from zero to the type's scale and returning null on overflow."""
    # Treat tiny values as 0: rescaling `1e-999999999` exactly would take minutes for the same result.
    is_negligible = f"{text} ILIKE '%e%' AND abs(try_cast({text} AS double)) < 1e-30"
    return _if_matches(
        text,
        _NUMBER_PATTERN,
        f"try_cast(if({is_negligible}, '0', {text}) AS {sql_type})",
    )


def to_integer(text: str, sql_type: str) -> str:
    """Parse a number and truncate it toward zero, returning null on overflow."""
    integer_part = f"try_cast(substring_index({text}, '.', 1) AS {sql_type})"
    decimal_fallback = f"try_cast({to_decimal(text, 'decimal(38,19)')} AS {sql_type})"
    return _if_matches(
        text, r"[+-]?[0-9]++\.?[0-9]*+", integer_part, otherwise=decimal_fallback
    )


def to_month_first_date(text: str) -> str:
    """Parse a valid calendar date in `M/d/yyyy` format, such as `3/9/2023`."""
    return _if_matches(
        text, _MONTH_FIRST_DATE_PATTERN, f"try_to_date({text}, 'M/d/yyyy')"
    )


def convert(text: str, sql_type: str) -> str:
    """Parse a string as `sql_type`, which can be any column type used in an entity schema."""
    if sql_type == "string":
        return text
    if sql_type in _INTEGER_TYPES:
        return to_integer(text, sql_type)
    if sql_type == "double":
        return to_double(text)
    if sql_type.startswith("decimal"):
        return to_decimal(text, sql_type)
    pattern = {"date": _ISO_DATE_PATTERN, "timestamp_ntz": _ISO_TIMESTAMP_PATTERN}[
        sql_type
    ]
    return _if_matches(text, pattern, f"try_cast({text} AS {sql_type})")


def _if_matches(text: str, pattern: str, value: str, otherwise: str = "NULL") -> str:
    return rf"if({text} RLIKE r'\A{pattern}\z', {value}, {otherwise})"
