"""SQL expressions for parsing JSON messages field by field, for use with `selectExpr`.

Fields are parsed as VARIANT. Unlike parsing with a typed schema, this distinguishes a missing field
from an explicit null, `true` from `"true"`, and an invalid field from a malformed message. It also
preserves the precision of amounts, since they are never converted to double.
"""

from __future__ import annotations

from collections.abc import Iterable

from tillworks.functions import parsing

_END_MARKER = "end_of_text"


def parse(json_text: str, fields: Iterable[str]) -> str:
    """Parse the given fields from a JSON string. Pass the result to `complete_object_or_null`.

    Single quotes are allowed, and duplicate keys resolve to the last value. For nested fields, this
    requires `session.REQUIRED_SETTINGS`.
    """
    fields_ddl = ", ".join(f"`{name}` variant" for name in [*fields, _END_MARKER])
    # `from_json` ignores content after the first value. Wrap it in an array with an end marker to force a full parse.
    wrapped_json = f"""concat('[', {json_text}, ',{{"{_END_MARKER}":"', md5({json_text}), '"}}]')"""
    return f"from_json({wrapped_json}, 'array<struct<{fields_ddl}>>')"


def complete_object_or_null(parsed: str, json_text: str) -> str:
    """Return the parsed struct if the input was exactly one complete JSON object, otherwise null."""
    # The input cannot contain its own hash, so it cannot spoof the end marker.
    return f"if(size({parsed}) = 2 AND string({parsed}[1].{_END_MARKER}) = md5({json_text}), {parsed}[0], NULL)"


def field_count(json_text: str) -> str:
    """Count the distinct top-level fields of a JSON object."""
    # `json_object_keys` is faster but fails on an unquoted NaN, which some producers emit and `from_json` accepts.
    keys = f"coalesce(json_object_keys({json_text}), map_keys(from_json({json_text}, 'map<string,string>')))"
    return f"size(array_distinct({keys}))"


def is_present(value: str) -> str:
    """Check whether the field is present, even as an explicit null."""
    return f"({value} IS NOT NULL)"


def is_true(value: str) -> str:
    """Check whether the field is the JSON boolean `true`."""
    return f"(to_json({value}) <=> 'true')"


def text(value: str) -> str:
    """Return strings unquoted and other values as JSON, or null if the field is null or missing."""
    return f"cast({value} AS string)"


def to_id(value: str, sql_type: str = "bigint") -> str:
    """Parse an ID from a JSON integer or a quoted integer."""
    quoted_id = f"if(schema_of_variant({value}) = 'STRING', {parsing.to_id(text(value), sql_type)}, NULL)"
    return f"coalesce({unquoted_integer(value, sql_type)}, {quoted_id})"


def unquoted_integer(value: str, sql_type: str = "bigint") -> str:
    """Cast a JSON integer to `sql_type`. Other values, including quoted integers, become null."""
    return f"if(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS {sql_type}), NULL)"


def strict_cast(value: str, sql_type: str) -> str:
    """Cast a JSON string, finite number or integer if it matches `sql_type`, otherwise return null."""
    if sql_type == "string":
        return f"if(schema_of_variant({value}) = 'STRING', {text(value)}, NULL)"
    return (
        parsing.to_double(f"to_json({value})")
        if sql_type == "double"
        else unquoted_integer(value, sql_type)
    )
