"""SQL expressions for exact, null-safe arithmetic, for use with `selectExpr`."""

from __future__ import annotations


def quotient_in_hundredths(numerator: str, denominator: str) -> str:
    """Return the exact quotient of two integers or decimals in hundredths, rounded half away from zero.

    Integer division avoids the double rounding of a decimal division followed by `round`. The result
    is null if the denominator is zero.
    """
    magnitude = f"(200 * abs({numerator}) + abs({denominator})) div nullif(2 * abs({denominator}), 0)"
    return f"(if((({numerator}) < 0) = (({denominator}) < 0), 1, -1) * ({magnitude}))"


def first_finite(*values: str) -> str:
    """Return the first double that is not null, NaN or infinite."""
    finite_exprs = (
        f"if(abs({value}) < double('inf'), {value}, NULL)" for value in values
    )
    return f"coalesce({', '.join(finite_exprs)})"


def array_size_or_zero(array: str) -> str:
    """Return the array size, or 0 if the array is null."""
    return f"coalesce(array_size({array}), 0)"
