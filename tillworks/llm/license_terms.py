"""Licence usage levels and evaluation of licence expressions such as `MIT OR (A AND B WITH C)`."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum


class UsageLevel(IntEnum):
    """The permitted use of a text, ordered from most to least restrictive."""

    RESERVED = 0
    UNKNOWN = 1
    NON_COMMERCIAL = 2
    NO_DERIVATIVES = 3
    COPYLEFT = 4
    WEAK_COPYLEFT = 5
    PERMISSIVE = 6
    PUBLIC_DOMAIN = 7


# Licence families by label prefix. The longest matching prefix takes precedence.
_FAMILIES = {
    UsageLevel.RESERVED: ("all-rights-reserved",),
    UsageLevel.NON_COMMERCIAL: ("cc-by-nc",),
    UsageLevel.NO_DERIVATIVES: ("cc-by-nd",),
    UsageLevel.COPYLEFT: ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    UsageLevel.WEAK_COPYLEFT: ("cddl", "epl", "lgpl", "mpl"),
    UsageLevel.PERMISSIVE: (
        "apache",
        "artistic",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "psf",
        "python",
        "zlib",
    ),
    UsageLevel.PUBLIC_DOMAIN: ("0bsd", "cc0", "public-domain", "unlicense"),
}
_USAGE_BY_FAMILY = {
    family: usage for usage, families in _FAMILIES.items() for family in families
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_ATOM_PRECEDENCE = max(_PRECEDENCE.values()) + 1
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")
_VERSION_SUFFIX_PATTERN = re.compile(r"(\.0)?(\+|-only|-or-later)?$")


class MalformedExpression(ValueError):
    """Raised when the text after an SPDX tag is not a valid licence expression."""


@dataclass(frozen=True)
class LicenseTerms:
    """An evaluated licence expression: its usage level, licence labels and normalized form."""

    use: UsageLevel
    labels: frozenset[str]
    expression: str
    precedence: int = _ATOM_PRECEDENCE

    @classmethod
    def of(cls, identifier: str) -> LicenseTerms:
        """Build the terms for one licence. The label omits `.0` and version range suffixes: `gpl-3.0+` is `gpl-3`."""
        label = _VERSION_SUFFIX_PATTERN.sub("", identifier)
        families = [
            family
            for family in _USAGE_BY_FAMILY
            if f"{label}-".startswith(f"{family}-")
        ]
        usage = (
            _USAGE_BY_FAMILY[max(families, key=len)] if families else UsageLevel.UNKNOWN
        )
        return cls(usage, frozenset([label]), identifier)

    def combine(self, operator: str, other: LicenseTerms) -> LicenseTerms:
        """Apply an operator: OR takes the more permissive level, AND the stricter, and WITH weakens copyleft."""
        if operator == "with":
            if (
                self.precedence != _ATOM_PRECEDENCE
                or other.precedence != _ATOM_PRECEDENCE
            ):
                raise MalformedExpression(
                    "WITH stands between one licence and one exception."
                )
            usage = (
                UsageLevel.WEAK_COPYLEFT
                if self.use == UsageLevel.COPYLEFT
                else self.use
            )
            labels = self.labels
        else:
            usage = (max if operator == "or" else min)(self.use, other.use)
            labels = self.labels | other.labels
        precedence = _PRECEDENCE[operator]
        operands = (
            (
                f"({operand.expression})"
                if operand.precedence < precedence
                else operand.expression
            )
            for operand in (self, other)
        )
        return LicenseTerms(
            usage, labels, f" {operator.upper()} ".join(operands), precedence
        )


def evaluate(text: str, start: int = 0) -> LicenseTerms:
    """Evaluate the lowercase expression at `start` using the shunting-yard algorithm.

    Parsing stops at the end of the line, or when a complete expression is followed by anything but an operator.
    """
    operand_stack: list[LicenseTerms] = []
    operator_stack: list[str] = []

    def apply_operators(min_precedence: int) -> None:
        while (
            operator_stack and _PRECEDENCE.get(operator_stack[-1], 0) >= min_precedence
        ):
            right = operand_stack.pop()
            operand_stack.append(
                operand_stack.pop().combine(operator_stack.pop(), right)
            )

    expects_operand = True
    for token in _tokenize(text, start):
        if expects_operand and token == "(":
            operator_stack.append(token)
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            operand_stack.append(LicenseTerms.of(token))
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            apply_operators(_PRECEDENCE[token])
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and "(" in operator_stack:
            apply_operators(1)
            operator_stack.pop()
        else:
            break
    if expects_operand or "(" in operator_stack:
        raise MalformedExpression("A licence or a closing bracket is missing.")
    apply_operators(1)
    return operand_stack[0]


def _tokenize(text: str, start: int) -> Iterator[str]:
    while token_match := _TOKEN_PATTERN.match(text, start):
        yield token_match[1]
        start = token_match.end()
