import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.support import assert_same_rows, make_df
from tillworks.operators.allocation import SHARE_COLUMNS, allocate_totals
from tillworks.schemas import SALE_LINES, SALES

MAX_CENTS = 10**18 - 1


def money(cents):
    return None if cents is None else Decimal(f"{cents}e-2")


def reference_allocation(amount, net_amounts):
    if amount is None:
        return [None] * len(net_amounts)
    weights = [net or 0 for net in net_amounts]
    weights = weights if sum(weights) else [1] * len(net_amounts)
    exact_shares = [Fraction(amount * weight, sum(weights)) for weight in weights]
    shares = list(map(math.floor, exact_shares))
    for i in sorted(range(len(net_amounts)), key=lambda i: shares[i] - exact_shares[i])[
        : amount - sum(shares)
    ]:
        shares[i] += 1
    assert sum(shares) == amount
    return list(map(money, shares))


@pytest.mark.parametrize(
    "long_sale", [1_000, 2], ids=["by windows", "long sales over all tasks"]
)
def test_allocation_matches_exact_largest_remainder_method(spark, long_sale):
    rng = random.Random(5)
    cases = [
        ((100, -100, None), [1, 1, 1]),
        ((7, 0, 1), [5, -5, None]),
        ((MAX_CENTS, -MAX_CENTS, 1), [MAX_CENTS, 1 - MAX_CENTS]),
        ((MAX_CENTS, -MAX_CENTS, 3), [MAX_CENTS] * 30 + [-7]),
        ((1, 2, 3), []),
        *(
            (rng.sample(range(-50, 900), 3), rng.choices(range(-9, 9), k=size))
            for size in range(1, 40)
        ),
    ]
    headers = []
    lines = [{"sale_id": -1, "line_n": 5}]
    expected = []
    for sale_id, (amounts, net_amounts) in enumerate(cases):
        line_numbers = list(range(1, len(net_amounts) + 1))
        headers.append(
            {
                "sale_id": sale_id,
                **dict(zip(SHARE_COLUMNS.values(), map(money, amounts))),
            }
        )
        lines += [
            {"sale_id": sale_id, "line_n": line_n, "net_amount": money(net)}
            for line_n, net in zip(line_numbers, net_amounts)
        ]
        shares = (
            reference_allocation(amount, net_amounts or [0]) for amount in amounts
        )
        expected += [
            (sale_id, line_n, None, *line_shares)
            for line_n, *line_shares in zip(line_numbers or [None], *shares)
        ]
    actual_df = allocate_totals(
        make_df(spark, SALES.columns, headers),
        make_df(spark, SALE_LINES.columns, lines),
        long_sale,
    )
    assert_same_rows(map(dict.values, actual_df.toArrow().to_pylist()), expected)
