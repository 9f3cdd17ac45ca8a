import re
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import make_df, collect_tuples
from tillworks import schemas
from tillworks.jobs.normalize import normalize_orders
from tillworks.operators import normalize
from tillworks.schemas import CUSTOMERS, PRODUCTS, SALE_LINES, SALES

ORDER_COLUMNS = (
    "order_code order_date ship_mode region_name customer_code product_code".split()
)
ORDER_COLUMNS += ["sales_amount", "quantity", "discount", "customer_name"]
# The customers are synthetic, as are the invalid values in the last two lines.
LINES = [
    (
        "O-B",
        "1/5/2017",
        "Same Day",
        "West",
        "C-20",
        "P-9",
        "160.00",
        "2",
        "0.2",
        "Ana  de la Cruz",
    ),
    (
        "O-A",
        "11/8/2016",
        "Standard Class",
        "South",
        "C-20",
        "P-9",
        "45.00",
        "1",
        "0.5",
        "Other",
    ),
    ("O-B", "1/5/2017", "Same Day", "West", "C-20", "P-1", "10.00", "3", "0", "Other"),
    ("O-C", "2/1/2017", "Courier", "East", "C-10", "P-5", "5.00", "0", "0", "Sol"),
    ("O-C", "2/1/2017", "Courier", "East", "C-30", "P-1", "20.00", "4", "0", " "),
    ("O-D", "2/30/2017", "Courier", "East", "C-40", "P-7", "1", "1", "0", "Other"),
    ("O-D", "2/3/2017", "Courier", "East", "C-40", "P-7", "1", "1", "1", "Other"),
]


@pytest.fixture(scope="module")
def raw(spark):
    records = [
        {"row_id": 10 * i, **dict(zip(ORDER_COLUMNS, line))}
        for i, line in enumerate(LINES)
    ]
    return make_df(spark, schemas.ORDER_EXTRACT_SCHEMA, reversed(records))


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("entities"))


@pytest.fixture(scope="module")
def written(raw, output):
    result = normalize_orders(raw, output)
    assert result.row_counts() == {
        "products": 3,
        "customers": 3,
        "sales": 3,
        "sales_items": 5,
    }
    assert collect_tuples(result.rejected, "order_date", "reason") == [
        ("2/3/2017", "full_discount"),
        ("2/30/2017", "bad_date"),
    ]
    return {
        entity: sorted(export.rows.collect()) for entity, export in result.files.items()
    }


def format_rows(rows, *columns):
    return [" ".join(str(row[name]) for name in columns) for row in rows]


def test_lines_are_numbered_and_priced(written):
    assert format_rows(written[SALE_LINES], *SALE_LINES.columns) == [
        "1 1 1 2 100.00 200.00 40.00 160.00",
        "1 2 2 3 3.33 9.99 0.00 9.99",
        "2 1 1 1 90.00 90.00 45.00 45.00",
        "3 1 3 0 0.00 0.00 0.00 0.00",
        "3 2 2 4 5.00 20.00 0.00 20.00",
    ]


def test_sale_headers_aggregate_line_amounts(written):
    columns = [name for name in SALES.columns if name != "sale_datetime"]
    assert format_rows(written[SALES], *columns) == [
        "1 1 STORE-WE QR 2 209.99 1.70 21.88 190.17",
        "2 1 STORE-SO Efectivo 1 90.00 0.45 5.79 50.34",
        "3 2 STORE-EA Transferencia 2 20.00 0.20 2.57 22.37",
    ]
    assert all(8 <= sale.sale_datetime.hour <= 20 for sale in written[SALES])


def test_product_uses_first_line_by_row_id_not_order_date(written):
    assert format_rows(written[PRODUCTS], "unit_price", "unit_cost", "created_at")[
        0
    ] == ("100.00 70.00 2017-01-05")


def test_customer_names_split_after_the_first_word(written):
    names = [
        (customer.first_name, customer.last_name) for customer in written[CUSTOMERS]
    ]
    assert names == [("Ana", "de la Cruz"), ("Sol", ""), ("Unknown", "")]


def test_rerun_on_repartitioned_input_is_idempotent(raw, output, written):
    rerun_result = normalize_orders(raw.repartition(5), output)
    assert {
        entity: sorted(export.rows.collect())
        for entity, export in rerun_result.files.items()
    } == written
    for entity in schemas.ENTITIES:
        for file in Path(output, entity.name).glob("*.csv"):
            assert file.read_text().splitlines()[0] == ",".join(entity.columns)


def test_synthetic_header_discounts_stay_within_two_percent(raw):
    priced_df = normalize.price_lines(normalize.valid_lines(normalize.validate(raw)))
    for sale in normalize.extract_sales(priced_df, discount_rate=None).collect():
        net_amount = sale.total_amount - sale.tax + sale.discount_header
        assert 0 <= sale.discount_header <= round(net_amount * Decimal("0.02"), 2)


def test_customer_backfill_stays_in_range_and_preserves_existing_values(spark):
    first_order_date = date(2023, 5, 1)
    records = [
        {"customer_id": key, "first_order_date": first_order_date}
        for key in range(100, 600)
    ]
    records.append({"customer_id": 7, "first_name": "Ana Sol", "phone": " ", "age": 0})
    customers_df = make_df(
        spark, {**CUSTOMERS.columns, "first_order_date": "date"}, records
    )
    partial_customer, *backfilled = sorted(
        normalize.backfill_customers(customers_df).collect()
    )
    assert partial_customer.email.startswith("anasol.7@")
    assert (
        partial_customer.phone,
        partial_customer.age,
        partial_customer.filled_columns,
    ) == (" ", 0, 2)
    assert partial_customer.registration_date == date(2020, 1, 1)
    assert {customer.age for customer in backfilled} == set(range(25, 66))
    assert len({customer.email.partition("@")[2] for customer in backfilled}) == 4
    for customer in backfilled:
        assert re.fullmatch(r"\+1[2-9]\d{9}", customer.phone)
        assert (
            timedelta(30)
            <= first_order_date - customer.registration_date
            <= timedelta(365)
        )
