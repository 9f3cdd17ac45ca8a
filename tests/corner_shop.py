"""A synthetic retail dataset small enough to calculate expected results by hand."""

from datetime import datetime
from decimal import Decimal

from tests.support import make_df
from tillworks import schemas

MONDAY_MORNING = datetime(2024, 1, 1, 9)
MONDAY_EVENING = datetime(2024, 1, 1, 18)
TUESDAY = datetime(2024, 4, 2, 10)
SUNDAY = datetime(2023, 1, 1, 12)

PRODUCTS = (
    "product_id name category subcategory unit_cost stock",
    (10, "Tea", "Food", "Drinks", "2", 2),
    (20, "Mate", "Food", "Drinks", "0.5", 50),
    (30, None, None, "Drinks", None, 4),
    (40, "Cup", "food", "Ware", "1", None),
)
CUSTOMERS = (
    "customer_id first_name last_name email",
    (0, " Ana", None, ""),
    (1, "", "\t", None),
)
SALES = (
    "sale_id sale_datetime customer_id store_id payment_type items_count gross_amount discount_header tax total_amount",
    (1, MONDAY_MORNING, 0, "A", "QR", 3, "11", "0", "1.30", "11.30"),
    (2, MONDAY_EVENING, 0, "A", "QR", 2, "6", "0.50", "0.71", "8.71"),
    (3, MONDAY_EVENING, None, "a", None, None, None, None, None, None),
    (4, TUESDAY, 1, None, "Efectivo", 1, "0", None, "0", "20.01"),
    (5, SUNDAY, 7, "B", "QR", 1, None, None, None, "-5"),
    (6, None, 7, "A", "qr", 4, None, None, None, "0"),
)
LINES = (
    "sale_id line_n product_id quantity unit_price gross_amount net_amount",
    (1, 1, 10, 1.0, "3", "3", "3"),
    (1, 2, 10, 2.0, "3", "6", "5"),
    (1, 3, 20, 1.0, "2", "2", "2"),
    (2, 1, 20, 3.5, "2", "7", "6"),
    (2, 2, 99, -1.0, "1", "-1", None),
    (4, 1, 30, float("nan"), "4", None, None),
    (4, 2, None, 1.0, None, None, None),
    (4, 3, 10, 3.0, "0", None, None),
    (8, 1, 10, 9.0, "9", "81", "81"),
)
DOCUMENTS = (
    "sale_id customer_id sale_timestamp basket_products created_at recommendations",
    (
        1,
        None,
        MONDAY_MORNING,
        None,
        MONDAY_EVENING,
        [
            {"product_id": 30, "score": 1.0},
            {
                "product_id": 20,
                "relevancia": 2.0,
                "score": 9.0,
                "product_name": "",
                "name": "Old mate",
            },
            {
                "product_id": 10,
                "score": 2.00001,
                "score_percentage": 12.345,
                "confidence_percentage": 0.0,
            },
        ],
    ),
    (
        4,
        None,
        TUESDAY,
        [],
        None,
        [{"product_id": 20, "relevancia": float("nan"), "product_name": "Older"}, None],
    ),
    (5, None, None, [10, None], MONDAY_EVENING, []),
    (9, None, None, None, TUESDAY, None),
)


def write_sample_tables(spark, output_dir):
    tables = zip(schemas.ENTITIES, (PRODUCTS, CUSTOMERS, SALES, LINES))
    specs = [(entity.table, entity.stored_columns, rows) for entity, rows in tables]
    for name, columns, (header, *rows) in [
        *specs,
        (schemas.DOCUMENTS_TABLE, schemas.DOCUMENT_SCHEMA, DOCUMENTS),
    ]:
        records = [dict(zip(header.split(), row)) for row in rows]
        for record in records:
            record |= {
                key: Decimal(value)
                for key, value in record.items()
                if value and columns[key] == schemas.MONEY
            }
        make_df(spark, columns, records).coalesce(1).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
