"""Explicit schema definitions. The library never relies on schema inference.

A schema is an ordered mapping of column name to SQL type.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

Columns = Mapping[str, str]

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def to_ddl(columns: Columns) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def to_string_schema(columns: Iterable[str]) -> dict[str, str]:
    """Return a schema with every given column typed as a string."""
    return dict.fromkeys(columns, "string")


@dataclass(frozen=True, eq=False)
class Entity:
    """The name, keys and schema of a business entity, shared by its files, topic and table."""

    name: str
    keys: tuple[str, ...]
    columns: Columns
    bookkeeping: Columns = field(default_factory=dict)

    @property
    def topic(self) -> str:
        return f"erp.{self.name}"

    @property
    def table(self) -> str:
        return f"erp_{self.name}"

    @property
    def attributes(self) -> dict[str, str]:
        """The non-key columns, which a message may update."""
        return {
            name: sql_type
            for name, sql_type in self.columns.items()
            if name not in self.keys
        }

    @property
    def stored_columns(self) -> dict[str, str]:
        """The full table schema: business columns plus ingestion metadata columns."""
        return {**self.columns, **self.bookkeeping}


PRODUCTS = Entity(
    "products",
    keys=("product_id",),
    columns={
        "product_id": "bigint",
        "name": "string",
        "category": "string",
        "subcategory": "string",
        "unit_price": MONEY,
        "unit_cost": MONEY,
        "supplier_code": "string",
        "stock": "int",
        "created_at": "date",
        "active": "int",
    },
)

CUSTOMERS = Entity(
    "customers",
    keys=("customer_id",),
    columns={
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "phone": "string",
        "city": "string",
        "state": "string",
        "country": "string",
        "segment": "string",
        "age": "int",
        "registration_date": "date",
    },
)

SALES = Entity(
    "sales",
    keys=("sale_id",),
    columns={
        "sale_id": "bigint",
        "sale_datetime": "timestamp_ntz",
        "customer_id": "bigint",
        "store_id": "string",
        "payment_type": "string",
        "items_count": "bigint",
        "gross_amount": MONEY,
        "discount_header": MONEY,
        "tax": MONEY,
        "total_amount": MONEY,
    },
    bookkeeping={"ingest_seq": "bigint"},
)

SALE_LINES = Entity(
    "sales_items",
    keys=("sale_id", "line_n"),
    columns={
        "sale_id": "bigint",
        "line_n": "int",
        "product_id": "bigint",
        "quantity": "double",
        "unit_price": MONEY,
        "gross_amount": MONEY,
        "line_discount": MONEY,
        "net_amount": MONEY,
    },
)

ENTITIES = (PRODUCTS, CUSTOMERS, SALES, SALE_LINES)

# Maps each column of the denormalized order export to its CSV header.
EXTRACT_HEADERS = {
    "row_id": "Row ID",
    "order_code": "Order ID",
    "order_date": "Order Date",
    "ship_date": "Ship Date",
    "ship_mode": "Ship Mode",
    "customer_code": "Customer ID",
    "customer_name": "Customer Name",
    "segment": "Segment",
    "country": "Country",
    "city": "City",
    "state": "State",
    "postal_code": "Postal Code",
    "region_name": "Region",
    "product_code": "Product ID",
    "category": "Category",
    "subcategory": "Sub-Category",
    "product_name": "Product Name",
    "sales_amount": "Sales",
    "quantity": "Quantity",
    "discount": "Discount",
    "profit": "Profit",
}
ORDER_EXTRACT_SCHEMA = {**to_string_schema(EXTRACT_HEADERS), "row_id": "bigint"}

EXTRACT_FILES_SCHEMA = {"file_id": "bigint", "content": "binary"}
ENTITY_FILES_SCHEMA = {"file_id": "bigint", "entity": "string", "content": "string"}

MESSAGE_SCHEMA = {
    "topic": "string",
    "msg_key": "string",
    "msg_value": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_time": "timestamp",
}
MESSAGE_ID_COLUMNS = ("topic", "msg_partition", "msg_offset")

RECOMMENDATIONS_TOPIC = "erp.recommendations"

# `name`, `score` and `score_percentage` are legacy aliases of `product_name`, `relevancia` and
# `relevancia_percentage`.
DOCUMENT_ENTRY_SCHEMA = {
    "product_id": "bigint",
    "product_name": "string",
    "name": "string",
    "category": "string",
    "relevancia": "double",
    "score": "double",
    "relevancia_percentage": "double",
    "score_percentage": "double",
    "confidence_percentage": "double",
    "ranking": "int",
    "ranking_percentage": "double",
}

DOCUMENT_SCHEMA = {
    "sale_id": "bigint",
    "customer_id": "bigint",
    "sale_timestamp": "timestamp_ntz",
    "basket_products": "array<bigint>",
    "recommendations": f"array<struct<{to_ddl(DOCUMENT_ENTRY_SCHEMA)}>>",
    "algo": "string",
    "created_at": "timestamp_ntz",
}
DOCUMENTS_TABLE = "reco_documents"
