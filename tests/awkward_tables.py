"""A small retail dataset covering the edge cases that the schemas allow.

All data is synthetic, including the malformed values and messages. It covers minimum and maximum 64-bit
ids, nulls in every column, ties, and one sale with more lines than the basket block size.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import make_df, message, settings
from tillworks import schemas
from tillworks.operators.baskets import BLOCK_SIZE

EXTREME_IDS = [0, -7, 2**63 - 1, -(2**63), 2**53 + 1]
PRODUCT_IDS = [*EXTREME_IDS, *range(1, 14)]
CUSTOMER_IDS = [*EXTREME_IDS, *range(1, 8)]
SALE_IDS = [*EXTREME_IDS, *range(1, 400)]
LONG_SALE = 3
STORES = [
    "STORE-WE",
    "STORE-WE",
    "store-we",
    "STORE-WE ",
    "",
    "a.b`c",
    'x,"y"\nz',
    "metric",
    "Ñ",
]
TEXTS = ["Ana", "  Luz\u00a0", "", " ", "de la\tCruz", 'a "b", c', "日本"]


class _RandomDataGenerator(random.Random):
    def maybe(self, value, null_probability=0.08):
        return None if self.random() < null_probability else value

    def one_of(self, values):
        return self.maybe(self.choice(values))

    def amount(self):
        cents = self.choice([0, -250, 1, 1005, 10**11, self.randrange(9000)])
        return self.maybe(Decimal(cents) / 100)

    def time(self):
        days = min(self.randrange(400), self.randrange(400))
        offset = timedelta(days=days, seconds=self.choice([0, 1, 43200, 79200, 86399]))
        return self.maybe(datetime(2024, 6, 30, 23, 59, 59) - offset)

    def record(self, entity, **overrides):
        generators = {
            "string": lambda: self.one_of(TEXTS),
            "int": lambda: self.one_of([0, 1, 40]),
            "bigint": lambda: self.one_of([0, 1, 2, 3]),
            "double": lambda: self.one_of(
                [1.0, 2.5, 0.0, -1.0, float("nan"), float("inf")]
            ),
            "date": lambda: self.maybe(date(2021, 2, 28)),
            "timestamp_ntz": self.time,
            schemas.MONEY: self.amount,
        }
        return {
            name: generators[data_type]() for name, data_type in entity.columns.items()
        } | overrides


def write_edge_case_tables(spark, output_dir):
    rng = _RandomDataGenerator(11)
    tables = {
        "erp_products": (schemas.PRODUCTS.columns, _products(rng)),
        "erp_customers": (schemas.CUSTOMERS.columns, _generate_customers(rng)),
        "erp_sales": (schemas.SALES.stored_columns, _sales(rng)),
        "erp_sales_items": (schemas.SALE_LINES.columns, _lines(rng)),
        "erp_messages": (schemas.MESSAGE_SCHEMA, _generate_entity_messages(rng)),
        "reco_documents": (
            schemas.DOCUMENT_SCHEMA,
            [_generate_document(rng, sale_id) for sale_id in SALE_IDS[:150]],
        ),
        "reco_messages": (schemas.MESSAGE_SCHEMA, _generate_document_messages(rng)),
        "order_extract": (schemas.ORDER_EXTRACT_SCHEMA, _generate_order_lines(rng)),
    }
    with settings(spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}):
        for name, (columns, records) in tables.items():
            rng.shuffle(records)
            make_df(spark, columns, records).write.parquet(
                f"{output_dir}/{name}.parquet"
            )


def _products(rng):
    return [rng.record(schemas.PRODUCTS, product_id=key) for key in PRODUCT_IDS[:-2]]


def _generate_customers(rng):
    return [rng.record(schemas.CUSTOMERS, customer_id=key) for key in CUSTOMER_IDS[:-2]]


def _sales(rng):
    return [
        rng.record(
            schemas.SALES,
            sale_id=key,
            customer_id=rng.one_of(CUSTOMER_IDS + [0] * 6),
            store_id=rng.one_of(STORES),
            payment_type=rng.one_of(["Tarjeta", "Tarjeta", "tarjeta", "", "QR\r\n"]),
            ingest_seq=rng.randrange(-5, 100),
        )
        for key in SALE_IDS
        if key % 29 != 5
    ]


def _lines(rng):
    baskets = {
        sale_id: [
            rng.one_of(PRODUCT_IDS + [0, -7, 1, 2] * 6)
            for _ in range(rng.randrange(10))
        ]
        for sale_id in SALE_IDS
    }
    baskets[LONG_SALE] = [*range(-20, BLOCK_SIZE), *PRODUCT_IDS * 20]
    lines = [
        rng.record(
            schemas.SALE_LINES, sale_id=sale_id, line_n=2 * i + 1, product_id=product_id
        )
        for sale_id, product_ids in baskets.items()
        for i, product_id in enumerate(product_ids)
    ]
    # Revenue is a double. Avoid cancellation of large values, which makes totals depend on summation order.
    return [
        line | {"quantity": 1.0} if (line["unit_price"] or 0) > 10**6 else line
        for line in lines
    ]


_FIELD_VALUES = {
    "string": ["Ana", " padded ", "", "STORE-WE"],
    "int": [3, "4", 7.9, -7.9, "many", 2**40],
    "bigint": [0, 1, 2, "3", 4.5, "x", 2**53 + 1, 2**63],
    "double": [1, 2.5, "3.5", "NaN"],
    "date": ["2021-03-04", "2021-02-30", "3/4/2021"],
    "timestamp_ntz": [
        "2025-01-01 08:00:00",
        "2024-06-30 23:59:59",
        "2025-01-01T08:00:00",
        "",
    ],
    schemas.MONEY: [1.005, -2.675, "12.30", 7, "n/a", 1e30],
}
_INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[1]",
    '{"sale_id": 1',
    '{"sale_id": 1} 2',
    '{"init": true}',
    "{}",
]


def _generate_entity_messages(rng):
    sale_ids = [*SALE_IDS[:12], *range(9000, 9060)]
    key_values = {
        "product_id": PRODUCT_IDS,
        "customer_id": CUSTOMER_IDS,
        "sale_id": sale_ids,
    }
    key_values["line_n"] = [1, 2, 3, 4]
    messages = []
    for entity, count in zip(schemas.ENTITIES, (50, 40, 200, 260)):
        for i in range(count):
            payload = {
                name: rng.one_of(_FIELD_VALUES[data_type])
                for name, data_type in entity.attributes.items()
                if rng.random() < 0.7
            }
            for key in entity.keys:
                value = rng.choice(key_values[key])
                payload[key] = rng.choice(
                    [value] * 12 + [str(value), None, 1.0, 2**64, " 1"]
                )
            payload |= rng.choice(
                [{}] * 6 + [{"init": "true"}, {"init": True}, {"id": 9001}]
            )
            payload |= rng.choice(
                [{}, {"fecha_venta": "2025-01-01 07:30:00", "note": [{"a": 1}]}]
            )
            value = rng.choice(_INVALID_PAYLOADS) if rng.random() < 0.06 else payload
            seconds = rng.randrange(30) / 10
            messages.append(message(entity.topic, value, i // 2, i % 2, seconds))
    messages.append(message("ERP.sales", {"sale_id": 1}, 0))
    return messages + rng.sample(messages, 40)


def _generate_recommendation(rng):
    scores = [
        0.0,
        0.12345,
        0.1234,
        0.12344,
        0.5,
        0.5,
        -0.25,
        1.0,
        float("nan"),
        None,
        None,
    ]
    percentages = [None] * 6 + [0.0, 12.345, 2.675, 99.0, -3.0, float("inf")]
    text_fields = {
        name: rng.one_of(["", None, "Tea"])
        for name in ("product_name", "name", "category")
    }
    return {
        "product_id": rng.one_of(PRODUCT_IDS),
        **text_fields,
        **{name: rng.choice(scores) for name in ("relevancia", "score")},
        **{
            name: rng.choice(percentages)
            for name in schemas.DOCUMENT_ENTRY_SCHEMA
            if "percent" in name
        },
        "ranking": 9,
    }


def _generate_document(rng, sale_id):
    return {
        "sale_id": sale_id,
        "customer_id": rng.maybe(rng.choice(CUSTOMER_IDS), 0.4),
        "sale_timestamp": rng.time(),
        "basket_products": rng.maybe([rng.one_of(PRODUCT_IDS)] * rng.randrange(3)),
        "recommendations": rng.maybe(
            [rng.maybe(_generate_recommendation(rng)) for _ in range(rng.randrange(9))]
        ),
        "algo": rng.one_of(["v0", "V0"]),
        "created_at": rng.maybe(datetime(2024, 1, rng.randint(1, 3)), 0.75),
    }


def _generate_document_messages(rng):
    entries = [
        {"product_id": 1, "relevancia": 0.5, "score": 0.25},
        {"product_id": 1, "relevancia": "0.9", "score": 2},
        {"product_id": 2**63 - 1, "relevancia": None},
        {"product_id": 2.5, "score": 1},
        {"product_id": None},
        7,
        None,
        [{"product_id": 4}],
    ]
    payloads = [
        *_INVALID_PAYLOADS,
        {"sale_id": None},
        {"recommendations": "[1]"},
        {"sale_id": "12"},
    ]
    payloads += [{"recommendations": {"product_id": 5}, "sale_id": 1.5}]
    payloads += [
        {"sale_id": i % 7, "recommendations": rng.sample(entries, 4)} for i in range(20)
    ]
    messages = [
        message(schemas.RECOMMENDATIONS_TOPIC, payload, i // 2, i % 2, rng.randrange(6))
        for i, payload in enumerate(payloads)
    ]
    return [
        *messages,
        *messages[-6:],
        message("erp.sales", json.dumps({"sale_id": 1}), 0),
    ]


def _generate_order_lines(rng):
    def sample_value(common_values, edge_cases):
        return (
            rng.one_of(edge_cases) if rng.random() < 0.05 else rng.choice(common_values)
        )

    return [
        {name: rng.one_of(TEXTS) for name in schemas.ORDER_EXTRACT_SCHEMA}
        | {
            "row_id": row_id,
            "order_code": sample_value(
                ["HOT", " HOT\t", *(f"O-{n}" for n in rng.sample(range(90), 4))], [""]
            ),
            "customer_code": sample_value(["C-1", "c-1", "\u00a0C-2", 'C,"3"'], [" "]),
            "product_code": sample_value([f"P-{n}" for n in range(12)], ["\t"]),
            "order_date": sample_value(
                ["1/5/2017", "11/8/2016", " 02/29/2016"], ["2/30/2017", "1/5/17"]
            ),
            "ship_mode": rng.one_of(
                ["Same Day", "same day", " First Class", "Standard Class"]
            ),
            "sales_amount": sample_value(
                ["10", "-0.015", ".15", "1.5e2", "2.00005", "+7."], ["$12", "1e20"]
            ),
            "quantity": sample_value(
                ["3", "1", "0", "-2.9", "0.5", "2e0"], ["NaN", "3000000000"]
            ),
            "discount": sample_value(
                ["0", "0.2", "-0.1", "1.5", "0.9999"], ["0.99995", "20%", "10"]
            ),
        }
        for row_id in [-(2**63), *range(-3, 900, 2), *range(2**62, 2**62 + 40)]
    ]
