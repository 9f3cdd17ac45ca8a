"""Tests for product version history (SCD Type 2) and the margins computed from it."""

import random
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import START, make_df, message, collect_tuples
from tillworks.operators import history, merchandising, messages
from tillworks.schemas import MESSAGE_SCHEMA, PRODUCTS, SALE_LINES, SALES
from tillworks.sources.tables import Tables
from tillworks.streaming.history import DimensionHistory


def reference_versions(initial_states, events):
    """Return the expected (id, version, valid_from, valid_to, changed columns, stock, category), with times in seconds."""
    versions = []
    for key in {*initial_states, *(fields["product_id"] for fields, _ in events)}:
        states, latest_second = (
            [(None, initial_states[key])] if key in initial_states else []
        ), 0
        for fields, second in events:
            if fields["product_id"] == key:
                previous_state, latest_second = states[-1][1] if states else {}, max(
                    latest_second, second
                )
                state = {
                    name: fields.get(name, previous_state.get(name))
                    for name in ("category", "stock")
                }
                states += [(latest_second, state)] * (state != previous_state)
        for i, (second, state) in enumerate(states):
            changed_columns = [
                name for name in state if i and state[name] != states[i - 1][1][name]
            ]
            valid_to = states[i + 1][0] if i + 1 < len(states) else None
            versions.append(
                (
                    key,
                    i + 1,
                    second,
                    valid_to,
                    changed_columns,
                    state["stock"],
                    state["category"],
                )
            )
    return sorted(versions, key=lambda version: version[:2])


def test_history_follows_offset_order_with_late_duplicate_and_retried_messages(
    spark, tmp_path
):
    rng = random.Random(0)
    initial_states = {
        1: {"category": "a", "stock": 1},
        9: {"category": None, "stock": 5},
    }
    options = [
        {"stock": 1},
        {"stock": 2},
        {"stock": None},
        {"category": "b", "stock": 1},
        {"category": "a"},
        {},
    ]
    changes = [
        {"product_id": rng.choice([1, 1, 1, 2, 3]), **rng.choice(options)}
        for _ in range(90)
    ]
    events = [(fields, i + rng.randrange(9)) for i, fields in enumerate(changes)]
    records = [
        message(PRODUCTS.topic, payload, 9_000 * i, seconds=second)
        for i, (payload, second) in enumerate(events)
    ]
    products_df = make_df(
        spark,
        PRODUCTS.columns,
        [{"product_id": key, **row} for key, row in initial_states.items()],
    )
    products_df.write.parquet(f"{tmp_path}/erp_products.parquet")
    (tmp_path / "erp_customers.parquet").mkdir()

    job = DimensionHistory(spark, f"{tmp_path}/state")
    job.seed(Tables(spark, str(tmp_path)))
    batches = {
        "b0": records[1:50] + records[50::2],
        "b1": records[51::2] + records[70:80],
        "b2": records[:1],
    }
    for name in ("b0", "b2", "b1", "b1"):
        job.process(make_df(spark, MESSAGE_SCHEMA, batches[name]), name)
    validity_seconds = (
        F.unix_seconds(name) - int(START.timestamp())
        for name in ("valid_from", "valid_to")
    )
    actual = collect_tuples(
        job.current(),
        "entity_id",
        "version",
        *validity_seconds,
        "changed_columns",
        "stock",
        "category",
    )
    assert actual == reference_versions(initial_states, events)


def test_margins_use_product_version_valid_at_sale_time(spark):
    products_df = make_df(
        spark,
        PRODUCTS.columns,
        [{"product_id": 1, "unit_price": Decimal(3), "unit_cost": Decimal(1)}],
    )
    payloads = [{"product_id": 1, "unit_cost": cost} for cost in (9, "0.05")] + [
        {"product_id": 2, "unit_price": 1}
    ]
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [
            message(PRODUCTS.topic, payload, i, seconds=0)
            for i, payload in enumerate(payloads)
        ],
    )
    initial_df = history.build_initial_states(products_df, PRODUCTS)
    changes_df = messages.decode_entity_changes(messages_df, PRODUCTS)
    versions_df = history.versions(
        initial_df.unionByName(history.replay(initial_df, changes_df, PRODUCTS)),
        PRODUCTS,
    )

    change_time = START.replace(tzinfo=None)
    times = [change_time - timedelta(microseconds=1), change_time, None]
    sales_df = make_df(
        spark,
        SALES.columns,
        [{"sale_id": i, "sale_datetime": time} for i, time in enumerate(times)],
    )
    line_values = [
        (0, 1, 1.005),
        (0, 2, 1.0),
        (0, None, 1.0),
        (1, 1, 0.1),
        (1, 2, -2e20),
    ]
    line_values += [(1, 1, float("inf")), (1, 1, 1e300), (2, 1, 1.0)]
    columns = (
        "line_n",
        "sale_id",
        "product_id",
        "quantity",
        "unit_price",
        "net_amount",
    )
    lines = [
        dict(zip(columns, (i, *line, Decimal(4), Decimal(4))))
        for i, line in enumerate(line_values)
    ]
    margins_df = merchandising.margins(
        sales_df, make_df(spark, SALE_LINES.columns, lines), versions_df
    )
    assert collect_tuples(
        margins_df, "line_n", "product_version", "price_gap", "margin"
    ) == [
        (0, 1, Decimal("1.01"), Decimal("3.00")),
        (1, None, None, None),
        (2, None, None, None),
        (3, 3, Decimal("0.10"), Decimal("4.00")),
        (4, 1, Decimal(-6 * 10**20), None),
        (5, 3, None, None),
        (6, 3, None, None),
    ]
