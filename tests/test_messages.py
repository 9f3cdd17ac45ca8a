from datetime import datetime
from decimal import Decimal

from tests.support import make_df, message, make_messages_df, collect_tuples
from tillworks.jobs.merge import merge_messages
from tillworks.operators import messages
from tillworks.schemas import MESSAGE_SCHEMA, PRODUCTS, RECOMMENDATIONS_TOPIC, SALES
from tillworks.sources.warehouse import EntityTable

# The malformed messages in this module are synthetic test data.
DECODE_CASES = {
    None: ("empty", None, None),
    "": ("empty", None, None),
    "junk": ("malformed", None, None),
    '[{"sale_id": 1}]': ("malformed", None, None),
    '{"sale_id": 1}{"sale_id": 2}': ("malformed", None, None),
    '{"sale_id": 1}, {"sale_id": 2}': ("malformed", None, None),
    '{"sale_id": 1}]': ("malformed", None, None),
    '{"sale_id": 1},{"sale_id": 2}]': ("malformed", None, None),
    '{"sale_id": 1},null] junk': ("malformed", None, None),
    '{"sale_id": 1},{"end_of_text": "0"}]': ("malformed", None, None),
    '{"sale_id": 1, ': ("malformed", None, None),
    '{"init": true, "sale_id": 1}': ("control", None, None),
    '{"init": "true", "sale_id": 0}': ("accepted", 0, 2),
    "{'sale_id': '-4', 'x': null}": ("accepted", -4, 2),
    '{"sale_id": 1, "sale_id": 2}': ("accepted", 2, 1),
    '{"tax": {"a": 1, "a": [2]}, "sale_id": 3}': ("accepted", 3, 2),
    '{"tax": NaN, "sale_id": 3}': ("accepted", 3, 2),
    '{"sale_id": 1, "sale_id": null}': ("missing_key", None, None),
    '{"id": 1, "SALE_ID": 1}': ("missing_key", None, None),
    '{"sale_id": 1.0}': ("missing_key", None, None),
    '{"sale_id": 9223372036854775808}': ("missing_key", None, None),
}


def test_decode_assigns_first_matching_status(spark):
    decoded_df = messages.decode(make_messages_df(spark, SALES.topic, DECODE_CASES))
    report_df = messages.decoding_report(decoded_df).orderBy("msg_offset")
    actual = map(
        tuple, report_df.select("status", "entity_id", "field_count").collect()
    )
    assert dict(zip(DECODE_CASES, actual)) == DECODE_CASES
    assert dict(
        collect_tuples(messages.rejected(decoded_df), "msg_value", "reason")
    ) == {
        value: status
        for value, (status, *_) in DECODE_CASES.items()
        if status not in ("accepted", "control")
    }


def test_sale_events_accept_legacy_field_names(spark):
    payloads = [
        {"id": "7", "sale_datetime": "", "fecha_venta": "2024-01-01 09:00:00"},
        {"sale_id": 0, "customer_id": 0},
        {
            "sale_id": None,
            "id": 8,
            "sale_datetime": "soon",
            "fecha_venta": "2024-01-01 09:00:00",
        },
        {"sale_id": "x", "id": 9},
    ]
    events_df = messages.sale_events(make_messages_df(spark, SALES.topic, payloads))
    headers_df = make_df(
        spark, SALES.columns, [{"sale_id": key, "customer_id": 5} for key in (0, 7)]
    )
    resolved_df = messages.resolve_customers(events_df, headers_df)
    assert collect_tuples(
        resolved_df, "sale_id", "sale_timestamp", "customer_id", "customer_source"
    ) == [
        (0, None, 0, "message"),
        (7, datetime(2024, 1, 1, 9), 5, "header"),
        (8, None, None, "none"),
    ]


def test_merge_applies_explicit_nulls_and_preserves_omitted_fields(spark, tmp_path):
    table = EntityTable(spark, str(tmp_path), PRODUCTS)

    def merge(offset, **fields):
        record = message(PRODUCTS.topic, {"product_id": 1, **fields}, offset)
        merged_df = merge_messages(table, make_df(spark, MESSAGE_SCHEMA, [record]))
        return collect_tuples(merged_df, "name", "stock", "outcome")

    assert merge(1, name="Tea", stock=2) == [("Tea", 2, "inserted")]
    assert merge(2, name="Mate") == [("Mate", 2, "updated")]
    assert merge(4, stock=None) == [("Mate", None, "updated")]
    table.compact()
    assert merge(3, stock=9) == [("Mate", None, "unchanged")]


def test_decoded_amounts_preserve_decimal_precision(spark):
    messages_df = make_messages_df(
        spark, PRODUCTS.topic, ['{"product_id": 1, "unit_price": 1234567890123456.785}']
    )
    changes_df = messages.decode_entity_changes(messages_df, PRODUCTS)
    assert collect_tuples(changes_df, "unit_price") == [
        (Decimal("1234567890123456.79"),)
    ]
