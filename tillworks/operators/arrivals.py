"""Match sale messages with line items that arrive on a separate topic.

All decisions use broker timestamps, in microseconds, and never processing time. The input is a
line history: one row per line message, plus one per line that was stored before the stream
started.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.relational import (
    RANGE,
    join_to_aggregate,
    running_total,
    without_broadcast,
)
from tillworks.operators.upsert import (
    VERSION_STAMP_TYPE,
    keep_last_by,
    latest_fields,
    stamp_of,
)

RETRY_DELAY = timedelta(seconds=0.3)

LINE_HISTORY = {
    "sale_id": "bigint",
    "line_n": "int",
    "arrived_at": "bigint",
    "product_id": "bigint",
    stamp_of("product_id"): VERSION_STAMP_TYPE,
}

_BEFORE_ALL_MESSAGES = -(2**62)

# Each sale's messages are split into one-minute buckets, each counted by a single task.
_RANGE_MICROS = 60_000_000


def stored_history(lines: DataFrame) -> DataFrame:
    return lines.withColumn("arrived_at", F.lit(_BEFORE_ALL_MESSAGES))


def streamed_history(line_changes: DataFrame) -> DataFrame:
    return line_changes.withColumn("arrived_at", F.unix_micros("msg_time"))


def verdicts(
    events: DataFrame, history: DataFrame, delay: timedelta = RETRY_DELAY
) -> DataFrame:
    """Return each sale message's `outcome` and its line count (`lines_seen`) as of `decided_at`.

    A sale is `ready` if it has a line when its message arrives, `retried` if it has one after the
    delay, and otherwise `expired`.
    """
    delay_micros = delay // timedelta(microseconds=1)
    attempts = events.selectExpr(
        "*", f"posexplode(array(0, {delay_micros})) AS (retries, waited)"
    )
    attempts = attempts.selectExpr(
        "*", "unix_micros(msg_time) + waited AS moment", "0L AS new_lines"
    )
    timeline = _with_line_count(
        attempts.unionByName(_arrivals(history), allowMissingColumns=True)
    )
    counts = (
        timeline.filter("retries IS NOT NULL")
        .groupBy(*events.columns)
        .agg(F.min("lines").alias("at_first"), F.max("lines").alias("at_retry"))
    )
    return counts.selectExpr(
        *events.columns,
        """CASE WHEN at_first > 0 THEN 'ready'
                WHEN at_retry > 0 THEN 'retried'
                ELSE 'expired' END AS outcome""",
        "if(at_first > 0, at_first, at_retry) AS lines_seen",
        f"unix_micros(msg_time) + if(at_first > 0, 0, {delay_micros}) AS decided_at",
    )


def get_latest_verdicts(decisions: DataFrame) -> DataFrame:
    """Return the verdict for each sale's latest message that matched at least one line."""
    return keep_last_by("msg_offset", "msg_partition")(
        decisions.filter("lines_seen > 0"), ["sale_id"]
    )


def get_lines_as_of_decision(decisions: DataFrame, history: DataFrame) -> DataFrame:
    """Return a point-in-time snapshot of each sale's lines as of its `decided_at`."""
    versions = history.join(
        without_broadcast(decisions.select("sale_id", "decided_at")), "sale_id"
    )
    versions = versions.filter("arrived_at <= decided_at").drop(
        "arrived_at", "decided_at"
    )
    return latest_fields(versions, ["sale_id", "line_n"])


def basket_progress(headers: DataFrame, history: DataFrame) -> DataFrame:
    """Return each header's received line count and the time its expected count was first met."""
    expected = headers.selectExpr(
        "sale_id", "items_count AS expected_lines", "msg_time AS header_time"
    )
    header_events = expected.selectExpr(
        "sale_id", "unix_micros(header_time) AS moment", "0L AS new_lines"
    )
    timeline = _with_line_count(_arrivals(history).unionByName(header_events))
    is_complete = "lines >= expected_lines AND moment >= unix_micros(header_time)"
    return (
        join_to_aggregate(timeline, without_broadcast(expected), "sale_id")
        .groupBy(*expected.columns)
        .agg(
            F.max("lines").alias("received_lines"),
            F.expr(
                f"timestamp_micros(min(moment) FILTER (WHERE {is_complete})) AS completed_at"
            ),
        )
    )


def _arrivals(history: DataFrame) -> DataFrame:
    """Count `new_lines` per sale and `moment`. Updates and duplicates do not count as new lines."""
    first_arrivals = history.groupBy("sale_id", "line_n").agg(
        F.min("arrived_at").alias("moment")
    )
    return first_arrivals.groupBy("sale_id", "moment").agg(
        F.count("*").alias("new_lines")
    )


def _with_line_count(timeline: DataFrame) -> DataFrame:
    bucketed = timeline.selectExpr("*", f"moment div {_RANGE_MICROS} AS {RANGE}")
    return running_total(
        without_broadcast(bucketed),
        "moment",
        "lines",
        group=["sale_id"],
        weight="new_lines",
    )
