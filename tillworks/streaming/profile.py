"""Live sales profile, maintained incrementally from change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import quality, reports, running_statistics
from tillworks.operators.running_statistics import (
    CELL_KEYS,
    CELL_SUMS_SCHEMA,
    VALUE_COUNTS_SCHEMA,
    VALUE_KEYS,
)
from tillworks.operators.upsert import summed
from tillworks.schemas import MONEY_TOTAL, SALES
from tillworks.scratch import materialize
from tillworks.session import map_concurrently, run_concurrently
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.versions import SnapshotTable
from tillworks.streaming.maintained import Differences, MaintainedResult

# Skewness or kurtosis within this tolerance of 0 is treated as floating-point error.
ZERO_TOLERANCE = 1e-9

_BUCKET_KEYS = ("view_name", "bucket")
_METRIC_SPECS = {
    "orders": ("1", "bigint"),
    "priced_orders": ("int(total_amount IS NOT NULL)", "bigint"),
    "revenue": ("total_amount", MONEY_TOTAL),
    "total_items": ("items_count", "bigint"),
    "complete_sales": (f"int({quality.is_complete(SALES.columns)})", "bigint"),
}


class RunningMetrics:
    """Incrementally maintains sales views, column statistics and completeness metrics.

    An update reads only the changed rows, the aggregates per bucket and per value cell, and the few cells
    that contain a minimum, median or maximum. The sales table is never rescanned.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = spark
        bucket_schema = dict.fromkeys(_BUCKET_KEYS, "string") | {
            name: sql_type for name, (_, sql_type) in _METRIC_SPECS.items()
        }
        self._buckets = SnapshotTable(spark, f"{base_path}/buckets", bucket_schema)
        self._cells = SnapshotTable(spark, f"{base_path}/cells", CELL_SUMS_SCHEMA)
        self._values = KeyedTable(
            spark,
            f"{base_path}/values",
            VALUE_COUNTS_SCHEMA,
            VALUE_KEYS,
            summed,
            nullable_keys=True,
        )

    def seed(self, sales: DataFrame) -> None:
        """Initialize the state from `sales` if it does not already exist."""
        signed_sales = sales.withColumn("sign", F.lit(1))

        def seed_values() -> None:
            if not self._cells.exists():
                self._values.seed(
                    materialize(
                        running_statistics.value_counts(signed_sales), "value-counts"
                    )
                )
                self._cells.replace(
                    summed(
                        running_statistics.compute_cell_power_sums(self._values.read()),
                        CELL_KEYS,
                    )
                )

        def seed_buckets() -> None:
            if not self._buckets.exists():
                self._buckets.replace(
                    summed(_compute_bucket_deltas(signed_sales), _BUCKET_KEYS)
                )

        run_concurrently(self._spark, seed_values, seed_buckets)

    def add(self, signed_sales: DataFrame, batch_id: str) -> None:
        """Add sales with `sign` +1 and retract those with -1. Idempotent across batch retries."""

        def update_values() -> None:
            deltas = running_statistics.compute_cell_power_sums(
                self._values.upsert(
                    running_statistics.value_counts(signed_sales), batch_id
                )
            )
            self._cells.replace(
                summed(
                    self._cells.read_before(batch_id).unionByName(deltas), CELL_KEYS
                ),
                batch_id,
            )

        def update_buckets() -> None:
            deltas = _compute_bucket_deltas(signed_sales)
            self._buckets.replace(
                summed(
                    self._buckets.read_before(batch_id).unionByName(deltas),
                    _BUCKET_KEYS,
                ),
                batch_id,
            )

        run_concurrently(self._spark, update_values, update_buckets)

    def views(self) -> DataFrame:
        """Return the equivalent of `reports.build_sales_views` for the current sales."""
        return (
            self._buckets.read()
            .drop("complete_sales")
            .select("*", reports.avg_order_value_expr())
        )

    def completeness(self) -> DataFrame:
        """Return the equivalent of `quality.completeness` for the current sales."""
        counts = (
            self._buckets.read()
            .filter("view_name = 'total'")
            .selectExpr(
                "coalesce(sum(orders), 0) AS row_count",
                "coalesce(sum(complete_sales), 0) AS complete_rows",
            )
        )
        return quality.completeness_from_counts(counts, SALES.columns)

    def statistics(self) -> DataFrame:
        """Return the equivalent of `statistics.compute_column_statistics` for the current sales."""
        return (
            self.profile()
            .filter("store_id IS NULL")
            .drop("store_id", "sale_count", "complete_sales")
        )

    def profile(self) -> DataFrame:
        """Return column statistics, `sale_count` and `complete_sales` per `store_id` (null means all sales)."""
        sale_counts = (
            self._buckets.read()
            .filter("view_name IN ('total', 'store')")
            .selectExpr(
                "if(view_name = 'store', bucket, NULL) AS selection",
                "orders AS sale_count",
                "complete_sales",
            )
        )
        column_stats = running_statistics.profile(
            self._cells.read(), self._values.lookup
        )
        denoised_moments = {
            name: F.expr(f"if(abs({name}) <= {ZERO_TOLERANCE}, 0, {name})")
            for name in ("skew", "excess_kurtosis")
        }
        return (
            column_stats.withColumns(denoised_moments)
            .join(sale_counts, F.expr("store_id <=> selection"))
            .drop("selection")
        )


class SalesProfile(MaintainedResult):
    """Writes the `profile`, `views` and `completeness` reports of `RunningMetrics` for all sales after each batch."""

    entities = (SALES,)

    def __init__(self, spark: SparkSession, warehouse: str, base_path: str) -> None:
        super().__init__(spark, warehouse)
        self._figures = RunningMetrics(spark, f"{base_path}/state")
        self._makers = {
            "profile": self._figures.profile,
            "views": self._figures.views,
            "completeness": self._figures.completeness,
        }
        self.reports = {
            name: SnapshotTable(spark, f"{base_path}/{name}") for name in self._makers
        }

    def initialize(self) -> None:
        if not all(report.exists() for report in self.reports.values()):
            self._figures.seed(self.tables[SALES].read())
            self._publish()

    def update(self, deltas: Differences, batch_id: str) -> None:
        self._figures.add(deltas[SALES], batch_id)
        self._publish()

    def _publish(self) -> None:
        map_concurrently(
            self._spark,
            lambda name: self.reports[name].replace(self._makers[name]()),
            self.reports,
        )


def _compute_bucket_deltas(signed_sales: DataFrame) -> DataFrame:
    agg_exprs = (
        F.expr(f"cast(sum(sign * {expr}) AS {sql_type}) AS {name}")
        for name, (expr, sql_type) in _METRIC_SPECS.items()
    )
    return reports.explode_view_buckets(
        signed_sales.groupBy(*reports.get_view_grouping_keys()).agg(*agg_exprs)
    ).select(*_BUCKET_KEYS, *_METRIC_SPECS)
