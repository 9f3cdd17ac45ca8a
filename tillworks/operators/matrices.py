"""Pivot tables with one column for each store found in the data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.errors import JobError

NO_STORE = "(no store)"


@dataclass(frozen=True)
class StoreMatrix:
    """The layout of a matrix: its row key, value column and mapping from column names to store ids."""

    row: str
    value: str
    value_type: str
    stores: dict[str, str | None]

    @classmethod
    def of(cls, cells: DataFrame, row_key: str, value_col: str) -> StoreMatrix:
        """Infer the layout from cells keyed by `row_key` and `store_id`, enforcing Spark's pivot limit."""
        max_stores = int(cells.sparkSession.conf.get("spark.sql.pivotMaxValues"))
        distinct_stores = (
            cells.select("store_id").distinct().orderBy(F.asc_nulls_last("store_id"))
        )
        store_ids = [store_id for (store_id,) in distinct_stores.take(max_stores + 1)]
        if len(store_ids) > max_stores:
            raise JobError(
                f"More than {max_stores} stores don't fit the columns of a matrix."
            )
        return cls(
            row_key,
            value_col,
            dict(cells.dtypes)[value_col],
            _column_names(store_ids, reserved=row_key),
        )

    def wide(self, cells: DataFrame, fill_value: int | None = None) -> DataFrame:
        """Pivot to one row per row key, using `fill_value` for missing or null cells."""
        grouped = cells.groupBy(self.row)
        if not self.stores:
            return grouped.count().drop("count")
        store_cols = list(self.stores)
        store_number = F.array_position(
            F.lit(list(self.stores.values())), F.col("store_id")
        )
        # A null store id, if present, maps to the last column.
        numbered = cells.withColumn(
            "store_number", F.coalesce(store_number, F.lit(len(store_cols)))
        )
        pivoted = numbered.groupBy(self.row).pivot(
            "store_number", list(range(1, len(store_cols) + 1))
        )
        matrix = pivoted.max(self.value)
        return (matrix if fill_value is None else matrix.fillna(fill_value)).toDF(
            self.row, *store_cols
        )

    def cells(self, matrix: DataFrame) -> DataFrame:
        """Unpivot a wide matrix to one row per cell."""
        store_cols = [f"store_{index}" for index in range(len(self.stores))]
        store_ids = (
            F.lit(list(self.stores.values())).cast("array<string>").alias("store_id")
        )
        values = (
            F.array(*store_cols).cast(f"array<{self.value_type}>").alias(self.value)
        )
        with_arrays = matrix.toDF(self.row, *store_cols).select(
            self.row, store_ids, values
        )
        return with_arrays.select(
            self.row, F.inline(F.arrays_zip("store_id", self.value))
        )


def _column_names(store_ids: list[str | None], reserved: str) -> dict[str, str | None]:
    """Map unique column names to store ids.

    Column names are case-insensitive, so `store-we` after `STORE-WE` becomes `store-we (2)`.
    """
    used_names = {reserved.lower(), ""}
    columns = {}
    for store_id in store_ids:
        name = base_name = NO_STORE if store_id is None else store_id
        suffix = 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name} ({suffix})"
        used_names.add(name.lower())
        columns[name] = store_id
    return columns
