"""Large Parquet tables partitioned by key range, with data skipping for key lookups.

Each partition holds the ids that share their high-order bits, sorted and stored in small pages. Lookups skip
data at three levels: partition pruning skips partitions with no requested id, statistics and Bloom filters skip
row groups, and the page index skips pages. The rows scanned therefore scale with the number of requested ids,
regardless of their distribution or the table size. Predicate size is capped: a lookup that would exceed the cap
scans more rows instead.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillworks.filesystem import Folder
from tillworks.operators.relational import compute_once, union_all
from tillworks.schemas import Columns, to_ddl
from tillworks.session import IN_FILTER_THRESHOLD_KEY

PARTITION_COLUMN = "key_range"
ROWS_PER_PARTITION = 1_000_000
MAX_PARTITIONS = 20_000
ROWS_PER_PAGE = 256
# Lookup ids are grouped into cells of 256 consecutive ids. Bounds are pushed down for at most this many cells.
MAX_CELLS = 8_192
# Dense cells are coalesced into at most this many id ranges.
MAX_RANGES = 128

_CELL_BITS = 8
_SAMPLED_IDS_PER_PARTITION = 50
# With more predicates, compiling the generated code would take longer than reading the pages.
_PREDICATES_PER_SCAN = 32
_LAYOUT_LABEL_PATTERN = re.compile(r"-by-(\d+)-(\d+)$")


@dataclass(frozen=True)
class KeyLayout:
    """A layout that assigns each id to partition `id >> shift`, with about `pages` pages per partition."""

    shift: int
    pages: int

    @classmethod
    def choose(
        cls,
        df: DataFrame,
        key: str,
        row_count: int,
        rows_per_partition: int = ROWS_PER_PARTITION,
    ) -> KeyLayout:
        """Choose the narrowest key ranges within the partition limit for `row_count`, using a bounded id sample."""
        max_partitions = min(math.ceil(row_count / rows_per_partition), MAX_PARTITIONS)
        fraction = min(
            _SAMPLED_IDS_PER_PARTITION * max_partitions / max(row_count, 1), 1.0
        )
        ids = (
            df.select(key)
            .dropna()
            .sample(fraction, seed=0)
            .toArrow()
            .column(0)
            .to_numpy()
        )
        shift = next(
            (
                bits
                for bits in range(_CELL_BITS, 63)
                if len(set(ids >> bits)) <= max_partitions
            ),
            63,
        )
        return cls(
            shift, math.ceil(row_count / max(len(set(ids >> shift)), 1) / ROWS_PER_PAGE)
        )

    @classmethod
    def named_by(cls, label: str) -> KeyLayout | None:
        """Parse the layout from a label's `suffix`, or return None if it has none."""
        match = _LAYOUT_LABEL_PATTERN.search(label)
        return match and cls(*map(int, match.groups()))

    @property
    def suffix(self) -> str:
        return f"-by-{self.shift}-{self.pages}"

    @property
    def pages_per_cell(self) -> int:
        """The estimated number of pages per cell, which exceeds one when ids have multiple rows."""
        return max(round(self.pages / 2 ** (self.shift - _CELL_BITS)), 1)

    def write(self, df: DataFrame, keys: Sequence[str], path: str) -> None:
        """Write sorted, partitioned Parquet. Tasks are balanced, so a skewed partition just gets more files."""
        options = {
            "parquet.page.row.count.limit": ROWS_PER_PAGE,
            f"parquet.bloom.filter.enabled#{keys[0]}": True,
        }
        sorted_df = df.withColumn(
            PARTITION_COLUMN, F.shiftright(keys[0], self.shift)
        ).orderBy(PARTITION_COLUMN, *keys)
        sorted_df.write.options(**options).partitionBy(PARTITION_COLUMN).parquet(path)


class RangePartitionedTable:
    """A reader for a table written by `KeyLayout.write`. Partitions are listed once, at construction."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        key: str,
        layout: KeyLayout,
    ) -> None:
        self._key, self._layout = key, layout
        self.rows = spark.read.schema(
            to_ddl({**columns, PARTITION_COLUMN: "bigint"})
        ).parquet(path)
        matches = (
            re.fullmatch(rf"{PARTITION_COLUMN}=(-?\d+)", name)
            for name in Folder(spark, path).names()
        )
        partition_values = pa.array(
            [int(match[1]) for match in matches if match], pa.int64()
        )
        self._folders = spark.createDataFrame(
            pa.table({PARTITION_COLUMN: partition_values})
        )

    def around(self, keys_df: DataFrame, max_cells: int = MAX_CELLS) -> DataFrame:
        """Return a superset of the rows whose key appears in `keys_df`.

        Partitions are taken in ascending order of estimated pages to read (`crowd`), and their cells become
        predicates pushed down to the page index. Once a partition needs over half its pages, or `max_cells` is
        exceeded, the remaining partitions with a requested id are scanned in full via dynamic partition pruning.
        """
        key = self._key
        sort_cols = ["crowd", PARTITION_COLUMN]
        cells_df = (
            keys_df.select(
                key,
                F.shiftright(F.col(key).cast("long"), self._layout.shift).alias(
                    PARTITION_COLUMN
                ),
            )
            .join(F.broadcast(self._folders), PARTITION_COLUMN, "left_semi")
            .distinct()
            .groupBy(PARTITION_COLUMN, F.shiftright(key, _CELL_BITS))
            .agg(
                F.min(key).alias("low"),
                F.max(key).alias("high"),
                F.count("*").alias("ids"),
            )
        )
        page_counts_df = cells_df.groupBy(PARTITION_COLUMN).agg(
            F.expr(f"sum(least(ids, {self._layout.pages_per_cell})) AS crowd")
        )
        ranked_df = (
            cells_df.join(F.broadcast(page_counts_df), PARTITION_COLUMN)
            .select(*sort_cols, "low", "high", "ids")
            .orderBy(*sort_cols)
        )
        cells = ranked_df.take(max_cells + 1)
        in_threshold = int(self.rows.sparkSession.conf.get(IN_FILTER_THRESHOLD_KEY))
        cutoffs = [
            cell[:2]
            for i, cell in enumerate(cells)
            if 2 * cell.crowd > self._layout.pages or i == max_cells
        ]
        scans = [
            self._passing(predicates[i : i + _PREDICATES_PER_SCAN])
            for predicates in _build_key_predicates(
                key,
                [cell for cell in cells if not cutoffs or cell[:2] < cutoffs[0]],
                in_threshold,
            )
            for i in range(0, len(predicates), _PREDICATES_PER_SCAN)
        ]
        if cutoffs:
            page_count, partition = cutoffs[0]
            full_scan_partitions_df = page_counts_df.filter(
                f"crowd > {page_count} OR crowd = {page_count} AND {PARTITION_COLUMN} >= {partition}L"
            ).select(PARTITION_COLUMN)
            scans.append(
                self.rows.join(F.broadcast(full_scan_partitions_df), PARTITION_COLUMN)
            )
        result_df = union_all(scans or [self.rows.limit(0)]).drop(PARTITION_COLUMN)
        # With a plain key column, Catalyst would propagate all these filters to anything joined on the key.
        return compute_once(
            result_df.withColumnRenamed(key, "scanned_key"), "scanned_key", key
        ).select(*result_df.columns)

    def _passing(self, predicates: Sequence[_KeyPredicate]) -> DataFrame:
        partitions = _format_in_list(
            partition for predicate in predicates for partition in predicate.folders
        )
        return self.rows.filter(
            f"{PARTITION_COLUMN} IN ({partitions}) AND {_search(self._key, predicates)}"
        )


@dataclass(frozen=True)
class _KeyPredicate:
    """A SQL predicate on the key, with its lower bound (`low`) and the partitions it covers (`folders`)."""

    low: int
    condition: str
    folders: frozenset[int]


def _build_key_predicates(
    key: str, cells: Sequence[Row], in_threshold: int
) -> tuple[list[_KeyPredicate], list[_KeyPredicate]]:
    """Build sorted, disjoint predicates: ranges for cells with more than two ids, and IN lists for all other ids."""
    cells = sorted(cells, key=lambda cell: cell.low)
    ranges = _coalesce_ranges([cell for cell in cells if cell.ids > 2])
    range_partitions: list[set[int]] = [set() for _ in ranges]
    partition_by_id: dict[int, int] = {}
    for cell in cells:
        i = bisect_right(ranges, cell.low, key=lambda bounds: bounds[0]) - 1
        if i >= 0 and cell.high <= ranges[i][1]:
            range_partitions[i].add(cell[PARTITION_COLUMN])
        else:
            partition_by_id[cell.low] = partition_by_id[cell.high] = cell[
                PARTITION_COLUMN
            ]
    ids = list(partition_by_id)
    chunk_size = max(in_threshold, 1)
    chunks = (ids[i : i + chunk_size] for i in range(0, len(ids), chunk_size))
    return (
        [
            _KeyPredicate(
                low, f"{key} >= {low}L AND {key} <= {high}L", frozenset(partitions)
            )
            for (low, high), partitions in zip(ranges, range_partitions)
        ],
        [
            _KeyPredicate(
                chunk[0],
                f"{key} IN ({_format_in_list(chunk)})",
                frozenset(map(partition_by_id.get, chunk)),
            )
            for chunk in chunks
        ],
    )


def _coalesce_ranges(cells: Sequence[Row]) -> list[tuple[int, int]]:
    """Coalesce sorted cells into at most `MAX_RANGES` (low, high) ranges, splitting at the widest gaps."""
    if not cells:
        return []
    gaps = sorted(
        ((cells[i].low - cells[i - 1].high, i) for i in range(1, len(cells))),
        reverse=True,
    )
    splits = sorted(i for gap, i in gaps[: MAX_RANGES - 1] if gap > 1 << _CELL_BITS)
    return [
        (cells[start].low, cells[end - 1].high)
        for start, end in zip([0, *splits], [*splits, len(cells)])
    ]


def _format_in_list(values: Iterable[int]) -> str:
    return ", ".join(f"{value}L" for value in sorted(set(values)))


def _search(key: str, predicates: Sequence[_KeyPredicate]) -> str:
    """Combine sorted predicates into a SQL binary search, so only a few are evaluated per row."""
    if len(predicates) == 1:
        return predicates[0].condition
    mid = len(predicates) // 2
    left_expr = _search(key, predicates[:mid])
    right_expr = _search(key, predicates[mid:])
    pivot = predicates[mid].low
    return f"({key} < {pivot}L AND {left_expr} OR {key} >= {pivot}L AND {right_expr})"
