"""Normalize a flat order export into entity files."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from tillworks.functions.standins import DEFAULT_SEED
from tillworks.operators import normalize
from tillworks.operators.normalize import HEADER_DISCOUNT_RATE, remap_keys
from tillworks.schemas import CUSTOMERS, ENTITIES, PRODUCTS, SALE_LINES, SALES, Entity
from tillworks.session import map_concurrently, run_concurrently
from tillworks.sources.csv_files import write_entity
from tillworks.sources.exports import Export, export_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NormalizedOrders:
    files: dict[Entity, Export]
    rejected: DataFrame

    def row_counts(self) -> dict[str, int]:
        return {entity.name: export.row_count for entity, export in self.files.items()}


def quarantine(raw_lines: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write typed, trimmed valid rows to `valid_lines` and raw invalid rows to `rejected_lines`."""
    validated = normalize.validate(raw_lines)
    valid, rejected = run_concurrently(
        raw_lines.sparkSession,
        lambda: export_parquet(
            normalize.valid_lines(validated), f"{output}/valid_lines"
        ),
        lambda: export_parquet(
            normalize.rejected_lines(validated), f"{output}/rejected_lines"
        ),
    )
    return valid, rejected


def coded_table_path(output: str, entity: Entity) -> str:
    """Return the path where `normalize_orders` writes an entity with its surrogate and natural keys."""
    return f"{output}/coded_{entity.name}"


def normalize_orders(
    raw_lines: DataFrame,
    output: str,
    *,
    discount_rate: Decimal | None = HEADER_DISCOUNT_RATE,
    seed: int = DEFAULT_SEED,
) -> NormalizedOrders:
    """Write the four entities as CSV directories under `output`, with consecutive ids starting at 1."""
    spark = raw_lines.sparkSession
    valid, rejected = quarantine(raw_lines, output)
    priced_lines = normalize.price_lines(valid)
    extractors = {
        PRODUCTS: lambda: normalize.extract_products(priced_lines, seed),
        CUSTOMERS: lambda: normalize.extract_customers(priced_lines),
        SALES: lambda: normalize.extract_sales(
            priced_lines, discount_rate=discount_rate, seed=seed
        ),
    }
    products, customers, sales = map_concurrently(
        spark,
        lambda entity: export_parquet(
            extractors[entity](), coded_table_path(output, entity)
        ),
        extractors,
    )
    lines = remap_keys(
        normalize.number_lines(priced_lines), products, "product_code", "product_id"
    )
    entities = {
        PRODUCTS: products,
        CUSTOMERS: normalize.backfill_customers(customers, seed),
        SALES: remap_keys(sales, customers, "customer_code", "customer_id"),
        SALE_LINES: remap_keys(lines, sales, "order_code", "sale_id"),
    }
    exports = map_concurrently(
        spark, lambda entity: write_entity(entities[entity], output, entity), ENTITIES
    )
    result = NormalizedOrders(dict(zip(ENTITIES, exports)), rejected)
    log.info("Wrote entity files to %s: %s", output, result.row_counts())
    return result
