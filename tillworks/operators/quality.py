"""Data quality checks on the entity tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions import parsing
from tillworks.functions.measures import TAX_RATE, sum_money, apply_rate
from tillworks.operators.relational import union_all
from tillworks.schemas import MONEY_TOTAL, Columns


def completeness(df: DataFrame) -> DataFrame:
    """Return a one-row summary with the total row count and the number of rows without nulls or NaNs."""
    schema = dict(df.dtypes)
    counts = df.selectExpr(
        "count(*) AS row_count", f"count_if({is_complete(schema)}) AS complete_rows"
    )
    return completeness_from_counts(counts, schema)


def is_complete(schema: Columns) -> str:
    """Build a SQL predicate that is true when no column is null or NaN."""
    return " AND ".join(
        f"{name} IS NOT NULL"
        + (f" AND NOT isnan({name})" if sql_type == "double" else "")
        for name, sql_type in schema.items()
    )


def completeness_from_counts(counts: DataFrame, schema: Columns) -> DataFrame:
    """Build the `completeness` summary from a table's schema and precomputed `row_count` and `complete_rows`."""
    numeric_column_count = sum(map(parsing.is_numeric, schema.values()))
    per_mille_sql = "(2000 * complete_rows + row_count) div nullif(2 * row_count, 0)"
    return counts.selectExpr(
        "row_count",
        f"{numeric_column_count} AS numeric_columns",
        "complete_rows",
        f"cast(({per_mille_sql}) * 0.1 AS decimal(4,1)) AS complete_percentage",
    )


def find_mismatched_totals(
    sales: DataFrame, lines: DataFrame, tax_rate: Decimal = TAX_RATE
) -> DataFrame:
    """Return sales whose header item count, gross, tax or total does not reconcile with their lines."""
    line_totals = lines.groupBy("sale_id").agg(
        F.count("*").alias("line_count"),
        sum_money("gross_amount").alias("line_gross"),
        sum_money("net_amount").alias("line_net"),
    )
    taxable_amount = F.expr("line_net - coalesce(discount_header, 0)")
    return (
        sales.join(line_totals, "sale_id")
        .withColumn("expected_tax", apply_rate(taxable_amount, tax_rate, MONEY_TOTAL))
        .withColumn(
            "expected_total", (taxable_amount + F.col("expected_tax")).cast(MONEY_TOTAL)
        )
        .selectExpr(
            "sale_id",
            "line_count",
            "line_gross",
            "expected_tax",
            "expected_total",
            "items_count IS DISTINCT FROM line_count AS count_differs",
            "gross_amount IS DISTINCT FROM line_gross AS gross_differs",
            "tax IS DISTINCT FROM expected_tax AS tax_differs",
            "total_amount IS DISTINCT FROM expected_total AS total_differs",
        )
        .filter("count_differs OR gross_differs OR tax_differs OR total_differs")
    )


def find_dangling_ids(
    sales: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    documents: DataFrame,
) -> DataFrame:
    """Return referential integrity violations, one row per violation type and id, with the affected row count."""
    return union_all(
        [
            _find_dangling_sale_ids(sales, lines, documents),
            _find_unmatched_keys("unknown_product", lines, products, "product_id"),
            _find_unmatched_keys("unknown_customer", sales, customers, "customer_id"),
        ]
    )


def _find_dangling_sale_ids(
    sales: DataFrame, lines: DataFrame, documents: DataFrame
) -> DataFrame:
    """Run all three `sale_id` integrity checks with a single shuffle."""
    tables = {"headers": sales, "lines": lines, "documents": documents}
    sale_ids = union_all(
        df.selectExpr("sale_id", f"{source} AS source")
        for source, df in enumerate(tables.values())
    )
    counts = sale_ids.groupBy("sale_id").agg(
        *(
            F.expr(f"count_if(source = {source}) AS {name}")
            for source, name in enumerate(tables)
        )
    )
    violations = counts.filter("headers = 0 OR lines = 0").selectExpr("""stack(3,
            'line_without_sale', sale_id, lines,
            'sale_without_lines', sale_id, headers,
            'document_without_sale', sale_id, if(headers = 0, documents, 0L)
        ) AS (problem, entity_id, affected_rows)""")
    return violations.filter("affected_rows > 0")


def _find_unmatched_keys(
    violation_type: str, facts: DataFrame, dimension: DataFrame, join_key: str
) -> DataFrame:
    key_counts = facts.filter(F.col(join_key).isNotNull()).groupBy(join_key).count()
    return key_counts.join(dimension, join_key, "left_anti").selectExpr(
        f"'{violation_type}' AS problem",
        f"{join_key} AS entity_id",
        "count AS affected_rows",
    )
