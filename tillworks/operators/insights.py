"""Analytics on stored recommendation documents, in current and legacy formats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions import parsing
from tillworks.functions.measures import sum_money
from tillworks.functions.numbers import (
    first_finite,
    quotient_in_hundredths,
    array_size_or_zero,
)
from tillworks.operators.documents import (
    CONFIDENCE_FACTOR,
    NO_CATEGORY,
    with_product_labels,
)
from tillworks.operators.relational import (
    compute_once,
    join_to_aggregate,
    top_k,
    top_k_per_group,
)
from tillworks.schemas import MONEY

# Fallback labels for a missing customer name and for any other missing value.
UNNAMED_CUSTOMER = "Cliente #"
NOT_AVAILABLE = "N/A"

_SCORE_FIELDS = ("product_id", "relevancia", "score")
_LABEL_FIELDS = ("product_name", "name", "category")

# Fits a score's shortest decimal representation, with enough precision to scale it to a percentage exactly.
_EXACT_DECIMAL_TYPE = "decimal(29,20)"

# A score within this fraction of the bin width from a bin edge is treated as being on the edge.
_EDGE_TOLERANCE = 1e-9


def entries(
    documents: DataFrame, *passthrough_cols: str, labels: bool = False
) -> DataFrame:
    """Explode documents of any format to one row per `entry`, with its `entry_position`, `product_id` and `score`."""
    entries_expr = _project_entry_fields(
        *_SCORE_FIELDS, *(_LABEL_FIELDS if labels else ())
    )
    exploded = documents.selectExpr(
        "sale_id", *passthrough_cols, f"posexplode({entries_expr}) AS (at, entry)"
    )
    return exploded.selectExpr(
        "* EXCEPT (at)",
        "at + 1 AS entry_position",
        "entry.product_id",
        f"{_score('entry')} AS score",
    )


def flatten(documents: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per entry, with its product name and category."""
    return labelled(entries(documents, labels=True), products).selectExpr(
        "sale_id", "entry_position", "product_id", "product_name", "category", "score"
    )


def labelled(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add product labels, preferring the entry's own even if stale. Only unnamed entries fall back to the catalogue."""
    entry_name = "coalesce(nullif(entry.product_name, ''), nullif(entry.name, ''))"
    fallback_category = f"if({entry_name} IS NULL, category, '{NO_CATEGORY}')"
    return with_product_labels(df, products).selectExpr(
        *df.columns,
        f"coalesce({entry_name}, product_name) AS product_name",
        f"coalesce(nullif(entry.category, ''), {fallback_category}) AS category",
    )


def rerank(documents: DataFrame) -> DataFrame:
    """Normalize entries to the current format: sorted by score, with ranks and all percentages.

    Stored percentages are kept and missing ones are computed. Each document is processed within its
    own row, so no shuffle is needed.
    """
    scores_expr = f"transform(recommendations, entry -> {_score('entry')})"
    sorted_indices = "sort_array(transform(scores, (score, at) -> struct(-round(score, 4) + 0, at))).at"
    ranked = (
        compute_once(
            documents.select("sale_id", "recommendations"), scores_expr, "scores"
        )
        .selectExpr("*", "array_min(scores) AS low", "array_max(scores) AS high")
        .selectExpr("*", f"posexplode({sorted_indices}) AS (above, at)")
        .selectExpr("*", "recommendations[at] AS entry", "scores[at] AS score")
    )
    stored_pct = first_finite("entry.relevancia_percentage", "entry.score_percentage")
    confidence = f"least({_scaled_percentage(stored_pct, CONFIDENCE_FACTOR)}, 100)"
    stored_confidence = f"round({first_finite('entry.confidence_percentage')}, 2)"
    rank_basis_points = quotient_in_hundredths(
        "100L * (size(scores) - above)", "size(scores)"
    )
    return ranked.selectExpr(
        "sale_id",
        "above + 1 AS ranking",
        "at + 1 AS entry_position",
        "entry.product_id",
        "score",
        f"{_scaled_percentage(stored_pct, '1')} AS score_percentage",
        f"coalesce({stored_confidence}, {confidence}) AS confidence_percentage",
        f"{rank_basis_points} / 100 AS ranking_percentage",
    )


def per_sale_stats(documents: DataFrame) -> DataFrame:
    """Aggregate the displayed percentages of each document that has entries."""
    return (
        rerank(documents)
        .groupBy("sale_id")
        .agg(
            F.count("*").cast("int").alias("entry_count"),
            F.avg("score_percentage").alias("avg_score_percentage"),
            F.max("score_percentage").alias("max_score_percentage"),
            F.avg("confidence_percentage").alias("avg_confidence_percentage"),
        )
    )


def overall_stats(documents: DataFrame) -> DataFrame:
    """Return one row of summary statistics. The document count includes documents without entries."""
    exploded = documents.selectExpr(
        f"posexplode_outer({_project_entry_fields(*_SCORE_FIELDS)}) AS (at, entry)"
    )
    scored = exploded.selectExpr(
        "*", f"if(at IS NULL, NULL, {_score('entry')}) AS score"
    )
    return scored.selectExpr(
        "count_if(coalesce(at, 0) = 0) AS document_count",
        "count(at) AS entry_count",
        "count(DISTINCT entry.product_id) AS distinct_products",
        "avg(score) AS avg_score",
        "max(score) AS max_score",
        "min(score) AS min_score",
    )


def score_histogram(documents: DataFrame, bins: int = 20) -> DataFrame:
    """Count entries in equal-width bins from the minimum score to the maximum, including empty bins."""
    return histogram(entries(documents).selectExpr("score", "1L AS entries"), bins)


def histogram(scores: DataFrame, bins: int = 20) -> DataFrame:
    """Compute `score_histogram` from rows with a `score` and its count of `entries`."""
    min_score, max_score = scores.selectExpr("min(score)", "max(score)").first()
    all_bins = scores.sparkSession.range(
        1, 1 if min_score is None else bins + 1, numPartitions=1
    )
    min_score, bin_width = (
        (0.0, 0.0) if min_score is None else (min_score, (max_score - min_score) / bins)
    )
    bin_index = (
        F.floor((F.col("score") - min_score) / bin_width + _EDGE_TOLERANCE)
        if bin_width
        else F.lit(0)
    )
    counts = scores.groupBy(F.least(bin_index + 1, F.lit(bins)).alias("id")).agg(
        F.sum("entries").alias("count")
    )
    return all_bins.join(counts, "id", "left").select(
        F.col("id").cast("int").alias("bin_number"),
        (min_score + (F.col("id") - 1) * bin_width).alias("bin_low"),
        (min_score + F.col("id") * bin_width).alias("bin_high"),
        F.coalesce("count", F.lit(0)).alias("entry_count"),
    )


def most_recommended(
    documents: DataFrame, products: DataFrame, k: int = 20
) -> DataFrame:
    """Return the `k` most frequently recommended products, each labelled from its latest entry."""
    recommended = documents.selectExpr(
        "explode(recommendations.product_id) AS product_id"
    ).dropna()
    counts = recommended.groupBy("product_id").agg(
        F.count("*").alias("times_recommended")
    )
    top_products = top_k(
        counts, k, [F.desc("times_recommended"), F.asc("product_id")], "count_rank"
    )
    recency_order = [
        F.desc_nulls_last("created_at"),
        F.asc("sale_id"),
        F.asc("entry_position"),
    ]
    matched_entries = entries(documents, "created_at", labels=True).join(
        F.broadcast(top_products), "product_id"
    )
    latest_entries = top_k_per_group(
        matched_entries, ["product_id"], 1, recency_order, "age_rank"
    )
    return labelled(latest_entries, products).selectExpr(
        "count_rank", "product_id", "product_name", "category", "times_recommended"
    )


def unserved_sales(documents: DataFrame) -> DataFrame:
    """Return documents without entries and the reason: an empty basket or no neighbours in the model."""
    return documents.filter(f"{array_size_or_zero('recommendations')} = 0").selectExpr(
        "sale_id",
        f"{array_size_or_zero('basket_products')} AS basket_size",
        "if(basket_size = 0, 'empty_basket', 'no_neighbors') AS reason",
    )


def sale_context(
    documents: DataFrame, sales: DataFrame, customers: DataFrame
) -> DataFrame:
    """Look up the customer, store, payment and totals of each document's sale, with fallbacks for missing values."""
    headers = sales.withColumnRenamed("customer_id", "header_customer_id")
    full_name = parsing.trim_whitespace("concat_ws(' ', first_name, last_name)")
    fallback_name = f"concat('{UNNAMED_CUSTOMER}', customer_id)"
    return (
        documents.select("sale_id", "customer_id", "basket_products")
        .join(headers, "sale_id", "left")
        .withColumn("customer_id", F.coalesce("customer_id", "header_customer_id"))
        .join(customers, "customer_id", "left")
        .selectExpr(
            "sale_id",
            "customer_id",
            f"coalesce(nullif({full_name}, ''), {fallback_name}) AS customer_name",
            "email",
            "store_id",
            "payment_type",
            f"coalesce(total_amount, cast(0 AS {MONEY})) AS total_amount",
            f"coalesce(items_count, {array_size_or_zero('basket_products')}) AS items_count",
        )
        .fillna(NOT_AVAILABLE)
    )


def basket_detail(
    documents: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the priced lines of each document's sale, falling back to the document's basket if there are none."""
    matched_lines = lines.join(documents, "sale_id", "left_semi")
    cart_totals = matched_lines.groupBy("sale_id").agg(
        sum_money("net_amount").alias("cart_total")
    )
    quantity = f"coalesce({first_finite('quantity')}, 1)"
    price = f"coalesce(unit_price, cast(0 AS {MONEY}))"
    list_amount = (
        f"try_cast({price} * try_cast({quantity} AS decimal(28,16)) AS {MONEY})"
    )
    priced_lines = join_to_aggregate(matched_lines, cart_totals, "sale_id").selectExpr(
        "sale_id",
        "line_n",
        "'lines' AS origin",
        "product_id",
        f"{quantity} AS quantity",
        f"{price} AS unit_price",
        f"coalesce(net_amount, {list_amount}) AS subtotal",
        "cart_total",
    )
    fallback_lines = (
        documents.join(cart_totals, "sale_id", "left_anti")
        .selectExpr("sale_id", "posexplode(basket_products) AS (at, product_id)")
        .selectExpr("sale_id", "at + 1 AS line_n", "'basket' AS origin", "product_id")
    )
    detail = with_product_labels(
        priced_lines.unionByName(fallback_lines, allowMissingColumns=True), products
    )
    measure_cols = ("quantity", "unit_price", "subtotal", "cart_total")
    return detail.selectExpr(
        *fallback_lines.columns, "product_name", "category", *measure_cols
    )


def _scaled_percentage(stored_pct: str, factor: str) -> str:
    """Build SQL for `factor` times the stored percentage, falling back to the min-max normalized score.

    The result has two decimal places. Decimal arithmetic keeps it exact, so 12.345 rounds half up
    as expected; doubles are used only for magnitudes that don't fit in a decimal.
    """
    stored_decimal, score, low, high = (
        f"try_cast({expr} AS {_EXACT_DECIMAL_TYPE})"
        for expr in (stored_pct, "score", "low", "high")
    )
    normalized_score = quotient_in_hundredths(
        f"cast(100 * {factor} AS decimal(3,0)) * ({score} - {low})", f"{high} - {low}"
    )
    return f"""coalesce(
        double(round({factor} * {stored_decimal}, 2)),
        round({factor} * {stored_pct}, 2),
        {normalized_score} / 100,
        round(100 * {factor} * try_divide(score - low, high - low), 2),
        0)"""


def _project_entry_fields(*fields: str) -> str:
    """Build SQL that selects only `fields` from the entries. Spark doesn't prune exploded structs automatically."""
    return f"arrays_zip({', '.join(f'recommendations.{name}' for name in fields)})"


def _score(entry: str) -> str:
    return f"coalesce({first_finite(f'{entry}.relevancia', f'{entry}.score')}, 0)"
