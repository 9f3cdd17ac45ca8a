"""Graph algorithms on the product similarity model: connected components (families) and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.relational import join_to_aggregate
from tillworks.scratch import materialize

STRONG_SIMILARITY = 0.15

DAMPING = 0.85
ITERATIONS = 20
_ITERATIONS_PER_CHECKPOINT = 5


def find_product_families(
    neighbors: DataFrame, min_similarity: float = STRONG_SIMILARITY
) -> DataFrame:
    """Group products connected by at least `min_similarity` into families, each identified by its lowest id."""
    edges = neighbors.filter(F.col("similarity") >= min_similarity).selectExpr(
        "greatest(product_id, neighbor_id) AS high",
        "least(product_id, neighbor_id) AS low",
    )
    components = connected_components(edges).toDF("product_id", "family_id")
    family_sizes = components.groupBy("family_id").agg(
        F.expr("count(*) + 1 AS family_size")
    )
    members = (
        neighbors.filter("neighbor_rank = 1")
        .join(components, "product_id", "left")
        .selectExpr("product_id", "coalesce(family_id, product_id) AS family_id")
    )
    return join_to_aggregate(members, family_sizes, "family_id", "left").selectExpr(
        "product_id", "family_id", "coalesce(family_size, 1) AS family_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges (`high` > `low`) until all other nodes of a component point to its minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond", SoCC 2014. Long paths shrink geometrically, and no step collects a node's neighbours.
    """
    edges = materialize(edges.distinct(), "links")
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def centrality(
    neighbors: DataFrame, damping: float = DAMPING, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute weighted PageRank: how often a random walk over recommendations visits each product."""
    edges = neighbors.filter("similarity > 0")
    endpoints = edges.selectExpr("""stack(2,
            product_id, struct(neighbor_id, similarity),
            neighbor_id, NULL
        ) AS (product_id, edge)""")
    # Each adjacency list is bounded by the model's neighbour count.
    nodes = materialize(
        endpoints.groupBy("product_id").agg(
            F.expr("collect_list(edge) AS edges"),
            F.expr("sum(edge.similarity) AS out_weight"),
            F.expr("count_if(edge IS NULL) AS in_degree"),
        ),
        "nodes",
    )
    initial_rank = 1 / max(nodes.count(), 1)
    page_rank = (1 - damping) * initial_rank + damping * F.coalesce(
        "inflow", F.lit(0.0)
    )
    inflows = nodes.select("product_id", F.lit(initial_rank).alias("inflow"))
    for iteration in range(1, iterations + 1):
        inflows = (
            nodes.join(inflows, "product_id", "left")
            .select((page_rank / F.col("out_weight")).alias("flow"), F.inline("edges"))
            .groupBy(F.expr("neighbor_id AS product_id"))
            .agg(F.expr("sum(flow * similarity) AS inflow"))
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            inflows = materialize(inflows, "inflows")
    return nodes.join(inflows, "product_id", "left").select(
        "product_id", page_rank.alias("centrality"), "in_degree"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return join_to_aggregate(edges, min_neighbors, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = join_to_aggregate(edges, min_neighbors, "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(points_down) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
