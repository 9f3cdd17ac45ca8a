"""An exact Jaccard self-join on word shingles, using a size-aware heavy-light join.

1. Documents with the same set size and the same shared shingles (`shingles`) have the same links, so they
   are collapsed into one representative set. This covers exact duplicates, and near duplicates with edits
   at the same positions.
2. Prefix filtering: two sets that meet the similarity threshold share at least two tokens in their
   prefixes, i.e. their rarest tokens (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", SIGMOD 2012).
3. Prefix overlaps are found as in Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical
   Guarantees", SIGMOD 2018. Small prefixes enumerate their two-token subsets and are joined on them.
   Large prefixes scan the inverted lists of their tokens. The size boundary is chosen to minimize cost.
4. Candidate pairs are never materialized as rows. Sets are partitioned into bounded blocks, and the subsets
   and inverted lists identify the block pairs (tiles) that contain candidates. One task per tile generates
   and verifies them. It returns only link counts and a spanning forest, so a cluster of near duplicates is
   spread over many tasks, each with output proportional to its block sizes.
5. Counting every link in a cluster requires a tile for every pair of its blocks. When only the components
   are needed, a first pass connects large clusters using a few tiles per block, and the second pass skips
   comparisons within them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import tiles
from tillworks.llm.shingles import find_shared_shingles
from tillworks.llm.tasks import with_row_struct, checkpointed, map_groups
from tillworks.operators.graph import connected_components
from tillworks.operators.relational import (
    join_to_aggregate,
    repartition_for_parallelism,
)

# Candidate size boundaries. Larger prefixes have too many subsets, so they always scan the inverted lists.
_BOUNDARIES = range(1, 13)
# Up to this many blocks, the spanning pass would need as many tiles as an all-pairs comparison.
_FEW_BLOCKS = 2

_SUBSETS = """flatten(transform(
    prefix, (token, at) -> transform(slice(prefix, at + 2, size(prefix)), later -> xxhash64(token, later))
))"""


@dataclass(frozen=True)
class JoinOptions:
    """Similarity join options. The first two define a match; the rest affect the plan but never the result."""

    shingle_words: int = 5
    min_percent: int = 80
    block_sets: int = 512
    block_tokens: int = 1 << 19
    # Maximum prefix size for subset enumeration, or None to choose it by cost.
    boundary: int | None = None

    def __post_init__(self) -> None:
        if not 50 < self.min_percent <= 100:
            raise ValueError(
                "min_percent must be above 50, so that different linked sets share two shingles."
            )


def near_duplicates(
    documents: DataFrame, options: JoinOptions = JoinOptions(), count_links: bool = True
) -> DataFrame:
    """Return `n_shingles`, `component_id` and, if `count_links` is set, `n_links` for each `doc_id`.

    The full `text` is split on ASCII whitespace, with A-Z lowercased. A document's set is its distinct
    shingles, or its entire word sequence if that is shorter than one shingle. Two documents are linked when
    their Jaccard similarity is at least `min_percent`, and each connected component is identified by its
    lowest id. A text that is null or has no words has an empty set and no links. Rows that share an id are
    treated as one document with the union of their shingles, and rows with a null id are dropped. Other
    columns are ignored, and empty input produces empty output.
    """
    shingle_sets = checkpointed(
        find_shared_shingles(
            documents, options.shingle_words, options.min_percent
        ).withColumn(
            "digest",
            F.expr(
                "if(size(tokens) > 0, (n_shingles, xxhash64(tokens), xxhash64(1, tokens)), NULL)"
            ),
        ),
        "shingle-sets",
    )
    candidate_sets = shingle_sets.filter("digest IS NOT NULL")
    set_classes = checkpointed(
        candidate_sets.groupBy("digest").agg(
            F.min("doc_id").alias("set_id"),
            F.count("*").alias("members"),
            F.first("n_shingles").alias("size"),
            F.first("tokens").alias("tokens"),
        ),
        "set-classes",
    )
    digest_summary = _summarize_by_digest(
        set_classes,
        _join_similar_sets(set_classes, options, count_links),
        options.min_percent,
    )
    candidate_results = join_to_aggregate(
        candidate_sets.drop("tokens"), digest_summary, "digest"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_links > 0, component_id, doc_id) AS component_id",
        "n_links",
    )
    result = candidate_results.union(
        shingle_sets.filter("digest IS NULL").selectExpr(
            "doc_id", "n_shingles", "doc_id", "0L"
        )
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Keep the document with the lowest id in each component, preserving all columns.

    Rows that share an id are deduplicated to one, chosen by text hash. All rows with a null id are kept.
    """
    near_duplicate_ids = (
        near_duplicates(documents, options, count_links=False)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    repeated_ids = checkpointed(
        documents.groupBy("doc_id").count().dropna().filter("count > 1").drop("count"),
        "repeated",
    )
    rows = with_row_struct(documents, "doc_id")
    near_duplicate_ids = checkpointed(near_duplicate_ids, "copies")
    deduplicated = rows.join(
        near_duplicate_ids.union(repeated_ids), "doc_id", "left_anti"
    )
    if not repeated_ids.isEmpty():
        versions = rows.join(
            repeated_ids.join(near_duplicate_ids, "doc_id", "left_anti"),
            "doc_id",
            "left_semi",
        )
        deduplicated = deduplicated.union(
            versions.groupBy("doc_id").agg(F.min_by("row", F.xxhash64("row.text")))
        )
    return deduplicated.select("row.*")


def choose_boundary(prefixes: DataFrame) -> int:
    """Return the lowest-cost size boundary: prefixes up to it enumerate subsets, and larger ones scan lists.

    In both strategies a set visits every entry of the inverted lists it appears in: its subset lists over
    the small sets, or its token lists over all sets (`scan_cost`). Both costs are computed exactly.
    """
    with_length = prefixes.withColumn("length", F.size("prefix"))
    subset_counts = (
        with_length.filter(F.col("length") <= max(_BOUNDARIES))
        .select("length", F.explode(F.expr(_SUBSETS)).alias("subset"))
        .groupBy("subset")
        .agg(
            F.array(
                *(F.count_if(F.col("length") <= boundary) for boundary in _BOUNDARIES)
            ).alias("entries")
        )
    )
    enumeration_costs = subset_counts.select(
        *(F.col("entries")[i] ** 2 for i in range(len(_BOUNDARIES)))
    )
    scan_costs = with_length.select(
        *(
            F.when(F.col("length") > boundary, F.col("scan_cost"))
            for boundary in _BOUNDARIES
        )
    )
    costs = (
        enumeration_costs.union(scan_costs)
        .toDF(*map(str, _BOUNDARIES))
        .groupBy()
        .sum()
        .first()
    )
    return min(zip((cost or 0 for cost in costs), _BOUNDARIES))[1]


def _join_similar_sets(
    set_classes: DataFrame, options: JoinOptions, count_links: bool
) -> DataFrame:
    """Return one row per tile and linked set: `set_id`, its `links` in that tile, and its spanning tree `root`."""
    prefixes = checkpointed(
        _build_prefixes(set_classes, options.min_percent), "prefixes"
    )
    boundary = (
        choose_boundary(prefixes) if options.boundary is None else options.boundary
    )
    prefixes = prefixes.withColumns(
        {"small": F.size("prefix") <= boundary, "connected": F.lit(False)}
    )
    blocked = _assign_blocks(prefixes, set_classes, options)
    skewed_sets = blocked.filter(F.col("pieces") > _FEW_BLOCKS)
    if count_links or skewed_sets.isEmpty():
        return _search(blocked, _build_candidate_tiles(blocked), options.min_percent)

    initial_links = _search(
        skewed_sets, _build_spanning_tiles(skewed_sets), options.min_percent
    )
    components = _assign_components(initial_links)
    large_components = (
        components.groupBy("component_id")
        .count()
        .filter(F.col("count") > options.block_sets)
    )
    regrouped = prefixes.join(
        join_to_aggregate(components, large_components, "component_id", "left_semi"),
        "set_id",
        "left",
    ).withColumns(
        {
            "anchor": F.coalesce("component_id", "anchor"),
            "connected": F.col("component_id").isNotNull(),
        }
    )
    blocked = _assign_blocks(regrouped, set_classes, options)
    return initial_links.union(
        _search(blocked, _build_candidate_tiles(blocked), options.min_percent)
    )


def _build_prefixes(set_classes: DataFrame, min_percent: int) -> DataFrame:
    """Build each set's prefix, dropping tokens unique to one prefix and sets with too few left to overlap.

    The blocking key `anchor` is the token with the longest inverted list, which near duplicates usually share.
    """
    min_overlap_expr = f"(size * {min_percent} + 99) div 100"
    postings = set_classes.selectExpr(
        "set_id",
        "size(tokens) AS weight",
        f"explode(slice(tokens, 1, size(tokens) - {min_overlap_expr} + {tiles.OVERLAP})) AS token",
    )
    token_counts = (
        postings.groupBy("token").agg(F.count("*").alias("listed")).filter("listed > 1")
    )
    return (
        join_to_aggregate(postings, token_counts, "token")
        .groupBy("set_id", "weight")
        .agg(
            F.sort_array(F.collect_list("token")).alias("prefix"),
            F.sum("listed").alias("scan_cost"),
            F.max(F.struct("listed", "token"))["token"].alias("anchor"),
        )
        .filter(F.size("prefix") >= tiles.OVERLAP)
    )


def _assign_blocks(
    prefixes: DataFrame, set_classes: DataFrame, options: JoinOptions
) -> DataFrame:
    """Hash-partition the sets of each `anchor` into `pieces` blocks, based on their set and token counts."""
    required_blocks = F.greatest(
        F.count("*") / options.block_sets, F.sum("weight") / options.block_tokens
    )
    anchors = prefixes.groupBy("anchor", "connected").agg(
        F.ceil(required_blocks).alias("pieces")
    )
    assignments = join_to_aggregate(
        prefixes, anchors, ["anchor", "connected"]
    ).selectExpr(
        "*",
        "pmod(xxhash64(set_id), pieces) AS piece",
        "xxhash64(anchor, connected, piece) AS block",
    )
    return checkpointed(
        assignments.join(set_classes.drop("digest"), "set_id"), "blocks"
    )


def _build_candidate_tiles(blocked: DataFrame) -> DataFrame:
    """Return the block pairs where small sets share a subset, or a large set shares a prefix token with any set.

    All blocks of an already `connected` group share one `party` key and are never paired with each other.
    """
    sets = blocked.withColumn("party", F.expr("if(connected, xxhash64(anchor), block)"))
    subset_postings = sets.filter("small").selectExpr(
        f"explode({_SUBSETS}) AS key", "party", "true AS seeks"
    )
    token_postings = sets.selectExpr(
        "explode(prefix) AS key", "party", "NOT small AS seeks"
    )
    postings = (
        subset_postings.union(token_postings)
        .groupBy("key", "party")
        .agg(F.bool_or("seeks").alias("seeks"))
    )
    probes = (
        postings.filter("seeks").selectExpr("key", "party AS seeker").hint("rebalance")
    )
    matches = (
        join_to_aggregate(probes, postings, "key").select("seeker", "party").distinct()
    )
    blocks = sets.select("party", "block", "connected").distinct()
    unconnected_matches = matches.join(blocks, "party").filter(
        "NOT connected OR seeker != party"
    )
    return unconnected_matches.join(
        blocks.selectExpr("party AS seeker", "block AS other_block"), "seeker"
    )


def _build_spanning_tiles(skewed_sets: DataFrame) -> DataFrame:
    """Pair each block with itself and with one parent block per anchor in its prefixes, forming trees."""
    anchors = skewed_sets.select("anchor", "pieces").distinct()
    block_anchors = (
        skewed_sets.selectExpr("block", "piece", "explode(prefix) AS anchor")
        .distinct()
        .join(anchors, "anchor")
    )
    parent_expr = "xxhash64(anchor, false, pmod(piece div 2, pieces))"
    return block_anchors.selectExpr(
        "block", f"explode(array(block, {parent_expr})) AS other_block"
    )


def _search(blocked: DataFrame, pairs: DataFrame, min_percent: int) -> DataFrame:
    """Shuffle each (`block`, `other_block`) pair to a single task and find the links between its sets."""
    tile_sets = (
        pairs.selectExpr(
            "least(block, other_block) AS low", "greatest(block, other_block) AS high"
        )
        .distinct()
        .selectExpr("*", "explode(array_distinct(array(low, high))) AS block")
        .join(blocked.select(*tiles.SET_COLUMNS), "block")
    )
    join_fn = partial(tiles.join_tile, min_percent=min_percent)
    return checkpointed(
        map_groups(
            repartition_for_parallelism(tile_sets, "low", "high"),
            ["low", "high"],
            join_fn,
            tiles.LINK_SCHEMA,
        ),
        "links",
    )


def _assign_components(links: DataFrame) -> DataFrame:
    """Map each linked set to its `component_id`, the lowest set id in the component. That lowest set is omitted."""
    edges = links.filter("set_id != root").selectExpr("set_id AS high", "root AS low")
    return connected_components(edges).toDF("set_id", "component_id")


def _summarize_by_digest(
    set_classes: DataFrame, links: DataFrame, min_percent: int
) -> DataFrame:
    """Return each `digest`'s per-document link count and its component, which only applies if it has links."""
    degrees = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    members_match_expr = (
        f"100L * size(tokens) >= {min_percent} * (2 * size - size(tokens))"
    )
    return (
        set_classes.selectExpr(
            "digest",
            "set_id",
            f"if({members_match_expr}, members - 1, 0) AS inner_links",
        )
        .join(degrees, "set_id", "left")
        .join(_assign_components(links), "set_id", "left")
        .selectExpr(
            "digest",
            "coalesce(component_id, set_id) AS component_id",
            "inner_links + coalesce(links, 0) AS n_links",
        )
    )
