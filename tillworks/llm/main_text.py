"""Extract the main text of web pages by removing boilerplate repeated across each host.

The token streams of a host's pages are concatenated, and a suffix array finds long substrings shared by
distinct pages. Text blocks covered by these substrings are dropped as boilerplate, and unique text is kept.

Repetition alone is not sufficient, so the HTML structure (see `markup`) is used in two cases. Blocks marked
as menus, ads or comments are dropped even if they occur only once. Articles quote each other, so a block
inside the article is dropped only if it appears on most of the host's pages. Where the markup is ambiguous,
classification falls back to repetition.

Each host is partitioned into shards of bounded size. Each shard counts the distinct pages per substring, and
the counts are aggregated by substring hash, so every page is filtered using host-wide counts.
"""

from __future__ import annotations

import hashlib
import pickle
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    GOLDEN_GAMMA,
    KeyIndex,
    to_list_array,
    lengths_to_offsets,
    mix64,
    parent_row_indices,
    positions_in_row,
    row_sums,
    run_offsets,
    count_by_key,
)
from tillworks.llm.markup import ARTICLE, MAIN, WRAPPER, Block, Page
from tillworks.llm.packets import (
    PACKET_SCHEMA,
    Packets,
    RecordCodec,
    estimate_num_buckets,
    estimate_num_passes,
    map_buckets,
)
from tillworks.llm.suffix_array import coverage_mask, count_sources_per_window
from tillworks.llm.tasks import annotate, checkpointed, map_groups, whole_text
from tillworks.llm.words import NOT_WHITE_SPACE, Words
from tillworks.operators.relational import repartition_for_parallelism, union_all

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"

# Weights for repeated text, text in ambiguous elements and text in wrappers when scoring article candidates.
# A wrapper must also reach a minimum character count, set above the length of a typical ad.
_REPEATED_WORTH = 0.125
_DOUBTFUL_WORTH = 0.5
_WRAPPED_WORTH = 0.25
_MIN_WRAPPED_CHARACTERS = 200
# If this fraction of an article appears on most pages, treat it as a near-duplicate rather than a template.
_DUPLICATE_FRACTION = 0.8

# Columns: substring key (high and low bits), shard ID, content hash if the shard is part of a split story, and
# distinct page count in the shard. The full hash selects the bucket, so 48 bits suffice as the key within it.
_SUBSTRINGS = RecordCodec(
    "substrings", (np.uint32, np.uint16, np.int64, np.int64, np.int32)
)
_REPEATS_SCHEMA = "shard long, repeats array<long>, totals array<long>"
_HTML_BYTES_PER_TOKEN = 4
_MAX_PASSES = 8


@dataclass(frozen=True)
class ExtractionOptions:
    # Minimum length of a repeated substring, in tokens. Shorter blocks match only if repeated in full.
    min_tokens: int = 8
    # Minimum fraction of a block's tokens that repeated substrings must cover for it to count as repeated.
    min_coverage: float = 0.8
    # Minimum number of distinct pages for a substring to be boilerplate outside the article.
    common_pages: int = 2
    # Minimum number and fraction of the host's distinct pages for it to be boilerplate inside the article.
    template_pages: int = 4
    template_share: float = 0.6
    # Limits on the average shard size. Each host gets enough shards to satisfy both.
    shard_pages: int = 256
    shard_bytes: int = 8 << 20


def extract(
    pages: DataFrame, options: ExtractionOptions = ExtractionOptions()
) -> DataFrame:
    """Extract the main text from each row of `pages` (`page_id`, `url`, `html`).

    Returns `page_id`, `url`, `text` and `n_chars`, where `text` is the retained blocks in page order, joined
    by a single space. `n_repeated_blocks` counts blocks dropped as repeated, and `n_marked_blocks` counts
    those dropped only because of their markup.

    Null pages and pages with no article produce empty text. Pages without a parsable URL are grouped under
    one host. Pages with the same marked article (or the same full text, if none is marked) are counted once,
    but each keeps its row and its text. If two unmarked elements have the same amount of text, the first is
    chosen as the article. Other columns are ignored, and empty input produces empty output.
    """
    pages_with_host = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.regexp_extract(F.lower(whole_text("url")), _HOST_PATTERN, 1).alias("host"),
        whole_text("html").alias("html"),
    )
    spark = pages.sparkSession
    pages_by_story = _parse_pages(pages_with_host).groupBy("host", "story")
    story_stats = checkpointed(
        pages_by_story.agg(F.expr("count(*) AS pages"), F.expr("sum(bytes) AS bytes")),
        "stories",
    )

    def estimate_num_shards(num_pages: Column, num_bytes: Column) -> Column:
        return F.least(
            F.ceil(
                F.greatest(
                    num_pages / options.shard_pages, num_bytes / options.shard_bytes
                )
            ),
            num_pages,
        )

    host_stats = story_stats.groupBy("host").agg(
        estimate_num_shards(F.sum("pages"), F.sum("bytes")).alias("shards"),
        F.expr("count(*) AS host_stories"),
    )
    large_hosts = checkpointed(host_stats.filter("shards > 1"), "hosts")
    story_splits = story_stats.select(
        "host",
        "story",
        estimate_num_shards(F.col("pages"), F.col("bytes")).alias("pieces"),
    )
    large_stories = checkpointed(story_splits.filter("pieces > 1"), "large-stories")

    def assign_shards(rows: DataFrame) -> DataFrame:
        # Co-locate duplicates so they are counted once. A story with too many is salted across dedicated shards.
        story_shard_expr = (
            "xxhash64(host, story, pmod(xxhash64(page_id, url, blocks), pieces))"
        )
        host_shard_expr = "xxhash64(host, pmod(xxhash64(story), coalesce(shards, 1)))"
        return (
            _parse_pages(rows)
            .join(large_hosts, "host", "left")
            .join(large_stories, ["host", "story"], "left")
            .withColumn(
                "shard",
                F.expr(f"if(pieces > 1, {story_shard_expr}, {host_shard_expr})"),
            )
            .withColumns(
                {
                    "split_story": F.expr("if(pieces > 1, story, 0)"),
                    "salt": F.xxhash64("host"),
                }
            )
            .select(
                "page_id",
                "url",
                "blocks",
                "story",
                "salt",
                "host_stories",
                "shard",
                "split_story",
            )
        )

    estimated_substrings = (
        story_stats.agg(F.sum("bytes")).first()[0] or 0
    ) // _HTML_BYTES_PER_TOKEN
    num_passes = estimate_num_passes(spark, estimated_substrings, _MAX_PASSES)
    buckets = estimate_num_buckets(spark, estimated_substrings)

    def find_repeats(pass_index: int) -> DataFrame:
        pass_pages = assign_shards(
            pages_with_host.filter(
                F.pmod(F.xxhash64("host"), F.lit(num_passes)) == pass_index
            )
        )
        shard_counts = map_groups(
            repartition_for_parallelism(pass_pages, "shard"),
            ["shard"],
            partial(_count_shard_substrings, options, buckets),
            PACKET_SCHEMA,
        )
        return checkpointed(
            map_buckets(
                shard_counts, partial(_merge_shard_counts, options), _REPEATS_SCHEMA
            ),
            "repeats",
        )

    pages_and_repeats = assign_shards(pages_with_host).unionByName(
        union_all(map(find_repeats, range(num_passes))), allowMissingColumns=True
    )
    schema = "page_id long, url string, text string, n_chars long, n_repeated_blocks long, n_marked_blocks long"
    return map_groups(
        repartition_for_parallelism(pages_and_repeats, "shard"),
        ["shard"],
        partial(_extract_shard, options),
        schema,
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    pages_with_size = pages.withColumn("bytes", F.octet_length("html"))
    return annotate(
        pages_with_size, [F.col("html")], _pack_blocks, "blocks binary, story long"
    ).drop("html")


def _pack_blocks(htmls: pa.Array) -> Sequence:
    """Return each page's serialized text blocks and content hash.

    Only the text is shuffled, and it is compressed at a higher ratio than shuffle compression achieves.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    pages = [Page(html).blocks for html in htmls.to_pylist()]
    return [compress(pickle.dumps(list(map(tuple, page)))) for page in pages], list(
        map(_content_hash, pages)
    )


class _Shard:
    """A subset of one host's pages as a token stream, for comparing substrings of `length` tokens."""

    def __init__(self, rows: pa.Table, length: int) -> None:
        decompress = zstandard.ZstdDecompressor().decompress
        self.pages = [
            list(map(Block._make, pickle.loads(decompress(packed))))
            for packed in rows["blocks"].to_pylist()
        ]
        self.page_bounds = lengths_to_offsets(list(map(len, self.pages)))
        self.length = length
        self.tokens, self.bounds = _token_stream(
            [block for page in self.pages for block in page], length
        )
        self.stories = np.unique(rows["story"].to_numpy(), return_inverse=True)[1]
        self._owners, self._ends = (
            parent_row_indices(self.bounds[self.page_bounds]),
            self.bounds[self.page_bounds[1:]],
        )
        self._salt = rows["salt"][0].as_py()

    def sharing(self) -> np.ndarray:
        """Count the shard's distinct pages that contain the substring starting at each token."""
        # Terminate each page with a unique sentinel so that matches cannot cross page boundaries.
        page_indices = np.arange(len(self._ends))
        stream = np.insert(self.tokens, self._ends, mix64(-1 - page_indices))
        sources = np.insert(self.stories[self._owners], self._ends, self.stories)
        return np.delete(
            count_sources_per_window(stream, sources, self.length),
            self._ends + page_indices,
        )

    def substrings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and host-salted hash of every substring that fits within a page."""
        num_tokens = len(self.tokens)
        padded = np.pad(self.tokens, (0, self.length))
        hashes = np.full(num_tokens, self._salt, np.int64).view(np.uint64)
        for offset in range(self.length):
            hashes = hashes * GOLDEN_GAMMA + padded[offset : offset + num_tokens]
        starts = np.flatnonzero(
            np.arange(num_tokens) + self.length <= self._ends[self._owners]
        )
        return starts, mix64(hashes[starts])


def _count_shard_substrings(
    options: ExtractionOptions, buckets: int, rows: pa.Table
) -> Packets:
    shard = _Shard(rows, options.min_tokens)
    starts, hashes = shard.substrings()
    unique_indices, _ = count_by_key(hashes)
    shard_columns = (
        np.full(len(unique_indices), rows[name][0].as_py())
        for name in ("shard", "split_story")
    )
    keys = _keys(hashes[unique_indices])
    return _SUBSTRINGS.pack(
        buckets,
        keys >> 16,
        keys,
        *shard_columns,
        shard.sharing()[starts[unique_indices]],
        by=hashes[unique_indices],
    )


def _keys(hashes: np.ndarray) -> np.ndarray:
    return hashes >> 16


def _merge_shard_counts(options: ExtractionOptions, bucket: pa.Table) -> Sequence:
    """Return each shard's repeated substrings with their host-wide distinct page counts."""
    high_bits, low_bits, shards, stories, counts = _SUBSTRINGS.unpack(bucket)
    hashes = mix64(high_bits.astype(np.uint64) << 16 | low_bits)
    # A story split across several shards counts as one page.
    split_indices = np.flatnonzero(stories)
    counts = counts * (stories == 0)
    counts[
        split_indices[
            count_by_key(hashes[split_indices] ^ mix64(stories[split_indices]))[0]
        ]
    ] = 1

    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    totals = np.empty(len(order), np.int64)
    totals[order] = np.repeat(row_sums(counts[order], offsets), np.diff(offsets))
    repeat_indices = np.flatnonzero(
        totals >= min(options.common_pages, options.template_pages)
    )
    repeat_indices = repeat_indices[np.argsort(shards[repeat_indices])]
    offsets = run_offsets(shards[repeat_indices])
    return (
        shards[repeat_indices[offsets[:-1]]],
        to_list_array(hashes[repeat_indices].view(np.int64), offsets),
        to_list_array(totals[repeat_indices], offsets),
    )


def _extract_shard(options: ExtractionOptions, group: pa.Table) -> Sequence:
    rows = group.filter(group["blocks"].is_valid())
    shard = _Shard(rows, options.min_tokens)
    page_counts = _host_page_counts(shard, group)
    num_stories = rows["host_stories"][0].as_py() or shard.stories.max() + 1

    def flag_repeated_blocks(min_pages: float) -> list[bool]:
        is_covered = coverage_mask(page_counts >= min_pages, options.min_tokens)
        return (
            row_sums(is_covered, shard.bounds)
            >= options.min_coverage * np.diff(shard.bounds)
        ).tolist()

    common_mask = flag_repeated_blocks(options.common_pages)
    template_mask = flag_repeated_blocks(
        max(options.template_pages, options.template_share * num_stories)
    )
    spans = map(slice, shard.page_bounds, shard.page_bounds[1:])
    results = [
        select_content_blocks(page, common_mask[span], template_mask[span])
        for page, span in zip(shard.pages, spans)
    ]
    return [
        rows["page_id"].combine_chunks(),
        rows["url"].combine_chunks(),
        *zip(*results),
    ]


def _host_page_counts(shard: _Shard, group: pa.Table) -> np.ndarray:
    """Return the host-wide distinct page count of the substring starting at each token, or 0 if not repeated."""
    repeats, totals = (
        group[name].combine_chunks().flatten().to_numpy()
        for name in ("repeats", "totals")
    )
    order = np.argsort(repeats.view(np.uint64))
    starts, hashes = shard.substrings()
    match_indices = KeyIndex.of(repeats.view(np.uint64)[order]).find(
        mix64(_keys(hashes))
    )
    page_counts = np.zeros(len(shard.tokens), np.int64)
    page_counts[starts[match_indices >= 0]] = totals[
        order[match_indices[match_indices >= 0]]
    ]
    return page_counts


def _token_stream(
    blocks: list[Block], min_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and block offsets, padding each short block to `min_tokens` with its own hash."""
    words = Words.split(
        pa.array([block.text for block in blocks], pa.string()), NOT_WHITE_SPACE
    )
    hashes = words.hashes()
    offsets = lengths_to_offsets(np.maximum(words.counts, min_tokens))
    tokens = np.repeat(
        mix64(row_sums(hashes, words.bounds, np.uint64)), np.diff(offsets)
    )
    tokens[np.repeat(offsets[:-1], words.counts) + positions_in_row(words.bounds)] = (
        hashes
    )
    return tokens, offsets


def _content_hash(blocks: list[Block]) -> int:
    """Return a page's deduplication key (`story`): a hash of its marked article, or of its full text if unmarked."""
    texts = [block.text for block in blocks if block.place == ARTICLE] or [
        block.text for block in blocks
    ]
    digest = hashlib.blake2b(
        "\n".join(texts).encode(errors="replace"), digest_size=8
    ).digest()
    return int.from_bytes(digest, "little", signed=True)


def select_content_blocks(
    blocks: list[Block], common_mask: list[bool], template_mask: list[bool]
) -> tuple[str, int, int, int]:
    """Return a page's main text, its length, and the counts of blocks dropped for repetition and for markup.

    `common_mask` flags blocks repeated on some of the host's pages, and `template_mask` those repeated on most.
    """
    if any(block.place == ARTICLE for block in blocks):
        eligible_mask = [block.place == ARTICLE for block in blocks]
        article_mask = [block.place == ARTICLE and not block.doubts for block in blocks]
    else:
        region, _, ambiguous_depth = article_key = _find_article_element(
            blocks, common_mask, template_mask
        )
        article_mask = [_element_key(block) == article_key for block in blocks]
        eligible_mask = [
            block.place == region < WRAPPER and block.doubts <= ambiguous_depth
            for block in blocks
        ]
    sizes = [
        len(block.text) * in_article for block, in_article in zip(blocks, article_mask)
    ]
    if sum(
        size for size, is_template in zip(sizes, template_mask) if is_template
    ) >= _DUPLICATE_FRACTION * sum(sizes):
        template_mask = [False] * len(blocks)

    repeated_mask = [
        is_template if in_article else is_common
        for in_article, is_common, is_template in zip(
            article_mask, common_mask, template_mask
        )
    ]
    content_texts = [
        block.text
        for block, is_eligible, in_article, is_repeated in zip(
            blocks, eligible_mask, article_mask, repeated_mask
        )
        if (in_article or is_eligible and not block.mostly_links) and not is_repeated
    ]
    text = " ".join(content_texts)
    return (
        text,
        len(text),
        sum(repeated_mask),
        len(blocks) - len(content_texts) - sum(repeated_mask),
    )


def _element_key(block: Block) -> tuple[int, int, int]:
    return block.place, block.container, block.doubts


def _find_article_element(
    blocks: list[Block], common_mask: list[bool], template_mask: list[bool]
) -> tuple[int, int, int]:
    """Infer an unmarked article as the element with the most unique text, restricted to `<main>` if present."""
    max_region = MAIN if any(block.place == MAIN for block in blocks) else WRAPPER
    weighted_sizes: Counter[tuple[int, int, int]] = Counter()
    for block, is_common, is_template in zip(blocks, common_mask, template_mask):
        if block.place <= max_region and not (block.mostly_links or is_template):
            weighted_sizes[_element_key(block)] += (
                len(block.text)
                * _REPEATED_WORTH**is_common
                * _DOUBTFUL_WORTH**block.doubts
            )
    scores = {
        element: size * _WRAPPED_WORTH if element[0] == WRAPPER else size
        for element, size in weighted_sizes.items()
        if element[0] < WRAPPER or size >= _MIN_WRAPPED_CHARACTERS
    }
    return max(scores, key=scores.get, default=(-1, -1, -1))
