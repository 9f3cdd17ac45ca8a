"""Tests for main text extraction. Pages and malformed markup outside the sample tables are synthetic."""

import html
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import generate_text, whitespace_tokenize
from tests.support import collect_tuples
from tillworks.llm import queries
from tillworks.llm.main_text import ExtractionOptions, select_content_blocks, extract
from tillworks.llm.markup import ARTICLE, UNMARKED, Page

PAGE_SCHEMA = "page_id long, url string, html string"
NOTICE = generate_text("notice", 25, "bb")
QUOTE = generate_text("quote", 60, "bb")


def extract_texts(spark, rows, **options):
    pages_df = (
        spark.createDataFrame(rows, PAGE_SCHEMA)
        .coalesce(2)
        .selectExpr("*", "1 AS text", "1 AS host", "1 AS blocks")
    )
    return collect_tuples(
        extract(pages_df, ExtractionOptions(**options)), "page_id", "text"
    )


def make_non_semantic_page(*paragraphs):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    article = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return f"<div>Home</div><div>Shop now</div><div>{article}<p>Print this</div><div>{NOTICE} {len(article)}</div>"


def test_extracts_articles_from_sample_pages(spark, small_tables):
    expected = []
    for page_id, url, page in collect_tuples(
        queries.read_table(spark, small_tables, "pages")
    ):
        article = re.search("<article>(.*)</article>", page, re.S)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert (
        collect_tuples(
            queries.page_texts(spark, small_tables), "page_id", "url", "text", "n_chars"
        )
        == expected
    )


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 30_000], ids=["one shard", "a split host"]
)
def test_removes_repeated_boilerplate_but_keeps_quotes_and_duplicate_pages(
    spark, shard_bytes
):
    articles = [[generate_text(i, 70), generate_text(-i - 1, 30)] for i in range(150)]
    articles[5].append(QUOTE)
    articles[6].insert(1, QUOTE)
    articles += [articles[7]] * 3
    rows = [
        (i, f"https://Host.example:80/{i}", make_non_semantic_page(*article))
        for i, article in enumerate(articles)
    ]
    assert extract_texts(spark, rows, shard_bytes=shard_bytes) == list(
        enumerate(map(" ".join, articles))
    )


def test_removes_notice_shared_by_two_pages_of_large_host(spark):
    def make_page(article_seed, notice_seed):
        return f"<div><p>{generate_text(article_seed, 60)}</div><div>{generate_text(notice_seed, 20, 'bb')}</div>"

    rows = [(i, f"http://large.example/{i}", make_page(i, i // 2)) for i in range(600)]
    expected = [(i, generate_text(i, 60)) for i in range(600)]
    # Duplicates count as one page even across shards, and notices on another large host don't count as repeats.
    extra_pages = [(i, "large", 600, 600) for i in range(600, 700)]
    extra_pages += [(i, "other", i, i - 700) for i in range(700, 800)]
    rows += [
        (i, f"http://{host}.example/{i}", make_page(article_seed, notice_seed))
        for i, host, article_seed, notice_seed in extra_pages
    ]
    expected += [
        (i, f"{generate_text(article_seed, 60)} {generate_text(notice_seed, 20, 'bb')}")
        for i, _, article_seed, notice_seed in extra_pages
    ]
    rows += [(i, f"http://large.example/{i}", None) for i in range(800, 850)]
    expected += [(i, "") for i in range(800, 850)]
    assert extract_texts(spark, rows, shard_pages=32) == expected


def test_removes_notice_longer_than_any_paragraph(spark):
    articles = [
        [generate_text(f"{i}.{paragraph}", 40) for paragraph in range(3)]
        for i in range(40)
    ]
    template = f"<div>Home News Sport</div><div><p>{{}}<p>{{}}<p>{{}}</div><div>{generate_text('notice', 80, 'bb')}</div>"
    rows = [
        (i, f"http://host.example/{i}", template.format(*article))
        for i, article in enumerate(articles)
    ]
    assert extract_texts(spark, rows) == list(enumerate(map(" ".join, articles)))


@pytest.mark.parametrize(
    "page",
    [
        '<article class="post comments-open"><p>One.<p>Two.</article><article class="comment">Mine</article>',
        '<div class="content-sidebar-wrap"><div><p>One.<ul><li>Two.</ul></div><div class="sidebar">Side</div></div>',
        "<body><form><nav>Menu</nav><div><p>One.<p>Two.</div></form></body>",
        '<article><h2 id="social-security">One.</h2><section id="market-share">Two.</section><form>Mail</form>',
        "<main><ul><li><a href=/>Home</a><li><a href=/s>Shop</a></ul><article>One. Two.</article>All rights</main>",
        "<div>Hello</div><main><ul><li><a href=/>Home</a></ul><p>One.<p>Two.<form>Search</form></main>",
        '<article>One.<div class="related-posts">More</div>Two.<div id="userComments">Mine</div></article>',
    ],
)
def test_extracts_exact_article_from_ambiguous_markup(page):
    blocks = Page(page).blocks
    assert (
        select_content_blocks(blocks, [False] * len(blocks), [False] * len(blocks))[0]
        == "One. Two."
    )


def reference_extract(rows, options=ExtractionOptions()):
    """Extract main text using a dictionary of per-host n-grams instead of shards and suffix arrays."""
    ngram_size = options.min_tokens
    articles_by_key = defaultdict(set)
    pages = []
    for page_id, url, page in rows:
        host, blocks, tokens, spans = (
            url.split("/")[2].lower(),
            Page(page).blocks,
            [],
            [],
        )
        for words in (whitespace_tokenize(block.text) for block in blocks):
            spans.append(range(len(tokens), len(tokens) + max(len(words), ngram_size)))
            tokens += words + [tuple(sorted(words))] * (ngram_size - len(words))
        ngrams = [
            (host, *tokens[i : i + ngram_size])
            for i in range(len(tokens) - ngram_size + 1)
        ]
        article_texts = [block.text for block in blocks if block.place == ARTICLE] or [
            block.text for block in blocks
        ]
        for key in (host, *ngrams):
            articles_by_key[key].add("\n".join(article_texts))
        pages.append((page_id, host, blocks, spans, ngrams))
    for page_id, host, blocks, spans, ngrams in pages:
        flags = []
        for min_pages in (
            options.common_pages,
            max(
                options.template_pages,
                options.template_share * len(articles_by_key[host]),
            ),
        ):
            starts = [
                i
                for i, key in enumerate(ngrams)
                if len(articles_by_key[key]) >= min_pages
            ]
            covered_positions = {
                start + offset for start in starts for offset in range(ngram_size)
            }
            flags.append(
                [
                    len(covered_positions.intersection(span))
                    >= options.min_coverage * len(span)
                    for span in spans
                ]
            )
        yield page_id, select_content_blocks(blocks, *flags)[0]


def test_extraction_matches_reference_without_semantic_markup(spark, small_tables):
    rows = [
        (
            page_id,
            url,
            re.sub(
                r"<(/?)(article|aside|div|footer|header|nav)\b[^>]*>", r"<\1div>", page
            ),
        )
        for page_id, url, page in collect_tuples(
            queries.read_table(spark, small_tables, "pages")
        )
    ]
    actual = extract_texts(spark, rows, shard_pages=8)
    assert actual == list(reference_extract(rows))
    baseline = reference_extract(
        rows, ExtractionOptions(common_pages=len(rows), template_pages=len(rows))
    )
    footer_count, baseline_footer_count = (
        sum("©" in text for _, text in texts) for texts in (actual, baseline)
    )
    assert footer_count < baseline_footer_count


def test_keeps_text_repeated_only_across_hosts(spark):
    rows = [
        (
            i,
            f"http://host{i}.example/",
            f"<div><p>{generate_text(i, 50)}</div><div>{NOTICE}</div>",
        )
        for i in range(6)
    ]
    assert extract_texts(spark, rows) == [
        (i, f"{generate_text(i, 50)} {NOTICE}") for i in range(6)
    ]


def test_returns_one_row_per_edge_case_page(spark):
    long_text = generate_text(0, 200_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "::", "<nav>menu</nav>"),
        (4, "a", f"<p>{long_text}"),
    ]
    rows += [(None, "b", "twice")] * 2
    assert extract_texts(spark, rows) == [
        (None, "twice"),
        (None, "twice"),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, long_text),
    ]
    assert extract_texts(spark, []) == []


@pytest.mark.parametrize(
    ("page", "content"),
    [
        ("<p>a<b>b</b>\n&amp;lt; &#233;&nbsp; 1 < 2<br>c", ["ab &lt; é 1 < 2", "c"]),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>no --><p title="a>b">yes<style>p{}',
            ["yes"],
        ),
        (
            "<header>site</header><article><header><h1>head</h1></header>body<footer>by</footer>",
            ["head", "body"],
        ),
        ('<body class="sidebar"><form><main><p>a</main>search</form>', ["a"]),
        (
            '<p>a <span class="ad">buy</span> b<div id="cookieBar">x</div><p class="has-ads shadow">c',
            ["a", "b", "c"],
        ),
        (
            '<section class="comments"><article>mine</article></section><p hidden>x<p>a',
            ["a"],
        ),
        (
            "<ul><li class=share>x<li>a</ul></div></div><aside><p>x</aside>b<button>x</button>",
            ["a", "b"],
        ),
        pytest.param("<div>" * 50_000 + "a" + "<a b='" * 50_000, ["a"], id="unclosed"),
    ],
)
def test_classifies_blocks_by_markup(page, content):
    assert [
        block.text
        for block in Page(page).blocks
        if block.place <= UNMARKED and not block.doubts
    ] == content
