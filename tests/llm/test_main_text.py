"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabwright.llm import main_text
from tabwright.llm.html_blocks import FURNITURE, extract_blocks
from tabwright.llm.main_text import extract_main_text
from tabwright.llm.shard_counts import deserialize_counts
from tabwright.llm.suffix_array import find_shared_ngrams, build_suffix_array
from tests.llm.support import random_text
from tests.support import assert_rows_equal, table

SCHEMA = "page_id long, url string, html string"
TOP = random_text(1, 12)
BOTTOM = random_text(2, 30)
QUOTATION = random_text(3, 25)


def html_paragraphs(texts: list[str]) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_sorts_all_suffixes(tokens):
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert build_suffix_array(np.array(tokens, int)).tolist() == expected


@given(
    st.lists(st.lists(st.integers(0, 1), max_size=12), max_size=5), st.integers(1, 3)
)
def test_shared_ngrams_count_each_page_once(pages, min_pages):
    tokens = [token for page in pages for token in page]
    page_ids = [
        n if i + 3 <= len(p) else -1 for n, p in enumerate(pages) for i in range(len(p))
    ]
    starts = find_shared_ngrams(
        np.array(tokens, int), np.array(page_ids, int), 3, min_pages
    )
    ngrams = [ngram for page in pages for ngram in set(zip(page, page[1:], page[2:]))]
    expected = sorted({ngram for ngram in ngrams if ngrams.count(ngram) >= min_pages})
    assert [tuple(tokens[start : start + 3]) for start in starts] == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a&amp;lt; &#x1F600;\n\t<b>b</b>c<br>d<P>1 < 2",
            ["a&lt; 😀 bc d", "1 < 2"],
        ),
        (
            "<title>t</title><script>'</p>x'</script><!-- <p>x --><style>x</style>a",
            ["a"],
        ),
        ('<p title="x > y">a<span class="ad">x</span> b<button>x</button>', ["a b"]),
        ('<p class="cookie-notice">x<p>a<ul><li id=sideMenu>x<li>b</ul>', ["a", "b"]),
        (
            "<header>x</header><article><header><h1>a</h1></header><footer>x</article>b",
            ["a", "b"],
        ),
        ("<div><a>x</a> | <a>long link</a></div><article><p><a>a</a></article>", ["a"]),
        (
            '<body class="sidebar"><div class="has-sidebar">a<form>x<main>b</main>',
            ["a", "b"],
        ),
        (
            '</div></b>a<svg/> b<p hidden>x<p style="display: none">x<p>c<a href="',
            ["a b", "c"],
        ),
        ("a&#" + "1" * 5000 + ";<script>x", ["a�"]),
        ("<div>" * 20_000 + "a" + "<a " * 20_000, ["a"]),
    ],
    ids=range(10),
)
def test_extract_blocks_returns_visible_text(page, expected):
    assert [
        block.text for block in extract_blocks(page) if block.role != FURNITURE
    ] == expected


@pytest.mark.parametrize("shard_bytes", [10**7, 3000])
def test_extracts_main_text_regardless_of_shard_size(spark, shard_bytes):
    articles = [
        [random_text(100 + i, 40), random_text(200 + i, 2), random_text(300 + i, 30)]
        for i in range(40)
    ]
    articles[1][1] = articles[2][1] = QUOTATION
    articles[3] = articles[4]
    rows = []
    for i, article in enumerate(articles):
        teaser = random_text(50 + i % 20, 15)
        comments = "".join(
            f"<div><p>{random_text(400 + 3 * i + n, 20)}</div>" for n in range(i % 4)
        )
        parts = TOP, teaser, html_paragraphs(article), comments, BOTTOM
        rows.append(
            (i, f"https://Big.example/{i}", "".join(f"<div>{p}</div>" for p in parts))
        )
    expected = [(i, "\n\n".join(article), True) for i, article in enumerate(articles)]

    for i in range(40, 45):
        semantic_html = f"<nav>{i}</nav><article>{html_paragraphs([random_text(i, 20), TOP])}</article>{i}"
        rows.append((i, f"http://marked.example/{i}", semantic_html))
        rows.append(
            (i + 5, f"http://flat.example:{i}", f"{TOP}<br>{random_text(i, 50)}")
        )
        expected += [(i, random_text(i, 20), True), (i + 5, random_text(i, 50), False)]
    rows.append((50, "https://other.example", html_paragraphs([BOTTOM])))
    rows.append((51, "https://big.example/empty", html_paragraphs([TOP, BOTTOM])))
    sections = random_text(4, 90), "A short last section.", "A cell in it."
    page = "<section>{}</section><section>{}<table><tr><td>{}</table></section>".format(
        *sections
    )
    rows.append((52, "https://sections.example", page))
    expected.append((52, "\n\n".join(sections), False))
    expected += [(50, BOTTOM, False), (51, "", True)]
    result_df = extract_main_text(table(spark, rows, SCHEMA), shard_bytes=shard_bytes)
    assert_rows_equal(
        result_df.selectExpr("page_id", "text", "repeated_chars > 0"), expected
    )


@pytest.mark.parametrize("shard_bytes", [10**7, 10_000])
def test_removes_teaser_shared_by_two_pages_regardless_of_host_size(spark, shard_bytes):
    rows, expected = [], []
    for host_pages in (20, 400):
        for i in range(host_pages):
            teaser, lead, body = (
                random_text(1000 + i // 2, 15),
                random_text(2000 + i, 15),
                random_text(3000 + i, 60),
            )
            url = f"https://of{host_pages}.example/{i}"
            rows.append(
                (i, url, "".join(f"<div>{part}</div>" for part in (teaser, lead, body)))
            )
            expected.append((url, f"{lead}\n\n{body}", len(teaser)))
    result_df = extract_main_text(table(spark, rows, SCHEMA), shard_bytes=shard_bytes)
    assert_rows_equal(result_df.select("url", "text", "repeated_chars"), expected)


@pytest.mark.parametrize("shard_bytes", [10**7, 50_000])
def test_duplicate_article_keeps_all_sections_on_large_host(spark, shard_bytes):
    rows, expected = [], []
    for i in range(400):
        texts = [
            random_text(1000 * n_words + i // 2, n_words) for n_words in (5, 60, 40, 10)
        ]
        parts = [
            f"<section>{text}</section>"
            for text in (random_text(50 + i // 40, 15), *texts)
        ]
        parts.insert(3, f"<aside>{random_text(500 + i, 10)}</aside>" if i < 200 else "")
        rows.append((i, f"https://big.example/{i}", "".join(parts)))
        expected.append((i, "\n\n".join(texts)))
    result_df = extract_main_text(table(spark, rows, SCHEMA), shard_bytes=shard_bytes)
    assert_rows_equal(result_df.select("page_id", "text"), expected)


def test_shards_without_ngrams_and_duplicate_rows_report_no_repeated_chars(spark):
    texts = [""] * 20 + ["short", TOP]
    rows = [
        (i, "https://big.example", f"<p>{text}</p>") for i, text in enumerate(texts)
    ] * 2
    result_df = extract_main_text(table(spark, rows, SCHEMA), shard_bytes=10)
    expected = [(i, text, 0) for i, text in enumerate(texts)] * 2
    assert_rows_equal(result_df.select("page_id", "text", "repeated_chars"), expected)


def test_returns_one_result_per_edge_case_row(spark):
    long_text = random_text(4, 100_000)
    cases = [
        (1, "http://a.example", None, ""),
        (2, "http://b.example", "<nav>only a menu</nav>", ""),
        (3, None, f"<p>{TOP}", TOP),
        (None, "no host", f"<p>{TOP} 😀", f"{TOP} 😀"),
        (5, "http://c.example", f"<p>{long_text}", long_text),
    ] * 2
    pages_df = table(
        spark, [(*row[:3], "x", 1) for row in cases], f"{SCHEMA}, text string, host int"
    )
    result_df = extract_main_text(pages_df).drop("repeated_chars")
    assert_rows_equal(
        result_df, [(i, url, text, len(text)) for i, url, _, text in cases]
    )


def test_ngram_counts_at_threshold_match_with_and_without_sharding(spark):
    rng = np.random.default_rng(0)
    config = main_text.RepetitionConfig(min_pages=30)
    pages_by_teaser = {
        random_text(n, 10): rng.choice(300, n, replace=False) for n in range(2, 60)
    }
    rows, expected = [], []
    for i in range(300):
        teasers = [
            teaser for teaser, page_ids in pages_by_teaser.items() if i in page_ids
        ]
        menu = html_paragraphs(
            [text for teaser in teasers for text in (teaser, f"page{i}")]
        )
        rows.append(
            (
                i,
                f"https://big.example/{i}",
                f"<nav>{menu}</nav><p>{random_text(1000 + i, 20)}",
            )
        )
        expected.append(
            (
                i,
                sum(
                    len(teaser)
                    for teaser in teasers
                    if len(pages_by_teaser[teaser]) >= 30
                ),
            )
        )
    for shard_bytes in (10**7, 1000):
        result_df = extract_main_text(table(spark, rows, SCHEMA), config, shard_bytes)
        assert_rows_equal(result_df.select("page_id", "repeated_chars"), expected)


# With shard_bytes=1, the prefixes are so short that nearly every n-gram has a prefix collision.
@pytest.mark.parametrize("shard_bytes", [10**7, 1])
def test_ngram_frequent_in_only_one_shard_is_not_sent_to_other_shards(
    spark, shard_bytes
):
    pages = [
        html_paragraphs([TOP, str(i), random_text(100 + i // 4, 20)])
        for i in range(120)
    ]
    rows = [
        (1, 30, i // 4, 120, i, main_text._serialize_blocks(page))
        for i, page in enumerate(pages)
    ]
    schema = (
        "host long, shards long, shard long, host_pages long, page long, blocks binary"
    )
    shards = spark.createDataFrame(rows, schema).groupBy("host", "shard")
    # TOP's words, its two block boundaries and the next block's start yield eight 8-grams.
    # The 20 shard-specific words, their two boundaries and the previous block's end yield 16.
    for min_pages, expected in [(60, [120] * 8), (2, [4] * 16 + [120] * 8)]:
        config = main_text.RepetitionConfig(min_pages=min_pages)
        serialized_counts = main_text._find_repeated_ngrams(
            shards, config, shard_bytes
        ).toArrow()
        for shard in range(30):
            shard_counts = deserialize_counts(
                serialized_counts.filter(pc.field("shard") == shard)
            )
            assert sorted(shard_counts.n_pages) == expected
