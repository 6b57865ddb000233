"""Tests for main-text extraction on synthetic sites, and for the suffix array against a brute-force reference."""

import random
from collections import Counter

import pytest

from quotemill.llm.html_blocks import Page
from quotemill.llm.main_text import extract_main_text
from quotemill.llm.suffix_array import TOKEN_BYTES, find_repeated_substrings
from tests.compare import assert_rows_equal
from tests.llm.corpora import LONG_TEXT, generate_text, with_conflicting_columns
from tests.markets import create_df

PAGES_SCHEMA = "page_id long, url string, html string"
COOKIE_NOTICE = "We use small files to remember your visit."


def extract_texts(spark, pages):
    rows = [
        (page_id, f"https://{host}/{page_id}", html)
        for page_id, (host, html) in enumerate(pages)
    ]
    return [
        row.text
        for row in extract_main_text(create_df(spark, PAGES_SCHEMA, rows))
        .orderBy("page_id")
        .collect()
    ]


def make_page_without_semantic_markup(*paragraphs):
    """Build a page whose boilerplate can only be detected by repetition across pages."""
    return "".join(
        f"<p>{text}</p>"
        for text in (
            "Home",
            "World",
            "Sport",
            "Weather",
            *paragraphs,
            COOKIE_NOTICE,
            "Top",
        )
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;\n c<P>d<br>e</p>f", ["a &lt; b é c", "d e", "f"]),
        ("<p>un<b>broken</b> <a href='x>y'>link</a></i></p>", ["unbroken link"]),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>c -->kept',
            ["kept"],
        ),
        (
            "<p>1 < 2 <button>Buy</button>and <span class='ad'>cheap <b>pills</b></span>3",
            ["1 < 2 and 3"],
        ),
        ("<p>a <span hidden>b <span>c</span> d</span> e", ["a e"]),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        ("kept<script>never closed <p>x", ["kept"]),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000 + "<a href='", ["deep"]),
    ],
    ids=[
        "references",
        "inline",
        "scripts",
        "widgets",
        "nested",
        "implied ends",
        "cut off",
        "deep",
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_suffix_array_counts_pages_per_repeated_substring(spark, settings, batch_rows):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    pages = [
        rng.sample(range(7), 6) if page % 3 else [0, 1, 2, 3, 4, 5]
        for page in range(90)
    ]
    spans = [
        (page, offset, length)
        for page in range(90)
        for offset in range(3)
        for length in (2, 3, 4)
    ]
    substrings = [
        tuple(pages[page][offset : offset + length]) for page, offset, length in spans
    ]
    counts = Counter(substrings)
    token_streams = [
        (
            page,
            b"".join(token.to_bytes(TOKEN_BYTES) for token in tokens),
            [(offset, 2, 4) for offset in range(3)],
        )
        for page, tokens in enumerate(pages)
    ]
    schema = "page long, tokens binary, suffixes array<struct<offset: int, shortest: int, longest: int>>"
    expected = [
        (*span, counts[substring])
        for span, substring in zip(spans, substrings)
        if counts[substring] > 1
    ]
    assert_rows_equal(
        find_repeated_substrings(create_df(spark, schema, token_streams)), expected
    )


@pytest.mark.usefixtures("no_broadcast")
def test_removes_repeated_boilerplate_only_within_same_host(spark):
    articles = [
        (generate_text(n, 30), "Yes.", generate_text(-n - 500, 30)) for n in range(40)
    ]
    pages = [
        ("big.example", make_page_without_semantic_markup(*article))
        for article in articles
    ]
    pages += [
        ("www.small.example", make_page_without_semantic_markup(*articles[0])),
        ("SMALL.example:80", make_page_without_semantic_markup(*articles[1])),
    ]
    *texts, single_page_text = extract_texts(
        spark,
        [*pages, ("lone.example", make_page_without_semantic_markup("Only page."))],
    )
    assert texts == [" ".join(article) for article in (*articles, *articles[:2])]
    assert (
        single_page_text == f"Home World Sport Weather Only page. {COOKIE_NOTICE} Top"
    )


def test_quotations_and_duplicate_articles_are_not_boilerplate(spark):
    articles = [[generate_text(n, 30)] for n in range(10)]
    articles += [
        articles[0],
        [*articles[1], "Updated."],
        [generate_text(20), generate_text(99)],
        [generate_text(99), generate_text(21)],
    ]
    plain_pages = [
        ("plain.example", make_page_without_semantic_markup(*article))
        for article in articles
    ]
    tagged_pages = [
        ("tagged.example", f"<article><p>{'<p>'.join(article)}</article>")
        for article in articles
    ]
    assert (
        extract_texts(spark, plain_pages + tagged_pages)
        == [" ".join(article) for article in articles] * 2
    )


def test_keeps_article_when_host_has_only_near_duplicates(spark):
    pages = [
        (
            "mirror.example",
            f"<article><p>{generate_text(1)}<p>Seen {n} times.</article>",
        )
        for n in range(8)
    ]
    assert extract_texts(spark, pages) == [
        f"{generate_text(1)} Seen {n} times." for n in range(8)
    ]


def test_removes_boilerplate_by_markup_and_article_widgets_by_repetition(spark):
    def make_page(n):
        return f"""<html><body class="has-sidebar"><header><h1>Site {n}</h1></header><nav>Menu {n}</nav>
            <div id="cookie-notice">Notice {n}</div><main><article><header><h1>Title {n}</h1></header>
            <p>{generate_text(n)}</p><div class="ad slot">Advert {n}</div><div>Send this story to a friend</div>
            <ul><li>Point {n}</ul><p>{COOKIE_NOTICE}</p><form><label>Mail {n}</label></form><article>Reply {n}</article>
            </article><section class="comments"><article><p>{generate_text(n + 50, 400)}</article></section></main>
            <aside>Sidebar {n}</aside><footer>Footer {n}</footer>"""

    texts = extract_texts(spark, [("news.example", make_page(n)) for n in range(6)])
    assert texts == [f"Title {n} {generate_text(n)} Point {n}" for n in range(6)]


def test_form_wrapping_entire_page_is_not_boilerplate(spark):
    page = "<form><nav>Menu</nav><article><h1>Title</h1><p>Text<aside>Box</aside></article><p>Imprint</form>"
    assert extract_texts(spark, [("old.example", page)]) == ["Title Text"]


def test_selects_container_with_most_unique_text_when_article_element_is_missing(spark):
    def make_page(n):
        return f"""<div class="a"><a href="/{n}">{generate_text(n + 10, 300)}</a></div><div class="b">{generate_text(77, 400)}</div>
            <h1>Title {n}</h1><div class="c"><p>{generate_text(n)}</p><h2>More {n}</h2></div><div class="d">Offer {n}</div>
            <div class="c"><p>End {n}</p></div>{f'<div class="e"><p>{generate_text(n + 20, 40)}</div>' * 9}"""

    texts = extract_texts(spark, [("soup.example", make_page(n)) for n in range(2)])
    assert texts == [f"Title {n} {generate_text(n)} More {n} End {n}" for n in range(2)]


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, "http://a.example/", None, ""),
        (2, None, "", ""),
        (None, None, "just text", "just text"),
        (3, "not a url", "<nav>Only a menu</nav>", ""),
        (4, "http://b.example/", f"<p>{generate_text(1)}", generate_text(1)),
        (4, "http://b.example/", f"<p>{generate_text(1)}", generate_text(1)),
        (
            5,
            "http://a.example/long",
            "<p>".join(LONG_TEXT.split(" ", 20_000)),
            LONG_TEXT,
        ),
    ]
    pages = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, [row[:3] for row in rows])
    ).withColumnRenamed("key", "text")
    assert_rows_equal(
        extract_main_text(pages),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )
    assert extract_main_text(create_df(spark, PAGES_SCHEMA, [])).isEmpty()
