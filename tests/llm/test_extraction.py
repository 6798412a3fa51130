"""Tests that main text extraction recovers known articles from synthetic HTML pages."""

import html
import re
from functools import cache

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtcast.llm import queries
from courtcast.llm.extraction import longest_common_subsequence, extract_main_text
from courtcast.llm.markup import text_blocks
from tests.compare import assert_rows
from tests.llm.corpus import make_df, random_sentence


def texts(spark, rows):
    pages = make_df(spark, rows, page_id="BIGINT", url="STRING", html="STRING")
    return extract_main_text(pages).select("page_id", "text")


def make_non_semantic_page(template: str, article: list[str]) -> str:
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    lines = [f"{template} menu", f"{template} notice", article[0], f"{template} advert"]
    return "".join(
        f"<div>{line}</div>" for line in [*lines, *article[1:], f"{template} footer"]
    )


@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 4), max_size=25)
)
@settings(deadline=None)
def test_alignment_is_longest_common_subsequence(a, b):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(a) or j == len(b):
            return 0
        return max(
            lcs_length(i + 1, j),
            lcs_length(i, j + 1),
            (a[i] == b[j]) + lcs_length(i + 1, j + 1),
        )

    indices = longest_common_subsequence(a, b)
    b_iter = iter(b)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(a[i] in b_iter for i in indices)


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a <B>b</b>c<br>d\n e<P>&lt;i&gt; &amp;amp; &#233;",
            ["a bc d e", "<i> &amp; é"],
        ),
        (
            "<title>t</title><script>'</p>'</SCRIPT><!-- <p>x --><style>p{}</style>1 < 2",
            ["1 < 2"],
        ),
        ('<p title="a > b">x</span></div>y', ["x", "y"]),
        ("<div><nav><li>a<li>b</div><p>kept", ["kept"]),
        ("<p class='cookie-notice'>no<p class='lead has-sidebar'>yes", ["yes"]),
        ("<p>a <span class=ad>buy</span> b<button>c</button>", ["a b"]),
        (
            "<header>site</header><article><header><h1>title</h1></header></article>",
            ["title"],
        ),
        (
            "<form><main>kept</main>no</form><section id=comments><article>no</article>",
            ["kept"],
        ),
        (f"<p>&#{'9' * 5000};</p><p>&nbsp;</p><!-- open", ["�"]),
        ("<div><b>" * 50_000 + "deep" + "</i>" * 50_000 + '<a x="' * 50_000, ["deep"]),
    ],
    ids=range(10),
)
def test_parses_content_blocks_from_html(page, expected):
    assert [
        block.text for block in text_blocks(page) if not block.furniture
    ] == expected


def test_extracts_articles_from_sample_pages(spark, data_root):
    expected = []
    for page in pq.read_table(data_root / "sf0.01" / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    actual = queries.main_texts(spark, str(data_root / "sf0.01"))
    assert_rows(actual.drop("n_template_lines"), expected)


def test_removes_section_specific_boilerplate(spark, many_tasks, configure):
    """With two pages per section, many pages are compared across a partition boundary."""
    configure("spark.sql.shuffle.partitions", 17)
    rows, expected = [], []
    for i in range(120):
        host = "big" if i < 100 else f"small{i // 2}"
        section = f"section{i // 2:02}"
        article = [random_sentence(20, (i, line)) for line in range(3)]
        rows.append(
            (
                i,
                f"https://{host}.example/{section}/{i}",
                make_non_semantic_page(section, article),
            )
        )
        expected.append((i, "\n\n".join(article)))
    assert_rows(texts(spark, rows), expected)


def test_handles_duplicates_and_edge_case_rows(spark):
    article = random_sentence(200, "story")
    other_article = random_sentence(200, "other")
    long_article = [f"line {i}" for i in range(30_000)]
    page_with_quote = "<article><p>{}<p>quoted<div>Send to a friend</div></article>"
    cases = [
        (
            1,
            "http://a.example/news/1",
            make_non_semantic_page("a", [other_article]),
            other_article,
        ),
        (
            2,
            "https://A.example/news/2#top",
            make_non_semantic_page("a", [article]),
            article,
        ),
        (
            3,
            "http://a.example/news/2?ref=x",
            make_non_semantic_page("a", [article]),
            article,
        ),
        (
            4,
            "http://a.example/news/3",
            make_non_semantic_page("a", long_article),
            "\n\n".join(long_article),
        ),
        (
            5,
            "http://b.example/1",
            page_with_quote.format(article),
            f"{article}\n\nquoted",
        ),
        (
            None,
            "http://b.example/2",
            page_with_quote.format(other_article),
            f"{other_article}\n\nquoted",
        ),
        (None, "http://alone.example", "<nav>menu</nav>text", "text"),
        (6, None, "<p>same<p>six", "same\n\nsix"),
        (7, None, "<p>same<p>seven", "same\n\nseven"),
        (8, "http://c.example/", None, ""),
        (9, "http://c.example/", "", ""),
    ]
    cases += cases[:1] * 2
    assert_rows(
        texts(spark, [case[:3] for case in cases]), [case[::3] for case in cases]
    )
    assert texts(spark, []).isEmpty()


def test_removes_boilerplate_from_consecutive_duplicates(spark, many_tasks, configure):
    """Duplicate runs span partitions and occur at the start, middle and end of a host's pages."""
    configure("spark.sql.shuffle.partitions", 17)
    paths = [
        (f"news/{article_id}?ref={i}", article_id)
        for article_id in (1, 3)
        for i in range(40)
    ]
    paths += [("news/2", 2)] + [("news/4", 4)] * 40
    cases = [
        (path, "news", random_sentence(60, article_id)) for path, article_id in paths
    ]
    cases += [
        (f"sport/{article_id}", "sport", random_sentence(60, article_id))
        for article_id in (5, 6)
    ] * 5
    rows = [
        (i, f"http://a.example/{path}", make_non_semantic_page(section, [article]))
        for i, (path, section, article) in enumerate(cases)
    ]
    assert_rows(texts(spark, rows), [(i, case[2]) for i, case in enumerate(cases)])


def make_long_boilerplate_page(article: list[str]) -> str:
    """Wrap an article in over 2,000 characters of boilerplate that has no semantic markup."""
    header, footer = (
        f"<div>{random_sentence(100, part)}</div>" for part in ("top", "bottom")
    )
    return (
        f"{header}<main>{''.join(f'<p>{line}</p>' for line in article)}</main>{footer}"
    )


def assert_articles(spark, **articles_by_host: list[list[str]]):
    pages = list(
        enumerate(
            (host, article)
            for host in articles_by_host
            for article in articles_by_host[host]
        )
    )
    rows = [
        (i, f"{host}.example/{i:03}", make_long_boilerplate_page(article))
        for i, (host, article) in pages
    ]
    assert_rows(
        texts(spark, rows), [(i, "\n\n".join(article)) for i, (_, article) in pages]
    )


def test_removes_long_boilerplate_around_short_and_missing_articles(spark):
    short_articles = [[random_sentence(12, i)] for i in range(5)]
    assert_articles(
        spark,
        short=short_articles,
        pair=short_articles[:2],
        gaps=[
            [],
            short_articles[0],
            [],
            [],
            [],
            short_articles[1],
            [random_sentence(300, "long")],
            [],
        ],
        stub=[[], short_articles[0]],
    )


def test_removes_boilerplate_and_preserves_near_duplicate_articles(spark, many_tasks):
    article_a, article_b, article_c = (
        [random_sentence(60, (name, i)) for i in range(3)] for name in "abc"
    )
    near_duplicates = [
        [article_a[0], f"{article_a[1]} word{i}", article_a[2]] for i in range(7)
    ]
    assert_articles(
        spark,
        pair=[*near_duplicates[:2], article_b],
        many=[article_b, *near_duplicates, article_c],
        short=[[f"{random_sentence(12, 'item')} word{i}"] for i in range(4)]
        + [article_b],
        extended=[article_a, [*article_a, random_sentence(30, "update")], article_b],
        rewritten=[
            article_a,
            [*article_a[:2], random_sentence(60, "ending")],
            article_b,
        ],
    )


def test_preserves_all_text_when_host_has_only_near_duplicates(spark):
    near_duplicates = [
        [random_sentence(60, "a"), f"{random_sentence(60, 'b')} word{i}"]
        for i in range(3)
    ]
    rows = [
        (i, f"a.example/{i}", "<p>".join(article))
        for i, article in enumerate(near_duplicates)
    ]
    assert_rows(
        texts(spark, rows),
        [(i, "\n\n".join(article)) for i, article in enumerate(near_duplicates)],
    )
