"""Tests for boilerplate removal and main text extraction. All pages are synthetic."""

import html
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from graphweft.llm import queries
from graphweft.llm.html_extraction import extract_main_text
from graphweft.llm.html_outline import Outline
from graphweft.llm.main_text import extract_article_text
from tests.llm.corpus import PAGES_SCHEMA, random_text
from tests.support import assert_rows, executed_plan, rows, settings, table


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        (
            "<title>T</title><style>p{}</style><script>x='</p>'</script><!-- <p>c</p> -->a < b",
            "a < b",
        ),
        (
            "<P>one\n  <B>t</B>wo<br>three<p>&lt;p&gt; &amp;amp; &#x1F600;&nbsp;&copy;",
            "one two three\n<p> &amp; 😀 ©",
        ),
        ("before<div>inside</div>after<hr>end", "before\ninside\nafter\nend"),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            '<p title="a > b" data-x=\'hidden\'>kept</p><p hidden>no</p><p style="display: none">no</p>',
            "kept",
        ),
        (
            "<header>h</header><nav>n</nav><p>body</p><aside>s</aside><form>f</form><footer>f</footer>",
            "body",
        ),
        (
            '<div class="cookie-notice">c</div><div id="userComments">c</div><div class="shadow">body</div>',
            "body",
        ),
        (
            '<div><a href="/">Home</a> | <a href="/a">About us</a></div><p>See <a>this</a> page.',
            "See this page.",
        ),
        (
            '<p>out<article><header><h1>T</h1></header><p>a<div class="ad">x</div><p><a>b</a></article>',
            "T\na\nb",
        ),
        (
            '<main><article>a</article><div id="comments"><article>c</article></div></main>',
            "a",
        ),
        (
            '<form><div class="sidebar-layout"><main>a</main><div class="sidebar">s</div></div></form>',
            "a",
        ),
        (
            '<body class="nav"><div class="has-sidebar"><p><b>a<p>b</div><nav><b>n</nav>c',
            "a\nb\nc",
        ),
        ("<button><div>Click</button>body", "body"),
        ('<div class="ad">x</div><p>out</p><article></article>', ""),
    ],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_article_text(Outline(page), set(), set()) == text


def test_parses_pathological_html_in_linear_time():
    unclosed_tags = (
        "<i><li><ul><p>"
        + "<b>" * 50_000
        + "</i>" * 50_000
        + "<div>" * 50_000
        + "<li></li>" * 50_000
    )
    char_refs = f"&#{'9' * 5000}; &#{'0' * 5000}65;"
    assert (
        extract_article_text(Outline(unclosed_tags + char_refs), set(), set())
        == "\N{REPLACEMENT CHARACTER} A"
    )


def test_removes_only_blocks_repeated_within_host(spark):
    def make_plain_page(n):
        return f"<div class=x{n}><p>Welcome to our site</p>Visitor {n}</div><p>{random_text(n, 9)}<div>Small print</div>"

    def make_article_page(n):
        shared = "<p>A line that many articles quote</p>" if n < 6 else ""
        return f"<article><p>{random_text(n, 30)}</p>{shared}<p>Thanks for reading</p></article>"

    def make_full_text(n):
        return f"Welcome to our site\nVisitor {n}\n{random_text(n, 9)}\nSmall print"

    cases = [
        ("plain", make_plain_page(n), f"Visitor {n}\n{random_text(n, 9)}")
        for n in range(4)
    ]
    cases += [("small", make_plain_page(n), make_full_text(n)) for n in range(2)]
    cases += [("mirror", make_plain_page(1), make_full_text(1))] * 9
    cases += [(None, make_plain_page(n), make_full_text(n)) for n in range(5)]
    cases += [
        (
            "blog",
            make_article_page(n),
            random_text(n, 30) + "\nA line that many articles quote" * (n < 6),
        )
        for n in range(10)
    ]
    cases += [
        ("copies", f"<nav>{n}</nav><article><p>The story</p></article>", "The story")
        for n in range(9)
    ]
    page_rows = [
        (n, host and f"http://{host}.test/{n}", page)
        for n, (host, page, _) in enumerate(cases)
    ]
    result_df = extract_main_text(table(spark, PAGES_SCHEMA, page_rows)).select(
        "page_id", "text"
    )
    assert_rows(result_df, enumerate(text for _, _, text in cases))


def test_removes_dynamic_panels_and_keeps_article_sections(spark):
    layouts = {
        "teasers": (
            "<div class=a>{extra}</div><div class=b><h1>{title}</h1><p>{story}</div>",
            "title story",
        ),
        "chapters": (
            "<section><h1>{title}</h1><p>{story}</section><section><p>{extra}</section>",
            "title story extra",
        ),
        "leads": (
            "<div><h1>{title}</h1><div class=a>{extra}</div><div>{story}</div></div>",
            "title extra story",
        ),
        "boxes": (
            "<article><div><h1>{title}</h1>{story}</div><ul><li>{extra}</ul></article>",
            "title story extra",
        ),
        "logo": (
            "<div class=a><h1>Site</h1>{motto}</div><div class=b><h2>{title}</h2>{extra}</div>",
            "title extra",
        ),
    }
    page_rows, expected = [], []
    for host, (layout, expected_parts) in layouts.items():
        # On the last page "extra" is longer than "story", so only the host's other pages can identify the article.
        for n, n_words in enumerate([40, 40, 40, 40, 1]):
            parts = {
                "title": f"Title {n}",
                "story": random_text(n, n_words),
                "extra": random_text(50 + n, 8),
            }
            page_rows.append(
                (
                    len(page_rows),
                    f"http://{host}.test/{n}",
                    layout.format(motto=random_text(99, 40), **parts),
                )
            )
            expected.append("\n".join(parts[name] for name in expected_parts.split()))
    assert_rows(
        extract_main_text(table(spark, PAGES_SCHEMA, page_rows)).select(
            "page_id", "text"
        ),
        enumerate(expected),
    )


# Each layout has placeholders for a title, a body and an extra section, all of which belong to the article.
MISLEADING_LAYOUTS = [
    '<div class="content-sidebar-wrap"><h1>{}</h1><p>{}<p>{}<div class="sidebar">Archive</div></div>',
    '<h2>{}</h2><div class="content-sidebar-wrap"><p>{}<p>{}</div><div class="wide-promo-strip">Buy now</div>',
    "<form><div><h1>{}</h1><p>{}<p>{}</div></form><form>Search the site</form>",
    "<main><h1>{}</h1><p>{}<p>{}</main><div><article><h1>Next</h1>A teaser</article></div>",
    '<article><h1>{}</h1><p>{}<section id="related-work">{}</section></article><article>A teaser</article>',
    '<article><h1>{}</h1><p>{}<div id="market-share">{}</div><div class="share-buttons">Post it</div></article>',
    '<div><h1>{}</h1><p>{}<p><a href="/source">{}</a></div>',
]


@pytest.mark.parametrize("n_pages", [1, 20])
def test_keeps_article_despite_misleading_attributes_and_wrappers(spark, n_pages):
    page_rows, expected = [], []
    for host, layout in enumerate(MISLEADING_LAYOUTS):
        for n in range(n_pages):
            parts = f"Title {n}", random_text(n, 60), random_text(100 + n, 12)
            page = f"<nav><a>Home</a></nav>{layout.format(*parts)}<footer>Small print</footer>"
            page_rows.append((len(page_rows), f"http://site{host}.test/{n}", page))
            expected.append("\n".join(parts))
    assert_rows(
        extract_main_text(table(spark, PAGES_SCHEMA, page_rows)).select(
            "page_id", "text"
        ),
        enumerate(expected),
    )


def test_skewed_host_without_broadcast_joins_matches_brute_force(spark):
    rng = random.Random(1)
    hosts = ["hot"] * 600 + [f"small{n % 20}" for n in range(90)]
    blocks = [
        [random_text(n, 30), *(f"Box {k}" for k in range(9) if rng.random() < k / 9)]
        for n in range(len(hosts))
    ]
    n_pages = Counter(hosts)
    block_counts = Counter(
        (host, block) for host, page in zip(hosts, blocks) for block in page
    )
    page_rows, expected = [], []
    for n, (host, page) in enumerate(zip(hosts, blocks)):
        page_rows.append(
            (n, f"http://{host}/", "".join(f"<div>{block}</div>" for block in page))
        )
        expected.append(
            (
                n,
                "\n".join(
                    block
                    for block in page
                    if block_counts[host, block] < max(3, n_pages[host] / 2)
                ),
            )
        )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with settings(spark, skew_join_conf):
        result_df = extract_main_text(table(spark, PAGES_SCHEMA, page_rows)).select(
            "page_id", "text"
        )
        assert "skew=true" in executed_plan(result_df)
        assert_rows(result_df, expected)


def article_text(page):
    article = page.partition("<article>")[2].partition("</article>")[0]
    blocks = (
        " ".join(html.unescape(block).split()) for block in re.split("<[^>]*>", article)
    )
    return "\n".join(filter(None, blocks))


def test_extracts_articles_from_sample_pages(spark, samples):
    expected = []
    for page_id, url, page in rows(pq.read_table(samples / "sf0.1" / "pages.parquet")):
        text = article_text(page)
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, str(samples / "sf0.1")), expected)


def test_extracts_articles_by_frequency_without_tag_or_class_hints(spark, samples):
    def strip_hints(page):
        for n, start_tag in enumerate(
            ["<nav>", '<div class="ad">', "<article>", "<footer>"]
        ):
            page = page.replace(start_tag, f'<div class="k{n}x">')
        return re.sub("</(nav|article|footer)>", "</div>", page)

    page_rows = rows(pq.read_table(samples / "sf0.1" / "pages.parquet"))
    stripped_df = table(
        spark,
        PAGES_SCHEMA,
        [(page_id, url, strip_hints(page)) for page_id, url, page in page_rows],
    )
    expected = [(page_id, article_text(page)) for page_id, _, page in page_rows]
    assert_rows(extract_main_text(stripped_df).select("page_id", "text"), expected)


def test_handles_edge_case_rows_and_column_name_collisions(cluttered, pages):
    result = extract_main_text(cluttered("pages")).toArrow()
    assert_rows(
        result.select([0, 1]), [(page["page_id"], page["url"]) for page in pages]
    )
    texts = {page_id: (text, n_chars) for page_id, _, text, n_chars in rows(result)}
    long_text = "long " * 299_999 + "long"
    expected = [
        "",
        "",
        "plain text",
        *["Größe & 😀"] * 3,
        long_text,
        "deep",
        "",
        "",
        "",
        "stray",
    ]
    assert [texts[10**12 + n] for n in range(12)] == [
        (text, len(text)) for text in expected
    ]
