"""Test main text extraction from HTML. All pages except the stored ones are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    PAGE_SCHEMA,
    prose,
    read_stored_rows,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows
from trefoil.llm import jobs
from trefoil.llm.outline import outline_page
from trefoil.llm.templates import extract_main_text

NOTICE = "We bake fresh bread every morning."
FRAGMENTS = (
    "<p> </p> <li> <td> <tr> <b> </b> <a> <svg> <nav> </nav> <article> x <".split()
)


def make_page_without_hints(*paragraphs):
    """Build a page whose markup does not distinguish boilerplate from content."""
    content = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    header = f'<div class="a{len(content)}"><p>{NOTICE}</p></div>'
    return f"{header}<div>{content}</div><div>Since 1902</div>"


def texts(spark, rows, **options):
    result = extract_main_text(table(spark, rows, PAGE_SCHEMA), **options)
    return {row.page_id: row.text for row in result.collect()}


def extract_text_with_hints(page):
    outline = outline_page(page, use_hints=True)
    content_blocks = (
        block
        for n, block in enumerate(outline["blocks"])
        if n not in outline["furniture"]
    )
    return b" ".join(content_blocks).decode()


def test_extracts_exact_article_text_from_stored_pages(spark, data_dir):
    expected = []
    for page_id, url, page in read_stored_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(split_words(html.unescape(re.sub("<[^>]*>", " ", article))))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(
        jobs.html_extraction(spark, data_dir).drop("template_chars"), expected
    )


def test_removes_repeated_subtrees_per_host_without_hints(spark, tiny_limits):
    urls = [
        f"https://{'BAKERY' if n % 2 else 'me@bakery'}.test:80/{n}" for n in range(20)
    ]
    urls += ["http://other.test/", None, None, None]
    rows = [
        (n, url, make_page_without_hints(prose(n, 30), "Tell a friend."))
        for n, url in enumerate(urls)
    ]
    actual = texts(spark, rows, use_hints=False)
    assert all(actual[n] == prose(n, 30) for n in range(20))
    assert all(
        actual[n] == f"{NOTICE} {prose(n, 30)} Tell a friend. Since 1902"
        for n in (20, 23)
    )


def test_duplicate_pages_and_shared_quotations_are_not_boilerplate(spark):
    articles = [[prose(n, 40)] for n in range(10)] + [[prose(50, 40)]] * 30
    articles += [[prose(n, 40), "A much quoted line."] for n in range(60, 64)]
    rows = [
        (n, f"//bakery.test/{n}", make_page_without_hints(*article))
        for n, article in enumerate(articles)
    ]
    assert texts(spark, rows) == {
        n: " ".join(article) for n, article in enumerate(articles)
    }


def test_removes_boilerplate_inside_article_tags_only_on_large_sites(spark):
    hosts = ["large"] * 10 + ["small"] * 4
    make_page = "<article><p>{}</p><p>Thanks for reading.</p></article>".format
    actual = texts(
        spark,
        [(n, f"//{host}.test", make_page(prose(n, 9))) for n, host in enumerate(hosts)],
    )
    assert (
        actual[0] == prose(0, 9) and actual[13] == f"{prose(13, 9)} Thanks for reading."
    )


def test_handles_edge_case_rows(spark):
    long_page = "<div>" * 5000 + "<p>é😀" * 20_000
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "no url", "plain"),
        (3, "//a.test", long_page),
    ]
    rows += [(4, "//a.test", "<p>twin</p>")] * 5
    result = extract_main_text(
        with_conflicting_columns(table(spark, rows, PAGE_SCHEMA))
    )
    expected = [(1, None, "", 0, 0), (2, "", "", 0, 0), (None, "no url", "plain", 5, 0)]
    expected += [(3, "//a.test", " ".join(["é😀"] * 20_000), 59_999, 0)]
    assert_same_rows(result, expected + [(4, "//a.test", "twin", 4, 0)] * 5)
    assert texts(spark, []) == {}


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a\n\t b<b>c</b>d<br>e</p><p> f </p>", "a bcd e f"),
        (
            "<p>&amp;lt; &#233;&#x1F600; &copy &nbsp;x</p>",
            "&lt; é😀 © \N{NO-BREAK SPACE}x",
        ),
        (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", "A \N{REPLACEMENT CHARACTER}"),
        (
            '<head><title>t</title><script>a="</p>"</script><style>p{}</style><p>x<!-- y -->z',
            "xz",
        ),
        (
            "<header>h</header><nav>n</nav><p>x</p><aside>s</aside><form>f</form><footer>c",
            "x",
        ),
        (
            '<div class="cookie-notice">c</div><p>x</p><div id="userComments"><p>nice</div>',
            "x",
        ),
        ('<p>x<span hidden>y</span><span style="display: none">z</span></p>', "x"),
        (
            "<div>out</div><main>in<article><header><h1>T</h1></header>x</article></main>",
            "T x",
        ),
        (
            '<article>x</article><div class="comments"><article>a long reply</article></div>',
            "x",
        ),
        (
            "<article><h1>T</h1>x<article>reply</article></article><article>teaser",
            "T x",
        ),
        (
            '<form><div class="sidebar-layout"><h1>T</h1><p>story</p><aside>s</aside>',
            "T story",
        ),
        (
            '<div><a href="/">Home</a></div><div><p>a story</p><p><a>source</a>',
            "a story source",
        ),
        (
            '<ul><li class="ad">buy<li>one<li>two</ul><table><tr><td>a<td>b</table>',
            "one two a b",
        ),
        ("<b><p>one</b> two</p>three</i></div><![odd[ x ]]>", "one two three"),
        (
            '<pre><span class="comment"># note</span></pre><h2 id="related">R</h2>',
            "# note R",
        ),
    ],
)
def test_extracts_text_from_markup(page, expected):
    assert extract_text_with_hints(page) == expected


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_produces_valid_subtree_ranges(fragments):
    outline = outline_page("".join(fragments), use_hints=True)
    for _, first, last, _ in outline["subtrees"]:
        assert 0 <= first <= last < len(outline["blocks"])
