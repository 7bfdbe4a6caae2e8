"""Tests for HTML text extraction and boilerplate removal. All pages are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from covey.llm.extraction import longest_common_subsequence, extract_text
from covey.llm.markup import read_lines
from tests.llm import brute
from tests.llm.support import LONG_TEXT, make_df, sort_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def collect_extracted_texts(spark, rows):
    return sort_rows(
        extract_text(make_df(spark, rows, PAGES_SCHEMA))
        .select("page_id", "text")
        .collect()
    )


@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14)
)
def test_alignment_is_a_longest_common_subsequence(left, right):
    positions = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and all(
        left[i] in right_iter for i in positions
    )
    assert len(positions) == brute.longest_common_length(left, right)


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        ("<p>a &amp;\n b&#33;&nbsp;<i>c</i>d<p><b>e<br>f", ["a & b! cd", "e", "f"]),
        (
            "<title>t</title><script>x='</p><p>no'</script><style>p{}</style><!-- <p>no -->yes",
            ["yes"],
        ),
        (
            '<p title="a > b">1 < 2</p></div></p><ul><li>x<li>y</ul>',
            ["1 < 2", "x", "y"],
        ),
        (
            "<header>h</header><nav>n</nav><form>f</form><p>body<aside>s</aside><footer>f",
            ["body"],
        ),
        (
            "out<article><header><h1>T</h1></header><p>in<div id=userComments><p>no</div></article>",
            ["T", "in"],
        ),
        (
            '<div class="has-sidebar"><p>in<div class="cookie-notice">no</div><p hidden>no</div>',
            ["in"],
        ),
        (
            "<div><a href=/a>Home</a> | <a href=/b>About us</a></div><p>See <a>this</a> too",
            ["See this too"],
        ),
        ("<p>teaser</p><article></article>", []),
        ("<div>" * 5000 + "deep &#" + "9" * 5000 + "; <a href='", ["deep �"]),
    ],
    ids=[
        "text",
        "raw-text",
        "broken",
        "furniture",
        "article",
        "classes",
        "links",
        "empty-article",
        "hostile",
    ],
)
def test_extracts_lines_from_single_page(page, lines):
    assert [line.text for line in read_lines(page)[0]] == lines


def test_extracts_untagged_article_from_title_to_end_of_container():
    article = "<div class=a><h1>Title</h1><p>Lead<ul><li>The longest line of them all</ul><p>Last</div>"
    page = f"<div class=b><p>Teaser</div>{article}<div class=c><div><p>First!</div><div><p>I disagree</div></div>"
    assert [line.text for line in read_lines(page)[0]] == [
        "Title",
        "Lead",
        "The longest line of them all",
        "Last",
    ]


def test_keeps_tagged_article_inside_wrapper_with_boilerplate_class():
    page = '<div class="sidebar-layout"><p>no<article><p>yes<div class="ad">no</div></article></div>'
    assert [line.text for line in read_lines(page)[0]] == ["yes"]


def test_removes_untagged_boilerplate_when_host_spans_partitions(spark, configured):
    def make_page_html(section, story_id):
        return f"<div>Welcome</div><div>All about {section}</div><p>Story {story_id}<p>End of {story_id}<div>Bye</div>"

    sections = ["cats"] * 30 + ["dogs"] * 30
    rows = [
        (n, f"https://Pets.example/{name}/{n}?x=1", make_page_html(name, n))
        for n, name in enumerate(sections)
    ]
    rows.append((99, "https://other.example/cats/1", make_page_html("cats", 99)))
    expected = [(n, f"Story {n}\nEnd of {n}") for n in range(60)]
    expected.append((99, "Welcome\nAll about cats\nStory 99\nEnd of 99\nBye"))
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_extracted_texts(spark, rows) == sort_rows(expected)


def make_article_html(story_id, wrapper="div", extra=""):
    body = f"<{wrapper}><p>Story {story_id}<p>End of {story_id}{extra}</div>"
    return f"<div>Welcome</div><div>All about cats</div>{body}<div>Bye</div>"


@pytest.mark.parametrize(
    ("wrapper", "settings"),
    [("div", {}), ("div class=v{}", {"spark.covey.broadcastValues": 1})],
    ids=["same-markup", "own-markup-shuffled"],
)
def test_removes_boilerplate_from_all_consecutive_duplicate_pages(
    spark, configured, wrapper, settings
):
    rows = [
        (n, f"https://pets.example/cats/{n}", make_article_html(n))
        for n in (3, 4, 6, 7)
    ]
    duplicates = [
        (
            n,
            f"https://pets.example/cats/5?utm={n}#top",
            make_article_html(5, wrapper.format(n)),
        )
        for n in range(100, 160)
    ]
    expected = [(n, f"Story {n}\nEnd of {n}") for n, _, _ in rows] + [
        (n, "Story 5\nEnd of 5") for n, _, _ in duplicates
    ]
    rows.append((99, "https://other.example/cats/5", make_article_html(5)))
    expected.append((99, "Welcome\nAll about cats\nStory 5\nEnd of 5\nBye"))
    with configured(settings):
        assert collect_extracted_texts(spark, rows + duplicates) == sort_rows(expected)


def test_finds_comparison_pages_beyond_many_superset_pages(spark):
    rows = [
        (
            n,
            "https://pets.example/cats/5",
            make_article_html(5, extra=f"<p>Update {n}" * (n != 140)),
        )
        for n in range(100, 180)
    ]
    rows += [
        (n, f"https://pets.example/cats/{n}", make_article_html(n)) for n in (4, 6)
    ]
    rows += [
        (1, "https://other.example/a", "<p>Same"),
        (2, "https://other.example/b", "<p>Same<p>More"),
    ]
    actual = collect_extracted_texts(spark, rows)
    assert len(actual) == len(rows) and {
        (140, "Story 5\nEnd of 5"),
        (1, "Same"),
    } <= set(actual)


def test_removes_shared_div_from_article_but_keeps_shared_paragraph(spark):
    page = "<article><h1>Title</h1><p>Own {}<p>A famous quotation<div class=x7>Follow us</div></article>"
    rows = [(n, f"http://news.example/{n}", page.format(n)) for n in range(3)]
    assert collect_extracted_texts(spark, rows) == [
        (n, f"Title\nOwn {n}\nA famous quotation") for n in range(3)
    ]


def test_handles_edge_case_pages(spark):
    duplicate = (1, "http://a.example/x", "<p>Menu<p>Same")
    rows = [
        duplicate,
        duplicate,
        (2, "http://a.example/x#top", duplicate[2]),
        (3, "http://a.example/y", None),
    ]
    rows += [
        (None, None, "<p>No address"),
        (5, "::", ""),
        (6, "http://b.example/", f"<p>{LONG_TEXT}"),
    ]
    expected = [
        (1, "Menu\nSame"),
        (1, "Menu\nSame"),
        (2, "Menu\nSame"),
        (3, ""),
        (None, "No address"),
        (5, ""),
    ]
    assert collect_extracted_texts(spark, rows) == sort_rows(
        [*expected, (6, LONG_TEXT)]
    )
    assert collect_extracted_texts(spark, []) == []
