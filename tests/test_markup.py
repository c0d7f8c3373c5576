"""Tests for the HTML parser, using synthetic and often deliberately malformed markup."""

import re
import time
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobloom.sources.markup import Page, Selector, read_tag
from tests.slow_pages import Tree

MARKER_SELECTOR = Selector(pattern="x")


def parse(html):
    return Page(html, partial(read_tag, [MARKER_SELECTOR]))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("a<b>b</b>c<br>d", "abc\nd"),
        ("<DIV> a \n&nbsp;b </DIV>c", "a b\nc"),
        ("a\x1fb \u2003c", "a\x1fb c"),
        ("<head><title>t</title><meta>a", "a"),
        ("<head><noscript><img>no</noscript><p>a", "a"),
        ("a<script>if (1<2) x='</p><p>'</script>b<style>p>b{}</style>c", "abc"),
        ("a<!-- <p>b --><!-->c<!-- d", "ac"),
        ("a<div hidden><p>b</div>c<br hidden>d", "acd"),
        (
            'a<i style="color:red; DISPLAY : None">b</i><i style="x-display:none">c</i>',
            "ac",
        ),
        ("<p hidden>a<p>b<ul><li hidden>c<li>d</ul>", "b\nd"),
        ("<ul><li>a<span hidden>b<li hidden>c</ul>d", "a\nd"),
        ("a</div>b</p>c</br>d", "ab\nc\nd"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "ab\nc"),
        (
            "1 < 2 &lt;b&gt; &amp;amp; &#8377; &#x41; &copy R&D",
            "1 < 2 <b> &amp; ₹ A © R&D",
        ),
        ("&am<b>p;", "&amp;"),
        ("<a title=\"a > b\" href='<'>c</a>", "c"),
        ("<textarea><b>&amp;</textarea>", "<b>&"),
        ("</body></html>a", "a"),
        ('a<div class="cut off', "a"),
        ("a<script>cut off", "a"),
        ("<p>a<svg><title>icon</title></svg>b", "aiconb"),
        ("<svg><title/><path hidden/>a</svg><h1>Analyst</h1>b", "a\nAnalyst\nb"),
        ("a<div hidden/>b", "a"),
        ("<b><div hidden>a</b>stale</div>c", "c"),
        ("a<b hidden><div>old</b>new</div>c", "a\nnew\nc"),
        ("<p><b hidden>old<p>stale</b>new", "new"),
        ("<p><b hidden>old<p><b>stale</b>too</b>new", "new"),
        ("<i>a<b hidden>old</i>stale</b>new", "anew"),
        ("<p><a hidden>old<p>stale<a>new</a>", "new"),
        ("<table><tr><td><b hidden>old<td>new</table>", "new"),
    ],
)
def test_visible_text(html, text):
    assert parse(html).text() == text


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p class=x>a<div>b</div>", ["a"]),
        ("<ul><li class=x>a<ul><li>b</ul>c<li>d</ul>", ["a\nb\nc"]),
        ("<dl><dt class=x>a<dd class=x>b<dt>c</dl>", ["a", "b"]),
        ("<div><span class=x>a</div>b", ["a"]),
        ("<span class=x>a<div>b</span>c</div>d", ["a\nbc\nd"]),
        ("<a class=x>a<a>b</a>", ["a"]),
        ("<h1 class=x>a</h2>b", ["a"]),
        ("<h1 class=x>a<h2>b", ["a"]),
        ("<div class=x>a<div class=x>b</div>c</div>d", ["a\nb\nc", "b"]),
        ("<div hidden><b class=x>a</b></div><img class=x>b", ["", ""]),
        ('<b CLASS="x" class="y">a</b><b class="y" class="x">b</b>', ["a"]),
        ("<!-- <b class=x>a</b> --><script>'<b class=x>'</script>", []),
    ],
)
def test_element_boundaries(html, texts):
    page = parse(html)
    assert [page.text(element) for element in page.select(MARKER_SELECTOR)] == texts


def test_own_texts_and_siblings():
    page = parse(
        "<div><b class=x><i>no</i>first<br>second</b> gap <u class=x>v</u></div><p>w"
    )
    label, value = page.select(MARKER_SELECTOR)
    assert page.own_texts[label] == "first"
    assert (page.next_sibling(label), page.next_sibling(value)) == (value, None)


def test_own_texts_include_title_and_script_elements():
    page = parse("<title class=x>a &amp; b</title><script class=x>1<2 &amp;</script>")
    assert [page.own_texts[element] for element in page.select(MARKER_SELECTOR)] == [
        "a & b",
        "1<2 &amp;",
    ]
    assert (page.text(), page.all_text()) == ("", "a & b1<2 &amp;")


def test_href_preserves_entity_like_query_parameters():
    assert (
        read_tag([], 'a href="?a=1&amp;b=2&copy=3&region=4">').href
        == "?a=1&b=2&copy=3&region=4"
    )


def _render_element(parts):
    tag, attributes, children = parts
    return f"<{tag}{attributes}>{''.join(children)}</{tag}>"


TAGS = st.sampled_from(["div", "span", "b", "section"])
ATTRIBUTES = st.sampled_from(
    ["", " class=x", " hidden", ' style="display: none" class="x"']
)
TREES = st.recursive(
    st.sampled_from(
        ["a", " b ", "\n", "&amp;", "<br>", "<!-- <b> -->", "<script><i></script>"]
    ),
    lambda children: st.tuples(TAGS, ATTRIBUTES, st.lists(children)).map(
        _render_element
    ),
)


@settings(database=None, deadline=None)
@given(st.lists(TREES).map("".join))
def test_well_formed_html_matches_stdlib_parser(html):
    page, tree = parse(html), Tree(html)
    expected = [tree.root.text()] + [node.text() for node in tree.nodes if node.classes]
    assert list(map(page.text, [0, *page.select(MARKER_SELECTOR)])) == expected


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"'&#;! \0-", "<p", "</p>", "<li>", "<head>", "9" * 40])
    )
)
def test_malformed_markup_parses_without_error(fragments):
    page = parse("".join(fragments))
    assert "\0" not in page.text()
    for element in page.own_texts:
        page.next_sibling(element)


@settings(database=None, deadline=None)
@given(st.lists(TREES).map("".join))
def test_first_line_matches_search_of_concatenated_text(html):
    page = parse(html)
    lines = "\n".join(map(page.text, page.select(MARKER_SELECTOR))).split("\n")
    expected = next((line for line in lines if "a" in line and "b" not in line), None)
    assert (
        page.first_line(MARKER_SELECTOR, re.compile("a"), re.compile("b")) == expected
    )


@pytest.mark.parametrize(
    "unit", ["<span class=x>b a", "<div class=x>b", "<b hidden><div></b></i>"]
)
def test_unclosed_tags_parse_in_linear_time(unit):
    def time_parse(repeats):
        start_time = time.process_time()
        parse(unit * repeats).first_line(
            MARKER_SELECTOR, re.compile("a"), re.compile("b")
        )
        return time.process_time() - start_time

    assert min(time_parse(40_000) for _ in range(3)) < 24 * max(time_parse(5_000), 0.02)
