import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.html_text import extract_text, render
from kerbline.llm.queries import page_texts
from kerbline.operators.frames import create_small_dataframe
from tests.llm.corpora import PAGE_SCHEMA, collect_by_id, with_conflicting_columns

TAGS = st.from_regex(
    "</?(p|b|a|div|ul|ol|li|dd|table|tbody|tr|td|pre|br|h1)>", fullmatch=True
)
ELEMENTS = [
    "div",
    "b",
    "pre",
    "blockquote",
    "ul li",
    "dl dd",
    "table tr td",
    "table caption",
]
TREES = st.recursive(
    st.none(),
    lambda children: st.tuples(
        st.sampled_from(ELEMENTS),
        st.sampled_from(["", "", "", "hidden", "style=display:none"]),
        st.lists(children, max_size=4),
    ),
)
RENDERING_CASES = {
    "spacing": (
        "<h1>T</h1><p> a\n <b> b</b>c <p>d<div>e</div><div>f</div>",
        "T\n\na bc\n\nd\n\ne\nf",
    ),
    "breaks": ("a<br>b<br><br>c<hr>d</br>e</p>f", "a\nb\n\nc\n\nd\ne\n\nf"),
    "references": (
        "&copy; &lt;p&gt; &#233;&#x41; a&nbsp;&nbsp;b &bogus; 1 < 2",
        "© <p> éA a  b &bogus; 1 < 2",
    ),
    "head": ("<!DOCTYPE html><head><title>t</title><meta a=b><style>p{}</style>x", "x"),
    "script": ('a<script>var t="</p><!--";</SCRIPT >b<!-- <p>c -->d<?php e ?>', "abd"),
    "attributes": ("<a href='>' title=\"a>b\" x=y'z>link</a>", "link"),
    "hidden": (
        "<p hidden>a<p>b<i style='DISPLAY: none !important'>c</i><template>d</template>",
        "b",
    ),
    "visibility": (
        "<div style=visibility:hidden>a<b style=visibility:visible>b</b></div>c",
        "b\nc",
    ),
    "dialogs": ("<dialog>a</dialog><dialog open>b</dialog><noscript>c</noscript>", "b"),
    "display": (
        "a<div style=display:inline>b</div><span style=display:block>c</span>",
        "ab\nc",
    ),
    "pre": ("a<pre>\n x\n\n\t<b>y</b>\n</pre>b", "a\n\n x\n\n\ty\n\nb"),
    "lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>f",
        "* a\n  9. b\n     c\n  10. d\n* e\n\nf",
    ),
    "hidden item": ("<ol><li>a<li hidden>b<li>c<li value=7>d</ol>", "1. a\n2. c\n7. d"),
    "indents": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<br>e</blockquote>",
        "a\n  b\nc\n\n  d\n  e",
    ),
    "table": (
        "<table><tr><th>name<th>n<tr><td>a<td>1<tr><td>漢字漢<td>22</table>",
        "name    n\na       1\n漢字漢  22",
    ),
    "implied row": (
        "<table><caption>c<tbody><td>a<br>aaa<td>b</table>d",
        "c\na    b\naaa\n\nd",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>b<td>c<tr><td>dd<td>e<td>f",
        "a  b      c\n   dd  e  f",
    ),
    "nested tables": (
        "<table><td>a<td><table><td>b<td>c<tr><td>d</table><td>e</table>",
        "a  b  c  e\n   d",
    ),
    "stray content": (
        "<table><tr><td>a</td>b</tr></table><td>c</td></div>d",
        "b\na\n\ncd",
    ),
    "options": ("<select><option>a<option>b</select>", "a\nb"),
    "svg": ("<svg><title>t</title><defs/><text>a</text></svg>b", "ab"),
    "icons": ("<p>a</p><svg><title/><style/><path d='x'/></svg><p>b</p>", "a\n\nb"),
    "unclosed table": (
        "<table><tr><td>a</td></tr><table><tr><td>b</table>z",
        "a\n\nb\n\nz",
    ),
    "wrapped cell": (
        "<table><form><tr><td>c</td><font><td>d</td></font></tr></table>",
        "c  d",
    ),
    "hidden body": ("<body hidden><p>a", ""),
    "details": (
        "<details>a<summary>b</summary><p>c</details><details open><summary>d</summary>e",
        "b\nd\ne",
    ),
    "opacity": (
        "<i style=opacity:0.0>a</i><i style=opacity:0%>b</i><i style=opacity:.05>c",
        "c",
    ),
    "misnested": ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
    "cut short": ("a<p>b<a href='c", "a\n\nb"),
}


@pytest.mark.parametrize(
    ("page", "text"), RENDERING_CASES.values(), ids=RENDERING_CASES
)
def test_renders_expected_text(page, text):
    assert render(page) == text


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TAGS))
def test_arbitrary_markup_renders_each_visible_word_once(tags):
    page = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render(page)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<b>x</i>",
        "<table><td>x",
        "<ul><li>x",
        "<td colspan=999>x",
        "x&#" + "9" * 5000,
    ],
)
def test_deep_and_wide_pages_are_not_truncated(piece):
    assert render("<table><tr>" + piece * 3000).count("x") == 3000


@pytest.mark.parametrize("depth", [127, 3000])
@pytest.mark.parametrize(
    ("page", "text"), RENDERING_CASES.values(), ids=RENDERING_CASES
)
def test_leading_unclosed_tags_do_not_affect_output(page, text, depth):
    assert render("<font>" * depth + page) == text


@settings(deadline=None, database=None, max_examples=300)
@given(TREES)
def test_well_formed_markup_renders_visible_words_in_document_order(tree):
    word_ids, visible_words = itertools.count(), []

    def to_html(node, is_hidden: bool) -> str:
        if node is None:
            word = f"w{next(word_ids)}"
            visible_words.extend([] if is_hidden else [word])
            return f" {word} "
        tags, attribute, children = node
        html = "".join(
            to_html(child, is_hidden or bool(attribute)) for child in children
        )
        for tag in reversed(tags.split()):
            html = f"<{tag} {attribute}>{html}</{tag}>"
        return html

    assert re.findall(r"w\d+", render(to_html(tree, False))) == visible_words


@pytest.mark.parametrize(
    ("n_columns", "width"), [(2, 120), (2, 5000), (40, 9), (900, 9)]
)
def test_wide_cells_and_many_columns_stay_aligned(n_columns, width):
    rows = [
        [f"c{n}:".ljust(size, "x") for n in range(n_columns)] for size in (width, 0)
    ]
    text = render("<table>" + "".join("<tr><td>" + "<td>".join(row) for row in rows))
    assert text.split() == [*rows[0], *rows[1]]
    column_offsets = {
        (m[0], m.start())
        for line in text.split("\n")
        for m in re.finditer(r"c\d+:", line)
    }
    assert len(column_offsets) == n_columns


def test_deeply_nested_list_output_grows_linearly():
    text = render("<ul><li>x" * 50_000)
    assert text.count("* x") == 50_000 and len(text) < 100 * 50_000


def test_handles_null_empty_and_duplicate_input(spark):
    rows = [
        (None, None, "<p>a"),
        (1, "u", None),
        (2, "u", ""),
        (3, "u", "b"),
        (3, "u", "b"),
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, PAGE_SCHEMA)
    ).selectExpr("*", "1 AS text")
    extracted_df = extract_text(pages_df)
    assert extracted_df.columns == pages_df.columns
    assert collect_by_id(extracted_df, "text") == ["a", None, "", "b", "b"]
    assert extract_text(pages_df.limit(0)).collect() == []


def test_page_texts_keeps_content_and_strips_scripts_styles_and_tags(spark, small_dir):
    texts = collect_by_id(page_texts(spark, small_dir), "text")
    assert texts and all(text.startswith("* ") and "©" in text for text in texts)
    assert not any(
        "track(" in text or "margin:" in text or "<p>" in text for text in texts
    )
