"""Tests for browser-style HTML-to-text rendering. The markup is synthetic and often intentionally malformed."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from backshelf.llm.html_text import render, render_pages
from backshelf.scratch import literal_table
from tests.llm.support import with_extra_columns
from tests.support import assert_same_rows

LAYOUT_CASES = {
    "<h1>Head</h1><p>one \n <b>two</b>s<p>a<br>b<div>c</div>d": "Head\n\none twos\n\na\nb\n\nc\nd",
    "<ul><li>a<li>b<ol start=9><li>x<li>y<br>z</ol><li><p>c</ul>end": "- a\n- b\n  9. x\n  10. y\n      z\n- c\n\nend",
    "<ol reversed><li>a<li></li><li>c<li value=7>d</ol>": "4. a\n2. c\n7. d",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>quoted</blockquote>": "term\n  meaning\nnext\n\n  quoted",
    "<pre>\n a  b\n\n  c</pre>d <i style='white-space: pre'>e  f</i>": " a  b\n\n  c\n\nd e  f",
    "<table><tr><th>Name<th>Qty<tr><td>Apple pie<td align=right>3</table>": "Name       Qty\nApple pie    3",
    "<table><td rowspan=2>漢字<td>b<br>c<tr><td>d<tr><td colspan=2>e<td>f": "漢字  b\n      c\n      d\ne        f",
    "<table>stray<caption>Title</caption><td>a<td><table><td>b<td>c</table></table>": "stray\n\nTitle\na  b  c",
    "<b><p>bold</b> plain</p><h1>a<h2>b</h1>c</p>d</br>e<td>f": "bold plain\n\na\n\nb\n\nc\n\nd\nef",
    "a &amp; b&nbsp;c &#x41; 1 < 2 <a title='x > y'>link</a><img alt=no><p cut": "a & b c A 1 < 2 link",
}
HIDDEN_CONTENT_CASES = [
    "<script>x = '</p>no'</script>",
    "<STYLE>no</STYLE >",
    "<!-- <p>no -->",
    "<template><p>no</template>",
    "<noscript>no</noscript>",
    "<span hidden><b>no</span>",
    "<i style='color: red; DISPLAY : none !important'>no</i>",
    "<dialog>no</dialog>",
    "<svg><title>no</title><defs/></svg>",
    "<![if no]>",
]
TAGS = "a b p div ul ol li dl dd table caption tbody tr td th col pre h1 br select option svg body".split()


@pytest.mark.parametrize(("html", "text"), LAYOUT_CASES.items())
def test_layout(html, text):
    assert render(html) == (None, text)


@pytest.mark.parametrize("html", HIDDEN_CONTENT_CASES)
def test_excludes_hidden_content(html):
    assert render(f"before {html} after") == (None, "before after")


def test_visibility_is_inherited_and_closed_details_show_only_summary():
    html = "<p style='visibility:hidden'>no<i style='visibility:visible'>yes</i><details>no<summary>more</details>"
    assert render(html)[1] == "yes\n\nmore"


@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "", "/")]),
        max_size=60,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    _, text = render(
        "".join(f"{tag} w{i} " if i % 3 else tag for i, tag in enumerate(tags))
    )
    assert sorted(map(int, re.findall(r"w(\d+)", text))) == [
        i for i in range(len(tags)) if i % 3
    ]


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<table><tr><td colspan=999>"],
)
def test_deep_nesting_preserves_text_with_bounded_output_size(opening):
    _, text = render(f"{opening}x " * 3000)
    assert text.count("x") == 3000 and len(text) < 300 * 3000


def test_render_pages_handles_edge_cases(spark):
    page = "<title> A &amp;\nB </title><p>text"
    rows = [
        (1, page),
        (1, page),
        (None, None),
        (2, ""),
        (3, "<p>word " * 50_000),
        (4, "&#" + "9" * 5000 + ";"),
    ]
    pages_df = with_extra_columns(
        literal_table(spark, rows, "page_id bigint, html string"), "text", "title"
    )
    expected = [
        *[(1, "A & B", "text")] * 2,
        (None, None, ""),
        (2, None, ""),
        (4, None, "�"),
    ]
    rendered_df = render_pages(pages_df).select("page_id", "title", "text")
    assert_same_rows(
        rendered_df, [*expected, (3, None, "\n\n".join(["word"] * 50_000))]
    )
    assert render_pages(pages_df.limit(0)).isEmpty()
