"""Tests for HTML text extraction. The markup is synthetic and often deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roamlens.llm.html_text import extract_text, render
from tests.compare import assert_rows_equal

HTML_CASES = {
    "<h1>Top</h1><p>one\n  two<p>a<b>b</b> <i> c</i><br>d": "Top\n\none two\n\nab c\nd",
    "<div>a</div><div>b<div>c</div></div>d": "a\nb\nc\nd",
    "<p><b>bold<p>next</b> plain</p>x</p>y": "bold\n\nnext plain\n\nx\n\ny",
    "<b><p>in</b>side</p>out": "inside\n\nout",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li>f</ul>": (
        "- a\n- b\n  9. c\n     d\n  10. e\n- f"
    ),
    "<pre>\n  a   b\n\n c\n</pre>x": "  a   b\n\n c\n\nx",
    "<dl><dt>term<dd>meaning<dt>other</dl>": "term\nmeaning\nother",
    "<table><caption>T<tr><th>name<th>n<tr><td>日本<td>1<tr><td>a<td>22</table>": (
        "T\nname  n\n日本  1\na     22"
    ),
    "<table><td rowspan=2>aa<td>b<br>c<td>d<tr><td colspan=2>wide one</table>": (
        "aa  b  d\n    c\n    wide one"
    ),
    "<table>stray<tbody><tr hidden><td>no<tr><td><table><td>x<td>y</table><td>z</table>": (
        "stray\nx  y  z"
    ),
    '<script>var t="</p>";</script><style>p{}</style><!--<p>no--><template><p>no</template>a': "a",
    '<p hidden>no<p style="DISPLAY: none">no<p title="a>b">yes': "yes",
    '<div style="visibility:hidden">no<b style="visibility:visible">yes</b></div>': "yes",
    "<style>.x,#y{display:none}@media print{.z{display:none}}</style>"
    '<p class="w x">no<p id=y>no<p class=z>yes': "yes",
    "<details><summary>see</summary>no</details><dialog>no</dialog><svg><title/></svg>a": "see\na",
    "1 < 2 &amp;&nbsp;&copy; &#x1F600; &#000000000065;<a href='cut off": "1 < 2 & © 😀 A",
}


@pytest.mark.parametrize("html", HTML_CASES)
def test_layout_and_visibility(html):
    assert render(html)[1] == HTML_CASES[html]


VISIBLE_TAGS = (
    "p div b a li ul ol table tr td tbody caption h1 h2 pre dd br span form".split()
)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "/"]), st.sampled_from(VISIBLE_TAGS)),
        max_size=30,
    )
)
def test_arbitrary_visible_tags_do_not_drop_or_duplicate_words(tags):
    html = "".join(f"<{slash}{name}> w{i} " for i, (slash, name) in enumerate(tags))
    words = [word for word in render(html)[1].split() if word.startswith("w")]
    assert sorted(words) == sorted(f"w{i}" for i in range(len(tags)))


@pytest.mark.parametrize(
    "piece",
    [
        "<div>w",
        "<table><td>w",
        "<ul><li>w",
        "<td>w",
        "<a ",
        "<!--",
        "<a b='",
        "&#9",
        "9",
    ],
)
def test_pathological_html_renders_in_linear_time_and_preserves_words(piece):
    start_time = time.process_time()
    text = render("<table>&#" + piece * 20_000)[1]
    assert time.process_time() - start_time < 10
    assert text.count("w") == piece.count("w") * 20_000


def test_pages_are_rendered_row_by_row(spark):
    page = "<title> A &amp;\nB </title><p>body"
    long_page = "<p>" + "word " * 200_000
    schema = "page_id long, html string, text int, _fields int"
    rows = [(1, page), (1, page), (None, ""), (2, None), (3, long_page)]
    pages_df = spark.createDataFrame([(*row, 0, 7) for row in rows], schema)
    expected = [(1, "A & B", "body")] * 2 + [(None, None, ""), (2, None, "")]
    expected.append((3, None, long_page[3:-1]))
    result_df = extract_text(pages_df).select("page_id", "title", "text", "_fields")
    assert_rows_equal(result_df, [(*row, 7) for row in expected])
    assert extract_text(spark.createDataFrame([], schema)).collect() == []
