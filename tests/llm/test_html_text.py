"""Tests for HTML text extraction. All pages are synthetic and many are deliberately malformed."""

from random import Random

import pytest
from pyspark.sql.functions import lit

from roadpulse.llm.html_text import extract_text, render
from tests.llm.corpus import table

WHITESPACE_CASES = {
    "<h1>Title</h1><p>One\n  two <b>bold</b>er<p>Next": "Title\n\nOne two bolder\n\nNext",
    "<div>a<div> b </div></div>c": "a\nb\nc",
    "a<br>b<br><br>c</br>d": "a\nb\n\nc\nd",
    "<p>a<br><p>b</p></p>c": "a\n\nb\n\nc",
    "x<pre>\n  a\r\n\n   b &lt;</pre>y": "x\n\n  a\n\n   b <\n\ny",
    "a&nbsp;&nbsp;b &amp; &#x41;&copy &unknown; 1 < 2": "a  b & A© &unknown; 1 < 2",
    "a<span style='display: block'>b</span><div style=display:inline>c</div>d": "a\nb\ncd",
    "<blockquote>a<br>b</blockquote>": "  a\n  b",
    "<b><p>a</b>b</p>c": "ab\n\nc",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
}
VISIBILITY_CASES = {
    "<!DOCTYPE html><head><title>t</title><meta a=b><style>p{}</style>text": "text",
    '<script>a = "</p><!--";</SCRIPT >b<!-- <p>c --><?d?>e': "be",
    "<p hidden>a<p>b<ul><li hidden>c<li>d</ul>": "b\n\n* d",
    "<div STYLE='color:red; DISPLAY : None'>a<div>b</div>c</div>d": "d",
    "<p style=visibility:hidden>a<b style=visibility:visible>b</b>": "b",
    "<template><table><td>a</template><dialog>b</dialog><img alt=c hidden>d": "d",
    "<details><summary>a</summary>b</details><details open>c</details>": "a\nc",
    "<a title='a > b' aria-hidden=true>c</a><svg><title/><desc>d</desc></svg>e": "ce",
    "<style>#b{display:block}/*}*/.a,i{display:none}</style><p class='x a'>a<p class=a id=b>b<i>c": (
        "b"
    ),
    "<style>@media print{p{display:none}} div p{display:none}</style><p>a": "a",
    "a<p>b<a href='cut": "a\n\nb",
}
LIST_CASES = {
    "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol><li>f</ul>g": (
        "* a\n* b\n  9. c\n  10. d\n      e\n* f\n\ng"
    ),
    "<ol><li>a<li hidden>b<li>c<li value=7>d<li>e": "1. a\n2. c\n7. d\n8. e",
    "<dl><dt>a<dd>b<dt>c<dd>d</dl>": "a\n  b\nc\n  d",
}
TABLE_CASES = {
    "<table><td>a<td>b<tr><th>long<td>c</table>": "a     b\nlong  c",
    "<table><tr><td><td>b<tr><td>日本<td>c": "      b\n日本  c",
    "<table><tr><td colspan=2>wide<td>x<tr><td>aaa<td>bbb<td>y": "wide      x\naaa  bbb  y",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c": "a  b\n   c",
    "<table>stray<caption>Cap</caption><thead><tr hidden><td>h<tbody><td>a<br>bb<td>c": (
        "stray\nCap\na   c\nbb"
    ),
    "<table><td>a<td><table><td>b<td>c<tr><td>dd</table><td>e</table>f": "a  b   c  e\n   dd\n\nf",
    "<table><form><tr><td>a</div><td>b</form></table>": "a  b",
}
CASES = WHITESPACE_CASES | VISIBILITY_CASES | LIST_CASES | TABLE_CASES


@pytest.mark.parametrize("html", CASES)
def test_renders_expected_layout(html):
    assert render(html) == CASES[html]


def test_malformed_html_preserves_each_word_exactly_once():
    rng = Random(1)
    tag_names = "p div b a li ul ol dl dd table tr td th tbody caption pre br h1 select option".split()
    tags = [f"<{slash}{name}>" for name in tag_names for slash in ("", "", "/")]
    for _ in range(300):
        html = "".join(f"{rng.choice(tags)} w{n} " for n in range(60))
        rendered_words = [word for word in render(html).split() if word.startswith("w")]
        assert sorted(rendered_words) == sorted(f"w{n}" for n in range(60))


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<table><td>", "<ul><li>", "<b></i>", "<", "<a ", "<!--", "&#9", "9"],
)
def test_handles_long_and_deeply_nested_pages(unit):
    assert render("start &#" + unit * 20_000).startswith("start")


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [(1, None), (2, ""), (3, "plain\0"), (None, "<p>a"), (None, "<p>a")]
    pages = table(spark, "page_id bigint, html string", rows).withColumn("text", lit(1))
    assert [row.text for row in extract_text(pages).collect()] == [
        "",
        "",
        "plain",
        "a",
        "a",
    ]
    assert extract_text(pages.limit(0)).isEmpty()
