"""Tests for how embedded CSS rules affect text visibility."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from roadpulse.llm.html_text import render

BODY = (
    '<body class="home"><div id="top" class="tab">a <p><b class="tab open">b</b></p></div>'
    '<div class="tab open" data-state="On"><b>c</b></div><i>d</i>'
)


def shown(sheet, body=BODY, attributes=""):
    return "".join(render(f"<style {attributes}>{sheet}</style>{body}").split())


@pytest.mark.parametrize(
    ("selector", "expected"),
    [
        ("DIV.open", "abd"),
        ("div b", "ad"),
        ("div>b", "abd"),
        ("#top > p .open, i", "ac"),
        (".tab:not(.open)", "cd"),
        ("[data-state]", "abd"),
        ("[DATA-STATE='On'] *", "abd"),
        ("[data-state=on]", "abcd"),
        (":root > body.home > i", "abc"),
        (".away i", "abcd"),
        ("i:hover, i::before, p + i, :is(u, b, s) a, ", "abcd"),
        ("body", "abcd"),
    ],
)
def test_selectors(selector, expected):
    assert shown(selector + "{display: none}") == expected


@pytest.mark.parametrize(
    ("sheet", "expected"),
    [
        (".tab.open {display: block} .tab {display: none}", "cd"),
        ("#top {display: block} div.tab {display: none}", "abd"),
        ("div {display: none !important} #top {display: block}", "d"),
        ("i {display: none} i {display: inline}", "abcd"),
        (
            "div {visibility: hidden} p {visibility: inherit} p b {visibility: visible}",
            "bd",
        ),
        ("div {visibility: hidden} b {visibility: inherit}", "d"),
    ],
)
def test_cascade_resolves_by_importance_then_specificity_then_source_order(
    sheet, expected
):
    assert shown(sheet) == expected


def test_inline_styles_override_all_but_important_rules():
    body = '<p id="x" style="display: block">a</p><i hidden>b</i>'
    assert shown("#x {display: none} i {display: block}", body) == "ab"
    assert shown("p {display: none ! important}", body) == ""


@pytest.mark.parametrize(
    ("media", "applies"),
    [
        ("print", False),
        ("print, Screen", True),
        ("not print", True),
        ("only screen and (max-width: 600px)", False),
        ("(min-width:48em) and (max-width:1399.98px)", True),
        ("(prefers-color-scheme: dark)", False),
    ],
)
def test_evaluates_media_queries_for_a_desktop_screen(media, applies):
    expected = "abc" if applies else "abcd"
    assert shown(f"@media {media} {{ i {{display: none}} }}") == expected
    assert shown("i {display: none}", attributes=f'media="{media}"') == expected


def test_ignores_rules_in_templates_and_keyframes():
    assert render("<template><style>p {display: none}</style></template><p>a") == "a"
    assert shown("@keyframes fade { i {display: none} }") == "abcd"


def test_long_selectors_over_deep_trees_do_not_backtrack():
    sheet = "p " + "div " * 60 + "{display: none}"
    assert shown(sheet, "<div>" * 5000 + "a") == "a"


@given(
    st.lists(
        st.sampled_from([*"{}()[],>.#*=;'\" ", "@media", ":not(", "u", "display:none"])
    )
)
def test_arbitrary_css_never_hides_top_level_body_text(css_tokens):
    assert shown("".join(css_tokens), "a<u>b</u>") in ("a", "ab")
