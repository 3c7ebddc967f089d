"""Lenient HTML parser that builds an element tree, inferring omitted tags as browsers do."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from roadpulse.llm.kernels.style_sheets import (
    Path,
    StyleSheet,
    cascade,
    matches_screen_media,
)

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"tbody", "tfoot", "thead"})
LISTS = frozenset({"dir", "menu", "ol", "ul"})
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
        "figure footer form header hgroup hr legend li listing main nav p pre search section summary "
        "table xmp".split()
    )
)
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}
_VOID = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_FORMATTING = frozenset(
    "a b big code em font i nobr s small span strike strong tt u".split()
)
_RAW_TEXT = "iframe noembed noframes noscript script style textarea title xmp".split()
_SCOPE = frozenset("applet button caption marquee object table td template th".split())
_TABLE_SCOPE = frozenset({"table", "template"})

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_ENDS = {
    "a": ({"a"}, _SCOPE | BLOCKS),
    "li": ({"li"}, _SCOPE | LISTS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
    "tr": (_TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | BLOCKS)),
    **dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS | {"caption"}, (_TABLE_PARTS, _TABLE_SCOPE)),
}

# As in browsers, elements nested deeper than this limit become siblings.
_MAX_DEPTH = 128

# Unterminated markup matches to the end of the input, which limits regex backtracking.
_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_OVERLONG_NUMBER = re.compile(r"&#\d{64,};?")


@dataclass(slots=True)
class Element:
    """HTML element with child elements, decoded text nodes and non-inherited ``style`` values."""

    tag: str
    attributes: dict[str, str]
    children: list["Element | str"] = field(default_factory=list)
    style: dict[str, str] = field(default_factory=dict)


class _TreeBuilder:
    """Builds the tree from a stream of tags and text, tracking the stack of open elements."""

    def __init__(self):
        self.body = Element("body", {})
        self.root = Element("html", {}, [self.body])
        self.sheets: list[Element] = []
        self._stack = [self.body]
        self._open = Counter()

    def text(self, content: str) -> None:
        if "&" in content:
            content = unescape(_OVERLONG_NUMBER.sub("\ufffd", content))
        self._stack[-1].children.append(content)

    def start(self, tag: str, raw_attributes: str = "") -> None:
        pairs = reversed(_ATTRIBUTE.findall(raw_attributes))
        attributes = {name.lower(): "".join(value) for name, *value in pairs}
        if tag in ("html", "body"):
            implied = self.root if tag == "html" else self.body
            implied.attributes = attributes | implied.attributes
            return
        # <head> needs no element: its metadata children are never rendered, wherever they appear.
        if tag == "head" or (tag in _TABLE_PARTS and not self._open["table"]):
            return
        if tag in BLOCKS and self._open["p"]:
            self._end_outermost({"p"}, _SCOPE)
        if tag in _IMPLIED_ENDS:
            self._end_outermost(*_IMPLIED_ENDS[tag])
        if tag in _TABLE_PARTS:
            self._end_from(self._find(_TABLE_SCOPE | ROW_GROUPS | {"tr"}, ()) + 1)
            if tag in CELLS and self._stack[-1].tag != "tr":
                self.start("tr")
        self._end_from(_MAX_DEPTH)

        element = Element(tag, attributes)
        self._stack[-1].children.append(element)
        if "style" in attributes:
            element.style = cascade((), attributes["style"])
        if tag == "style" and not self._open["template"]:
            self.sheets.append(element)
        is_foreign = tag in ("svg", "math") or self._open["svg"] or self._open["math"]
        if tag not in _VOID and not (is_foreign and raw_attributes.endswith("/")):
            self._stack.append(element)
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        scope = _TABLE_SCOPE if tag == "table" or tag in _TABLE_PARTS else _SCOPE
        matching_tags = HEADINGS if tag in HEADINGS else (tag,)
        depth = self._find(matching_tags, () if tag == "template" else scope)
        if depth and tag in _FORMATTING and self._find(BLOCKS, matching_tags):
            # Misnested tags: a block opened inside the formatting element stays open.
            self._open[self._stack.pop(depth).tag] -= 1
        elif depth:
            self._end_from(depth)
        elif tag in ("p", "br"):
            self._stack[-1].children.append(Element(tag, {}))

    def is_open(self, tag: str) -> bool:
        return self._stack[-1].tag == tag

    def _find(self, tags, scope) -> int:
        """Return the depth of the innermost open element in ``tags`` within ``scope``, or 0."""
        for depth in range(len(self._stack) - 1, 0, -1):
            if self._stack[depth].tag in tags:
                return depth
            if self._stack[depth].tag in scope:
                break
        return 0

    def _end_outermost(self, tags, scope) -> None:
        while depth := self._find(tags, scope):
            self._end_from(depth)

    def _end_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._open[self._stack.pop().tag] -= 1


def parse(html: str) -> Element:
    """Parse ``html`` and return its body element. Accepts any string and runs in linear time."""
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\ufeff")
    )
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.text(html[position : markup.start()])
        position = markup.end()
        closing, name, attributes = markup.groups()
        if closing:
            builder.end(name.lower())
        elif name:
            builder.start(tag := name.lower(), attributes)
            if tag in _RAW_TEXT_ENDS and builder.is_open(tag):
                end = _RAW_TEXT_ENDS[tag].search(html, position).start()
                builder.text(html[position:end])
                position = end
    builder.text(html[position:])
    active_styles = (
        el
        for el in builder.sheets
        if matches_screen_media(el.attributes.get("media", ""))
    )
    if sheet := StyleSheet(
        text for element in active_styles for text in element.children
    ):
        _apply_rules(sheet, builder.root, ())
    return builder.body


def _apply_rules(sheet: StyleSheet, element: Element, ancestors: Path) -> None:
    path = (*ancestors, sheet.traits(element.tag, element.attributes))
    if declarations := sheet.declarations(path):
        element.style = cascade(declarations, element.attributes.get("style", ""))
    for node in element.children:
        if isinstance(node, Element):
            _apply_rules(sheet, node, path)
