"""The subset of CSS needed to determine which text is visible on a desktop screen.

Supports tag, class, id and attribute selectors, ``:not`` of one of these, and the descendant and
child combinators. Unsupported selectors, such as ``:hover``, never match.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

_SCREEN_PIXELS, _PIXELS_PER_EM = 1280, 16

# Match only the properties that affect text extraction.
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([\w-]++)[^;!]*+(!\s*+important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_WIDTH_TEST = re.compile(
    r"\(\s*+(min|max)-width\s*+:\s*+([0-9]++(?:\.[0-9]++)?)(px|r?em|)\s*+\)"
)
_SIMPLE_SELECTOR = (
    r"""[.#]?[\w-]++|\*|:root|\[[\w-]++(?:=(?:"[^"]*+"|'[^']*+'|[\w-]++))?\]"""
)
_SELECTOR_PART = re.compile(
    rf"({_SIMPLE_SELECTOR})|:not\(({_SIMPLE_SELECTOR})\)|(\s*+>\s*+|\s++)|.", re.DOTALL
)

# The traits (matching simple selectors) of each ancestor, root first, then of the element itself.
Path = tuple[frozenset[str], ...]


class _CompoundSelector(NamedTuple):
    """Conditions on one element, and whether the preceding compound must match its parent."""

    required: set[str]
    excluded: set[str]
    is_child: bool


class Declaration(NamedTuple):
    """A CSS declaration. For a given ``name``, the one that sorts last wins the cascade."""

    important: bool
    precedence: tuple[int, ...]
    name: str
    value: str


class StyleSheet:
    """A page's CSS rules, each indexed by a simple selector of its target element."""

    def __init__(self, sources: Iterable[str]):
        self._rules = defaultdict(list)
        self._known = set()
        self._fitting = {}
        blocks = (block for source in sources for block in _iter_rule_blocks(source))
        for source_order, (selectors, body) in enumerate(blocks):
            for compounds in filter(None, map(_steps, _split_selectors(selectors))):
                traits = [
                    trait
                    for part in compounds
                    for trait in (*part.required, *part.excluded)
                ]
                decls = _parse_declarations(
                    body, (0, *_specificity(traits), source_order)
                )
                self._rules[min(compounds[-1].required, key=_selector_rank)].append(
                    (compounds, decls)
                )
                self._known.update(traits)

    def __bool__(self) -> bool:
        return bool(self._rules)

    def traits(self, tag: str, attributes: Mapping[str, str]) -> frozenset[str]:
        """Return the simple selectors that match an element and appear in at least one rule."""
        traits = {"*", tag, f"#{attributes.get('id', '')}"}
        traits.update(f".{name}" for name in attributes.get("class", "").split())
        for name, value in attributes.items():
            traits.update((f"[{name}]", f"[{name}={value}]"))
        return frozenset(traits & self._known)

    def declarations(self, path: Path) -> list[Declaration]:
        """Return the winning declaration per property for the last element in ``path``."""
        if path not in self._fitting:
            rules = (rule for trait in path[-1] for rule in self._rules.get(trait, ()))
            matched = sorted(
                decl
                for sel, decls in rules
                if _matches_selector(sel, path)
                for decl in decls
            )
            self._fitting[path] = list({decl.name: decl for decl in matched}.values())
        return self._fitting[path]


def cascade(rule_decls: Iterable[Declaration], inline: str) -> dict[str, str]:
    """Resolve each property's value from rule declarations and the inline ``style`` attribute."""
    return {
        decl.name: decl.value
        for decl in sorted([*rule_decls, *_parse_declarations(inline, (1,))])
    }


def matches_screen_media(media: str) -> bool:
    """Evaluate a media query list for a desktop screen. Width is the only supported feature."""

    def matches_condition(condition: str) -> bool:
        if not (match := _WIDTH_TEST.fullmatch(condition.strip())):
            return condition.strip() in ("", "all", "screen")
        pixels = float(match[2]) * (_PIXELS_PER_EM if match[3].endswith("em") else 1)
        return (
            pixels <= _SCREEN_PIXELS if match[1] == "min" else pixels >= _SCREEN_PIXELS
        )

    queries = (
        " ".join(query.split()).removeprefix("only ")
        for query in media.lower().split(",")
    )
    return any(
        all(map(matches_condition, query.removeprefix("not ").split("and")))
        != query.startswith("not ")
        for query in queries
    )


def _iter_rule_blocks(source: str) -> Iterator[tuple[str, str]]:
    """Yield the selector list and body of each rule that applies on screen and affects text."""
    preludes, skip_stack = [], [False]
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", source)):
        if brace == "{":
            preludes.append(prelude := text.rpartition(";")[2].strip())
            is_active_media = prelude[:6].lower() == "@media" and matches_screen_media(
                prelude[6:]
            )
            skip_stack.append(skip_stack[-1] or not is_active_media)
        elif preludes:
            prelude, _ = preludes.pop(), skip_stack.pop()
            if not skip_stack[-1] and _DECLARATION.search(text.lower()):
                yield prelude, text


def _parse_declarations(body: str, precedence: tuple[int, ...]) -> list[Declaration]:
    matches = _DECLARATION.findall(body.lower())
    last_values = {(bool(important), name): value for name, value, important in matches}
    return [
        Declaration(key[0], precedence, key[1], value)
        for key, value in last_values.items()
    ]


def _split_selectors(selector_list: str) -> list[str]:
    """Split a selector list on commas outside parentheses and square brackets."""
    return re.findall(r"(?:[^,(\[]++|\([^)]*+\)?|\[[^\]]*+\]?)++", selector_list)


def _steps(selector: str) -> list[_CompoundSelector] | None:
    """Parse a selector into compound selectors, outermost first, or ``None`` if unsupported."""
    compounds = [_CompoundSelector({"*"}, set(), False)]
    parts = _SELECTOR_PART.findall(selector.strip())
    for required, excluded, combinator in parts:
        if required:
            compounds[-1].required.add(_normalise_selector(required))
        elif excluded:
            compounds[-1].excluded.add(_normalise_selector(excluded))
        elif combinator:
            compounds.append(_CompoundSelector({"*"}, set(), ">" in combinator))
        else:
            return None
    return compounds if parts else None


def _normalise_selector(trait: str) -> str:
    if trait[0] in ".#":
        return trait
    name, equals, value = ("html" if trait == ":root" else trait).partition("=")
    unquoted = value.removesuffix("]").strip("\"'")
    return f"{name.lower()}={unquoted}]" if equals else name.lower()


def _specificity(traits: list[str]) -> tuple[int, ...]:
    ranks = list(map(_selector_rank, traits))
    return tuple(map(ranks.count, range(3)))


def _selector_rank(trait: str) -> int:
    """Return 0 for an id, 1 for a class or attribute, 2 for a tag and 3 for ``*``."""
    return {"#": 0, ".": 1, "[": 1, "*": 3}.get(trait[0], 2)


def _matches_selector(compounds: list[_CompoundSelector], path: Path) -> bool:
    """Match right to left, tracking every candidate depth for each compound selector."""
    depths = [len(path) - 1]
    for required, excluded, is_child in reversed(compounds):
        depths = [
            n for n in depths if required <= path[n] and excluded.isdisjoint(path[n])
        ]
        if not depths:
            return False
        depths = [n - 1 for n in depths if n] if is_child else range(depths[-1])
    return True
