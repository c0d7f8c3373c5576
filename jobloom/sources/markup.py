"""A small, lenient HTML parser for use inside Spark tasks.

It handles what SQL expressions can't: resolving tag nesting as a browser does, to determine which
text belongs to an element and whether it is visible. The extracted text is interpreted in Spark.
"""

import re
from bisect import bisect, bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence, Set
from dataclasses import dataclass
from functools import cached_property
from html import unescape
from html.entities import html5
from itertools import accumulate, compress

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SECTION_TAGS = frozenset(
    "ul ol dl table section article header footer nav main aside".split()
)
LINE_BREAK_TAGS = (
    HEADING_TAGS | SECTION_TAGS | {"br", "div", "p", "li", "dt", "dd", "tr"}
)
BLOCK_TAGS = LINE_BREAK_TAGS - {"br"} | frozenset(
    "blockquote fieldset figure form hr pre".split()
)
FORMATTING_TAGS = frozenset("a b big code em font i s small strong u".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
METADATA_TAGS = frozenset("base link meta noscript script style template title".split())
NON_RENDERED_TAGS = frozenset({"head", "script", "style"})
FOREIGN_TAGS = frozenset({"svg", "math"})
TABLE_TAGS = frozenset({"table", "thead", "tbody", "tfoot", "tr", "td", "th"})
CELL_SCOPE_TAGS = frozenset({"table", "td", "th"})
RAW_TEXT_TAGS = ("script", "style", "title", "textarea")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, BLOCK_TAGS - {"div", "p"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, BLOCK_TAGS - {"div", "p"})),
    **dict.fromkeys(
        HEADING_TAGS, (HEADING_TAGS, BLOCK_TAGS | FORMATTING_TAGS | {"span"})
    ),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_RAW_TEXT_ELEMENT = "|".join(
    rf"{name}(?=[\s/>]){_ATTRIBUTES}>.*?(?=</{name}[\s/>]|\Z)" for name in RAW_TEXT_TAGS
)
# Inline SVG can contain a self-closing title or style, which has no end tag.
_SELF_CLOSING_RAW_TAG = r"(?:title|style)(?:\s[^<>]*)?/>"
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\Z))"
_MARKUP = re.compile(
    rf"(?ais)<(/[^>]*+>?|{_SELF_CLOSING_RAW_TAG}|{_RAW_TEXT_ELEMENT}|[a-z]{_ATTRIBUTES}>?|{_COMMENT}|[!?][^>]*+>?)"
)
_TAG = re.compile(rf"(?ais)(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>(.*)")
_ATTRIBUTE = re.compile(r"""(?a)([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_ENTITY = re.compile(r"&(#[xX]?[0-9a-fA-F]{1,32};?|[a-zA-Z][a-zA-Z0-9]*[;=]?)")
_DISPLAY_NONE = re.compile(r"(?i)(?:^|;)\s*display\s*:\s*none\b")
_LINE_BREAK_MARKER = "\0"
# str.split is fast, but also splits on these four control characters, which aren't Unicode whitespace.
_SEPARATOR_CONTROLS = "\x1c\x1d\x1e\x1f"
_WORD = re.compile(rf"[\S{_SEPARATOR_CONTROLS}]+")


@dataclass(frozen=True, eq=False)
class Selector:
    """Selects elements whose ``attribute`` matches ``pattern``, optionally limited to ``tags``."""

    tags: tuple[str, ...] = ()
    pattern: str = ""
    attribute: str = "class"


@dataclass
class Tag:
    """A parsed markup token, independent of its position in the document. Comments have no name.

    The start tag of a raw text element such as script carries its ``raw_text``, where '<' is literal.
    """

    name: str = ""
    gap: str = ""
    opens: bool = False
    hides: bool = False
    href: str = ""
    raw_text: str = ""
    may_end: Set[str] = frozenset()
    picked_by: Sequence[Selector] = ()
    self_closing: bool = False


def _decode_entities(text: str) -> str:
    return _ENTITY.sub(lambda entity: html5.get(entity[1]) or unescape(entity[0]), text)


def _decode_attribute(value: str) -> str:
    """Like ``_decode_entities``, but preserve query strings such as ``?a=1&copy=2&region=3``."""
    return _ENTITY.sub(
        lambda entity: (
            unescape(entity[0]) if "#" in entity[1] else html5.get(entity[1], entity[0])
        ),
        value,
    )


def _get_implied_end_rules(name: str) -> list[tuple[Set[str], Set[str]]]:
    rules = [] if name in METADATA_TAGS else [({"head"}, {"noscript", "template"})]
    rules += [({"p"}, CELL_SCOPE_TAGS)] if name in BLOCK_TAGS else []
    return rules + [IMPLIED_END_TAGS[name]] if name in IMPLIED_END_TAGS else rules


def read_tag(selectors: Sequence[Selector], source: str) -> Tag:
    """Parse the markup after a '<'. Callers should cache this, as a site reuses a few hundred tags."""
    match = _TAG.match(source)
    if not match:
        return Tag()
    name = match[2].lower()
    if match[1]:
        return Tag() if name in ("html", "body") else Tag(name)
    separator = _LINE_BREAK_MARKER if name in LINE_BREAK_TAGS else ""
    raw_text = match[4] if name in ("script", "style") else _decode_entities(match[4])
    attrs = defaultdict(str)
    for attribute, *value_groups in reversed(_ATTRIBUTE.findall(match[3])):
        attrs[attribute.lower()] = _decode_attribute("".join(value_groups))
    is_hidden = (
        name in NON_RENDERED_TAGS
        or "hidden" in attrs
        or bool(_DISPLAY_NONE.search(attrs["style"]))
    )
    candidates = [
        selector for selector in selectors if not selector.tags or name in selector.tags
    ]
    matched_selectors = [
        selector
        for selector in candidates
        if re.search(selector.pattern, attrs[selector.attribute])
    ]
    implied_end_tags = {
        tag_name for names, _ in _get_implied_end_rules(name) for tag_name in names
    }
    self_closing = match[3].endswith("/")
    return Tag(
        name,
        separator,
        True,
        is_hidden,
        attrs["href"],
        raw_text,
        implied_end_tags,
        matched_selectors,
        self_closing,
    )


def _contains_span(spans: Sequence[tuple[int, int]], start: int, end: int) -> bool:
    """Return whether any of the sorted spans lies between ``start`` and ``end``."""
    index = bisect_left(spans, (start, 0))
    return index < len(spans) and spans[index][1] <= end


class Page:
    """A parsed document, stored as flat lists because an object tree takes twice as long to build.

    An element is identified by the index of its start tag in ``tags``; 0 is the document root.
    ``ends`` maps each element to the first tag that is not inside it. ``_shown[2 * i]`` holds the
    line break produced by tag i, if any, and the next entry holds the text after that tag.
    """

    def __init__(self, html: str, tag_reader: Callable[[str], Tag]):
        tokens = [
            "",
            *_MARKUP.split(
                html.replace(_LINE_BREAK_MARKER, "").removeprefix("\N{BYTE ORDER MARK}")
            ),
        ]
        self.tags = list(map(tag_reader, tokens[::2]))
        self._texts = [
            _decode_entities(text) if "&" in text else text or tag.raw_text
            for tag, text in zip(self.tags, tokens[1::2])
        ]
        tokens[::2], tokens[1::2] = [tag.gap for tag in self.tags], self._texts
        self._shown = tokens
        self._split = (
            _WORD.findall if any(c in html for c in _SEPARATOR_CONTROLS) else str.split
        )
        self._open = [0]
        self._open_by_name: dict[str, list[int]] = {}
        # Hidden formatting elements that were closed implicitly. Browsers keep reopening these.
        self._lingering: dict[str, int] = {}
        self.ends = [len(self.tags)] * len(self.tags)
        self._parents: dict[int, int] = {}
        self._text_owners: list[int] = []
        self._picked: dict[Selector, list[int]] = defaultdict(list)
        self._lay_out(hidden=self._nest())

    def select(self, selector: Selector, root: int = 0) -> list[int]:
        """Return the matching descendants of ``root``, visible or not, in document order."""
        matches = self._picked[selector]
        return (
            matches
            and matches[bisect(matches, root) : bisect(matches, self.ends[root] - 1)]
        )

    @cached_property
    def own_texts(self) -> dict[int, str]:
        """The first direct child text node of each element that has one."""
        return dict(
            reversed(list(compress(zip(self._text_owners, self._texts), self._texts)))
        )

    def next_sibling(self, element: int) -> int | None:
        for candidate in range(self.ends[element], len(self.tags)):
            if candidate in self._parents:
                return (
                    candidate
                    if self._parents[candidate] == self._parents[element]
                    else None
                )
        return None

    @cached_property
    def _flow(self) -> tuple[str, list[int]]:
        """The unnormalized visible text, with the offset of each tag and of the end of the text."""
        return "".join(self._shown), [0, *accumulate(map(len, self._shown))][::2]

    def text(self, element: int = 0) -> str:
        """Return the element's visible text with whitespace normalized and empty lines removed."""
        visible_text, offsets = self._flow
        normalized = " ".join(
            self._split(visible_text[offsets[element] : offsets[self.ends[element]]])
        )
        if _LINE_BREAK_MARKER not in normalized:
            return normalized
        return "\n".join(
            filter(
                None,
                [
                    line.strip(" ")
                    for line in normalized.split(_LINE_BREAK_MARKER)
                    if line
                ],
            )
        )

    def shows_more_than(self, element: int, char_limit: int) -> bool:
        """Return whether the element has over ``char_limit`` visible non-whitespace characters."""
        visible_text, offsets = self._flow
        pattern = re.compile(rf"(?:[\s{_LINE_BREAK_MARKER}]*+.){{{char_limit + 1}}}")
        return bool(
            pattern.match(visible_text, offsets[element], offsets[self.ends[element]])
        )

    def first_line(
        self, selector: Selector, include: re.Pattern, exclude: re.Pattern
    ) -> str | None:
        """Return the first line in the selected elements matching ``include`` but not ``exclude``.

        Only that line's text is built. A nested element can differ from its ancestor only in its
        first and last lines, so only those are checked and the cost is independent of nesting depth.
        """
        if not self.select(selector):
            return None
        visible_text, offsets = self._flow
        include_spans, exclude_spans = (
            [match.span() for match in pattern.finditer(visible_text)]
            for pattern in (include, exclude)
        )
        line_breaks = [
            -1,
            *(match.start() for match in re.finditer(_LINE_BREAK_MARKER, visible_text)),
            len(visible_text),
        ]
        searched_until = 0
        for element in self.select(selector):
            element_start = offsets[element]
            element_end = offsets[self.ends[element]]
            first = bisect_left(line_breaks, element_start)
            last = bisect_left(line_breaks, element_end)
            for line in (
                range(first, last + 1)
                if element_end > searched_until
                else (first, last)
            ):
                start = max(element_start, line_breaks[line - 1] + 1)
                end = min(element_end, line_breaks[line])
                if _contains_span(include_spans, start, end) and not _contains_span(
                    exclude_spans, start, end
                ):
                    return " ".join(self._split(visible_text[start:end]))
            searched_until = max(searched_until, element_end)
        return None

    def all_text(self) -> str:
        """Return all text unnormalized, including the head, scripts and hidden elements."""
        return "".join(self._texts)

    def _nest(self) -> list[int]:
        """Resolve each element's parent and end index, and return the hidden elements."""
        stack = self._open
        open_by_name = self._open_by_name
        hidden_formatting = self._lingering
        hidden = []
        parents = self._parents
        ends = self.ends
        text_owners = self._text_owners
        open_names = open_by_name.keys()
        for index, tag in enumerate(self.tags):
            if tag.opens:
                if not open_names.isdisjoint(tag.may_end):
                    for target_tags, boundary_tags in _get_implied_end_rules(tag.name):
                        self._close(index, target_tags, boundary_tags)
                parents[index] = stack[-1]
                if tag.name in VOID_TAGS or (
                    tag.self_closing and self._innermost(FOREIGN_TAGS)
                ):
                    ends[index] = index
                else:
                    stack.append(index)
                    open_by_name.setdefault(tag.name, []).append(index)
                if tag.hides or (tag.name == "title" and index < self._body_start):
                    hidden.append(index)
                for selector in tag.picked_by:
                    self._picked[selector].append(index)
            elif hidden_formatting and hidden_formatting.get(
                tag.name, 0
            ) > self._innermost({tag.name}):
                del hidden_formatting[tag.name]
            elif tag.name in open_by_name and open_by_name[tag.name][-1] == stack[-1]:
                self._end(stack.pop(), tag.name, index)
            elif tag.name:
                self._close_misnested(index, tag.name)
            text_owners.append(stack[-1])
            if hidden_formatting:
                self._linger(index, tag)
        return hidden

    @cached_property
    def _body_start(self) -> int:
        """The index of the first tag that is, or is followed by, content not allowed in the head."""
        for index, (tag, text) in enumerate(zip(self.tags, self._texts)):
            is_content = (
                tag.opens
                and tag.name not in METADATA_TAGS
                and tag.name not in ("html", "head")
            )
            if is_content or (
                text.strip() and not (tag.opens and tag.name in METADATA_TAGS)
            ):
                return index
        return len(self.tags)

    def _innermost(self, names: Set[str]) -> int:
        """Return the innermost open element with a tag in ``names``, or 0 if there is none."""
        open_by_name = self._open_by_name
        return max(
            [open_by_name[name][-1] for name in open_by_name.keys() & names], default=0
        )

    def _end(self, element: int, name: str, index: int) -> None:
        self.ends[element] = index
        open_elements = self._open_by_name[name]
        open_elements.pop()
        if not open_elements:
            del self._open_by_name[name]

    def _end_from(self, start_index: int, index: int) -> None:
        """Close the open elements that start at or after ``start_index``."""
        while self._open[-1] >= start_index:
            element = self._open.pop()
            tag = self.tags[element]
            self._end(element, tag.name, index)
            if (
                tag.hides
                and tag.name in FORMATTING_TAGS
                and tag.name != self.tags[index].name
            ):
                self._lingering[tag.name] = element

    def _close(
        self, index: int, target_tags: Set[str], boundary_tags: Set[str]
    ) -> bool:
        """Close the innermost element in ``target_tags``, unless a boundary tag is open inside it."""
        element = self._innermost(target_tags)
        if not element or element < self._innermost(boundary_tags):
            return False
        self._end_from(element, index)
        return True

    def _close_misnested(self, index: int, name: str) -> None:
        if name in FORMATTING_TAGS:
            self._close_formatting(index, name)
            return
        boundary_tags = (
            {"table"}
            if name in TABLE_TAGS
            else CELL_SCOPE_TAGS if name in BLOCK_TAGS else BLOCK_TAGS
        )
        closed = self._close(
            index, HEADING_TAGS if name in HEADING_TAGS else {name}, boundary_tags
        )
        if not closed and name in ("p", "br"):
            self._shown[2 * index] = _LINE_BREAK_MARKER

    def _close_formatting(self, index: int, name: str) -> None:
        """Close a formatting element at its end tag, leaving nested block elements open."""
        element = self._innermost({name})
        if element > self._innermost(CELL_SCOPE_TAGS):
            self._end_from(max(element, self._innermost(BLOCK_TAGS)) + 1, index)
            self._end(element, name, index)
            del self._open[bisect_left(self._open, element)]

    def _linger(self, index: int, tag: Tag) -> None:
        """Hide the text after a tag, unless a table tag or another link ends the hidden formatting."""
        if tag.name in TABLE_TAGS:
            self._lingering.clear()
        elif tag.name == "a":
            self._lingering.pop("a", None)
        if self._lingering:
            self._shown[2 * index + 1] = ""

    def _lay_out(self, hidden: list[int]) -> None:
        """Clear hidden content, except text directly in the head, and add line breaks after blocks."""
        cleared_until = 0
        for element in hidden:
            self._shown[2 * element] = ""
            for index in range(max(element, cleared_until), self.ends[element]):
                if index not in self._parents or self.ends[index] <= self.ends[element]:
                    self._shown[2 * index] = ""
                if (
                    self._text_owners[index] != element
                    or self.tags[element].name != "head"
                ):
                    self._shown[2 * index + 1] = ""
            cleared_until = max(cleared_until, self.ends[element])
        block_ends = {
            self.ends[node]
            for node in self._parents
            if self._shown[2 * node] == _LINE_BREAK_MARKER
        }
        for end in block_ends:
            self._shown[2 * end - 1] += _LINE_BREAK_MARKER
