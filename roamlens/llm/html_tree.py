"""A lenient HTML tree builder that infers omitted optional tags."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# As in browsers, elements nested beyond the maximum depth become siblings. No text is lost.
MAX_DEPTH = 128


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard, used for parsing and layout.
VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS) | _tag_set(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main nav p pre section summary table xmp"""
)

_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
_TABLE_SCOPE_TAGS = _tag_set("table template")
_SCOPE_TAGS = _TABLE_SCOPE_TAGS | CELL_TAGS | {"button", "caption", "object"}
_STRUCTURAL_TAGS = (
    BLOCK_TAGS
    | _TABLE_PART_TAGS
    | _SCOPE_TAGS
    | {"audio", "canvas", "select", "svg", "video"}
)
_DOCUMENT_TAGS = _tag_set("body head html")
# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "a": ({"a"}, _STRUCTURAL_TAGS),
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, _STRUCTURAL_TAGS),
    "optgroup": ({"optgroup", "option"}, _STRUCTURAL_TAGS),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, _TABLE_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _STRUCTURAL_TAGS | {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _STRUCTURAL_TAGS)),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, _TABLE_SCOPE_TAGS)
    ),
    **dict.fromkeys(ROW_GROUP_TAGS, (_TABLE_PART_TAGS, _TABLE_SCOPE_TAGS)),
}

# Unterminated markup matches to the end of the input instead of failing, so nothing is rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]", re.IGNORECASE | re.ASCII)
    for name in RAW_TEXT_TAGS
}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


class HtmlTree:
    """A parsed HTML document with a `body`, an optional `title` and `style_sheets`."""

    def __init__(self, html: str):
        self.body = Element("body")
        self.title: str | None = None
        self.style_sheets: list[str] = []
        self._open = [self.body]
        html = html.replace("\r\n", "\n").replace("\0", "").removeprefix("\ufeff")
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._text(html[position : markup.start()])
            position, (closing_slash, name, attributes) = markup.end(), markup.groups()
            if name is None or (name := name.lower()) in _DOCUMENT_TAGS:
                continue
            if closing_slash:
                self._end(name)
            elif name in RAW_TEXT_TAGS and not self._closes_itself(name, attributes):
                end_tag = _RAW_TEXT_END_PATTERNS[name].search(html, position)
                start = position
                position = end_tag.start() if end_tag else len(html)
                self._raw_text(self._start(name, attributes), html[start:position])
            else:
                self._start(name, attributes)
        self._text(html[position:])

    def _text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(_decode_char_refs(text))

    def _raw_text(self, element: Element, text: str) -> None:
        if element.name == "style" and element.attributes.get("media") != "print":
            self.style_sheets.append(text)
        elif (
            element.name == "title"
            and self.title is None
            and not self._is_inside({"svg"})
        ):
            self.title = " ".join(_decode_char_refs(text).split())
        element.children.append(
            _decode_char_refs(text) if element.name == "textarea" else text
        )

    def _is_inside(self, names: set[str]) -> bool:
        return any(element.name in names for element in self._open)

    def _closes_itself(self, name: str, attributes: str) -> bool:
        """Return whether the tag is self-closing. A trailing slash only counts in SVG and MathML."""
        foreign_tags = {"math", "svg"}
        return attributes.endswith("/") and (
            name in foreign_tags or self._is_inside(foreign_tags)
        )

    def _start(self, name: str, attributes: str = "") -> Element:
        if name in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        while name in _IMPLICIT_CLOSE_RULES and self._close(
            *_IMPLICIT_CLOSE_RULES[name]
        ):
            pass
        if name in CELL_TAGS and not self._depth_of({"tr"}, _TABLE_SCOPE_TAGS):
            self._start("tr")
        element = Element(name)
        for key, *value_groups in reversed(_ATTRIBUTE_PATTERN.findall(attributes)):
            element.attributes[key.lower()] = "".join(value_groups)
        is_empty = name in VOID_TAGS or self._closes_itself(name, attributes)
        if not is_empty:
            del self._open[MAX_DEPTH - 1 :]
        self._open[-1].children.append(element)
        if not is_empty:
            self._open.append(element)
        return element

    def _end(self, name: str) -> None:
        if self._open[-1].name == name:
            self._open.pop()
        elif name == "br":
            self._start("br")
        elif name in _TABLE_PART_TAGS or name in _TABLE_SCOPE_TAGS:
            self._close({name}, _TABLE_SCOPE_TAGS)
        elif name in _STRUCTURAL_TAGS:
            scope = _SCOPE_TAGS | LIST_TAGS if name == "li" else _SCOPE_TAGS
            if (
                not self._close(HEADING_TAGS if name in HEADING_TAGS else {name}, scope)
                and name == "p"
            ):
                self._open[-1].children.append(Element("p"))
        elif not self._close({name}, _STRUCTURAL_TAGS) and (
            depth := self._depth_of({name}, _SCOPE_TAGS)
        ):
            # Closing an inline element from inside a nested block leaves that block open.
            del self._open[depth]

    def _depth_of(self, names: set[str], scope: set[str]) -> int:
        """Return the stack depth of the innermost open element in `names`, or 0 if none is in scope."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].name in names:
                return depth
            if self._open[depth].name in scope:
                break
        return 0

    def _close(self, names: set[str], scope: set[str]) -> bool:
        if depth := self._depth_of(names, scope):
            del self._open[depth:]
        return bool(depth)


def _decode_char_refs(text: str) -> str:
    """Decode character references, truncating long numeric ones to avoid Python's int digit limit."""
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
