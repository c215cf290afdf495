"""Parse HTML into an element tree in linear time, with browser-style recovery from malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

# Element categories defined by the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li main nav p pre search section summary table xmp""".split()
    )
)
CELL_TAGS = frozenset(["td", "th"])
ROW_GROUP_TAGS = frozenset(["tbody", "tfoot", "thead"])
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "col", "colgroup", "tr"}
TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
SCOPE_BOUNDARY_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
FOREIGN_TAGS = frozenset(["math", "svg"])
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
IMPLIED_END_TAGS = {
    "a": ({"a"}, SCOPE_BOUNDARY_TAGS),
    "dd": ({"dd", "dt"}, SCOPE_BOUNDARY_TAGS | {"dl"}),
    "dt": ({"dd", "dt"}, SCOPE_BOUNDARY_TAGS | {"dl"}),
    "li": ({"li"}, SCOPE_BOUNDARY_TAGS | LIST_TAGS),
    "optgroup": ({"optgroup"}, {"select"}),
    "option": ({"option"}, {"select"}),
    "rp": ({"rp", "rt"}, {"ruby"}),
    "rt": ({"rp", "rt"}, {"ruby"}),
}

# Matches a tag, comment or declaration. Each may be unterminated at the end of the input, which limits backtracking.
MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{20,};?")


class Element:
    """An HTML element with its tag, attributes, and child elements and text nodes in document order."""

    __slots__ = ("tag", "attributes", "children", "has_ended")

    def __init__(self, tag: str, attributes: dict[str, str] | None = None):
        self.tag = tag
        self.attributes = attributes or {}
        self.children: list[Element | str] = []
        self.has_ended = False


def build_tree(html: str) -> tuple[Element, str | None]:
    """Parse a page and return its ``body`` and title. Head elements remain in the tree but are not rendered."""
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\ufeff")
    )
    stack = _OpenElementStack()
    title = None
    position = 0
    while match := MARKUP_PATTERN.search(html, position):
        stack.add_text(_decode_entities(html[position : match.start()]))
        position = match.end()
        is_end_tag, tag, raw_attributes = match.groups("")
        tag = tag.lower()
        if is_end_tag:
            stack.end(tag)
        elif tag:
            stack.start(tag, _parse_attributes(raw_attributes))
            if raw_attributes.endswith("/") and stack.innermost(FOREIGN_TAGS):
                stack.end(tag)
            elif tag in RAW_TEXT_TAGS:
                text_end = (
                    re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
                    .search(html, position)
                    .start()
                )
                text = (
                    _decode_entities(html[position:text_end])
                    if tag in ("textarea", "title")
                    else html[position:text_end]
                )
                if (
                    tag == "title"
                    and title is None
                    and not stack.innermost(FOREIGN_TAGS)
                ):
                    title = " ".join(text.split())
                stack.add_text(text)
                position = text_end
    stack.add_text(_decode_entities(html[position:]))
    return stack.body, title


class _OpenElementStack:
    """Stack of open elements, with depths indexed by tag for constant-time lookups."""

    def __init__(self) -> None:
        self.body = Element("body")
        self._stack = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def innermost(self, tags: frozenset[str] | set[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            [self._depths[tag][-1] for tag in self._depths.keys() & tags], default=0
        )

    def add_text(self, text: str) -> None:
        if text and not (
            self._stack[-1].tag in TABLE_STRUCTURE_TAGS and text.isspace()
        ):
            self._attach(text)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("html", "head", "body"):
            self.body.attributes = {**attributes, **self.body.attributes}
        elif tag not in TABLE_PART_TAGS:
            if tag in IMPLIED_END_TAGS:
                self._end_within(*IMPLIED_END_TAGS[tag])
            if tag in BLOCK_TAGS:
                self._end_within({"p"}, SCOPE_BOUNDARY_TAGS)
            if tag in HEADING_TAGS and self._stack[-1].tag in HEADING_TAGS:
                self._pop_from(len(self._stack) - 1)
            if tag == "table" and self._stack[-1].tag in TABLE_STRUCTURE_TAGS:
                self.end("table")
            self._push(Element(tag, attributes))
        elif table_depth := self.innermost({"table"}):
            parent_tags = (
                TABLE_STRUCTURE_TAGS
                if tag in CELL_TAGS
                else ROW_GROUP_TAGS if tag == "tr" else set()
            )
            self._pop_from(max(table_depth, self.innermost(parent_tags)) + 1)
            if (tag in CELL_TAGS or tag == "tr") and self._stack[-1].tag == "table":
                self._push(Element("tbody"))
            if tag in CELL_TAGS and self._stack[-1].tag != "tr":
                self._push(Element("tr"))
            self._push(Element(tag, attributes))

    def end(self, tag: str) -> None:
        boundary_tags = (
            {"table"}
            if tag in TABLE_PART_TAGS
            else set() if tag in ("table", "template") else SCOPE_BOUNDARY_TAGS
        )
        if not self._end_within(
            HEADING_TAGS if tag in HEADING_TAGS else {tag}, boundary_tags
        ) and tag in ("br", "p"):
            self._attach(Element(tag))

    def _end_within(
        self, tags: frozenset[str] | set[str], boundary_tags: frozenset[str] | set[str]
    ) -> bool:
        depth = len(self._stack) - 1
        if self._stack[depth].tag not in tags:
            depth = self.innermost(tags)
            if not depth or depth < self.innermost(boundary_tags):
                return False
            element = self._stack[depth]
            if (
                element.tag not in BLOCK_TAGS | TABLE_PART_TAGS | SCOPE_BOUNDARY_TAGS
                and depth < self.innermost(BLOCK_TAGS)
            ):
                # An inline end tag must not close a nested block, so defer it until that block closes.
                element.has_ended = True
                return True
        if depth:
            self._pop_from(depth)
        return bool(depth)

    def _push(self, element: Element) -> None:
        self._attach(element)
        if element.tag not in VOID_TAGS:
            self._depths[element.tag].append(len(self._stack))
            self._stack.append(element)

    def _attach(self, node: Element | str) -> None:
        if self._stack[-1].tag in TABLE_STRUCTURE_TAGS and (
            isinstance(node, str) or node.tag not in TABLE_PART_TAGS
        ):
            # Foster parenting: content between a table's cells is inserted before the table.
            self._stack[self.innermost({"table"}) - 1].children.insert(-1, node)
        else:
            self._stack[-1].children.append(node)

    def _pop_from(self, depth: int) -> None:
        while len(self._stack) > depth or self._stack[-1].has_ended:
            tag = self._stack.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of any duplicate."""
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(ATTRIBUTE_PATTERN.findall(raw_attributes))
    }


def _decode_entities(text: str) -> str:
    return (
        unescape(OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text)) if "&" in text else text
    )
