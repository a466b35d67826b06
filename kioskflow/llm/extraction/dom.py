"""Parse an HTML page into a tree of block elements with text blocks as leaves.

Inline text belongs to the enclosing block. An inline element whose name suggests boilerplate, such
as an advert within a paragraph, also becomes a child node of that block so that it can be removed.
Unclosed and misnested tags are repaired much as a browser would repair them.
"""

import re
from collections import defaultdict
from collections.abc import Container, Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from kioskflow.llm.extraction.names import BOILERPLATE_MASK, name_signs

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML elements grouped by how they render text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table td th tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)

# Start tag -> (open tags it implicitly closes, scope tags that prevent this if opened in between).
IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, ())),
}

NAMING_ATTRIBUTES = {"class": "", "id": "#", "role": "", "itemprop": ""}
MARKUP_START = re.compile(r"<[a-zA-Z/!?]")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Python refuses to parse integers with thousands of digits. No valid code point needs that many.
OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")

FORM_FIELD_TAGS = ("input", "select", "textarea")

TEXT, INLINE = "#text", "#inline"


@dataclass(slots=True)
class Node:
    """A tree node. Nodes are stored in document order, so a parent precedes its children."""

    parent: int
    depth: int
    tag: str
    names: str = ""
    text: str = ""
    # These counts exclude descendant nodes.
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    fields: int = 0
    # For a block with inline nodes: its raw text as (inline node index or 0, fragment) pairs.
    pieces: tuple[tuple[int, str], ...] = ()

    def text_without(self, inline_indices: Container[int]) -> str:
        """Return the text without the given inline nodes, which follow the block and are 1-indexed."""
        if not self.pieces:
            return self.text
        return _collapse_whitespace(
            fragment for index, fragment in self.pieces if index not in inline_indices
        )


class _OpenElement(NamedTuple):
    tag: str
    block: int
    hidden: bool
    # Names of the outermost inline element in the block that looks like boilerplate.
    inline: str = ""


def parse(html: str) -> list[Node]:
    """Parse a page into a list of nodes. The first is the root, whose parent is -1."""
    builder = _TreeBuilder()
    builder.feed(
        OVERLONG_CHAR_REF.sub("&#xFFFD;", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, 0, "body")]
        self._stack = [_OpenElement("", 0, False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pending: list[tuple[str, str]] = []
        self._link_chars = self._links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in FORM_FIELD_TAGS and dict(attrs).get("type") != "hidden":
            self.nodes[self._stack[-1].block].fields += not self._stack[-1].hidden
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_block()
            return
        if tag in IMPLIED_END_TAGS:
            close_index, scope_index = map(self._innermost, IMPLIED_END_TAGS[tag])
            if close_index > scope_index:
                self._close_from(close_index)
        if tag in BLOCK_TAGS and (paragraph_index := self._innermost(("p",))):
            if self._stack[paragraph_index].hidden == self._stack[-1].hidden:
                self._close_from(paragraph_index)

        attributes, (_, block, hidden, inline_names) = dict(attrs), self._stack[-1]
        hidden = hidden or tag in NON_RENDERED_TAGS or _is_hidden(attributes)
        names = _element_names(tag, attributes)
        if tag in BLOCK_TAGS and not hidden:
            self._end_block()
            self.nodes.append(
                Node(block, self.nodes[block].depth + 1, tag, f"{inline_names} {names}")
            )
            block, inline_names = len(self.nodes) - 1, ""
        elif name_signs(names) & BOILERPLATE_MASK and not self._places["code"]:
            inline_names = inline_names or names
        self._links += tag == "a" and not hidden
        self._places[tag].append(len(self._stack))
        self._stack.append(_OpenElement(tag, block, hidden, inline_names))

    def handle_endtag(self, tag: str) -> None:
        if stack_index := self._innermost(
            HEADING_TAGS if tag in HEADING_TAGS else (tag,)
        ):
            self._close_from(stack_index)
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._pending.append((self._stack[-1].inline, data))
            if self._places["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do; the base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Unparsed input may be a tag or comment truncated by the end of the page.
        if not MARKUP_START.match(self.rawdata):
            super().close()
        self._end_block()

    def _innermost(self, tags: frozenset[str] | tuple[str, ...]) -> int:
        """Return the stack index of the innermost open element in `tags`, or 0 if there is none."""
        innermost = 0
        for tag in tags:
            if (indices := self._places.get(tag)) and indices[-1] > innermost:
                innermost = indices[-1]
        return innermost

    def _close_from(self, stack_index: int) -> None:
        if self._stack[stack_index - 1].block != self._stack[-1].block:
            self._end_block()
        while len(self._stack) > stack_index:
            self._places[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        if text := _collapse_whitespace(data for _, data in self._pending):
            parent = self._stack[-1].block
            link_counts = (min(self._link_chars, len(text)), self._links)
            block = Node(
                parent,
                self.nodes[parent].depth + 1,
                TEXT,
                "",
                text,
                len(text),
                *link_counts,
            )
            self.nodes.append(block)
            if any(names for names, _ in self._pending):
                self._add_inlines(block)
        self._pending, self._link_chars, self._links = [], 0, 0

    def _add_inlines(self, block: Node) -> None:
        block_index, fragments = len(self.nodes) - 1, []
        for names, group in groupby(self._pending, itemgetter(0)):
            fragment = "".join(data for _, data in group)
            inline_index = 0
            if names and (chars := len(_collapse_whitespace([fragment]))):
                self.nodes.append(
                    Node(block_index, block.depth + 1, INLINE, names, chars=chars)
                )
                block.chars, inline_index = (
                    block.chars - chars,
                    len(self.nodes) - 1 - block_index,
                )
            fragments.append((inline_index, fragment))
        block.pieces = tuple(fragments)


def _collapse_whitespace(fragments: Iterable[str]) -> str:
    return " ".join("".join(fragments).split())


def _element_names(tag: str, attributes: dict[str, str | None]) -> str:
    """As `name_signs` takes them. The tag of a custom element, which has a hyphen, is one."""
    prefixes = NAMING_ATTRIBUTES.items()
    names = [
        prefix + attributes[key] for key, prefix in prefixes if attributes.get(key)
    ]
    return " ".join([tag, *names] if "-" in tag else names)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and HIDDEN_STYLE_PATTERN.search(style))
