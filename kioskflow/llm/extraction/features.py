"""Extract features for each DOM node from its tag, names, subtree text and surrounding context.

No feature depends on the words in the text, so one model works for all languages.
"""

from typing import NamedTuple

import numpy as np

from kioskflow.llm.extraction.dom import INLINE, TEXT, Node
from kioskflow.llm.extraction.forest import Forest
from kioskflow.llm.extraction.names import (
    SIGNAL_BITS,
    BOILERPLATE_WORDS,
    SIGNALS,
    name_signs,
)

# Tags grouped by layout role.
TAG_GROUPS = (
    TEXT,
    INLINE,
    "article",
    "main",
    "h1",
    "h2 h3 h4 h5 h6 hgroup",
    "p",
    "header",
    "footer address",
    "nav menu",
    "aside",
    "form fieldset legend search dialog",
    "ul ol dl",
    "li dt dd",
    "table tr td th caption",
    "pre",
    "blockquote figure figcaption details summary",
    "div section center",
    "body",
)
TAG_TO_GROUP = {
    tag: group_id for group_id, tags in enumerate(TAG_GROUPS) for tag in tags.split()
}

SENTENCE_TERMINATORS = tuple('.!?…。！？"”')


class PageBatch(NamedTuple):
    """The nodes and features of several pages, concatenated in page order."""

    nodes: list[Node]
    forest: Forest
    features: np.ndarray
    shares: np.ndarray  # each node's fraction of the text in its parent's subtree


def extract_features(pages: list[list[Node]]) -> PageBatch:
    """Build the node feature matrix for a batch of pages. All features are in [0, 1]."""
    arrays = _NodeArrays(pages)
    columns = [*arrays.kinds(), *arrays.contents(), *arrays.surroundings()]
    text_fractions = arrays.chars / np.maximum(arrays.chars[arrays.parent], 1)
    return PageBatch(
        arrays.nodes, arrays.forest, np.array(columns, np.float32).T, text_fractions
    )


class _NodeArrays:
    """Columnar node attributes for a batch of pages, with one array entry per node."""

    def __init__(self, pages: list[list[Node]]) -> None:
        self.nodes = nodes = [node for page in pages for node in page]
        sizes = np.array([len(page) for page in pages])
        self.root = np.repeat(np.cumsum(sizes) - sizes, sizes)
        attributes = [
            (n.parent, n.depth, TAG_TO_GROUP[n.tag], name_signs(n.names)) for n in nodes
        ]
        parent, depth, self._group, self._signs = np.array(attributes).T
        self.forest = Forest(np.where(parent < 0, -1, parent + self.root), depth)
        self.parent = np.maximum(parent, 0) + self.root

        counts = [(n.chars, n.link_chars, n.links, n.fields) for n in nodes]
        sentence_chars = [
            len(n.text) * n.text.endswith(SENTENCE_TERMINATORS) for n in nodes
        ]
        node_stats = np.column_stack(
            [counts, sentence_chars, self.is_a(TEXT), self.is_a("h1")]
        )
        totals = self.forest.totals_below(node_stats).T
        (
            self.chars,
            link_chars,
            self.links,
            self.fields,
            self.sentences,
            self.blocks,
            _,
        ) = totals
        self.plain = np.maximum(self.chars - link_chars, 0)
        self.titled = totals[-1] > 0
        self.page_share = self.plain / np.maximum(self.plain[self.root], 1)
        self.is_named_furniture = self.shows(
            *BOILERPLATE_WORDS, "first fragment", "loose"
        )

    def is_a(self, *tags: str) -> np.ndarray:
        """Return a mask of the nodes in the same `TAG_GROUPS` entry as any of `tags`."""
        return np.isin(self._group, [TAG_TO_GROUP[tag] for tag in tags])

    def shows(self, *signals: str) -> np.ndarray:
        return self._signs & sum(SIGNAL_BITS[signal] for signal in signals) != 0

    def lies_in(self, mask: np.ndarray) -> np.ndarray:
        return self.forest.totals_above(mask) > 0

    def holds(self, mask: np.ndarray) -> np.ndarray:
        return self.forest.totals_below(mask) > 0

    def kinds(self) -> list[np.ndarray]:
        one_hot_tags = (self._group == group_id for group_id in range(len(TAG_GROUPS)))
        is_bare_text = (
            self.is_a(TEXT) & self.is_a("div", "td", "ul", "header")[self.parent]
        )
        bias = np.ones(len(self.nodes))
        return [
            bias,
            *one_hot_tags,
            *map(self.shows, SIGNALS),
            self.is_named_furniture,
            is_bare_text,
        ]

    def contents(self) -> list[np.ndarray]:
        chars = np.maximum(self.chars, 1)
        blocks = np.maximum(self.blocks, 1)
        link_density = (self.chars - self.plain) / chars
        # Comments and teasers appear as a series of small cards; sections with headings don't count.
        is_card = (self.blocks > 1) & self.is_a("div", "li", "article") & ~self.titled
        is_card &= ~self.holds(self.is_a("h2"))
        card_count, card_chars = (
            self._sum_of_children(is_card * weight) for weight in (1, self.chars)
        )
        return [
            self.chars == 0,
            np.minimum(np.log1p(self.plain), 7) / 7,
            np.minimum(np.log1p(self.plain / blocks), 6) / 6,
            link_density,
            (link_density > 0.5) & (self.links > 1),
            np.minimum(self.sentences / chars, 1),
            self.page_share,
            self.chars == self.chars[self.root],
            self.blocks > 1,
            self.titled,
            self._sum_of_children(self.is_a("h2") & (link_density < 0.5)) > 0,
            self._is_input(),
            (card_count > 1) * card_chars / chars,
        ]

    def surroundings(self) -> list[np.ndarray]:
        is_untitled_section = ~self.titled & (self.chars < self.chars[self.root])
        in_boilerplate_tag = self.lies_in(self.is_a("nav", "aside", "footer"))
        in_named_boilerplate = self.lies_in(
            self.is_named_furniture & is_untitled_section
        )
        in_form = self.lies_in(self.is_a("form") & self._is_input())
        in_boilerplate = in_boilerplate_tag | in_named_boilerplate | in_form
        is_content = (
            self.is_a("article", "main") | self.shows("content")
        ) & ~in_boilerplate
        is_article = self.is_a("article") & ~in_boilerplate
        in_content = self.lies_in(is_content)
        has_content = self.holds(is_content)
        in_article = self.lies_in(is_article)
        has_article = self.holds(is_article)

        # Treat the last h1 as the article title, since the site title comes before it.
        cumulative_titles = np.cumsum(self.is_a("h1") & ~in_boilerplate)
        title_count = self.forest.totals_below(self.is_a("h1") & ~in_boilerplate)[
            self.root
        ]
        remaining_titles = title_count - (
            cumulative_titles - cumulative_titles[self.root]
        )
        has_title = self.holds(
            self.is_a("h1") & ~in_boilerplate & (remaining_titles == 0)
        )
        is_paragraph = self.is_a("p") & ~in_boilerplate & (2 * self.plain > self.chars)
        has_story = has_title & self.holds(is_paragraph)
        in_story = self.lies_in(has_story & (self._sum_of_children(has_story) == 0))
        sibling_paragraphs = (
            self._sum_of_children(is_paragraph)[self.parent] - is_paragraph
        )
        return [
            in_boilerplate_tag,
            in_named_boilerplate,
            in_form,
            in_boilerplate,
            self.lies_in(self.is_a("header")),
            self.lies_in(self.is_a("pre")),
            in_content,
            self.lies_in(is_content & self.titled),
            has_content,
            has_content[self.root] & ~has_content & ~in_content,
            in_article,
            has_article,
            has_article[self.root] & ~has_article & ~in_article,
            title_count == 0,
            has_title,
            (remaining_titles > 0) & ~has_title,
            in_story,
            has_story[self.root] & ~has_story & ~in_story,
            sibling_paragraphs > 0,
        ]

    def _is_input(self) -> np.ndarray:
        """Return a mask of the nodes with more than one form field per 250 non-link characters."""
        return self.fields * 250 > self.plain

    def _sum_of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.parent, values * (self.forest.parents >= 0), len(self.nodes)
        )
