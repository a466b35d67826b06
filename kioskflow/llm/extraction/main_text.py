"""A graphical model over the DOM tree that separates main text from boilerplate.

A node is on if it is, or contains, main text. Each node-parent potential has two terms:

- the probability that the node is on, given its features and its parent's state;
- if both are on, evidence for the parent, weighted by the node's share of the parent's text.

Evidence therefore propagates both ways between a container and its children. Because the shares
sum to one, a thousand comments carry no more weight than a single one. Both terms come from one
small neural network over the node's features, so a class or id can be a strong signal in one
context and be ignored in another.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.llm.core.batches import (
    Columns,
    apply_arrow_udf,
    sanitise_text,
    with_struct_fields,
)
from kioskflow.llm.core.fitting import optimise_adam, log_sigmoid, sigmoid
from kioskflow.llm.extraction.dom import Node, parse
from kioskflow.llm.extraction.features import PageBatch, extract_features
from kioskflow.llm.extraction.layouts import generate_labelled_pages

BLOCK_SEPARATOR = "\n\n"
STEPS = 1500
PAGES_PER_STEP = 32
LEARNING_RATE = 0.04
WEIGHT_PENALTY = 0.02
HIDDEN_UNITS = 24


@dataclass(frozen=True)
class ContentModel:
    """Weights for a node's three scores: on given an off parent, on given an on parent, evidence.

    `direct` is a skip connection from the features to the scores. `inner` and `outer` are the
    hidden layer's input and output weights.
    """

    direct: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        html_column: str = "html",
        text_column: str = "text",
        max_pages: int = 1000,
    ) -> "ContentModel":
        """Fit on up to `max_pages` distinct labelled pages, sampled deterministically by hash.

        The text must match the output format of `extract`. Rows with a null in either column are
        dropped.
        """
        examples_df = (
            labelled_df.select(html_column, text_column)
            .toDF("html", "text")
            .dropna()
            .distinct()
        )
        return cls.from_examples(
            examples_df.orderBy(F.xxhash64("html", "text")).take(max_pages)
        )

    @classmethod
    def for_common_layouts(cls, num_pages: int = 2400) -> "ContentModel":
        """Fit on `labelled_layouts`, for a corpus that has no labelled pages of its own."""
        return cls.from_examples(generate_labelled_pages(num_pages))

    @classmethod
    def from_examples(cls, examples: Sequence[tuple[str, str]]) -> "ContentModel":
        """Fit by maximising the likelihood of the node states implied by (HTML, main text) pairs."""
        if not examples:
            raise ValueError("There are no labelled pages to learn from")
        starts = range(0, len(examples), PAGES_PER_STEP)
        batches = [
            _build_training_set(examples[start : start + PAGES_PER_STEP])
            for start in starts
        ]
        num_features = batches[0][0].features.shape[1]
        batch_iter = cycle(batches)
        inner = (
            np.random.default_rng(0)
            .normal(0, 0.3, (num_features, HIDDEN_UNITS))
            .astype(np.float32)
        )
        direct, outer = (
            np.zeros((num_rows, 3), np.float32) for num_rows in inner.shape
        )
        model = cls(direct, inner, outer)
        optimise_adam(
            model.weights,
            lambda: model.gradients(*next(batch_iter)),
            STEPS,
            LEARNING_RATE,
        )
        return model

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.direct, self.inner, self.outer]

    def extract(self, pages_df: DataFrame, *, html_column: str = "html") -> DataFrame:
        """Add or replace the `text` column with the blocks whose probability of being on is > 0.5.

        Character references are decoded, whitespace within a block is collapsed to one space, and
        blocks are joined in document order by a blank line. Scripts, styles, form controls and
        hidden elements contribute no text, and nodes at exactly 0.5 are excluded. Pages that are
        null, empty or have no main text yield an empty string. Malformed and very long pages are
        processed in full. All rows are preserved, duplicate rows get the same result, and empty
        input produces empty output.
        """

        def extract_batch(htmls: pa.Array) -> Columns:
            return [self.main_texts(htmls.to_pylist())]

        return with_struct_fields(
            pages_df,
            apply_arrow_udf(
                pages_df, [sanitise_text(html_column)], extract_batch, "text string"
            ),
        )

    def main_texts(self, htmls: list[str]) -> list[str]:
        pages = extract_features([parse(html) for html in htmls])
        is_on = (
            pages.forest.sum_product(self.potentials(pages)).on.round(6) > 0.5
        ).tolist()

        def get_block_text(idx: int, node: Node) -> str:
            return node.text_without(
                {offset for offset, _ in node.pieces if not is_on[idx + offset]}
            )

        blocks = [
            get_block_text(idx, node) if is_on[idx] else ""
            for idx, node in enumerate(pages.nodes)
        ]
        bounds = pairwise([*pages.forest.roots, len(blocks)])
        return [
            BLOCK_SEPARATOR.join(filter(None, blocks[start:end]))
            for start, end in bounds
        ]

    def potentials(self, pages: PageBatch) -> np.ndarray:
        """Return log potentials indexed by [node, parent state, node state]."""
        return _compute_potentials(self._layers(pages)[1], pages.shares)

    def gradients(self, pages: PageBatch, states: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the L2-regularised negative log-likelihood.

        They are backpropagated from the expected minus observed (parent, node) state pairs.
        """
        parents, (hidden, scores) = pages.forest.parents, self._layers(pages)
        parent_states = ((parents < 0) | states[parents]).astype(int)
        node_states = states.astype(int)
        residuals = pages.forest.sum_product(
            _compute_potentials(scores, pages.shares)
        ).pairs
        residuals[np.arange(len(states)), parent_states, node_states] -= 1
        grad_states = residuals[:, :, 1] - sigmoid(scores[:, :2]) * (
            residuals[:, :, 0] + residuals[:, :, 1]
        )
        grad_evidence = pages.shares * residuals[:, 1, 1]
        grad_scores = np.column_stack([grad_states, grad_evidence]).astype(hidden.dtype)
        grad_hidden = grad_scores @ self.outer.T * (1 - hidden * hidden)
        grads = (
            pages.features.T @ grad_scores,
            pages.features.T @ grad_hidden,
            hidden.T @ grad_scores,
        )
        return [
            grad + WEIGHT_PENALTY * weight for grad, weight in zip(grads, self.weights)
        ]

    def _layers(self, pages: PageBatch) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(pages.features @ self.inner)
        return hidden, pages.features @ self.direct + hidden @ self.outer


def _compute_potentials(scores: np.ndarray, shares: np.ndarray) -> np.ndarray:
    log_prob_off = log_sigmoid(-scores[:, :2])
    potentials = np.stack([log_prob_off, log_prob_off + scores[:, :2]], axis=2)
    potentials[:, 1, 1] += shares * scores[:, 2]
    return potentials


def _build_training_set(
    examples: Sequence[tuple[str, str]],
) -> tuple[PageBatch, np.ndarray]:
    """Return the page features and a mask of the nodes that are, or contain, main text."""
    trees = [parse(html) for html, _ in examples]
    target_blocks = [set(text.split(BLOCK_SEPARATOR)) - {""} for _, text in examples]
    pages = extract_features(trees)
    is_main = np.concatenate([*map(_match_main_text_nodes, trees, target_blocks)])
    return pages, pages.forest.totals_below(is_main) > 0


def _match_main_text_nodes(nodes: list[Node], wanted: set[str]) -> np.ndarray:
    """Return a mask of the blocks whose text is in `wanted`, plus their retained inline nodes.

    A block can match in full, with all of its inline nodes removed, or with any one removed.
    """
    is_main = np.zeros(len(nodes), bool)
    for idx, node in enumerate(nodes):
        inline_offsets = {offset for offset, _ in node.pieces} - {0}
        for excluded in (
            set(),
            inline_offsets,
            *({offset} for offset in inline_offsets),
        ):
            if node.text_without(excluded) in wanted:
                is_main[
                    [idx, *(idx + offset for offset in inline_offsets - excluded)]
                ] = True
                break
    return is_main
