"""A self-join of 64-bit fingerprints within a Hamming distance, using a binary trie.

The trie is implicit. With the fingerprints sorted, a node is the range of fingerprints that share
its prefix, and its children are the two subranges whose next bit is zero and one.
"""

from collections.abc import Iterator

import numpy as np

FINGERPRINT_BITS = 64

# Node pairs are traversed depth-first in batches of this size to bound memory in dense clusters.
PAIRS_PER_STEP = 2**14


def find_close_pairs(
    fingerprints: np.ndarray, bounds: np.ndarray, max_distance: int, labels: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs within Hamming distance `max_distance`, without duplicates.

    Each group delimited by `bounds` has its own trie, and its unsigned fingerprints must be
    distinct and sorted ascending. Pairs of nodes are traversed from the root while tracking the
    distance between their prefixes, and their subtrees are pruned once it exceeds `max_distance`.

    `labels` holds a class label for each fingerprint. The caller may merge classes in place between
    batches. Node pairs that lie entirely in one class are also pruned, so a dense cluster is not
    fully traversed once it is connected. If all labels stay distinct, every close pair is yielded.
    """
    zeros_before = np.zeros((FINGERPRINT_BITS, len(fingerprints) + 1), np.int32)
    for depth in range(FINGERPRINT_BITS):
        np.cumsum(
            fingerprints >> (FINGERPRINT_BITS - 1 - depth) & 1 == 0,
            out=zeros_before[depth, 1:],
        )

    starts, ends = bounds[:-1], bounds[1:]
    stack = [
        (0, np.array([starts, ends, starts, ends, np.zeros_like(starts)], np.int32))
    ]
    run_ids = _class_run_ids(labels)
    while stack:
        depth, pairs = stack.pop()
        is_active = ~_is_same_class(pairs, labels, run_ids)
        # Nodes with a single fingerprint cannot branch, so one popcount resolves such a pair.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left, right = pairs[:3:2].compress(is_active & is_leaf_pair, axis=1)
        distance = np.bitwise_count(fingerprints[left] ^ fingerprints[right])
        if (is_close := distance <= max_distance).any():
            yield left[is_close], right[is_close]
            run_ids = _class_run_ids(labels)
        if (should_expand := is_active & ~is_leaf_pair).any():
            children = _child_pairs(
                pairs.compress(should_expand, 1), zeros_before[depth], max_distance
            )
            for offset in range(0, children.shape[1], PAIRS_PER_STEP):
                stack.append((depth + 1, children[:, offset : offset + PAIRS_PER_STEP]))


def _class_run_ids(labels: np.ndarray) -> np.ndarray:
    """Return a run ID for each fingerprint, shared by consecutive fingerprints of one class."""
    return np.cumsum(np.diff(labels, prepend=labels[:1]) != 0)


def _is_same_class(
    pairs: np.ndarray, labels: np.ndarray, run_ids: np.ndarray
) -> np.ndarray:
    is_same = labels.take(pairs[0]) == labels.take(pairs[2])
    left, left_end, right, right_end = pairs[:4].compress(is_same, axis=1)
    is_same[is_same] = (run_ids[left] == run_ids[left_end - 1]) & (
        run_ids[right] == run_ids[right_end - 1]
    )
    return is_same


def _child_pairs(
    pairs: np.ndarray, zeros_before: np.ndarray, max_distance: int
) -> np.ndarray:
    left, left_end, right, right_end, distances = pairs
    left_split = left + zeros_before[left_end] - zeros_before[left]
    right_split = right + zeros_before[right_end] - zeros_before[right]
    children = np.hstack(
        [
            (left, left_split, right, right_split, distances),
            (left_split, left_end, right_split, right_end, distances),
            (left, left_split, right_split, right_end, distances + 1),
            (left_split, left_end, right, right_split, distances + 1),
        ]
    )
    left, left_end, right, right_end, distances = children
    is_valid = (
        (left < left_end)
        & (right < right_end)
        & (left <= right)
        & (distances <= max_distance)
    )
    return children.compress(is_valid, axis=1)
