"""Select an anchor in every window of a text so that identical windows get the same anchor.

A window's anchor is the position whose bytes have the lowest hash, the minimizer of Roberts et al.
(2004). Adjacent windows usually share an anchor. The bytes covered by all windows with the same
anchor form a *segment*, and every window belongs to exactly one segment.
"""

from typing import NamedTuple

import numpy as np

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A position's offset from the start of its window is stored in the low byte of its hash.
MAX_ANCHOR_OFFSET = 0xFF


class AnchorSegments(NamedTuple):
    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray


def anchor_length(window: int) -> int:
    """Return a length long enough to make chance repeats rare, but short enough for few anchors."""
    return max(window // 4, window - MAX_ANCHOR_OFFSET, 1)


def find_anchor_segments(
    data: np.ndarray, bounds: np.ndarray, window: int, anchor: int
) -> AnchorSegments:
    """Return the segments of the texts delimited by `bounds`, using anchors of `anchor` bytes."""
    if len(data) < window:
        return AnchorSegments(*np.empty((3, 0), np.int64))
    offsets = _anchor_offsets(data, window, anchor)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(offsets)] = offsets[1:] + 1 != offsets[:-1]
    window_start_limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    is_boundary[bounds] = is_boundary[window_start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    fits_in_text = (
        boundaries[:-1]
        < window_start_limits[np.searchsorted(bounds, boundaries[:-1], "right") - 1]
    )
    starts = boundaries[:-1][fits_in_text]
    return AnchorSegments(
        starts, starts + offsets[starts], boundaries[1:][fits_in_text] + window - 1
    )


def find_previous_duplicates(
    data: np.ndarray, segments: AnchorSegments, owners: np.ndarray
) -> np.ndarray:
    """Return the index of each segment's last predecessor with the same owner and bytes, or -1.

    Text that repeats a short pattern has a segment at nearly every byte. Candidate duplicates are
    paired by polynomial hash, and each run of segments at the same distance from their duplicates
    is then verified in a single comparison. A hash collision can only cause a false negative.
    """
    starts, _, ends = segments
    powers = np.cumprod(np.full(len(data), HASH_MULTIPLIER))
    prefix_sums = np.append(np.uint64(0), np.cumsum(data * powers))
    hashes = (prefix_sums[ends] - prefix_sums[starts]) * powers[::-1][
        starts
    ] + owners.astype(np.uint64)
    order = np.argsort(hashes, kind="stable")
    left, right = order[:-1], order[1:]
    is_match = np.all(
        [values[left] == values[right] for values in (hashes, owners, ends - starts)],
        axis=0,
    )
    previous = np.full(len(starts), -1)
    previous[right[is_match]] = left[is_match]

    distances = np.where(previous < 0, 0, starts - starts[previous])
    run_bounds = np.flatnonzero(np.diff(distances, prepend=0, append=0))
    runs = np.flatnonzero(distances[run_bounds[:-1]])
    raw_bytes = data.tobytes()
    for first, stop in zip(run_bounds[runs], run_bounds[runs + 1], strict=True):
        start = starts[first]
        end = ends[stop - 1]
        distance = distances[first]
        if raw_bytes[start:end] != raw_bytes[start - distance : end - distance]:
            previous[first:stop] = -1
    return previous


def _anchor_offsets(data: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Return the anchor's offset within each window. Ties go to the leftmost position."""
    padded = np.pad(data, (0, 8))
    prefixes = np.ndarray(len(data) - anchor + 1, "<u8", padded, strides=(1,))
    prefixes = prefixes & np.uint64(256 ** min(anchor, 8) - 1)
    min_hashes = ((prefixes + HASH_MULTIPLIER) * HASH_MULTIPLIER >> 40).astype(
        np.uint32
    ) << 8
    covered, n_positions = 1, window - anchor + 1
    while covered < n_positions:
        step = min(covered, n_positions - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:] + step)
        covered += step
    return min_hashes & MAX_ANCHOR_OFFSET
