"""Token alignment between two tokenizations using merge-path partitioning (Odeh et al., 2012).

Merging the two sorted lists of token end offsets traces a path through the grid of token pairs. A
binary search along a diagonal of the grid finds its intersection with the path without traversing
the path. This splits the merge into independent, equal-length segments regardless of text and
token lengths, and the segments advance in lockstep as vectorized lanes of one array.
"""

from typing import NamedTuple

import numpy as np

_LANES = 4_096


class Links(NamedTuple):
    """Indices of overlapping token pairs in text order, and whether each pair ends its group."""

    a: np.ndarray
    b: np.ndarray
    closes: np.ndarray


def find_diagonal_intersections(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Count the ``a_ends`` among the first ``diagonals`` merged offsets. A sorts first on ties."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        advance_a = a_ends[mid] <= b_ends[diagonals[active] - mid - 1]
        low[active[advance_a]] = mid[advance_a] + 1
        high[active[~advance_a]] = mid[~advance_a]
    return low


def find_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, segment_steps: int = 32
) -> Links:
    """Find overlapping tokens in two tokenizations of the same bytes, given their end offsets.

    A group may start in one segment and end in another. Concatenating the segments makes its links
    contiguous, so no further merging is needed.
    """
    steps = len(a_ends) + len(b_ends)
    diagonals = np.arange(0, max(steps, 1), segment_steps)
    # Pad both sides with trailing empty tokens so that the last segment stays in bounds.
    a_offsets, b_offsets = (
        np.pad(np.append(0, ends), (0, segment_steps), "edge")
        for ends in (a_ends, b_ends)
    )
    segments = []
    for lanes in np.split(diagonals, range(_LANES, len(diagonals), _LANES)):
        a_starts = find_diagonal_intersections(a_ends, b_ends, lanes)
        segments.append(
            _merge_segments(
                a_offsets, b_offsets, a_starts, lanes - a_starts, segment_steps
            )
        )
    return Links(*map(np.concatenate, zip(*segments, strict=True)))


def _merge_segments(
    a_offsets: np.ndarray,
    b_offsets: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    steps: int,
) -> Links:
    """Return the links on the path segments that start at token indices ``a`` and ``b``."""
    path_a, path_b = np.empty((2, steps, len(a)), dtype=np.int32)
    is_link, is_group_end = np.empty((2, steps, len(a)), dtype=bool)
    prev_end = np.maximum(a_offsets[a], b_offsets[b])
    for step in range(steps):
        a_end = a_offsets[1:].take(a)
        b_end = b_offsets[1:].take(b)
        end = np.minimum(a_end, b_end)
        advance_a = a_end <= b_end
        path_a[step], path_b[step] = a, b
        is_link[step], is_group_end[step] = end > prev_end, a_end == b_end
        a = a + advance_a
        b = b + ~advance_a
        prev_end = end
    link_indices = np.flatnonzero(is_link.T)
    return Links(
        *(
            values.T.ravel().take(link_indices)
            for values in (path_a, path_b, is_group_end)
        )
    )
