"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, using Hamming distance.

A node has at most one child per distance. Trees are built and searched in batches, one level at a
time. Each tree is stored as one row of fingerprints, with the root first.
"""

from collections.abc import Iterator

import numpy as np

from tallydesk.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

_DISTANCES = 65


def build(trees: Ragged) -> np.ndarray:
    """Insert each row's fingerprints in order and return their row-relative parent indices."""
    roots = np.repeat(trees.offsets[:-1], trees.lengths)
    parents = roots.copy()
    pending = np.flatnonzero(parents != np.arange(len(parents)))
    while len(pending):
        edges = _edges(trees.values, parents[pending], pending)
        _, first_indices, inverse = np.unique(
            edges, return_index=True, return_inverse=True
        )
        next_parents = pending[first_indices][inverse]
        pending, next_parents = (
            pending[next_parents != pending],
            next_parents[next_parents != pending],
        )
        parents[pending] = next_parents
    return parents - roots


def search(
    trees: Ragged, parents: np.ndarray, probes: Ragged, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each tree for its row of ``probes``; yield (probe, node) indices within ``radius``.

    By the triangle inequality, a probe at distance d from a node can only have matches under the
    edges from d - radius to d + radius.
    """
    parents = parents + np.repeat(trees.offsets[:-1], trees.lengths)
    children = np.flatnonzero(parents != np.arange(len(parents)))
    edges = _edges(trees.values, parents[children], children)
    children = children[np.argsort(edges)]
    child_offsets = lengths_to_offsets(
        np.bincount(edges, minlength=_DISTANCES * len(parents))
    )

    probe = np.arange(len(probes.values))
    node = np.repeat(trees.offsets[:-1], probes.lengths)
    while len(probe):
        distance = np.bitwise_count(probes.values[probe] ^ trees.values[node]).astype(
            np.int64
        )
        yield probe[distance <= radius], node[distance <= radius]
        start = child_offsets[node * _DISTANCES + np.maximum(distance - radius, 0)]
        stop = child_offsets[
            node * _DISTANCES + np.minimum(distance + radius + 1, _DISTANCES)
        ]
        probe = np.repeat(probe, stop - start)
        node = children[concat_ranges(start, stop - start)]


def _edges(
    fingerprints: np.ndarray, parents: np.ndarray, children: np.ndarray
) -> np.ndarray:
    """Encode each (parent, distance to child) pair as an integer edge id."""
    return parents * _DISTANCES + np.bitwise_count(
        fingerprints[parents] ^ fingerprints[children]
    )
