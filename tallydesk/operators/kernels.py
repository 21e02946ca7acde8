"""NumPy kernels that run inside Spark tasks, each on one bounded batch of rows.

The module is pickled by value, so executors need NumPy but not this package.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def grow_tree(sample: np.ndarray, rng: np.random.Generator) -> Iterator[tuple]:
    """Grow one isolation tree; yield ``(node_id, depth, feature, threshold, size)`` per node.

    Node ``i`` has the children ``2i + 1`` and ``2i + 2``. Leaves have no feature and no threshold.
    """
    max_depth = math.ceil(math.log2(len(sample)))
    # Index random draws by node id so that a change in one branch does not affect the others.
    draws = rng.random((2**max_depth, 2)).tolist()
    stack = [(0, 0, sample)]
    while stack:
        node_id, depth, rows = stack.pop()
        splittable_features = ()
        if depth < max_depth and len(rows) > 1:
            mins, maxs = rows.min(axis=0), rows.max(axis=0)
            (splittable_features,) = (mins < maxs).nonzero()
        if len(splittable_features) == 0:
            yield node_id, depth, None, None, len(rows)
            continue
        feature_draw, threshold_draw = draws[node_id]
        feature = int(splittable_features[int(feature_draw * len(splittable_features))])
        lower = float(mins[feature])
        upper = float(maxs[feature])
        threshold = min(
            math.nextafter(upper, lower), lower + threshold_draw * (upper - lower)
        )
        yield node_id, depth, feature, threshold, len(rows)
        left_mask = rows[:, feature] <= threshold
        stack.append((2 * node_id + 1, depth + 1, rows[left_mask]))
        stack.append((2 * node_id + 2, depth + 1, rows[~left_mask]))


def mean_leaf_value(
    rows: np.ndarray, features: np.ndarray, thresholds: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Traverse every tree level by level and return each row's mean leaf value.

    The three model arrays have one row per tree. All leaves must be at the same depth.
    """
    flat_rows = np.ascontiguousarray(rows).ravel()
    row_offsets = np.arange(len(rows)) * rows.shape[1]
    max_depth = features.shape[1].bit_length() - 1
    leaf_sums = np.zeros(len(rows))
    for feature, threshold, value in zip(features, thresholds, values, strict=True):
        node_ids = np.zeros(len(rows), dtype=np.intp)
        for _ in range(max_depth):
            right_mask = (
                flat_rows[feature[node_ids] + row_offsets] > threshold[node_ids]
            )
            node_ids += node_ids + 1
            node_ids += right_mask
        leaf_sums += value[node_ids]
    return leaf_sums / len(features)


def component_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node id in each node's connected component."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent
