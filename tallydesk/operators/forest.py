"""An isolation forest (Liu, Ting and Zhou, 2008) with distributed training and scoring.

The model is a table of nodes. Its size is bounded by the settings regardless of data volume, so it
can be collected and broadcast for scoring. All randomness comes from the seed and from hashes of
the event ids, so training is deterministic across row orders, partitionings and task retries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallydesk.operators.kernels import grow_tree, mean_leaf_value
from tallydesk.schemas import FOREST_NODES

_EULER_CONSTANT = 0.5772156649
_ROWS_PER_BUCKET = 4
# Oversampling margin per tree, in standard deviations above the required sample size.
_SAMPLING_MARGIN = 10


@dataclass(frozen=True)
class ForestSettings:
    """Number of trees, sample size per tree and random seed."""

    trees: int = 300
    sample_size: int = 256
    seed: int = 42


DEFAULT_FOREST_SETTINGS = ForestSettings()


def expected_path_length(sizes: np.ndarray) -> np.ndarray:
    """Return a random tree's mean path length per sample size, used to adjust leaf depths."""
    clamped = np.maximum(sizes, 3)
    path_lengths = (
        2 * (np.log(clamped - 1) + _EULER_CONSTANT) - 2 * (clamped - 1) / clamped
    )
    return np.where(sizes <= 2, sizes - 1.0, path_lengths)


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest: its table of nodes and the feature columns it splits on."""

    nodes: DataFrame
    features: Sequence[str]

    @cached_property
    def _fetched(self) -> pa.Table:
        return self.nodes.toArrow()

    @property
    def sample_size(self) -> int:
        """The number of training rows per tree; 0 if the forest was fitted on empty input."""
        return int(self._fetched["sample_size"].to_numpy().max(initial=0))

    @cached_property
    def _tables(self) -> Broadcast:
        """Broadcast arrays of the trees, padded to full depth; rows always go left below a leaf."""
        nodes = self._fetched.to_pandas()
        max_depth = int(nodes["depth"].max())
        shape = (int(nodes["tree_id"].max()) + 1, 2 ** (max_depth + 1) - 1)
        features = np.zeros(shape, dtype=np.intp)
        thresholds = np.full(shape, np.inf)
        splits = nodes[nodes["feature"].notna()]
        leaves = nodes[nodes["feature"].isna()]
        feature_indices = {name: index for index, name in enumerate(self.features)}
        features[splits["tree_id"], splits["node_id"]] = splits["feature"].map(
            feature_indices
        )
        thresholds[splits["tree_id"], splits["node_id"]] = splits["threshold"]

        path_lengths = np.zeros(shape)
        padded_leaf_ids = (leaves["node_id"] + 1) * 2 ** (
            max_depth - leaves["depth"]
        ) - 1
        depth_adjustment = expected_path_length(leaves["sample_size"].to_numpy())
        path_lengths[leaves["tree_id"], padded_leaf_ids] = (
            leaves["depth"] + depth_adjustment
        )
        return self.nodes.sparkSession.sparkContext.broadcast(
            (features, thresholds, path_lengths)
        )

    def raw_score(self, **overrides: Column) -> Column:
        """Return an anomaly score between 0 and 1; shorter mean path lengths score higher.

        ``overrides`` replaces the values of the named features. A forest fitted on at most one
        row returns the neutral score 0.5.
        """
        if self.sample_size <= 1:
            return F.lit(0.5)
        tables = self._tables
        normalizer = float(expected_path_length(np.array(self.sample_size)))

        @F.arrow_udf("double")
        def isolation_score(*columns: pa.Array) -> pa.Array:
            rows = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            return pa.array(np.exp2(-mean_leaf_value(rows, *tables.value) / normalizer))

        inputs = (overrides.get(name, F.col(name)) for name in self.features)
        return isolation_score(*(value.cast("double") for value in inputs))


def fit_trees(
    df: DataFrame,
    features: Sequence[str],
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Fit the trees in parallel on ``df``, which must have a unique ``event_id`` and no nulls."""
    seed, sample_size, features = settings.seed, settings.sample_size, list(features)
    node_schema = to_arrow_schema(FOREST_NODES)

    def fit_tree(candidates: pa.Table) -> pa.Table:
        tree_id = candidates["tree_id"][0].as_py()
        permuted = candidates.sort_by(
            [(name, "ascending") for name in ["_draw", *features]]
        )
        sample = np.column_stack(
            [permuted[name].to_numpy()[:sample_size] for name in features]
        )
        tree = grow_tree(sample, np.random.default_rng([seed, tree_id]))
        nodes = [
            (
                (tree_id, node, depth, None, None, None, None, size)
                if split is None
                else (
                    tree_id,
                    node,
                    depth,
                    features[split],
                    threshold,
                    2 * node + 1,
                    2 * node + 2,
                    size,
                )
            )
            for node, depth, split, threshold, size in tree
        ]
        return pa.table(list(map(list, zip(*nodes))), schema=node_schema)

    num_partitions = min(
        settings.trees, df.sparkSession.sparkContext.defaultParallelism
    )
    candidates = _sample_candidates(df, settings).select(
        "tree_id",
        F.xxhash64(F.lit(seed), "tree_id", "event_id").alias("_draw"),
        *(F.col(name).cast("double").alias(name) for name in features),
    )
    # Fitting is CPU-heavy on little data, so fix the partition count to prevent AQE coalescing.
    by_tree = candidates.repartition(num_partitions, "tree_id").groupBy("tree_id")
    return by_tree.applyInArrow(fit_tree, FOREST_NODES)


def _sample_candidates(df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Uniformly oversample candidate rows for each tree, in one pass and without a sort.

    Rows are hashed into small buckets, and each tree samples buckets at random. The selection is
    bounded by the settings, so it is broadcast and only the sampled rows are shuffled.
    """
    num_buckets = max(df.count() // _ROWS_PER_BUCKET, 1)
    target_rows = (math.sqrt(settings.sample_size) + _SAMPLING_MARGIN / 2) ** 2
    buckets_per_tree = min(num_buckets, math.ceil(target_rows / _ROWS_PER_BUCKET))
    rng = np.random.default_rng(settings.seed)
    bucket_ids = [
        rng.choice(num_buckets, buckets_per_tree, replace=False)
        for _ in range(settings.trees)
    ]
    tree_buckets = df.sparkSession.createDataFrame(
        pa.table(
            {"tree_id": np.arange(settings.trees, dtype=np.int32), "_cells": bucket_ids}
        )
    ).select("tree_id", F.explode("_cells").alias("_cell"))
    bucket = F.pmod(F.xxhash64(F.lit(settings.seed), "event_id"), F.lit(num_buckets))
    return df.withColumn("_cell", bucket).join(F.broadcast(tree_buckets), "_cell")
