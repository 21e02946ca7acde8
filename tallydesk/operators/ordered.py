"""Skew-resistant running aggregates, ranks and as-of joins.

A window sends all rows of a key through one task, and adaptive query execution does not split it.
Here each hot key is range-partitioned into slices of roughly equal size, using split points
sampled from its own sort order. The window runs per slice, and the partial aggregates of the key's
other slices are merged in afterwards. The results are identical to those of a plain window.

The number of slices scales with cluster size rather than data volume. This bounds the size of the
sample, the split points and the slice totals, so the last two are safe to broadcast.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import partial, reduce
from operator import add
from typing import Literal, Self

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from tallydesk.operators.rows import union_by_name, with_bucket
from tallydesk.sources.scratch import materialize

# Keys with fewer rows than this setting are never split: the overhead would outweigh the gain.
HOT_KEY_ROWS_SETTING = "spark.tallydesk.minHotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000

_MIN_TASKS, _MAX_TASKS = 8, 8_192
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 16

_SLICE = "_slice"


class WindowFrame(Enum):
    """The rows of a window partition that an aggregate covers, relative to the current row."""

    THROUGH = auto()
    BEFORE = auto()
    AFTER = auto()
    ALL = auto()

    def window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        """Build the window spec for this frame."""
        partitioned = Window.partitionBy(*keys)
        if self is WindowFrame.ALL:
            return partitioned
        # Spark recomputes a shrinking frame for every row, so reverse the sort for following rows.
        ordered = partitioned.orderBy(
            *(map(F.desc, order) if self is WindowFrame.AFTER else order)
        )
        return ordered.rowsBetween(
            Window.unboundedPreceding, 0 if self is WindowFrame.THROUGH else -1
        )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame, with the function that merges its partial results."""

    value: Column
    span: WindowFrame
    aggregate: Callable[[str], Column]
    merge: Callable[[Sequence[Column]], Column]

    def over(self, window: WindowSpec, field: StructField) -> Column:
        """Aggregate ``field`` over ``window``."""
        return _restore_decimal_type(self.aggregate(field.name).over(window), field)


def _restore_decimal_type(result: Column, field: StructField) -> Column:
    """Cast a widened decimal back to its input type, so the next sum does not lose scale."""
    return (
        result.cast(field.dataType)
        if isinstance(field.dataType, DecimalType)
        else result
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _merge_partial_sums(partial_sums: Sequence[Column]) -> Column:
    return reduce(
        add, (F.coalesce(partial_sum, F.lit(0)) for partial_sum in partial_sums)
    )


def running_sum(
    value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Sum ``value`` over the frame, giving zero for an empty frame. Decimals keep their type."""
    return RunningAggregate(_to_column(value), frame, F.sum, _merge_partial_sums)


def running_min(
    value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Take the minimum non-null ``value`` over the frame."""
    return RunningAggregate(_to_column(value), frame, F.min, partial(reduce, F.least))


def running_max(
    value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Take the maximum non-null ``value`` over the frame."""
    return RunningAggregate(
        _to_column(value), frame, F.max, partial(reduce, F.greatest)
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned by ``keys`` and sorted by ``order``, ready for running aggregates.

    Each key belongs to only one of the ``parts``. Hot keys are isolated in a separate part with
    a slice column, so only they incur the overhead of skew handling.
    """

    keys: Sequence[str]
    order: Sequence[str]
    parts: Sequence[DataFrame]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sample_from: DataFrame | None = None,
    ) -> Self:
        """Detect keys that are too large for one task and split them into slices.

        This counts and samples ``df``, so it should be cheap to scan. If it is the result of an
        aggregation, pass that aggregation's input as ``sample_from``. Rows that tie on ``order``
        share a slice, so the last sort column should be nearly unique.
        """
        splits = _find_split_points(
            df if sample_from is None else sample_from, keys, order
        )
        if splits is None:
            return cls(keys, order, [df])
        unskewed_parts = [splits.joined_to(df, "left_anti")] if keys else []
        # Every running aggregate scans the sliced rows twice, so materialize them to filter once.
        sliced_df = (
            materialize(splits.slice(df, "inner"))
            if keys
            else splits.slice(df, "inner")
        )
        return cls(keys, order, [*unskewed_parts, sliced_df])

    @property
    def rows(self) -> DataFrame:
        """All rows, including every running aggregate added so far."""
        return union_by_name(*(part.drop(_SLICE) for part in self.parts))

    def reordered(
        self, transform: Callable[[DataFrame], DataFrame], order: Sequence[str]
    ) -> Self:
        """Project or filter the rows with ``transform`` and apply a new sort order.

        Unskewed keys keep their partitioning, so Spark re-sorts them without a shuffle.
        """
        parts = []
        for part in self.parts:
            result_df = transform(part.drop(_SLICE))
            if _SLICE in part.columns:
                materialized_df = materialize(result_df)
                splits = _find_split_points(materialized_df, self.keys, order)
                result_df = (
                    materialized_df
                    if splits is None
                    else splits.slice(materialized_df, "left")
                )
            parts.append(result_df)
        return replace(self, order=order, parts=parts)

    def with_running(self, **columns: RunningAggregate) -> Self:
        """Add one running aggregate column per keyword argument."""
        inputs = {name: agg.value for name, agg in columns.items()}
        parts = [
            self._aggregate(part.withColumns(inputs), columns) for part in self.parts
        ]
        return replace(self, parts=parts)

    def _aggregate(
        self, df: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Replace each of ``columns`` in one part with its running aggregate."""
        is_sliced = _SLICE in df.columns
        partition_cols = [*self.keys, _SLICE] if is_sliced else self.keys
        frames = {agg.span for agg in columns.values()}
        windows = {frame: frame.window(partition_cols, self.order) for frame in frames}
        result_df = df.withColumns(
            {
                name: agg.over(windows[agg.span], df.schema[name])
                for name, agg in columns.items()
            }
        )
        if is_sliced:
            other_slices_df = F.broadcast(self._other_slices(df, columns))
            result_df = result_df.join(
                other_slices_df, F.struct(*partition_cols) == F.col("_key"), "left"
            )
        merged_cols = {}
        for name, agg in columns.items():
            partials = (
                [F.col(name), F.col(f"_others.{name}")] if is_sliced else [F.col(name)]
            )
            merged_cols[name] = _restore_decimal_type(
                agg.merge(partials), df.schema[name]
            )
        return result_df.withColumns(merged_cols).drop("_key", "_others")

    def _other_slices(
        self, df: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each slice, compute each aggregate over the key's other slices within its frame."""
        group_cols = [*self.keys, _SLICE]
        totals_df = df.groupBy(*group_cols).agg(
            *(agg.aggregate(name).alias(name) for name, agg in columns.items())
        )
        preceding, following = (
            frame.window(self.keys, [_SLICE])
            for frame in (WindowFrame.BEFORE, WindowFrame.AFTER)
        )
        windows = {
            WindowFrame.THROUGH: [preceding],
            WindowFrame.BEFORE: [preceding],
            WindowFrame.AFTER: [following],
            WindowFrame.ALL: [preceding, following],
        }
        partials = [
            agg.merge(
                [agg.over(window, df.schema[name]) for window in windows[agg.span]]
            ).alias(name)
            for name, agg in columns.items()
        ]
        return totals_df.select(
            F.struct(*group_cols).alias("_key"), F.struct(*partials).alias("_others")
        )


@dataclass(frozen=True)
class _SplitPoints:
    """Slice boundaries of hot keys: ``points`` holds a sorted ``_cuts`` array per ``_key``."""

    keys: Sequence[str]
    order: Sequence[str]
    points: DataFrame
    most_per_key: int

    def joined_to(self, df: DataFrame, how: str) -> DataFrame:
        """Join each row to its key's split points. Key matching is null-safe, as in a window."""
        if not self.keys:
            return df.withColumn("_cuts", self.points.scalar())
        return df.join(
            F.broadcast(self.points), F.struct(*self.keys) == F.col("_key"), how
        )

    def slice(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df`` to the split points and assign each resulting row its slice index."""
        joined_df = self.joined_to(df, how)
        sort_key = F.struct(*self.order)
        sliced_df = with_bucket(joined_df, _SLICE, sort_key, "_cuts", self.most_per_key)
        return sliced_df.drop("_key", "_cuts")


def _get_hot_key_threshold(
    spark: SparkSession, total_rows: int, has_keys: bool
) -> float:
    """Return the row count above which a key is hot. A global sort ignores the configured minimum."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(
        max(num_partitions, spark.sparkContext.defaultParallelism, _MIN_TASKS),
        _MAX_TASKS,
    )
    min_rows = (
        int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
        if has_keys
        else 1
    )
    return max(total_rows / num_tasks, min_rows)


def _find_split_points(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> _SplitPoints | None:
    """Sample ``df`` to find hot keys and their split points. Return None if no key is hot.

    The points are collected to the driver and reused as constants, so that a retried task
    assigns every row to the same slice.
    """
    total_rows = df.count()
    rows_per_task = _get_hot_key_threshold(df.sparkSession, total_rows, bool(keys))
    if total_rows <= rows_per_task:
        return None
    fraction = min(_SLICES_PER_TASK * _SAMPLES_PER_SLICE / rows_per_task, 1.0)
    stride = math.ceil(fraction * rows_per_task / _SLICES_PER_TASK)
    group_cols = [F.struct(*keys).alias("_key")] if keys else []
    splits_df = (
        df.select(*keys, *order)
        .sample(fraction=fraction, seed=0)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts"))
        .filter(F.size("_cuts") > fraction * rows_per_task)
        .withColumn(
            "_cuts", F.expr(f"filter(_cuts, (point, i) -> i > 0 AND i % {stride} = 0)")
        )
    )
    arrow_table = splits_df.toArrow()
    if arrow_table.num_rows == 0:
        return None
    points_df = df.sparkSession.createDataFrame(arrow_table, splits_df.schema)
    return _SplitPoints(
        keys,
        order,
        points_df,
        pc.max(pc.list_value_length(arrow_table["_cuts"])).as_py(),
    )


def with_rank(df: DataFrame, name: str, score_col: str, tiebreak_col: str) -> DataFrame:
    """Rank materialized rows from 1, by descending ``score_col`` and then by ``tiebreak_col``."""
    keyed_df = df.withColumn("_descending", -F.col(score_col))
    ordered = OrderedRows.of(keyed_df, [], ["_descending", tiebreak_col])
    return ordered.with_running(**{name: running_sum(F.lit(1))}).rows.drop(
        "_descending"
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    at: Column,
    match: Sequence[str],
    name: str,
    direction: Literal["backward", "forward"] = "backward",
) -> DataFrame:
    """Join each left row to the nearest right row with the same key, added as the struct ``name``.

    ``match`` lists the right columns to return. The first is compared with the left row's ``at``,
    and the others break ties. Backward takes the last row at or before ``at``, forward the first
    at or after it. Both sides are unioned and sorted, which avoids a many-to-many join.
    """
    candidates_df = right.select(
        *keys,
        F.col(match[0]).alias("_at"),
        F.lit(-1 if direction == "backward" else 1).alias("_side"),
        F.xxhash64(*match).alias("_spread"),
        F.struct(*match).alias(name),
    )
    probe_df = left.withColumns(
        {"_at": at, "_side": F.lit(0), "_spread": F.xxhash64(*left.columns)}
    )
    nearest = (
        running_max(name)
        if direction == "backward"
        else running_min(name, WindowFrame.AFTER)
    )
    ordered = OrderedRows.of(
        union_by_name(probe_df, candidates_df), keys, ["_at", "_side", "_spread"]
    )
    matched_df = ordered.with_running(**{name: nearest}).rows
    return matched_df.filter("_side = 0").select(*left.columns, name)
