"""Exact quantiles of a large column, without sorting or shuffling it.

Spark's ``percentile`` collects every distinct value in one task. Here a sketch brackets each target
rank, an exact histogram is built with fine bins only inside the brackets, and the search recurses
into the bins that contain the ranks. Each pass shrinks the search space at least a thousandfold.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.numbers import is_number

SKETCH_ACCURACY = 5_000
CELLS_PER_BRACKET = 2_048


class _HistogramBin(NamedTuple):
    """A contiguous range of values and its row count."""

    low: float
    high: float
    rows: int


def compute_exact_quantiles(
    rows: DataFrame, column: str, probabilities: Sequence[Fraction]
) -> list[float | None]:
    """Return linearly interpolated quantiles of ``column``, ignoring null and NaN; None if empty."""
    values = rows.select(F.col(column).alias("value")).filter(is_number(F.col("value")))
    bins = _build_histogram(values, probabilities)
    if not bins:
        return [None] * len(probabilities)
    max_rank = sum(b.rows for b in bins) - 1
    positions = [probability * max_rank for probability in probabilities]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    by_rank = _get_values_at_ranks(values, bins, ranks)
    return [
        _interpolate(by_rank[math.floor(p)], by_rank[math.ceil(p)], float(p % 1))
        for p in positions
    ]


def _interpolate(lower: float, upper: float, part: float) -> float:
    return lower if lower in (upper, -math.inf) else lower + part * (upper - lower)


def _build_histogram(
    values: DataFrame, probabilities: Sequence[Fraction]
) -> list[_HistogramBin]:
    """Group all values into a bounded number of sorted bins, finest around ``probabilities``."""
    margin = 2 / SKETCH_ACCURACY
    bounds = [
        bound
        for q in probabilities
        for bound in (max(q - margin, 0.0), min(q + margin, 1.0))
    ]
    ((edges,),) = values.agg(
        F.percentile_approx("value", bounds, SKETCH_ACCURACY)
    ).collect()
    if edges is None:
        return []
    value = F.col("value")
    # Bracket endpoints get their own bins, so heavily duplicated values cannot stall the search.
    bin_ids = [
        F.when(value < low, -1)
        .when(value == low, -2)
        .when(value == high, -3)
        .when(value > high, -4)
        .otherwise(F.width_bucket(value, F.lit(low), F.lit(high), CELLS_PER_BRACKET))
        for low, high in zip(edges[::2], edges[1::2], strict=True)
    ]
    histogram_df = values.groupBy(*bin_ids).agg(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.count("*").alias("rows"),
    )
    return sorted(
        _HistogramBin(*row)
        for row in histogram_df.select(*_HistogramBin._fields).collect()
    )


def _get_values_at_ranks(
    values: DataFrame, bins: Sequence[_HistogramBin], ranks: set[int]
) -> dict[int, float]:
    """Map each zero-based rank to the value at that position in ascending order."""
    resolved, unresolved_bins, adjusted_ranks = {}, [], {}
    first_rank = 0
    for bin_ in bins:
        last_rank = first_rank + bin_.rows - 1
        bin_ranks = [rank for rank in ranks if first_rank <= rank <= last_rank]
        if bin_.low == bin_.high or all(
            rank in (first_rank, last_rank) for rank in bin_ranks
        ):
            resolved |= {
                rank: bin_.low if rank == first_rank else bin_.high
                for rank in bin_ranks
            }
        else:
            offset = first_rank - sum(b.rows for b in unresolved_bins)
            adjusted_ranks |= {rank: rank - offset for rank in bin_ranks}
            unresolved_bins.append(bin_)
        first_rank = last_rank + 1
    if not unresolved_bins:
        return resolved

    predicates = (F.col("value").between(b.low, b.high) for b in unresolved_bins)
    remaining_df = values.filter(reduce(or_, predicates))
    row_count = sum(b.rows for b in unresolved_bins)
    target_ranks = set(adjusted_ranks.values())
    refined_bins = _build_histogram(
        remaining_df, [Fraction(rank, row_count - 1) for rank in target_ranks]
    )
    by_rank = _get_values_at_ranks(remaining_df, refined_bins, target_ranks)
    return resolved | {
        rank: by_rank[adjusted] for rank, adjusted in adjusted_ranks.items()
    }
