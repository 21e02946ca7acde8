"""Tests for sliced running aggregates, ranks, as-of joins and exact quantiles against Python."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallydesk.operators import quantiles
from tallydesk.operators.ordered import (
    OrderedRows,
    WindowFrame,
    as_of_join,
    running_max,
    running_min,
    running_sum,
    with_rank,
)
from tallydesk.schemas import DOUBLE, LONG, STRING, record
from tests.support import make_df, values

ROW_SCHEMA = record(key=STRING, time=LONG, id=LONG, value=LONG)


def random_rows(seed, count=400):
    rng = random.Random(seed)
    keys = ["hot"] * 5 + [None] * 3 + ["a", "b", "c"]
    return [
        (
            rng.choice(keys),
            rng.choice([5, rng.randrange(40)]),
            n,
            rng.choice([None, n % 17 - 8]),
        )
        for n in range(count)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("span", WindowFrame)
def test_sliced_aggregates_match_unsliced_window(spark, hot_keys, keys, span):
    rows = random_rows(1)
    expected = []
    for row in rows:
        group = sorted(
            (r for r in rows if not keys or r[0] == row[0]), key=lambda r: r[1:3]
        )
        row_index = group.index(row)
        frame_rows = {
            WindowFrame.THROUGH: group[: row_index + 1],
            WindowFrame.BEFORE: group[:row_index],
            WindowFrame.AFTER: group[row_index + 1 :],
            WindowFrame.ALL: group,
        }[span]
        frame_values = [r[3] for r in frame_rows if r[3] is not None]
        expected.append(
            (
                row[2],
                sum(frame_values),
                min(frame_values, default=None),
                max(frame_values, default=None),
            )
        )

    ordered = OrderedRows.of(
        make_df(spark, rows, ROW_SCHEMA), keys, ["time", "id"]
    ).with_running(
        total=running_sum("value", span),
        least=running_min("value", span),
        most=running_max("value", span),
    )
    assert "_slice" in ordered.parts[-1].columns
    assert values(ordered.rows, "id", "total", "least", "most") == expected


def test_hot_key_with_identical_timestamps_is_sliced_evenly(spark):
    key_expr = "IF(id % 3 = 0, -1, id DIV 30) AS key"
    df = spark.range(600_000).selectExpr(key_expr, "0 AS time", "id")
    regular_df, hot_df = OrderedRows.of(df, ["key"], ["time", "id"]).parts
    slice_sizes = values(hot_df.groupBy("_slice").count(), "count")
    assert sum(slice_sizes) == 200_000 and regular_df.count() == 400_000
    assert max(slice_sizes) < 600_000 / 16


def test_slicing_scales_to_many_shuffle_partitions(spark, hot_keys):
    spark.conf.set("spark.sql.shuffle.partitions", "8000")
    try:
        df = spark.range(100_000, numPartitions=2).selectExpr("id % 2 AS key", "id")
        ordered = OrderedRows.of(df, ["key"], ["id"]).with_running(
            n=running_sum(F.lit(1))
        )
        assert ordered.parts[-1].select("_slice").distinct().count() > 2**14
        assert ordered.rows.filter("n = id DIV 2 + 1").count() == 100_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_input_without_hot_keys_is_not_sliced(spark):
    df = spark.range(200_000).selectExpr("id % 1000 AS key", "id")
    assert OrderedRows.of(df, ["key"], ["id"]).parts == [df]


def test_rank_has_no_gaps_and_breaks_ties(spark):
    rows = random_rows(2)
    ranked_df = with_rank(make_df(spark, rows, ROW_SCHEMA), "rank", "time", "id")
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))
    assert values(ranked_df, "rank", "id") == [
        (n, row[2]) for n, row in enumerate(sorted_rows, 1)
    ]


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_as_of_join_finds_the_nearest_row(spark, hot_keys, direction):
    left = random_rows(3)
    right = random_rows(4, count=40)
    expected = []
    for key, time, row_id, _ in left:
        candidates = [(t, i) for k, t, i, _ in right if k == key]
        if direction == "backward":
            nearest = max((c for c in candidates if c[0] <= time), default=None)
        else:
            nearest = min((c for c in candidates if c[0] >= time), default=None)
        expected.append((row_id, nearest and nearest[1]))

    input_dfs = make_df(spark, left, ROW_SCHEMA), make_df(spark, right, ROW_SCHEMA)
    joined_df = as_of_join(
        *input_dfs, ["key"], F.col("time"), ["time", "id"], "match", direction
    )
    assert values(joined_df, "id", "match.id") == expected


FRACTIONS = [Fraction(0), Fraction(1, 2), Fraction(988, 1000), Fraction(1)]


def compute_quantiles(spark, numbers, fractions=tuple(FRACTIONS)):
    df = make_df(spark, [(number,) for number in numbers], record(x=DOUBLE))
    return quantiles.compute_exact_quantiles(df, "x", fractions)


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.random(),
        lambda rng: rng.choice([0.5, 0.5, rng.random()]),
        lambda rng: math.exp(rng.uniform(-300, 300)),
    ],
    ids=["uniform", "mostly tied", "all magnitudes"],
)
@pytest.mark.parametrize("coarse", [False, True])
def test_quantiles_are_exact_even_with_multiple_search_passes(
    spark, monkeypatch, draw, coarse
):
    if coarse:
        monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", 20)
        monkeypatch.setattr(quantiles, "CELLS_PER_BRACKET", 3)
    rng = random.Random(5)
    numbers = [draw(rng) for _ in range(20_000)]
    expected = np.quantile(numbers, [float(fraction) for fraction in FRACTIONS])
    assert compute_quantiles(spark, numbers) == pytest.approx(expected, rel=1e-9, abs=0)


def test_quantiles_ignore_null_and_nan_and_handle_infinity(spark):
    assert compute_quantiles(spark, [None, math.nan]) == [None] * 4
    assert compute_quantiles(spark, [None, 3.0, math.nan]) == [3.0] * 4
    numbers_with_inf = [-math.inf, 1.0, 2.0, math.inf]
    assert compute_quantiles(spark, numbers_with_inf) == [
        -math.inf,
        1.5,
        math.inf,
        math.inf,
    ]
