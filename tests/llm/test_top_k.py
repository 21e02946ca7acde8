"""Tests for top-k search against a brute-force baseline."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tallydesk.llm.top_k import (
    ImpactIndex,
    SearchSettings,
    build_index,
    quantise,
    search,
    top_k,
)
from tests.llm.support import to_multiset, table

COMPONENTS = st.integers(-3, 3) | st.integers(-(10**6), 10**6)


@settings(deadline=None, database=None)
@given(
    arrays(np.int64, (25, 4), elements=COMPONENTS),
    st.integers(1, 5),
    st.integers(1, 25),
)
def test_candidates_include_true_top_k_for_any_stop_threshold(
    matrix, k, stop_threshold
):
    query, vectors = matrix[0], matrix[1:]
    candidates, _ = ImpactIndex.of(vectors, levels=8).possible_members(
        query, k, stop_threshold
    )
    scores = vectors @ query
    assert set(np.flatnonzero(scores >= np.sort(scores)[-k])) <= set(candidates)


def test_query_with_close_neighbours_terminates_early():
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 128, (4_000, 64)).astype(np.int64)
    vectors[:20] = vectors[0] + rng.integers(-9, 9, (20, 64))
    candidates, postings_read = ImpactIndex.of(vectors, 64).possible_members(
        vectors[0], 10, 100
    )
    assert len(candidates) <= 100 and postings_read < 0.6 * vectors.size


def test_scores_from_earlier_shards_reduce_postings_read():
    vectors = np.random.default_rng(0).normal(0, 128, (4_000, 64)).astype(np.int64)
    index = ImpactIndex.of(vectors[1:], 64)
    query = vectors[0]
    _, baseline_reads = index.possible_members(query, 10, enough=100)
    _, reads_with_prior_scores = index.possible_members(
        query, 10, 100, [int(query @ query)] * 10
    )
    assert reads_with_prior_scores < 0.7 * baseline_reads


@pytest.mark.parametrize(
    "options",
    [
        SearchSettings(),
        SearchSettings(3, shard_bytes=1_500, block_bytes=999),
        SearchSettings(500),
    ],
    ids=["standard", "many shards and blocks", "fewer rows than k"],
)
def test_search_matches_brute_force(spark, options):
    rng = random.Random(1)
    valid_rows = [
        (n, [rng.randint(-8, 8) / 8 for _ in range(6)]) for n in range(-20, 200)
    ]
    valid_rows += [(n, valid_rows[20][1]) for n in range(300, 360)] + [
        valid_rows[20]
    ] * 3
    valid_rows += [(0, [1.0] * 6), (400, [0.0] * 6), (410, [])]
    valid_rows += [(420, [-(2.0**-20), 3.0]), (421, [5.0] * 9)]
    valid_rows += [
        (550, [1e9]),
        (551, [0.0, -(2.0**40)]),
        (552, [0.0] * 9 + [2.0**100]),
    ]
    invalid_rows = [
        (500, None),
        (510, [1.0, None]),
        (520, [math.nan]),
        (530, [math.inf]),
    ]
    invalid_rows += [(540, [-math.inf]), (None, [1.0] * 6)]

    quantised = [
        (n, tuple(math.floor(1024 * x) for x in vector)) for n, vector in valid_rows
    ]
    expected = Counter()
    for query_id, query in {row for row in quantised if row[0] % 10 == 0}:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in quantised
            if n != query_id
        ]
        for rank, (negated_score, n) in enumerate(sorted(scores)[: options.k], 1):
            expected[query_id, rank, n, -negated_score] += 1

    df = table(spark, "embeddings", valid_rows + invalid_rows)
    df = df.withColumn("vector", quantise("embedding"))
    assert to_multiset(top_k(df, df.filter("vec_id % 10 = 0"), options)) == expected


def test_large_magnitude_vectors_raise_only_when_returned_score_overflows(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [-(2.0**90), 0.0]), (100, [2e6, 1.0])]
    vectors_df = table(spark, "embeddings", rows).withColumn(
        "vector", quantise("embedding")
    )
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    assert sorted(to_multiset(search(index, queries_df, SearchSettings(k=2)))) == [
        (0, 1, 100, 2_097_152_000_000),
        (0, 2, 1, 524_288),
        (100, 1, 0, 2_097_152_000_000),
        (100, 2, 1, 1_048_577_048_576),
    ]
    with pytest.raises(Exception, match="score of 2 for query .* fits no long"):
        search(index, queries_df, SearchSettings(k=3))
