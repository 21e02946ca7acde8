"""Tests for ranked lexical search against a brute-force reference implementation."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tallydesk.llm.best_positions import ImpactLists
from tallydesk.llm.lexical_search import RankingSettings, build_index, rank_documents
from tallydesk.llm.ragged import Ragged, lengths_to_offsets
from tests.llm.support import EDGE_CASE_DOCUMENTS, ascii_lower, to_multiset, table

NO_COMPETITORS = np.zeros(0, dtype=np.int64)


def impact_lists(impacts: np.ndarray) -> ImpactLists:
    """Build impact lists from a term-by-document matrix. Negative cells mean no posting."""
    term_ids, doc_ids = np.nonzero(impacts >= 0)
    offsets = lengths_to_offsets((impacts >= 0).sum(axis=1))
    return ImpactLists(
        Ragged(doc_ids, offsets), impacts[term_ids, doc_ids], impacts.shape[1]
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    arrays(np.int64, (4, 30), elements=st.integers(-3, 4), fill=st.nothing()),
    st.lists(st.integers(0, 3), unique=True),
    st.integers(1, 6),
    st.lists(st.integers(1, 9), max_size=6),
)
def test_top_k_matches_brute_force_including_ties(
    impacts, query_terms, k, competing_scores
):
    scores = np.maximum(impacts[query_terms], 0).sum(axis=0).tolist()
    threshold = sorted([*scores, *competing_scores, *[1] * k])[-k]
    expected = sorted(
        (-score, doc) for doc, score in enumerate(scores) if score >= threshold
    )[:k]
    hits = impact_lists(impacts).best(
        np.array(query_terms, int), k, np.array(competing_scores, int)
    )
    assert list(zip(-hits.scores, hits.docs)) == expected


def test_best_position_threshold_allows_early_termination():
    # After one sorted access per list, the last-read positions give a threshold of 30, above the
    # top score of 27. But random accesses have already covered the first three positions of
    # every list, and the remaining impacts are small.
    impacts = np.hstack([[[10, 9, 8], [8, 10, 9], [9, 8, 10]], np.ones((3, 500), int)])
    hits = impact_lists(impacts).best(np.arange(3), 1, NO_COMPETITORS)
    assert (hits.docs.tolist(), hits.scores.tolist(), hits.visited) == ([0], [27], 3)


def test_scores_from_earlier_shards_prune_search():
    lists = impact_lists(np.random.default_rng(0).integers(-3_000, 1_000, (3, 5_000)))
    baseline = lists.best(np.arange(3), 10, NO_COMPETITORS)
    assert (
        lists.best(np.arange(3), 10, np.full(10, 2_900)).visited < baseline.visited / 4
    )


def test_long_query_memory_is_bounded_by_posting_count():
    term_count = 8_000
    doc_count = 4_000
    rng = np.random.default_rng(1)
    doc_ids = np.concatenate(
        [np.sort(rng.choice(doc_count, 5, replace=False)) for _ in range(term_count)]
    )
    impacts = rng.integers(1, 1_000, len(doc_ids))
    lists = ImpactLists(
        Ragged(doc_ids, 5 * np.arange(term_count + 1)), impacts, doc_count
    )
    tracemalloc.start()
    try:
        hits = lists.best(np.arange(term_count), 10, NO_COMPETITORS)
        assert tracemalloc.get_traced_memory()[1] < 100 * len(doc_ids)
    finally:
        tracemalloc.stop()
    scores = np.bincount(doc_ids, impacts)
    assert hits.docs.tolist() == np.argsort(-scores, kind="stable")[:10].tolist()


def reference_ranking(docs: list[tuple], items: list[tuple], k: int) -> Counter:
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text)
        )

    doc_term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    doc_count = len(doc_term_freqs)
    total_length = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)

    def score(query_terms, tf):
        length_norm = 10 + 90 * tf.total() * doc_count // total_length
        return sum(
            math.floor(1000 * math.log((2 * doc_count + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
            for term in query_terms & tf.keys()
        )

    ranking = Counter()
    for item_id, text in items:
        scores = [
            (-score(set(tokenize(text)), tf), n is None, n or 0, n)
            for n, tf in doc_term_freqs
        ]
        for rank, (neg_score, *_, doc_id) in enumerate(sorted(scores)[:k], 1):
            ranking[item_id, rank, doc_id, -neg_score] += neg_score < 0
    return +ranking


@pytest.mark.parametrize(
    "options",
    [
        RankingSettings(),
        RankingSettings(3, shard_bytes=900, block_bytes=600),
        RankingSettings(900),
    ],
    ids=["standard", "many shards and blocks", "fewer documents than k"],
)
def test_ranking_matches_brute_force(spark, options):
    rng = random.Random(4)
    vocabulary = [f"w{n}" for n in range(150)] + ["W1", "É", "é", "a_b"]

    def sample_text(word_count):
        weights = [1 / (n % 150 + 1) for n in range(len(vocabulary))]
        return " ".join(rng.choices(vocabulary, weights, k=word_count))

    docs = [(n, sample_text(rng.randint(1, 80))) for n in range(-20, 250)]
    docs += [(n, docs[7][1]) for n in (*range(300, 340), None)] + EDGE_CASE_DOCUMENTS
    items = [(n, sample_text(rng.randint(1, 12))) for n in range(20)] + [
        (20, docs[7][1]),
        (21, "unknown"),
    ]
    items += [(n, text) for n, text in EDGE_CASE_DOCUMENTS if n != 906]
    index = build_index(table(spark, "documents", docs), options)
    result_df = rank_documents(index, table(spark, "benchmark", items), options)
    assert to_multiset(result_df) == reference_ranking(docs, items, options.k)


def test_term_in_every_document_scores_zero(spark):
    docs = [(n, "the " * 400_000 + "end" if n == 5 else "the") for n in range(600)]
    items = [(1, "The"), (2, "end")]
    indexes = [
        build_index(table(spark, "documents", batch)) for batch in (docs[:9], docs[9:])
    ]
    result_df = rank_documents(
        indexes[0].union(indexes[1]), table(spark, "benchmark", items)
    )
    assert to_multiset(result_df) == reference_ranking(docs, items, 10)
    assert to_multiset(result_df, "item_id", "doc_id") == {(2, 5): 1}


@pytest.mark.parametrize(
    ("texts", "query"), [([], "a"), ([None, "?"], "a"), (["a"], "?")]
)
def test_returns_no_hits_when_corpus_or_query_has_no_terms(spark, texts, query):
    index = build_index(table(spark, "documents", enumerate(texts)))
    assert (
        rank_documents(index, table(spark, "benchmark", [(1, query)])).collect() == []
    )
