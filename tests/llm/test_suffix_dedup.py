"""Tests for induced suffix sorting and byte-level deduplication against brute-force references."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallydesk.llm import queries, suffix_dedup
from tallydesk.llm.induced_sorting import permuted_lcp_array, suffix_array
from tallydesk.llm.suffix_dedup import SuffixSettings, cut_repeated_bytes
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    random_text,
    read_sample_rows,
    table,
)

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes)


def fibonacci_word(steps: int) -> bytes:
    """Return a Fibonacci word, a worst case for recursion depth in suffix sorting."""
    previous, current = b"b", b"a"
    for _ in range(steps):
        previous, current = current, current + previous
    return current


@settings(deadline=None, database=None)
@given(
    st.binary()
    | SMALL_ALPHABET_BYTES
    | st.builds(bytes.__mul__, SMALL_ALPHABET_BYTES, st.integers(2, 6))
)
@example(fibonacci_word(14))
@example(random.Random(0).randbytes(2_000) * 2)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda n: text[n:])
    suffixes = suffix_array(data)
    assert suffixes.tolist() == expected
    adjacent_pairs = zip([len(text), *expected], expected)
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in adjacent_pairs
    ]
    assert permuted_lcp_array(data, suffixes)[suffixes].tolist() == expected_lcp


def reference_dedup_spans(
    texts: list[str | None], window: int
) -> list[tuple[bytes, tuple]]:
    """Return each text's retained bytes and removed spans, computed by counting every window."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[n : n + window]
        for data in encoded_texts
        for n in range(len(data) - window + 1)
    )
    results = []
    for data in encoded_texts:
        duplicate_mask = bytearray(len(data))
        for n in range(len(data) - window + 1):
            if window_counts[data[n : n + window]] > 1:
                duplicate_mask[n : n + window] = b"x" * window
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (retained, tuple(run.span() for run in re.finditer(b"x+", duplicate_mask)))
        )
    return results


@pytest.mark.parametrize(
    "options",
    [
        SuffixSettings(),
        SuffixSettings(24, 5, shard_segments=6),
        SuffixSettings(9, 9, 500),
    ],
    ids=["standard", "crowded shards", "whole windows as anchors"],
)
def test_dedup_matches_brute_force(spark, options):
    rng, window = random.Random(2), options.window
    passage = random_text(rng, 120)
    long_text = random_text(rng, 12_000)
    texts = [
        f"{random_text(rng, 20)}{passage[n : n + window + n % 3 - 1]}#{n}"
        for n in range(0, 90, 2)
    ]
    texts += [
        passage,
        long_text,
        long_text[32_700:33_100],
        "ab" * 300,
        "y" * window,
        "z" * (window + 1),
    ]
    exact, short, split = (
        "".join(rng.choices("KLMNOPQRST", k=window)) for _ in range(3)
    )
    texts += [f"1{exact}2", f"3{exact}4{exact}", f"5{short[1:]}6", f"7{short[1:]}8"]
    texts += [
        split[:5],
        split[5:],
        split,
        f"é{passage[400:700]}ä",
        f"©{passage[400:700]}ö",
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_DOCUMENTS,
        *[(None, random_text(rng, 60))] * 9,
    ]

    expected = Counter()
    for (doc_id, text), (retained, spans) in zip(
        rows, reference_dedup_spans([text for _, text in rows], window)
    ):
        n_bytes = len((text or "").encode())
        decoded_text = text and retained.decode(errors="replace")
        expected[
            doc_id,
            decoded_text,
            "extra",
            n_bytes,
            n_bytes - len(retained),
            retained,
            spans,
        ] += 1
    actual = Counter(
        (
            r.row.doc_id,
            r.row.text,
            r.row.kept,
            r.n_bytes,
            r.n_removed,
            r.kept,
            tuple(r.spans),
        )
        for r in cut_repeated_bytes(table(spark, "documents", rows), options).collect()
    )
    assert actual == expected


def test_finds_duplicate_at_end_of_multi_megabyte_text(spark):
    long_text = random.Random(5).randbytes(3_000_000).hex()
    deduped_df = cut_repeated_bytes(
        table(spark, "documents", [(1, long_text), (2, f"<{long_text[-200:]}>")])
    )
    actual = {row.row.doc_id: row.spans for row in deduped_df.drop("kept").collect()}
    assert actual == {1: [(5_999_800, 6_000_000)], 2: [(1, 201)]}


def test_shuffles_only_candidate_duplicates_to_shards(spark, monkeypatch):
    rng = random.Random(3)
    shuffled_bytes = []
    original_search = suffix_dedup._search_shards
    line = random_text(rng, 20)
    duplicate_text = random_text(rng, 100)
    texts = [
        f"{random_text(rng, 60)}\n{line}\n{random_text(rng, 60)}" for _ in range(600)
    ] + [duplicate_text] * 600

    def search_spy(segments, options):
        shuffled_bytes.append(segments.selectExpr("sum(octet_length(data))").first()[0])
        return original_search(segments, options)

    monkeypatch.setattr(suffix_dedup, "_search_shards", search_spy)
    deduped_df = cut_repeated_bytes(table(spark, "documents", enumerate(texts)))
    assert to_multiset(deduped_df, "n_removed") == {
        (0,): 600,
        (len(duplicate_text),): 600,
    }
    assert sum(shuffled_bytes) < 0.05 * sum(map(len, texts))


def test_repeated_bytes_query_matches_reference_on_sample_documents(spark, data_dir):
    docs = read_sample_rows(data_dir, "documents")
    expected = Counter()
    for doc, (retained, spans) in zip(
        docs, reference_dedup_spans([doc["text"] for doc in docs], 200)
    ):
        n_bytes = len(doc["text"].encode())
        digest = hashlib.sha256(retained).hexdigest()
        expected[
            doc["doc_id"], n_bytes, n_bytes - len(retained), len(spans), digest
        ] += 1
    assert to_multiset(queries.repeated_bytes(spark, data_dir)) == expected
