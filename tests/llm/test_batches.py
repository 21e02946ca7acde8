"""Test the array helpers against pure Python reference implementations."""

from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallydesk.llm.batches import bounded_slices, group_batches_by_key
from tallydesk.llm.documents import bounded_sample
from tallydesk.llm.ngrams import normalize_characters, ngram_buckets
from tallydesk.llm.words import WHITE_SPACE, Words, sliding_argmin, build_word_rule
from tests.llm.support import ascii_lower, split_words, table

TEXTS = st.lists(
    st.none() | st.text("aB é\n\t岚\x00", max_size=30), min_size=1, max_size=6
)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(TEXTS)
def test_word_split_matches_regex_and_hashes_do_not_collide(texts):
    words = Words.split(
        pa.array(["skipped", *texts])[1:], build_word_rule(WHITE_SPACE, lower_case=True)
    )
    expected = [split_words(ascii_lower(text)) for text in texts]
    flat = [word.encode() for doc in expected for word in doc]
    indices = np.arange(words.offsets[-1])
    assert words.counts.tolist() == list(map(len, expected))
    assert words.phrases(indices, indices + 1) == flat
    bigrams = list(zip(flat, flat[1:]))
    hashes = words.gram_hashes(2).tolist()
    assert (
        len(set(bigrams))
        == len(set(hashes))
        == len(set(zip(bigrams, hashes, strict=True)))
    )


@no_deadline
@given(TEXTS)
def test_ngrams_are_independent_of_other_texts_in_batch(texts):
    def compute_buckets(batch):
        characters = normalize_characters(pa.array(batch, pa.string()), str.isalpha)
        return ngram_buckets(characters, (1, 4), 20)

    assert np.array_equal(
        compute_buckets(texts), np.hstack([compute_buckets([text]) for text in texts])
    )


@no_deadline
@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 12))
def test_sliding_argmin_returns_leftmost_minimum(numbers, width):
    result = sliding_argmin(np.array(numbers, dtype=np.uint64) << 40, width)
    windows = [numbers[n : n + width] for n in range(len(numbers) - width + 1)]
    assert result.tolist() == [
        n + window.index(min(window)) for n, window in enumerate(windows)
    ]


@no_deadline
@given(st.lists(st.integers(-3, 3), max_size=40), st.integers(1, 7), st.integers(1, 9))
def test_group_batches_by_key_limits_rows_and_flags_complete_groups(
    keys, batch_rows, max_rows
):
    keys.sort()
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    runs = [
        (rows["key"].to_pylist(), complete)
        for rows, complete in group_batches_by_key(batches, "key", max_rows)
    ]
    assert [key for run, _ in runs for key in run] == keys
    for run, complete in runs:
        assert 0 < len(run) <= max_rows
        assert all(
            complete == (len(list(group)) == keys.count(key))
            for key, group in groupby(run)
        )


def test_slices_stay_within_the_limit_unless_one_item_exceeds_it():
    slices = bounded_slices(np.array([0, 4, 6, 30, 0, 9, 2]), 10)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_sample_is_bounded_balanced_deduplicated_and_independent_of_partitioning(spark):
    rows = [(n, f"common text {n}", "en") for n in range(900)]
    rows += [(n, f"rare text {n}", "is") for n in range(40)] + [(0, "copy", "is")] * 500
    docs = table(spark, "documents", [*rows, (1, None, "en"), (2, "unlabelled", None)])
    sample = bounded_sample(docs, F.col("lang"), max_rows=40, max_bytes=10_000)
    texts = sample.texts.to_pylist()
    assert len(set(texts)) == len(texts) <= 40 and min(np.bincount(sample.classes)) > 10
    assert (sample.labels, sample.label_rows.tolist()) == (["en", "is"], [900, 540])
    assert (
        bounded_sample(docs.coalesce(1), F.col("lang"), 40, 10_000).texts.to_pylist()
        == texts
    )
    assert (
        0
        < sum(map(len, bounded_sample(docs, F.col("lang"), 40, 90).texts.to_pylist()))
        <= 90
    )
