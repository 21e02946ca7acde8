"""Test the language and toxicity classifiers on held-out data and against reference formulas."""

import math
import random
import re
import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydesk.llm import language, toxicity
from tallydesk.llm.ngrams import count_ngrams_in_slices
from tests.llm.support import EDGE_CASE_DOCUMENTS, to_multiset, random_text, table

# Synthetic languages with mostly overlapping alphabets, and made-up insults.
ALPHABETS = {"aa": "abcdefgh", "bb": "cdefghiü", "cc": "efghiüké"}
INSULTS = ["zorblat", "quuxwit", "snarvle"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, random_text(rng, 60, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(150)
    ]
    rows += [(n, text, None) for n, text in EDGE_CASE_DOCUMENTS] + [
        (1, None, "aa"),
        (2, "...", "dd"),
    ]
    return language.fit_language_model(table(spark, "documents", rows))


def predict(model, words: int, count: int):
    rng = random.Random(words)
    labels = np.array(list(ALPHABETS) * count)
    result = model.predict(
        pa.array([random_text(rng, words, ALPHABETS[lang]) for lang in labels])
    )
    lang, score, rejected = (column.to_numpy(False) for column in result.flatten())
    return lang == labels, score, rejected


def test_unseen_texts_are_identified_and_accepted(model):
    correct, score, rejected = predict(model, words=30, count=100)
    assert correct.all() and score.min() > 0.9 and not rejected.any()
    assert model.languages == list(ALPHABETS)


def test_scores_are_calibrated_and_rejection_improves_accuracy(model):
    correct, score, rejected = predict(model, words=1, count=1_000)
    assert correct.mean() < 0.95 and abs(score.mean() - correct.mean()) < 0.05
    assert correct[~rejected].mean() > 0.93 and correct[rejected].mean() < 0.8


@pytest.mark.parametrize("seed", [3, 7])
def test_mixed_language_training_data_does_not_cause_false_rejections(spark, seed):
    rng = random.Random(seed)
    rows = [
        (
            n,
            f"{random_text(rng, 50, letters)} {random_text(rng, 25 * (n % 3 == 0), ALPHABETS['aa'])}",
            lang,
        )
        for lang, letters in ALPHABETS.items()
        for n in range(150)
    ]
    noisy_model = language.fit_language_model(table(spark, "documents", rows))
    correct, _, rejected = predict(noisy_model, words=30, count=100)
    assert correct.all() and not rejected.any()


def test_language_prediction_uses_full_text_not_just_prefix(model):
    rng = random.Random(1)
    text = f"{random_text(rng, 3_000, ALPHABETS['aa'])} {random_text(rng, 30_000, ALPHABETS['cc'])}"
    assert model.predict(pa.array([text]))[0]["lang"].as_py() == "cc"


def test_texts_without_letters_are_undetermined_and_unknown_scripts_rejected(
    spark, model
):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "совсем другой язык " * 50), (2, "— 42 €")]
    docs = table(spark, "documents", rows)
    result = language.with_language(docs, model)
    assert result.columns == docs.columns
    for text, (lang, score, rejected) in result.select("text", "language").collect():
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in ALPHABETS and 0 < score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )
        assert rejected or (has_letter and "язык" not in text)


def test_without_labels_every_text_is_undetermined(spark):
    docs = table(spark, "documents", EDGE_CASE_DOCUMENTS)
    result = language.with_language(docs, language.fit_language_model(docs))
    assert to_multiset(result, "language.*") == {
        ("und", 0.0, True): len(EDGE_CASE_DOCUMENTS)
    }


def test_toxicity_is_learned_from_noisy_labels_and_detected_at_any_position(spark):
    rng = random.Random(2)

    def make_text(is_toxic):
        insults = rng.choices(INSULTS, k=2 * is_toxic)
        return " ".join(
            [
                random_text(rng, rng.randint(3, 80)),
                *insults,
                random_text(rng, rng.randint(0, 9)),
            ]
        )

    true_labels = [int(n % 8 == 0) for n in range(800)]
    rows = [(n, make_text(is_toxic)) for n, is_toxic in enumerate(true_labels)]
    toxic_suffix_text = " ".join(
        [random_text(rng, 10_000), *(make_text(True).upper() for _ in range(800))]
    )
    rows += [(800, toxic_suffix_text), *EDGE_CASE_DOCUMENTS]
    labels = [(n, true_labels[n] ^ (n % 97 == 1)) for n in range(600)]
    labels += [(8, 0), (9, None), (10, 7), (None, 1), (900, 0), (5_000, 1)]
    docs = table(spark, "documents", rows)
    labelled = toxicity.labelled_texts(docs, table(spark, "labels", labels))
    assert to_multiset(labelled)[rows[8][1], 1] == 1 and labelled.count() == 601

    result = toxicity.with_toxicity(
        docs, toxicity.fit_toxicity_model(labelled)
    ).collect()
    assert len(result) == len(rows) and all(0 <= row.toxicity <= 1 for row in result)
    flagged_ids = {row.doc_id for row in result if row.toxicity >= 0.5}
    mislabelled_ids = {n for n in range(1, 600, 97) if not true_labels[n]}
    assert flagged_ids - mislabelled_ids == set(range(0, 801, 8))
    assert len(flagged_ids & mislabelled_ids) < len(mislabelled_ids) / 2


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(903, 0), (904, 0)], 0.25)])
def test_toxicity_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = table(spark, "documents", EDGE_CASE_DOCUMENTS)
    labelled = toxicity.labelled_texts(docs, table(spark, "labels", labels))
    fitted = toxicity.fit_toxicity_model(labelled)
    assert fitted.score(pa.array(["", "One", None])) == pytest.approx([score] * 3)


def reference_normalize(text: str, keep_char) -> str:
    return re.sub(
        " +", " ", f" {''.join(c.lower()[0] if keep_char(c) else ' ' for c in text)} "
    )


def reference_bucket_counts(text: str, sizes, bits: int) -> Counter:
    """Count the n-grams of a normalized text per hash bucket."""
    counts = Counter()
    for ngram in (
        text[n : n + size] for size in sizes for n in range(len(text) - size + 1)
    ):
        hash_value = 1
        for character in ngram:
            hash_value = (hash_value ^ ord(character)) * 0x9E3779B1 % 2**32
        counts[hash_value >> 32 - bits] += 1
    return counts


def test_logits_are_the_mean_subword_embedding_times_the_output_weights(model):
    texts = ["Abc déf, hüü! ghi 42 abc", "k", "cab cab égé"]
    options = model.settings
    for text, logits in zip(texts, model.evidence(pa.array(texts))[0]):
        words = (
            reference_normalize(word, str.isalpha)
            for word in re.findall(r"[^\W\d]+", text)
        )
        counts = (
            reference_bucket_counts(word, options.subword_sizes, options.hash_bits)
            for word in words
        )
        vectors = [
            model.embeddings[:, bucket] for bucket in sum(counts, Counter()).elements()
        ]
        assert logits == pytest.approx(
            sum(vectors) / len(vectors) @ model.output, abs=1e-4
        )


def test_tie_resolves_to_first_language_and_is_rejected(model):
    uniform_model = replace(model, output=np.zeros_like(model.output))
    (prediction,) = uniform_model.predict(pa.array(["abc"])).to_pylist()
    assert prediction == {"lang": "aa", "score": pytest.approx(1 / 3), "rejected": True}


def test_log_count_ratios_and_scores_match_reference(spark):
    rng = random.Random(3)
    options = toxicity.ToxicitySettings()
    rows = [
        (f"{random_text(rng, 9)}, {INSULTS[n % 2] * y}", y)
        for n, y in enumerate([1, 0, 0] * 30)
    ]

    def featurize(text):
        normalized = reference_normalize(text, str.isalnum)
        counts = reference_bucket_counts(
            normalized, options.ngram_sizes, options.hash_bits
        ).items()
        scale = 1_000 / (len(normalized) + 500)
        return Counter(
            {b: round(256 * math.log(1 + n * scale)) / 256 for b, n in counts}
        )

    clean, toxic = (
        sum((featurize(t) for t, y in rows if y == label), Counter())
        for label in (0, 1)
    )
    expected = {}
    for bucket, total in (clean + toxic).items():
        class_stats = (clean[bucket], 60), (toxic[bucket], 30)
        if (
            2
            * sum(n * math.log(n / size / (total / 90)) for n, size in class_stats if n)
            > 10.83
        ):
            expected[bucket] = math.log(
                (3 * toxic[bucket] + 1) / (1.5 * clean[bucket] + 1)
            )
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    buckets, ratios, _ = toxicity._log_count_ratios(labelled, 60, 30, options)
    assert len(expected) > 30 and dict(zip(buckets.tolist(), ratios)) == pytest.approx(
        expected
    )

    fitted = toxicity.fit_toxicity_model(labelled)
    texts = ["You ZORBLAT!", "abc def", ""]
    weights = list(zip(fitted.buckets.tolist(), fitted.weights))
    logits = [
        fitted.bias + sum(w * featurize(text)[b] for b, w in weights) for text in texts
    ]
    assert fitted.score(pa.array(texts)) == pytest.approx(
        [1 / (1 + math.exp(-x)) for x in logits]
    )


@settings(deadline=None, database=None)
@given(st.text("ab É岚.\n", max_size=30), st.integers(1, 9))
def test_counts_ngrams_across_slice_boundaries(text, slice_size):
    normalized = reference_normalize(text, str.isalnum)
    counts, length = count_ngrams_in_slices(
        pa.array([text]), str.isalnum, (2, 5), 8, slice_size
    )
    assert +Counter(dict(enumerate(counts))) == reference_bucket_counts(
        normalized, (2, 5), 8
    )
    assert length == len(normalized)


def test_scores_full_20mb_text_with_bounded_memory():
    rng = np.random.default_rng(0)
    buckets = np.arange(0, 2**21, 50)
    weights = rng.normal(0, 0.1, len(buckets))
    fitted = toxicity.ToxicityModel(toxicity.ToxicitySettings(), buckets, weights, 0.0)
    chunk = random_text(random.Random(4), 80_000, "abcdé")
    assert (
        fitted.score(pa.array([chunk]))
        == fitted.score(pa.array([chunk, "beside another"]))[0]
    )
    long_text = pa.array([chunk * 35])
    tracemalloc.start()
    try:
        assert fitted.score(long_text) == pytest.approx(
            fitted.score(pa.array([chunk])), abs=0.01
        )
        assert long_text.nbytes > 20e6 and tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()
