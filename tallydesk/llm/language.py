"""Language identification from averaged embeddings of hashed subwords (Joulin et al., 2017).

The model is trained with stochastic gradient descent (SGD) on a bounded sample, and its confidence
is calibrated on a holdout split of that sample. Full texts are then scored in a single pass over
the corpus, without a shuffle.
"""

from dataclasses import dataclass, replace
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.batches import broadcast, byte_slices, chunked_udf, to_struct_array
from tallydesk.llm.documents import bounded_sample, sanitize_text
from tallydesk.llm.ngrams import normalize_characters, ngram_buckets
from tallydesk.llm.ragged import Ragged, concat_ranges
from tallydesk.llm.words import Words, build_word_rule

UNDETERMINED = "und"
PREDICTION_SCHEMA = "struct<lang: string, score: double, rejected: boolean>"

_WORD_RULE = build_word_rule(
    (byte for byte in range(128) if not chr(byte).isalpha()), lower_case=True
)
_PASSAGES_PER_STEP = 32
_LONGEST_TRAINING_PASSAGE = 32
_CALIBRATION_PASSAGES = 2_000
_LONGEST_CALIBRATION_PASSAGE = 256
_CALIBRATION_STRIDE = 5
# Minimum, initial and maximum per-language rate of label noise (quotations) during calibration.
_LEAST_QUOTED = 1e-4
_FIRST_QUOTED = 0.05
_MOST_QUOTED = 0.5
_LABEL_NOISE_ITERATIONS = 20
# Fraction of labels assumed to be random during training. Overestimating it costs almost nothing.
_TRAINING_NOISE = 0.35


@dataclass(frozen=True)
class LanguageSettings:
    """Training and calibration settings for language identification.

    The sample is limited to ``max_rows`` labelled texts and ``max_bytes`` in total. ``precision``
    is the target precision on accepted short passages.
    """

    max_rows: int = 8_000
    max_bytes: int = 8 * 2**20
    subword_sizes: tuple[int, ...] = (1, 2, 3, 4)
    hash_bits: int = 18
    dimensions: int = 16
    steps: int = 1_000
    learning_rate: float = 4.0
    precision: float = 0.99
    seed: int = 0


@dataclass(frozen=True)
class _Subwords:
    """Hashed subword features for a batch of texts.

    ``texts`` holds each text's word ids, and each distinct word maps to columns of ``buckets``.
    ``void`` is the padding bucket.
    """

    texts: Ragged
    letters: Ragged
    buckets: np.ndarray
    void: int

    @classmethod
    def of(cls, texts: pa.Array, settings: LanguageSettings) -> Self:
        words = Words.split(texts, _WORD_RULE)
        word_ids, vocabulary = words.coded()
        letters = normalize_characters(vocabulary, str.isalpha)
        pad_bucket = 2**settings.hash_bits
        buckets = ngram_buckets(letters, settings.subword_sizes, settings.hash_bits)
        buckets[:, letters.offsets[:-1][letters.lengths == 1]] = pad_bucket
        return cls(
            Ragged(word_ids, words.offsets),
            letters,
            buckets.astype(np.intp),
            pad_bucket,
        )

    def totals(self, per_bucket: np.ndarray) -> np.ndarray:
        """Sum the ``per_bucket`` values over all subwords of each text."""
        per_word = replace(
            self.letters, values=per_bucket.take(self.buckets).sum(axis=0)
        ).sums()
        return replace(
            self.texts, values=per_word.astype(float).take(self.texts.values)
        ).sums()


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model whose size is bounded by the settings, regardless of corpus size.

    ``embeddings`` has one column per bucket, and ``familiar`` flags the buckets seen in training.
    Logits are scaled by ``sharpness * subwords ** growth``, since longer texts give more evidence.
    """

    settings: LanguageSettings
    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    familiar: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.5
    min_familiar_share: float = 0.0

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's raw logits, subword count and fraction of known subwords."""
        subwords = _Subwords.of(texts, self.settings)
        counts = subwords.totals(np.arange(subwords.void + 1) != subwords.void)
        scale = 1 / np.maximum(counts, 1)
        hidden = np.stack(
            [subwords.totals(dimension) * scale for dimension in self.embeddings], 1
        )
        return hidden @ self.output, counts, subwords.totals(self.familiar) * scale

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return a :data:`PREDICTION_SCHEMA` struct for each text."""
        logits, counts, known_ratio = self.evidence(texts)
        probs = _softmax(logits * (self.sharpness * counts**self.growth)[:, None])
        languages = np.where(
            counts > 0, np.take(self.languages, probs.argmax(1)), UNDETERMINED
        )
        scores = np.where(languages == UNDETERMINED, 0.0, probs.max(axis=1))
        rejected = (scores <= self.min_score) | (known_ratio < self.min_familiar_share)
        return to_struct_array(lang=languages, score=scores, rejected=rejected)


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a language classifier using only the ``text`` and ``lang`` columns.

    Rows with no language or no words are ignored, and duplicates count once. If no training data
    remains, the model labels every text as undetermined.
    """
    sample = bounded_sample(docs, F.col("lang"), settings.max_rows, settings.max_bytes)
    has_words = Words.split(sample.texts, _WORD_RULE).counts > 0
    if not has_words.any():
        zeros = np.zeros(2**settings.hash_bits + 1, dtype=np.float32)
        return LanguageModel(
            settings, [UNDETERMINED], zeros[None], np.zeros((1, 1)), zeros
        )
    label_ids, classes = np.unique(sample.classes[has_words], return_inverse=True)
    texts = sample.texts.filter(has_words)
    rng = np.random.default_rng(settings.seed)
    holdout = np.zeros(len(classes), dtype=bool)
    for language in range(len(label_ids)):
        holdout[
            np.flatnonzero(classes == language)[
                _CALIBRATION_STRIDE::_CALIBRATION_STRIDE
            ]
        ] = True

    subwords = _Subwords.of(texts.filter(~holdout), settings)
    embeddings, output = _train_sgd(subwords, classes[~holdout], settings, rng)
    # The output layer's rank is at most the number of languages, so drop the unused dimensions.
    basis, output = np.linalg.qr(output)
    known_buckets = np.zeros(subwords.void + 1, dtype=np.float32)
    known_buckets[subwords.buckets[subwords.buckets != subwords.void]] = 1
    languages = [sample.labels[label_id] for label_id in label_ids]
    model = LanguageModel(
        settings, languages, basis.T @ embeddings.T, output, known_buckets
    )
    return (
        _calibrate_model(model, texts.filter(holdout), classes[holdout], rng)
        if holdout.any()
        else model
    )


def with_language(
    docs: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Set ``output_col`` to a :data:`PREDICTION_SCHEMA` struct for each row's full ``text``.

    ``score`` is the calibrated probability that ``lang`` is correct, and ties go to the more
    frequent language. A text is ``rejected`` if its score is too low or too few of its subwords
    were seen in training, as with an unknown script. Null texts and texts without letters are
    undetermined, score 0 and are rejected. Rows are scored independently, and other columns pass
    through. A task needs about 20 times the size of its longest text in memory.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def identify_language(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    return docs.withColumn(
        output_col, chunked_udf(identify_language, PREDICTION_SCHEMA)(sanitize_text())
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _sample_passages(
    offsets: np.ndarray, count: int, max_length: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample random word spans and return their text indices, start offsets and lengths.

    Sampling favours short spans: they are the hard cases, which the model would not learn from
    full texts alone.
    """
    text_ids = rng.integers(len(offsets) - 1, size=count)
    word_counts = offsets[text_ids + 1] - offsets[text_ids]
    lengths = np.minimum((max_length ** rng.random(count)).astype(int), word_counts)
    return (
        text_ids,
        offsets[text_ids] + rng.integers(word_counts - lengths + 1),
        lengths,
    )


def _train_sgd(
    subwords: _Subwords,
    classes: np.ndarray,
    settings: LanguageSettings,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy over random passages, decaying the learning rate linearly to zero.

    Embeddings are zero-initialised, so unseen subwords favour no language. A passage may be a
    quotation in a different language from its text, so it is weighted by the probability that its
    label is correct. Otherwise the model would be underconfident on frequently quoted languages.
    """
    embedding_dim = settings.dimensions
    letters = subwords.letters
    embeddings = np.zeros((subwords.void + 1, embedding_dim), dtype=np.float32)
    output = rng.normal(
        0, embedding_dim**-0.5, (embedding_dim, classes.max() + 1)
    ).astype(np.float32)
    word_lengths = letters.lengths
    dim_indices = np.arange(embedding_dim)
    for step in range(settings.steps):
        text_ids, starts, lengths = _sample_passages(
            subwords.texts.offsets, _PASSAGES_PER_STEP, _LONGEST_TRAINING_PASSAGE, rng
        )
        word_ids = subwords.texts.values[concat_ranges(starts, lengths)]
        buckets = subwords.buckets[
            :, concat_ranges(letters.offsets[word_ids], word_lengths[word_ids])
        ]
        passage_ids = np.repeat(
            np.repeat(np.arange(len(text_ids)), lengths), word_lengths[word_ids]
        )
        counts = np.bincount(passage_ids, (buckets != subwords.void).sum(axis=0))
        pooling = np.zeros((len(text_ids), len(passage_ids)), dtype=np.float32)
        pooling[passage_ids, np.arange(len(passage_ids))] = (
            1 / np.maximum(counts, 1)[passage_ids]
        )

        hidden = pooling @ embeddings.take(buckets, axis=0).sum(axis=0)
        error = _softmax(hidden @ output)
        label_indices = np.arange(len(text_ids)), classes[text_ids]
        clean_probs = (1 - _TRAINING_NOISE) * error[label_indices]
        sample_weights = clean_probs / (clean_probs + _TRAINING_NOISE / output.shape[1])
        error[label_indices] -= 1
        error *= (
            sample_weights[:, None]
            * settings.learning_rate
            * (1 - step / settings.steps)
        )
        update = (pooling.T @ (error @ output.T)).ravel()
        output -= hidden.T @ error / len(text_ids) ** 2
        for row in buckets:
            np.subtract.at(
                embeddings.ravel(),
                (row[:, None] * embedding_dim + dim_indices).ravel(),
                update,
            )
        embeddings[subwords.void] = 0
    return embeddings, output


def _label_log_likelihood(probs: np.ndarray, labels: np.ndarray) -> float:
    """Return the log-likelihood of passage ``labels``, assuming quotations can have any label.

    Some languages are quoted far more than others, so this noise rate is estimated per language
    by expectation-maximisation.
    """
    num_languages = probs.shape[1]
    label_probs = probs[np.arange(len(labels)), labels]
    noise_rates = np.full(num_languages, _FIRST_QUOTED)
    for _ in range(_LABEL_NOISE_ITERATIONS):
        clean_probs = label_probs * (1 - noise_rates[labels])
        likelihoods = clean_probs + probs @ noise_rates / num_languages
        noisy_counts = (1 / likelihoods) @ probs * noise_rates / num_languages
        total_counts = noisy_counts + np.bincount(
            labels, clean_probs / likelihoods, num_languages
        )
        noise_rates = np.clip(
            noisy_counts / np.maximum(total_counts, 1), _LEAST_QUOTED, _MOST_QUOTED
        )
    return float(np.log(likelihoods).sum())


def _calibrate_model(
    model: LanguageModel, texts: pa.Array, classes: np.ndarray, rng: np.random.Generator
) -> LanguageModel:
    """Fit the temperature by maximum likelihood, then the lowest threshold meeting ``precision``.

    Texts quote other languages, so even unambiguous passages can be mislabelled. The noise rate is
    fitted too. Otherwise the noise would flatten all scores and cause valid texts to be rejected.
    """
    words = Words.split(texts, _WORD_RULE)
    text_ids, starts, lengths = _sample_passages(
        words.offsets, _CALIBRATION_PASSAGES, _LONGEST_CALIBRATION_PASSAGE, rng
    )
    passages = pa.array(words.phrases(starts, starts + lengths))
    labels = classes[text_ids]
    batch_results = [model.evidence(passages[rows]) for rows in byte_slices(passages)]
    logits, counts, known_ratio = map(np.concatenate, zip(*batch_results, strict=True))

    def compute_probs(scaling: tuple[float, float]) -> np.ndarray:
        return _softmax(logits * (scaling[0] * counts ** scaling[1])[:, None])

    param_grid = product(np.geomspace(1 / 16, 4, 25), np.linspace(0, 0.5, 6))
    best = max(
        param_grid,
        key=lambda scaling: _label_log_likelihood(compute_probs(scaling), labels),
    )
    # Long passages are almost always classified correctly and would mask errors on short ones.
    scores = np.sort(compute_probs(best).max(axis=1)[lengths <= np.median(lengths)])[
        ::-1
    ]
    expected_precision = np.cumsum(scores) / np.arange(1, len(scores) + 1)
    rejected_scores = scores[expected_precision < model.settings.precision]
    return replace(
        model,
        sharpness=float(best[0]),
        growth=float(best[1]),
        min_score=float(rejected_scores.max(initial=0.5)),
        min_familiar_share=float(np.quantile(known_ratio, 0.01)) / 2,
    )
