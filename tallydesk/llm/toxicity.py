"""Toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning (2012). N-gram counts are log-scaled and length-normalized (Rennie et al.,
2003), since almost any n-gram can occur once in a long clean text. Spark aggregates these counts by
label over all labelled texts. A logistic regression on the counts, each scaled by its log-count
ratio, is then fitted on a bounded sample. Scoring is one pass over the corpus, without a shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.batches import broadcast, byte_slices, chunked_udf
from tallydesk.llm.bitmap import Bitmap
from tallydesk.llm.documents import bounded_sample, sanitize_text
from tallydesk.llm.ngrams import (
    count_ngrams_in_slices,
    normalize_characters,
    ngram_buckets,
)
from tallydesk.llm.packed_texts import pack_texts, unpack_texts
from tallydesk.llm.ragged import Ragged, run_offsets
from tallydesk.sources.scratch import materialize

_CHUNK_BYTES = 2**18
_BITS_PER_LABEL = 64
# Counts are normalized to this many characters, with half of it added to each length as smoothing.
_UNIT_LENGTH = 1_000
# Counts are rounded to multiples of this so that their sums are exact in any order.
_COUNT_STEP = 2.0**-8
# With millions of buckets, G statistics up to about this value occur by chance.
_G_STATISTIC_NOISE_FLOOR = 30
# Each task emits its partial sums as this many compressed bucket ranges.
_SUM_RANGES = 64


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The regression sample is capped at ``max_rows`` and ``max_bytes``.

    An n-gram is selected if the G statistic of its association with the label (Dunning, 1993)
    exceeds ``min_evidence`` and is among the ``max_features`` highest. ``smoothing`` is added to
    every count, and ``penalty`` is the L2 regularization strength.
    """

    max_rows: int = 20_000
    max_bytes: int = 16 * 2**20
    ngram_sizes: tuple[int, ...] = (4, 5, 6, 7)
    hash_bits: int = 21
    max_features: int = 50_000
    min_evidence: float = 10.83
    smoothing: float = 0.5
    penalty: float = 0.5
    iterations: int = 60


@dataclass(frozen=True)
class _SparseCounts:
    """A CSR matrix with one row per text: indices in ``columns`` and values in ``amounts``."""

    columns: Ragged
    amounts: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return replace(
            self.columns, values=self.amounts * weights.take(self.columns.values)
        ).sums()

    def column_sums(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        weighted = self.amounts * np.repeat(row_weights, self.columns.lengths)
        return np.bincount(self.columns.values, weighted, num_columns)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the selected hash ``buckets``. Weights include the log-count ratios."""

    settings: ToxicitySettings
    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def features(self, texts: pa.Array) -> _SparseCounts:
        """Return the n-gram counts of each text, with one column per selected bucket."""
        is_selected = np.zeros(2**self.settings.hash_bits + 1, dtype=bool)
        is_selected[self.buckets] = True
        counts = _count_ngrams(texts, self.settings, is_selected)
        feature_indices = np.searchsorted(self.buckets, counts.columns.values)
        return replace(counts, columns=replace(counts.columns, values=feature_indices))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(self.features(texts).times(self.weights) + self.bias)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``toxic`` for the documents labelled 0 or 1.

    Conflicting labels resolve to toxic, and null ids never match.
    """
    labels_by_doc = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id")
    resolved_labels = materialize(labels_by_doc.agg(F.max("toxic").alias("toxic")))
    # Most documents are unlabelled. Prefilter on a bitmap of labelled ids to avoid shuffling them.
    id_hash = F.xxhash64(F.col("doc_id").cast("long"))
    maybe_labelled = Bitmap.of(resolved_labels, id_hash, _BITS_PER_LABEL).test(
        docs.sparkSession, id_hash
    )
    packed = docs.filter(maybe_labelled).select(
        "doc_id", pack_texts(F.col("text")).alias("text")
    )
    labelled = packed.join(resolved_labels.hint("merge"), "doc_id")
    return labelled.select(unpack_texts(F.col("text")).alias("text"), "toxic")


def fit_toxicity_model(
    labelled: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model using only the ``text`` and ``toxic`` (0 or 1) columns.

    Rows with any other label are ignored, and null text is treated as empty. If no n-gram is
    discriminative, every text scores the smoothed fraction of toxic rows (0.5 for empty input).
    """
    train_df = labelled.filter(F.col("toxic").isin(0, 1))
    train_df = materialize(
        train_df.select(sanitize_text().alias("text"), F.col("toxic").cast("int"))
    )
    sample = bounded_sample(
        train_df, F.col("toxic"), settings.max_rows, settings.max_bytes
    )
    class_counts = np.zeros(2)
    class_counts[sample.labels] = sample.label_rows
    prior = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
    labels = np.array(sample.labels, dtype=int)[sample.classes]
    if len(set(labels)) < 2:
        return ToxicityModel(settings, np.zeros(0, dtype=int), np.zeros(0), prior)

    buckets, ratios, g_statistic = _log_count_ratios(
        train_df, *class_counts.tolist(), settings
    )
    model = ToxicityModel(settings, buckets, ratios, prior)
    features = [model.features(sample.texts[chunk]) for chunk in _slices(sample.texts)]
    # The sample is roughly class-balanced, so reweight it to the true class distribution.
    row_weights = (
        class_counts / class_counts.sum() * len(labels) / np.bincount(labels)
    )[labels]
    split_indices = np.cumsum([len(chunk.columns) for chunk in features])[:-1]
    # Regularize low-significance n-grams more strongly to avoid overfitting to label noise.
    penalties = settings.penalty * (1 + _G_STATISTIC_NOISE_FLOOR / g_statistic) ** 2

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        logits = (
            np.concatenate([chunk.times(weights * ratios) for chunk in features]) + bias
        )
        errors = (_sigmoid(logits) - labels) * row_weights
        grad = sum(
            chunk.column_sums(chunk_errors, len(weights))
            for chunk, chunk_errors in zip(
                features, np.split(errors, split_indices), strict=True
            )
        )
        loss = row_weights @ (np.logaddexp(0, logits) - labels * logits)
        return (
            loss + penalties @ weights**2 / 2,
            np.append(grad * ratios + penalties * weights, errors.sum()),
        )

    solution = _minimise_lbfgs(
        loss_and_grad, np.append(np.zeros(len(ratios)), prior), settings.iterations
    )
    return replace(model, weights=solution[:-1] * ratios, bias=float(solution[-1]))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Set ``output_col`` to the probability that each row's full ``text`` is toxic.

    Null or empty text is scored by the bias alone. Rows are scored independently, and other columns
    are preserved. Long texts are processed in slices, so memory use stays close to the text size.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def score_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.score(texts))

    return docs.withColumn(
        output_col, chunked_udf(score_toxicity, "double", _CHUNK_BYTES)(sanitize_text())
    )


def _slices(texts: pa.Array) -> Iterator[slice]:
    return byte_slices(texts, _CHUNK_BYTES)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _count_ngrams(
    texts: pa.Array, settings: ToxicitySettings, is_selected: np.ndarray | None = None
) -> _SparseCounts:
    """Return log-scaled n-gram counts per text and bucket, optionally for selected buckets only."""
    bits = settings.hash_bits
    sizes = settings.ngram_sizes
    if len(texts) == 1 and texts.nbytes > _CHUNK_BYTES:
        dense_counts, length = count_ngrams_in_slices(
            texts, str.isalnum, sizes, bits, _CHUNK_BYTES
        )
        nonzero = np.flatnonzero(
            dense_counts if is_selected is None else dense_counts * is_selected[:-1]
        )
        columns = Ragged(nonzero, np.array([0, len(nonzero)]))
        counts = dense_counts[nonzero]
        lengths = length
    else:
        characters = normalize_characters(texts, str.isalnum)
        buckets = ngram_buckets(characters, sizes, bits)
        lengths = characters.lengths
        mask = buckets < 2 ** bits if is_selected is None else is_selected.take(buckets)
        row_prefixes = (
            np.arange(len(texts) + 1, dtype=np.min_scalar_type(len(texts) << bits))
            << bits
        )
        keys = np.sort((buckets | np.repeat(row_prefixes[:-1], lengths))[mask])
        offsets = run_offsets(keys)
        keys = keys[offsets[:-1]]
        counts = np.diff(offsets)
        columns = Ragged(
            (keys & 2**bits - 1).astype(np.intp), np.searchsorted(keys, row_prefixes)
        )
    scale = np.repeat(_UNIT_LENGTH / (lengths + _UNIT_LENGTH / 2), columns.lengths)
    return _SparseCounts(
        columns, np.rint(np.log(1 + counts * scale) / _COUNT_STEP) * _COUNT_STEP
    )


def _sum_counts_by_bucket(df: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Sum the n-gram counts of ``clean`` and ``toxic`` texts for each non-empty ``bucket``.

    Each task processes one file split, so its work is bounded by the split size in bytes.
    """
    num_ranges = min(_SUM_RANGES, 2**settings.hash_bits)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 2**settings.hash_bits))
        compress = zstandard.ZstdCompressor(1).compress
        for batch in batches:
            for label, label_sums in enumerate(sums):
                texts = batch["text"].filter(batch["toxic"].to_numpy() == label)
                for chunk in _slices(texts):
                    counts = _count_ngrams(texts[chunk], settings)
                    np.add.at(label_sums, counts.columns.values, counts.amounts)
        for chunk, label_sums in enumerate(np.hsplit(sums, num_ranges)):
            # Byte-shuffle (lowest bytes first) so that the unused high bytes compress well.
            byte_planes = (
                (label_sums / _COUNT_STEP).astype("<i8").view(np.uint8).reshape(-1, 8).T
            )
            yield pa.record_batch(
                {"part": [chunk], "steps": [compress(byte_planes.tobytes())]}
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = (row for batch in batches for row in batch.to_pylist())
        for range_id, group in groupby(partial_sums, itemgetter("part")):
            buffers = (
                np.frombuffer(zstandard.decompress(partial["steps"]), np.uint8)
                for partial in group
            )
            scaled_sums = sum(
                buffer.reshape(8, -1).T.copy().view("<i8") for buffer in buffers
            )
            clean, toxic = scaled_sums.reshape(2, -1) * _COUNT_STEP
            nonzero = np.flatnonzero(clean + toxic)
            bucket = range_id * len(clean) + nonzero
            yield pa.record_batch(
                {"bucket": bucket, "clean": clean[nonzero], "toxic": toxic[nonzero]}
            )

    partial_sums = df.mapInArrow(compute_partial_sums, "part long, steps binary")
    sorted_df = partial_sums.repartition("part").sortWithinPartitions("part")
    return sorted_df.mapInArrow(
        merge_partial_sums, "bucket long, clean double, toxic double"
    )


def _log_count_ratios(
    df: DataFrame, num_clean: float, num_toxic: float, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the discriminative buckets (ascending), their log-count ratios and G statistics."""
    num_rows = num_clean + num_toxic
    mean = (F.col("clean") + F.col("toxic")) / num_rows
    g_statistic = 2 * sum(
        F.when(
            F.col(label) > 0, F.col(label) * F.log(F.col(label) / (class_count * mean))
        ).otherwise(0)
        for label, class_count in {"clean": num_clean, "toxic": num_toxic}.items()
    )
    top_features = (
        _sum_counts_by_bucket(df, settings)
        .withColumn("evidence", g_statistic)
        .filter(F.col("evidence") > settings.min_evidence)
        .orderBy(F.desc("evidence"), "bucket")
        .limit(settings.max_features)
        .toArrow()
        .sort_by("bucket")
    )
    # Smoothing is proportional to class size, so it favours neither class.
    smoothing_rate = 2 * settings.smoothing / num_rows
    bucket, clean, toxic, g_statistic = (
        column.to_numpy() for column in top_features.columns
    )
    return (
        bucket,
        np.log(
            (toxic / num_toxic + smoothing_rate) / (clean / num_clean + smoothing_rate)
        ),
        g_statistic,
    )


def _minimise_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimise a loss using limited-memory BFGS with a backtracking line search (Nocedal, 1980)."""
    loss, grad = loss_and_grad(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iterations):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (grad / (1 + abs(grad).sum()), grad)
        )
        direction = direction * (step @ grad_diff) / max(grad_diff @ grad_diff, 1e-300)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := loss_and_grad(params + direction))[0] > loss + 1e-4 * (
            grad @ direction
        ):
            direction = direction / 2
        if loss - trial[0] <= 1e-9 * loss:
            break
        history = [*history[-9:], (direction, trial[1] - grad)]
        params, (loss, grad) = params + direction, trial
    return params
