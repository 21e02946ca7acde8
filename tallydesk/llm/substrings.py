"""Exact substring deduplication using super-k-mer partitioning (Li et al., 2013).

A window's minimiser is its word n-gram with the smallest hash. Consecutive windows with the same
minimiser are compressed into one segment (a "parcel") and shuffled to that minimiser's bucket.
Equal windows have equal minimisers, so they land in the same bucket, and sorting its windows by
their words finds every duplicate. Hashes are used only for partitioning, never to test equality.

Three measures limit bucket skew. Phrases common to many texts have the lowest priority as
minimisers. Duplicate segments within a batch are resolved map-side, and only one copy is shuffled.
A bucket that is still too large is counted in chunks, whose distinct windows are repartitioned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallydesk.llm.batches import (
    broadcast,
    chunked_udf,
    chunks,
    group_batches_by_key,
    to_struct_array,
)
from tallydesk.llm.documents import bounded_sample, document_key, with_document_key
from tallydesk.llm.ragged import lengths_to_offsets, run_offsets
from tallydesk.llm.words import WHITE_SPACE, Words, sliding_argmin, build_word_rule
from tallydesk.operators.rows import union_by_name, with_column_evaluated_once
from tallydesk.sources.scratch import materialize

_WORD_RULE = build_word_rule(WHITE_SPACE, lower_case=False)
_IS_WHITESPACE = np.isin(np.arange(256), list(WHITE_SPACE))

# Each row covers ``windows`` consecutive windows of a document, starting at word ``first``. If
# ``packed`` is set, the segment has yet to be counted; if null, its windows are known duplicates.
_SEGMENT_SCHEMA = (
    "bucket long, doc_id long, text_hash long, first long, windows long, packed binary"
)
_DEDUP_RESULT_SCHEMA = "struct<text: binary, n_words: long, n_removed: long>"

_SAMPLE_ROWS, _SAMPLE_BYTES = 4_000, 4 * 2**20
_COMMON_FROM, _COMMON_SLOTS = 4, 2**20
_DICTIONARY_BYTES = 2**16
_DICTIONARY_PARCELS = 4_000
_PACKING_LEVEL, _TYPICAL_PARCEL_BYTES = 5, 400
_MAGICLESS_FORMAT = zstandard.FORMAT_ZSTD1_MAGICLESS


@dataclass(frozen=True)
class SubstringSettings:
    """Settings for exact substring deduplication.

    A passage is repeated if it contains ``window`` consecutive words that also occur elsewhere.

    The other settings affect only the execution plan, never the result: minimisers are
    ``minimiser`` words long, and a task counts at most ``max_parcels`` segments at a time.
    """

    window: int = 35
    minimiser: int = 5
    max_parcels: int = 8_192


def remove_repeated_passages(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Remove every word covered by a repeated window, in all occurrences of that window.

    Words are split on ASCII whitespace and compared exactly. A window is repeated if its words
    also occur at any other position in the original input, including in the same row. A duplicated
    row therefore loses all of its windows, whether or not it has an id.

    For each row of ``docs``, returns a ``row`` struct with the remaining ``text``, plus ``n_words``
    and ``n_removed``. A word is removed with its trailing whitespace, and everything else is
    preserved. Null texts and texts shorter than a window are unchanged. Empty input gives empty
    output. A task needs memory of about twenty times the size of its longest text.
    """

    def compress_texts(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor().compress
        return pa.array(
            [text and compress(text) for text in texts.to_numpy(False)], pa.binary()
        )

    def remove_passages(compressed: pa.Array, repeats: pa.Array) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        texts = [text and decompress(text) for text in compressed.to_numpy(False)]
        n_words = Words.split(pa.array(texts, pa.binary()), _WORD_RULE).counts
        n_removed = np.zeros_like(n_words)
        for row_idx, runs in enumerate(repeats.to_pylist()):
            if runs:
                texts[row_idx], n_removed[row_idx] = _remove_windows(
                    texts[row_idx], runs, settings.window
                )
        return to_struct_array(
            text=pa.array(texts, pa.binary()), n_words=n_words, n_removed=n_removed
        )

    runs = find_repeated_windows(docs, settings).groupBy("key")
    repeats = materialize(
        runs.agg(F.collect_set(F.array("first", "windows")).alias("repeats"))
    )
    # Compress texts before the join, to a little over half the size the shuffle codec achieves.
    row = F.col("row")
    compressed = chunked_udf(compress_texts, "binary")(F.col("row.text").cast("binary"))
    # Each Python UDF in a task occupies a worker. So avoid a broadcast join, which would put both
    # UDFs in one task, and keep downstream filters from evaluating the second UDF again.
    joined = with_document_key(docs).withColumn(
        "row", row.withField("text", compressed)
    )
    joined = joined.join(repeats.hint("merge"), "key", "left").select("row", "repeats")
    deduped = with_column_evaluated_once(
        joined,
        "cut",
        chunked_udf(remove_passages, _DEDUP_RESULT_SCHEMA)("row.text", "repeats"),
    )
    updated_row = row.withField("text", F.col("cut.text").cast("string"))
    return deduped.select(updated_row.alias("row"), "cut.n_words", "cut.n_removed")


def find_repeated_windows(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Return runs of repeated windows: document ``key``, ``first`` word and number of ``windows``.

    Runs may overlap or appear more than once.
    """
    if not 1 <= settings.minimiser <= settings.window or settings.max_parcels < 2:
        raise ValueError(
            "A minimiser has to fit into a window, and a task to hold two parcels."
        )
    broadcast_codec = broadcast(docs.sparkSession, _fit_segment_codec(docs, settings))

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            yield from broadcast_codec.value.parcels(chunk)

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, is_complete in group_batches_by_key(
            batches, "bucket", settings.max_parcels
        ):
            yield from rows.filter(rows["packed"].is_null()).to_batches()
            yield from broadcast_codec.value.count(
                rows.filter(rows["packed"].is_valid()), is_complete
            )

    texts = docs.select(document_key(), "text").select("key.*", "text")
    pending = texts.mapInArrow(build_segments, _SEGMENT_SCHEMA)
    resolved = []
    # Resolved rows only pass through, so spread them evenly across partitions.
    partition_key = F.expr(
        "IF(packed IS NULL, xxhash64(doc_id, text_hash, first), bucket)"
    )
    while not resolved or not pending.isEmpty():
        buckets = pending.withColumn("bucket", partition_key).repartition("bucket")
        counted = materialize(
            buckets.sortWithinPartitions("bucket").mapInArrow(
                count_windows, _SEGMENT_SCHEMA
            )
        )
        resolved.append(counted.filter("packed IS NULL"))
        pending = counted.filter("packed IS NOT NULL")
    return union_by_name(*resolved).select(
        F.struct("doc_id", "text_hash").alias("key"), "first", "windows"
    )


@dataclass(frozen=True)
class _SegmentCodec:
    """Encodes and decodes segments using ``common`` corpus phrases and a zstd ``dictionary``."""

    settings: SubstringSettings
    common: np.ndarray
    dictionary: bytes = b""

    def super_kmers(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bucket, first word and window count of each run that shares a minimiser."""
        window = self.settings.window
        minimiser = self.settings.minimiser
        hashes = words.gram_hashes(minimiser)
        starts = words.window_starts(window)
        is_common = self.common.take(hashes.view(np.int64) & _COMMON_SLOTS - 1)
        sort_keys = hashes >> 1 | is_common.astype(np.uint64) << 63
        minimiser_idx = sliding_argmin(sort_keys, window - minimiser + 1)[starts]
        runs = run_offsets(minimiser_idx)
        return (
            hashes[minimiser_idx[runs[:-1]]].view(np.int64),
            starts[runs[:-1]],
            np.diff(runs),
        )

    def parcels(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the distinct segments of ``docs`` and the resolved windows of duplicated ones."""
        words = Words.split(docs["text"], _WORD_RULE)
        segments = np.stack(self.super_kmers(words))
        for start in range(0, segments.shape[1], 2 * self.settings.max_parcels):
            bucket, first_word, n_windows = segments[
                :, start : start + 2 * self.settings.max_parcels
            ]
            phrases = words.phrases(
                first_word, first_word + n_windows + self.settings.window - 1
            )
            encoded = pa.array(phrases, pa.large_binary()).dictionary_encode()
            codes = encoded.indices.to_numpy()
            row_idx = words.text_of(first_word)
            _, unique_idx, counts = np.unique(
                codes, return_index=True, return_counts=True
            )
            positions = first_word - words.offsets[row_idx]
            duplicate_idx = np.flatnonzero(counts[codes] > 1)
            compressed = self._pack(encoded.dictionary.to_numpy(False))
            yield _build_segment_batch(
                bucket[unique_idx],
                docs,
                row_idx[unique_idx],
                positions[unique_idx],
                n_windows[unique_idx],
                compressed,
            )
            yield _merge_repeated_runs(
                docs,
                row_idx[duplicate_idx],
                positions[duplicate_idx],
                n_windows[duplicate_idx],
            )

    def count(self, segments: pa.Table, is_complete: bool) -> Iterator[pa.RecordBatch]:
        """Yield the repeated windows in a set of complete buckets, or in one partial bucket.

        A partial bucket also emits its distinct windows, to be compared with those from the rest
        of the bucket in the next round.
        """
        if is_complete:
            # Skip single-segment buckets: a segment's windows hold their minimiser at different
            # offsets, so they are all distinct.
            sizes = np.diff(run_offsets(segments["bucket"].to_numpy()))
            segments = segments.filter(np.repeat(sizes > 1, sizes))
        if not len(segments):
            return
        window, (segments,) = (
            self.settings.window,
            segments.combine_chunks().to_batches(),
        )
        words = Words.split(self._unpack(segments["packed"]), _WORD_RULE)
        starts = words.window_starts(window)
        row_idx = words.text_of(starts)
        positions = (
            segments["first"].to_numpy()[row_idx] + starts - words.offsets[row_idx]
        )
        ranks = _dense_ranks(sliding_window_view(words.coded()[0], window)[starts])
        n_windows = np.ones_like(positions)
        is_duplicate = np.bincount(ranks)[ranks] > 1
        yield _merge_repeated_runs(
            segments,
            row_idx[is_duplicate],
            positions[is_duplicate],
            n_windows[is_duplicate],
        )
        if not is_complete:
            unique_idx = np.unique(ranks, return_index=True)[1]
            phrases = words.phrases(starts[unique_idx], starts[unique_idx] + window)
            bucket = np.fromiter(map(xxh3_64_intdigest, phrases), np.uint64).view(
                np.int64
            )
            compressed = self._pack(phrases)
            yield _build_segment_batch(
                bucket,
                segments,
                row_idx[unique_idx],
                positions[unique_idx],
                n_windows[unique_idx],
                compressed,
            )

    def _pack(self, phrases: list[bytes] | np.ndarray) -> pa.Array:
        parameters = zstandard.ZstdCompressionParameters.from_level(
            _PACKING_LEVEL,
            source_size=_TYPICAL_PARCEL_BYTES,
            dict_size=_DICTIONARY_BYTES,
            format=_MAGICLESS_FORMAT,
            write_dict_id=False,
        )
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        dictionary.precompute_compress(compression_params=parameters)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )
        return pa.array(list(map(compressor.compress, phrases)), pa.binary())

    def _unpack(self, compressed: pa.Array) -> pa.Array:
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        decompressor = zstandard.ZstdDecompressor(dictionary, format=_MAGICLESS_FORMAT)
        return pa.array(
            list(map(decompressor.decompress, compressed.to_numpy(False))),
            pa.large_binary(),
        )


def _fit_segment_codec(docs: DataFrame, settings: SubstringSettings) -> _SegmentCodec:
    """Tune partitioning and compression on a bounded sample, which affects only performance."""
    words = Words.split(
        bounded_sample(docs, F.lit(0), _SAMPLE_ROWS, _SAMPLE_BYTES).texts, _WORD_RULE
    )
    hashes, counts = np.unique(
        words.gram_hashes(settings.minimiser), return_counts=True
    )
    is_common = np.zeros(_COMMON_SLOTS, dtype=bool)
    is_common[hashes[counts >= _COMMON_FROM] & _COMMON_SLOTS - 1] = True
    _, first_word, n_windows = _SegmentCodec(settings, is_common).super_kmers(words)
    stride = len(first_word) // _DICTIONARY_PARCELS + 1
    samples = words.phrases(
        first_word[::stride], (first_word + n_windows + settings.window - 1)[::stride]
    )
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=64, d=6, level=_PACKING_LEVEL
        )
    except zstandard.ZstdError:
        # Too little text to train a dictionary, and so too little for compression to matter.
        return _SegmentCodec(settings, is_common)
    return _SegmentCodec(settings, is_common, dictionary.as_bytes())


def _build_segment_batch(
    bucket: np.ndarray,
    source: pa.RecordBatch,
    row_idx: np.ndarray,
    first_word: np.ndarray,
    n_windows: np.ndarray,
    compressed: pa.Array | None = None,
) -> pa.RecordBatch:
    """Build a batch of segments or resolved windows, keyed by rows ``row_idx`` of ``source``."""
    key_columns = {name: source[name].take(row_idx) for name in ("doc_id", "text_hash")}
    compressed = (
        pa.nulls(len(row_idx), pa.binary()) if compressed is None else compressed
    )
    return pa.record_batch(
        {
            "bucket": bucket,
            **key_columns,
            "first": first_word,
            "windows": n_windows,
            "packed": compressed,
        }
    )


def _merge_repeated_runs(
    source: pa.RecordBatch,
    row_idx: np.ndarray,
    first_word: np.ndarray,
    n_windows: np.ndarray,
) -> pa.RecordBatch:
    """Merge adjacent runs of repeated windows and return them as a batch of resolved rows."""
    window_offsets = lengths_to_offsets(n_windows)
    runs = np.union1d(
        run_offsets(row_idx), run_offsets(first_word - window_offsets[:-1])
    )
    starts = runs[:-1]
    return _build_segment_batch(
        np.zeros_like(starts),
        source,
        row_idx[starts],
        first_word[starts],
        np.diff(window_offsets[runs]),
    )


def _dense_ranks(windows: np.ndarray) -> np.ndarray:
    """Return the dense rank of each matrix row. Rows share a rank if and only if they are equal."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(windows))]
    rows = pa.Array.from_buffers(pa.binary(windows[0].nbytes), len(windows), buffers)
    return pc.rank(rows, tiebreaker="dense").to_numpy().view(np.int64)


def _remove_windows(
    text: bytes, runs: list[list[int]], window: int
) -> tuple[bytes, int]:
    """Return ``text`` without the words covered by ``runs``, and the number of words removed."""
    is_whitespace = _IS_WHITESPACE.take(np.frombuffer(b" " + text, np.uint8))
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    fragments = []
    n_removed = 0
    next_word = 0
    next_byte = 0
    for first_word, n_windows in sorted(runs):
        start = max(first_word, next_word)
        stop = first_word + n_windows + window - 1
        if stop > start:
            fragments.append(text[next_byte : word_starts[start]])
            n_removed = n_removed + stop - start
            next_word = stop
            next_byte = word_starts[stop]
    return b"".join([*fragments, text[next_byte:]]), n_removed
