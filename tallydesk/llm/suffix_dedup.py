"""Exact substring deduplication using a suffix array per shard.

A suffix array over a whole corpus (Lee et al., 2022) does not fit on one machine, so texts are
split into segments that are partitioned into shards. A window's anchor is its minimizer (the byte
n-gram with the smallest hash), and a segment is a run of windows with the same anchor. Identical
windows have identical anchors, so they land in the same shard, where they are adjacent in the
suffix array and share a long common prefix.

Anchors are shuffled first, without their text. A segment with a unique anchor cannot contain a
duplicate, so it is never sent to a shard. Hashes are used only for partitioning, never to decide
that two windows are equal.

Three measures limit shard size and skew. Frequent n-grams have the lowest priority as anchors.
Segments are deduplicated within each batch before the shuffle. An anchor that still has too many
segments is searched in chunks, whose distinct segments are reprocessed in another pass with each
window as its own anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.batches import (
    bounded_slices,
    broadcast,
    chunked_udf,
    chunks,
    group_batches_by_key,
    to_struct_array,
)
from tallydesk.llm.documents import bounded_sample, document_key, with_document_key
from tallydesk.llm.induced_sorting import permuted_lcp_array, suffix_array
from tallydesk.llm.packed_texts import pack_texts, unpack
from tallydesk.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from tallydesk.llm.words import sliding_argmin
from tallydesk.operators.rows import union_by_name, with_column_evaluated_once
from tallydesk.sources.scratch import materialize

# The byte range ``[start, stop)`` of a document. A row with ``data`` is a segment that has yet to
# be searched; a row with null ``data`` is a confirmed duplicate span.
_SEGMENT_SCHEMA = (
    "anchor long, doc_id long, text_hash long, start long, stop long, data binary"
)
_DEDUP_RESULT_SCHEMA = """struct<
    kept: binary, n_bytes: long, n_removed: long, spans: array<struct<start: long, stop: long>>>"""

_SAMPLE_ROWS, _SAMPLE_BYTES = 4_000, 4 * 2**20
_COMMON_FROM, _COMMON_BITS = 4, 20
_BATCH_BYTES = 4 * 2**20
_HASH_BASE = 0x9E3779B97F4A7C15
# Select anchors for this many windows at a time so the working set fits in the CPU cache.
_WINDOWS_PER_CHUNK = 2**15


@dataclass(frozen=True)
class SuffixSettings:
    """Settings for removing every sequence of ``window`` bytes that occurs more than once.

    The other fields affect only the execution plan, not the result: anchors are ``anchor`` bytes
    long, and each suffix array covers at most ``shard_segments`` segments, each shorter than three
    windows.
    """

    window: int = 200
    anchor: int = 64
    shard_segments: int = 8_192


def cut_repeated_bytes(
    docs: DataFrame, settings: SuffixSettings = SuffixSettings()
) -> DataFrame:
    """Remove the UTF-8 bytes covered by every occurrence of a repeated window.

    A window is repeated if the same bytes occur at any other position in any row, including the
    same row and overlapping positions. Windows are matched against the original input and never
    span rows. A duplicated row therefore loses all of its windows, whether or not it has an id.

    Returns one row per input row with ``n_bytes``, ``n_removed``, the removed ``spans`` and the
    ``kept`` bytes. Input columns are nested in the struct ``row`` to avoid name collisions.
    ``row.text`` holds the remaining text, with U+FFFD wherever a character was split. Null text
    stays null and counts as zero bytes, and text shorter than a window is unchanged. Each task
    needs about twelve times the size of its longest text in memory. Empty input returns an empty
    DataFrame.
    """

    def remove_spans(packed_texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _remove_spans(Ragged.from_binary(unpack(packed_texts)), spans)

    spans_by_doc = find_repeated_spans(docs, settings).groupBy("key")
    spans_df = spans_by_doc.agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    row = F.col("row")
    packed_df = with_document_key(docs).withColumn(
        "row", row.withField("text", pack_texts(row["text"]))
    )
    joined_df = packed_df.join(spans_df.hint("merge"), "key", "left").select(
        "row", "spans"
    )
    deduped_df = with_column_evaluated_once(
        joined_df,
        "cut",
        chunked_udf(remove_spans, _DEDUP_RESULT_SCHEMA)("row.text", "spans"),
    )
    text = F.when(
        F.isnotnull("row.text"), F.make_valid_utf8(F.col("cut.kept").cast("string"))
    )
    return deduped_df.select(row.withField("text", text).alias("row"), "cut.*")


def find_repeated_spans(
    docs: DataFrame, settings: SuffixSettings = SuffixSettings()
) -> DataFrame:
    """Return the byte spans covered by repeated windows as document ``key``, ``start``, ``stop``.

    Spans may overlap or appear more than once.
    """
    if not 1 <= settings.anchor <= settings.window or settings.shard_segments < 2:
        raise ValueError(
            "An anchor has to fit into a window, and a shard to hold two segments."
        )
    selector = _AnchorSelector.fit(docs, settings)
    span_dfs = []
    pending_df = docs.select(document_key(), "text")
    pending_df = pending_df.selectExpr("key.*", "0L AS start", "BINARY(text) AS data")
    while not span_dfs or not pending_df.isEmpty():
        results_df = materialize(
            _search_shards(_find_candidate_segments(pending_df, selector), settings)
        )
        span_dfs.append(results_df.filter("data IS NULL"))
        pending_df = results_df.filter("data IS NOT NULL").select(pending_df.columns)
        selector = replace(selector, length=settings.window)
    return union_by_name(*span_dfs).select(
        F.struct("doc_id", "text_hash").alias("key"), "start", "stop"
    )


@dataclass(frozen=True)
class _AnchorSelector:
    """Selects a ``length``-byte anchor per ``window``, avoiding ``common`` n-grams if possible."""

    window: int
    length: int
    common: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, settings: SuffixSettings) -> Self:
        """Estimate common n-grams from a bounded sample, which never affects the dedup result."""
        sample = bounded_sample(docs, F.lit(0), _SAMPLE_ROWS, _SAMPLE_BYTES).texts
        hashes = _ngram_hashes(Ragged.from_binary(sample).values, settings.anchor)
        hashes.sort()
        shifted = hashes[_COMMON_FROM - 1 :]
        is_common = np.zeros(2**_COMMON_BITS, dtype=bool)
        is_common[shifted[shifted == hashes[: len(shifted)]] >> 64 - _COMMON_BITS] = (
            True
        )
        return cls(settings.window, settings.anchor, is_common)

    def runs(self, texts: Ragged) -> tuple[np.ndarray, ...]:
        """For each run of windows sharing an anchor, return the anchor hash, the start offset in
        ``texts.values``, the window count, and whether the anchor is at a single position.
        """
        starts = texts.offsets[:-1]
        stops = np.maximum(texts.offsets[1:] - self.window + 1, starts)
        bounds = np.column_stack([starts, stops]).ravel()
        chunk_runs = []
        for base in range(0, len(texts.values) - self.window + 1, _WINDOWS_PER_CHUNK):
            chunk = texts.values[base : base + _WINDOWS_PER_CHUNK + self.window - 1]
            hashes = _ngram_hashes(chunk, self.length)
            is_common = self.common.take((hashes >> 64 - _COMMON_BITS).view(np.int64))
            sort_keys = hashes >> 1 | is_common.astype(np.uint64) << 63
            anchor_pos = sliding_argmin(sort_keys, self.window - self.length + 1)
            # In periodic text the same anchor recurs every few bytes. Group those positions into
            # one run, but start a new run after each multiple of the window size.
            changes = run_offsets(anchor_pos)
            run_keys = (
                hashes[anchor_pos[changes[:-1]]].view(np.int64),
                changes[:-1] // self.window,
            )
            chunk_bounds = (
                bounds[(bounds > base) & (bounds < base + len(anchor_pos))] - base
            )
            edges = np.union1d(
                changes[np.concatenate(list(map(run_offsets, run_keys)))], chunk_bounds
            )
            in_text = np.searchsorted(bounds, base + edges[:-1], side="right") % 2 == 1
            start = edges[:-1][in_text]
            stop = edges[1:][in_text]
            anchor = hashes[anchor_pos[start]]
            is_single = anchor_pos[start] == anchor_pos[stop - 1]
            chunk_runs.append(
                (anchor.view(np.int64), base + start, stop - start, is_single)
            )
        return tuple(map(np.concatenate, zip(*chunk_runs, strict=True)))


def _ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every ``length``-byte n-gram using prefix doubling."""
    hashes, prefix_len = data.astype(np.uint64), 1
    while prefix_len < length:
        step = min(prefix_len, length - prefix_len)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_BASE, prefix_len, 2**64))
            + hashes[step:]
        )
        prefix_len += step
    return (hashes ^ hashes >> 32) * np.uint64(_HASH_BASE)


def _find_candidate_segments(
    fragments_df: DataFrame, selector: _AnchorSelector
) -> DataFrame:
    """Return the segments whose anchor occurs more than once across the text fragments."""
    selector_bc = broadcast(fragments_df.sparkSession, selector)

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "data"):
            texts = Ragged.from_binary(chunk["data"])
            anchor, run_starts, _, is_single = selector_bc.value.runs(texts)
            join_keys = pa.array(
                chunk["home"].to_numpy()[texts.row_of(run_starts)], mask=~is_single
            )
            yield pa.record_batch({"anchor": anchor, "home": join_keys})

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "data"):
            for row_slice in bounded_slices(chunk["size"].to_numpy(), _BATCH_BYTES):
                yield from _extract_segments(chunk[row_slice], selector_bc.value)

    # ``home`` is only a join key back to the fragment. Hash collisions are harmless because an
    # anchor's uniqueness is global.
    fragments_df = fragments_df.withColumns(
        {"home": F.xxhash64("*"), "size": F.octet_length("data")}
    )
    fragments_df = fragments_df.filter(F.col("size") >= selector.window)
    unique_anchors_df = (
        fragments_df.select("home", "data")
        .mapInArrow(extract_anchors, "anchor long, home long")
        .groupBy("anchor")
        .agg(F.expr("IF(count(*) = 1, min(home), NULL) AS home"))
        .filter("home IS NOT NULL")
        .groupBy("home")
        .agg(F.collect_list("anchor").alias("lone"))
    )
    packed_df = fragments_df.withColumn("data", pack_texts(F.col("data")))
    return packed_df.join(unique_anchors_df.hint("merge"), "home", "left").mapInArrow(
        split_into_segments, _SEGMENT_SCHEMA
    )


def _extract_segments(
    fragments: pa.RecordBatch, selector: _AnchorSelector
) -> Iterator[pa.RecordBatch]:
    """Yield distinct segments with a non-unique anchor, and the spans of in-batch duplicates."""
    texts = Ragged.from_binary(unpack(fragments["data"]))
    runs = np.stack(selector.runs(texts)[:3])
    data = texts.values.tobytes()
    runs = runs[:, ~np.isin(runs[0], pc.list_flatten(fragments["lone"]).to_numpy())]
    for run_slice in bounded_slices(runs[2] + selector.window, 4 * _BATCH_BYTES):
        anchor, run_starts, window_counts = runs[:, run_slice]
        row_idx = texts.row_of(run_starts)
        size = window_counts + selector.window - 1
        bounds = zip(run_starts.tolist(), (run_starts + size).tolist(), strict=True)
        encoded = pa.array(
            [data[a:b] for a, b in bounds], pa.binary()
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        _, first_idx, occurrences = np.unique(
            codes, return_index=True, return_counts=True
        )
        start = (
            fragments["start"].to_numpy()[row_idx] + run_starts - texts.offsets[row_idx]
        )
        spans = _build_span_batch(fragments, row_idx, start, start + size)
        yield _with_segment_data(
            spans.take(first_idx), anchor[first_idx], encoded.dictionary
        )
        is_duplicate = occurrences[codes] > 1
        yield _build_span_batch(
            fragments,
            *_merged(
                row_idx[is_duplicate], start[is_duplicate], (start + size)[is_duplicate]
            ),
        )


def _search_shards(segments: DataFrame, settings: SuffixSettings) -> DataFrame:
    """Return the repeated spans in ``segments``, plus any segments that need another pass."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, is_complete in group_batches_by_key(
            batches, "anchor", settings.shard_segments
        ):
            yield from rows.filter(rows["data"].is_null()).to_batches()
            for shard in (
                rows.filter(rows["data"].is_valid()).combine_chunks().to_batches()
            ):
                yield from _search_shard(shard, settings.window, is_complete)

    # Confirmed spans only pass through, so distribute them evenly. Searching a segment costs far
    # more than reading it, so set the partition count to stop AQE from coalescing small partitions.
    partition_key = F.expr(
        "IF(data IS NULL, xxhash64(doc_id, text_hash, start), anchor)"
    )
    n_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards_df = segments.withColumn("anchor", partition_key).repartition(
        n_partitions, "anchor"
    )
    return shards_df.sortWithinPartitions("anchor").mapInArrow(
        search_partition, _SEGMENT_SCHEMA
    )


def _search_shard(
    shard: pa.RecordBatch, window: int, is_complete: bool
) -> Iterator[pa.RecordBatch]:
    encoded = shard["data"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct = Ragged.from_binary(encoded.dictionary)
    _, first_idx, occurrences = np.unique(codes, return_index=True, return_counts=True)
    repeat_starts = find_repeated_windows(distinct, occurrences, window)
    segment_idx = distinct.row_of(repeat_starts)
    local_starts = repeat_starts - distinct.offsets[segment_idx]
    segment_idx, start, stop = _merged(segment_idx, local_starts, local_starts + window)

    span_counts = np.bincount(segment_idx, minlength=len(distinct))
    row_idx = np.repeat(np.arange(len(shard)), span_counts[codes])
    span_idx = concat_ranges(lengths_to_offsets(span_counts)[codes], span_counts[codes])
    base = shard["start"].to_numpy()[row_idx]
    yield _build_span_batch(
        shard, row_idx, base + start[span_idx], base + stop[span_idx]
    )
    if not is_complete:
        yield shard.take(first_idx)


def find_repeated_windows(
    texts: Ragged, occurrences: np.ndarray, window: int
) -> np.ndarray:
    """Return the start offsets in ``texts.values`` of windows that occur more than once.

    ``occurrences`` is the number of copies of each text. Suffixes that start with the same window
    are contiguous in the suffix array. Windows that cross a text boundary are ignored, so the
    texts need no separators.
    """
    suffixes = suffix_array(texts.values)
    plcp = permuted_lcp_array(texts.values, suffixes)
    group_ids = np.empty(len(suffixes), dtype=np.int32)
    group_ids[suffixes] = np.cumsum(plcp.take(suffixes) < window, dtype=np.int32)
    window_counts = np.maximum(texts.lengths - window + 1, 0)
    starts = concat_ranges(texts.offsets[:-1], window_counts)
    return starts[
        np.bincount(group_ids[starts], np.repeat(occurrences, window_counts))[
            group_ids[starts]
        ]
        > 1
    ]


def _merged(
    row_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort each row's spans and merge those that overlap or are adjacent."""
    base = row_idx.astype(np.int64) << 32
    start = np.sort(base + start)
    stop = np.sort(base + stop)
    is_gap = np.ones(len(start) + 1, dtype=bool)
    is_gap[1:-1] = start[1:] > stop[:-1]
    row_idx, start = np.divmod(start[is_gap[:-1]], 2**32)
    return row_idx, start, stop[is_gap[1:]] % 2**32


def _build_span_batch(
    source: pa.RecordBatch, row_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of repeated spans for the documents at ``row_idx`` in ``source``."""
    key_cols = {name: source[name].take(row_idx) for name in ("doc_id", "text_hash")}
    span_cols = {
        "start": start,
        "stop": stop,
        "data": pa.nulls(len(row_idx), pa.binary()),
    }
    return pa.record_batch({"anchor": np.zeros_like(start), **key_cols, **span_cols})


def _with_segment_data(
    spans: pa.RecordBatch, anchor: np.ndarray, data: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        [anchor, *spans.columns[1:-1], data], names=spans.column_names
    )


def _remove_spans(texts: Ragged, spans: pa.ListArray) -> pa.StructArray:
    """Remove ``spans`` from each text and return the remaining bytes, counts and merged spans."""
    span_fields = (field.to_numpy() for field in pc.list_flatten(spans).flatten())
    row_idx, start, stop = _merged(
        pc.list_parent_indices(spans).to_numpy(), *span_fields
    )
    edges = np.column_stack([start, stop]) + texts.offsets[row_idx, None]
    run_lengths = np.diff(edges.ravel(), prepend=0, append=len(texts.values))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    span_offsets = lengths_to_offsets(np.bincount(row_idx, minlength=len(texts)))
    n_removed = Ragged(stop - start, span_offsets).sums()
    deduped_texts = Ragged(
        texts.values[keep_mask], lengths_to_offsets(texts.lengths - n_removed)
    )
    return to_struct_array(
        kept=deduped_texts.to_binary().cast(pa.binary()),
        n_bytes=texts.lengths,
        n_removed=n_removed,
        spans=pa.ListArray.from_arrays(
            span_offsets, to_struct_array(start=start, stop=stop)
        ),
    )
