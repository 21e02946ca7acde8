"""Exact BM25 ranking in integer arithmetic over a document-partitioned inverted index.

Each shard holds the postings for a few megabytes of text and is built in the task that reads that
text, so neither text nor postings are shuffled and frequent terms cause no skew. Scores use
corpus-wide statistics. Each shard is searched with :mod:`best_positions`, and a task carries each
query's top-k scores from one shard to the next so that later searches can terminate earlier.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.functions.numbers import total
from tallydesk.llm.batches import broadcast, coalesce_batches
from tallydesk.llm.best_positions import ImpactLists
from tallydesk.llm.query_blocks import (
    SHARD_WRITE_OPTIONS,
    materialize_results,
    iter_query_blocks,
)
from tallydesk.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from tallydesk.llm.words import Words, build_word_rule
from tallydesk.sources.scratch import materialize

_TERM_RULE = build_word_rule(
    (byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)
_COUNT_DTYPE = "<u4"

# ``doc_ids`` is sorted ascending, and ``lengths`` holds their term counts. ``terms`` are
# space-terminated. ``list_sizes`` gives each term's number of ``docs`` and ``frequencies`` entries.
SHARD_SCHEMA = """
    doc_count long, term_count long, doc_ids array<long>, lengths binary,
    terms binary, list_sizes binary, docs binary, frequencies binary"""


@dataclass(frozen=True)
class RankingSettings:
    """Settings for top-``k`` BM25 ranking, with k1 in tenths and b in percent.

    ``shard_bytes`` is the approximate size of the text indexed per shard, and ``block_bytes`` is
    the approximate size of a query block. Both affect only the execution plan, not the result.
    """

    k: int = 10
    k1_tenths: int = 8
    b_percent: int = 90
    shard_bytes: int = 12 * 2**20
    block_bytes: int = 4 * 2**20


def build_index(
    docs: DataFrame, settings: RankingSettings = RankingSettings()
) -> DataFrame:
    """Build and materialize an index of :data:`SHARD_SCHEMA` rows. Indexes can be unioned.

    Terms are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
    Only ``doc_id`` and ``text`` are read. Every row counts as a document, including duplicates and
    rows with a null id, unless its text is null or has no terms. Texts are never split, so a task
    needs about 12 times the larger of its longest text and ``shard_bytes`` in memory.
    """

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _index_shard, coalesce_batches(batches, "text", settings.shard_bytes)
        )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return materialize(
        texts.mapInArrow(index_shards, SHARD_SCHEMA), **SHARD_WRITE_OPTIONS
    )


def rank_documents(
    index: DataFrame, queries: DataFrame, settings: RankingSettings = RankingSettings()
) -> DataFrame:
    """Return ``item_id``, 1-based ``rank``, ``doc_id`` and ``score`` for each query's top k hits.

    Given N documents with L terms in total, a term with document frequency df has weight
    floor(1000 ln((2N + 2) / (2df + 1))). A document with n terms has length norm
    m = 100 - b + bnN div L. Each distinct query term with term frequency tf contributes its weight
    times 10^9 tf div (1000 tf + k1 m).

    Only positive scores are returned. Ties are broken by ascending id, nulls last. Each row of
    ``queries`` is evaluated independently, regardless of its ``item_id``, and only ``item_id`` and
    ``text`` are read. A query returns no rows if it has no indexed terms or the index is empty.
    """
    if settings.k < 1 or settings.k1_tenths < 0 or not 0 <= settings.b_percent <= 100:
        raise ValueError(
            "Ranking needs a positive k, a k1 of at least 0 and a b from 0 to 100."
        )
    queries = queries.select("item_id", "text").filter("text IS NOT NULL")
    corpus_stats = tuple(index.agg(total("doc_count"), total("term_count")).first())
    query_bytes = F.octet_length("text") + 8 * settings.k
    blocks = iter_query_blocks(queries, query_bytes, settings.block_bytes)
    id_type = queries.schema["item_id"].dataType.simpleString()
    results = (
        _rank_block(index, block, id_type, *corpus_stats, settings) for block in blocks
    )
    schema = f"item_id {id_type}, rank int, doc_id long, score long"
    return materialize_results(index.sparkSession, results, schema)


def _build_postings(
    words: Words,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and the term, text and frequency arrays, sorted by (term, text)."""
    term_ids, vocabulary = words.coded()
    pairs = term_ids.astype(np.int64) << 32
    pairs |= np.repeat(np.arange(len(words.counts), dtype=np.int32), words.counts)
    pairs.sort()
    offsets = run_offsets(pairs)
    return vocabulary, *np.divmod(pairs[offsets[:-1]], 2**32), np.diff(offsets)


def _index_shard(docs: pa.Table) -> pa.RecordBatch:
    docs = docs.sort_by("doc_id")
    words = Words.split(docs["text"], _TERM_RULE)
    vocabulary, term_ids, doc_indices, frequencies = _build_postings(words)
    shard = {
        "doc_count": np.count_nonzero(words.counts),
        "term_count": words.counts.sum(),
        "doc_ids": pa.scalar(docs["doc_id"].to_pylist(), pa.list_(pa.int64())),
        "lengths": words.counts.astype(_COUNT_DTYPE).tobytes(),
        "terms": Ragged.from_binary(vocabulary).values.tobytes(),
        "list_sizes": np.bincount(term_ids).astype(_COUNT_DTYPE).tobytes(),
        "docs": doc_indices.astype(_COUNT_DTYPE).tobytes(),
        "frequencies": frequencies.astype(_COUNT_DTYPE).tobytes(),
    }
    return pa.record_batch({name: [value] for name, value in shard.items()})


@dataclass(frozen=True)
class _Shard:
    """A single :data:`SHARD_SCHEMA` row, or a subset of its columns."""

    row: pa.RecordBatch

    def counts(self, column: str) -> np.ndarray:
        """Decode a binary column as an integer array."""
        return np.frombuffer(self.row[column][0].as_buffer(), _COUNT_DTYPE)

    def lists_of(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the posting list offset and size for each of ``terms``, which must be distinct."""
        term_bytes = np.frombuffer(self.row["terms"][0].as_buffer(), np.uint8)
        vocabulary = Ragged(
            term_bytes, np.append(0, np.flatnonzero(term_bytes == ord(" ")) + 1)
        )
        indices = pc.index_in(vocabulary.to_binary(), terms).fill_null(-1).to_numpy()
        matched = np.flatnonzero(indices >= 0)
        list_sizes = self.counts("list_sizes")
        starts, sizes = np.zeros((2, len(terms)), dtype=np.int64)
        starts[indices[matched]], sizes[indices[matched]] = (
            lengths_to_offsets(list_sizes)[matched],
            list_sizes[matched],
        )
        return starts, sizes


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[_Shard]:
    return (
        _Shard(batch[row : row + 1]) for batch in batches for row in range(len(batch))
    )


@dataclass(frozen=True)
class _ScoringStats:
    """IDF ``weights`` for a query block's ``terms``, plus corpus size statistics."""

    terms: pa.Array
    weights: np.ndarray
    doc_count: int
    term_count: int
    settings: RankingSettings

    def impact_lists(self, shard: _Shard) -> ImpactLists:
        """Return the shard's posting list for each term, with BM25 impact scores."""
        starts, sizes = shard.lists_of(self.terms)
        sizes[self.weights == 0] = 0
        postings = concat_ranges(starts, sizes)
        b = self.settings.b_percent
        docs, frequencies = (
            shard.counts(name)[postings].astype(np.int64)
            for name in ("docs", "frequencies")
        )
        # On a large corpus the product can overflow 64 bits, though the quotient never does.
        lengths = shard.counts("lengths").astype(object)
        norms = (100 - b + b * self.doc_count * lengths // self.term_count).astype(
            np.int64
        )
        denominators = 1_000 * frequencies + self.settings.k1_tenths * norms[docs]
        impacts = np.repeat(self.weights, sizes) * (10**9 * frequencies // denominators)
        return ImpactLists(
            Ragged(docs, lengths_to_offsets(sizes)), impacts, len(lengths)
        )


def _compute_term_weights(
    index: DataFrame, terms: pa.Array, doc_count: int
) -> np.ndarray:
    """Compute each query term's IDF weight from its document frequency across all shards."""
    broadcast_terms = broadcast(index.sparkSession, terms)

    def count_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(len(broadcast_terms.value), dtype=np.int64)
        for shard in _iter_shards(batches):
            sizes += shard.lists_of(broadcast_terms.value)[1]
        yield pa.record_batch({"term": np.flatnonzero(sizes), "size": sizes[sizes > 0]})

    partial_counts = index.select("terms", "list_sizes").mapInArrow(
        count_postings, "term long, size long"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("size").alias("size")).toArrow()
    doc_freqs = np.zeros(len(terms), dtype=np.int64)
    doc_freqs[totals["term"].to_numpy()] = totals["size"].to_numpy()
    return np.floor(1_000 * np.log((2 * doc_count + 2) / (2 * doc_freqs + 1))).astype(
        np.int64
    )


def _rank_block(
    index: DataFrame,
    block: pa.Table,
    id_type: str,
    doc_count: int,
    term_count: int,
    settings: RankingSettings,
) -> DataFrame:
    """Return the top-k documents for each query in a block."""
    terms, term_ids, query_indices, _ = _build_postings(
        Words.split(block["text"], _TERM_RULE)
    )
    sizes = np.bincount(query_indices, minlength=len(block))
    query_terms = np.split(
        term_ids[query_indices.argsort(kind="stable")], np.cumsum(sizes)[:-1]
    )
    stats = _ScoringStats(
        terms,
        _compute_term_weights(index, terms, doc_count),
        doc_count,
        term_count,
        settings,
    )
    broadcast_block = broadcast(
        index.sparkSession, (stats, query_terms, block.drop_columns("text"))
    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats, query_terms, query_keys = broadcast_block.value
        top_scores = [np.zeros(0, dtype=np.int64)] * len(query_terms)
        for shard in _iter_shards(batches):
            impact_lists = stats.impact_lists(shard)
            results = (
                impact_lists.best(query, settings.k, top)
                for query, top in zip(query_terms, top_scores)
            )
            docs, scores, _ = zip(*results, strict=True)
            top_scores = [
                np.sort(np.append(*pair))[-settings.k :]
                for pair in zip(top_scores, scores)
            ]
            hits = query_keys.take(
                np.repeat(np.arange(len(docs)), list(map(len, docs)))
            )
            doc_ids = shard.row["doc_ids"].flatten().take(np.concatenate(docs))
            hits = hits.append_column("doc_id", doc_ids)
            yield from hits.append_column(
                "score", [np.concatenate(scores)]
            ).to_batches()

    schema = f"query_no long, item_id {id_type}, doc_id long, score long"
    rank_window = Window.partitionBy("query_no").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    hits = index.filter("doc_count > 0").mapInArrow(search_shards, schema)
    ranked = hits.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= settings.k).select(
        "item_id", "rank", "doc_id", "score"
    )
