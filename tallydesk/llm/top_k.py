"""Exact top-k inner-product search using score-at-a-time traversal of impact-ordered postings.

Each shard's index is built once, in the task that reads its vectors, and is never shuffled. It has
a posting list per dimension and sign, split into segments of equal quantised impact (Anh and
Moffat, 2006). A query scans the highest-impact segments first, terminates early once the score
bounds leave only a few top-k candidates, and rescores those candidates exactly.

Queries are broadcast to the stored shards in size-bounded blocks. A task carries each query's top
scores from one shard to the next, where they provide the initial pruning threshold.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.functions.numbers import is_finite
from tallydesk.llm.batches import broadcast, coalesce_batches
from tallydesk.llm.query_blocks import (
    SHARD_WRITE_OPTIONS,
    materialize_results,
    iter_query_blocks,
)
from tallydesk.llm.ragged import lengths_to_offsets
from tallydesk.schemas import LONG, record
from tallydesk.sources.scratch import materialize

# Shards of vectors above the norm limit are unindexed and populate only the first two columns.
SHARD_SCHEMA = "ids binary, vectors binary, step long, sizes binary, postings binary"
_HIT_SCHEMA = record(
    query_no=LONG, query_id=LONG, vec_id=LONG, overflow=LONG, score=LONG
)

# If both vectors are within this norm, all scores and score bounds fit in 64 bits.
_MAX_INDEXED_NORM = 2.0**30
_SCORE_LIMIT = 2**61
# Fractions of a query's postings after which to check for early termination.
_BOUND_CHECK_FRACTIONS = np.array([0.3, 0.5, 0.65, 0.8, 1.0])


@dataclass(frozen=True)
class SearchSettings:
    """Search settings. ``k`` is the number of results per query; the rest only affect performance.

    Shards hold about ``shard_bytes`` of vectors and blocks about ``block_bytes`` of queries, at
    eight bytes per component. Magnitudes are quantised to ``impact_levels`` levels, and a query
    terminates early once at most ``rescore_share`` of a shard's rows remain candidates.
    """

    k: int = 10
    shard_bytes: int = 8 * 2**20
    block_bytes: int = 16 * 2**20
    impact_levels: int = 64
    rescore_share: float = 0.05


def quantise(vector: Column | str, scale: int = 1_024) -> Column:
    """Return ``floor(scale * x)`` for each component, as a double to stay exact at any size."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return F.transform(vector, quantise_component)


def top_k(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top k.

    Both inputs need a ``vec_id`` and a ``vector`` from :func:`quantise`; other columns are ignored.
    The score is the inner product, ties go to the smaller id, and rows with the query's own id are
    excluded. Shorter vectors are zero-padded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Vectors too
    large for 64-bit bounds are scored with arbitrary precision, and an error is raised only if a
    returned score overflows a long. Duplicate rows can occupy several ranks. Queries are
    deduplicated, but different vectors with the same query id are searched separately. The result
    is empty if either input is empty.
    """
    return search(build_index(vectors, settings), queries, settings)


def build_index(
    vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Build and materialize a :data:`SHARD_SCHEMA` index. Indexes can be combined by union."""

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, "vector", settings.shard_bytes):
            # Bucket vectors by width so that zero-padding at most doubles their size.
            width_buckets = np.frexp(pc.list_value_length(table["vector"]).to_numpy())[
                1
            ]
            for bucket in np.unique(width_buckets):
                yield from _index_rows(
                    table.filter(width_buckets == bucket), settings.impact_levels
                )

    return materialize(
        _filter_valid_vectors(vectors).mapInArrow(index_shards, SHARD_SCHEMA),
        **SHARD_WRITE_OPTIONS,
    )


def search(
    index: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Run a :func:`top_k` search against a prebuilt index."""
    query_bytes = 8 * (F.size("vector") + 2 * settings.k)
    blocks = iter_query_blocks(
        _filter_valid_vectors(queries).distinct(), query_bytes, settings.block_bytes
    )
    results = (_search_block(index, block, settings) for block in blocks)
    return materialize_results(
        index.sparkSession, results, "query_id long, rank int, vec_id long, score long"
    )


@dataclass(frozen=True)
class ImpactIndex:
    """Impact-ordered inverted index over a shard's ``vectors``, a matrix with one row per vector.

    Posting list ``d`` holds the rows that are positive in dimension ``d``, and list
    ``dimensions + d`` those that are negative. Each list is split into segments spanning ``step``
    magnitudes, in descending order. ``sizes`` holds the posting count per list and segment.
    """

    vectors: np.ndarray
    step: int
    sizes: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, levels: int) -> Self:
        """Index an integer matrix, with ``levels`` segments per posting list."""
        rows, dimensions = vectors.nonzero()
        values = vectors[rows, dimensions]
        step = max(-(-int(np.abs(values).max(initial=0)) // levels), 1)
        list_ids = dimensions + vectors.shape[1] * (values < 0)
        segment_ids = (list_ids + 1) * levels - 1 - (np.abs(values) - 1) // step
        sizes = np.bincount(segment_ids, minlength=2 * vectors.shape[1] * levels)
        sort_keys = segment_ids.astype(np.min_scalar_type(len(sizes)))
        return cls(
            vectors,
            step,
            sizes.reshape(-1, levels),
            rows[np.argsort(sort_keys, stable=True)],
        )

    def possible_members(
        self, query: np.ndarray, k: int, enough: int, prior_scores: Sequence[int] = ()
    ) -> tuple[np.ndarray, int]:
        """Return the candidate rows (a superset of the top ``k``) and the number of postings read.

        Each posting adds its segment's maximum contribution, so a row's accumulator plus the
        maximum from the unread segments is an upper bound on its score. The exact scores of the
        ``k`` leading rows, with ``prior_scores`` from other shards, give a lower bound on the k-th
        best score. The scan stops once at most ``enough`` candidates remain.
        """
        num_lists, levels = self.sizes.shape
        if len(self.vectors) <= k:
            return np.arange(len(self.vectors)), 0
        weights = np.append(query, -query)[:, None]
        max_magnitudes = self.step * np.arange(levels, 0, -1)
        contributions = weights * np.where(
            weights > 0, max_magnitudes, max_magnitudes - self.step + 1
        )
        impacts = np.abs(contributions)
        by_impact = np.argsort(-impacts, axis=None)
        cum_postings = np.cumsum((self.sizes * (impacts > 0)).ravel()[by_impact])
        cutoffs = impacts.ravel()[
            by_impact[
                np.searchsorted(cum_postings, cum_postings[-1] * _BOUND_CHECK_FRACTIONS)
            ]
        ]

        accumulators = np.zeros(len(self.vectors), np.int64)
        offsets = lengths_to_offsets(self.sizes.ravel())
        is_read = np.zeros_like(impacts, dtype=bool)
        cursors = offsets[:-1:levels]
        for cutoff in np.maximum(cutoffs, 1):
            should_read = (impacts >= cutoff) & ~is_read
            is_read |= should_read
            stops = offsets[levels * np.arange(num_lists) + is_read.sum(axis=1)]
            ranges = zip(cursors.tolist(), stops.tolist(), strict=True)
            rows = np.concatenate([self.postings[start:stop] for start, stop in ranges])
            np.add.at(
                accumulators,
                rows,
                np.repeat(contributions[should_read], self.sizes[should_read]),
            )
            cursors = stops

            unread_bound = (
                np.where(is_read | (self.sizes == 0), 0, contributions)
                .max(axis=1, initial=0)
                .sum()
            )
            top_rows = np.argpartition(accumulators, -k)[-k:]
            kth_score = sorted(
                [*(self.vectors[top_rows] @ query).tolist(), *prior_scores]
            )[-k]
            candidates = np.flatnonzero(
                accumulators >= min(kth_score, _SCORE_LIMIT) - unread_bound
            )
            if len(candidates) <= enough:
                break
        return candidates, int(self.sizes[is_read].sum())


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")
    )
    return typed.filter(F.isnotnull("vec_id") & F.forall("vector", is_finite))


def _exceeds_max_norm(vectors: np.ndarray) -> np.ndarray:
    clipped = np.minimum(np.abs(vectors), 2 * _MAX_INDEXED_NORM)
    return np.linalg.norm(clipped, axis=-1) > _MAX_INDEXED_NORM


def _index_rows(table: pa.Table, levels: int) -> Iterator[pa.RecordBatch]:
    """Yield an indexed shard for vectors within the norm limit and an unindexed one for others."""
    widths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), widths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < widths[:, None]] = pc.list_flatten(
        table["vector"]
    )
    ids = table["vec_id"].to_numpy()
    exceeds_norm = _exceeds_max_norm(matrix)
    for is_unindexed in np.unique(exceeds_norm):
        mask = exceeds_norm == is_unindexed
        index = (
            None
            if is_unindexed
            else ImpactIndex.of(matrix[mask].astype(np.int64), levels)
        )
        postings = index and index.postings.astype("<i4").tobytes()
        yield pa.record_batch(
            {
                "ids": [ids[mask].astype("<i8").tobytes()],
                "vectors": [matrix[mask].astype("<f8").tobytes()],
                "step": pa.array([index and index.step], pa.int64()),
                "sizes": pa.array(
                    [index and index.sizes.astype("<i8").tobytes()], pa.binary()
                ),
                "postings": pa.array([postings], pa.binary()),
            }
        )


class _Shard:
    """A searchable shard deserialized from one :data:`SHARD_SCHEMA` row."""

    def __init__(self, row: dict, settings: SearchSettings):
        self._settings = settings
        self._ids = np.frombuffer(row["ids"], "<i8")
        self._index = None
        self._vectors = np.frombuffer(row["vectors"], "<f8").reshape(len(self._ids), -1)
        if row["step"]:
            sizes = np.frombuffer(row["sizes"], "<i8").reshape(
                2 * self._vectors.shape[1], -1
            )
            postings = np.frombuffer(row["postings"], "<i4").astype(np.intp)
            self._index = ImpactIndex(
                self._vectors.astype(np.int64), row["step"], sizes, postings
            )

    def improve(
        self, top_hits: list[tuple[int, int]], query_id: int, query: np.ndarray
    ) -> None:
        """Merge this shard's hits into ``top_hits``, a sorted list of (negated score, id) pairs."""
        k = self._settings.k
        width = self._vectors.shape[1]
        is_self_match = self._ids == query_id
        query = np.append(query, np.zeros(width))[:width]
        if self._index and not _exceeds_max_norm(query):
            query = query.astype(np.int64)
            prior_scores = [-neg_score for neg_score, _ in top_hits]
            enough = max(2 * k, int(self._settings.rescore_share * len(self._ids)))
            candidates, _ = self._index.possible_members(
                query, k + is_self_match.sum(), enough, prior_scores
            )
            candidates = candidates[~is_self_match[candidates]]
            scores = self._index.vectors[candidates] @ query
        else:
            candidates = np.flatnonzero(~is_self_match)
            to_python_int = np.frompyfunc(int, 1, 1)
            scores = to_python_int(self._vectors[candidates]) @ to_python_int(query)
        top_indices = np.lexsort((self._ids[candidates], -scores))[:k]
        shard_hits = zip(
            (-scores[top_indices]).tolist(),
            self._ids[candidates[top_indices]].tolist(),
            strict=True,
        )
        top_hits[:] = sorted([*top_hits, *shard_hits])[:k]


def _search_block(
    index: DataFrame, block: pa.Table, settings: SearchSettings
) -> DataFrame:
    """Return the top-k rows for each query in one block."""
    broadcast_block = broadcast(index.sparkSession, block)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_nos, query_ids = (
            broadcast_block.value[name].to_pylist() for name in ("query_no", "vec_id")
        )
        queries = [
            vector.values.to_numpy() for vector in broadcast_block.value["vector"]
        ]
        hits_by_query = [[] for _ in queries]
        for shard in (
            _Shard(row, settings) for batch in batches for row in batch.to_pylist()
        ):
            for query_args in zip(hits_by_query, query_ids, queries, strict=True):
                shard.improve(*query_args)
        hits = [
            (query_no, query_id, vec_id, *_to_long_with_overflow(-neg_score))
            for query_no, query_id, top_hits in zip(
                query_nos, query_ids, hits_by_query, strict=True
            )
            for neg_score, vec_id in top_hits
        ]
        if hits:
            columns = [
                pa.array(column, pa.int64()) for column in zip(*hits, strict=True)
            ]
            yield pa.record_batch(columns, names=_HIT_SCHEMA.names)

    rank_window = Window.partitionBy("query_no").orderBy(
        F.desc("overflow"), F.desc("score"), "vec_id"
    )
    hits = index.mapInArrow(search_shards, _HIT_SCHEMA).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    error_message = F.format_string(
        "The score of %d for query %d fits no long.", "vec_id", "query_id"
    )
    score = F.coalesce("score", F.raise_error(error_message)).alias("score")
    return hits.filter(F.col("rank") <= settings.k).select(
        "query_id", "rank", "vec_id", score
    )


def _to_long_with_overflow(score: int) -> tuple[int, int | None]:
    """Return the overflow direction (-1, 0 or 1) and the score, or None if it overflows a long."""
    overflow = (score >= 2**63) - (score < -(2**63))
    return overflow, None if overflow else score
