"""Cross-tokenizer alignment and token id co-occurrence counts.

Both tokenizations of a text decode to the same bytes. Tokens are linked when their byte spans
overlap, and shared token boundaries split them into groups. The alignment supports distillation
between models with different vocabularies, and the counts map one vocabulary to the other.

Texts and token sequences are never shuffled. Id pairs are pre-aggregated within each task. Counts
for the most frequent pairs are broadcast, so only rare pairs beyond the limit require a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.llm.batches import (
    CHUNK_BYTES,
    broadcast,
    chunked_udf,
    chunks,
    to_struct_array,
)
from tallydesk.llm.documents import sanitize_text
from tallydesk.llm.merge_path import Links, find_overlaps
from tallydesk.llm.ragged import Ragged, lengths_to_offsets, run_offsets
from tallydesk.llm.spelled_tokens import TokenBytesEncoder
from tallydesk.llm.tokenizer import ID_DTYPE
from tallydesk.sources.scratch import materialize

ALIGNMENT_SCHEMA = """
    doc_id long, n_a long, n_b long, n_groups long, n_links long,
    groups string, links binary, pairs binary, pair_links binary"""

# An id pair is packed into one integer, with the B id in the low bits.
ID_BITS, PAIR_TYPE = 21, "<i8"

_SUPPORT_SCHEMA = "struct<n_best: long, count_sum: long, rare: array<struct<pair: long, links: long>>>"
# Delimiters that can follow a token id in the ``groups`` column.
_DELIMITERS = (",", "|", ";", "")
_IN_SIDE, _AFTER_A, _AFTER_GROUP, _AT_END = range(len(_DELIMITERS))

_Columns = dict[str, pa.Array | np.ndarray]


def align(
    docs: DataFrame, encoder_a: TokenBytesEncoder, encoder_b: TokenBytesEncoder
) -> DataFrame:
    """Align two tokenizations of each space-prefixed text, returning one row per input row.

    ``groups`` lists each group's A and B ids as ``a1,a2|b1;a3|b2,b3``. ``links`` contains the A and
    B token positions of each link as little-endian 32-bit integers. ``pairs`` contains the distinct
    linked id pairs in ascending order, and ``pair_links`` contains the link count for each pair.

    Only ``doc_id`` and ``text`` are read, and ids may be null or duplicated. A text that is null,
    empty or does not round-trip through both tokenizers yields zero counts and empty values. Long
    texts are aligned in slices, and their output needs about 20 times the text size in memory.
    Empty input produces empty output.
    """
    if max(len(encoder_a.spellings), len(encoder_b.spellings)) > 2**ID_BITS:
        raise ValueError(f"A vocabulary may have at most {2**ID_BITS} ids.")
    aligner_bc = broadcast(docs.sparkSession, _Aligner(encoder_a, encoder_b))

    def align_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **aligner_bc.value.align(chunk["text"])}
            )

    prefixed_text = F.when(F.col("text") != "", F.concat(F.lit(" "), sanitize_text()))
    texts_df = docs.select(F.col("doc_id").cast("long"), prefixed_text.alias("text"))
    return texts_df.mapInArrow(align_texts, ALIGNMENT_SCHEMA)


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Compute the document frequency (``documents``) of each linked ``(a_id, b_id)`` pair.

    ``is_best`` flags the most frequent pair for each A id, including ties. Duplicate rows are
    counted separately.
    """

    def count_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_counts = pc.value_counts(
                Ragged.from_binary(batch["pairs"], PAIR_TYPE).values
            )
            yield pa.record_batch(batch_counts.flatten(), names=["pair", "documents"])

    partial_df = aligned_df.select("pairs").mapInArrow(
        count_in_batch, "pair long, documents long"
    )
    counts_df = partial_df.groupBy("pair").agg(F.sum("documents").alias("documents"))
    id_exprs = f"INT(pair >> {ID_BITS}) AS a_id", f"INT(pair % {2**ID_BITS}) AS b_id"
    # Window partitions are bounded: each A id has at most one row per B id.
    max_count = F.max("documents").over(Window.partitionBy("a_id"))
    return counts_df.selectExpr(*id_exprs, "documents").withColumn(
        "is_best", F.col("documents") == max_count
    )


def with_support(
    aligned_df: DataFrame, counts_df: DataFrame, broadcast_pairs: int = 2**21
) -> DataFrame:
    """Replace ``pairs`` and ``pair_links`` with support metrics based on :func:`count_pairs`.

    ``n_best`` counts links whose pair is the most frequent for its A id. ``count_sum`` sums the
    pair counts over all links, treating missing pairs as zero. ``broadcast_pairs`` limits the
    broadcast size and does not affect the result.
    """
    pair_key = (F.shiftleft(F.col("a_id").cast("long"), ID_BITS) + F.col("b_id")).alias(
        "pair"
    )
    counts_df = materialize(counts_df.select(pair_key, "documents", "is_best"))
    has_rare = counts_df.count() > broadcast_pairs
    common_df = counts_df.orderBy(F.desc("documents"), "pair").limit(broadcast_pairs)
    lookup = (common_df if has_rare else counts_df).toArrow().sort_by("pair")
    lookup_bc = broadcast(
        aligned_df.sparkSession, [np.append(column, -1) for column in lookup.columns]
    )

    def sum_common_pair_support(pairs: pa.Array, pair_links: pa.Array) -> pa.Array:
        common_pairs, doc_counts, is_best = lookup_bc.value
        doc_pairs = Ragged.from_binary(pairs, PAIR_TYPE)
        link_counts = Ragged.from_binary(pair_links, ID_DTYPE).values.astype(np.int64)
        lookup_idx = np.searchsorted(common_pairs[:-1], doc_pairs.values)
        is_common = common_pairs[lookup_idx] == doc_pairs.values
        rare_idx = np.flatnonzero(~is_common & has_rare)
        rare_pairs = to_struct_array(
            pair=doc_pairs.values[rare_idx], links=link_counts[rare_idx]
        )
        return to_struct_array(
            n_best=Ragged(
                link_counts * is_common * is_best[lookup_idx], doc_pairs.offsets
            ).sums(),
            count_sum=Ragged(
                link_counts * is_common * doc_counts[lookup_idx], doc_pairs.offsets
            ).sums(),
            rare=pa.ListArray.from_arrays(
                np.searchsorted(rare_idx, doc_pairs.offsets), rare_pairs
            ),
        )

    row = F.struct(*aligned_df.drop("pairs", "pair_links").columns).alias("row")
    support = chunked_udf(sum_common_pair_support, _SUPPORT_SCHEMA)(
        "pairs", "pair_links"
    )
    support_df = aligned_df.select(row, support.alias("support")).select(
        "row", "support.*"
    )
    return (
        _add_rare_pair_support(support_df, counts_df) if has_rare else support_df
    ).select("row.*", "n_best", "count_sum")


def _add_rare_pair_support(support_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    support_df = materialize(
        support_df.withColumn("serial", F.monotonically_increasing_id())
    )
    joined_df = support_df.select("serial", F.inline("rare")).join(counts_df, "pair")
    rare_support_df = joined_df.groupBy("serial").agg(
        F.expr("sum(IF(is_best, links, 0)) AS rare_best"),
        F.expr("sum(links * documents) AS rare_sum"),
    )
    return support_df.join(rare_support_df, "serial", "left").selectExpr(
        "row",
        "n_best + nvl(rare_best, 0) AS n_best",
        "count_sum + nvl(rare_sum, 0) AS count_sum",
    )


@dataclass(frozen=True)
class _Aligner:
    a: TokenBytesEncoder
    b: TokenBytesEncoder

    def align(self, texts: pa.Array) -> _Columns:
        """Compute the :data:`ALIGNMENT_SCHEMA` columns, except ``doc_id``, for a chunk of texts."""
        if len(texts) > 1 or texts.nbytes <= CHUNK_BYTES:
            return self._align_together(texts)
        slices = self._slices(Ragged.from_binary(texts).values)
        parts = [self._align_together(slices[i : i + 1]) for i in range(len(slices))]
        if all(part["n_a"][0] for part in parts):
            return _merge_slice_alignments(parts)
        return self._align_together(pa.nulls(1, texts.type))

    def _slices(self, text_bytes: np.ndarray) -> pa.Array:
        """Split a text into roughly chunk-sized slices at boundaries safe for both tokenizers."""
        offsets = [0]
        for start in range(0, len(text_bytes) - CHUNK_BYTES, CHUNK_BYTES):
            chunk = text_bytes[start : start + CHUNK_BYTES]
            boundaries = np.intersect1d(
                self.a.safe_cuts(chunk), self.b.safe_cuts(chunk), True
            )
            offsets += (start + boundaries[-1:]).tolist()
        return Ragged(text_bytes, np.array([*offsets, len(text_bytes)])).to_binary()

    def _align_together(self, texts: pa.Array) -> _Columns:
        """Align all texts in one merge pass, since each text ends on a shared token boundary."""
        (a_tokens, a_ends), (b_tokens, b_ends) = self._tokens(texts)
        links = find_overlaps(a_ends, b_ends)
        link_offsets = np.searchsorted(links.a, a_tokens.offsets)
        n_links = np.diff(link_offsets)
        positions = np.empty((len(links.a), 2), dtype=ID_DTYPE)
        positions[:, 0] = links.a - np.repeat(a_tokens.offsets[:-1], n_links)
        positions[:, 1] = links.b - np.repeat(b_tokens.offsets[:-1], n_links)
        pairs, pair_links = _count_distinct_pairs(
            a_tokens.values[links.a], b_tokens.values[links.b], n_links
        )
        ragged_columns = {
            "links": Ragged(positions.ravel(), 2 * link_offsets),
            "pairs": pairs,
            "pair_links": pair_links,
        }
        return {
            "n_a": a_tokens.lengths,
            "n_b": b_tokens.lengths,
            "n_groups": np.diff(
                np.searchsorted(np.flatnonzero(links.closes), link_offsets)
            ),
            "n_links": n_links,
            "groups": self._written_groups(a_tokens, b_tokens, links),
            **{
                name: column.to_binary().cast(pa.binary())
                for name, column in ragged_columns.items()
            },
        }

    def _tokens(self, texts: pa.Array) -> list[tuple[Ragged, np.ndarray]]:
        """Return each tokenizer's ids and end byte offsets for texts that round-trip in both."""
        encodings = [(encoder, encoder.encode(texts)) for encoder in (self.a, self.b)]
        is_lossless = np.logical_and(
            *(encoder.spell_out(ids, texts) for encoder, ids in encodings)
        )
        tokens = []
        for encoder, ids in encodings:
            valid_ids = ids.values[np.repeat(is_lossless, ids.lengths)]
            byte_lengths = Ragged.from_binary(encoder.spellings).lengths
            tokens.append(
                (
                    Ragged(valid_ids, lengths_to_offsets(ids.lengths * is_lossless)),
                    byte_lengths[valid_ids].cumsum(),
                )
            )
        return tokens

    @cached_property
    def _numerals(self) -> pa.Array:
        ids = range(max(len(self.a.spellings), len(self.b.spellings)))
        return pa.array(
            [f"{token_id}{delimiter}" for token_id in ids for delimiter in _DELIMITERS],
            pa.large_string(),
        )

    def _written_groups(
        self, a_tokens: Ragged, b_tokens: Ragged, links: Links
    ) -> pa.Array:
        """Serialize groups by interleaving A and B ids and looking up their delimited strings."""
        group_ends = np.flatnonzero(links.closes)
        group_sizes = np.diff(
            np.column_stack([links.a[group_ends], links.b[group_ends]]),
            axis=0,
            prepend=-1,
        )
        is_a = np.repeat(np.tile([True, False], len(group_ends)), group_sizes.ravel())
        ids = np.empty(len(is_a), dtype=np.uint32)
        ids[np.flatnonzero(is_a)], ids[np.flatnonzero(~is_a)] = (
            a_tokens.values,
            b_tokens.values,
        )
        delimiters = np.full(len(ids), _IN_SIDE, np.uint8)
        side_ends = group_sizes.cumsum() - 1
        delimiters[side_ends[::2]], delimiters[side_ends[1::2]] = _AFTER_A, _AFTER_GROUP
        text_offsets = a_tokens.offsets + b_tokens.offsets
        delimiters[text_offsets[text_offsets > 0] - 1] = _AT_END
        serialized = Ragged.from_binary(
            self._numerals.take(ids * len(_DELIMITERS) + delimiters)
        )
        return (
            Ragged(serialized.values, serialized.offsets[text_offsets])
            .to_binary()
            .cast(pa.string())
        )


def _merge_slice_alignments(parts: list[_Columns]) -> _Columns:
    """Merge per-slice alignments into the alignment of the full text."""

    def concat_column(name: str, dtype: str) -> np.ndarray:
        return np.concatenate(
            [Ragged.from_binary(part.pop(name), dtype).values for part in parts]
        )

    def to_binary_row(values: np.ndarray) -> pa.Array:
        return (
            Ragged(values.ravel(), np.array([0, values.size]))
            .to_binary()
            .cast(pa.binary())
        )

    count_columns = "n_a", "n_b", "n_groups", "n_links"
    offsets = [
        lengths_to_offsets([part[name][0] for part in parts]) for name in count_columns
    ]
    groups = pc.binary_join_element_wise(*(part.pop("groups") for part in parts), ";")
    links = concat_column("links", ID_DTYPE).reshape(-1, 2)
    for slice_links, *token_offsets in zip(
        np.split(links, offsets[-1][1:-1]), *offsets[:2]
    ):
        slice_links += np.array(token_offsets, dtype=ID_DTYPE)
    pairs, inverse_idx = np.unique(
        concat_column("pairs", PAIR_TYPE), return_inverse=True
    )
    pair_links = np.bincount(inverse_idx, concat_column("pair_links", ID_DTYPE)).astype(
        ID_DTYPE
    )
    binary_columns = {
        "links": to_binary_row(links),
        "pairs": to_binary_row(pairs),
        "pair_links": to_binary_row(pair_links),
    }
    return {
        **{name: totals[-1:] for name, totals in zip(count_columns, offsets)},
        "groups": groups,
        **binary_columns,
    }


def _count_distinct_pairs(
    a_ids: np.ndarray, b_ids: np.ndarray, n_links: np.ndarray
) -> list[Ragged]:
    """Return each text's distinct id pairs and the link count for each pair."""
    text_keys = np.arange(len(n_links) + 1) << 2 * ID_BITS
    keys = (
        np.repeat(text_keys[:-1], n_links) | a_ids.astype(np.int64) << ID_BITS | b_ids
    )
    keys.sort()
    offsets = run_offsets(keys)
    keys = keys[offsets[:-1]]
    columns = (keys & 4**ID_BITS - 1).astype(PAIR_TYPE), np.diff(offsets).astype(
        ID_DTYPE
    )
    return [Ragged(values, np.searchsorted(keys, text_keys)) for values in columns]
