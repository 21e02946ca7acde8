"""Pack documents into training sequences using bounded-space best fit (Csirik and Johnson, 2001).

A document is split only if it exceeds the sequence capacity. Pieces are hash-partitioned into
lanes, and each lane is packed online: a piece goes to the open sequence with the tightest fit. When
a new sequence would exceed the open-bin limit, the fullest one is closed permanently.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.batches import broadcast, chunks
from tallydesk.llm.documents import sanitize_text
from tallydesk.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from tallydesk.llm.tokenizer import Encoder
from tallydesk.sources.scratch import materialize

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing settings: ``capacity`` tokens per sequence, about ``lane_pieces`` pieces
    per lane (hash partition), and at most ``open_bins`` open sequences per lane."""

    capacity: int = 2_048
    open_bins: int = 4_096
    lane_pieces: int = 65_536


class OpenBins:
    """Track the open sequences (bins) of one lane.

    ``free_spaces`` is a bitmask: bit ``n`` is set if a bin has room for exactly ``n`` more tokens.
    """

    def __init__(self, capacity: int, max_open: int) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._by_free_space: dict[int, list[int]] = defaultdict(list)
        self.free_spaces = self.open = self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin and return the bin id and the piece's offset within it."""
        if self.free_spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            if self.open == self._max_open and length < self._capacity:
                self._take_tightest(0)
            bin_id, free_space = self.opened, self._capacity
            self.opened += 1
        if free_space > length:
            self._by_free_space[free_space - length].append(bin_id)
            self.free_spaces |= 1 << free_space - length
            self.open += 1
        return bin_id, self._capacity - free_space

    def _take_tightest(self, min_space: int) -> tuple[int, int]:
        """Pop the fullest bin with at least ``min_space`` free and return its id and free space."""
        candidate_mask = self.free_spaces >> min_space
        free_space = min_space + (candidate_mask & -candidate_mask).bit_length() - 1
        bin_id = self._by_free_space[free_space].pop()
        if not self._by_free_space[free_space]:
            self.free_spaces ^= 1 << free_space
        self.open -= 1
        return bin_id, free_space


def split_into_pieces(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize each row's full ``text``, append ``end_id`` and split the result into pieces.

    The output has :data:`PIECE_SCHEMA`. Every piece except a document's first fills a sequence.
    ``start`` is the piece's token offset in the document, and ``ids`` holds little-endian uint32
    values. Null text is treated as empty and yields one piece containing only the end id. Duplicate
    rows and rows with a null id are processed like any other. Empty input yields empty output.
    Memory per task is about twelve times the size of its longest text.
    """
    encoder_bc = broadcast(docs.sparkSession, encoder)
    capacity = settings.capacity

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            ids = encoder_bc.value.encode(chunk["text"]).padded(1, end_id)
            counts = -(-ids.lengths // capacity)
            doc_idx = np.repeat(np.arange(len(ids)), counts)
            piece_idx = concat_ranges(0, counts)
            stop = ids.lengths[doc_idx] - (counts[doc_idx] - 1 - piece_idx) * capacity
            length = np.minimum(stop, capacity)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": stop - length,
                    "length": length,
                    "ids": Ragged(ids.values, lengths_to_offsets(length))
                    .to_binary()
                    .cast(pa.binary()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(tokenize_and_split, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and the capacity; other columns pass
    through. Pieces are processed in hash order, which mixes the sources and makes the result
    independent of partitioning and task retries. Ties between equally full sequences go to the
    most recently updated one.
    """
    materialized = materialize(pieces)
    num_lanes = max(math.ceil(materialized.count() / settings.lane_pieces), 1)

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane, bins = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            columns = (batch[name].to_numpy().tolist() for name in ("lane", "length"))
            for lane, length in zip(*columns, strict=True):
                if not 0 < length <= settings.capacity:
                    raise ValueError(
                        f"A piece of {length} tokens fits into no sequence."
                    )
                if lane != current_lane:
                    current_lane = lane
                    bins = OpenBins(settings.capacity, settings.open_bins)
                bin_id, offset = bins.place(length)
                sequence_ids.append(bin_id * num_lanes + lane)
                offsets.append(offset)
            yield pa.record_batch(
                {"row": batch["row"], "sequence": sequence_ids, "at": offsets}
            )

    piece_hash = F.xxhash64("doc_id", "piece", "length")
    hashed = materialized.select(
        F.pmod(piece_hash, num_lanes).alias("lane"),
        piece_hash.alias("turn"),
        "length",
        F.struct("*").alias("row"),
    )
    schema = hashed.selectExpr("row", "0L AS sequence", "0L AS at").schema
    packed = (
        hashed.repartitionByRange(num_lanes, "lane")
        .sortWithinPartitions("lane", "turn", F.col("row").cast("string"))
        .mapInArrow(assign_sequences, schema)
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence"))
        .withField("offset", F.col("at"))
    )
    return packed.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per training sequence with its ``sequence_id``, ``ids`` and ``pieces``."""
    parts = F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sort_array(parts).alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
