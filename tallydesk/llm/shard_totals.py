"""Aggregate counts by hash across a host's shards without loading the whole host into one task.

Each shard range-partitions its sorted hashes and sends each range, as one compressed record of
partial counts, to the bucket that aggregates it. Totals are returned in request order, without the
hashes.

A host has one bucket for every few shards. If every shard wrote to every bucket, the record count
would grow quadratically with host size. Very large hosts therefore use multi-hop routing, as in a
butterfly network: a relay aggregates a wide range for a subset of shards and partitions it further.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from tallydesk.llm.ragged import lengths_to_offsets, run_offsets
from tallydesk.schemas import LONG, record

# All keys in a record share the ``prefix`` above their lowest ``bits`` bits, of which ``to_route``
# remain to be used for routing. ``lane`` is equally wide and distinguishes the relays of a prefix.
PARTIAL_COUNTS_SCHEMA = record(
    **dict.fromkeys(("host", "shard", "lane", "bits", "to_route", "prefix"), LONG),
    **dict.fromkeys(("steps", "counts"), BinaryType()),
)

_SHARDS_PER_BUCKET = 4
_BITS_PER_HOP = 10


def _routing_bits(num_shards: int) -> int:
    return ((num_shards - 1) // _SHARDS_PER_BUCKET).bit_length()


def partition_counts(
    shard: pa.Table, hashes: np.ndarray, counts: np.ndarray, bits: int
) -> pa.RecordBatch:
    """Partition a shard's ``counts`` for aggregation by the top ``bits`` bits of each hash.

    ``hashes`` must be sorted in ascending order.
    """
    host, shard_id, num_shards = (
        shard[col][0].as_py() for col in ("host", "shard", "shards")
    )
    return _build_counts_batch(
        hashes >> 64 - bits,
        counts,
        host,
        shard_id,
        shard_id,
        bits,
        _routing_bits(num_shards),
    )


def _build_counts_batch(
    keys: np.ndarray, counts: np.ndarray, *route: int
) -> pa.RecordBatch:
    host, sender, lane, bits, to_route = route
    hop_bits = min(to_route, _BITS_PER_HOP)
    compressor = zstandard.ZstdCompressor(1)
    prefixes = (keys >> bits - hop_bits).view(np.int64)
    offsets = run_offsets(prefixes)
    slices = [slice(start, stop) for start, stop in pairwise(offsets)]
    next_route = (
        host,
        sender,
        lane % 2 ** (to_route - hop_bits),
        bits - hop_bits,
        to_route - hop_bits,
    )
    columns = [
        *(np.full(len(slices), value) for value in next_route),
        prefixes[offsets[:-1]],
        [
            _pack(np.diff(keys[part], prepend=np.uint64(0)), compressor)
            for part in slices
        ],
        [_pack(counts[part], compressor) for part in slices],
    ]
    return pa.record_batch(columns, schema=to_arrow_schema(PARTIAL_COUNTS_SCHEMA))


def aggregate_partial_counts(
    partial_counts: DataFrame, name: str, max_shards: int
) -> DataFrame:
    """Return one row per input ``shard``, with its encoded totals in the column ``name``.

    ``max_shards`` is the shard count of the largest host.
    """

    def forward_counts(bucket: pa.Table) -> pa.Table:
        route = [
            bucket[col][0].as_py()
            for col in ("host", "bucket", "lane", "bits", "to_route")
        ]
        batches = (
            [_build_counts_batch(*_sum_by_key(bucket)[:2], *route)] if route[-1] else []
        )
        return pa.Table.from_batches(batches, to_arrow_schema(PARTIAL_COUNTS_SCHEMA))

    def resolve_totals(bucket: pa.Table, relay_totals: pa.Table | None) -> pa.Table:
        _, totals, key_indices = _sum_by_key(bucket)
        totals = decode_totals(relay_totals[name][0]) if relay_totals else totals
        compressor = zstandard.ZstdCompressor(1)
        packed = pa.array(
            [_pack(totals[indices], compressor) for indices in key_indices]
        )
        return bucket.select(["shard", "prefix"]).append_column("totals", packed)

    bucketed = partial_counts.withColumn("bucket", F.xxhash64("host", "prefix", "lane"))
    buckets = bucketed.repartition("bucket").groupBy("bucket")
    schema = "shard long, prefix long, totals binary"
    if _routing_bits(max_shards) > _BITS_PER_HOP:
        num_relays = -(-max_shards // 2**_BITS_PER_HOP)
        relay_totals = aggregate_partial_counts(
            buckets.applyInArrow(forward_counts, PARTIAL_COUNTS_SCHEMA),
            name,
            num_relays,
        )
        totals_df = buckets.cogroup(relay_totals.groupBy("shard")).applyInArrow(
            resolve_totals, schema
        )
    else:
        totals_df = buckets.applyInArrow(
            lambda bucket: resolve_totals(bucket, None), schema
        )
    sorted_totals = F.sort_array(F.collect_list(F.struct("prefix", "totals")))
    return totals_df.groupBy("shard").agg(sorted_totals["totals"].alias(name))


def _sum_by_key(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a bucket's unique keys, their totals, and each record's indices into those keys."""
    decompressor = zstandard.ZstdDecompressor()
    keys = [
        _unpack(deltas, decompressor).cumsum() for deltas in bucket["steps"].to_pylist()
    ]
    counts = np.concatenate(
        [_unpack(blob, decompressor) for blob in bucket["counts"].to_pylist()]
    )
    unique_keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    split_offsets = lengths_to_offsets(list(map(len, keys)))[1:-1]
    return (
        unique_keys,
        np.bincount(key_indices, counts),
        np.split(key_indices, split_offsets),
    )


def decode_totals(encoded: pa.ListScalar) -> np.ndarray:
    """Decode the host-wide total for each hash that a shard sent."""
    decompressor = zstandard.ZstdDecompressor()
    return np.concatenate(
        [_unpack(blob, decompressor) for blob in encoded.as_py()]
    ).astype(np.int64)


def _pack(values: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Byte-shuffle and compress uint64 values, low bytes first, so zero high bytes compress well."""
    return compressor.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    )


def _unpack(packed: bytes, decompressor: zstandard.ZstdDecompressor) -> np.ndarray:
    byte_planes = np.frombuffer(decompressor.decompress(packed), np.uint8).reshape(
        8, -1
    )
    return np.ascontiguousarray(byte_planes.T).view("<u8").ravel()
