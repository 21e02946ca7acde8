"""Read and write a tokenized corpus as flat binary files, sorted by ascending ``doc_id``.

Token ids are mapped to their corpus-wide frequency rank, so most fit in one byte, and then encoded
with Stream VByte. A dataset directory contains:

``format.json``
    The tokenizer and manifest names, the end-of-document id and ``ids_by_rank``. Written last.
``manifest-*/``
    Parquet, one row per shard: ``file``, ``start`` (token offset), ``n_docs`` and ``n_tokens``.
``shards/*.svb``
    A header (:data:`HEADER_DTYPE`), one entry per document (:data:`ENTRY_DTYPE`), the control
    bytes of all documents, then their data bytes. The header's CRC-32 covers everything after it.

Each task attempt writes shards under unique names, and the manifest lists only those of committed
tasks. A lost executor may leave orphan files, but they are never read.
"""

import zlib
from collections.abc import Iterator
from dataclasses import replace
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm import stream_vbyte
from tallydesk.llm.batches import (
    bounded_slices,
    broadcast,
    byte_slices,
    chunked_udf,
    chunks,
)
from tallydesk.llm.documents import sanitize_text
from tallydesk.llm.ragged import Ragged, lengths_to_offsets
from tallydesk.llm.tokenizer import ID_DTYPE, Encoder
from tallydesk.operators.ordered import OrderedRows, WindowFrame, running_sum
from tallydesk.sources import storage
from tallydesk.sources.scratch import materialize

MAGIC = b"TOKSVB01"
HEADER_DTYPE = np.dtype([("magic", "S8"), ("n_docs", "<u4"), ("crc32", "<u4")])
ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("n_data", "<u4")]
)
SHARD_BYTES = 32 * 2**20

_MANIFEST_SCHEMA = "file string, start long, n_docs long, n_tokens long"
_TOKENS_PER_CHUNK = 2**19


def write_token_files(
    docs: DataFrame,
    dataset_dir: str,
    encoder: Encoder,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each full ``text``, append ``end_id`` and write a new dataset to ``dataset_dir``.

    Null text is treated as empty. Every row is written: null ids sort last, and ties are broken by
    text hash. Shards roll over at a document boundary at about ``shard_bytes``. The directory must
    be accessible to both Spark and PyArrow on every executor. Other columns are ignored, and empty
    input produces a dataset with no shards. Tokenization needs about twelve times the size of a
    task's longest text in memory.
    """
    spark = docs.sparkSession
    vocab_size = max(encoder.id_count, end_id + 1)
    if storage.read_json(spark, f"{dataset_dir}/format.json") is not None:
        raise FileExistsError(f"{dataset_dir} already holds token files.")
    id_dtype = np.min_scalar_type(vocab_size - 1).str
    tokenized_df = _tokenize(docs, encoder, end_id, id_dtype)
    ids_by_rank = np.argsort(
        -_count_token_frequencies(tokenized_df, id_dtype, vocab_size), kind="stable"
    )
    ranks = np.argsort(ids_by_rank).astype(ID_DTYPE)
    shards_uri = _shard_folder_uri(spark, dataset_dir)

    def encode_ranks(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = Ragged.from_binary(batch["ids"], id_dtype)
        control, data = stream_vbyte.encode(replace(ids, values=ranks.take(ids.values)))
        encoded_cols = {"control": control.to_binary(), "data": data.to_binary()}
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": ids.lengths, **encoded_cols}
        )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = map(encode_ranks, chunks(batches, "ids"))
        for shard_idx, shard in enumerate(
            _split_into_shards(encoded_batches, shard_bytes)
        ):
            name = f"{TaskContext.get().partitionId():010}-{shard_idx:06}-{uuid4().hex}.svb"
            _write_shard(f"{shards_uri}/{name}", shard)
            n_tokens = shard["n_tokens"].to_numpy().sum()
            yield pa.record_batch(
                {"file": [name], "n_docs": [len(shard)], "n_tokens": [n_tokens]}
            )

    # Range partitioning samples its input, running the upstream plan twice, so encode afterwards.
    sort_cols = [F.asc_nulls_last("doc_id"), "text_hash", "serial"]
    shard_stats_df = materialize(
        tokenized_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "ids")
        .mapInArrow(write_shards, "file string, n_docs long, n_tokens long")
    )
    ordered_shards = OrderedRows.of(shard_stats_df, [], ["file"])
    manifest_df = ordered_shards.with_running(
        start=running_sum("n_tokens", WindowFrame.BEFORE)
    ).rows
    metadata = {
        "tokenizer": encoder.name,
        "end_id": end_id,
        "manifest": f"manifest-{uuid4().hex}",
        "ids_by_rank": ids_by_rank.tolist(),
    }
    manifest_df.write.parquet(f"{dataset_dir}/{metadata['manifest']}")
    storage.write_json(spark, f"{dataset_dir}/format.json", metadata)


def read_token_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds the original token ids as little-endian unsigned 32-bit integers. A corrupt shard
    fails the read.
    """
    metadata = storage.read_json(spark, f"{dataset_dir}/format.json")
    if metadata is None:
        raise FileNotFoundError(f"{dataset_dir} holds no finished token files.")
    ids_by_rank = np.array(metadata["ids_by_rank"], dtype=ID_DTYPE)
    shards_uri = _shard_folder_uri(spark, dataset_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from read_shard(
                    f"{shards_uri}/{shard['file']}", ids_by_rank, shard["start"]
                )

    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{dataset_dir}/{metadata['manifest']}"
    )
    return manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "start"
    ).mapInArrow(read_shards, "doc_id long, start long, n_tokens long, ids binary")


def read_shard(
    uri: str, ids_by_rank: np.ndarray, token_offset: int = 0
) -> Iterator[pa.RecordBatch]:
    """Yield the documents of a shard that starts at ``token_offset`` in the dataset."""
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as stream:
        content = np.frombuffer(stream.read_buffer(), np.uint8)
    (header,), body = (
        content[: HEADER_DTYPE.itemsize].view(HEADER_DTYPE),
        content[HEADER_DTYPE.itemsize :],
    )
    if header["magic"] != MAGIC or header["crc32"] != zlib.crc32(body):
        raise ValueError(f"{uri} is damaged or is not a token shard.")
    entries = body[: ENTRY_DTYPE.itemsize * int(header["n_docs"])].view(ENTRY_DTYPE)
    token_counts = entries["n_tokens"].astype(np.int64)
    control_offsets = entries.nbytes + lengths_to_offsets(
        stream_vbyte.control_lengths(token_counts)
    )
    data_offsets = control_offsets[-1] + lengths_to_offsets(entries["n_data"])
    doc_starts = token_offset + lengths_to_offsets(token_counts)
    for row_slice in bounded_slices(token_counts, _TOKENS_PER_CHUNK):
        control, data = (
            body[offsets[row_slice.start] : offsets[row_slice.stop]]
            for offsets in (control_offsets, data_offsets)
        )
        ranks = stream_vbyte.decode(control, data, token_counts[row_slice])
        ids = replace(ranks, values=ids_by_rank.take(ranks.values))
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    entries["doc_id"][row_slice], mask=~entries["has_id"][row_slice]
                ),
                "start": doc_starts[row_slice],
                "n_tokens": token_counts[row_slice],
                "ids": ids.to_binary().cast(pa.binary()),
            }
        )


def _shard_folder_uri(spark: SparkSession, dataset_dir: str) -> str:
    """Return the shard directory as a PyArrow URI, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    uri = quote(storage.qualify_path(spark, f"{dataset_dir}/shards"), safe=":/@")
    return uri.replace("s3a://", "s3://", 1) if uri.startswith("s3a://") else uri


def _tokenize(
    docs: DataFrame, encoder: Encoder, end_id: int, id_dtype: str
) -> DataFrame:
    """Tokenize the documents and materialize the ids for reuse when counting and writing.

    ``serial`` is only a salt that spreads heavily duplicated rows across partitions.
    """
    encoder_bc = broadcast(docs.sparkSession, encoder)

    def tokenize(texts: pa.Array) -> pa.Array:
        ids = encoder_bc.value.encode(texts)
        return (
            replace(ids, values=ids.values.astype(id_dtype))
            .padded(1, end_id)
            .to_binary()
        )

    tokenized_df = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.monotonically_increasing_id().alias("serial"),
        chunked_udf(tokenize, "binary")(sanitize_text()).alias("ids"),
    )
    return materialize(tokenized_df, compression="zstd")


def _count_token_frequencies(
    tokenized_df: DataFrame, id_dtype: str, vocab_size: int
) -> np.ndarray:
    """Count the occurrences of each token id across the corpus."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, dtype=np.int64)
        for chunk in chunks(batches, "ids"):
            ids = Ragged.from_binary(chunk["ids"], id_dtype)
            counts += np.bincount(ids.values, minlength=vocab_size)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = tokenized_df.select("ids").mapInArrow(
        count_ids, "id long, n long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, dtype=np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in byte_slices(batch["data"], shard_bytes // 8):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= shard_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _write_shard(uri: str, shard: pa.Table) -> None:
    control, data = (Ragged.from_binary(shard[name]) for name in ("control", "data"))
    entries = np.empty(len(shard), dtype=ENTRY_DTYPE)
    entries["doc_id"] = shard["doc_id"].fill_null(0).to_numpy()
    entries["has_id"] = shard["doc_id"].is_valid().to_numpy()
    entries["n_tokens"], entries["n_data"] = shard["n_tokens"].to_numpy(), data.lengths
    body = [entries.view(np.uint8), control.values, data.values]
    crc32 = 0
    for section in body:
        crc32 = zlib.crc32(section, crc32)
    file_system, path = FileSystem.from_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(path) as stream:
        for section in [
            np.array((MAGIC, len(shard), crc32), dtype=HEADER_DTYPE).tobytes(),
            *body,
        ]:
            stream.write(section)
