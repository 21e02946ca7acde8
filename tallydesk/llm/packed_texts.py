"""Text compression for joins, at just over half the size that the shuffle codec achieves.

Each Python operator in a task occupies a worker. Avoid broadcast joins on compressed texts, since
they would put compression and decompression in the same task.
"""

import pyarrow as pa
import zstandard
from pyspark.sql import Column

from tallydesk.llm.batches import chunked_udf


def pack_texts(texts: Column) -> Column:
    """Compress a string or binary column with Zstandard, preserving nulls."""

    def compress_batch(values: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor().compress
        return pa.array(
            [value and compress(value) for value in values.to_numpy(False)], pa.binary()
        )

    return chunked_udf(compress_batch, "binary")(texts.cast("binary"))


def unpack(compressed: pa.Array) -> pa.Array:
    """Decompress an Arrow array of compressed texts to bytes."""
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(
        [value and decompress(value) for value in compressed.to_numpy(False)],
        pa.large_binary(),
    )


def unpack_texts(compressed: Column) -> Column:
    """Decompress a column of compressed texts to strings."""

    def decompress_batch(values: pa.Array) -> pa.Array:
        return unpack(values).cast(pa.binary())

    return chunked_udf(decompress_batch, "binary")(compressed).cast("string")
