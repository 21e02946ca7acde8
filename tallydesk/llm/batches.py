"""Getting work to NumPy inside tasks: shared values, and Arrow batches of bounded size."""

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 2**20

_BATCH_BYTES_SETTING, _BATCH_BYTES = (
    "spark.sql.execution.arrow.maxBytesPerBatch",
    6 * 2**20,
)


@dataclass(frozen=True)
class _PickleByValue:
    """Unpickles as ``value``. A broadcast uses plain pickle, which only names a value's class."""

    value: Any

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Send a value of bounded size, and the code of its class, to each worker once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Have the session send a few megabytes to Python at a time, unless it has its own limit.

    Batches of texts are otherwise ten times that size, and several copies of each exist outside
    the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _release_memory() -> None:
    """Hand back what a long-lived worker's earlier batches and tasks have left behind."""
    if pa.total_allocated_bytes() > _BATCH_BYTES:
        gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose ``sizes`` add up to at most ``limit``, or that hold one item."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        reach = ends[start] - sizes[start] + limit
        stop = max(int(np.searchsorted(ends, reach, side="right")), start + 1)
        yield slice(start, stop)
        start = stop


def byte_slices(cells: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of strings, binaries or lists with at most ``limit`` bytes, or one longer cell."""
    if pa.types.is_list(cells.type):
        values = limit // cells.type.value_type.byte_width
        return bounded_slices(cells.value_lengths().fill_null(0).to_numpy(), values)
    return bounded_slices(pc.binary_length(cells).fill_null(0).to_numpy(), limit)


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """A task's rows in portions with about ``limit`` bytes in ``column``."""
    for batch in batches:
        _release_memory()
        yield from (batch[rows] for rows in byte_slices(batch[column], limit))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.Table]:
    """Like :func:`chunks`, for portions that may be larger than the batches."""
    pending, size = [], 0
    for chunk in chunks(batches, column, min(limit, CHUNK_BYTES)):
        if pending and size + chunk[column].nbytes > limit:
            yield pa.Table.from_batches(pending)
            pending, size = [], 0
        pending.append(chunk)
        size += chunk[column].nbytes
    if pending:
        yield pa.Table.from_batches(pending)


def chunked_udf(
    compute: Callable[..., pa.Array], return_type: str, limit: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """An Arrow UDF that calls ``compute`` on about ``limit`` bytes of its first argument at a time.

    Spark batches by row count, while working memory follows the length of the texts.
    """

    def in_chunks(*columns: pa.Array) -> pa.Array:
        _release_memory()
        slices = byte_slices(columns[0], limit)
        return pa.concat_arrays(
            [compute(*(cells[rows] for cells in columns)) for rows in slices]
        )

    in_chunks.__name__ = compute.__name__
    return F.arrow_udf(in_chunks, return_type)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """One struct per row of some equally long columns."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str, max_rows: int
) -> Iterator[tuple[pa.Table, bool]]:
    """Regroup batches that are sorted by the integer ``key`` into tables of at most ``max_rows``.

    A table comes with True if it holds all rows of its keys. A key with more than ``max_rows``
    rows comes in tables of its own, each with False.
    """
    pending, cut_key = None, None

    def take_front() -> tuple[pa.Table, bool]:
        nonlocal pending, cut_key
        keys = pending[key][: max_rows + 1].to_numpy()
        if len(keys) > max_rows and keys[0] == keys[-1]:
            cut_key = keys[0]
        is_whole = bool(keys[0] != cut_key)
        if not is_whole:
            stop = min(np.searchsorted(keys, cut_key, side="right"), max_rows)
        else:
            stop = (
                np.searchsorted(keys, keys[-1]) if len(keys) > max_rows else len(keys)
            )
        front, pending = pending[:stop], pending[stop:]
        return front, is_whole

    for batch in batches:
        arrived = pa.Table.from_batches([batch])
        pending = arrived if pending is None else pa.concat_tables([pending, arrived])
        while len(pending) > max_rows:
            yield take_front()
    while pending:
        yield take_front()
