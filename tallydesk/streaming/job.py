"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallydesk.sources.bucketed_table import BucketedTable, StagedCommitter, Upsert
from tallydesk.sources.scratch import materialize, scratch_scope

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_START_LOCK = Lock()


class StreamJob(ABC):
    """Incrementally updates output tables from files that arrive in an input directory.

    After a failure, Spark retries the last micro-batch with the same batch ID, so :meth:`process`
    must be idempotent.

    Each batch reads the oldest files up to ``max_batch_bytes``, and always at least one file. The
    remaining files are deferred to later batches.
    """

    output_mode = "append"
    max_batch_bytes: int | None = 64 * 2**30

    def __init__(
        self, spark: SparkSession, output: str, state_partitions: int | None = None
    ):
        self.spark = spark
        self.output = output
        self._state_partitions = state_partitions

    @abstractmethod
    def stream(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`process`."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, input_dir: str, **trigger: Any) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint, with any trigger that Spark supports."""

        def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.process(batch, batch_id)

        read_options = (
            {"maxBytesPerTrigger": self.max_batch_bytes} if self.max_batch_bytes else {}
        )
        writer = (
            self.stream(self.spark.readStream.options(**read_options), input_dir)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                f"{self.output}/_checkpoints/{type(self).__name__}",
            )
            .foreachBatch(process_with_cleanup)
            .trigger(**(trigger or {"processingTime": "0 seconds"}))
        )
        # A query copies the session config at startup and uses it to partition its state store.
        with _START_LOCK:
            original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS)
            self.spark.conf.set(
                _SHUFFLE_PARTITIONS, self._state_partitions or original_partitions
            )
            try:
                return writer.start()
            finally:
                self.spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)

    def catch_up(self, input_dir: str) -> None:
        """Process all currently available input, then stop."""
        self.start(input_dir, availableNow=True).awaitTermination()


class UpsertJob(StreamJob):
    """A streaming job that applies each batch's upserts to its keyed ``tables`` exactly once."""

    tables: Sequence[BucketedTable]

    @abstractmethod
    def upserts(self, batch: DataFrame, batch_id: int) -> Sequence[Upsert]:
        """Compute a materialized batch's upserts against the table state after the previous batch."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        materialized_batch = materialize(batch, self.spark)
        committer = StagedCommitter(
            self.spark, f"{self.output}/_staging/{type(self).__name__}", *self.tables
        )
        committer.apply(
            f"batch-{batch_id}",
            lambda: (self.upserts(materialized_batch, batch_id), {}),
        )
