"""Parquet tables with one directory per batch ID, so that replays are idempotent.

A batch becomes visible once Spark commits its directory. Rewriting it overwrites that directory,
and a job that reads only the batches ``before`` its own gets the same input on every retry.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallydesk.sources import storage
from tallydesk.sources.tables import empty_table, write_dataset


class AppendTable:
    """A Parquet table to which each batch appends its own partition."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, unit: str = "batch"
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._prefix = f"{unit}="

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{self._prefix}{batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return a DataFrame that reads it back."""
        write_dataset(df.to(self.schema), self._folder(batch_id))
        return self.read_batches([batch_id])

    def _newest_first(self, before: int | None) -> Iterator[int]:
        dir_names = [
            n
            for n in storage.list_dir(self.spark, self.path)
            if n.startswith(self._prefix)
        ]
        for batch_id in sorted(
            (int(name.removeprefix(self._prefix)) for name in dir_names), reverse=True
        ):
            in_range = before is None or batch_id < before
            if in_range and storage.is_committed(self.spark, self._folder(batch_id)):
                yield batch_id

    def batches(self, before: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order, optionally only those below ``before``."""
        return sorted(self._newest_first(before))

    def latest(self, before: int | None = None) -> list[int]:
        """Return a list containing the latest committed batch ID, or an empty list if none."""
        return list(islice(self._newest_first(before), 1))

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches."""
        if not batch_ids:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder, batch_ids)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, optionally only those with an ID below ``before``."""
        return self.read_batches(self.batches(before))

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read only the latest committed batch, for tables where each batch is a full snapshot."""
        return self.read_batches(self.latest(before))
