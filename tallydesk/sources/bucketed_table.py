"""Plain Parquet tables, partitioned by period and key bucket, with partition-level upserts.

An upsert is a join followed by a dynamic partition overwrite, and lookups use partition pruning.
The partition count is periods times buckets, regardless of the number of rows or upserts.
Only changed rows and rows from small files are shuffled; the rest are copied without a shuffle.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydesk.operators.rows import union_by_name, with_bloom_filter_flag
from tallydesk.schemas import INT, LONG, record
from tallydesk.session import run_in_parallel, clone_session
from tallydesk.sources import storage
from tallydesk.sources.tables import truncate_dataset, empty_table, read_dataset

BUCKET_COLUMN = "bucket"

# Bucket count for new tables. Defaults to one bucket per eight cores.
BUCKETS_SETTING = "spark.tallydesk.keyBuckets"
_CORES_PER_BUCKET = 8

# Upserts compact files below this size with the incoming rows, so small files do not accumulate.
SMALL_FILE_SETTING = "spark.tallydesk.smallFileBytes"
_DEFAULT_SMALL_FILE_BYTES = 2 * 2**20

# Concurrent output writers let a task copy rows to their partitions without sorting them.
_COPY_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class BucketedTable:
    """A table partitioned as ``period=.../bucket=...``. Supports one writer at a time.

    The bucket is a hash of the first column in ``keys``. ``period`` names a non-null calendar
    column; without one, the table is partitioned by bucket only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        period: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys, self.period = list(keys), period
        self.partitioning = [period, BUCKET_COLUMN] if period else [BUCKET_COLUMN]
        self.stored = record(schema, **{BUCKET_COLUMN: INT})
        self._layout = f"{path}/_layout.json"
        self._folder = " || '/' || ".join(
            f"'{name}=' || {name}" for name in self.partitioning
        )

    def _new_layout(self) -> dict[str, int]:
        default_buckets = max(
            self.spark.sparkContext.defaultParallelism // _CORES_PER_BUCKET, 1
        )
        return {
            "buckets": int(self.spark.conf.get(BUCKETS_SETTING, str(default_buckets)))
        }

    def _saved_layout(self) -> dict[str, int]:
        """Return the layout the table was created with, initializing it for a new table."""
        if layout := storage.read_json(self.spark, self._layout):
            return layout
        if storage.is_committed(self.spark, self.path):
            raise ValueError(
                f"{self.path} does not say how it is bucketed; load it again."
            )
        storage.write_json(self.spark, self._layout, self._new_layout())
        return self._saved_layout()

    def bucketed(self, rows: DataFrame, num_buckets: int | None = None) -> DataFrame:
        """Add the bucket column to ``rows``."""
        count = F.lit(num_buckets or self._saved_layout()["buckets"])
        return rows.withColumn(
            BUCKET_COLUMN, F.pmod(F.xxhash64(self.keys[0]), count).cast(INT)
        )

    def scan(self, periods: Collection | None = None) -> DataFrame:
        """Read rows with the bucket column. If set, ``periods`` also prunes the file listing."""
        return self._scan(self.spark, periods).drop("_file_bytes")

    def _scan(self, session: SparkSession, periods: Collection | None) -> DataFrame:
        names = storage.list_dir(self.spark, self.path)
        if periods is None:
            folders = [self.path] if any("=" in name for name in names) else []
        else:
            period_folders = {f"{self.period}={period}" for period in periods}
            folders = [
                f"{self.path}/{name}" for name in names if name in period_folders
            ]
        if not folders:
            return empty_table(session, record(self.stored, _file_bytes=LONG))
        df = (
            session.read.schema(self.stored)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        return df.withColumn("_file_bytes", F.col("_metadata.file_size"))

    def read(self, periods: Collection | None = None) -> DataFrame:
        """Read the table, optionally limited to ``periods``. An unwritten table reads as empty."""
        return self.scan(periods).to(self.schema)

    def read_around(self, lookup_df: DataFrame, since: str | None = None) -> DataFrame:
        """Read the buckets that the keys in ``lookup_df`` hash to.

        If it has the period column, read only its periods; otherwise read from ``since`` onward.
        """
        if self.period in lookup_df.columns:
            partitions = self._partitions_of(self.bucketed(lookup_df))
            return self._read_partitions(self.spark, partitions).drop("_file_bytes")
        (buckets,) = self.bucketed(lookup_df).agg(F.collect_set(BUCKET_COLUMN)).first()
        all_periods = (
            name.partition("=")[2] for name in storage.list_dir(self.spark, self.path)
        )
        periods = since and [period for period in all_periods if period >= since]
        return self.scan(periods).filter(F.col(BUCKET_COLUMN).isin(buckets))

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Read the rows whose keys appear in ``lookup_df``, using null-safe equality."""
        return self._join_by_key(
            self.read_around(lookup_df), lookup_df, "left_semi"
        ).to(self.schema)

    def _join_by_key(self, rows: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_{name}")) for name in self.keys
        ]
        other_keys_df = other_df.selectExpr(
            *(f"{name} AS _{name}" for name in self.keys)
        )
        return rows.join(other_keys_df, join_condition, how)

    def _partitions_of(self, bucketed_df: DataFrame) -> set[str]:
        return set(bucketed_df.selectExpr(f"collect_set({self._folder})").first()[0])

    def _read_partitions(
        self, session: SparkSession, partitions: Collection[str]
    ) -> DataFrame:
        periods = {folder.split("/")[0].partition("=")[2] for folder in partitions}
        in_list = ", ".join(map(repr, sorted(partitions))) or "NULL"
        df = self._scan(session, periods if self.period else None)
        return df.filter(f"{self._folder} IN ({in_list})")

    def _laid_out(self, bucketed_df: DataFrame) -> DataFrame:
        rebalanced_df = bucketed_df.to(self.stored).hint(
            "rebalance", *self.partitioning
        )
        return rebalanced_df.sortWithinPartitions(*self.partitioning, *self.keys)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.partitionBy(*self.partitioning).option("compression", "zstd")

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(self.path, mode="overwrite")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table in one partitioned write."""
        layout = self._new_layout()
        self._write(self._laid_out(self.bucketed(rows, layout["buckets"])), "static")
        storage.write_json(self.spark, self._layout, layout)

    def stage(
        self,
        rows: DataFrame,
        replacing: DataFrame | None,
        folder: str,
        otherwise_new: bool = False,
    ) -> list[str]:
        """Stage the full new contents of the partitions affected by an :class:`Upsert`.

        Return the partitions that the upsert empties.
        """
        changed_df = self.bucketed(
            rows if replacing is None else union_by_name(rows, replacing)
        )
        partitions = self._partitions_of(changed_df)
        existing_df = self._read_partitions(
            clone_session(self.spark, _COPY_SETTINGS), partitions
        )
        merged_df = self._changed(
            existing_df, replacing if otherwise_new else changed_df, self.bucketed(rows)
        )
        self._writer(merged_df).parquet(folder)
        if replacing is None:
            return []
        unstaged = (
            name
            for name in partitions
            if not storage.exists(self.spark, f"{folder}/{name}")
        )
        return sorted(filter(self._has_files, unstaged))

    def _changed(
        self,
        existing_df: DataFrame,
        deletes_df: DataFrame | None,
        inserts_df: DataFrame,
    ) -> DataFrame:
        """Drop the keys in ``deletes_df``, add ``inserts_df`` and prepare the rows for writing."""
        small_file_bytes = int(
            self.spark.conf.get(SMALL_FILE_SETTING, str(_DEFAULT_SMALL_FILE_BYTES))
        )
        can_copy = F.col("_file_bytes") >= small_file_bytes
        copy_dfs, shuffle_df = [], existing_df
        if not existing_df.filter(can_copy).isEmpty():
            if deletes_df is not None:
                existing_df = with_bloom_filter_flag(
                    existing_df, "_may_leave", deletes_df.to(self.stored), self.keys
                )
                can_copy &= ~F.col("_may_leave")
            copy_dfs = [existing_df.filter(can_copy).to(self.stored)]
            shuffle_df = existing_df.filter(~can_copy)
        if deletes_df is not None:
            shuffle_df = self._join_by_key(shuffle_df, deletes_df, "left_anti")
        return union_by_name(
            *copy_dfs,
            self._laid_out(
                union_by_name(shuffle_df.to(self.stored), inserts_df.to(self.stored))
            ),
        )

    def _has_files(self, partition: str) -> bool:
        names = storage.list_dir(self.spark, f"{self.path}/{partition}")
        return any(name.startswith("part-") for name in names)

    def overwrite_from(self, folder: str, emptied: Sequence[str]) -> None:
        """Overwrite the affected partitions with the output of :meth:`stage`. Idempotent."""
        staged_df = read_dataset(
            clone_session(self.spark, _COPY_SETTINGS), folder, self.stored
        )
        self._write(staged_df, "dynamic")
        for partition in emptied:
            truncate_dataset(self.spark, f"{self.path}/{partition}")
        # Remove an empty period's bucket folders so it no longer counts as a table partition.
        for parent in {
            partition.rpartition("/")[0] for partition in emptied if self.period
        }:
            if self.scan([parent.partition("=")[2]]).isEmpty():
                truncate_dataset(self.spark, f"{self.path}/{parent}")


class HistoryTable(BucketedTable):
    """An append-only table. Each batch adds a ``batch=...`` folder to the partitions it affects.
    Replaying a batch overwrites only those folders; other data is never rewritten."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str, period: str
    ):
        super().__init__(spark, path, record(schema, batch=LONG), [key], period)
        self.partitioning.append("batch")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch of rows."""
        batch_df = self.bucketed(rows).withColumn("batch", F.lit(batch_id))
        self._write(self._laid_out(batch_df), "dynamic")


class Upsert(NamedTuple):
    """An upsert of ``rows`` into ``table`` that also deletes the existing keys in ``replacing``.

    A row that changes period must appear in ``replacing`` with its old period. Both DataFrames are
    read more than once, so they should be materialized. ``otherwise_new`` guarantees that keys in
    ``rows`` are new unless they appear in ``replacing``, which avoids looking them up.
    """

    table: BucketedTable
    rows: DataFrame
    replacing: DataFrame | None = None
    otherwise_new: bool = False


class StagedCommitter:
    """Applies each named commit to a set of tables exactly once, even across repeated failures.

    Spark does not overwrite multiple partitions atomically, so their new contents are staged in
    ``folder`` first, and the commit is marked done once all are overwritten. A staged but
    incomplete commit is rolled forward before the next one starts.
    """

    def __init__(self, spark: SparkSession, folder: str, *tables: BucketedTable):
        self._spark = spark
        self._folder = folder
        self._tables = tables

    def outcome(self, name: str) -> dict[str, Any] | None:
        """Return a completed commit's stats, with the previous commit's name under ``follows``."""
        return storage.read_json(self._spark, f"{self._folder}/{name}.done")

    def apply(
        self, name: str, prepare: Callable[[], tuple[Sequence[Upsert], dict[str, Any]]]
    ) -> dict[str, Any]:
        """Commit the upserts that ``prepare`` derives from the current tables, unless already done.

        ``prepare`` returns at most one upsert per table, plus the stats for :meth:`outcome`.
        """
        last_commit = storage.read_json(self._spark, f"{self._folder}/staged.json")
        if last_commit and not self.outcome(last_commit["name"]):
            self._finish(**last_commit)
        if saved_outcome := self.outcome(name):
            return saved_outcome
        upserts, stats = prepare()
        staging_folder = f"rows-{uuid4().hex}"
        table_indices = [self._tables.index(u.table) for u in upserts]
        tasks = (
            partial(
                table.stage,
                rows,
                replacing,
                f"{self._folder}/{staging_folder}/{index}",
                otherwise_new,
            )
            for index, (table, rows, replacing, otherwise_new) in zip(
                table_indices, upserts, strict=True
            )
        )
        emptied = list(
            zip(table_indices, run_in_parallel(self._spark, *tasks), strict=True)
        )
        outcome = {**stats, "follows": last_commit and last_commit["name"]}
        manifest = {
            "name": name,
            "rows": staging_folder,
            "emptied": emptied,
            "outcome": outcome,
        }
        storage.write_json(self._spark, f"{self._folder}/staged.json", manifest)
        self._finish(**manifest)
        file_system, staging_path = storage.resolve_path(
            self._spark, f"{self._folder}/{staging_folder}"
        )
        file_system.delete(staging_path, True)
        return outcome

    def _finish(
        self, name: str, rows: str, emptied: Sequence, outcome: dict[str, Any]
    ) -> None:
        tasks = (
            partial(
                self._tables[index].overwrite_from,
                f"{self._folder}/{rows}/{index}",
                partitions,
            )
            for index, partitions in emptied
        )
        run_in_parallel(self._spark, *tasks)
        storage.write_json(self._spark, f"{self._folder}/{name}.done", outcome)
