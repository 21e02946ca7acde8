"""A Parquet table partitioned by ``trade_month``, with merge support and catalog registration."""

import json
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydesk.operators.rows import with_bloom_filter_flag
from tallydesk.sources import storage
from tallydesk.sources.bucketed_table import BucketedTable, StagedCommitter, Upsert
from tallydesk.sources.scratch import materialize

MONTH_COLUMN = "trade_month"

_MERGE_COUNT_EXPRS = {
    "inserted": "count_if(_rival_month IS NULL)",
    "updated": "count_if(_wins AND _rival_month IS NOT NULL)",
    "ignored": "count_if(NOT _wins)",
}


class MergeResult(NamedTuple):
    """A merge's changed ``months``, its row counts and the previous merge's ID (``follows``).

    ``counts_by`` breaks the counts down by the values of the ``count_by`` column, if one was given.
    """

    follows: str | None
    months: list[str]
    inserted: int
    updated: int
    ignored: int
    counts_by: dict[str, dict[str, int]]


class MonthlyTable(BucketedTable):
    """A table with one row per key, partitioned as ``trade_month=.../bucket=...``.

    A key can move to another month but never changes bucket. A merge therefore finds matching rows
    by reading a few columns of the source keys' buckets, and rewrites only the partitions that
    gain or lose a row. Readers ignore the ``_merges`` folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        catalog_name: str | None = None,
    ):
        super().__init__(spark, path, schema, keys, period=MONTH_COLUMN)
        self.catalog_name = catalog_name
        self._merges = StagedCommitter(spark, f"{path}/_merges", self)

    def replace(self, rows: DataFrame) -> None:
        self._register()
        super().replace(rows)
        self.publish()

    def overwrite_from(self, folder: str, emptied: Sequence[str]) -> None:
        super().overwrite_from(folder, emptied)
        self.publish()

    def publish(self) -> None:
        """Register the table and sync its partitions to the catalog, if it has a catalog name."""
        if self.catalog_name is not None:
            self._register()
            self._catalog_sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS")

    def _catalog_sql(self, statement: str, **params: str) -> DataFrame:
        return self.spark.sql(statement, {"name": self.catalog_name, **params})

    def _register(self) -> None:
        """Register an external table if needed. Raise if the name points to another location."""
        if self.catalog_name is None:
            return
        location = storage.qualify_path(self.spark, self.path)
        if not self.spark.catalog.tableExists(self.catalog_name):
            self._catalog_sql(
                f"CREATE TABLE IDENTIFIER(:name) ({self.stored.toDDL()}) USING parquet "
                f"PARTITIONED BY ({', '.join(self.partitioning)}) LOCATION :location",
                location=location,
            )
            return
        (details,) = self._catalog_sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON"
        ).first()
        existing_location = json.loads(details).get("location")
        if (
            existing_location is None
            or storage.qualify_path(self.spark, existing_location) != location
        ):
            raise ValueError(
                f"The table {self.catalog_name} already exists outside {location}."
            )

    def has_merged(self, merge_id: str) -> bool:
        """Return whether the merge with this ID has completed."""
        return self._merges.outcome(merge_id) is not None

    def merge(
        self,
        merge_id: str,
        source_df: DataFrame,
        precedence: Column,
        count_by: str | None = None,
        stored: bool = False,
    ) -> MergeResult:
        """Upsert ``source_df`` (one row per key), unless ``merge_id`` has already been applied.

        A source row replaces an existing row only if its ``precedence`` is strictly smaller.
        Counts are also grouped by ``count_by``, a low-cardinality string column.
        The source is read several times, so it is materialized first unless ``stored`` is set.
        """

        def prepare() -> tuple[list[Upsert], dict[str, Any]]:
            rows = source_df.to(self.schema)
            rows = rows if stored else materialize(rows, compression="zstd")
            columns = dict.fromkeys(
                [
                    *self.keys,
                    MONTH_COLUMN,
                    count_by or MONTH_COLUMN,
                    "_rival_month",
                    "_wins",
                ]
            )
            actions_df = materialize(self._judged(rows, precedence).select(*columns))
            stats = _compute_merge_stats(actions_df, count_by)
            return (
                [self._upsert(rows, actions_df, stats)] if stats["months"] else []
            ), stats

        return MergeResult(**self._merges.apply(merge_id, prepare))

    def _judged(self, source_df: DataFrame, precedence: Column) -> DataFrame:
        """Add the matching target row's month and a ``_wins`` flag marking the rows to upsert."""
        join_key = F.struct(*self.keys)
        buckets_df = self.read_around(source_df.select(*self.keys))
        target_df = (
            with_bloom_filter_flag(buckets_df, "_wanted", source_df, self.keys)
            .filter("_wanted")
            .select(
                join_key.alias("_key"),
                precedence.alias("_rival"),
                F.col(MONTH_COLUMN).alias("_rival_month"),
            )
        )
        should_upsert = F.col("_rival_month").isNull() | (precedence < F.col("_rival"))
        actions_df = source_df.join(
            target_df, join_key == F.col("_key"), "left"
        ).withColumn("_wins", should_upsert)
        return actions_df.drop("_key", "_rival")

    def _upsert(
        self, rows: DataFrame, actions_df: DataFrame, stats: dict[str, Any]
    ) -> Upsert:
        """Build the upsert from the rows accepted in ``actions_df`` and the rows they supersede."""
        if not stats["updated"] and not stats["ignored"]:
            return Upsert(self, rows, otherwise_new=True)
        join_key = F.struct(*self.keys)
        matched_df = actions_df.selectExpr(
            *self.keys, f"_rival_month AS {MONTH_COLUMN}", "_wins"
        )
        matched_df = materialize(matched_df.dropna(subset=MONTH_COLUMN))
        ignore_flags_df = matched_df.select(
            join_key.alias("_key"), F.expr("_wins IS NOT TRUE AS _lost")
        )
        upserts_df = rows.join(
            ignore_flags_df, join_key == F.col("_key"), "left"
        ).filter("_lost IS NOT TRUE")
        superseded_df = (
            matched_df.filter("_wins").drop("_wins") if stats["updated"] else None
        )
        return Upsert(
            self, upserts_df.to(self.schema), superseded_df, otherwise_new=True
        )


def _compute_merge_stats(actions_df: DataFrame, count_by: str | None) -> dict[str, Any]:
    month_exprs = (
        f"collect_set(IF(_wins, {column}, NULL))"
        for column in (MONTH_COLUMN, "_rival_month")
    )
    stats_df = actions_df.groupBy(count_by or F.lit("all")).agg(
        F.expr(" || ".join(month_exprs)), *map(F.expr, _MERGE_COUNT_EXPRS.values())
    )
    months, counts_by = set(), {}
    for group_key, group_months, *counts in stats_df.collect():
        months.update(group_months)
        counts_by[group_key] = dict(zip(_MERGE_COUNT_EXPRS, counts, strict=True))
    totals = {
        name: sum(counts[name] for counts in counts_by.values())
        for name in _MERGE_COUNT_EXPRS
    }
    return {"months": sorted(months), **totals, "counts_by": counts_by}
