"""Full loads, incremental batch merges and single-day backfills of the transactions table."""

from datetime import date, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.times import timestamp_ntz_literal
from tallydesk.operators import quality
from tallydesk.operators.rows import figures
from tallydesk.plans.extract import FILE_LIST
from tallydesk.plans.job import Metrics, batch_job
from tallydesk.schemas import BROKER_FILES, REJECTS, STAGED_TRADES, TRANSACTIONS
from tallydesk.session import run_in_parallel
from tallydesk.sources import storage
from tallydesk.sources.batch_tables import AppendTable
from tallydesk.sources.broker_text import check_file_id_conflicts
from tallydesk.sources.monthly_table import MergeResult, MonthlyTable
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import (
    CATALOG_PREFIX,
    read_dataset,
    read_input,
    read_trades,
    write_dataset,
)

TRANSACTIONS_TABLE = "transactions"
QUARANTINE = "rejects"
MERGE_QUARANTINE = "rejected_deliveries"
BACKFILL_QUARANTINE = "rejected_backfills"


def transactions(
    spark: SparkSession, output: str, table_name: str | None = None
) -> MonthlyTable:
    """Return the transactions table under the ``output`` directory."""
    path = f"{output}/{TRANSACTIONS_TABLE}"
    return MonthlyTable(
        spark, path, TRANSACTIONS, ["event_id", "source_feed"], table_name
    )


def read_deliveries(
    spark: SparkSession,
    staged: str,
    since: date | datetime | None = None,
    before: date | datetime | None = None,
) -> DataFrame:
    """Read staged normalized trades, optionally only those received in ``[since, before)``."""
    deliveries = read_input(
        spark, staged, STAGED_TRADES, optional=["known_anomaly", "received_at"]
    )
    if since is not None:
        deliveries = deliveries.filter(
            F.col("received_at") >= timestamp_ntz_literal(since)
        )
    if before is not None:
        deliveries = deliveries.filter(
            F.col("received_at") < timestamp_ntz_literal(before)
        )
    return deliveries


def _register_broker_files(staged: str, table: MonthlyTable) -> None:
    """Append the source broker files of ``staged`` to the table's file registry.

    Trade IDs are derived from file IDs, so a different file that reuses a registered ID is
    rejected. Identical content with the same ID is allowed as a redelivery.
    """
    spark = table.spark
    manifest_path = f"{staged}/{FILE_LIST}"
    registry_path = f"{table.path}/{FILE_LIST}"
    if staged.startswith(CATALOG_PREFIX) or not storage.is_committed(
        spark, manifest_path
    ):
        return
    files = read_dataset(spark, manifest_path, BROKER_FILES)
    if storage.is_committed(spark, registry_path):
        check_file_id_conflicts(
            files, read_dataset(spark, registry_path, BROKER_FILES), allow_copies=True
        )
    files.write.parquet(registry_path, mode="append")


def _validate_deliveries(staged: str, table: MonthlyTable) -> None:
    """Raise on a null ``received_at`` or a file ID conflict, then register the broker files.

    A merge would otherwise silently skip those rows or match them to unrelated trades.
    """
    if not read_deliveries(table.spark, staged).filter("received_at IS NULL").isEmpty():
        raise ValueError(
            f"{staged} has trades without a delivery time; extract them with one."
        )
    _register_broker_files(staged, table)


def _get_merge_metrics(merge: MergeResult, rejected: int) -> Metrics:
    merge_counts = {
        "inserted": merge.inserted,
        "updated": merge.updated,
        "ignored": merge.ignored,
    }
    return {**merge_counts, "rejected": rejected}


def quarantine(events: DataFrame, output: str) -> DataFrame:
    """Write the deduplicated events that fail validation to quarantine and read them back."""
    write_dataset(quality.select_rejected(events), f"{output}/{QUARANTINE}")
    return read_dataset(events.sparkSession, f"{output}/{QUARANTINE}", REJECTS)


@batch_job
def clean_and_load(
    spark: SparkSession,
    staged: str,
    output: str,
    table_name: str | None = TRANSACTIONS_TABLE,
    received_before: date | datetime | None = None,
) -> Metrics:
    """Deduplicate, validate and enrich normalized trades, and write them partitioned by month.

    Writes ``transactions``, registered in the catalog as ``table_name``, and the ``rejects``.
    """
    deliveries = read_deliveries(spark, staged, before=received_before)
    events = materialize(quality.deduplicate(deliveries, stored=True))
    table = transactions(spark, output, table_name)
    quality_metrics, *_ = run_in_parallel(
        spark,
        lambda: figures(quality.build_quality_report(events)),
        lambda: table.replace(quality.select_accepted(events)),
        lambda: quarantine(events, output),
    )
    _register_broker_files(staged, table)
    return quality_metrics


@batch_job
def adopt_history(
    spark: SparkSession, trades: str, output: str, table_name: str | None = None
) -> Metrics:
    """Bootstrap the transactions table from historical trades booked in another system."""
    history = read_trades(spark, trades)
    transactions(spark, output, table_name).replace(quality.enrich(history))
    return {"rows_loaded": history.count()}


@batch_job
def merge_deliveries(
    spark: SparkSession,
    staged: str,
    output: str,
    batch: int,
    received_since: date | datetime | None = None,
    received_before: date | datetime | None = None,
    table_name: str | None = None,
) -> Metrics:
    """Upsert one numbered batch of deliveries into the transactions table.

    A valid record replaces an existing row only if it was received strictly later, and is ignored
    otherwise. Invalid records go to ``rejected_deliveries``. The table tracks merged batches, so
    they are skipped on restart.
    """
    table = transactions(spark, output, table_name)
    merge_id = f"batch-{batch}"
    if table.has_merged(merge_id):
        return {"skipped": True, "months_changed": []}
    _validate_deliveries(staged, table)
    deliveries = read_deliveries(spark, staged, received_since, received_before)
    rejects_table = AppendTable(spark, f"{output}/{MERGE_QUARANTINE}", REJECTS)
    rejected_count = rejects_table.write(
        quality.select_rejected(deliveries), batch
    ).count()
    merge = table.merge(
        merge_id,
        quality.clean(deliveries, stored=True),
        quality.latest_first_sort_key(),
    )
    return {
        "skipped": False,
        "months_changed": merge.months,
        **_get_merge_metrics(merge, rejected_count),
    }


@batch_job
def backfill_day(
    spark: SparkSession,
    staged: str,
    output: str,
    day: date,
    table_name: str | None = None,
) -> Metrics:
    """Backfill one day's deliveries, rewriting only the affected month partitions.

    Safe to rerun as late deliveries arrive; a day with no deliveries leaves the table unchanged.
    Invalid records go to ``rejected_backfills``, partitioned by day.
    """
    deliveries = read_deliveries(spark, staged, day, day + timedelta(days=1))
    table = transactions(spark, output, table_name)
    merge_id = f"backfill-{day}-{uuid4().hex}"
    _validate_deliveries(staged, table)
    rejects_table = AppendTable(
        spark, f"{output}/{BACKFILL_QUARANTINE}", REJECTS, unit="day"
    )
    rejected_count = rejects_table.write(
        quality.select_rejected(deliveries), int(f"{day:%Y%m%d}")
    ).count()
    merge = table.merge(
        merge_id,
        quality.clean(deliveries, stored=True),
        quality.latest_first_sort_key(),
    )
    return {
        "months_rewritten": merge.months,
        **_get_merge_metrics(merge, rejected_count),
    }
