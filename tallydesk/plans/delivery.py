"""Daily incremental load of one raw file delivery into the transactions table and load log."""

from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydesk.functions.times import timestamp_ntz_literal
from tallydesk.operators import extraction, quality
from tallydesk.plans.extract import FILE_LIST
from tallydesk.plans.job import Metrics, batch_job
from tallydesk.plans.load import transactions
from tallydesk.schemas import (
    BROKER_FEED,
    EXCEPTIONS,
    LEDGER_FEED,
    LOAD_COUNTS,
    LOAD_LOG,
    REJECTS,
)
from tallydesk.session import run_in_parallel
from tallydesk.sources import storage
from tallydesk.sources.batch_tables import AppendTable
from tallydesk.sources.broker_text import (
    compute_file_digests,
    add_line_numbers,
    scan_broker_text,
)
from tallydesk.sources.file_register import FileRegistry
from tallydesk.sources.ledger_csv import (
    STANDARD_FORMAT,
    LedgerFormat,
    scan_ledger_export,
)
from tallydesk.sources.monthly_table import MONTH_COLUMN, MergeResult, MonthlyTable
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import repartition_small_scan

EXCEPTION_QUEUE = "delivery_exceptions"
QUARANTINE = "delivery_rejects"

_FEED_COLUMN = "source_feed"
_FEEDS = (LEDGER_FEED, BROKER_FEED)


def load_log(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of counts for each completed :func:`load_delivery` run in ``output``."""
    return AppendTable(spark, f"{output}/load_log", LOAD_LOG, unit="run")


def _parse_broker_delivery(
    table: MonthlyTable, broker: str, received_at: datetime
) -> DataFrame:
    """Parse a delivery's broker lines, using file IDs assigned by the table's file registry."""
    raw_lines = scan_broker_text(table.spark.read, broker)
    lines = add_line_numbers(
        raw_lines, parse=extraction.parse_lines, file_id=F.xxhash64
    )
    registry = FileRegistry(table.spark, f"{table.path}/{FILE_LIST}")
    file_ids = registry.enter(
        compute_file_digests(lines), broker, received_at, table.read
    )
    return extraction.confirmations_to_trades(
        lines.drop("file_id").join(file_ids, "path")
    )


def _aggregate_by_feed(rows: DataFrame, **aggregates: str) -> dict[str, Metrics]:
    """Evaluate the named SQL aggregate expressions for each feed present in ``rows``."""
    agg_columns = [F.expr(expr).alias(name) for name, expr in aggregates.items()]
    agg_rows = rows.groupBy(_FEED_COLUMN).agg(*agg_columns).collect()
    return {feed: dict(zip(aggregates, values)) for feed, *values in agg_rows}


def _append_new_rows(
    rows: DataFrame, schema: StructType, folder: str, run: int
) -> None:
    """Append ``rows`` to ``folder``, skipping any written by earlier runs of the same delivery."""
    table = AppendTable(rows.sparkSession, folder, schema, unit="run")
    if previous_runs := table.batches(before=run):
        rows = rows.exceptAll(table.read_batches(previous_runs))
    table.write(rows, run)


def _table_totals(
    table: MonthlyTable, merge_id: str, merge: MergeResult
) -> dict[str, Metrics]:
    """Return the table's row count and gross notional per feed after ``merge``.

    If the previous merge's totals were saved, only the changed month partitions are read.
    """
    totals_dir = f"{table.path}/_totals"
    previous_totals = merge.follows and storage.read_json(
        table.spark, f"{totals_dir}/{merge.follows}.json"
    )
    changed_df = table.read(None if previous_totals is None else merge.months)
    updated_totals = changed_df.groupBy(MONTH_COLUMN, _FEED_COLUMN).agg(
        F.count("*").alias("table_rows"), F.sum("notional_usd").alias("table_gross_usd")
    )
    monthly_totals = [
        entry
        for entry in previous_totals or []
        if entry[MONTH_COLUMN] not in merge.months
    ]
    monthly_totals += [row.asDict() for row in updated_totals.collect()]
    storage.write_json(table.spark, f"{totals_dir}/{merge_id}.json", monthly_totals)
    return {
        feed: {
            name: sum(
                entry[name] for entry in monthly_totals if entry[_FEED_COLUMN] == feed
            )
            for name in ("table_rows", "table_gross_usd")
        }
        for feed in _FEEDS
    }


@batch_job
def load_delivery(
    spark: SparkSession,
    ledger: str,
    broker: str,
    received_at: datetime,
    output: str,
    table_name: str | None = None,
    ledger_format: LedgerFormat = STANDARD_FORMAT,
) -> Metrics:
    """Extract and clean one delivery of raw files, and upsert it into the transactions table.

    The ``load_log`` counts every record as an exception, a duplicate, rejected, inserted, updated
    or ignored. ``delivery_exceptions`` and ``delivery_rejects`` are partitioned by delivery time.
    Reloading a delivery with the same timestamp is idempotent apart from the log, and completes an
    interrupted run. A naive ``received_at`` is treated as UTC.
    """
    if received_at is None:
        raise ValueError(
            "A delivery needs a delivery time, to decide between a trade's versions."
        )
    if received_at.tzinfo:
        received_at = received_at.astimezone(UTC).replace(tzinfo=None)
    table = transactions(spark, output, table_name)
    log_table = load_log(spark, output)
    run_no = max(log_table.latest(), default=0) + 1
    delivery_ts = f"{received_at:%Y%m%dT%H%M%S%f}"

    raw_events = repartition_small_scan(
        scan_ledger_export(spark, ledger, ledger_format)
    )
    ledger_records, broker_records = run_in_parallel(
        spark,
        lambda: materialize(extraction.parse_ledger_events(raw_events)),
        lambda: _parse_broker_delivery(table, broker, received_at),
    )
    records = ledger_records.unionByName(broker_records)
    trades = extraction.select_normalized_trades(records).withColumn(
        "received_at", timestamp_ntz_literal(received_at)
    )
    queue_path, rejects_path = (
        f"{output}/{name}/delivery={delivery_ts}"
        for name in (EXCEPTION_QUEUE, QUARANTINE)
    )
    events, extract_counts, _ = run_in_parallel(
        spark,
        lambda: materialize(quality.deduplicate(trades, stored=True)),
        lambda: _aggregate_by_feed(
            records, records="count(*)", exceptions="count(reason)"
        ),
        lambda: _append_new_rows(
            extraction.exceptions(records), EXCEPTIONS, queue_path, run_no
        ),
    )
    (digest,), quality_counts, _ = run_in_parallel(
        spark,
        events.agg(F.bit_xor(F.xxhash64(*events.columns))).first,
        lambda: _aggregate_by_feed(
            events,
            duplicates="sum(delivery_count - 1)",
            rejected="count_if(NOT is_valid)",
        ),
        lambda: _append_new_rows(
            quality.select_rejected(events.where("NOT is_valid")),
            REJECTS,
            rejects_path,
            run_no,
        ),
    )
    # Idempotency key unique to this delivery: a retry after a crash finds the committed merge.
    merge_id = f"run-{run_no}-{delivery_ts}-{digest}"
    valid_df = quality.select_accepted(events)
    merge = table.merge(
        merge_id,
        valid_df,
        quality.latest_first_sort_key(),
        count_by=_FEED_COLUMN,
        stored=True,
    )

    counts = {feed: dict.fromkeys(LOAD_COUNTS.names, 0) for feed in _FEEDS}
    for step_counts in (
        extract_counts,
        quality_counts,
        merge.counts_by,
        _table_totals(table, merge_id, merge),
    ):
        for feed, feed_counts in step_counts.items():
            counts[feed].update(feed_counts)
    log_entries = [
        {"run_no": run_no, "received_at": received_at, _FEED_COLUMN: f, **counts[f]}
        for f in _FEEDS
    ]
    arrow_table = pa.Table.from_pylist(log_entries, to_arrow_schema(LOAD_LOG))
    log_table.write(spark.createDataFrame(arrow_table, LOAD_LOG).coalesce(1), run_no)
    return {"run_no": run_no, "months_changed": merge.months, **counts}
