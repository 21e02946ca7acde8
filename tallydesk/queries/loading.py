"""Queries that clean the staged trades and load the transactions table."""

from datetime import date, datetime, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.numbers import is_finite
from tallydesk.operators import quality
from tallydesk.operators.rows import union_by_name, with_bloom_filter_flag
from tallydesk.plans import delivery, load
from tallydesk.schemas import TRANSACTIONS
from tallydesk.session import run_in_parallel
from tallydesk.sources import storage
from tallydesk.sources.broker_text import write_broker_text
from tallydesk.sources.ledger_csv import write_ledger_csv
from tallydesk.sources.scratch import materialize, create_scratch_folder
from tallydesk.sources.tables import read_table, table_path

# The raw tables have no delivery timestamps, so replays start from this fixed time.
_FIRST_DELIVERY = datetime(2026, 4, 1)
# Each ledger file is read by a single task, so a delivery needs many files to use all cores.
_ROWS_PER_LEDGER_FILE = 50_000


def generate_table_name() -> str:
    """Return a unique catalog name for a trial run's transactions table."""
    return f"{load.TRANSACTIONS_TABLE}_{uuid4().hex}"


def clean_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job and return the transactions table it publishes."""
    table_name = generate_table_name()
    staged_path = table_path(data_dir, "staged_trades")
    output_dir = create_scratch_folder(spark, "load")
    load.clean_and_load(spark, staged_path, output_dir, table_name)
    return spark.table(table_name).to(TRANSACTIONS)


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated events with their delivery and version counts."""
    return quality.build_delivery_history(
        read_table(spark, data_dir, "staged_trades")
    ).select(
        *quality.EVENT_KEY,
        "event_time",
        "symbol",
        "side",
        "quantity",
        "price_usd",
        "received_at",
        "is_valid",
        "delivery_count",
        "version_count",
    )


def quality_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined events with flags for the validation rules they fail."""
    events = quality.deduplicate(read_table(spark, data_dir, "staged_trades"))
    rejects = load.quarantine(events, create_scratch_folder(spark, "load"))
    return rejects.select(
        *quality.EVENT_KEY, "event_time", "received_at", *quality.defect_conditions()
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows by outcome: duplicate, rejected or loaded."""
    deliveries = read_table(spark, data_dir, "staged_trades")
    return quality.build_quality_report(quality.compute_event_outcomes(deliveries))


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid, redelivered and late rows per feed and delivery date."""
    return quality.compute_feed_health(read_table(spark, data_dir, "staged_trades"))


def incremental_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged trades into the booked history and return each row with its merge outcome.

    Deliveries are split into two batches at the median ``received_at``. The second is merged twice.
    """
    output_dir = create_scratch_folder(spark, "merge")
    staged_path = table_path(data_dir, "staged_trades")
    load.adopt_history(spark, table_path(data_dir, "booked_trades"), output_dir)
    deliveries = read_table(spark, data_dir, "staged_trades")
    (median_received_at,) = deliveries.agg(
        F.percentile_approx("received_at", 0.5)
    ).first()
    load.merge_deliveries(
        spark, staged_path, output_dir, batch=1, received_before=median_received_at
    )
    load.merge_deliveries(
        spark, staged_path, output_dir, batch=2, received_since=median_received_at
    )
    load.merge_deliveries(
        spark, staged_path, output_dir, batch=2, received_since=median_received_at
    )

    booked = read_table(spark, data_dir, "booked_trades")
    booked = booked.select(*quality.EVENT_KEY, F.col("received_at").alias("booked_at"))
    outcome = (
        F.when(F.isnull("booked_at"), "inserted")
        .when(F.col("received_at") != F.col("booked_at"), "updated")
        .otherwise("kept")
    )
    merged = (
        load.transactions(spark, output_dir)
        .read()
        .join(booked, list(quality.EVENT_KEY), "left")
    )
    return merged.select(
        *quality.EVENT_KEY,
        "event_time",
        "symbol",
        "side",
        "quantity",
        "price_usd",
        "notional_usd",
        "trade_month",
        "received_at",
        outcome.alias("outcome"),
    )


def month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly transaction totals before and after backfilling the last day's deliveries."""
    output_dir = create_scratch_folder(spark, "backfill")
    staged_path = table_path(data_dir, "staged_trades")
    table = load.transactions(spark, output_dir)

    def compute_monthly_totals(label: str) -> DataFrame:
        return (
            table.read()
            .groupBy("trade_month")
            .agg(
                F.count("*").alias(f"rows_{label}"),
                F.sum("notional_usd").alias(f"gross_{label}_usd"),
            )
        )

    (last_day,) = (
        load.read_deliveries(spark, staged_path)
        .agg(F.to_date(F.max("received_at")))
        .first()
    )
    last_day = last_day or date.min
    load.clean_and_load(
        spark, staged_path, output_dir, table_name=None, received_before=last_day
    )
    totals_before = materialize(compute_monthly_totals("before"))
    rewritten_months = load.backfill_day(spark, staged_path, output_dir, last_day)[
        "months_rewritten"
    ]
    monthly_totals = totals_before.join(
        compute_monthly_totals("after"), "trade_month", "full"
    ).fillna(0)
    return monthly_totals.select(
        "trade_month",
        "rows_before",
        "rows_after",
        "gross_before_usd",
        "gross_after_usd",
        F.col("trade_month").isin(rewritten_months).alias("rewritten"),
    )


def _export_delivery(events: DataFrame, lines: DataFrame) -> tuple[str, str]:
    """Write one delivery's ledger and broker directories, numbering the files in each from 0."""
    spark = events.sparkSession
    delivery_dir = create_scratch_folder(spark, "delivery")
    ledger_dir = f"{delivery_dir}/ledger"
    broker_dir = f"{delivery_dir}/broker"
    write_ledger_csv(events, ledger_dir, _ROWS_PER_LEDGER_FILE)
    write_broker_text(lines, broker_dir)
    name_templates = {
        "ledger/part-*": "ledger/events_{}.csv",
        "broker/*/part-*": "broker/trades_{}.txt",
    }
    for part_glob, name_template in name_templates.items():
        file_system, pattern = storage.resolve_path(
            spark, f"{delivery_dir}/{part_glob}"
        )
        for index, status in enumerate(file_system.globStatus(pattern)):
            _, target = storage.resolve_path(
                spark, f"{delivery_dir}/{name_template.format(index)}"
            )
            file_system.rename(status.getPath(), target)
    return ledger_dir, broker_dir


def _export_deliveries(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    """Export the raw tables as three daily ledger and broker deliveries that reuse file names.

    Broker files are assigned round-robin. Ledger events from 2024 arrive on the first day and
    the rest on the second, except versions priced above their event's minimum, which arrive on the third.
    """
    events = read_table(spark, data_dir, "ledger_events")
    lines = read_table(spark, data_dir, "broker_lines")
    price = F.when(is_finite(F.col("price_usd")), F.col("price_usd"))
    price_ranges = events.groupBy("event_id").agg(
        F.min(price).alias("low"), F.max(price).alias("high")
    )
    repriced = materialize(price_ranges.filter("low < high"))
    default_day = F.when(F.col("event_time").startswith("2024"), 0).otherwise(1)
    events = with_bloom_filter_flag(
        events.withColumn("day", default_day), "may_rise", repriced, ["event_id"]
    )
    delivery_day = F.when(price > F.col("low"), 2).otherwise(F.col("day"))
    candidates = events.filter("may_rise").join(repriced, "event_id", "left")
    events = union_by_name(
        events.filter("NOT may_rise"),
        materialize(candidates.withColumn("day", delivery_day)),
    )
    lines = lines.withColumn("day", F.pmod("file_id", F.lit(3)))
    day_filters = [F.col("day") == day for day in range(3)]
    return run_in_parallel(
        spark,
        *(
            partial(_export_delivery, events.filter(f), lines.filter(f))
            for f in day_filters
        ),
    )


def daily_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three daily deliveries of the raw feeds, reload the first, and return the load log."""
    output_dir = create_scratch_folder(spark, "daily")
    delivery_dirs = _export_deliveries(spark, data_dir)
    for day in (0, 1, 2, 0):
        delivery.load_delivery(
            spark,
            *delivery_dirs[day],
            _FIRST_DELIVERY + timedelta(days=day),
            output_dir,
        )
    return delivery.load_log(spark, output_dir).read().drop("received_at")
