"""Queries that replay a whole table through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.times import epoch_micros, parse_event_time
from tallydesk.plans.surveillance import train_detector
from tallydesk.queries.models import HOLDOUT_START
from tallydesk.sources.broker_text import write_broker_text
from tallydesk.sources.ledger_csv import write_ledger_csv
from tallydesk.sources.scratch import create_scratch_folder
from tallydesk.sources.tables import read_table, table_path
from tallydesk.streaming.cases import CaseSla
from tallydesk.streaming.flash import DailyClose, FlashVariance
from tallydesk.streaming.gains import ClientGains
from tallydesk.streaming.ingest import BrokerIngest, LedgerIngest
from tallydesk.streaming.job import StreamJob
from tallydesk.streaming.replay import replay
from tallydesk.streaming.surveillance import AlertScoring, RollingActivity


def _replay_trades(job: StreamJob, data_dir: str) -> DataFrame:
    trades = read_table(job.spark, data_dir, "booked_trades")
    return replay(job, trades, arrival=epoch_micros(F.col("received_at")))


def stream_ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions loaded by streaming ingestion of the ledger's CSV exports."""
    job = LedgerIngest(spark, create_scratch_folder(spark, "stream"))
    arrival_time = epoch_micros(parse_event_time(F.col("event_time")))
    events = read_table(spark, data_dir, "ledger_events")
    return replay(job, events, arrival_time, write_ledger_csv).select(
        "event_id",
        "event_time",
        "symbol",
        "side",
        "quantity",
        "price_usd",
        "counterparty",
        "chain_or_broker",
        "settlement_ref",
        "notional_usd",
        "trade_month",
    )


def stream_broker_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid trades loaded by streaming ingestion of the brokers' text files."""
    job = BrokerIngest(spark, create_scratch_folder(spark, "stream"))
    lines = read_table(spark, data_dir, "broker_lines")
    return replay(job, lines, F.col("file_id"), write_broker_text).selectExpr(
        "event_id",
        "trade_date",
        "chain_or_broker AS broker",
        "client_id",
        "symbol",
        "side",
        "quantity",
        "price_usd",
        "notional_usd",
        "settlement_ref",
    )


def stream_flash_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance report, updated incrementally as trades arrive."""
    asset_classes_path = table_path(data_dir, "asset_classes")
    return _replay_trades(
        FlashVariance(
            spark, create_scratch_folder(spark, "stream"), asset_classes_path
        ),
        data_dir,
    )


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's final flash report, using the trades that arrived within its grace period."""
    job = DailyClose(
        spark,
        create_scratch_folder(spark, "stream"),
        table_path(data_dir, "asset_classes"),
    )
    _replay_trades(job, data_dir)
    job.close_open_days()
    return job.table()


def stream_client_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's holdings and realized gain, updated incrementally as trades arrive."""
    return _replay_trades(
        ClientGains(spark, create_scratch_folder(spark, "stream")), data_dir
    )


def stream_rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counterparty's peak and latest seven-day trade counts from the trade stream."""
    return _replay_trades(
        RollingActivity(spark, create_scratch_folder(spark, "stream")), data_dir
    )


def stream_alert_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ledger trade on arrival with a detector trained on trades before the holdout period."""
    model_dir = create_scratch_folder(spark, "model")
    train_detector(
        spark, table_path(data_dir, "booked_trades"), model_dir, before=HOLDOUT_START
    )
    return _replay_trades(
        AlertScoring(spark, create_scratch_folder(spark, "stream"), model_dir), data_dir
    )


def stream_case_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's state and SLA status, updated incrementally as case events arrive."""
    job = CaseSla(spark, create_scratch_folder(spark, "stream"))
    events = read_table(spark, data_dir, "case_events")
    return replay(job, events, arrival=epoch_micros(F.col("state_time")))
