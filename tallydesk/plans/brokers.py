"""Batch job for the monthly broker scorecard."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.numbers import total
from tallydesk.operators.brokers import build_scorecard
from tallydesk.operators.rows import figures
from tallydesk.plans.job import Metrics, batch_job
from tallydesk.sources import reports
from tallydesk.sources.tables import read_trades

_SUMMARY_METRICS = (
    "trade_count",
    "execution_cost_usd",
    "late_trades",
    "settlement_breaks",
)


@batch_job
def score_brokers(spark: SparkSession, trades: str, output: str) -> Metrics:
    """Compare brokers on execution cost, late confirmations and settlement breaks.

    Writes ``broker_scorecard``, ordered by month and broker.
    """
    scorecard = build_scorecard(read_trades(spark, trades))
    reports.BROKER_SCORECARD.write(scorecard.orderBy("trade_month", "broker"), output)
    saved_scorecard = reports.BROKER_SCORECARD.read(spark, output)
    totals = (total(name).alias(name) for name in _SUMMARY_METRICS)
    return figures(
        saved_scorecard.agg(F.count_distinct("broker").alias("brokers"), *totals)
    )
