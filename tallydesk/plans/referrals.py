"""Compliance referrals for escalated cases."""

from pyspark.sql import DataFrame, SparkSession

from tallydesk.operators import referrals
from tallydesk.operators.cases import aggregate_case_events
from tallydesk.operators.rows import figures
from tallydesk.plans.job import Metrics, batch_job
from tallydesk.schemas import BOOKED_TRADES, CASE_EVENTS
from tallydesk.sources import reports
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import (
    read_dataset,
    read_input,
    read_trades,
    write_dataset,
)

EVIDENCE = "referral_evidence"
LINKED_TRADES = "referral_linked_trades"


@batch_job
def refer_cases(spark: SparkSession, events: str, trades: str, output: str) -> Metrics:
    """Refer each escalated case to compliance, with its counterparty's preceding week of trades.

    Writes the ``referrals``, the ledger trades in those windows as ``referral_evidence``, and the
    broker trades that settle them as ``referral_linked_trades``. Trades are deduplicated across
    cases. Referrals are written last so they are never paired with another run's evidence.
    """

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        write_dataset(df, f"{output}/{name}")
        return read_dataset(spark, f"{output}/{name}", BOOKED_TRADES)

    booked_trades = read_trades(spark, trades)
    case_events = read_input(spark, events, CASE_EVENTS)
    escalated_cases = materialize(
        referrals.select_escalated_cases(aggregate_case_events(case_events))
    )
    referred_trades = materialize(
        referrals.select_referred_trades(booked_trades, escalated_cases)
    )
    reports.invalidate_report(spark, reports.REFERRALS.path(output))
    evidence = write_and_reload(
        referrals.evidence_trades(booked_trades, referred_trades), EVIDENCE
    )
    linked_trades = write_and_reload(
        referrals.linked_trades(booked_trades, evidence), LINKED_TRADES
    )
    reports.REFERRALS.write(
        referrals.referrals(escalated_cases, referred_trades, evidence, linked_trades),
        output,
    )
    count_exprs = (
        "count(*) AS referrals",
        "count_if(event_time IS NULL) AS without_trade",
    )
    return figures(reports.REFERRALS.read(spark, output).selectExpr(*count_exprs))
