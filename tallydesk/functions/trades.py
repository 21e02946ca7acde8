"""Expressions on the columns common to all trade tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydesk.functions.times import month_start
from tallydesk.schemas import BROKER_FEED, LEDGER_FEED


def is_ledger_trade() -> Column:
    """Return whether the trade comes from the on-chain ledger feed."""
    return F.col("source_feed") == LEDGER_FEED


def is_broker_trade() -> Column:
    """Return whether the trade comes from the broker confirmation feed."""
    return F.col("source_feed") == BROKER_FEED


def notional() -> Column:
    """Return the trade's notional value in USD."""
    return F.expr("quantity * price_usd")


def cash_flow() -> Column:
    """Return the signed notional: positive (inflow) for sells, negative (outflow) otherwise."""
    return F.expr("IF(side = 'SELL', 1, -1)") * notional()


def is_received_after_trade_month() -> Column:
    """Return whether the trade was received in a later calendar month than its event time."""
    return F.coalesce(
        month_start("received_at") > month_start("event_time"), F.lit(False)
    )
