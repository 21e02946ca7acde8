"""Rule-based trade surveillance: activity bursts, structuring and off-market prices."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.trades import is_broker_trade, is_ledger_trade
from tallydesk.operators.features import ACTIVITY_WINDOW, with_trailing_sums
from tallydesk.operators.ordered import (
    OrderedRows,
    WindowFrame,
    as_of_join,
    running_max,
    running_min,
)
from tallydesk.sources.scratch import materialize

# Prevents floating-point error from flagging a deviation exactly at the limit.
_ROUNDING_TOLERANCE = 1e-9


def detect_activity_bursts(
    ledger: DataFrame, max_gap: timedelta = timedelta(minutes=30), min_trades: int = 5
) -> DataFrame:
    """Find counterparty sessions of at least ``min_trades`` trades with no gap over ``max_gap``.

    Avoids ``session_window`` because of data skew: it would process each counterparty in a single
    task, and the custody account appears in a large share of all trades.
    """
    counterparty_trades = ledger.filter("counterparty IS NOT NULL")
    event_time = F.col("event_time")
    is_same_session = F.coalesce(
        event_time - F.col("previous") <= F.lit(max_gap), F.lit(False)
    )
    sessionized = (
        OrderedRows.of(
            counterparty_trades, ["counterparty"], ["event_time", "event_id"]
        )
        .with_running(previous=running_max(event_time, WindowFrame.BEFORE))
        .with_running(burst_start=running_max(F.when(~is_same_session, event_time)))
    )
    return (
        sessionized.rows.groupBy("counterparty", "burst_start")
        .agg(
            F.max(event_time).alias("burst_end"),
            F.count("*").alias("trade_count"),
            F.sum("notional_usd").alias("gross_volume_usd"),
            F.count_distinct("symbol").alias("symbol_count"),
        )
        .filter(F.col("trade_count") >= min_trades)
    )


def detect_structuring(ledger: DataFrame, threshold_usd: float = 10_000) -> DataFrame:
    """Find episodes in which a counterparty's sub-threshold trades together reach the threshold.

    Structuring evades reporting by splitting an amount into sub-threshold trades, none of which
    looks anomalous to the isolation forest. The trailing week ending at such a trade is suspicious
    if it contains at least two of them totalling ``threshold_usd`` or more. Suspicious windows that
    share a trade are merged into one episode containing all their sub-threshold trades.
    """
    small_trades = ledger.filter(
        F.isnotnull("counterparty") & (F.col("notional_usd") < threshold_usd)
    )
    trailing_totals = with_trailing_sums(
        small_trades.select("counterparty", "event_time", "event_id", "notional_usd"),
        trades=F.lit(1),
        volume=F.col("notional_usd").cast("decimal(28, 6)"),
    )
    event_time = F.col("event_time")
    window_duration = F.lit(ACTIVITY_WINDOW)
    is_suspect = (F.col("trades") >= 2) & (F.col("volume") >= threshold_usd)
    episode_continues = F.coalesce(
        F.col("next_suspect") - event_time < window_duration, F.lit(False)
    )
    episode_end = F.when(is_suspect & ~episode_continues, event_time)
    annotated = (
        OrderedRows.of(
            materialize(trailing_totals), ["counterparty"], ["event_time", "event_id"]
        )
        .with_running(
            next_suspect=running_min(F.when(is_suspect, event_time), WindowFrame.AFTER)
        )
        .with_running(next_ending=running_min(episode_end, WindowFrame.AFTER))
    )
    return (
        annotated.rows.filter(is_suspect | episode_continues)
        .groupBy(
            "counterparty", F.coalesce(episode_end, "next_ending").alias("episode")
        )
        .agg(
            F.min(event_time).alias("episode_start"),
            F.max(event_time).alias("episode_end"),
            F.count("*").alias("trade_count"),
            F.sum("notional_usd").alias("volume_usd"),
        )
        .drop("episode")
    )


def with_mark(confirmations: DataFrame, trades: DataFrame) -> DataFrame:
    """As-of join ``confirmations`` to each symbol's latest on-chain trade, dropping null symbols.
    The match is added as ``mark`` (null if there is none). Ties go to the highest event ID.
    """
    return as_of_join(
        confirmations.filter("symbol IS NOT NULL"),
        trades.filter(is_ledger_trade() & F.isnotnull("symbol")),
        keys=["symbol"],
        at=F.col("event_time"),
        match=["event_time", "event_id", "price_usd"],
        name="mark",
    )


def detect_off_market_trades(
    trades: DataFrame, max_deviation: float = 0.1
) -> DataFrame:
    """Find broker trades priced more than ``max_deviation`` from the symbol's last on-chain price."""
    trade_cols = ["event_id", "client_id", "symbol", "event_time", "price_usd"]
    marked_trades = with_mark(
        trades.filter(is_broker_trade()).select(*trade_cols), trades
    )
    return marked_trades.selectExpr(
        *trade_cols,
        "mark.event_id AS mark_event_id",
        "mark.price_usd AS mark_price_usd",
        "try_divide(price_usd, mark.price_usd) - 1 AS deviation",
    ).filter(F.abs("deviation") > max_deviation + _ROUNDING_TOLERANCE)
