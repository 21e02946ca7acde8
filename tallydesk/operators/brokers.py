"""Compare the desk's brokers on execution cost, timeliness and settlement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.numbers import total
from tallydesk.functions.text import fill_null_label
from tallydesk.functions.times import month_key
from tallydesk.functions.trades import (
    is_broker_trade,
    is_received_after_trade_month,
    notional,
)
from tallydesk.operators.feed_review import reconcile_settlements
from tallydesk.operators.rows import union_by_name
from tallydesk.operators.surveillance import with_mark
from tallydesk.schemas import BROKER_SCORECARD

_MONTH_AND_BROKER = ["trade_month", "broker"]


def build_scorecard(trades: DataFrame) -> DataFrame:
    """Aggregate broker trades by month and broker, grouping those with no broker under "(none)".

    Execution cost is the amount clients paid above, or received below, the symbol's last on-chain
    price. A trade is late if it was confirmed after its trade month, linked if its settlement
    reference appears on-chain, and a break if the two settlement records do not match one to one.

    Joins never fan out: marks come from an as-of join, and trades are pre-aggregated by settlement
    reference before joining to the reconciliation, which has one row per reference.
    """
    broker_trades = trades.filter(is_broker_trade()).withColumns(
        {
            "trade_month": month_key("event_time"),
            "broker": fill_null_label("chain_or_broker"),
        }
    )
    volumes = broker_trades.select(
        *_MONTH_AND_BROKER,
        F.lit(1).alias("trade_count"),
        notional().alias("gross_volume_usd"),
        is_received_after_trade_month().cast("int").alias("late_trades"),
    )
    trade_cols = ["event_id", "symbol", "event_time", "side", "quantity", "price_usd"]
    marked_trades = with_mark(
        broker_trades.select(*_MONTH_AND_BROKER, *trade_cols), trades
    )
    costs = marked_trades.filter("mark IS NOT NULL").selectExpr(
        *_MONTH_AND_BROKER,
        "1 AS marked_trades",
        "quantity * mark.price_usd AS marked_value_usd",
        "IF(side = 'BUY', 1, -1) * quantity * (price_usd - mark.price_usd) AS execution_cost_usd",
    )
    counts_by_ref = broker_trades.groupBy("settlement_ref", *_MONTH_AND_BROKER).count()
    settlements = counts_by_ref.join(
        reconcile_settlements(trades), "settlement_ref"
    ).selectExpr(
        *_MONTH_AND_BROKER,
        "count AS linked_trades",
        "IF(status = 'matched', 0, count) AS settlement_breaks",
    )
    sums = (
        total(name).alias(name)
        for name in BROKER_SCORECARD.names[len(_MONTH_AND_BROKER) :]
    )
    return (
        union_by_name(volumes, costs, settlements)
        .groupBy(*_MONTH_AND_BROKER)
        .agg(*sums)
    )
