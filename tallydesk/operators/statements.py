"""Monthly client statements at market value.

Trades and lots are aggregated first, so window functions see one row per symbol or client per month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.functions.numbers import total
from tallydesk.functions.times import month_key
from tallydesk.functions.trades import notional
from tallydesk.operators.lots import valuation_columns
from tallydesk.operators.rows import union_by_name
from tallydesk.schemas import CLIENT_STATEMENTS, MARKS

_SYMBOL_MONTH = ["symbol", "trade_month"]
_CLIENT_MONTH = ["client_id", "trade_month"]


def compute_month_end_marks(trades: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute the month-end mark price for each symbol and month in ``holdings``.

    The mark is the volume-weighted average price (VWAP) across both feeds on the symbol's latest
    trading date as of that month end, with no staleness limit.
    """
    daily_prices = trades.groupBy(
        "symbol", F.to_date("event_time").alias("mark_date")
    ).agg(F.try_divide(F.sum(notional()), F.sum("quantity")).alias("mark_price_usd"))
    mark = F.struct("mark_date", "mark_price_usd").alias("mark")
    daily_marks = daily_prices.select(
        "symbol", month_key("mark_date").alias("trade_month"), mark
    )
    held_months = holdings.select(*_SYMBOL_MONTH, F.lit(True).alias("is_held"))
    symbol_window = Window.partitionBy("symbol").orderBy("trade_month")
    return (
        union_by_name(daily_marks, held_months)
        .groupBy(*_SYMBOL_MONTH)
        .agg(F.max("mark").alias("mark"), F.bool_or("is_held").alias("is_held"))
        .withColumn("mark", F.max("mark").over(symbol_window))
        .filter("is_held")
        .select(*_SYMBOL_MONTH, "mark.*")
        .to(MARKS)
    )


def build_client_statements(
    taxable_trades: DataFrame,
    lot_ledger: DataFrame,
    holdings: DataFrame,
    marks: DataFrame,
) -> DataFrame:
    """Build one statement per client for each month with trades or month-end holdings.

    ``lot_ledger`` is derived from ``taxable_trades``, and ``holdings`` contains its month-end
    snapshots. Quantity sold in excess of holdings matches no lot, so it adds no proceeds or gain.
    """
    purchases = taxable_trades.select(
        "client_id",
        month_key("event_time").alias("trade_month"),
        F.when(F.col("is_buy"), notional()).alias("bought_usd"),
    )
    valuation = valuation_columns()
    sales = lot_ledger.filter("sell_date IS NOT NULL").select(
        "client_id",
        month_key("sell_date").alias("trade_month"),
        valuation["proceeds_usd"].alias("sold_usd"),
        valuation["gain_loss_usd"].alias("realized_gain_usd"),
    )
    market_values = holdings.join(marks, _SYMBOL_MONTH).selectExpr(
        *_CLIENT_MONTH,
        "open_quantity * mark_price_usd AS closing_value_usd",
        "open_quantity * mark_price_usd - open_cost_basis_usd AS unrealized_gain_usd",
    )
    entries = union_by_name(purchases, sales, market_values)
    agg_exprs = [
        total(name).alias(name) for name in entries.columns if name not in _CLIENT_MONTH
    ]
    # lag() is safe across missing months: a gap can only follow a month with no closing holdings.
    client_window = Window.partitionBy("client_id").orderBy("trade_month")
    profit = F.expr("closing_value_usd - opening_value_usd + sold_usd - bought_usd")
    return (
        entries.groupBy(*_CLIENT_MONTH)
        .agg(*agg_exprs)
        .withColumn(
            "opening_value_usd",
            F.lag("closing_value_usd", default=0.0).over(client_window),
        )
        .withColumn("profit_usd", profit)
        .to(CLIENT_STATEMENTS)
    )
