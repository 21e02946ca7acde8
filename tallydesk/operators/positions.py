"""Holdings and P&L per client and symbol, derived from the lot ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.numbers import total
from tallydesk.functions.times import month_key, month_start
from tallydesk.functions.trades import is_ledger_trade
from tallydesk.operators.huge_trades import excess_quantity
from tallydesk.operators.lots import (
    build_lot_ledger,
    select_taxable_trades,
    valuation_columns,
)
from tallydesk.operators.rows import union_by_name
from tallydesk.schemas import POSITION_KEY
from tallydesk.sources.scratch import materialize

# A position's open quantity, computed from the summed output of :func:`build_lot_entries`.
OPEN_QUANTITY = "DOUBLE(open_units) + open_excess"


def build_lot_entries(ledger: DataFrame) -> DataFrame:
    """Return each lot ledger row's contribution to its position's totals."""
    valuation = valuation_columns()
    is_open = F.col("sell_date").isNull()
    return ledger.select(
        *POSITION_KEY,
        (~is_open).cast("long").alias("lot_count"),
        valuation["gain_loss_usd"].alias("realized_gain_usd"),
        F.when(is_open, F.col("units")).alias("open_units"),
        F.when(is_open, excess_quantity()).alias("open_excess"),
        F.when(is_open, valuation["cost_basis_usd"]).alias("open_cost_basis_usd"),
    )


def build_trade_entries(taxable_df: DataFrame) -> DataFrame:
    """Return each trade's contribution to its position's totals."""
    return taxable_df.select(*POSITION_KEY, F.lit(1).alias("trade_count"))


def aggregate_positions(*entry_dfs: DataFrame) -> DataFrame:
    """Sum every column of ``entry_dfs`` per client and symbol, treating missing values as zero."""
    combined_df = union_by_name(*entry_dfs)
    amount_cols = [name for name in combined_df.columns if name not in POSITION_KEY]
    return combined_df.groupBy(*POSITION_KEY).agg(
        *(total(name).alias(name) for name in amount_cols)
    )


def get_latest_marks(trades: DataFrame) -> DataFrame:
    """Return the latest on-chain price for each symbol."""
    latest_price = F.max_by("price_usd", F.struct("event_time", "event_id"))
    return (
        trades.filter(is_ledger_trade())
        .groupBy("symbol")
        .agg(latest_price.alias("mark_price_usd"))
    )


def compute_client_profitability(trades: DataFrame) -> DataFrame:
    """Compute each position's realized P&L and its unrealized P&L at the latest on-chain price."""
    taxable_df = select_taxable_trades(trades)
    totals_df = aggregate_positions(
        build_trade_entries(taxable_df), build_lot_entries(build_lot_ledger(taxable_df))
    )
    totals_df = totals_df.withColumn("open_quantity", F.expr(OPEN_QUANTITY))
    unrealized_expr = (
        "IF(open_quantity = 0, 0, open_quantity * mark_price_usd - open_cost_basis_usd)"
    )
    return totals_df.join(
        materialize(get_latest_marks(trades)), "symbol", "left"
    ).selectExpr(
        *POSITION_KEY,
        "DOUBLE(realized_gain_usd) AS realized_gain_usd",
        "open_quantity",
        "open_cost_basis_usd",
        "mark_price_usd",
        f"{unrealized_expr} AS unrealized_gain_usd",
    )


def compute_month_end_positions(taxable_df: DataFrame) -> DataFrame:
    """Compute each position's month-end quantity and cost basis through the last trade's month."""
    return compute_month_end_holdings(taxable_df, build_lot_ledger(taxable_df))


def compute_month_end_holdings(taxable_df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Like :func:`compute_month_end_positions`, but using a precomputed lot ``ledger``.

    A lot is open from its purchase month through the month before its sale. Summing open lots,
    rather than subtracting sales from buys, avoids precision loss in the cost of a small remainder.
    """
    last_month = taxable_df.agg(month_start(F.max("event_time"))).scalar()
    held_until = F.coalesce(F.add_months(month_start("sell_date"), -1), last_month)
    return (
        ledger.withColumns({"since": month_start("buy_date"), "until": held_until})
        .filter("since <= until")
        .groupBy(*POSITION_KEY, "since", "until")
        .agg(
            F.sum("units").alias("units"),
            F.sum(excess_quantity()).alias("excess"),
            F.sum(valuation_columns()["cost_basis_usd"]).alias("cost"),
        )
        .selectExpr(
            "*",
            "explode(sequence(0, INT(months_between(until, since)))) AS months_held",
        )
        .groupBy(
            month_key(F.add_months("since", "months_held")).alias("trade_month"),
            *POSITION_KEY,
        )
        .agg(
            F.expr("DOUBLE(sum(units)) + sum(excess) AS open_quantity"),
            F.sum("cost").alias("open_cost_basis_usd"),
        )
    )


def period_summary(
    opening_lots_df: DataFrame, taxable_df: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Summarize opening and closing holdings and realized P&L per position traded in a period.

    ``opening_lots_df`` holds the lots open at the start of the period, ``taxable_df`` the period's
    trades, and ``ledger`` the result of matching the two.
    """
    carryover_df = opening_lots_df.select(
        *POSITION_KEY, "units", excess_quantity().alias("excess")
    )
    totals_df = aggregate_positions(
        carryover_df, build_trade_entries(taxable_df), build_lot_entries(ledger)
    )
    return totals_df.filter("trade_count > 0").selectExpr(
        *POSITION_KEY,
        "DOUBLE(units) + excess AS opening_quantity",
        f"{OPEN_QUANTITY} AS closing_quantity",
        "open_cost_basis_usd AS closing_cost_basis_usd",
        "lot_count",
        "DOUBLE(realized_gain_usd) AS realized_gain_usd",
    )
