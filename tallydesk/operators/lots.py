"""FIFO matching of each client's sales to their buys, without a queue or a join.

A position's buys and sales are each mapped to consecutive intervals on a shared cumulative quantity
axis. The overlap of a buy and a sale is their matched quantity. A sale can only match earlier buys:
any oversold quantity is dropped and never matched to a later buy.

Running sums compute the intervals, and a single sweep finds the overlaps. Both steps use
:class:`OrderedRows`, so even a heavily skewed position is distributed across the cluster.
Quantities that could overflow the decimal type are first reduced by :mod:`huge_trades`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.times import whole_days_between
from tallydesk.functions.trades import is_broker_trade
from tallydesk.operators.huge_trades import excess_quantity, is_huge, reduce_huge_trades
from tallydesk.operators.ordered import (
    OrderedRows,
    RunningAggregate,
    WindowFrame,
    running_max,
    running_sum,
)
from tallydesk.schemas import (
    DOUBLE,
    BOOLEAN,
    POSITION_KEY,
    STRING,
    TIMESTAMP,
    UNITS,
    record,
)

LONG_TERM_AFTER_DAYS = 365

# Input schema for lot matching. A trade's quantity is the exact decimal ``units``, plus the
# values in ``excess`` for a huge trade.
TAXABLE_TRADES = record(
    client_id=STRING,
    symbol=STRING,
    event_id=STRING,
    event_time=TIMESTAMP,
    is_buy=BOOLEAN,
    units=UNITS,
    excess=STRING,
    price_usd=DOUBLE,
)


def select_taxable_trades(trades: DataFrame) -> DataFrame:
    """Select client broker trades with ``TAXABLE_TRADES`` columns; custody transfers aren't sales."""
    is_taxable = is_broker_trade() & F.expr(
        "client_id IS NOT NULL AND symbol IS NOT NULL"
    )
    regular_quantity = F.when(~is_huge(), F.col("quantity"))
    return trades.filter(is_taxable).withColumns(
        {
            "is_buy": F.expr("side <=> 'BUY'"),
            "units": F.greatest(regular_quantity.try_cast(UNITS), F.lit(0)),
            "excess": F.when(is_huge(), F.col("quantity").cast(STRING)),
        }
    )


def lots_to_buys(segments: DataFrame) -> DataFrame:
    """Aggregate lot ledger segments back into buys, so that matching can resume from them."""
    by_buy = segments.groupBy(
        *POSITION_KEY,
        F.col("buy_event_id").alias("event_id"),
        F.col("buy_date").alias("event_time"),
        F.col("buy_price_usd").alias("price_usd"),
    )
    return by_buy.agg(
        F.sum("units").alias("units"),
        F.expr("nullif(concat_ws(' ', collect_list(excess)), '') AS excess"),
        F.lit(True).alias("is_buy"),
    ).to(TAXABLE_TRADES)


def _with_running_totals(
    taxable: DataFrame, **extra_aggregates: RunningAggregate
) -> OrderedRows:
    """Add each position's running bought, sold and dropped totals, and final sold and dropped."""
    bought = F.expr("IF(is_buy, units, NULL)")
    sold = F.expr("IF(is_buy, NULL, units)")
    # The cumulative dropped (oversold) quantity is the running maximum of sold minus bought.
    shortfall = F.expr("sold - bought")
    input_cols = [
        name for name in (*TAXABLE_TRADES.names, "quantity") if name in taxable.columns
    ]
    return (
        OrderedRows.of(
            taxable.select(input_cols), POSITION_KEY, ["event_time", "event_id"]
        )
        .with_running(bought=running_sum(bought), sold=running_sum(sold))
        .with_running(
            dropped=running_max(shortfall, WindowFrame.BEFORE),
            all_sold=running_max("sold", WindowFrame.ALL),
            all_dropped=running_max(shortfall, WindowFrame.ALL),
            **extra_aggregates,
        )
    )


def _with_quantity_intervals(totals: DataFrame) -> DataFrame:
    """Add each trade's cumulative quantity interval, from ``axis_start`` to ``axis_end``.

    Buys also get ``open_units``, the quantity not matched by any sale.
    """
    start = F.expr("IF(is_buy, bought, sold - greatest(dropped, 0)) - units")
    consumed = "(all_sold - greatest(all_dropped, 0))"
    open_units = F.expr(
        f"IF(is_buy AND bought > {consumed}, least(units, bought - {consumed}), NULL)"
    )
    return totals.withColumn("axis_start", start.cast(UNITS)).withColumns(
        {
            "axis_end": F.expr("least(axis_start + units, bought)").cast(UNITS),
            "open_units": open_units.cast(UNITS),
        }
    )


def _find_interval_overlaps(
    taxable: DataFrame, *extra_cols: str, **sale_facts: RunningAggregate
) -> DataFrame:
    """Find the active ``buy`` and ``sale`` and their ``overlap`` at the start of each interval.

    Every overlap begins at the start of one of its two intervals, so each is counted exactly once.
    If both start together, the first row pairs with the interval that just ended: zero overlap.
    """
    trade_cols = ["axis_end", "event_id", "event_time", "price_usd"]

    def build_intervals(totals: DataFrame) -> DataFrame:
        intervals = _with_quantity_intervals(totals).filter("axis_end > axis_start")
        return intervals.select(
            *POSITION_KEY, "is_buy", "axis_start", *trade_cols, *extra_cols, *sale_facts
        )

    active_trades = (
        _with_running_totals(taxable, **sale_facts)
        .reordered(build_intervals, ["axis_start", "is_buy"])
        .with_running(
            buy=running_max(
                F.when(F.col("is_buy"), F.struct(*trade_cols, "axis_start"))
            ),
            sale=running_max(
                F.when(~F.col("is_buy"), F.struct(*trade_cols, *sale_facts))
            ),
        )
    )
    has_both_sides = "buy IS NOT NULL AND sale IS NOT NULL"
    overlap = F.expr(
        f"IF({has_both_sides}, least(buy.axis_end, sale.axis_end) - axis_start, 0)"
    )
    return active_trades.rows.withColumn("overlap", overlap.cast(UNITS))


_PIECE_COLUMNS = (
    *POSITION_KEY,
    "buy.event_id AS buy_event_id",
    "buy.event_time AS buy_date",
    "buy.price_usd AS buy_price_usd",
    "sale.event_id AS sell_event_id",
    "sale.event_time AS sell_date",
    "sale.price_usd AS sell_price_usd",
)


def valuation_columns() -> dict[str, Column]:
    """Return a lot segment's quantity and USD amounts. Proceeds and gain are null while open."""
    quantity = F.col("units").cast("double") + excess_quantity()
    proceeds = quantity * F.col("sell_price_usd")
    cost = quantity * F.col("buy_price_usd")
    return {
        "quantity": quantity,
        "proceeds_usd": proceeds,
        "cost_basis_usd": cost,
        "gain_loss_usd": proceeds - cost,
    }


def realized_lots(
    taxable: DataFrame,
    long_term_after_days: int = LONG_TERM_AFTER_DAYS,
    **sale_facts: RunningAggregate,
) -> DataFrame:
    """Return one lot per matched buy and sale pair, with its valuation and holding period.

    ``sale_facts`` are additional running aggregates over the position's trades in time order. They
    reuse the matching shuffle, and each lot gets their values as of its sale.
    """
    reduced = reduce_huge_trades(taxable)
    lots = _find_interval_overlaps(reduced.trades, **sale_facts).filter("overlap > 0")
    lots = lots.selectExpr(
        *_PIECE_COLUMNS, "overlap AS units", *(f"sale.{n}" for n in sale_facts)
    )
    days = whole_days_between(F.col("buy_date"), F.col("sell_date"))
    period = F.when(days > long_term_after_days, "long_term").otherwise("short_term")
    holding_cols = {"holding_days": days, "holding_period": period}
    return reduced.with_excess(lots).withColumns(
        {**valuation_columns(), **holding_cols}
    )


def build_lot_ledger(taxable: DataFrame) -> DataFrame:
    """Split every buy into its sold lot segments and its remaining open segment.

    In addition to the ``LOT_LEDGER`` columns, each segment has ``axis_start``, its offset on the
    position's quantity axis, and ``buy_start`` and ``buy_end``, the interval of the whole buy.
    """
    segments_expr = """
        inline(array(
            struct(overlap AS units, sale, axis_start),
            struct(open_units AS units, NULL AS sale, buy.axis_end - open_units AS axis_start)
        ))
    """
    buy_interval_cols = ["buy.axis_start AS buy_start", "buy.axis_end AS buy_end"]
    reduced = reduce_huge_trades(taxable)
    return reduced.with_excess(
        _find_interval_overlaps(reduced.trades, "open_units")
        .selectExpr(*POSITION_KEY, "buy", segments_expr)
        .filter("units > 0")
        .selectExpr(*_PIECE_COLUMNS, "units", "axis_start", *buy_interval_cols)
    )


def compute_matched_quantities(taxable: DataFrame) -> DataFrame:
    """Add each trade's ``matched_quantity`` and ``unmatched_quantity``.

    Unmatched quantity is still open for a buy, and oversold for a sale.
    """
    reduced = reduce_huge_trades(taxable)
    intervals = reduced.with_trade_excess(
        _with_quantity_intervals(_with_running_totals(reduced.trades).rows)
    )
    matched_units = "IF(is_buy, units - nvl(open_units, 0), axis_end - axis_start)"
    return intervals.selectExpr(
        "*",
        f"DOUBLE({matched_units}) + matched_excess AS matched_quantity",
        f"DOUBLE(units - {matched_units}) + unmatched_excess AS unmatched_quantity",
    )


def open_lots(taxable: DataFrame) -> DataFrame:
    """Return fully or partially open buys with their remaining cost basis."""
    open_buys = compute_matched_quantities(taxable).filter(
        "is_buy AND unmatched_quantity > 0"
    )
    return open_buys.selectExpr(
        "event_id AS buy_event_id",
        *POSITION_KEY,
        "event_time AS buy_date",
        "price_usd",
        "quantity AS bought_quantity",
        "unmatched_quantity AS open_quantity",
        "unmatched_quantity * price_usd AS open_cost_basis_usd",
    )


def oversold_sales(taxable: DataFrame) -> DataFrame:
    """Return sales that exceeded the holdings, with their uncovered quantity and proceeds."""
    oversold = compute_matched_quantities(taxable).filter(
        "NOT is_buy AND unmatched_quantity > 0"
    )
    return oversold.selectExpr(
        "event_id AS sell_event_id",
        *POSITION_KEY,
        "event_time AS sell_date",
        "quantity AS sold_quantity",
        "matched_quantity",
        "unmatched_quantity AS uncovered_quantity",
        "unmatched_quantity * price_usd AS uncovered_proceeds_usd",
    )
