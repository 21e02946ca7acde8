"""Reconciliation of staged lots against trades to detect quantity and amount mismatches.

Every unit bought is either in a lot or still open, and every unit sold is either in a lot or
uncovered. Expected values come from running totals of the trades, without pairing sales with
buys, so the check is independent of the lot-matching logic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.numbers import total
from tallydesk.operators.lots import compute_matched_quantities
from tallydesk.operators.rows import union_by_name
from tallydesk.schemas import LOT_RECONCILIATION, POSITION_KEY

# Relative tolerance for floating-point sums, whose results depend on summation order.
_TOLERANCE = 1e-10


def _is_within_tolerance(staged: Column, due: Column) -> Column:
    return (staged == due) | (F.abs(staged - due) <= _TOLERANCE * F.least(staged, due))


def reconcile_lots(taxable_trades: DataFrame, lots: DataFrame) -> DataFrame:
    """Reconcile each position's purchases and sales against its staged ``lots``.

    ``status`` is ``break`` if the lots' quantity, cost or proceeds do not match the trades, e.g.
    after a late trade or an edit to the report. Otherwise it is ``oversold`` if some proceeds
    legitimately have no lot, and so appear on no tax form, and ``tied_out`` if all are covered.
    Positions present in only one input are included.
    """
    is_buy = F.col("is_buy")
    price = F.col("price_usd")
    matched = F.col("matched_quantity")
    unmatched = F.col("unmatched_quantity")

    def sum_buys(amount: Column) -> Column:
        return total(F.when(is_buy, amount))

    def sum_sales(amount: Column) -> Column:
        return total(F.when(~is_buy, amount))

    trade_totals = {
        "bought_quantity": sum_buys(matched + unmatched),
        "sold_quantity": sum_sales(matched + unmatched),
        "open_quantity": sum_buys(unmatched),
        "uncovered_quantity": sum_sales(unmatched),
        "purchases_usd": sum_buys((matched + unmatched) * price),
        "open_cost_basis_usd": sum_buys(unmatched * price),
        "sales_usd": sum_sales((matched + unmatched) * price),
        "uncovered_proceeds_usd": sum_sales(unmatched * price),
    }
    expected_totals = {
        "quantity": sum_sales(matched),
        "cost_basis_usd": sum_buys(matched * price),
        "proceeds_usd": sum_sales(matched * price),
    }
    staged_totals = {f"staged_{name}": total(name) for name in expected_totals}
    status = (
        F.when(
            ~F.least(
                *map(
                    _is_within_tolerance,
                    staged_totals.values(),
                    expected_totals.values(),
                )
            ),
            "break",
        )
        .when(trade_totals["uncovered_quantity"] > 0, "oversold")
        .otherwise("tied_out")
    )
    trades = compute_matched_quantities(taxable_trades).select(
        *POSITION_KEY, is_buy, price, matched, unmatched
    )
    by_position = union_by_name(
        trades, lots.select(*POSITION_KEY, *expected_totals)
    ).groupBy(*POSITION_KEY)
    agg_exprs = (
        amount.alias(name) for name, amount in (trade_totals | staged_totals).items()
    )
    return by_position.agg(*agg_exprs, status.alias("status")).to(LOT_RECONCILIATION)


def summarize_reconciliation(positions: DataFrame) -> DataFrame:
    """Aggregate reconciled positions into a single summary row."""
    return positions.agg(
        F.count("*").alias("positions"),
        F.count_if(F.col("status") == "break").alias("breaks"),
        F.count_if(F.col("uncovered_quantity") > 0).alias("oversold_positions"),
        total("uncovered_proceeds_usd").alias("uncovered_proceeds_usd"),
    )
