"""Monthly close metrics and their comparison before and after a restatement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.numbers import total
from tallydesk.functions.times import month_key
from tallydesk.operators.rows import union_by_name
from tallydesk.operators.tax import DEFAULT_TAX_RULES, TaxRules, with_tax

# Monthly metric column names, with a placeholder for the before/after suffix used in comparisons.
_METRIC_TEMPLATES = (
    "gross{}_usd",
    "flags{}",
    "lots{}",
    "disallowed{}_usd",
    "tax{}_usd",
)


def compute_monthly_metrics(
    transactions_df: DataFrame,
    variance_df: DataFrame,
    lots_df: DataFrame,
    rules: TaxRules = DEFAULT_TAX_RULES,
) -> DataFrame:
    """Aggregate trades, gross notional, variance flags, lots, disallowed losses and tax by month."""
    taxed_lots_df = with_tax(lots_df, rules).withColumn(
        "trade_month", month_key("sell_date")
    )
    entries_df = union_by_name(
        transactions_df.selectExpr(
            "trade_month", "1 AS trades", "notional_usd AS gross_usd"
        ),
        variance_df.selectExpr("trade_month", "INT(variance_flag) AS flags"),
        taxed_lots_df.selectExpr(
            "trade_month",
            "1 AS lots",
            "disallowed_loss_usd AS disallowed_usd",
            "est_tax_liability_usd AS tax_usd",
        ),
    )
    return entries_df.groupBy("trade_month").agg(
        *(total(name).alias(name) for name in entries_df.columns[1:])
    )


def compare_monthly_metrics(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two outputs of :func:`compute_monthly_metrics` for each month in ``after_df``."""
    joined_df = after_df.alias("after").join(
        before_df.alias("before"), "trade_month", "left"
    )
    comparison_cols = (
        F.coalesce(f"{version}.{template.format('')}", F.lit(0)).alias(
            template.format(f"_{version}")
        )
        for template in _METRIC_TEMPLATES
        for version in ("before", "after")
    )
    recovered_trades = F.expr(
        "after.trades - nvl(before.trades, 0) AS recovered_trades"
    )
    return joined_df.select("trade_month", recovered_trades, *comparison_cols)
