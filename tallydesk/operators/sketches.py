"""Approximate trading activity metrics, computed from fixed-size mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.numbers import total
from tallydesk.functions.trades import notional
from tallydesk.operators.finance import MONTH_AND_CLASS, aggregate_by_month
from tallydesk.operators.rows import union_by_name
from tallydesk.sources.scratch import materialize

TICKET_QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
ALL_LABEL = "all"


def estimate_ticket_quantiles(
    classified_df: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate notional quantiles per month and asset class, within ``1 / accuracy`` rank error."""
    quantiles = F.percentile_approx(
        notional(), list(TICKET_QUANTILES.values()), accuracy
    )
    monthly_df = aggregate_by_month(
        classified_df,
        ["asset_class"],
        F.count("*").alias("trade_count"),
        quantiles.alias("values"),
    )
    quantile_cols = {
        name: F.col("values")[i] for i, name in enumerate(TICKET_QUANTILES)
    }
    return monthly_df.withColumns(quantile_cols).drop("values")


def estimate_active_parties(classified_df: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct clients and counterparties per month and asset class, with totals.

    The trades are scanned once into HyperLogLog sketches of ``2 ** precision`` registers, whose
    standard error is 0.8% by default. Subtotals for each dimension and the grand total merge
    sketches, so no party is double-counted.
    """
    party_cols = {
        "active_clients": "client_id",
        "active_counterparties": "counterparty",
    }
    # Hash the identifiers first, because the sketch ignores empty strings.
    sketch_aggs = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(party_col), F.xxhash64(party_col)), precision
        ).alias(name)
        for name, party_col in party_cols.items()
    ]
    trade_count = F.count("*").alias("trades")
    sketches_df = materialize(
        aggregate_by_month(classified_df, ["asset_class"], trade_count, *sketch_aggs)
    )
    merge_aggs = [
        total("trades").alias("trade_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in party_cols
        ),
    ]
    groupings = [list(MONTH_AND_CLASS), *([key] for key in MONTH_AND_CLASS)]
    # Compute the grand total separately, because grouping sets return no rows for empty input.
    report_df = union_by_name(
        sketches_df.groupingSets(groupings, *MONTH_AND_CLASS).agg(*merge_aggs),
        sketches_df.agg(*merge_aggs),
    )
    return report_df.fillna(ALL_LABEL, list(MONTH_AND_CLASS))


def find_frequent_counterparties(
    ledger_df: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find counterparties with at least ``min_share`` of a month's trades, and none below half that.

    A frequent-items sketch with ``k`` counters has an error of at most ``3.5 / k`` of the trades. It
    is sized to keep that under a quarter of ``min_share``, with the cutoff midway between the bounds.
    """
    num_counters = round(16 / min_share)
    max_results = round(2 / min_share)
    monthly_df = aggregate_by_month(
        ledger_df.filter("counterparty IS NOT NULL"),
        [],
        F.count("*").alias("month_trades"),
        F.expr(f"approx_top_k(counterparty, {max_results}, {num_counters})").alias(
            "frequent"
        ),
    )
    return (
        monthly_df.select("trade_month", "month_trades", F.inline("frequent"))
        .filter(F.col("count") >= F.col("month_trades") * min_share * 0.75)
        .selectExpr(
            "trade_month", "item AS counterparty", "month_trades", "count AS est_trades"
        )
    )
