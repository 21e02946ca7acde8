"""Anomaly detection features for ledger trades: size, price and counterparty activity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.functions.numbers import nan_to_null
from tallydesk.functions.trades import is_ledger_trade, notional
from tallydesk.operators.ordered import OrderedRows, running_sum
from tallydesk.operators.rows import union_by_name
from tallydesk.schemas import DOUBLE, STRING, record
from tallydesk.sources.scratch import materialize

FEATURES = (
    "quantity",
    "price_usd",
    "notional_usd",
    "z_qty",
    "z_price",
    "trade_count_7d",
)
ACTIVITY_WINDOW = timedelta(days=7)

# Maps each z-score to the column it standardizes.
Z_SCORES = {"z_qty": "quantity", "z_price": "price_usd"}
# Added to every standard deviation to avoid division by zero for constant columns.
_STDDEV_EPSILON = 1e-9

SYMBOL_STATISTICS = record(
    symbol=STRING,
    quantity_mean=DOUBLE,
    quantity_deviation=DOUBLE,
    price_usd_mean=DOUBLE,
    price_usd_deviation=DOUBLE,
)


def select_ledger_trades(trades: DataFrame) -> DataFrame:
    """Select the on-chain trades and the columns used for surveillance."""
    return trades.filter(is_ledger_trade()).select(
        "event_id",
        "event_time",
        "symbol",
        "quantity",
        "price_usd",
        notional().alias("notional_usd"),
        "counterparty",
    )


def with_labels(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``known_anomaly``, using each event's max label so duplicates cannot fan out the join."""
    deduplicated_labels = labels.groupBy("event_id").agg(
        F.max("known_anomaly").alias("known_anomaly")
    )
    return events.join(deduplicated_labels, "event_id", "left")


def compute_symbol_statistics(ledger: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of quantity and price per symbol.

    The standard deviation is null for a symbol with only one trade.
    """
    aggregates = []
    for column in Z_SCORES.values():
        # Use the exact value for a constant column: dividing the average's rounding error by the
        # tiny epsilon would produce a spurious z-score.
        mean = F.when(F.min(column) == F.max(column), F.min(column)).otherwise(
            F.avg(column)
        )
        stddev = F.stddev_samp(column)
        aggregates += [
            mean.alias(f"{column}_mean"),
            stddev.alias(f"{column}_deviation"),
        ]
    return ledger.filter("symbol IS NOT NULL").groupBy("symbol").agg(*aggregates)


def _z_scores() -> dict[str, Column]:
    return {
        name: F.expr(
            f"({column} - {column}_mean) / ({column}_deviation + {_STDDEV_EPSILON})"
        )
        for name, column in Z_SCORES.items()
    }


def with_z_scores(ledger: DataFrame, statistics: DataFrame | None = None) -> DataFrame:
    """Add ``z_qty`` and ``z_price``, computing ``statistics`` from ``ledger`` if not provided.

    The statistics are joined back because a window would put all rows for a symbol in one task.
    """
    if statistics is None:
        statistics = materialize(compute_symbol_statistics(ledger))
    scored = ledger.join(statistics, "symbol", "left").withColumns(_z_scores())
    return scored.select(*ledger.columns, *Z_SCORES)


def with_trailing_sums(ledger: DataFrame, **weights: Column) -> DataFrame:
    """Add a trailing seven-day sum of each weight per counterparty, including the current trade.

    Each trade emits its weight at its event time and the negated weight seven days later, so a
    single running sum covers every window. A sliding frame would re-aggregate the whole frame for
    each row. A trade with a null counterparty gets only its own weight.
    """
    weighted = ledger.withColumns(weights)
    is_trade = F.col("_is_trade")
    event_time = F.col("event_time")
    deltas = (
        weighted.filter("counterparty IS NOT NULL")
        .withColumn("_is_trade", F.explode(F.lit([True, False])))
        .withColumn(
            "event_time",
            F.when(is_trade, event_time).otherwise(event_time + ACTIVITY_WINDOW),
        )
        .withColumns(
            {
                name: F.when(is_trade, F.col(name)).otherwise(-F.col(name))
                for name in weights
            }
        )
    )
    order_cols = ["event_time", "_is_trade", "event_id"]
    payload_cols = set(ledger.columns) - {"counterparty", *order_cols, *weights}
    deltas = deltas.withColumns(
        {name: F.when(is_trade, F.col(name)) for name in payload_cols}
    )
    ordered = OrderedRows.of(deltas, ["counterparty"], order_cols)
    running_totals = ordered.with_running(
        **{name: running_sum(name) for name in weights}
    ).rows
    without_counterparty = weighted.filter("counterparty IS NULL")
    return union_by_name(
        running_totals.filter("_is_trade").drop("_is_trade"), without_counterparty
    )


def with_activity_count(ledger: DataFrame) -> DataFrame:
    """Add ``trade_count_7d``: the counterparty's trailing seven-day count, including this trade."""
    return with_trailing_sums(ledger, trade_count_7d=F.lit(1))


def with_filled_z_scores(trades: DataFrame, statistics: DataFrame) -> DataFrame:
    """Add z-scores to trades that have an activity count, filling null and NaN scores with 0."""
    filled_scores = {
        name: F.coalesce(nan_to_null(name), F.lit(0.0)) for name in Z_SCORES
    }
    return with_z_scores(trades, statistics).withColumns(filled_scores)


def with_features(ledger: DataFrame, statistics: DataFrame | None = None) -> DataFrame:
    """Add all ``FEATURES``, computing symbol ``statistics`` from ``ledger`` if not provided."""
    if statistics is None:
        statistics = materialize(compute_symbol_statistics(ledger))
    return with_filled_z_scores(with_activity_count(ledger), statistics)


def compute_point_in_time_z_scores(ledger: DataFrame) -> DataFrame:
    """Compute z-scores against only the symbol's prior days, as a daily run would have.

    Daily moments are merged incrementally (Chan, Golub and LeVeque, 1979), which is numerically
    stable, unlike a running sum of squares. A score is null until the baseline contains two
    distinct values.
    """
    dated_trades = ledger.withColumn("day", F.to_date("event_time"))
    moments = [
        F.struct(
            F.avg(column).alias("mean"),
            F.var_pop(column).alias("spread"),
            F.min(column).alias("low"),
            F.max(column).alias("high"),
        ).alias(column)
        for column in Z_SCORES.values()
    ]
    daily_stats = dated_trades.filter("symbol IS NOT NULL").groupBy("symbol", "day")
    daily_stats = daily_stats.agg(F.count("*").alias("n"), *moments)

    prior_days = (
        Window.partitionBy("symbol")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n, n_prior = F.col("n"), F.col("baseline_rows")
    means, stddevs = {}, {}
    for column in Z_SCORES.values():
        stats = F.col(column)
        means[f"{column}_mean"] = F.try_divide(
            F.sum(n * stats["mean"]).over(prior_days), n_prior
        )
        delta = F.coalesce(stats["mean"] - F.col(f"{column}_mean"), F.lit(0.0))
        m2 = F.sum(n * stats["spread"] + delta**2 * n * n_prior / (n + n_prior)).over(
            prior_days
        )
        has_variance = F.min(stats["low"]).over(prior_days) < F.max(stats["high"]).over(
            prior_days
        )
        stddevs[f"{column}_deviation"] = F.when(
            has_variance, F.sqrt(F.try_divide(m2, n_prior - 1))
        )
    baselines = (
        daily_stats.withColumn(
            "baseline_rows", F.coalesce(F.sum(n).over(prior_days), F.lit(0))
        )
        .withColumns(means)
        .withColumns(stddevs)
        .select("symbol", "day", "baseline_rows", *means, *stddevs)
    )
    return (
        dated_trades.join(materialize(baselines), ["symbol", "day"], "left")
        .withColumns({"baseline_rows": F.coalesce(n_prior, F.lit(0)), **_z_scores()})
        .select("event_id", "baseline_rows", *Z_SCORES)
    )
