"""Model diagnostics: feature attribution for alerts and feature drift monitoring."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.functions.times import month_key
from tallydesk.operators.features import FEATURES
from tallydesk.operators.forest import IsolationForest
from tallydesk.operators.rows import figures

# Investigator-facing alert reasons, mapped to their underlying features.
REASON_FEATURES = {
    "size": ("quantity", "notional_usd", "z_qty"),
    "price": ("price_usd", "z_price"),
    "activity": ("trade_count_7d",),
}

_SKETCH_ACCURACY = 50_000
# Pseudocount added to every bin to avoid taking the logarithm of zero for empty bins.
_SMOOTHING = 0.5


def with_reasons(
    alerts: DataFrame, population: DataFrame, forest: IsolationForest
) -> DataFrame:
    """Add ``main_reason`` and one ``_effect`` column per ``REASON_FEATURES`` key to scored alerts.

    An effect is the drop in score when the reason's features are set to their ``population``
    medians. Correlated features are replaced together, since any one would keep the score high.
    """
    median_exprs = (
        F.percentile_approx(name, 0.5, _SKETCH_ACCURACY).alias(name)
        for name in FEATURES
    )
    medians = figures(population.agg(*median_exprs))
    effects = {
        f"{reason}_effect": F.col("raw_score")
        - forest.raw_score(**{name: F.lit(medians[name]) for name in feature_names})
        for reason, feature_names in REASON_FEATURES.items()
    }
    candidates = (
        F.expr(f"struct({name}_effect AS effect, '{name}' AS name)")
        for name in REASON_FEATURES
    )
    return alerts.withColumns(effects).withColumn(
        "main_reason", F.greatest(*candidates)["name"]
    )


def compute_feature_drift(
    df: DataFrame,
    is_training: Column,
    features: Sequence[str] = FEATURES,
    num_bins: int = 10,
) -> DataFrame:
    """Compute the population stability index (PSI) per feature for each month after training.

    The bins are quantiles of the training rows, and a value on an edge falls into the lower bin.
    A PSI below 0.1 is usually considered stable, and one above 0.25 suggests retraining.
    """
    probabilities = [n / num_bins for n in range(1, num_bins)]
    quantile_exprs = (
        F.percentile_approx(n, probabilities, _SKETCH_ACCURACY).alias(n)
        for n in features
    )
    training_quantiles = figures(df.filter(is_training).agg(*quantile_exprs))
    histograms = []
    for name, quantile_values in training_quantiles.items():
        edges = sorted(set(quantile_values or []))
        cum_counts = [
            F.lit(0),
            *(F.count_if(F.col(name) <= edge) for edge in edges),
            F.count("*"),
        ]
        smoothed_total = F.count("*") + _SMOOTHING * (len(edges) + 1)
        shares = (
            (high - low + _SMOOTHING) / smoothed_total
            for low, high in pairwise(cum_counts)
        )
        histograms.append(
            F.struct(F.lit(name).alias("feature"), F.array(*shares).alias("shares"))
        )

    # Group all training rows into one baseline period with a null ``trade_month``.
    by_period = df.groupBy(
        F.when(~is_training, month_key("event_time")).alias("trade_month")
    )
    period_stats = by_period.agg(
        F.count("*").alias("trade_count"), F.array(*histograms).alias("features")
    )
    baseline_shares = F.max(F.expr("IF(trade_month IS NULL, shares, NULL)"))
    psi_terms = F.zip_with(
        "shares",
        "trained",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    return (
        period_stats.select("trade_month", "trade_count", F.inline("features"))
        .withColumn("trained", baseline_shares.over(Window.partitionBy("feature")))
        .filter("trade_month IS NOT NULL")
        .withColumn(
            "stability_index",
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x),
        )
        .select("trade_month", "feature", "trade_count", "stability_index")
    )
