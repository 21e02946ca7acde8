"""Evaluate scores and alerts against known anomalies. Any label other than 1 counts as normal."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.functions.numbers import safe_ratio, total
from tallydesk.functions.times import month_key
from tallydesk.operators.alerts import CONTAMINATION, filter_scored_events
from tallydesk.operators.ordered import OrderedRows, WindowFrame, running_sum
from tallydesk.operators.quantiles import compute_exact_quantiles
from tallydesk.operators.rows import with_bucket

SWEEP_BASIS_POINTS = (10, 50, 120, 200, 500, 1000)


def is_anomaly() -> Column:
    """Return whether an event is a confirmed anomaly."""
    return F.expr("known_anomaly <=> 1")


def _class_counts() -> list[Column]:
    is_positive = is_anomaly()
    return [
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    ]


def _alert_counts(is_flagged: Column) -> list[Column]:
    return [
        F.count_if(is_flagged).alias("n_flagged"),
        F.count_if(is_anomaly()).alias("n_known_anomalies"),
        F.count_if(is_flagged & is_anomaly()).alias("true_positives"),
    ]


def _with_alert_rates(counts: DataFrame) -> DataFrame:
    rates = {
        "alert_precision": safe_ratio("true_positives", "n_flagged"),
        "alert_recall": safe_ratio("true_positives", "n_known_anomalies"),
        "alert_f1": safe_ratio(
            F.expr("2 * true_positives"), F.expr("n_flagged + n_known_anomalies")
        ),
    }
    return counts.withColumns(rates).fillna(0.0, list(rates))


def compute_alert_metrics(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for ``flagged``. A metric with a zero denominator is 0."""
    return _with_alert_rates(predictions.agg(*_alert_counts(F.col("flagged"))))


def sweep_contamination(
    scored: DataFrame, basis_points: Sequence[int] = SWEEP_BASIS_POINTS
) -> DataFrame:
    """Compute the score threshold and alert metrics for each contamination rate.

    All rates share the same passes over the data.
    """
    thresholds = compute_exact_quantiles(
        scored, "raw_score", [1 - Fraction(bp, 10_000) for bp in basis_points]
    )
    aggregates = []
    for contamination_bp, threshold in zip(basis_points, thresholds, strict=True):
        threshold_lit = F.lit(threshold).cast("double")
        counts = _alert_counts(F.col("raw_score") > threshold_lit)
        aggregates.append(
            F.struct(
                F.lit(contamination_bp).alias("contamination_bp"),
                threshold_lit.alias("score_cut"),
                *counts,
            )
        )
    sweep_counts = (
        filter_scored_events(scored)
        .agg(F.array(*aggregates).alias("settings"))
        .select(F.inline("settings"))
    )
    return _with_alert_rates(sweep_counts).drop("n_known_anomalies")


def _auc_aggregates() -> list[Column]:
    """Build the aggregates that compute ROC-AUC from the Mann-Whitney U statistic.

    Expects one row per group of tied scores, where ``below`` counts the lower-scoring negatives.
    """
    # The pair count can overflow a long, so accumulate 2 * U as a decimal.
    pair_weight = F.expr("2 * below + negatives").cast("decimal(19)")
    doubled_u = F.sum(F.col("positives").cast("decimal(18)") * pair_weight)
    doubled_pair_count = F.expr("2D * sum(positives) * sum(negatives)")
    return [
        total("positives").alias("positives"),
        total("negatives").alias("negatives"),
        F.try_divide(doubled_u.cast("double"), doubled_pair_count).alias("roc_auc"),
    ]


def roc_auc(scored: DataFrame) -> DataFrame:
    """Compute the exact ROC-AUC to four decimal places, or null if either class is missing."""
    score_counts = (
        filter_scored_events(scored).groupBy("raw_score").agg(*_class_counts())
    )
    ordered = OrderedRows.of(
        score_counts, [], ["raw_score"], sample_from=filter_scored_events(scored)
    )
    cumulative_counts = ordered.with_running(
        below=running_sum("negatives", WindowFrame.BEFORE)
    ).rows
    return cumulative_counts.agg(*_auc_aggregates()).withColumn(
        "roc_auc", F.bround("roc_auc", 4)
    )


def estimate_monthly_roc_auc(scored: DataFrame, bins: int = 250) -> DataFrame:
    """Estimate each month's ROC-AUC from a histogram, to within about ``0.5 / bins``.

    Bin edges are quantiles of the month's negative-class scores. Each edge value gets its own bin,
    so heavily tied scores are counted exactly. Only pairs within one of the remaining bins are
    approximated as ties.
    """
    month = F.coalesce(month_key("event_time"), F.lit("unknown"))
    events = filter_scored_events(scored).withColumn("trade_month", month)
    quantiles = F.percentile_approx(
        "raw_score", [i / bins for i in range(bins + 1)], 40 * bins
    )
    bin_edges = (
        events.filter(~is_anomaly())
        .groupBy("trade_month")
        .agg(quantiles.alias("edges"))
    )
    # Safe to broadcast: there is only one fixed-length array per month.
    events_with_edges = events.join(F.broadcast(bin_edges), "trade_month", "left")
    binned = with_bucket(
        events_with_edges, "bin", F.col("raw_score"), "edges", bins + 1
    )
    past_edge = F.expr("NOT raw_score <=> get(edges, bin - 1)").alias("past_edge")
    bin_window = Window.partitionBy("trade_month").orderBy("bin", "past_edge")
    return (
        binned.groupBy("trade_month", "bin", past_edge)
        .agg(*_class_counts())
        .withColumn("below", F.sum("negatives").over(bin_window) - F.col("negatives"))
        .groupBy("trade_month")
        .agg(*_auc_aggregates())
    )


def estimate_alert_threshold(
    scored: DataFrame, contamination: float = CONTAMINATION, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the alert threshold with a quantile sketch and count the events it flags.

    The relative rank error is at most ``1 / accuracy``.
    """
    events = filter_scored_events(scored)
    ((threshold,),) = events.agg(
        F.percentile_approx("raw_score", 1 - contamination, accuracy)
    ).collect()
    threshold_lit = F.lit(threshold).cast("double")
    return events.agg(
        F.count("*").alias("scored_rows"),
        threshold_lit.alias("score_cut"),
        F.count_if(F.col("raw_score") > threshold_lit).alias("n_flagged"),
    )
