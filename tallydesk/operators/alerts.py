"""Convert any model's ``raw_score`` into a ranked list of alerts."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.numbers import is_number
from tallydesk.functions.trades import notional
from tallydesk.operators.ordered import with_rank
from tallydesk.operators.quantiles import compute_exact_quantiles
from tallydesk.schemas import ALERTS
from tallydesk.sources.scratch import materialize

# Expected fraction of anomalous events, which sets the alert rate.
CONTAMINATION = 0.012


def filter_scored_events(events: DataFrame) -> DataFrame:
    """Return the events that have a valid ``raw_score``."""
    return events.filter(is_number(F.col("raw_score")))


def compute_score_threshold(
    scored: DataFrame, contamination: float = CONTAMINATION
) -> float | None:
    """Return the exact ``1 - contamination`` quantile of the scores."""
    if not 0 <= contamination <= 1:
        raise ValueError(
            f"The contamination must be between 0 and 1, not {contamination}."
        )
    (threshold,) = compute_exact_quantiles(
        scored, "raw_score", [1 - Fraction(str(contamination))]
    )
    return threshold


def with_anomaly_flag(scored: DataFrame, threshold: float | None) -> DataFrame:
    """Add ``anomaly_score`` (raw score minus ``threshold``) and ``flagged`` (true if positive)."""
    score = F.col("raw_score")
    threshold_col = F.lit(threshold).cast("double")
    return scored.withColumns(
        {
            "anomaly_score": score - threshold_col,
            "flagged": threshold_col.isNotNull() & (score > threshold_col),
        }
    )


def flag_anomalies(
    scored: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Flag scores strictly above the contamination threshold computed from the same data."""
    return with_anomaly_flag(
        filter_scored_events(scored), compute_score_threshold(scored, contamination)
    )


def rank_alerts(flagged: DataFrame) -> DataFrame:
    """Return the flagged events in the alert report schema, ranked by descending score."""
    alerts = materialize(flagged.filter("flagged")).withColumn(
        "notional_usd", notional()
    )
    return with_rank(alerts, "alert_rank", "raw_score", "event_id").to(ALERTS)
