"""DuckDB SQL for the results of the queries that threshold and evaluate the screening model's scores."""

_SCORED_EVENTS = """
    SELECT *, known_anomaly IS NOT DISTINCT FROM 1 AS positive
    FROM screened_events WHERE NOT isnan(raw_score)"""


def _score_threshold_sql(relation: str, contamination_bp: int) -> str:
    """Build SQL for the interpolated score threshold, using integer arithmetic for its position."""
    return f"""
    SELECT IF(part = 0 OR low = high, low, low + part / 10000 * (high - low))
    FROM (
        SELECT list(raw_score ORDER BY raw_score) AS scores,
               (10000 - {contamination_bp}) * (count(*) - 1) // 10000 AS whole,
               (10000 - {contamination_bp}) * (count(*) - 1) % 10000 AS part,
               scores[whole + 1] AS low, scores[whole + 2] AS high
        FROM {relation}
    )"""


def ranked_alerts_sql(condition: str = "true") -> str:
    """Build SQL that ranks the alerts among the screened events matching ``condition``."""
    return f"""
    WITH rated AS ({_SCORED_EVENTS} AND {condition})
    SELECT event_id, event_time, symbol, quantity, price_usd, quantity * price_usd AS notional_usd,
           raw_score - cut AS anomaly_score, known_anomaly,
           row_number() OVER (ORDER BY raw_score DESC, event_id) AS alert_rank
    FROM (SELECT *, ({_score_threshold_sql("rated", 120)}) AS cut FROM rated) WHERE raw_score > cut"""


def _alert_metrics_sql(contamination_bp: int) -> str:
    return f"""
    WITH rated AS ({_SCORED_EVENTS}), cut(score) AS ({_score_threshold_sql("rated", contamination_bp)})
    SELECT {contamination_bp} AS contamination_bp, (FROM cut) AS score_cut, *,
           coalesce(round_even(10000 * true_positives / nullif(n_flagged, 0), 0) / 10000, 0)
               AS alert_precision,
           coalesce(round_even(10000 * true_positives / nullif(n_known_anomalies, 0), 0) / 10000, 0)
               AS alert_recall,
           coalesce(
               round_even(20000 * true_positives / nullif(n_flagged + n_known_anomalies, 0), 0)
               / 10000, 0
           ) AS alert_f1
    FROM (
        SELECT count(*) FILTER (flagged) AS n_flagged,
               count(*) FILTER (positive) AS n_known_anomalies,
               count(*) FILTER (flagged AND positive) AS true_positives
        FROM (SELECT *, raw_score > (FROM cut) AS flagged FROM rated)
    )"""


RANKED_ALERTS = ranked_alerts_sql()

ALERT_METRICS = (
    f"SELECT * EXCLUDE (contamination_bp, score_cut) FROM ({_alert_metrics_sql(120)})"
)

CONTAMINATION_SWEEP = " UNION ALL ".join(
    f"SELECT * EXCLUDE (n_known_anomalies) FROM ({_alert_metrics_sql(contamination_bp)})"
    for contamination_bp in (10, 50, 120, 200, 500, 1000)
)

ROC_AUC = f"""
SELECT count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
       round_even(
           10000 * (sum(midrank) FILTER (positive) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0), 0
       ) / 10000 AS roc_auc
FROM (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS midrank
    FROM ({_SCORED_EVENTS}) WINDOW w AS (ORDER BY raw_score)
)"""
