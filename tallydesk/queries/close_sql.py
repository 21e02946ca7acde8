"""DuckDB reference SQL for the end-to-end desk close queries."""

from tallydesk.queries.cases_sql import CASE_CTES, WORKFLOW_SUMMARY
from tallydesk.queries.finance_sql import (
    BOOKED_VARIANCE_CTES,
    FINANCE_SUMMARY,
    VARIANCE_METRICS,
    VARIANCE_CTES,
)
from tallydesk.queries.loading_sql import (
    FEED_TRADE_CTES,
    QUALITY_REPORT,
    RECOVERED_TRADE_CTES,
    quality_report_sql,
)
from tallydesk.queries.models_sql import ALERT_METRICS, ROC_AUC
from tallydesk.queries.tax_sql import (
    LOT_CTES,
    STAGING_COLUMNS,
    TAX_SUMMARY_SELECT,
    TAX_SUMMARY,
)

NON_MODEL_METRICS = f"""
WITH {FEED_TRADE_CTES}, {VARIANCE_CTES}, {LOT_CTES}
SELECT *, (
    SELECT count(*) FROM trades
    WHERE source_feed = 'blockchain_ledger'
      AND event_id IN (SELECT event_id FROM ledger_events WHERE known_anomaly = 1)
) AS n_known_anomalies
FROM ({quality_report_sql("delivered")})
POSITIONAL JOIN ({VARIANCE_METRICS})
POSITIONAL JOIN ({TAX_SUMMARY_SELECT})"""

STAGING_FROM_FEEDS = f"""
WITH {FEED_TRADE_CTES}, {LOT_CTES} SELECT {STAGING_COLUMNS} FROM taxed GROUP BY ALL"""

_CHARTS = f"""{LOT_CTES}, {CASE_CTES},
points(series, label, figure, position) AS (
    SELECT 'gross', trade_month, sum(gross_volume_usd), 0 FROM variance GROUP BY trade_month
    UNION ALL
    SELECT 'budget', trade_month, sum(budget_gross_volume_usd), 0 FROM variance GROUP BY trade_month
    UNION ALL
    SELECT 'variance', asset_class, 100 * avg(variance_pct), -avg(variance_pct)
    FROM variance GROUP BY asset_class
    UNION ALL
    SELECT 'tax', holding_period, sum(est_tax_liability_usd), 0 FROM taxed GROUP BY holding_period
    UNION ALL
    SELECT 'funnel', stage, case_count, stage_no FROM funnel
    UNION ALL
    SELECT 'reviewers', reviewer, count(*), -count(*)
    FROM cases WHERE reviewer IS NOT NULL GROUP BY reviewer
)
SELECT series, label, round_even(figure, IF(series = 'variance', 1, 0)) AS amount,
       (row_number() OVER (PARTITION BY series ORDER BY position, label))::INT AS sort_order
FROM points"""

CHART_SERIES = f"WITH {BOOKED_VARIANCE_CTES}, {_CHARTS}"

_KPI_LABELS = [
    "rows_ingested",
    "pass_rate",
    "total_gross_volume_usd",
    "total_tax_liability_usd",
    "escalated",
    "cleared",
    "still_open",
    "sla_breaches",
    "avg_cycle_time_hours",
]

DASHBOARD_FROM_FEEDS = f"""
(WITH {FEED_TRADE_CTES}, {VARIANCE_CTES}, {_CHARTS})
UNION ALL
SELECT 'kpi', unnest({_KPI_LABELS}), unnest([{", ".join(_KPI_LABELS)}]::DOUBLE[]),
       unnest(generate_series(1, {len(_KPI_LABELS)}))::INT
FROM ({NON_MODEL_METRICS}) POSITIONAL JOIN ({WORKFLOW_SUMMARY})"""

KPIS = f"""
SELECT rows_ingested, pass_rate,
       (SELECT total_gross_volume_usd FROM ({FINANCE_SUMMARY})) AS total_gross_volume_usd,
       (SELECT total_tax_liability_usd FROM ({TAX_SUMMARY})) AS total_tax_liability_usd,
       (SELECT n_flagged FROM ({ALERT_METRICS})) AS n_flagged,
       (SELECT roc_auc FROM ({ROC_AUC})) AS roc_auc,
       (SELECT escalated FROM ({WORKFLOW_SUMMARY})) AS escalated
FROM ({QUALITY_REPORT})"""

_MONTHLY_METRICS = f"""{VARIANCE_CTES}, {LOT_CTES}
SELECT trade_month, sum(trade_count)::BIGINT AS trade_count, sum(gross_volume_usd) AS gross,
       count(*) FILTER (variance_flag) AS flags, count(sell_date) AS lots,
       coalesce(sum(disallowed_loss_usd), 0) AS disallowed,
       coalesce(sum(est_tax_liability_usd), 0) AS tax
FROM (
    FROM variance UNION ALL BY NAME SELECT *, strftime(sell_date, '%Y-%m') AS trade_month FROM taxed
)
GROUP BY trade_month"""

RESTATED_MONTHS = f"""
SELECT trade_month, a.trade_count - coalesce(b.trade_count, 0) AS recovered_trades,
       coalesce(b.gross, 0) AS gross_before_usd, a.gross AS gross_after_usd,
       coalesce(b.flags, 0) AS flags_before, a.flags AS flags_after,
       coalesce(b.lots, 0) AS lots_before, a.lots AS lots_after,
       coalesce(b.disallowed, 0) AS disallowed_before_usd, a.disallowed AS disallowed_after_usd,
       coalesce(b.tax, 0) AS tax_before_usd, a.tax AS tax_after_usd
FROM (WITH {RECOVERED_TRADE_CTES}, {_MONTHLY_METRICS}) a
LEFT JOIN (WITH {FEED_TRADE_CTES}, {_MONTHLY_METRICS}) b USING (trade_month)"""
