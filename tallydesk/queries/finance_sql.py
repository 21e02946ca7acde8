"""DuckDB SQL for the results of the finance queries."""

from tallydesk.queries.feeds_sql import MEMO_CTES, SETTLEMENT_RECONCILIATION
from tallydesk.queries.loading_sql import (
    BOOKED_TRADE_CTES,
    FEED_TRADE_CTES,
    validation_sql,
)

_VARIANCE_COLUMNS = """
    gross_volume_usd - budget_gross_volume_usd AS variance_usd,
    abs(variance_usd / nullif(budget_gross_volume_usd, 0)) AS variance_pct,
    coalesce(variance_pct > 0.05, false) AS variance_flag"""

FLOW_COLUMNS = """
    sum(notional) AS gross_volume_usd,
    sum(CASE side WHEN 'SELL' THEN notional ELSE -notional END) AS net_flow_usd,
    count(*) AS trade_count"""

VARIANCE_CTES = f"""
classified AS (
    SELECT trades.symbol, side, event_time, received_at, quantity * price_usd AS notional,
           strftime(event_time, '%Y-%m') AS trade_month, event_time::DATE AS trade_date,
           coalesce(asset_class, 'unclassified') AS asset_class
    FROM trades LEFT JOIN asset_classes USING (symbol)
),
flash AS (
    SELECT trade_month, asset_class, {FLOW_COLUMNS}, avg(notional) AS avg_ticket_usd
    FROM classified GROUP BY ALL
),
variance AS (
    SELECT *,
           1.02 * coalesce(
               avg(gross_volume_usd) OVER (
                   PARTITION BY asset_class ORDER BY trade_month
                   ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
               ),
               gross_volume_usd
           ) AS budget_gross_volume_usd,
           {_VARIANCE_COLUMNS}
    FROM flash
)"""

BOOKED_VARIANCE_CTES = f"{BOOKED_TRADE_CTES}, {VARIANCE_CTES}"

VARIANCE_REPORT = f"WITH {BOOKED_VARIANCE_CTES} SELECT * FROM variance"

FLAGGED_VARIANCES = f"""
WITH {FEED_TRADE_CTES}, {VARIANCE_CTES}
SELECT trade_month, asset_class, gross_volume_usd, budget_gross_volume_usd,
       variance_usd, variance_pct,
       CASE WHEN variance_usd > 0 THEN 'over' ELSE 'under' END AS missed
FROM variance WHERE variance_flag"""

DAILY_FLASH = f"""
WITH {BOOKED_VARIANCE_CTES}
SELECT *, sum(gross_volume_usd) OVER so_far AS mtd_gross_usd,
       sum(net_flow_usd) OVER so_far AS mtd_net_flow_usd
FROM (SELECT trade_date, asset_class, {FLOW_COLUMNS} FROM classified GROUP BY ALL)
WINDOW so_far AS (PARTITION BY asset_class, last_day(trade_date) ORDER BY trade_date)"""

VARIANCE_METRICS = """
SELECT count(DISTINCT trade_month) AS months_covered,
       count(DISTINCT asset_class) AS classes_covered,
       coalesce(sum(gross_volume_usd), 0) AS total_gross_volume_usd,
       count(*) FILTER (variance_flag) AS rows_flagged,
       round_even(10000 * rows_flagged / nullif(count(*), 0), 0) / 10000 AS share_flagged
FROM variance"""

FINANCE_SUMMARY = f"WITH {BOOKED_VARIANCE_CTES} {VARIANCE_METRICS}"

PLAN_VARIANCE = f"""
WITH {BOOKED_VARIANCE_CTES},
in_force AS (
    SELECT trade_month, coalesce(asset_class, 'unclassified') AS class, budget_usd
    FROM plan_lines
    QUALIFY row_number() OVER (
        PARTITION BY book_id, trade_month, class ORDER BY submitted_at DESC, plan_line_id DESC
    ) = 1
),
budgets AS (
    SELECT trade_month, class AS asset_class, sum(coalesce(budget_usd, 0)) AS budget
    FROM in_force GROUP BY ALL
)
SELECT *, {_VARIANCE_COLUMNS}
FROM (
    SELECT trade_month, asset_class, coalesce(gross_volume_usd, 0) AS gross_volume_usd,
           budget AS budget_gross_volume_usd
    FROM flash FULL JOIN budgets USING (trade_month, asset_class)
)"""

VARIANCE_BY_SYMBOL = f"""
WITH {BOOKED_VARIANCE_CTES},
numbered AS (
    SELECT trade_month, asset_class, variance_flag,
           row_number() OVER (PARTITION BY asset_class ORDER BY trade_month) AS n
    FROM variance
)
SELECT r.trade_month, r.asset_class, coalesce(symbol, '(none)') AS symbol,
       sum(IF(m.n = r.n, notional, 0)) AS gross_volume_usd,
       1.02 * sum(IF(m.n < r.n, notional, 0)) / least(any_value(r.n) - 1, 3)
           AS budget_gross_volume_usd,
       gross_volume_usd - budget_gross_volume_usd AS variance_usd
FROM numbered r
JOIN numbered m ON m.asset_class = r.asset_class AND m.n BETWEEN r.n - 3 AND r.n
JOIN classified t ON t.asset_class = m.asset_class AND t.trade_month = m.trade_month
WHERE r.variance_flag
GROUP BY 1, 2, 3"""

RESTATEMENT = f"""
WITH {BOOKED_VARIANCE_CTES}
SELECT trade_month, asset_class, sum(IF(late, 0, notional)) AS reported_gross_usd,
       sum(notional) AS restated_gross_usd, sum(notional) FILTER (late) AS late_gross_usd,
       count(*) FILTER (late) AS late_trades,
       late_gross_usd / nullif(reported_gross_usd, 0) AS restatement_pct
FROM (SELECT *, last_day(received_at) > last_day(event_time) AS late FROM classified)
GROUP BY 1, 2 HAVING late_trades > 0"""

VOLUME_FORECAST = f"""
WITH {BOOKED_VARIANCE_CTES},
months AS (
    SELECT *, (trade_month || '-01')::DATE AS start, max(start) OVER () AS latest,
           date_diff('month', latest, start) AS x
    FROM flash
),
trends AS (
    SELECT asset_class, latest, regr_slope(gross_volume_usd, x) AS slope_usd,
           regr_intercept(gross_volume_usd, x) AS level, count(*) AS months_fitted
    FROM months WHERE x < 0 GROUP BY ALL HAVING months_fitted >= 2
)
SELECT asset_class, strftime(latest + to_months(ahead::INT), '%Y-%m') AS forecast_month,
       greatest(level + slope_usd * ahead, 0) AS forecast_gross_usd, slope_usd, months_fitted
FROM (SELECT *, unnest(range(3)) AS ahead FROM trends)"""

NETWORK_FEES = f"""
WITH {MEMO_CTES},
versions AS (
    SELECT *,
           CASE WHEN json_type(memo, 'gas_fee_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(memo ->> 'gas_fee_usd' AS DOUBLE)
           END AS stated,
           IF(isfinite(stated) AND stated >= 0, stated, NULL) AS fee
    FROM ({validation_sql("memos")}) WHERE reason IS NULL AND is_valid
),
kept AS (
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY event_time, nullif(symbol, ''), side, quantity, price_usd, memo ->> wallet_key,
                 memo ->> 'chain', memo ->> 'settlement_ref', fee DESC
    ) = 1
)
SELECT strftime(parsed_time, '%Y-%m') AS trade_month, coalesce(memo ->> 'chain', '(none)') AS chain,
       count(*) AS event_count, sum(quantity * price_usd) AS gross_volume_usd,
       count(*) - count(fee) AS events_without_fee, coalesce(sum(fee), 0) AS total_fee_usd,
       sum(fee) / sum(quantity * price_usd) FILTER (fee IS NOT NULL) AS fee_share
FROM kept GROUP BY ALL"""

BROKER_SCORECARD = f"""
WITH marks AS (
    SELECT symbol, event_time, arg_max(price_usd, event_id) AS mark
    FROM booked_trades WHERE source_feed = 'blockchain_ledger' GROUP BY ALL
)
SELECT strftime(t.event_time, '%Y-%m') AS trade_month,
       coalesce(chain_or_broker, '(none)') AS broker,
       count(*) AS trade_count, sum(quantity * price_usd) AS gross_volume_usd,
       count(mark) AS marked_trades, coalesce(sum(quantity * mark), 0) AS marked_value_usd,
       coalesce(sum(IF(side = 'BUY', 1, -1) * quantity * (price_usd - mark)), 0)
           AS execution_cost_usd,
       count(*) FILTER (date_diff('month', t.event_time, received_at) > 0) AS late_trades,
       count(status) AS linked_trades, count(*) FILTER (status != 'matched') AS settlement_breaks
FROM booked_trades t
ASOF LEFT JOIN marks m ON t.symbol = m.symbol AND t.event_time >= m.event_time
LEFT JOIN ({SETTLEMENT_RECONCILIATION}) USING (settlement_ref)
WHERE source_feed = 'broker_statement'
GROUP BY ALL"""
