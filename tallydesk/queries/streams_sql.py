"""DuckDB SQL for the streaming jobs' final output tables, regardless of how the input is batched."""

from tallydesk.queries.cases_sql import CASE_CTES
from tallydesk.queries.feeds_sql import CONFIRMATION_CTES, MEMO_CTES
from tallydesk.queries.finance_sql import BOOKED_VARIANCE_CTES, FLOW_COLUMNS
from tallydesk.queries.loading_sql import validation_sql
from tallydesk.queries.surveillance_sql import FEATURE_CTES
from tallydesk.queries.tax_sql import POSITION_CTES

LEDGER_TRANSACTIONS = f"""
WITH {MEMO_CTES}
SELECT event_id, parsed_time AS event_time, symbol, side, quantity, price_usd, counterparty,
       chain_or_broker, settlement_ref, quantity * price_usd AS notional_usd,
       strftime(parsed_time, '%Y-%m') AS trade_month
FROM ({validation_sql("ledger_rows")}) AS version WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY version.event_time, symbol, side, quantity, price_usd, counterparty, chain_or_broker,
             settlement_ref
) = 1"""

BROKER_TRADES = f"""
WITH {CONFIRMATION_CTES}
SELECT event_id, parsed_time::DATE AS trade_date, chain_or_broker AS broker,
       client_id, symbol, side,
       quantity, price_usd, quantity * price_usd AS notional_usd, settlement_ref
FROM ({validation_sql("broker_rows")}) WHERE is_valid"""

CLOSED_DAYS = f"""
WITH {BOOKED_VARIANCE_CTES}
SELECT trade_date, asset_class, {FLOW_COLUMNS}
FROM classified WHERE received_at < trade_date + INTERVAL 72 HOUR GROUP BY ALL"""

CLIENT_GAINS = f"WITH {POSITION_CTES} SELECT * FROM positions"

COUNTERPARTY_ACTIVITY = f"""
WITH {FEATURE_CTES}
SELECT counterparty, count(*) AS trade_count, max(trade_count_7d) AS peak_count_7d,
       first(event_time ORDER BY trade_count_7d DESC, event_time) AS peak_time,
       max(event_time) AS last_time,
       last(trade_count_7d ORDER BY event_time, event_id) AS last_count_7d
FROM features WHERE counterparty IS NOT NULL GROUP BY counterparty"""

CASE_STATUS = f"""
WITH {CASE_CTES}
SELECT case_id, final_state AS current_state, reviewer, opened_at, updated_at,
       CASE WHEN closed THEN IF(sla_breached, 'breached', 'met')
            WHEN max(updated_at) OVER () > opened_at + INTERVAL 29 HOUR THEN 'overdue'
            ELSE 'running'
       END AS sla_status
FROM cases"""
