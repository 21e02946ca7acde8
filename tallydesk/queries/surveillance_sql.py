"""DuckDB SQL for the results of the feature and rule-based surveillance queries."""

from tallydesk.queries.feeds_sql import MEMO_CTES

_LEDGER_CTES = """
ledger AS (
    SELECT event_id, event_time, symbol, quantity, price_usd, quantity * price_usd AS notional_usd,
           counterparty
    FROM booked_trades WHERE source_feed = 'blockchain_ledger'
)"""


def _z_score_sql(column: str) -> str:
    """Build SQL for the z-score over window ``w``; null if it has fewer than two distinct values."""
    return f"""
    CASE WHEN min({column}) OVER w < max({column}) OVER w
         THEN ({column} - avg({column}) OVER w) / (stddev_samp({column}) OVER w + 1e-9)
    END"""


FEATURE_CTES = f"""{_LEDGER_CTES},
features AS (
    SELECT *,
           CASE WHEN count(symbol) OVER w > 1 THEN coalesce({_z_score_sql("quantity")}, 0) END AS z_qty,
           CASE WHEN count(symbol) OVER w > 1 THEN coalesce({_z_score_sql("price_usd")}, 0) END
               AS z_price,
           CASE WHEN counterparty IS NULL THEN 1 ELSE
               row_number() OVER (PARTITION BY counterparty ORDER BY event_time, event_id)
               - count(*) OVER (
                   PARTITION BY counterparty ORDER BY event_time
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 168 HOUR PRECEDING
               )
           END AS trade_count_7d
    FROM ledger WINDOW w AS (PARTITION BY symbol)
)"""

_TRANSFER_CTES = f"""{MEMO_CTES},
transfers AS (
    SELECT memo ->> 'wallet_from' AS sender, memo ->> 'wallet_to' AS receiver, known_anomaly
    FROM memos WHERE sender LIKE '0x%' AND receiver LIKE '0x%'
)"""

LABELLED_LEDGER = f"""
WITH {_LEDGER_CTES}
SELECT *, (
    SELECT max(known_anomaly) FROM anomaly_labels a WHERE a.event_id = l.event_id
) AS known_anomaly
FROM ledger l"""

SYMBOL_Z_SCORES = (
    f"WITH {FEATURE_CTES} SELECT event_id, symbol, z_qty, z_price FROM features"
)

ROLLING_ACTIVITY = f"""
WITH {FEATURE_CTES} SELECT event_id, counterparty, event_time, trade_count_7d FROM features"""

FEATURES = f"""
WITH {FEATURE_CTES}
SELECT event_id, quantity, price_usd, notional_usd, coalesce(z_qty, 0) AS z_qty,
       coalesce(z_price, 0) AS z_price, trade_count_7d
FROM features"""

POINT_IN_TIME_Z_SCORES = f"""
WITH {_LEDGER_CTES}
SELECT event_id, count(symbol) OVER w AS baseline_rows,
       CASE WHEN symbol IS NOT NULL THEN {_z_score_sql("quantity")} END AS z_qty,
       CASE WHEN symbol IS NOT NULL THEN {_z_score_sql("price_usd")} END AS z_price
FROM ledger
WINDOW w AS (
    PARTITION BY symbol ORDER BY event_time::DATE
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)"""

ACTIVITY_BURSTS = f"""
WITH {_LEDGER_CTES},
gaps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY counterparty ORDER BY event_time)
                           + INTERVAL 30 MINUTE AS after_pause
    FROM ledger WHERE counterparty IS NOT NULL
),
runs AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY counterparty ORDER BY event_time) AS run
    FROM gaps
)
SELECT counterparty, min(event_time) AS burst_start, max(event_time) AS burst_end,
       count(*) AS trade_count, sum(notional_usd) AS gross_volume_usd,
       count(DISTINCT symbol) AS symbol_count
FROM runs GROUP BY counterparty, run HAVING trade_count >= 5"""

STRUCTURED_TRADES = f"""
WITH {_LEDGER_CTES},
small AS (FROM ledger WHERE notional_usd < 10000),
weeks AS (
    SELECT counterparty, t.event_time AS week_end, list(e.event_id) AS members
    FROM small t JOIN small e USING (counterparty)
    WHERE e.event_time > t.event_time - INTERVAL 168 HOUR
      AND (e.event_time, e.event_id) <= (t.event_time, t.event_id)
    GROUP BY counterparty, t.event_time, t.event_id
    HAVING count(*) >= 2 AND sum(e.notional_usd::DECIMAL(28, 6)) >= 10000
),
episodes AS (
    SELECT *, count_if(opens) OVER (PARTITION BY counterparty ORDER BY week_end) AS episode
    FROM (
        SELECT *, coalesce(week_end - INTERVAL 168 HOUR >= lag(week_end) OVER w, true) AS opens
        FROM weeks WINDOW w AS (PARTITION BY counterparty ORDER BY week_end)
    )
)
SELECT counterparty, min(event_time) AS episode_start, max(event_time) AS episode_end,
       count(*) AS trade_count, sum(notional_usd) AS volume_usd
FROM (SELECT DISTINCT episode, unnest(members) AS event_id FROM episodes)
JOIN small USING (event_id)
GROUP BY counterparty, episode"""

OFF_MARKET_TRADES = f"""
WITH {_LEDGER_CTES},
marks AS (
    FROM ledger
    QUALIFY row_number() OVER (PARTITION BY symbol, event_time ORDER BY event_id DESC) = 1
)
SELECT t.event_id, t.client_id, t.symbol, t.event_time, t.price_usd, m.event_id AS mark_event_id,
       m.price_usd AS mark_price_usd, t.price_usd / m.price_usd - 1 AS deviation
FROM booked_trades t ASOF JOIN marks m ON t.symbol = m.symbol AND t.event_time >= m.event_time
WHERE t.source_feed = 'broker_statement' AND abs(deviation) > 0.100000001"""

WALLET_CLUSTERS = f"""
WITH RECURSIVE {_TRANSFER_CTES},
links AS (SELECT sender, receiver FROM transfers UNION SELECT receiver, sender FROM transfers),
reach(wallet, other) AS (
    SELECT sender, sender FROM links
    UNION
    SELECT receiver, other FROM reach JOIN links ON wallet = sender WHERE other < receiver
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT wallet, min(other) AS cluster_id FROM reach GROUP BY wallet)"""

WALLET_EXPOSURE = f"""
WITH RECURSIVE {_TRANSFER_CTES},
trails(wallet, hops, origin_wallet) USING KEY (wallet) AS (
    SELECT DISTINCT receiver, 0, receiver FROM transfers WHERE known_anomaly = 1
    UNION ALL
    SELECT receiver, min(hops) + 1, min(origin_wallet)
    FROM trails JOIN transfers ON wallet = sender
    WHERE receiver NOT IN (SELECT wallet FROM recurring.trails)
    GROUP BY receiver
)
SELECT * FROM trails"""
