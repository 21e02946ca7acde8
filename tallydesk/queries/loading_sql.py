"""DuckDB SQL for the results of the cleaning and loading queries."""

from tallydesk.queries.feeds_sql import NORMALIZATION_CTES, RECOVERED_TRADES


def validation_sql(relation: str) -> str:
    """Build SQL that adds the parsed event time and validation flags to a relation."""
    return rf"""
    SELECT *,
           CASE WHEN event_time >= '0001' AND regexp_full_match(
               event_time, '\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?)?'
           ) THEN TRY_CAST(event_time AS TIMESTAMP) END AS parsed_time,
           NOT coalesce(isfinite(quantity) AND quantity > 0, false) AS bad_quantity,
           NOT coalesce(isfinite(price_usd) AND price_usd > 0, false) AS bad_price,
           parsed_time IS NULL AS bad_time,
           NOT (bad_quantity OR bad_price OR bad_time) AS is_valid
    FROM {relation}"""


def _deduplication_sql(relation: str) -> str:
    return f"""
    SELECT * FROM ({validation_sql(relation)})
    QUALIFY row_number() OVER (
        PARTITION BY source_feed, event_id
        ORDER BY is_valid DESC, received_at DESC, event_time, symbol, side,
                 IF(isnan(quantity), NULL, quantity), IF(isnan(price_usd), NULL, price_usd),
                 client_id, counterparty, chain_or_broker, settlement_ref,
                 IF(isnan(extraction_confidence), NULL, extraction_confidence), known_anomaly
    ) = 1"""


def _transactions_sql(relation: str) -> str:
    return f"""
    SELECT event_id, source_feed, parsed_time AS event_time, symbol, side, quantity, price_usd,
           client_id, counterparty, chain_or_broker, settlement_ref, extraction_confidence,
           known_anomaly, received_at, quantity * price_usd AS notional_usd,
           parsed_time::DATE AS trade_date, strftime(parsed_time, '%Y-%m') AS trade_month
    FROM ({_deduplication_sql(relation)}) WHERE is_valid"""


def quality_report_sql(relation: str) -> str:
    """Build SQL for a relation's data quality report."""
    return f"""
    SELECT rows_ingested, rows_ingested - events AS duplicate_rows_dropped,
           events - rows_loaded AS rows_rejected, rows_loaded,
           round_even(10000 * rows_loaded / nullif(rows_ingested, 0), 0) / 10000 AS pass_rate
    FROM (
        SELECT (SELECT count(*) FROM {relation}) AS rows_ingested, count(*) AS events,
               count(*) FILTER (is_valid) AS rows_loaded
        FROM ({_deduplication_sql(relation)})
    )"""


# Each defines a ``trades`` CTE: from the raw feeds, from the raw feeds plus trades recovered
# with additional layouts, and from the booked trades.
FEED_TRADE_CTES = f"""{NORMALIZATION_CTES},
delivered AS (SELECT *, NULL::TIMESTAMP AS received_at FROM normalized),
trades AS ({_transactions_sql("delivered")})"""
RECOVERED_TRADE_CTES = f"""{NORMALIZATION_CTES},
delivered AS (
    SELECT *, NULL::TIMESTAMP AS received_at FROM normalized UNION ALL BY NAME {RECOVERED_TRADES}
),
trades AS ({_transactions_sql("delivered")})"""
BOOKED_TRADE_CTES = "trades AS (FROM booked_trades)"

TRANSACTIONS = _transactions_sql("staged_trades")

DELIVERY_HISTORY = f"""
SELECT source_feed, event_id, event_time, symbol, side,
       IF(isnan(quantity), NULL, quantity) AS quantity,
       IF(isnan(price_usd), NULL, price_usd) AS price_usd,
       received_at, is_valid, delivery_count, version_count
FROM ({_deduplication_sql("staged_trades")}) JOIN (
    SELECT source_feed, event_id, count(*) AS delivery_count,
           count(DISTINCT (
               event_time, symbol, side, client_id,
               IF(isnan(quantity), NULL, quantity), IF(isnan(price_usd), NULL, price_usd),
               counterparty, chain_or_broker, settlement_ref, extraction_confidence, known_anomaly
           )) AS version_count
    FROM staged_trades GROUP BY ALL
) USING (source_feed, event_id)"""

REJECTS = f"""
SELECT source_feed, event_id, event_time, received_at, bad_quantity, bad_price, bad_time
FROM ({_deduplication_sql("staged_trades")}) WHERE NOT is_valid"""

QUALITY_REPORT = quality_report_sql("staged_trades")

FEED_HEALTH = f"""
SELECT source_feed, received_at::DATE AS received_date, count(*) AS rows_received,
       count(*) FILTER (NOT is_valid) AS rows_invalid, count(*) FILTER (arrival = 1) AS new_events,
       count(*) FILTER (arrival > 1) AS rows_redelivered,
       count(*) FILTER (is_valid AND delay > 24) AS rows_late,
       max(delay) FILTER (is_valid) AS max_delay_hours
FROM (
    SELECT *, date_diff('microsecond', parsed_time, received_at) / 3600000000 AS delay,
           row_number() OVER (PARTITION BY source_feed, event_id ORDER BY received_at) AS arrival
    FROM ({validation_sql("staged_trades")})
) GROUP BY ALL"""

MERGED_TRANSACTIONS = f"""
SELECT source_feed, event_id, event_time, symbol, side, quantity, price_usd,
       quantity * price_usd AS notional_usd, strftime(event_time, '%Y-%m') AS trade_month,
       received_at,
       CASE WHEN booked THEN 'kept'
            WHEN bool_or(booked) OVER (PARTITION BY source_feed, event_id) THEN 'updated'
            ELSE 'inserted'
       END AS outcome
FROM (
    SELECT *, true AS booked FROM booked_trades
    UNION ALL BY NAME
    SELECT *, false AS booked FROM ({TRANSACTIONS})
)
QUALIFY row_number() OVER (
    PARTITION BY source_feed, event_id ORDER BY received_at DESC, booked DESC
) = 1"""

BACKFILLED_MONTHS = f"""
WITH early AS (
    FROM staged_trades WHERE received_at < (SELECT max(received_at)::DATE FROM staged_trades)
),
old AS ({_transactions_sql("early")}),
new AS ({TRANSACTIONS}),
changed AS ((FROM old EXCEPT FROM new) UNION ALL (FROM new EXCEPT FROM old))
SELECT trade_month,
       count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_after,
       coalesce(sum(notional_usd) FILTER (NOT is_new), 0) AS gross_before_usd,
       coalesce(sum(notional_usd) FILTER (is_new), 0) AS gross_after_usd,
       trade_month IN (SELECT trade_month FROM changed) AS rewritten
FROM (SELECT *, false AS is_new FROM old UNION ALL SELECT *, true FROM new)
GROUP BY trade_month"""


_DELIVERY_CTES = """
sent_events AS (
    SELECT *,
           min(price_usd) FILTER (isfinite(price_usd)) OVER (PARTITION BY event_id) AS lowest,
           CASE WHEN isfinite(price_usd) AND price_usd > lowest THEN 3
                WHEN event_time LIKE '2024%' THEN 1
                ELSE 2
           END AS delivery
    FROM ledger_events
),
sent_lines AS (SELECT *, 1 + file_id % 3 AS delivery FROM broker_lines)"""


def _run_records_sql(run_no: int, delivery_no: int) -> str:
    """Build SQL for all records in a delivery, setting ``outcome`` only on those not loaded."""
    return f"""(
    WITH ledger_events AS (FROM sent_events WHERE delivery = {delivery_no}),
    broker_lines AS (FROM sent_lines WHERE delivery = {delivery_no}), {FEED_TRADE_CTES}
    SELECT *, {run_no} AS run_no, {delivery_no} AS delivery FROM (
        SELECT source_feed, event_id, IF(is_valid, NULL, 'rejected') AS outcome,
               quantity * price_usd AS notional_usd
        FROM ({_deduplication_sql("delivered")})
        UNION ALL
        SELECT source_feed, event_id, 'duplicate', NULL FROM delivered
        QUALIFY row_number() OVER (PARTITION BY source_feed, event_id) > 1
        UNION ALL
        SELECT 'blockchain_ledger', event_id, 'exception', NULL FROM memos WHERE reason IS NOT NULL
        UNION ALL
        SELECT 'broker_statement', event_id, 'exception', NULL FROM unmatched
    ))"""


_ALL_RUN_RECORDS = " UNION ALL ".join(
    _run_records_sql(*run) for run in enumerate((1, 2, 3, 1), start=1)
)

LOAD_LOG = f"""
WITH {_DELIVERY_CTES},
arrived AS MATERIALIZED ({_ALL_RUN_RECORDS}),
judged AS (
    SELECT run_no, source_feed,
           max(delivery) FILTER (outcome IS NULL) OVER (
               PARTITION BY source_feed, event_id ORDER BY run_no
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS rival,
           coalesce(
               outcome, IF(rival IS NULL, 'inserted', IF(delivery > rival, 'updated', 'ignored'))
           ) AS fate
    FROM arrived
),
entries AS (
    FROM (VALUES (1), (2), (3), (4)) AS runs(run_no),
         (VALUES ('blockchain_ledger'), ('broker_statement')) AS feeds(source_feed)
),
standing AS (
    SELECT entries.run_no, source_feed, event_id, arg_max(notional_usd, delivery) AS notional_usd
    FROM entries JOIN arrived USING (source_feed)
    WHERE arrived.run_no <= entries.run_no AND outcome IS NULL GROUP BY ALL
),
totals AS (
    SELECT run_no, source_feed, count(*) AS n, sum(notional_usd) AS gross FROM standing GROUP BY ALL
)
SELECT run_no, source_feed, count(fate) AS records,
       count(*) FILTER (fate = 'exception') AS exceptions,
       count(*) FILTER (fate = 'duplicate') AS duplicates,
       count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'inserted') AS inserted,
       count(*) FILTER (fate = 'updated') AS updated,
       count(*) FILTER (fate = 'ignored') AS ignored,
       coalesce(max(n), 0) AS table_rows, coalesce(max(gross), 0) AS table_gross_usd
FROM entries
LEFT JOIN judged USING (run_no, source_feed) LEFT JOIN totals USING (run_no, source_feed)
GROUP BY run_no, source_feed"""
