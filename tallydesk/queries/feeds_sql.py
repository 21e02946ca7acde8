"""DuckDB reference SQL for the feed queries.

Constants that end in ``_CTES`` are lists of common table expressions, shared between statements.
"""

from tallydesk.operators.layouts import DEFAULT_LAYOUTS

_SPACE = r"\t\n\x0b\x0c\r\x{85}\p{Z}"
_NAME = rf"([\pL\pN_{_SPACE}]+)"
_CODE = r"([\pL\pN_-]+)"
_CAPTURE_GROUPS = {
    "broker": _NAME,
    "client": "(CL-[0-9]+)",
    "side": "(BUY|SELL)",
    "qty": "([0-9.]+)",
    "symbol": _CODE,
    "price": "([0-9.]+)",
    "date": "([0-9-]+)",
    "ref": _CODE,
}


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g')"


def _layout_matches_sql(
    relation: str, layout_no: str, layout_text: str, confidence: str
) -> str:
    """Build SQL selecting rows whose ``line`` matches a layout, with a map of the parsed fields."""
    pattern = f"regexp_escape({layout_text})"
    for name, group in _CAPTURE_GROUPS.items():
        pattern = rf"replace({pattern}, '\{{{name}\}}', '{group}')"
    return rf"""
    SELECT file_id, line_no, {layout_no}::BIGINT AS layout_no, {confidence}::DOUBLE AS confidence,
           regexp_extract_all({layout_text}, '\{{({"|".join(_CAPTURE_GROUPS)})\}}', 1) AS names,
           map(names, string_split(
               regexp_replace(line, '(?s)^' || {pattern} || '.*', '\1,\2,\3,\4,\5,\6,\7,\8'), ','
           )) AS field
    FROM {relation}
    WHERE len(names) = 8 AND list_unique(names) = 8 AND regexp_matches(line, '^' || {pattern})"""


def _first_match_sql(matches_sql: str) -> str:
    return f"""
    SELECT file_id, line_no, layout_no, confidence AS extraction_confidence,
           {_strip_sql("field['broker']")} AS broker, field['client'] AS client_id,
           field['side'] AS side, TRY_CAST(field['qty'] AS DOUBLE) AS quantity,
           field['symbol'] AS symbol, TRY_CAST(field['price'] AS DOUBLE) AS price_usd,
           field['date'] AS settle_date, field['ref'] AS settlement_ref
    FROM ({matches_sql})
    QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY layout_no) = 1"""


_DEFAULT_LAYOUT_MATCHES = " UNION ALL ".join(
    _layout_matches_sql("lines", str(layout.number), f"'{layout.text}'", "0.97")
    for layout in DEFAULT_LAYOUTS
)
_ADDED_LAYOUT_MATCHES = _layout_matches_sql(
    "unmatched, broker_layouts", "layout_no", "layout_text", "confidence"
)
_TRADE_COLUMNS = """
    printf('BRK%08d-%08d', file_id, line_no) AS event_id, 'broker_statement' AS source_feed,
    settle_date AS event_time, symbol, side, quantity, price_usd, client_id,
    broker AS chain_or_broker, settlement_ref, extraction_confidence"""

MEMO_CTES = """
memos AS (
    SELECT *,
           CASE WHEN json_valid(memo_json) THEN
               CASE WHEN json_type(memo_json) = 'OBJECT' THEN memo_json END
           END AS memo,
           CASE WHEN direction IN ('BUY', 'TRANSFER_IN') THEN 'BUY' ELSE 'SELL' END AS side,
           CASE side WHEN 'BUY' THEN 'wallet_from' ELSE 'wallet_to' END AS wallet_key,
           CASE WHEN memo IS NULL THEN 'bad_memo'
                WHEN NOT list_has_all(json_keys(memo), ['chain', 'settlement_ref', wallet_key])
                THEN 'missing_key'
           END AS reason
    FROM ledger_events
),
ledger_rows AS (
    SELECT nullif(event_id, '') AS event_id, 'blockchain_ledger' AS source_feed,
           nullif(event_time, '') AS event_time, nullif(symbol, '') AS symbol, side,
           IF(isnan(quantity), NULL, quantity) AS quantity,
           IF(isnan(price_usd), NULL, price_usd) AS price_usd,
           NULL::VARCHAR AS client_id, memo ->> wallet_key AS counterparty,
           memo ->> 'chain' AS chain_or_broker, memo ->> 'settlement_ref' AS settlement_ref,
           1::DOUBLE AS extraction_confidence, known_anomaly
    FROM memos WHERE reason IS NULL
)"""

CONFIRMATION_CTES = f"""
lines AS (
    SELECT *, printf('BRK%08d-%08d', file_id, line_no) AS event_id, {_strip_sql("line_text")} AS line
    FROM broker_lines WHERE line != ''
),
matched AS ({_first_match_sql(_DEFAULT_LAYOUT_MATCHES)}),
unmatched AS (FROM lines ANTI JOIN matched USING (file_id, line_no)),
broker_rows AS (SELECT {_TRADE_COLUMNS} FROM matched)"""

NORMALIZATION_CTES = f"""{MEMO_CTES}, {CONFIRMATION_CTES},
normalized AS (FROM ledger_rows UNION ALL BY NAME FROM broker_rows)"""

NORMALIZED_TRADES = f"WITH {NORMALIZATION_CTES} SELECT * FROM normalized"

LEDGER_CELLS = """
SELECT * REPLACE (
    nullif(event_id, '') AS event_id, nullif(event_time, '') AS event_time,
    nullif(symbol, '') AS symbol, nullif(asset_class, '') AS asset_class,
    nullif(direction, '') AS direction, nullif(memo_json, '') AS memo_json,
    IF(isnan(quantity), NULL, quantity) AS quantity,
    IF(isnan(price_usd), NULL, price_usd) AS price_usd
) FROM ledger_events"""

NON_BLANK_LINES = f"SELECT * FROM broker_lines WHERE {_strip_sql('line_text')} != ''"

NORMALIZED_LEDGER = f"WITH {MEMO_CTES} SELECT * FROM ledger_rows"

EXTRACTED_CONFIRMATIONS = f"""
WITH {CONFIRMATION_CTES}
SELECT * FROM matched
UNION ALL BY NAME
SELECT file_id, line_no, 0 AS extraction_confidence FROM unmatched"""

EXCEPTION_QUEUE = f"""
WITH {NORMALIZATION_CTES}
SELECT 'blockchain_ledger' AS source_feed, event_id, reason, memo_json AS raw_text
FROM memos WHERE reason IS NOT NULL
UNION ALL
SELECT 'broker_statement', event_id, 'no_layout', line_text FROM unmatched"""

COVERAGE = f"""
WITH {NORMALIZATION_CTES},
feeds AS (
    SELECT 'blockchain_ledger' AS source_feed, count(*) AS records, count(reason) AS exceptions,
           0 AS blank_lines
    FROM memos
    UNION ALL
    SELECT 'broker_statement', count(*), (SELECT count(*) FROM unmatched),
           (SELECT count(*) FROM broker_lines) - count(*)
    FROM lines
)
SELECT source_feed, records::BIGINT AS records, (records - exceptions)::BIGINT AS normalized,
       exceptions::BIGINT AS exceptions, blank_lines::BIGINT AS blank_lines,
       (records - exceptions) / nullif(records, 0) AS coverage
FROM (
    FROM feeds UNION ALL SELECT 'all', sum(records), sum(exceptions), sum(blank_lines) FROM feeds
)"""

EXCEPTION_PATTERNS = rf"""
WITH {CONFIRMATION_CTES}
SELECT regexp_replace(line, '[\p{{L}}\p{{N}}_.{_SPACE}-]+', 'x', 'g') AS shape,
       count(*) AS line_count, count(DISTINCT file_id) AS file_count,
       count(*) / (SELECT count(*) FROM unmatched) AS line_share,
       first(line_text ORDER BY file_id, line_no) AS example_text
FROM unmatched GROUP BY shape"""

RECOVERED_CONFIRMATIONS = (
    f"WITH {CONFIRMATION_CTES} {_first_match_sql(_ADDED_LAYOUT_MATCHES)}"
)

RECOVERED_TRADES = f"SELECT {_TRADE_COLUMNS} FROM ({RECOVERED_CONFIRMATIONS})"

DUPLICATE_CONFIRMATIONS = f"""
WITH {CONFIRMATION_CTES}
SELECT file_id, line_no, first(file_id) OVER copies AS first_file_id,
       first(line_no) OVER copies AS first_line_no, row_number() OVER copies - 1 AS copy_no,
       client_id, settlement_ref
FROM matched
WINDOW copies AS (
    PARTITION BY broker, client_id, side, quantity, symbol, price_usd, settle_date, settlement_ref
    ORDER BY file_id, line_no
)
QUALIFY copy_no > 0"""

CLASS_CONFORMANCE = """
SELECT coalesce(e.symbol, '(none)') AS symbol, coalesce(e.asset_class, '(none)') AS claimed_class,
       coalesce(m.asset_class, 'unclassified') AS master_class,
       CASE WHEN m.symbol IS NULL THEN 'unlisted'
            WHEN claimed_class = '(none)' THEN 'unclaimed'
            WHEN claimed_class = master_class THEN 'agrees'
            ELSE 'differs'
       END AS status,
       count(DISTINCT event_id) AS event_count
FROM ledger_events e LEFT JOIN asset_classes m ON e.symbol = m.symbol
GROUP BY ALL"""

SETTLEMENT_RECONCILIATION = """
WITH legs AS (
    SELECT source_feed, settlement_ref, count(*) AS n, sum(quantity) AS quantity,
           first(symbol) AS symbol, first(side) AS side
    FROM booked_trades GROUP BY ALL
)
SELECT settlement_ref, l.n AS ledger_rows, b.n AS broker_rows, l.quantity AS ledger_quantity,
       b.quantity AS broker_quantity,
       CASE WHEN l.n > 1 OR b.n > 1 THEN 'multiple'
            WHEN l.symbol IS DISTINCT FROM b.symbol THEN 'symbol_break'
            WHEN l.side != b.side THEN 'side_break'
            WHEN abs(l.quantity - b.quantity) > 0.000001 THEN 'quantity_break'
            ELSE 'matched'
       END AS status
FROM legs l JOIN legs b USING (settlement_ref)
WHERE l.source_feed = 'blockchain_ledger' AND b.source_feed = 'broker_statement'"""
