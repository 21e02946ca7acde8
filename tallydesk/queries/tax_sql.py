"""DuckDB reference SQL for the tax queries.

Lot matching and wash-sale detection use plain range joins, which are easy to read but too slow
for large positions.
"""

from tallydesk.queries.loading_sql import BOOKED_TRADE_CTES

LOT_CTES = """
taxable AS (
    SELECT *, side = 'BUY' AS is_buy, greatest(quantity::DECIMAL(30, 9), 0) AS units
    FROM trades
    WHERE source_feed = 'broker_statement' AND client_id IS NOT NULL AND symbol IS NOT NULL
),
running AS (
    SELECT *, sum(IF(is_buy, units, 0)) OVER w AS bought, sum(IF(is_buy, 0, units)) OVER w AS sold
    FROM taxable WINDOW w AS (PARTITION BY client_id, symbol ORDER BY event_time, event_id)
),
covered AS (
    SELECT *, sold + least(min(bought - sold) OVER w, 0) AS consumed
    FROM running WINDOW w AS (PARTITION BY client_id, symbol ORDER BY event_time, event_id)
),
spans AS (
    SELECT *, IF(is_buy, bought - units, coalesce(lag(consumed) OVER w, 0)) AS low,
           IF(is_buy, bought, consumed) AS high
    FROM covered WINDOW w AS (PARTITION BY client_id, symbol ORDER BY event_time, event_id)
),
buys AS (FROM spans WHERE is_buy),
lots AS (
    SELECT s.event_id AS sell_event_id, b.event_id AS buy_event_id, client_id, symbol,
           s.event_time AS sell_date, b.event_time AS buy_date,
           least(s.high, b.high) - greatest(s.low, b.low) AS matched, matched::DOUBLE AS quantity,
           matched::DOUBLE * s.price_usd AS proceeds_usd,
           matched::DOUBLE * b.price_usd AS cost_basis_usd,
           proceeds_usd - cost_basis_usd AS gain_loss_usd,
           date_diff('microsecond', buy_date, sell_date) // 86400000000 AS holding_days,
           IF(holding_days > 365, 'long_term', 'short_term') AS holding_period
    FROM (FROM spans WHERE NOT is_buy) s JOIN buys b USING (client_id, symbol)
    WHERE s.low < b.high AND b.low < s.high AND matched > 0
),
taxed AS (
    SELECT *, IF(wash_sale_flag, -gain_loss_usd, 0) AS disallowed_loss_usd,
           IF(wash_sale_flag, 0, gain_loss_usd) AS adjusted_gain_usd,
           greatest(gain_loss_usd, 0) * IF(holding_days > 365, 0.18, 0.32) AS est_tax_liability_usd
    FROM (
        SELECT *, gain_loss_usd < 0 AND EXISTS (
            FROM buys b
            WHERE b.client_id = l.client_id AND b.symbol = l.symbol AND b.event_time
                  BETWEEN sell_date - INTERVAL 720 HOUR AND sell_date + INTERVAL 720 HOUR
        ) AS wash_sale_flag
        FROM lots l
    )
),
held AS (
    SELECT *, units - coalesce(used, 0) AS remaining
    FROM buys LEFT JOIN (
        SELECT buy_event_id AS event_id, sum(matched) AS used FROM lots GROUP BY ALL
    ) USING (event_id)
    WHERE remaining > 0
)"""

BOOKED_LOT_CTES = f"{BOOKED_TRADE_CTES}, {LOT_CTES}"

STAGING_COLUMNS = """
    client_id, symbol, holding_period, sum(proceeds_usd) AS total_proceeds_usd,
    sum(cost_basis_usd) AS total_cost_basis_usd, sum(adjusted_gain_usd) AS net_gain_loss_usd,
    sum(disallowed_loss_usd) AS disallowed_wash_sale_loss_usd,
    sum(est_tax_liability_usd) AS est_tax_liability_usd, count(*) AS lot_count"""

POSITION_CTES = f"""{BOOKED_LOT_CTES},
pieces AS (
    SELECT client_id, symbol, buy_date, sell_date, matched, cost_basis_usd, gain_loss_usd FROM lots
    UNION ALL
    SELECT client_id, symbol, event_time, TIMESTAMP '9999-12-31', remaining,
           remaining::DOUBLE * price_usd, NULL
    FROM held
),
positions AS (
    SELECT client_id, symbol, trade_count, count(gain_loss_usd) AS lot_count,
           coalesce(sum(gain_loss_usd), 0) AS realized_gain_usd,
           coalesce(sum(matched) FILTER (gain_loss_usd IS NULL), 0)::DOUBLE AS open_quantity,
           coalesce(sum(cost_basis_usd) FILTER (gain_loss_usd IS NULL), 0) AS open_cost_basis_usd
    FROM (SELECT client_id, symbol, count(*) AS trade_count FROM taxable GROUP BY ALL)
    LEFT JOIN pieces USING (client_id, symbol)
    GROUP BY ALL
)"""

STAGING_TOTALS = (
    f"WITH {BOOKED_LOT_CTES} SELECT {STAGING_COLUMNS} FROM taxed GROUP BY ALL"
)

REALIZED_LOTS = f"WITH {BOOKED_LOT_CTES} SELECT * EXCLUDE (matched) FROM lots"

TAXED_LOTS = f"""
WITH {BOOKED_LOT_CTES}
SELECT sell_event_id, buy_event_id, client_id, symbol, holding_period,
       gain_loss_usd, wash_sale_flag,
       disallowed_loss_usd, adjusted_gain_usd, est_tax_liability_usd
FROM taxed"""

TAX_SUMMARY_SELECT = """
SELECT count(DISTINCT client_id) AS clients_processed, count(*) AS realized_lots,
       count(*) FILTER (wash_sale_flag) AS wash_sale_flagged_lots,
       coalesce(sum(adjusted_gain_usd), 0) AS total_net_gain_loss_usd,
       coalesce(sum(est_tax_liability_usd), 0) AS total_tax_liability_usd,
       coalesce(sum(disallowed_loss_usd), 0) AS total_disallowed_loss_usd
FROM taxed"""

TAX_SUMMARY = f"WITH {BOOKED_LOT_CTES} {TAX_SUMMARY_SELECT}"

YEARLY_STAGING_TOTALS = f"""
WITH {BOOKED_LOT_CTES}
SELECT year(sell_date)::INT AS tax_year, {STAGING_COLUMNS} FROM taxed GROUP BY ALL"""

NETTED_TAX_YEARS = f"""
WITH RECURSIVE {BOOKED_LOT_CTES},
years AS (
    SELECT year(sell_date)::INT AS tax_year, client_id,
           sum(IF(holding_days <= 365, adjusted_gain_usd, 0)) AS short_term_gain_usd,
           sum(IF(holding_days > 365, adjusted_gain_usd, 0)) AS long_term_gain_usd,
           sum(est_tax_liability_usd) AS staged_tax_usd,
           row_number() OVER (PARTITION BY client_id ORDER BY tax_year) AS n
    FROM taxed GROUP BY 1, 2
),
netted(client_id, n, short_net, long_net) AS (
    SELECT DISTINCT client_id, 0::BIGINT, 0::DOUBLE, 0::DOUBLE FROM years
    UNION ALL
    SELECT client_id, n, IF(s * l >= 0, s, IF(abs(s) > abs(l), s + l, 0)),
           IF(s * l >= 0, l, IF(abs(l) > abs(s), s + l, 0))
    FROM (
        SELECT y.client_id, y.n, short_term_gain_usd + least(short_net, 0) AS s,
               long_term_gain_usd + least(long_net, 0) AS l
        FROM netted p JOIN years y ON y.client_id = p.client_id AND y.n = p.n + 1
    )
)
SELECT * EXCLUDE (n, short_net, long_net),
       0.32 * greatest(short_net, 0) + 0.18 * greatest(long_net, 0) AS netted_tax_usd,
       greatest(-short_net, 0) + greatest(-long_net, 0) AS loss_carried_forward_usd
FROM years JOIN netted USING (client_id, n)"""

OPEN_LOTS = f"""
WITH {BOOKED_LOT_CTES}
SELECT event_id AS buy_event_id, client_id, symbol, event_time AS buy_date, price_usd,
       quantity AS bought_quantity, remaining::DOUBLE AS open_quantity,
       open_quantity * price_usd AS open_cost_basis_usd
FROM held"""

OVERSOLD_SALES = f"""
WITH {BOOKED_LOT_CTES}
SELECT event_id AS sell_event_id, client_id, symbol, event_time AS sell_date,
       quantity AS sold_quantity,
       coalesce(used, 0)::DOUBLE AS matched_quantity,
       (units - coalesce(used, 0))::DOUBLE AS uncovered_quantity,
       uncovered_quantity * price_usd AS uncovered_proceeds_usd
FROM taxable LEFT JOIN (
    SELECT sell_event_id AS event_id, sum(matched) AS used FROM lots GROUP BY ALL
) USING (event_id)
WHERE NOT is_buy AND uncovered_quantity > 0"""

RECONCILED_POSITIONS = f"""
WITH {BOOKED_LOT_CTES},
entries(client_id, symbol, kind, quantity, amount) AS (
    SELECT client_id, symbol, IF(is_buy, 'bought', 'sold'), units::DOUBLE, units::DOUBLE * price_usd
    FROM taxable
    UNION ALL SELECT client_id, symbol, 'cost', quantity, cost_basis_usd FROM lots
    UNION ALL SELECT client_id, symbol, 'proceeds', quantity, proceeds_usd FROM lots
    UNION ALL
    SELECT client_id, symbol, 'open', remaining::DOUBLE, remaining::DOUBLE * price_usd FROM held
    UNION ALL
    SELECT client_id, symbol, 'uncovered', (units - high + low)::DOUBLE AS rest, rest * price_usd
    FROM spans WHERE NOT is_buy
)
SELECT client_id, symbol,
       sum(IF(kind = 'bought', quantity, 0)) AS bought_quantity,
       sum(IF(kind = 'sold', quantity, 0)) AS sold_quantity,
       sum(IF(kind = 'cost', quantity, 0)) AS staged_quantity,
       sum(IF(kind = 'open', quantity, 0)) AS open_quantity,
       sum(IF(kind = 'uncovered', quantity, 0)) AS uncovered_quantity,
       sum(IF(kind = 'bought', amount, 0)) AS purchases_usd,
       sum(IF(kind = 'cost', amount, 0)) AS staged_cost_basis_usd,
       sum(IF(kind = 'open', amount, 0)) AS open_cost_basis_usd,
       sum(IF(kind = 'sold', amount, 0)) AS sales_usd,
       sum(IF(kind = 'proceeds', amount, 0)) AS staged_proceeds_usd,
       sum(IF(kind = 'uncovered', amount, 0)) AS uncovered_proceeds_usd,
       IF(uncovered_quantity > 0, 'oversold', 'tied_out') AS status
FROM entries GROUP BY client_id, symbol"""

REPLACEMENT_BUYS = f"""
WITH {BOOKED_LOT_CTES}
SELECT * EXCLUDE (nearest), nearest.id AS replacement_event_id, nearest.time AS replacement_time
FROM (
    SELECT sell_event_id, buy_event_id, l.client_id, l.symbol, count(b.event_id) AS candidate_count,
           min({{
               gap: abs(date_diff('microsecond', sell_date, b.event_time)),
               time: b.event_time, id: b.event_id
           }}) AS nearest
    FROM (FROM taxed WHERE wash_sale_flag) l LEFT JOIN buys b
      ON b.client_id = l.client_id AND b.symbol = l.symbol AND b.event_id != buy_event_id
     AND b.event_time BETWEEN sell_date - INTERVAL 720 HOUR AND sell_date + INTERVAL 720 HOUR
    GROUP BY ALL
)"""

YEAR_SUMMARIES = f"""
WITH {POSITION_CTES}
SELECT tax_year, client_id, symbol,
       coalesce(sum(matched) FILTER (at_start), 0)::DOUBLE AS opening_quantity,
       coalesce(sum(matched) FILTER (at_end), 0)::DOUBLE AS closing_quantity,
       coalesce(sum(cost_basis_usd) FILTER (at_end), 0) AS closing_cost_basis_usd,
       count(*) FILTER (year(sell_date) = tax_year) AS lot_count,
       coalesce(sum(gain_loss_usd) FILTER (year(sell_date) = tax_year), 0) AS realized_gain_usd
FROM (
    SELECT *, year(buy_date) < tax_year AND year(sell_date) >= tax_year AS at_start,
           year(buy_date) <= tax_year AND year(sell_date) > tax_year AS at_end
    FROM (SELECT DISTINCT year(event_time)::INT AS tax_year, client_id, symbol FROM taxable)
    LEFT JOIN pieces USING (client_id, symbol)
) GROUP BY ALL"""

_IS_LATE = "last_day(received_at) > last_day(event_time)"
_POSITION_TAX = f"""{LOT_CTES}
    SELECT client_id, symbol, count(*) AS lots, sum(disallowed_loss_usd) AS disallowed,
           sum(est_tax_liability_usd) AS tax
    FROM taxed GROUP BY ALL"""

LATE_TRADE_CORRECTIONS = f"""
WITH old AS (WITH trades AS (FROM booked_trades WHERE NOT {_IS_LATE}), {_POSITION_TAX}),
new AS (WITH {BOOKED_TRADE_CTES}, {_POSITION_TAX})
SELECT client_id, symbol, late_trades,
       coalesce(old.lots, 0) AS lots_before, coalesce(new.lots, 0) AS lots_after,
       coalesce(old.disallowed, 0) AS disallowed_before_usd,
       coalesce(new.disallowed, 0) AS disallowed_after_usd,
       coalesce(old.tax, 0) AS tax_before_usd, coalesce(new.tax, 0) AS tax_after_usd
FROM (
    SELECT client_id, symbol, count(*) AS late_trades
    FROM booked_trades
    WHERE source_feed = 'broker_statement' AND client_id IS NOT NULL AND symbol IS NOT NULL
      AND {_IS_LATE}
    GROUP BY ALL
) LEFT JOIN old USING (client_id, symbol) LEFT JOIN new USING (client_id, symbol)"""

CLIENT_PROFITABILITY = f"""
WITH {POSITION_CTES},
marks AS (
    SELECT symbol, last(price_usd ORDER BY event_time, event_id) AS mark_price_usd
    FROM trades WHERE source_feed = 'blockchain_ledger' GROUP BY ALL
),
unrealized AS (
    SELECT client_id, symbol, sum(remaining::DOUBLE * (mark_price_usd - price_usd)) AS gain
    FROM held LEFT JOIN marks USING (symbol) GROUP BY ALL
)
SELECT client_id, symbol, realized_gain_usd, open_quantity, open_cost_basis_usd, mark_price_usd,
       IF(open_quantity = 0, 0, gain) AS unrealized_gain_usd
FROM positions LEFT JOIN marks USING (symbol) LEFT JOIN unrealized USING (client_id, symbol)"""

MONTH_END_POSITIONS = f"""
WITH {POSITION_CTES},
months AS (
    SELECT generate_series(date_trunc('month', min(event_time)), max(event_time), INTERVAL 1 MONTH)
           .unnest()
           AS start
    FROM taxable
)
SELECT strftime(start, '%Y-%m') AS trade_month, client_id, symbol,
       sum(matched)::DOUBLE AS open_quantity, sum(cost_basis_usd) AS open_cost_basis_usd
FROM months JOIN pieces
  ON buy_date < start + INTERVAL 1 MONTH AND sell_date >= start + INTERVAL 1 MONTH
GROUP BY ALL"""

CLIENT_STATEMENTS = f"""
WITH {BOOKED_LOT_CTES},
holdings AS ({MONTH_END_POSITIONS}),
marks AS (
    SELECT symbol, event_time::DATE AS mark_date, sum(quantity * price_usd) / sum(quantity) AS mark
    FROM trades GROUP BY ALL
),
worth AS (
    SELECT client_id, trade_month, sum(open_quantity * mark) AS closing,
           sum(open_quantity * mark - open_cost_basis_usd) AS unrealized
    FROM holdings ASOF JOIN marks
      ON holdings.symbol = marks.symbol AND last_day((trade_month || '-01')::DATE) >= mark_date
    GROUP BY ALL
),
carried AS (
    SELECT client_id, closing AS opening,
           strftime((worth.trade_month || '-01')::DATE + INTERVAL 1 MONTH, '%Y-%m') AS trade_month
    FROM worth
),
purchases AS (
    SELECT client_id, strftime(event_time, '%Y-%m') AS trade_month,
           sum(quantity * price_usd) FILTER (is_buy) AS paid
    FROM taxable GROUP BY ALL
),
sales AS (
    SELECT client_id, strftime(sell_date, '%Y-%m') AS trade_month, sum(proceeds_usd) AS earned,
           sum(gain_loss_usd) AS realized
    FROM lots GROUP BY ALL
)
SELECT client_id, trade_month, coalesce(opening, 0) AS opening_value_usd,
       coalesce(paid, 0) AS bought_usd, coalesce(earned, 0) AS sold_usd,
       coalesce(closing, 0) AS closing_value_usd, coalesce(realized, 0) AS realized_gain_usd,
       coalesce(unrealized, 0) AS unrealized_gain_usd,
       closing_value_usd - opening_value_usd + sold_usd - bought_usd AS profit_usd
FROM purchases FULL JOIN worth USING (client_id, trade_month)
LEFT JOIN sales USING (client_id, trade_month) LEFT JOIN carried USING (client_id, trade_month)"""
