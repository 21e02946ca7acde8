"""DuckDB reference SQL for the case queries."""

from tallydesk.queries.models_sql import ranked_alerts_sql

CASE_CTES = """
stages(stage_no, stage) AS (
    VALUES (1, 'DETECTED'), (2, 'ASSIGNED'), (3, 'UNDER_REVIEW'), (4, 'CLEARED'), (5, 'ESCALATED')
),
steps AS (FROM case_events JOIN stages ON case_state = stage),
cases AS (
    SELECT case_id, max(event_id) AS event_id,
           last(reviewer ORDER BY state_time, stage_no, reviewer) FILTER (reviewer IS NOT NULL)
               AS reviewer,
           last(stage ORDER BY state_time, stage_no) AS final_state,
           max(anomaly_score) AS anomaly_score, min(state_time) AS opened_at,
           max(state_time) AS updated_at, max(stage_no) AS furthest,
           final_state IN ('CLEARED', 'ESCALATED') AS closed,
           round_even(date_diff('microsecond', opened_at, updated_at) / 36000000, 0) AS hundredths,
           updated_at > opened_at + INTERVAL 29 HOUR AS sla_breached
    FROM steps GROUP BY case_id
),
funnel AS (
    SELECT *, (
        SELECT count(*) FROM cases
        WHERE IF(stage_no <= 3, furthest >= stage_no, final_state = stage)
    ) AS case_count
    FROM stages
)"""

CASE_LOG = f"""
WITH {CASE_CTES}
SELECT case_id, event_id, reviewer, final_state, anomaly_score,
       hundredths / 100 AS cycle_time_hours,
       sla_breached
FROM cases"""

CASE_REGISTER = f"""
WITH first_run AS ({ranked_alerts_sql("event_time < '2025-07-01'")}),
second_run AS (FROM ({ranked_alerts_sql()}) ANTI JOIN first_run USING (event_id))
SELECT printf('CASE-%05d', row_number() OVER (ORDER BY opened_in_run, alert_rank) - 1) AS case_id,
       event_id, opened_in_run, anomaly_score
FROM (SELECT *, 1 AS opened_in_run FROM first_run UNION ALL SELECT *, 2 FROM second_run)"""

WORKFLOW_SUMMARY = f"""
WITH {CASE_CTES}
SELECT count(*) AS total_cases_opened, count(*) FILTER (final_state = 'ESCALATED') AS escalated,
       count(*) FILTER (final_state = 'CLEARED') AS cleared,
       count(*) FILTER (NOT closed) AS still_open,
       count(*) FILTER (sla_breached) AS sla_breaches,
       round_even(sum(hundredths) / count(*), 0) / 100 AS avg_cycle_time_hours
FROM cases"""

CASELOAD = f"""
WITH {CASE_CTES}
SELECT reviewer, reviewer IN (SELECT reviewer FROM reviewers) AS on_roster,
       count(case_id) AS case_count,
       count(*) FILTER (NOT closed) AS open_cases,
       count(*) FILTER (final_state = 'ESCALATED') AS escalated,
       count(*) FILTER (sla_breached) AS sla_breaches,
       (row_number() OVER (ORDER BY case_count DESC, reviewer))::INT AS load_rank
FROM (FROM reviewers FULL JOIN cases USING (reviewer))
WHERE reviewer IS NOT NULL GROUP BY reviewer"""

FUNNEL = f"WITH {CASE_CTES} SELECT * FROM funnel"

TIME_IN_STAGE = f"""
WITH {CASE_CTES},
entries AS (
    FROM steps
    QUALIFY lag(stage) OVER (PARTITION BY case_id ORDER BY state_time, stage_no)
            IS DISTINCT FROM stage
),
stays AS (
    SELECT *, date_diff(
        'microsecond', state_time,
        lead(state_time) OVER (PARTITION BY case_id ORDER BY state_time, stage_no)
    ) / 3600000000 AS hours
    FROM entries
)
SELECT strftime(state_time, '%Y-%m') AS start_month, stage, count(*) AS stays,
       count(*) FILTER (hours > [1, 4, 24][stage_no]) AS breaches, avg(hours) AS avg_hours,
       max(hours) AS max_hours
FROM stays WHERE stage_no <= 3 AND hours IS NOT NULL GROUP BY ALL"""

INVALID_TRANSITIONS = f"""
WITH {CASE_CTES},
distinct_steps AS (
    SELECT DISTINCT case_id, case_state, state_time, stage_no
    FROM case_events LEFT JOIN stages ON case_state = stage
),
known AS (
    SELECT case_id, case_state, state_time,
           lag(case_state) OVER (PARTITION BY case_id ORDER BY state_time, stage_no)
               AS previous_state
    FROM distinct_steps WHERE stage_no IS NOT NULL
)
SELECT *, CASE WHEN previous_state IS NULL THEN 'bad_start'
               WHEN previous_state IN ('CLEARED', 'ESCALATED') THEN 'after_close'
               ELSE 'bad_step'
          END AS violation
FROM known
WHERE concat(previous_state, '>', case_state) NOT IN (
    '>DETECTED', 'DETECTED>ASSIGNED', 'ASSIGNED>ASSIGNED', 'ASSIGNED>UNDER_REVIEW',
    'UNDER_REVIEW>CLEARED', 'UNDER_REVIEW>ESCALATED'
)
UNION ALL
SELECT case_id, case_state, state_time, NULL, 'unknown_state'
FROM distinct_steps WHERE stage_no IS NULL"""

DAILY_BACKLOG = f"""
WITH {CASE_CTES},
days AS (
    SELECT unnest(range(min(state_time)::DATE, max(state_time)::DATE + 1, INTERVAL 1 DAY))::DATE
           AS report_date
    FROM steps
)
SELECT report_date, count(*) FILTER (opened_at::DATE = report_date) AS cases_opened,
       count(*) FILTER (closed AND updated_at::DATE = report_date) AS cases_closed,
       count(*) FILTER (waiting) AS backlog,
       count(*) FILTER (waiting AND opened_at + INTERVAL 29 HOUR < report_date + 1) AS overdue
FROM (
    SELECT *, NOT closed OR updated_at::DATE > report_date AS waiting
    FROM days JOIN cases ON opened_at::DATE <= report_date
) GROUP BY report_date"""

FEEDBACK_BY_DECILE = f"""
WITH {CASE_CTES},
deciles AS (
    SELECT score_decile, count(*) AS case_count,
           count(*) FILTER (final_state = 'ESCALATED') AS escalated,
           min(anomaly_score) AS min_score, max(anomaly_score) AS max_score
    FROM (
        SELECT *, (
            1 + 10 * (row_number() OVER (ORDER BY anomaly_score DESC, case_id) - 1)
                // count(*) OVER ()
        )::INT AS score_decile
        FROM cases WHERE closed AND isfinite(anomaly_score)
    ) GROUP BY ALL
)
SELECT *, escalated / case_count AS confirmed_rate,
       sum(escalated) OVER (ORDER BY score_decile) / nullif(sum(escalated) OVER (), 0)
           AS cumulative_recall
FROM deciles"""

REFERRALS = f"""
WITH {CASE_CTES},
ledger AS (
    SELECT *, quantity * price_usd AS notional_usd
    FROM booked_trades WHERE source_feed = 'blockchain_ledger'
),
referred AS (FROM cases LEFT JOIN ledger USING (event_id) WHERE final_state = 'ESCALATED'),
evidence AS (
    SELECT case_id, notional_usd, settlement_ref FROM referred WHERE event_time IS NOT NULL
    UNION ALL
    SELECT case_id, e.notional_usd, e.settlement_ref
    FROM referred r JOIN ledger e USING (counterparty)
    WHERE e.event_time > r.event_time - INTERVAL 168 HOUR
      AND (e.event_time < r.event_time OR e.event_time = r.event_time AND e.event_id < r.event_id)
),
weeks AS (
    SELECT case_id, count(*) AS evidence_trades, sum(notional_usd) AS evidence_gross_usd
    FROM evidence GROUP BY ALL
),
links AS (
    SELECT case_id, count(DISTINCT client_id) AS clients
    FROM evidence JOIN booked_trades USING (settlement_ref)
    WHERE source_feed = 'broker_statement' GROUP BY ALL
)
SELECT case_id, event_id, reviewer, updated_at AS escalated_at, event_time, symbol, counterparty,
       notional_usd, evidence_trades, evidence_gross_usd,
       IF(event_time IS NULL, NULL, coalesce(clients, 0)) AS linked_clients,
       CASE WHEN counterparty IS NOT NULL
            THEN rank() OVER (PARTITION BY counterparty ORDER BY updated_at) - 1
            WHEN event_time IS NOT NULL THEN 0
       END AS earlier_escalations
FROM referred LEFT JOIN weeks USING (case_id) LEFT JOIN links USING (case_id)"""
