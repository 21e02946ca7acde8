"""Case workflow reports: outcomes, reviewer workload, stage durations and invalid transitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.functions.numbers import is_finite
from tallydesk.functions.times import hours_between, month_key
from tallydesk.operators.cases import (
    ASSIGNED,
    CLEARED,
    CLOSED_STATES,
    DETECTED,
    ESCALATED,
    STAGES,
    STANDARD_SERVICE_LEVELS,
    UNDER_REVIEW,
    ServiceLevels,
    is_closed,
    filter_known_transitions,
    stage_name,
    stage_no,
)
from tallydesk.operators.ordered import OrderedRows, WindowFrame, running_max, with_rank
from tallydesk.sources.scratch import materialize

# Allowed next states for each state. ASSIGNED -> ASSIGNED is a reassignment.
VALID_TRANSITIONS = {
    DETECTED: (ASSIGNED,),
    ASSIGNED: (ASSIGNED, UNDER_REVIEW),
    UNDER_REVIEW: (CLEARED, ESCALATED),
}


def ended_in(state: str) -> Column:
    """Return whether a case's final state is ``state``."""
    return F.col("final_state") == state


def workflow_summary(case_log: DataFrame) -> DataFrame:
    """Aggregate the case log into a single summary row."""
    # Cycle times have two decimal places. Sum them as integer hundredths to keep the mean exact.
    total_hundredths = F.sum(F.round(F.col("cycle_time_hours") * 100).cast("long"))
    return case_log.agg(
        F.count("*").alias("total_cases_opened"),
        F.count_if(ended_in(ESCALATED)).alias("escalated"),
        F.count_if(ended_in(CLEARED)).alias("cleared"),
        F.count_if(~is_closed()).alias("still_open"),
        F.count_if("sla_breached").alias("sla_breaches"),
        F.bround(F.try_divide(total_hundredths, F.count("*") * 100), 2).alias(
            "avg_cycle_time_hours"
        ),
    )


def cases_per_reviewer(cases: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count the cases assigned to each reviewer and compute any ``extra_aggs``."""
    by_reviewer = cases.filter("reviewer IS NOT NULL").groupBy("reviewer")
    return by_reviewer.agg(F.count("*").alias("case_count"), *extra_aggs)


def reviewer_caseload(case_log: DataFrame, roster: DataFrame) -> DataFrame:
    """Rank all reviewers who are on the roster or assigned to a case by their case count.

    The unpartitioned window only processes one row per reviewer.
    """
    caseloads = cases_per_reviewer(
        case_log,
        F.count_if(~is_closed()).alias("open_cases"),
        F.count_if(ended_in(ESCALATED)).alias("escalated"),
        F.count_if("sla_breached").alias("sla_breaches"),
    )
    roster_reviewers = roster.select("reviewer", F.lit(True).alias("on_roster"))
    rank = F.row_number().over(Window.orderBy(F.desc("case_count"), "reviewer"))
    all_reviewers = (
        roster_reviewers.join(caseloads, "reviewer", "full").fillna(0).fillna(False)
    )
    return all_reviewers.withColumn("load_rank", rank)


def case_funnel(cases: DataFrame) -> DataFrame:
    """Count the aggregated cases that reached each open stage or ended in each closed state."""
    stage_counts = [
        F.struct(
            F.lit(stage_number).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.count_if(
                ended_in(stage)
                if stage in CLOSED_STATES
                else F.col("furthest_stage_no") >= stage_number
            ).alias("case_count"),
        )
        for stage_number, stage in enumerate(STAGES, start=1)
    ]
    return cases.agg(F.array(*stage_counts).alias("stages")).select(F.inline("stages"))


def _history(transitions: DataFrame) -> OrderedRows:
    """Deduplicate and order each case's transitions.

    Adds ``previous``, the most recent earlier transition into a known state.
    """
    order_cols = ["state_time", "stage_no", "case_state"]
    transitions = transitions.select("case_id", *order_cols)
    known_transition = F.when(
        F.isnotnull("stage_no"), F.struct("state_time", "stage_no")
    )
    ordered = OrderedRows.of(
        transitions.distinct(), ["case_id"], order_cols, sample_from=transitions
    )
    return ordered.with_running(
        previous=running_max(known_transition, WindowFrame.BEFORE)
    )


def stage_sla_report(
    events: DataFrame, sla: ServiceLevels = STANDARD_SERVICE_LEVELS
) -> DataFrame:
    """Summarize completed intervals in each open state by month, including SLA breaches.

    An interval ends when the case enters a different state, so reassignment does not reset it.
    """
    is_state_change = F.expr("NOT stage_no <=> previous.stage_no")
    stage_entry = F.when(is_state_change, F.struct("state_time", "stage_no"))
    history = _history(filter_known_transitions(events)).with_running(
        stay=running_max(stage_entry, WindowFrame.BEFORE)
    )
    start = F.col("stay.state_time")
    end = F.col("state_time")
    intervals = history.rows.filter(is_state_change).withColumn(
        "stage", stage_name(F.col("stay.stage_no"))
    )
    sla_limits = F.create_map(
        *(F.lit(item) for pair in sla.by_state.items() for item in pair)
    )
    return (
        intervals.filter(F.col("stage").isin(*sla.by_state))
        .groupBy(month_key(start).alias("start_month"), "stage")
        .agg(
            F.count("*").alias("stays"),
            F.count_if(end - start > sla_limits[F.col("stage")]).alias("breaches"),
            F.avg(hours_between(start, end)).alias("avg_hours"),
            F.max(hours_between(start, end)).alias("max_hours"),
        )
    )


def transition_audit(events: DataFrame) -> DataFrame:
    """Return the distinct transitions that violate the state machine, with the violation type."""
    state = F.col("case_state")
    previous_state = F.col("previous_state")
    is_valid = previous_state.isNull() & (state == DETECTED)
    for from_state, to_states in VALID_TRANSITIONS.items():
        is_valid |= previous_state.eqNullSafe(from_state) & state.isin(*to_states)
    violation = (
        F.when(F.isnull("stage_no"), "unknown_state")
        .when(previous_state.isNull(), "bad_start")
        .when(previous_state.isin(*CLOSED_STATES), "after_close")
        .otherwise("bad_step")
    )
    history = _history(events.withColumn("stage_no", stage_no(state))).rows
    previous_state_expr = F.when(
        F.isnotnull("stage_no"), stage_name(F.col("previous.stage_no"))
    )
    return (
        history.withColumn("previous_state", previous_state_expr)
        .filter(~is_valid)
        .select(
            "case_id", state, "state_time", previous_state, violation.alias("violation")
        )
    )


def daily_backlog(
    cases: DataFrame, sla: ServiceLevels = STANDARD_SERVICE_LEVELS
) -> DataFrame:
    """Count opened, closed, open and overdue cases at the end of each day in the history.

    Each case emits a few dated deltas rather than one row per day it is open. The deltas are
    aggregated by day first, so the windows process at most one row per calendar day.
    """
    case_dates = cases.select(
        F.to_date("opened_at").alias("first_day"),
        F.to_date("updated_at").alias("last_day"),
        F.to_date(F.col("opened_at") + F.lit(sla.overall)).alias("due_day"),
        is_closed().cast("int").alias("closes"),
    )
    deltas = case_dates.selectExpr("""
        stack(4,
            first_day,                   true,  1, 0,      0,
            last_day,                    true,  0, closes, 0,
            due_day,                     false, 0, 0,      1,
            greatest(due_day, last_day), false, 0, 0,      -closes
        ) AS (day, happened, opened, closed, fell_due)
        """)
    daily_deltas = deltas.groupBy("day").agg(
        F.bool_or("happened").alias("happened"),
        *(F.sum(name).alias(name) for name in ("opened", "closed", "fell_due")),
    )
    day_window = Window.orderBy("day")
    last_event_day = F.max(F.when(F.col("happened"), F.col("day"))).over(
        Window.partitionBy()
    )
    return (
        daily_deltas.withColumns(
            {
                "backlog": F.sum(F.expr("opened - closed")).over(day_window),
                "overdue": F.sum("fell_due").over(day_window),
                "quiet_until": F.least(
                    F.lead("day").over(day_window) - 1, last_event_day
                ),
            }
        )
        .filter("day <= quiet_until")
        .selectExpr(
            "*", "explode(sequence(0, datediff(quiet_until, day))) AS days_later"
        )
        .selectExpr(
            "day + days_later AS report_date",
            "IF(days_later = 0, opened, 0) AS cases_opened",
            "IF(days_later = 0, closed, 0) AS cases_closed",
            "backlog",
            "overdue",
        )
    )


def decided_cases(case_log: DataFrame) -> DataFrame:
    """Return closed cases with a finite score, which serve as investigator feedback on alerts."""
    return case_log.filter(is_closed() & is_finite(F.col("anomaly_score")))


def feedback_by_decile(case_log: DataFrame) -> DataFrame:
    """Compute the alert confirmation rate for each score decile, highest scores first."""
    closed_cases = materialize(
        decided_cases(case_log).select("case_id", "anomaly_score", "final_state")
    )
    ranked = with_rank(closed_cases, "rank", "anomaly_score", "case_id")
    deciles = (
        ranked.withColumn("cases", closed_cases.agg(F.count("*")).scalar())
        .groupBy(F.expr("INT(10 * (rank - 1) DIV cases + 1) AS score_decile"))
        .agg(
            F.count("*").alias("case_count"),
            F.count_if(ended_in(ESCALATED)).alias("escalated"),
            F.min("anomaly_score").alias("min_score"),
            F.max("anomaly_score").alias("max_score"),
        )
    )
    cumulative_escalated = F.sum("escalated").over(Window.orderBy("score_decile"))
    return deciles.withColumns(
        {
            "confirmed_rate": F.expr("escalated / case_count"),
            "cumulative_recall": F.try_divide(
                cumulative_escalated, F.sum("escalated").over(Window.partitionBy())
            ),
        }
    )
