"""Open review cases from alerts and aggregate their events into a case log."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.text import case_id
from tallydesk.functions.times import hours_between, timestamp_ntz_literal
from tallydesk.schemas import CASE_EVENTS, CASE_LOG, OPENED_CASES

DETECTED = "DETECTED"
ASSIGNED = "ASSIGNED"
UNDER_REVIEW = "UNDER_REVIEW"
CLEARED = "CLEARED"
ESCALATED = "ESCALATED"

# States in workflow order, which also breaks ties between transitions with the same timestamp.
STAGES = (DETECTED, ASSIGNED, UNDER_REVIEW, CLEARED, ESCALATED)
CLOSED_STATES = (CLEARED, ESCALATED)

# Detection date used when an alert has no event time.
FALLBACK_DETECTION_DATE = date(2025, 1, 1)


@dataclass(frozen=True)
class ServiceLevels:
    """SLA limits on the time a case may spend in each open state."""

    detected: timedelta = timedelta(hours=1)
    assigned: timedelta = timedelta(hours=4)
    under_review: timedelta = timedelta(hours=24)

    @property
    def by_state(self) -> dict[str, timedelta]:
        """The SLA limit for each open state."""
        return {
            DETECTED: self.detected,
            ASSIGNED: self.assigned,
            UNDER_REVIEW: self.under_review,
        }

    @property
    def overall(self) -> timedelta:
        """The end-to-end SLA limit, from detection to resolution."""
        return self.detected + self.assigned + self.under_review


STANDARD_SERVICE_LEVELS = ServiceLevels()


def stage_no(state: Column | str) -> Column:
    """Return the 1-based position of a state in ``STAGES``, or null for an unknown state."""
    return F.nullif(F.array_position(F.lit(list(STAGES)), state), F.lit(0)).cast("int")


def stage_name(stage_number: Column) -> Column:
    """Return the state name for a given :func:`stage_no`."""
    return F.try_element_at(F.lit(list(STAGES)), stage_number)


def escalation_priority(anomaly_score: Column) -> Column:
    """Return a heuristic escalation probability for triage, or null if the score is null."""
    return F.when(
        anomaly_score.isNotNull(), F.least(0.15 + 0.6 * anomaly_score, F.lit(0.9))
    )


def open_cases(
    alerts: DataFrame,
    roster: DataFrame,
    sla: ServiceLevels = STANDARD_SERVICE_LEVELS,
    seed: int = 7,
) -> DataFrame:
    """Open one case per ranked alert, with a reviewer, a priority and three SLA deadlines.

    A hash of the event ID indexes into the sorted roster, so assignment is deterministic across
    runs. The roster lists only compliance staff, so it is collected into a single array. If it is
    empty, the reviewer is null.
    """
    reviewers = F.col("_staff")
    reviewer_index = F.pmod(
        F.xxhash64(F.lit(seed), "event_id"), F.greatest(F.size(reviewers), F.lit(1))
    )
    detected_at = F.coalesce(
        "event_time", timestamp_ntz_literal(FALLBACK_DETECTION_DATE)
    )
    columns = {
        "case_id": case_id(F.col("alert_rank") - 1),
        "case_state": F.lit(DETECTED),
        "reviewer": F.get(reviewers, reviewer_index.cast("int")),
        "escalation_priority": escalation_priority(F.col("anomaly_score")),
        "detected_at": detected_at,
        "assign_due": detected_at + F.lit(sla.detected),
        "review_due": detected_at + F.lit(sla.detected + sla.assigned),
        "resolve_due": detected_at + F.lit(sla.overall),
    }
    sorted_reviewers = roster.agg(F.sort_array(F.collect_set("reviewer"))).scalar()
    return (
        alerts.withColumn("_staff", sorted_reviewers)
        .withColumns(columns)
        .to(OPENED_CASES)
    )


def filter_known_transitions(events: DataFrame) -> DataFrame:
    """Keep only transitions into one of ``STAGES`` and add ``stage_no``."""
    events_with_stage = events.withColumn("stage_no", stage_no(F.col("case_state")))
    return events_with_stage.filter(F.col("case_state").isin(*STAGES))


def aggregate_case_events(events: DataFrame) -> DataFrame:
    """Return one row per case: first and last transition, latest reviewer and furthest stage.

    Using only min and max makes the result independent of duplicates and arrival order, and allows
    map-side aggregation. ``assignment`` is the latest transition that has a reviewer.
    """
    order_cols = ["state_time", "stage_no"]
    assignment = F.when(F.isnotnull("reviewer"), F.struct(*order_cols, "reviewer"))
    return (
        filter_known_transitions(events)
        .groupBy("case_id")
        .agg(
            F.max("event_id").alias("event_id"),
            F.max(assignment).alias("assignment"),
            F.max(assignment)["reviewer"].alias("reviewer"),
            stage_name(F.max(F.struct(*order_cols))["stage_no"]).alias("final_state"),
            F.max("anomaly_score").alias("anomaly_score"),
            F.min("state_time").alias("opened_at"),
            F.max("state_time").alias("updated_at"),
            F.max("stage_no").alias("furthest_stage_no"),
        )
    )


def get_key_transitions(cases: DataFrame) -> DataFrame:
    """Return up to three transitions per case that reproduce its timestamps, state and reviewer."""

    def build_transition(time_col: str, state: Column, reviewer: Column) -> Column:
        fields = {
            "state_time": F.col(time_col),
            "case_state": state,
            "reviewer": reviewer,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    assignment = F.col("assignment")
    transitions = F.array(
        build_transition("opened_at", F.lit(DETECTED), F.lit(None)),
        build_transition(
            "assignment.state_time",
            stage_name(assignment.stage_no),
            assignment.reviewer,
        ),
        build_transition("updated_at", F.col("final_state"), F.lit(None)),
    )
    return cases.select("case_id", F.inline(transitions)).to(CASE_EVENTS)


def is_closed() -> Column:
    """Return whether an aggregated case is closed. A reopened case counts as open."""
    return F.col("final_state").isin(*CLOSED_STATES)


def build_case_log(
    cases: DataFrame, sla: ServiceLevels = STANDARD_SERVICE_LEVELS
) -> DataFrame:
    """Build the audit log from aggregated cases, with outcome, cycle time and SLA breach flag."""
    opened_at = F.col("opened_at")
    updated_at = F.col("updated_at")
    return cases.withColumns(
        {
            "cycle_time_hours": F.bround(hours_between(opened_at, updated_at), 2),
            "sla_breached": updated_at - opened_at > F.lit(sla.overall),
        }
    ).to(CASE_LOG)
