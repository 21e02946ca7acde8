"""Case management jobs: opening cases from alerts, logging outcomes and modelling escalation."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.numbers import is_finite
from tallydesk.functions.text import case_id
from tallydesk.functions.times import timestamp_ntz_literal
from tallydesk.operators import case_reports, cases
from tallydesk.operators.alerts import CONTAMINATION, flag_anomalies
from tallydesk.operators.cases import ESCALATED, STANDARD_SERVICE_LEVELS, ServiceLevels
from tallydesk.operators.logistic import fit_maximum_likelihood
from tallydesk.operators.ordered import with_rank
from tallydesk.operators.rows import figures
from tallydesk.plans.dashboard import SERIES
from tallydesk.plans.job import Metrics, batch_job
from tallydesk.schemas import (
    CASE_EVENTS,
    DOUBLE,
    INT,
    REVIEWERS,
    SCREENED_EVENTS,
    STRING,
    record,
)
from tallydesk.session import run_in_parallel
from tallydesk.sources import models, reports
from tallydesk.sources.batch_tables import AppendTable
from tallydesk.sources.metrics import update_sections
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import empty_table, read_input, write_dataset

FIRST_STEPS = "first_steps"
ESCALATION_MODEL = "escalation_model"
ESCALATION_SCORES = "escalation_scores"

REGISTERED_CASES = record(
    case_id=STRING, event_id=STRING, opened_in_run=INT, anomaly_score=DOUBLE
)

ESCALATION_PROBABILITIES = record(
    case_id=STRING,
    final_state=STRING,
    anomaly_score=DOUBLE,
    escalation_probability=DOUBLE,
    rule_probability=DOUBLE,
)


def count_cases_by_reviewer(cases_df: DataFrame) -> dict[str, int]:
    """Return the case count for each reviewer with assigned cases, in descending order."""
    caseloads = case_reports.cases_per_reviewer(cases_df).collect()
    return dict(sorted(caseloads, key=lambda row: (-row.case_count, row.reviewer)))


def compute_workflow_metrics(case_log: DataFrame) -> Metrics:
    """Compute the workflow section of the metrics document."""
    summary, caseloads = run_in_parallel(
        case_log.sparkSession,
        lambda: figures(case_reports.workflow_summary(case_log)),
        lambda: count_cases_by_reviewer(case_log),
    )
    return {**summary, "reviewer_caseload": caseloads}


@batch_job
def open_cases(
    spark: SparkSession,
    alerts_folder: str,
    output: str,
    roster: str | None = None,
    levels: ServiceLevels = STANDARD_SERVICE_LEVELS,
) -> Metrics:
    """Open and route one case for each row of the alert report in ``alerts_folder``.

    Writes ``opened_cases`` and their initial events, ``first_steps``, in the case event schema.
    Without a roster, cases remain unassigned.
    """
    alerts = reports.ALERTS.read(spark, alerts_folder)
    reviewers = (
        read_input(spark, roster, REVIEWERS)
        if roster
        else empty_table(spark, REVIEWERS)
    )
    reports.OPENED_CASES.write(cases.open_cases(alerts, reviewers, levels), output)
    opened_cases = reports.OPENED_CASES.read(spark, output)
    initial_events = opened_cases.withColumnRenamed("detected_at", "state_time").to(
        CASE_EVENTS
    )
    case_count, caseloads, _ = run_in_parallel(
        spark,
        opened_cases.count,
        lambda: count_cases_by_reviewer(opened_cases),
        lambda: write_dataset(initial_events, f"{output}/{FIRST_STEPS}"),
    )
    return {"total_cases_opened": case_count, "reviewer_caseload": caseloads}


def get_case_register(spark: SparkSession, output: str) -> AppendTable:
    """Return the append-only table of cases opened across runs in the ``output`` folder."""
    return AppendTable(spark, f"{output}/case_register", REGISTERED_CASES, unit="run")


@batch_job
def open_new_cases(
    spark: SparkSession,
    scores: str,
    output: str,
    run: int,
    events_before: date | datetime | None = None,
    contamination: float = CONTAMINATION,
) -> Metrics:
    """Open a case for each alert in this run that has none yet, continuing the case ID sequence.

    Appends to ``case_register``. Existing cases never change, and an already recorded run is skipped.
    """
    register = get_case_register(spark, output)
    if run in register.batches():
        return {"cases_added": 0}
    scored_events = read_input(spark, scores, SCREENED_EVENTS)
    if events_before is not None:
        scored_events = scored_events.filter(
            F.col("event_time") < timestamp_ntz_literal(events_before)
        )
    existing_cases = register.read()
    alerts = flag_anomalies(
        scored_events.select("event_id", "raw_score"), contamination
    ).filter("flagged")
    new_alerts = materialize(alerts.join(existing_cases, "event_id", "left_anti"))
    new_cases = with_rank(new_alerts, "rank", "raw_score", "event_id").withColumns(
        {
            "case_id": case_id(F.col("rank") + (existing_cases.count() - 1)),
            "opened_in_run": F.lit(run),
        }
    )
    return {"cases_added": register.write(new_cases, run).count()}


@batch_job
def log_cases(
    spark: SparkSession,
    events: str,
    output: str,
    levels: ServiceLevels = STANDARD_SERVICE_LEVELS,
) -> Metrics:
    """Aggregate the case system's event history into an audit log.

    Writes ``case_log`` and ``case_funnel``. The funnel cannot be derived from the log alone, which
    does not record the furthest state a reopened case reached. If the folder contains a
    ``metrics.json`` from a close, its workflow section is updated with the outcomes. Chart series
    built from the previous log are invalidated.
    """
    aggregated_cases = materialize(
        cases.aggregate_case_events(read_input(spark, events, CASE_EVENTS))
    )
    for stale_report in (SERIES, reports.CASE_LOG.name, reports.CASE_FUNNEL.name):
        reports.invalidate_report(spark, f"{output}/{stale_report}")
    case_log = cases.build_case_log(aggregated_cases, levels)
    summary, *_ = run_in_parallel(
        spark,
        lambda: compute_workflow_metrics(case_log),
        lambda: reports.CASE_LOG.write(case_log, output),
        lambda: reports.CASE_FUNNEL.write(
            case_reports.case_funnel(aggregated_cases), output
        ),
    )
    update_sections(spark, {"workflow": summary}, output)
    return summary


@batch_job
def model_escalation(spark: SparkSession, events: str, output: str) -> Metrics:
    """Fit a logistic regression on closed cases to predict escalation from the anomaly score.

    Writes ``escalation_model`` and ``escalation_scores``, which holds each case's predicted and
    rule-based probabilities. The prediction is null if no model can be fitted to the outcomes.
    """
    score = F.col("anomaly_score")
    aggregated_cases = cases.aggregate_case_events(
        read_input(spark, events, CASE_EVENTS)
    )
    scored_cases = materialize(
        aggregated_cases.filter(is_finite(score)).select(
            "case_id", "final_state", score
        )
    )
    closed_cases = case_reports.decided_cases(scored_cases)
    model = fit_maximum_likelihood(
        closed_cases, "anomaly_score", case_reports.ended_in(ESCALATED)
    )
    models.save_logistic(spark, model, f"{output}/{ESCALATION_MODEL}")
    predictions = scored_cases.withColumn(
        "rule_probability", cases.escalation_priority(score)
    )
    if model is not None:
        predictions = predictions.withColumn(
            "escalation_probability", model.probability()
        )
    write_dataset(
        predictions.to(ESCALATION_PROBABILITIES), f"{output}/{ESCALATION_SCORES}"
    )
    if model is None:
        return {"intercept": None, "slope": None}
    return {"intercept": model.intercept, "slope": model.slopes["anomaly_score"]}
