"""Queries on review cases."""

from pyspark.sql import DataFrame, SparkSession

from tallydesk.operators import case_reports, cases
from tallydesk.plans import cases as jobs
from tallydesk.plans.referrals import refer_cases
from tallydesk.plans.surveillance import raise_alerts
from tallydesk.queries.models import HOLDOUT_START
from tallydesk.sources import reports
from tallydesk.sources.scratch import create_scratch_folder
from tallydesk.sources.tables import read_dataset, read_table, table_path


def _read_aggregated_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.aggregate_case_events(read_table(spark, data_dir, "case_events"))


def case_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the case log directly from the case events."""
    return cases.build_case_log(_read_aggregated_cases(spark, data_dir))


def case_opening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open cases from the screening model's alert report and return them."""
    output = create_scratch_folder(spark, "cases")
    raise_alerts(spark, table_path(data_dir, "screened_events"), output)
    jobs.open_cases(spark, output, output, table_path(data_dir, "reviewers"))
    return reports.OPENED_CASES.read(spark, output)


def case_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the case logging job and return the case log it writes."""
    output = create_scratch_folder(spark, "cases")
    jobs.log_cases(spark, table_path(data_dir, "case_events"), output)
    return reports.CASE_LOG.read(spark, output)


def incremental_case_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case register after a run on pre-holdout events, a full run and its rerun."""
    output = create_scratch_folder(spark, "cases")
    scores_path = table_path(data_dir, "screened_events")
    jobs.open_new_cases(spark, scores_path, output, run=1, events_before=HOLDOUT_START)
    jobs.open_new_cases(spark, scores_path, output, run=2)
    jobs.open_new_cases(spark, scores_path, output, run=2)
    return jobs.get_case_register(spark, output).read()


def workflow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the case log in a single row."""
    return case_reports.workflow_summary(case_log(spark, data_dir))


def reviewer_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank compliance reviewers by case count."""
    reviewers_df = read_table(spark, data_dir, "reviewers")
    return case_reports.reviewer_caseload(case_log(spark, data_dir), reviewers_df)


def case_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cases that reached each stage."""
    return case_reports.case_funnel(_read_aggregated_cases(spark, data_dir))


def stage_sla_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time in stage and SLA breach counts per month and open state."""
    return case_reports.stage_sla_report(read_table(spark, data_dir, "case_events"))


def case_transition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid state transitions in the case events."""
    return case_reports.transition_audit(read_table(spark, data_dir, "case_events"))


def case_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue cases at the end of each day."""
    return case_reports.daily_backlog(_read_aggregated_cases(spark, data_dir))


def feedback_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reviewer confirmation rate per alert score decile."""
    return case_reports.feedback_by_decile(case_log(spark, data_dir))


def escalation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's predicted escalation probability alongside the heuristic baseline."""
    output = create_scratch_folder(spark, "cases")
    jobs.model_escalation(spark, table_path(data_dir, "case_events"), output)
    return read_dataset(
        spark, f"{output}/{jobs.ESCALATION_SCORES}", jobs.ESCALATION_PROBABILITIES
    )


def compliance_referral_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the referral job and return each escalated case's referral with its evidence metrics."""
    output = create_scratch_folder(spark, "referrals")
    trades_path = table_path(data_dir, "booked_trades")
    refer_cases(spark, table_path(data_dir, "case_events"), trades_path, output)
    return reports.REFERRALS.read(spark, output)
