"""End-to-end queries on the desk close, its metrics and the dashboard."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallydesk.operators.alerts import flag_anomalies
from tallydesk.operators.dashboard import build_kpi_series, extract_kpis
from tallydesk.operators.restatement import compare_monthly_metrics
from tallydesk.operators.rows import figures
from tallydesk.plans import dashboard
from tallydesk.plans.cases import log_cases, compute_workflow_metrics
from tallydesk.plans.close import close_desk
from tallydesk.plans.finance import report_flash
from tallydesk.plans.recovery import recover_exceptions, read_monthly_metrics
from tallydesk.plans.surveillance import evaluate
from tallydesk.plans.tax import stage_tax
from tallydesk.queries.cases import case_log
from tallydesk.queries.feeds import export_feeds
from tallydesk.queries.finance import finance_summary
from tallydesk.queries.loading import quality_report, generate_table_name
from tallydesk.queries.tax import tax_summary
from tallydesk.session import run_in_parallel
from tallydesk.sources import reports
from tallydesk.sources.metrics import read_metrics, write_metrics
from tallydesk.sources.scratch import materialize, create_scratch_folder
from tallydesk.sources.tables import read_table, table_path


def _run_full_close(
    spark: SparkSession, data_dir: str, events_path: str | None = None
) -> str:
    """Run a full close from the raw feeds and return its output directory."""
    output = create_scratch_folder(spark, "close")
    close_desk(
        spark,
        *export_feeds(spark, data_dir),
        output,
        asset_classes=table_path(data_dir, "asset_classes"),
        roster=table_path(data_dir, "reviewers"),
        events=events_path,
        table_name=generate_table_name(),
    )
    return output


def desk_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full close from the raw feeds and return its metrics as a single flattened row."""
    metrics_df = read_metrics(spark, _run_full_close(spark, data_dir)).select(
        "etl.*", "fpna.*", "tax.*", "aml.*", "workflow.total_cases_opened"
    )
    return metrics_df.drop("true_positives")


def close_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full close with the case events and return its chart series and KPIs."""
    output = _run_full_close(spark, data_dir, table_path(data_dir, "case_events"))
    chart_series_df = dashboard.read_chart_series(spark, output)
    return chart_series_df.unionByName(build_kpi_series(read_metrics(spark, output)))


def exception_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly close metrics before and after recovering exceptions with added layouts."""
    output = _run_full_close(spark, data_dir)
    before_df = materialize(read_monthly_metrics(spark, output))
    recover_exceptions(spark, table_path(data_dir, "broker_layouts"), output)
    return compare_monthly_metrics(before_df, read_monthly_metrics(spark, output))


def desk_close_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a close after the ETL stage, resume it and return the tax staging report."""
    ledger_path, broker_path = export_feeds(spark, data_dir)
    output = create_scratch_folder(spark, "close")
    run_close = partial(
        close_desk,
        spark,
        ledger_path,
        broker_path,
        output,
        asset_classes=table_path(data_dir, "asset_classes"),
        table_name=generate_table_name(),
    )
    run_close(stages=("extract", "etl"))
    run_close(stages=("extract", "etl", "fpna", "tax"), resume=True)
    return reports.TAX_STAGING.read(spark, output)


def dashboard_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's chart series from the saved finance, tax and case reports."""
    output = create_scratch_folder(spark, "reports")
    trades_path = table_path(data_dir, "booked_trades")
    run_in_parallel(
        spark,
        lambda: stage_tax(spark, trades_path, output),
        lambda: report_flash(
            spark, trades_path, output, table_path(data_dir, "asset_classes")
        ),
        lambda: log_cases(spark, table_path(data_dir, "case_events"), output),
    )
    dashboard.build_chart_series(spark, output)
    return dashboard.read_chart_series(spark, output)


def kpi_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a metrics document covering all five stages and extract the executive KPIs from it."""
    metric_fns = {
        "etl": lambda: figures(quality_report(spark, data_dir)),
        "fpna": lambda: figures(finance_summary(spark, data_dir)),
        "tax": lambda: figures(tax_summary(spark, data_dir)),
        "aml": lambda: evaluate(
            flag_anomalies(read_table(spark, data_dir, "screened_events"))
        ),
        "workflow": lambda: compute_workflow_metrics(case_log(spark, data_dir)),
    }
    output = create_scratch_folder(spark, "metrics")
    write_metrics(
        spark,
        dict(zip(metric_fns, run_in_parallel(spark, *metric_fns.values()))),
        output,
    )
    return extract_kpis(read_metrics(spark, output))
