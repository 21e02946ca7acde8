"""The desk close pipeline, which builds every report and the metrics document from both raw feeds."""

from collections.abc import Callable, Collection
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import SparkSession

from tallydesk.operators.alerts import CONTAMINATION
from tallydesk.operators.cases import STANDARD_SERVICE_LEVELS, ServiceLevels
from tallydesk.operators.finance import DEFAULT_BUDGET_POLICY, BudgetPolicy
from tallydesk.operators.forest import DEFAULT_FOREST_SETTINGS, ForestSettings
from tallydesk.operators.tax import DEFAULT_TAX_RULES, TaxRules
from tallydesk.plans import cases, dashboard, extract, finance, load, surveillance, tax
from tallydesk.plans.job import Metrics, batch_job
from tallydesk.session import run_in_parallel
from tallydesk.sources import reports, storage
from tallydesk.sources.ledger_csv import STANDARD_FORMAT, LedgerFormat
from tallydesk.sources.metrics import (
    METRICS,
    METRICS_FILE,
    invalidate_metrics,
    write_metrics,
)
from tallydesk.sources.tables import CATALOG_PREFIX

# Maps each stage to its upstream stage. Every stage but the first also names a metrics section.
STAGE_DEPENDENCIES = {
    "extract": None,
    "etl": "extract",
    "fpna": "etl",
    "tax": "etl",
    "aml": "etl",
    "workflow": "aml",
}


class StageCheckpoint:
    """Tracks the completed stages of a close, persisted under ``_progress``.

    A stage is checkpointed only after all its output is committed. Checkpoints include the run ID,
    so a new run never reuses those of an earlier run.
    """

    def __init__(
        self, spark: SparkSession, output: str, inputs: dict[str, Any], resume: bool
    ):
        self._spark = spark
        self._folder = f"{output}/_progress"
        run_metadata = (
            storage.read_json(spark, f"{self._folder}/run.json") if resume else None
        )
        if run_metadata is None:
            run_metadata = {"id": uuid4().hex, "inputs": inputs}
            storage.write_json(spark, f"{self._folder}/run.json", run_metadata)
        elif run_metadata["inputs"] != inputs:
            raise ValueError(
                f"The close in {output} was started with {run_metadata['inputs']}."
            )
        self.run_id = run_metadata["id"]
        self.inputs = inputs

    @classmethod
    def of_finished_close(cls, spark: SparkSession, output: str) -> Self:
        """Load the checkpoint of the finished close in ``output``, or raise ``ReportError``."""
        run_metadata = storage.read_json(spark, f"{output}/_progress/run.json")
        if not run_metadata or not storage.read_json(spark, f"{output}/{METRICS_FILE}"):
            raise reports.ReportError(f"There is no finished close in {output}.")
        return cls(spark, output, run_metadata["inputs"], resume=True)

    def figures(self, stage: str) -> Metrics | None:
        """Return a stage's metrics, or None if it has not completed in this run."""
        state = storage.read_json(self._spark, f"{self._folder}/{stage}.json")
        return state["figures"] if state and state["run"] == self.run_id else None

    def complete(self, stage: str, job: Callable[[], Metrics]) -> None:
        """Run and checkpoint a stage's job, unless it has already completed in this run."""
        if self.figures(stage) is not None:
            return
        if (
            STAGE_DEPENDENCIES[stage]
            and self.figures(STAGE_DEPENDENCIES[stage]) is None
        ):
            raise ValueError(
                f"Stage {stage} needs stage {STAGE_DEPENDENCIES[stage]} to be complete."
            )
        self.record(stage, job())

    def record(self, stage: str, metrics: Metrics) -> None:
        """Mark a stage as complete and save its metrics."""
        state = {"run": self.run_id, "figures": metrics}
        storage.write_json(self._spark, f"{self._folder}/{stage}.json", state)


@batch_job
def close_desk(
    spark: SparkSession,
    ledger: str,
    broker: str,
    output: str,
    asset_classes: str | None = None,
    roster: str | None = None,
    events: str | None = None,
    table_name: str = load.TRANSACTIONS_TABLE,
    ledger_format: LedgerFormat = STANDARD_FORMAT,
    policy: BudgetPolicy = DEFAULT_BUDGET_POLICY,
    rules: TaxRules = DEFAULT_TAX_RULES,
    contamination: float = CONTAMINATION,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    levels: ServiceLevels = STANDARD_SERVICE_LEVELS,
    stages: Collection[str] = tuple(STAGE_DEPENDENCIES),
    resume: bool = False,
) -> Metrics:
    """Run the close from the raw feeds to the finance, tax, alert and case reports.

    Writes the output of every job it runs and, once all stages are complete, ``metrics.json``.
    The case log is built from ``events``, the case system's history, followed by the dashboard's
    chart series. Without a history, the log contains the newly opened cases, all still open.

    By default a rerun overwrites everything. With ``resume`` it continues the folder's last run,
    regardless of how it stopped, and skips completed stages. ``stages`` selects the stages to run.
    """
    if unknown_stages := set(stages) - set(STAGE_DEPENDENCIES):
        raise ValueError(
            f"Unknown stages {sorted(unknown_stages)}; there are {list(STAGE_DEPENDENCIES)}."
        )
    inputs = {
        "ledger": ledger,
        "broker": broker,
        "asset_classes": asset_classes,
        "roster": roster,
        "events": events,
        "table_name": table_name,
        "parameters": repr((policy, rules, contamination, settings, levels)),
    }
    checkpoint = StageCheckpoint(spark, output, inputs, resume)
    trades_table = f"{CATALOG_PREFIX}{table_name}"
    normalized_path = f"{output}/{extract.NORMALIZED}"
    labels_path = f"{output}/{extract.LABELS}"

    def open_and_log_cases() -> Metrics:
        cases.open_cases(spark, output, output, roster, levels)
        return cases.log_cases(
            spark, events or f"{output}/{cases.FIRST_STEPS}", output, levels
        )

    jobs = {
        "extract": lambda: extract.extract_feeds(
            spark, ledger, broker, output, ledger_format
        ),
        "etl": lambda: load.clean_and_load(spark, normalized_path, output, table_name),
        "fpna": lambda: finance.report_flash(
            spark, trades_table, output, asset_classes, policy
        ),
        "tax": lambda: tax.stage_tax(spark, trades_table, output, rules),
        "aml": lambda: surveillance.detect_anomalies(
            spark, trades_table, output, labels_path, contamination, settings
        ),
        "workflow": open_and_log_cases,
    }

    def run_stages(*stage_names: str) -> None:
        for stage in stage_names:
            if stage in stages:
                checkpoint.complete(stage, jobs[stage])

    if any(checkpoint.figures(stage) is None for stage in STAGE_DEPENDENCIES):
        invalidate_metrics(spark, output)
        reports.invalidate_report(spark, f"{output}/{dashboard.SERIES}")
    if checkpoint.figures("workflow") is None:
        for report in (reports.CASE_LOG, reports.CASE_FUNNEL):
            reports.invalidate_report(spark, report.path(output))
    if checkpoint.figures("etl") is not None:
        # Re-register the table: its catalog entry may not have outlived the session that loaded it.
        load.transactions(spark, output, table_name).publish()
    run_stages("extract", "etl")
    run_in_parallel(
        spark,
        lambda: run_stages("aml", "workflow"),
        lambda: run_stages("tax"),
        lambda: run_stages("fpna"),
    )

    stage_metrics = {
        stage: metrics
        for stage in STAGE_DEPENDENCIES
        if (metrics := checkpoint.figures(stage)) is not None
    }
    # Resuming a finished close must not overwrite case outcomes logged since it finished.
    if len(stage_metrics) == len(STAGE_DEPENDENCIES) and not storage.read_json(
        spark, f"{output}/{METRICS_FILE}"
    ):
        if events:
            dashboard.build_chart_series(spark, output)
        write_metrics(
            spark,
            {section: stage_metrics[section] for section in METRICS.names},
            output,
        )
    return stage_metrics


@batch_job
def refresh_cases(
    spark: SparkSession,
    events: str,
    output: str,
    levels: ServiceLevels = STANDARD_SERVICE_LEVELS,
) -> Metrics:
    """Update a finished close with a newer case history.

    Overwrites the case log, the funnel, the chart series and the workflow section of the metrics
    document. The results match those of a full close run with the same history.
    """
    if not storage.read_json(spark, f"{output}/{METRICS_FILE}"):
        raise reports.ReportError(f"There is no finished close in {output}.")
    workflow_metrics = cases.log_cases(spark, events, output, levels)
    return {**workflow_metrics, **dashboard.build_chart_series(spark, output)}
