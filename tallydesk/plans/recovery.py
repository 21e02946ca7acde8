"""Recover trades from a completed close's exceptions using new layouts, and restate its reports.

Every step is idempotent, and matched lines are removed from the exception queue last, so an
interrupted recovery can be completed by rerunning it.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydesk.operators import extraction, quality
from tallydesk.operators.finance import DEFAULT_BUDGET_POLICY, BudgetPolicy
from tallydesk.operators.restatement import compute_monthly_metrics
from tallydesk.operators.rows import figures
from tallydesk.operators.tax import DEFAULT_TAX_RULES, TaxRules
from tallydesk.plans import dashboard, extract, finance, load, tax
from tallydesk.plans.close import StageCheckpoint
from tallydesk.plans.job import Metrics, batch_job
from tallydesk.schemas import EXCEPTIONS, NORMALIZED_TRADES, REJECTS, STAGED_TRADES
from tallydesk.session import run_in_parallel
from tallydesk.sources import reports, storage
from tallydesk.sources.metrics import update_sections
from tallydesk.sources.monthly_table import MonthlyTable
from tallydesk.sources.tables import read_dataset, write_dataset

_STAGING = "_recovery"


@batch_job
def recover_exceptions(
    spark: SparkSession,
    layouts: str,
    output: str,
    policy: BudgetPolicy = DEFAULT_BUDGET_POLICY,
    rules: TaxRules = DEFAULT_TAX_RULES,
) -> Metrics:
    """Reparse a completed close's exception queue with new layouts and load the recovered trades.

    The feeds are not reread. Valid trades are merged into ``transactions``, invalid ones go to
    ``rejects``, and their lines move from ``exceptions`` to ``normalized``. The finance and tax
    reports, any chart series and their sections of ``metrics.json`` are restated as if the close
    had run with these layouts. Alerts and cases depend only on the ledger and are unchanged.
    ``policy`` and ``rules`` must match the original close. If no line matches, nothing is written.
    """
    checkpoint = StageCheckpoint.of_finished_close(spark, output)
    if not all(
        repr(settings) in checkpoint.inputs["parameters"]
        for settings in (policy, rules)
    ):
        raise ValueError(
            f"The close in {output} ran with {checkpoint.inputs['parameters']}."
        )
    _replace_queue_if_staged(spark, output, checkpoint.run_id)
    queue = read_dataset(spark, f"{output}/{extract.EXCEPTION_QUEUE}", EXCEPTIONS)
    retry = extract.RetryResult.of(queue, layouts)
    retry_metrics = retry.figures()
    if not retry_metrics["recovered_lines"]:
        return {**retry_metrics, "booked": 0, "rejected": 0}

    table = load.transactions(spark, output, checkpoint.inputs["table_name"])
    load_counts = _book(
        extraction.select_normalized_trades(retry.triaged), table, output
    )
    asset_classes = checkpoint.inputs["asset_classes"]
    restatement_tasks = {
        "etl": lambda: _recompute_quality_metrics(
            spark, output, checkpoint.figures("etl")
        ),
        "fpna": lambda: finance.report_flash(
            spark, table.path, output, asset_classes, policy
        ),
        "tax": lambda: tax.stage_tax(spark, table.path, output, rules),
    }
    metrics_by_stage = dict(
        zip(
            restatement_tasks,
            run_in_parallel(spark, *restatement_tasks.values()),
            strict=True,
        )
    )
    if reports.is_current(spark, f"{output}/{dashboard.SERIES}"):
        dashboard.build_chart_series(spark, output)
    for stage, stage_metrics in metrics_by_stage.items():
        checkpoint.record(stage, stage_metrics)
    update_sections(spark, metrics_by_stage, output)
    _replace_queue(retry.remaining, output, checkpoint.run_id)
    return {**retry_metrics, **load_counts}


def read_monthly_metrics(
    spark: SparkSession, output: str, rules: TaxRules = DEFAULT_TAX_RULES
) -> DataFrame:
    """Compute monthly metrics from the current transactions table and reports in ``output``."""
    variance = reports.VARIANCE.read(spark, output)
    lots = reports.LOT_DETAIL.read(spark, output)
    return compute_monthly_metrics(
        load.transactions(spark, output).read(), variance, lots, rules
    )


def _book(trades: DataFrame, table: MonthlyTable, output: str) -> Metrics:
    """Idempotently write recovered trades to ``normalized`` and either the table or ``rejects``."""
    events = trades.to(STAGED_TRADES).withColumn("is_valid", quality.is_valid())
    valid_df = quality.select_accepted(events)
    invalid_df = quality.select_rejected(events)
    merge, rejected_count, *_ = run_in_parallel(
        table.spark,
        lambda: table.merge(
            f"recovery-{uuid4().hex}", valid_df, quality.latest_first_sort_key()
        ),
        invalid_df.count,
        lambda: _append_missing_events(
            trades, f"{output}/{extract.NORMALIZED}", NORMALIZED_TRADES
        ),
        lambda: _append_missing_events(
            invalid_df, f"{output}/{load.QUARANTINE}", REJECTS
        ),
    )
    return {"booked": merge.inserted + merge.ignored, "rejected": rejected_count}


def _append_missing_events(events: DataFrame, path: str, schema: StructType) -> None:
    # Prefilter existing events with a semi join to keep the shuffle small if few were recovered.
    join_keys = list(quality.EVENT_KEY)
    existing_df = read_dataset(events.sparkSession, path, schema).join(
        events, join_keys, "left_semi"
    )
    events.join(existing_df, join_keys, "left_anti").to(schema).write.parquet(
        path, mode="append"
    )


def _recompute_quality_metrics(
    spark: SparkSession, output: str, closed: Metrics
) -> Metrics:
    """Recompute quality metrics from the stored datasets so that reruns do not double-count.

    Every recovered line has a unique ID, so the original close's duplicate count still applies.
    """
    normalized_df = read_dataset(
        spark, f"{output}/{extract.NORMALIZED}", NORMALIZED_TRADES
    )
    rejected_count = F.lit(
        read_dataset(spark, f"{output}/{load.QUARANTINE}", REJECTS).count()
    )
    loaded_count = F.count("*") - closed["duplicate_rows_dropped"] - rejected_count
    return figures(
        normalized_df.agg(
            *quality.quality_metric_columns(F.count("*"), rejected_count, loaded_count)
        )
    )


def _replace_queue(remaining: DataFrame, output: str, run_id: str) -> None:
    """Overwrite the exception queue via staging, since it holds the only copy of its records."""
    spark = remaining.sparkSession
    staging_name = f"queue-{uuid4().hex}"
    remaining.write.parquet(f"{output}/{_STAGING}/{staging_name}")
    storage.write_json(
        spark,
        f"{output}/{_STAGING}/staged.json",
        {"run": run_id, "queue": staging_name},
    )
    _replace_queue_if_staged(spark, output, run_id)
    file_system, staging_path = storage.resolve_path(
        spark, f"{output}/{_STAGING}/{staging_name}"
    )
    file_system.delete(staging_path, True)


def _replace_queue_if_staged(spark: SparkSession, output: str, run_id: str) -> None:
    marker = storage.read_json(spark, f"{output}/{_STAGING}/staged.json")
    if marker and marker["run"] == run_id:
        remaining_df = read_dataset(
            spark, f"{output}/{_STAGING}/{marker['queue']}", EXCEPTIONS
        )
        write_dataset(remaining_df, f"{output}/{extract.EXCEPTION_QUEUE}")
        storage.write_json(spark, f"{output}/{_STAGING}/staged.json", None)
