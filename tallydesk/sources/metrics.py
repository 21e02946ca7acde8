"""Read and write the metrics document, a JSON file with the five stage summaries of a close."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import MapType

from tallydesk.schemas import DOUBLE, LONG, STRING, record
from tallydesk.sources import storage
from tallydesk.sources.reports import ReportError

METRICS_FILE = "metrics.json"

METRICS = record(
    etl=record(
        rows_ingested=LONG,
        duplicate_rows_dropped=LONG,
        rows_rejected=LONG,
        rows_loaded=LONG,
        pass_rate=DOUBLE,
    ),
    fpna=record(
        months_covered=LONG,
        classes_covered=LONG,
        total_gross_volume_usd=DOUBLE,
        rows_flagged=LONG,
        share_flagged=DOUBLE,
    ),
    tax=record(
        clients_processed=LONG,
        realized_lots=LONG,
        wash_sale_flagged_lots=LONG,
        total_net_gain_loss_usd=DOUBLE,
        total_tax_liability_usd=DOUBLE,
        total_disallowed_loss_usd=DOUBLE,
    ),
    aml=record(
        n_known_anomalies=LONG,
        n_flagged=LONG,
        true_positives=LONG,
        alert_precision=DOUBLE,
        alert_recall=DOUBLE,
        alert_f1=DOUBLE,
        roc_auc=DOUBLE,
    ),
    workflow=record(
        total_cases_opened=LONG,
        escalated=LONG,
        cleared=LONG,
        still_open=LONG,
        sla_breaches=LONG,
        avg_cycle_time_hours=DOUBLE,
        reviewer_caseload=MapType(STRING, LONG),
    ),
)


def _require_sections(document: Mapping[str, Any]) -> None:
    missing = [
        name for name in METRICS.names if not isinstance(document.get(name), Mapping)
    ]
    if missing:
        raise ReportError(
            f"The metrics document lacks the sections {', '.join(missing)}."
        )


def write_metrics(
    spark: SparkSession, sections: Mapping[str, Any], folder: str
) -> None:
    """Overwrite the metrics document in ``folder``."""
    _require_sections(sections)
    storage.write_json(spark, f"{folder}/{METRICS_FILE}", sections)


def update_sections(
    spark: SparkSession, sections: Mapping[str, Any], folder: str
) -> None:
    """Replace the given sections of the metrics document in ``folder`` if a complete one exists."""
    if document := storage.read_json(spark, f"{folder}/{METRICS_FILE}"):
        write_metrics(spark, {**document, **sections}, folder)


def invalidate_metrics(spark: SparkSession, folder: str) -> None:
    """Mark an existing document as incomplete before the reports it summarizes are overwritten."""
    if storage.exists(spark, f"{folder}/{METRICS_FILE}"):
        storage.write_json(spark, f"{folder}/{METRICS_FILE}", None)


def read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Read the metrics document in ``folder`` as one row with a struct per section."""
    path = f"{folder}/{METRICS_FILE}"
    document = storage.read_json(spark, path)
    if document is None:
        raise ReportError(f"The metrics document is missing or unfinished in {folder}.")
    _require_sections(document)
    return spark.read.schema(METRICS).json(path, multiLine=True, mode="FAILFAST")
