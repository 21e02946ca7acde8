"""Batch jobs for the executive dashboard's chart series and KPIs."""

from pyspark.sql import DataFrame, SparkSession

from tallydesk.operators.dashboard import chart_series, extract_kpis
from tallydesk.operators.rows import figures
from tallydesk.plans.job import Metrics, batch_job
from tallydesk.schemas import CHART_SERIES
from tallydesk.sources import reports
from tallydesk.sources.metrics import read_metrics

SERIES = "chart_series"

_INPUTS = (reports.VARIANCE, reports.TAX_STAGING, reports.CASE_LOG, reports.CASE_FUNNEL)


@batch_job
def build_chart_series(spark: SparkSession, folder: str) -> Metrics:
    """Aggregate the finance, tax and case reports in ``folder`` into the dashboard's chart series.

    Writes ``chart_series`` to the same folder as JSON Lines, one point per line. Fails before
    writing anything if a report is missing, is incomplete or lacks a required column.
    """
    series = chart_series(*(report.read(spark, folder) for report in _INPUTS))
    series.write.mode("overwrite").json(f"{folder}/{SERIES}", ignoreNullFields=False)
    return {"points": read_chart_series(spark, folder).count()}


@batch_job
def report_kpis(spark: SparkSession, folder: str) -> Metrics:
    """Report the executive KPIs from the metrics document saved in ``folder``."""
    return figures(extract_kpis(read_metrics(spark, folder)))


def read_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Read the chart series that :func:`build_chart_series` wrote to ``folder``."""
    return spark.read.schema(CHART_SERIES).json(f"{folder}/{SERIES}", mode="FAILFAST")
