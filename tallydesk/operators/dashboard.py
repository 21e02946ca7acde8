"""Chart series and KPIs for the executive dashboard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.operators.case_reports import cases_per_reviewer
from tallydesk.operators.rows import union_by_name
from tallydesk.schemas import CHART_SERIES

KPIS = (
    "etl.rows_ingested",
    "etl.pass_rate",
    "fpna.total_gross_volume_usd",
    "tax.total_tax_liability_usd",
    "aml.n_flagged",
    "aml.roc_auc",
    "workflow.escalated",
)

# Fields of the metrics document shown alongside the charts, in display order.
KPI_SERIES = (
    "etl.rows_ingested",
    "etl.pass_rate",
    "fpna.total_gross_volume_usd",
    "tax.total_tax_liability_usd",
    "workflow.escalated",
    "workflow.cleared",
    "workflow.still_open",
    "workflow.sla_breaches",
    "workflow.avg_cycle_time_hours",
)


def _build_series_points(
    df: DataFrame,
    series: str,
    label_col: str,
    amount_col: str,
    places: int = 0,
    by: Column | None = None,
) -> DataFrame:
    """Build the data points for one series. Points are displayed in order of ``by``, then label."""
    return df.select(
        F.lit(series).alias("series"),
        F.col(label_col).alias("label"),
        F.bround(F.col(amount_col).cast("double"), places).alias("amount"),
        (F.lit(0) if by is None else by).cast("double").alias("position"),
    )


def chart_series(
    variance: DataFrame, tax_staging: DataFrame, case_log: DataFrame, funnel: DataFrame
) -> DataFrame:
    """Aggregate the variance, tax and case reports into one row per chart data point."""
    monthly_volume = variance.groupBy("trade_month").agg(
        F.sum("gross_volume_usd").alias("gross"),
        F.sum("budget_gross_volume_usd").alias("budget"),
    )
    variance_by_class = variance.groupBy("asset_class").agg(
        (F.avg("variance_pct") * 100).alias("percent")
    )
    tax_by_period = tax_staging.groupBy("holding_period").agg(
        F.sum("est_tax_liability_usd").alias("tax")
    )
    caseloads = cases_per_reviewer(case_log)
    points = union_by_name(
        _build_series_points(monthly_volume, "gross", "trade_month", "gross"),
        _build_series_points(monthly_volume, "budget", "trade_month", "budget"),
        _build_series_points(
            variance_by_class,
            "variance",
            "asset_class",
            "percent",
            places=1,
            by=-F.col("percent"),
        ),
        _build_series_points(tax_by_period, "tax", "holding_period", "tax"),
        _build_series_points(
            funnel, "funnel", "stage", "case_count", by=F.col("stage_no")
        ),
        _build_series_points(
            caseloads, "reviewers", "reviewer", "case_count", by=-F.col("case_count")
        ),
    )
    series_window = Window.partitionBy("series").orderBy(
        F.asc_nulls_last("position"), "label"
    )
    return points.withColumn("sort_order", F.row_number().over(series_window)).to(
        CHART_SERIES
    )


def extract_kpis(metrics: DataFrame) -> DataFrame:
    """Select the KPIs from a metrics document as a single flat row."""
    return metrics.select(*KPIS)


def build_kpi_series(metrics: DataFrame) -> DataFrame:
    """Unpivot the ingestion, financial and case metrics into the ``kpi`` chart series."""
    points = [
        F.struct(
            F.lit("kpi").alias("series"),
            F.lit(metric_path.partition(".")[2]).alias("label"),
            F.col(metric_path).cast("double").alias("amount"),
            F.lit(position).alias("sort_order"),
        )
        for position, metric_path in enumerate(KPI_SERIES, start=1)
    ]
    return metrics.select(F.inline(F.array(*points)))
