"""Queries on trading volume, budgets and variances."""

from pyspark.sql import DataFrame, SparkSession

from tallydesk.operators import extraction, fees, finance, quality, sketches
from tallydesk.plans.brokers import score_brokers
from tallydesk.plans.finance import report_flash
from tallydesk.queries.feeds import read_for_parsing, read_parsed_feeds
from tallydesk.sources import reports
from tallydesk.sources.scratch import create_scratch_folder
from tallydesk.sources.tables import read_table, table_path


def _read_classified_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    trades_df = read_table(spark, data_dir, "booked_trades")
    return finance.with_asset_class(
        trades_df, read_table(spark, data_dir, "asset_classes")
    )


def finance_flash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the finance job and return the variance report it writes."""
    output = create_scratch_folder(spark, "finance")
    asset_classes_path = table_path(data_dir, "asset_classes")
    report_flash(
        spark, table_path(data_dir, "booked_trades"), output, asset_classes_path
    )
    return reports.VARIANCE.read(spark, output)


def missed_plan_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flagged monthly variances per asset class from the raw feeds in one query plan."""
    trades_df = quality.clean(
        extraction.select_normalized_trades(read_parsed_feeds(spark, data_dir))
    )
    classified_df = finance.with_asset_class(
        trades_df, read_table(spark, data_dir, "asset_classes")
    )
    return finance.select_flagged_variances(
        finance.build_variance_report(classified_df)
    )


def daily_flash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily results per asset class, with month-to-date totals."""
    return finance.build_daily_flash(_read_classified_trades(spark, data_dir))


def finance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the variance report in a single row."""
    return finance.summarize_variance(
        finance.build_variance_report(_read_classified_trades(spark, data_dir))
    )


def plan_feed_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly volume against the planning system's budgets."""
    plan_lines_df = read_table(spark, data_dir, "plan_lines")
    return finance.compute_plan_variance(
        _read_classified_trades(spark, data_dir), plan_lines_df
    )


def variance_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each flagged variance by symbol."""
    return finance.compute_variance_drivers(_read_classified_trades(spark, data_dir))


def flash_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of late-arriving trades on the originally reported monthly volumes."""
    return finance.compute_flash_restatement(_read_classified_trades(spark, data_dir))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of volume per asset class using a linear trend."""
    return finance.forecast_volume(
        finance.build_monthly_flash(_read_classified_trades(spark, data_dir))
    )


def ticket_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of trade value per month and asset class."""
    return sketches.estimate_ticket_quantiles(_read_classified_trades(spark, data_dir))


def active_parties_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct client and counterparty counts per month and asset class, with totals."""
    return sketches.estimate_active_parties(_read_classified_trades(spark, data_dir))


def network_fee_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize on-chain gas fees per month and chain, relative to transaction volume."""
    return fees.summarize_network_fees(
        read_for_parsing(spark, data_dir, "ledger_events")
    )


def broker_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scorecard job and return the monthly broker scorecard it writes."""
    output = create_scratch_folder(spark, "brokers")
    score_brokers(spark, table_path(data_dir, "booked_trades"), output)
    return reports.BROKER_SCORECARD.read(spark, output)
