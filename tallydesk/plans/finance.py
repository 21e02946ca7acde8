"""The monthly flash report."""

from pyspark.sql import SparkSession

from tallydesk.operators import finance
from tallydesk.operators.finance import DEFAULT_BUDGET_POLICY, BudgetPolicy
from tallydesk.operators.rows import figures
from tallydesk.plans.job import Metrics, batch_job
from tallydesk.sources import reports
from tallydesk.sources.tables import read_asset_classes, read_trades


@batch_job
def report_flash(
    spark: SparkSession,
    trades: str,
    output: str,
    asset_classes: str | None = None,
    policy: BudgetPolicy = DEFAULT_BUDGET_POLICY,
) -> Metrics:
    """Report each asset class's monthly results against a trailing budget.

    Writes ``flash_variance``, ordered by asset class and month.
    """
    asset_class_lookup = read_asset_classes(spark, asset_classes)
    classified_trades = finance.with_asset_class(
        read_trades(spark, trades), asset_class_lookup
    )
    report = finance.build_variance_report(classified_trades, policy)
    reports.VARIANCE.write(report.orderBy("asset_class", "trade_month"), output)
    return figures(finance.summarize_variance(reports.VARIANCE.read(spark, output)))
