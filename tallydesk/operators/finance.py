"""Flash results, budgets and budget variances per asset class.

Every report aggregates the trades first, so its windows run over one row per class and month or
day. Window size is therefore bounded by the date range, regardless of the number of trades.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallydesk.functions.numbers import safe_ratio, total
from tallydesk.functions.text import fill_null_label
from tallydesk.functions.times import month_key, month_start
from tallydesk.functions.trades import (
    cash_flow,
    is_received_after_trade_month,
    notional,
)
from tallydesk.sources.scratch import materialize

UNCLASSIFIED = "unclassified"
MONTH_AND_CLASS = ("trade_month", "asset_class")


@dataclass(frozen=True)
class BudgetPolicy:
    """Trailing budget parameters and the tolerance for flagging variances."""

    trailing_months: int = 3
    growth: float = 1.02
    tolerance: float = 0.05

    def base_window(self) -> WindowSpec:
        """Return the trailing window for the budget baseline. Months without trades are skipped."""
        by_month = Window.partitionBy("asset_class").orderBy("trade_month")
        return by_month.rowsBetween(-self.trailing_months, -1)


DEFAULT_BUDGET_POLICY = BudgetPolicy()


def with_asset_class(trades: DataFrame, asset_classes: DataFrame) -> DataFrame:
    """Add each trade's ``asset_class`` from the security master.

    There is no broadcast hint: Spark broadcasts the master if its files are small enough.
    """
    security_master = asset_classes.select("symbol", "asset_class")
    return trades.join(security_master, "symbol", "left").fillna(
        {"asset_class": UNCLASSIFIED}
    )


def flow_aggregates() -> list[Column]:
    """Return the aggregate expressions shared by all flash reports."""
    return [
        F.sum(notional()).alias("gross_volume_usd"),
        F.sum(cash_flow()).alias("net_flow_usd"),
        F.count("*").alias("trade_count"),
    ]


def aggregate_by_month(
    trades: DataFrame, keys: list[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``trade_month`` and ``keys``, formatting the month only once per group."""
    grouped = trades.groupBy(month_start("event_time").alias("trade_month"), *keys)
    return grouped.agg(*aggregates).withColumn("trade_month", month_key("trade_month"))


def build_monthly_flash(classified_trades: DataFrame) -> DataFrame:
    """Compute volume, net cash flow, trade count and mean ticket size per month and asset class."""
    flash = aggregate_by_month(classified_trades, ["asset_class"], *flow_aggregates())
    return flash.withColumn("avg_ticket_usd", F.expr("gross_volume_usd / trade_count"))


def with_trailing_budget(
    flash: DataFrame, policy: BudgetPolicy = DEFAULT_BUDGET_POLICY
) -> DataFrame:
    """Add a budget of trailing mean volume times growth; the first month uses its own volume."""
    baseline = F.coalesce(
        F.avg("gross_volume_usd").over(policy.base_window()), "gross_volume_usd"
    )
    return flash.withColumn("budget_gross_volume_usd", baseline * policy.growth)


def with_variance(
    budgeted: DataFrame, policy: BudgetPolicy = DEFAULT_BUDGET_POLICY
) -> DataFrame:
    """Add the budget variance in USD and as an absolute ratio, and flag tolerance breaches."""
    variance = F.expr("gross_volume_usd - budget_gross_volume_usd")
    variance_ratio = F.abs(F.try_divide(variance, "budget_gross_volume_usd"))
    return budgeted.withColumns(
        {
            "variance_usd": variance,
            "variance_pct": variance_ratio,
            "variance_flag": F.coalesce(
                variance_ratio > policy.tolerance, F.lit(False)
            ),
        }
    )


def build_variance_report(
    classified_trades: DataFrame, policy: BudgetPolicy = DEFAULT_BUDGET_POLICY
) -> DataFrame:
    """Compare the monthly flash with its trailing budget."""
    return with_variance(
        with_trailing_budget(build_monthly_flash(classified_trades), policy), policy
    )


def summarize_variance(report: DataFrame) -> DataFrame:
    """Aggregate the variance report into a single summary row."""
    flagged_count = F.count_if("variance_flag")
    return report.agg(
        F.count_distinct("trade_month").alias("months_covered"),
        F.count_distinct("asset_class").alias("classes_covered"),
        total("gross_volume_usd").alias("total_gross_volume_usd"),
        flagged_count.alias("rows_flagged"),
        safe_ratio(flagged_count, F.count("*")).alias("share_flagged"),
    )


def select_flagged_variances(report: DataFrame) -> DataFrame:
    """Return the flagged report rows, with ``missed`` indicating over or under budget."""
    return report.filter("variance_flag").selectExpr(
        *MONTH_AND_CLASS,
        "gross_volume_usd",
        "budget_gross_volume_usd",
        "variance_usd",
        "variance_pct",
        "IF(variance_usd > 0, 'over', 'under') AS missed",
    )


def build_daily_flash(classified_trades: DataFrame) -> DataFrame:
    """Compute daily volume, net cash flow and trade count per class, with month-to-date totals."""
    by_day = classified_trades.groupBy(
        F.to_date("event_time").alias("trade_date"), "asset_class"
    )
    mtd_window = Window.partitionBy("asset_class", month_start("trade_date")).orderBy(
        "trade_date"
    )
    return by_day.agg(*flow_aggregates()).withColumns(
        {
            "mtd_gross_usd": F.sum("gross_volume_usd").over(mtd_window),
            "mtd_net_flow_usd": F.sum("net_flow_usd").over(mtd_window),
        }
    )


def compute_plan_variance(
    classified_trades: DataFrame,
    plan_lines: DataFrame,
    policy: BudgetPolicy = DEFAULT_BUDGET_POLICY,
) -> DataFrame:
    """Compare volume with the planning system's budgets, using each book's latest revision."""
    latest_revisions = (
        plan_lines.fillna({"asset_class": UNCLASSIFIED})
        .groupBy("book_id", *MONTH_AND_CLASS)
        .agg(
            F.max_by("budget_usd", F.struct("submitted_at", "plan_line_id")).alias(
                "budget_usd"
            )
        )
    )
    budgets = latest_revisions.groupBy(*MONTH_AND_CLASS).agg(
        total("budget_usd").alias("budget_gross_volume_usd")
    )
    actuals = build_monthly_flash(classified_trades).select(
        *MONTH_AND_CLASS, "gross_volume_usd"
    )
    joined = actuals.join(budgets, list(MONTH_AND_CLASS), "full")
    gross_volume = F.coalesce("gross_volume_usd", F.lit(0.0))
    return with_variance(joined.withColumn("gross_volume_usd", gross_volume), policy)


def compute_variance_drivers(
    classified_trades: DataFrame, policy: BudgetPolicy = DEFAULT_BUDGET_POLICY
) -> DataFrame:
    """Break down the volume, budget and variance of every flagged month and class by symbol."""
    symbol_volumes = materialize(
        aggregate_by_month(
            classified_trades,
            ["asset_class", fill_null_label("symbol").alias("symbol")],
            F.sum(notional()).alias("volume"),
        )
    )
    flash = symbol_volumes.groupBy(*MONTH_AND_CLASS).agg(
        F.sum("volume").alias("gross_volume_usd")
    )
    prior_months = F.collect_list("trade_month").over(policy.base_window())
    base_months = F.when(F.size(prior_months) > 0, prior_months).otherwise(
        F.array("trade_month")
    )
    contributing_months = (
        with_variance(with_trailing_budget(flash, policy), policy)
        .withColumn("base_months", base_months)
        .filter("variance_flag")
        .selectExpr(
            *MONTH_AND_CLASS,
            "base_months",
            "explode(array_union(base_months, array(trade_month))) AS month",
        )
    )
    actual_volume = F.expr("IF(month = trade_month, volume, 0)")
    base_volume = F.expr(
        "IF(array_contains(base_months, month), volume / size(base_months), 0)"
    )
    return (
        symbol_volumes.withColumnRenamed("trade_month", "month")
        .join(contributing_months, ["month", "asset_class"])
        .groupBy(*MONTH_AND_CLASS, "symbol")
        .agg(
            F.sum(actual_volume).alias("gross_volume_usd"),
            (F.sum(base_volume) * policy.growth).alias("budget_gross_volume_usd"),
        )
        .withColumn(
            "variance_usd", F.expr("gross_volume_usd - budget_gross_volume_usd")
        )
    )


def compute_flash_restatement(classified_trades: DataFrame) -> DataFrame:
    """Compute the restatement of monthly volume caused by trades received after month end."""
    is_late = is_received_after_trade_month()
    monthly_totals = aggregate_by_month(
        classified_trades,
        ["asset_class"],
        total(F.when(~is_late, notional())).alias("reported_gross_usd"),
        F.sum(notional()).alias("restated_gross_usd"),
        F.sum(F.when(is_late, notional())).alias("late_gross_usd"),
        F.count_if(is_late).alias("late_trades"),
    )
    restatement_ratio = F.try_divide("late_gross_usd", "reported_gross_usd")
    return monthly_totals.filter("late_trades > 0").withColumn(
        "restatement_pct", restatement_ratio
    )


def forecast_volume(flash: DataFrame, horizon: int = 3) -> DataFrame:
    """Extrapolate each class's least-squares trend over ``horizon`` months, floored at zero.

    The latest month is incomplete, so it is excluded from the fit and is the first month forecast.
    """
    month_no = F.expr("12 * INT(left(trade_month, 4)) + INT(right(trade_month, 2)) - 1")
    trends = (
        flash.withColumn("month_no", month_no)
        .withColumn("current", F.max("month_no").over(Window.partitionBy()))
        .filter("month_no < current")
        .groupBy("asset_class", "current")
        .agg(
            F.regr_slope("gross_volume_usd", F.expr("month_no - current")).alias(
                "slope_usd"
            ),
            F.regr_intercept("gross_volume_usd", F.expr("month_no - current")).alias(
                "level"
            ),
            F.count("*").alias("months_fitted"),
        )
        .filter("months_fitted >= 2")
    )
    month_offset = F.explode(F.sequence(F.lit(0), F.lit(horizon - 1)))
    return trends.withColumn("ahead", month_offset).selectExpr(
        "asset_class",
        "printf('%04d-%02d', (current + ahead) DIV 12, (current + ahead) % 12 + 1)"
        " AS forecast_month",
        "greatest(level + slope_usd * ahead, 0) AS forecast_gross_usd",
        "slope_usd",
        "months_fitted",
    )
