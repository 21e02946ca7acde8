"""Streaming finance reports: the revisable monthly flash and the immutable daily flash."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallydesk.operators import finance
from tallydesk.operators.finance import (
    MONTH_AND_CLASS,
    DEFAULT_BUDGET_POLICY,
    BudgetPolicy,
)
from tallydesk.operators.rows import union_by_name
from tallydesk.schemas import (
    BOOKED_TRADES,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    VARIANCE_REPORT,
    record,
)
from tallydesk.session import run_in_parallel
from tallydesk.sources.batch_tables import AppendTable
from tallydesk.sources.bucketed_table import BucketedTable, Upsert
from tallydesk.sources.tables import read_asset_classes, stream_dataset
from tallydesk.streaming.job import StreamJob, UpsertJob

DAILY_FLASH = record(
    trade_date=DATE,
    asset_class=STRING,
    gross_volume_usd=DOUBLE,
    net_flow_usd=DOUBLE,
    trade_count=LONG,
)

_OPEN_DAYS = record(DAILY_FLASH, clock=TIMESTAMP)
_DAILY_FLASH_KEY = ("trade_date", "asset_class")


class FlashVariance(UpsertJob):
    """Maintains the monthly flash report with its budgets and variance flags.

    Spark holds the monthly totals as aggregation state. There is no watermark, because late trades
    must always be counted. The state stays small without one: one row per month and asset class.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        asset_classes: str | None = None,
        policy: BudgetPolicy = DEFAULT_BUDGET_POLICY,
    ):
        super().__init__(spark, output, state_partitions=2)
        self._asset_classes = asset_classes
        self._policy = policy
        path = f"{output}/live_variance"
        self.report = BucketedTable(spark, path, VARIANCE_REPORT, MONTH_AND_CLASS)
        self.tables = [self.report]

    def stream(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        trades = stream_dataset(reader, input_dir, BOOKED_TRADES)
        security_master = read_asset_classes(self.spark, self._asset_classes)
        return finance.build_monthly_flash(
            finance.with_asset_class(trades, security_master)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        budgeted = finance.with_trailing_budget(batch, self._policy)
        current_report = finance.with_variance(budgeted, self._policy).to(
            VARIANCE_REPORT
        )
        super().process(current_report.subtract(self.report.read()), batch_id)

    def upserts(self, batch: DataFrame, batch_id: int) -> list[Upsert]:
        return [Upsert(self.report, batch)]

    def table(self) -> DataFrame:
        return self.report.read()


class DailyClose(StreamJob):
    """Reports each day once, after its grace period, and routes late trades to ``late_trades``.

    The ``clock`` column is the maximum ``received_at`` seen. A Spark watermark cannot replace it,
    because days are derived from ``event_time``. Each batch therefore persists the open days'
    totals with the clock. Reports are never revised, so an on-time trade that reaches the job
    after its day was reported is also treated as late.
    """

    # Backlog files may be out of arrival order, so splitting them into batches could close a day early.
    max_batch_bytes = None

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        asset_classes: str | None = None,
        grace: timedelta = timedelta(hours=48),
    ):
        super().__init__(spark, output)
        self._asset_classes = asset_classes
        self._grace = grace
        # Micro-batches use even step numbers; the odd step after each is reserved for a manual close.
        self.report = AppendTable(
            spark, f"{output}/daily_flash", DAILY_FLASH, unit="step"
        )
        self._days = AppendTable(spark, f"{output}/open_days", _OPEN_DAYS, unit="step")
        self.late_trades = AppendTable(spark, f"{output}/late_trades", BOOKED_TRADES)

    def _deadline(self) -> Column:
        return F.col("trade_date").cast(TIMESTAMP) + F.lit(
            timedelta(days=1) + self._grace
        )

    def stream(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        trades = stream_dataset(reader, input_dir, BOOKED_TRADES)
        return trades.withColumn("trade_date", F.to_date("event_time"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        step, deadline = 2 * batch_id, self._deadline()
        previous_totals = self._days.read_latest(before=step)
        clock = F.lit(previous_totals.agg(F.max("clock").cast(STRING)).first()[0]).cast(
            TIMESTAMP
        )
        is_on_time = F.greatest("received_at", clock) < deadline

        classified = finance.with_asset_class(
            batch, read_asset_classes(self.spark, self._asset_classes)
        )
        batch_totals = classified.groupBy(
            *_DAILY_FLASH_KEY, is_on_time.alias("counts")
        ).agg(*finance.flow_aggregates(), F.max("received_at").alias("clock"))
        # Late trades and closed days collapse into one null-key group, used only to carry the clock.
        daily_totals = (
            union_by_name(
                previous_totals.withColumn("counts", clock < deadline), batch_totals
            )
            .groupBy(
                *(
                    F.when(F.col("counts"), F.col(key)).alias(key)
                    for key in _DAILY_FLASH_KEY
                )
            )
            .agg(
                *(F.sum(c).alias(c) for c in DAILY_FLASH.names[2:]),
                F.max("clock").alias("clock"),
            )
            .withColumn("clock", F.max("clock").over(Window.partitionBy()))
        )
        run_in_parallel(
            self.spark,
            lambda: self._advance(daily_totals, step),
            lambda: self.late_trades.write(batch.filter(~is_on_time), batch_id),
        )

    def _advance(self, daily_totals: DataFrame, step: int) -> None:
        """Persist the totals with the updated clock and report days that have reached their deadline."""
        saved_totals = self._days.write(daily_totals, step)
        self.report.write(saved_totals.filter(self._deadline() <= F.col("clock")), step)

    def close_open_days(self) -> None:
        """Report all open days, e.g. at the end of a feed. The job must be caught up and stopped."""
        batch_steps = [step for step in self.report.batches() if step % 2 == 0]
        if batch_steps:
            daily_totals = self._days.read_batches(batch_steps[-1:])
            open_trade_date = F.when(
                F.col("clock") < self._deadline(), F.col("trade_date")
            )
            last_deadline = F.max(self._deadline()).over(Window.partitionBy())
            column_updates = {
                "trade_date": open_trade_date,
                "clock": F.greatest("clock", last_deadline),
            }
            self._advance(daily_totals.withColumns(column_updates), batch_steps[-1] + 1)

    def table(self) -> DataFrame:
        return self.report.read()
