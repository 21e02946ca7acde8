"""Streaming surveillance of ledger trades: rolling seven-day activity, anomaly scores and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallydesk.functions.times import epoch_micros, month_key
from tallydesk.operators.features import (
    ACTIVITY_WINDOW,
    select_ledger_trades,
    with_trailing_sums,
)
from tallydesk.operators.rows import union_by_name
from tallydesk.schemas import (
    BOOKED_TRADES,
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    record,
)
from tallydesk.sources.bucketed_table import BucketedTable, HistoryTable, Upsert
from tallydesk.sources.models import load_detector
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import stream_dataset
from tallydesk.streaming.job import UpsertJob

_HISTORY = record(
    event_id=STRING,
    event_time=TIMESTAMP,
    symbol=STRING,
    quantity=DOUBLE,
    price_usd=DOUBLE,
    notional_usd=DOUBLE,
    counterparty=STRING,
    week=INT,
)

COUNTERPARTY_ACTIVITY = record(
    counterparty=STRING,
    trade_count=LONG,
    peak_count_7d=LONG,
    peak_time=TIMESTAMP,
    last_time=TIMESTAMP,
    last_count_7d=LONG,
)

LIVE_SCORES = record(
    event_id=STRING,
    event_time=TIMESTAMP,
    trade_count_7d=LONG,
    raw_score=DOUBLE,
    flagged=BOOLEAN,
)
_STORED_SCORES = record(LIVE_SCORES, trade_month=STRING)


class ActivityHistory:
    """Stores the ledger trade history so rolling counts can include arbitrarily late trades."""

    def __init__(self, spark: SparkSession, path: str):
        self._trades = HistoryTable(
            spark, path, _HISTORY, key="counterparty", period="week"
        )

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Append a materialized batch and return the trades whose ``trade_count_7d`` it affects.

        The result includes an ``is_new`` flag. A new trade affects counts in its own week and the next,
        which also depend on the previous week. Only those weeks are recounted for its counterparty.
        """
        week = F.floor(F.unix_date(F.to_date("event_time")) / ACTIVITY_WINDOW.days)
        new_trades = batch.withColumn("week", week).to(_HISTORY)
        trades = union_by_name(
            new_trades.withColumn("is_new", F.lit(True)),
            self._around(new_trades, batch_id).withColumn("is_new", F.lit(False)),
        )
        self._trades.add(new_trades, batch_id)
        trades_with_counts = with_trailing_sums(
            trades, trade_count_7d=F.lit(1), new_in_window=F.col("is_new").cast(INT)
        )
        return trades_with_counts.filter("new_in_window > 0").drop(
            "new_in_window", "week"
        )

    def _around(self, new_trades: DataFrame, batch_id: int) -> DataFrame:
        """Read earlier batches' trades for the same counterparties in the same and adjacent weeks."""
        expanded_weeks = new_trades.selectExpr(
            "counterparty", "explode(sequence(week - 1, week + 1)) AS week"
        )
        lookup_keys = materialize(expanded_weeks.distinct())
        prior_trades = self._trades.read_around(lookup_keys).filter(
            F.col("batch") < batch_id
        )
        return materialize(
            prior_trades.join(lookup_keys, ["counterparty", "week"], "left_semi").to(
                _HISTORY
            )
        )


class RollingActivity(UpsertJob):
    """Maintains each counterparty's latest and peak seven-day trade counts.

    New trades can only increase counts, so the peak of the recounted trades can be merged with the
    stored peak without reading the rest of the history.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._history = ActivityHistory(spark, f"{output}/activity_history")
        path = f"{output}/counterparty_activity"
        self.activity = BucketedTable(
            spark, path, COUNTERPARTY_ACTIVITY, ["counterparty"]
        )
        self.tables = [self.activity]

    def stream(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        ledger_trades = select_ledger_trades(
            stream_dataset(reader, input_dir, BOOKED_TRADES)
        )
        trades_with_counterparty = ledger_trades.filter("counterparty IS NOT NULL")
        return trades_with_counterparty.select("event_id", "event_time", "counterparty")

    def upserts(self, batch: DataFrame, batch_id: int) -> list[Upsert]:
        affected_trades = self._history.add(batch, batch_id).selectExpr(
            "counterparty",
            "BIGINT(is_new) AS trade_count",
            "trade_count_7d AS peak_count_7d",
            "event_time AS peak_time",
            "event_time AS last_time",
            "trade_count_7d AS last_count_7d",
        )
        batch_activity = materialize(self._merged(affected_trades))
        combined = union_by_name(
            self.activity.read_matching(batch_activity), batch_activity
        )
        return [Upsert(self.activity, materialize(self._merged(combined)))]

    @staticmethod
    def _merged(activity: DataFrame) -> DataFrame:
        earliest_peak_key = F.struct("peak_count_7d", -epoch_micros(F.col("peak_time")))
        latest = F.max(F.struct("last_time", "last_count_7d"))
        return activity.groupBy("counterparty").agg(
            F.sum("trade_count").alias("trade_count"),
            F.max("peak_count_7d").alias("peak_count_7d"),
            F.max_by("peak_time", earliest_peak_key).alias("peak_time"),
            latest["last_time"].alias("last_time"),
            latest["last_count_7d"].alias("last_count_7d"),
        )

    def table(self) -> DataFrame:
        return self.activity.read()


class AlertScoring(UpsertJob):
    """Scores incoming ledger trades with a saved detector and maintains the alerts table.

    A late trade changes the rolling counts of trades whose window includes it. Those trades are
    rescored, which can raise or retract an alert.
    """

    def __init__(self, spark: SparkSession, output: str, model: str):
        super().__init__(spark, output)
        self._detector = load_detector(spark, model)
        self._history = ActivityHistory(spark, f"{output}/scoring_history")
        self.tables = self.scores, self.alerts = [
            BucketedTable(
                spark, f"{output}/{name}", _STORED_SCORES, ["event_id"], "trade_month"
            )
            for name in ("live_scores", "live_alerts")
        ]

    def stream(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return select_ledger_trades(stream_dataset(reader, input_dir, BOOKED_TRADES))

    def upserts(self, batch: DataFrame, batch_id: int) -> list[Upsert]:
        affected_trades = self._history.add(batch, batch_id)
        scored = self._detector.score(affected_trades).withColumn(
            "trade_month", month_key("event_time")
        )
        scored = materialize(scored.to(_STORED_SCORES))
        alerts_upsert = Upsert(self.alerts, scored.filter("flagged"), replacing=scored)
        return [Upsert(self.scores, scored), alerts_upsert]

    def table(self) -> DataFrame:
        return self.scores.read().to(LIVE_SCORES)
