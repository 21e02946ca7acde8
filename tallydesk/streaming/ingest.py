"""Streaming ingestion of the raw ledger and broker feeds."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallydesk.operators import extraction, quality
from tallydesk.operators.rows import nulls_last_sort_fields
from tallydesk.schemas import (
    BROKER_FILES,
    EXCEPTIONS,
    REJECTS,
    STRING,
    TRANSACTIONS,
    record,
)
from tallydesk.session import run_in_parallel
from tallydesk.sources.batch_tables import AppendTable
from tallydesk.sources.broker_text import (
    compute_file_digests,
    add_line_numbers,
    check_file_id_conflicts,
    scan_broker_text,
)
from tallydesk.sources.bucketed_table import BucketedTable, StagedCommitter, Upsert
from tallydesk.sources.ledger_csv import STANDARD_FORMAT, LedgerFormat, scan_ledger_csv
from tallydesk.sources.monthly_table import MonthlyTable
from tallydesk.sources.scratch import materialize
from tallydesk.streaming.job import StreamJob

# Deduplication keeps the valid version of a ledger event that sorts first by these columns.
_VERSION_ORDER = ("event_time_text", *quality.LEDGER_VERSION_ORDER, "known_anomaly")

_LEDGER_TRANSACTIONS = record(TRANSACTIONS, event_time_text=STRING)


class _BaseIngest(StreamJob):
    """Routes each raw record to ``exceptions``, ``rejects`` or the job's main table."""

    def __init__(self, spark: SparkSession, output: str, feed: str):
        super().__init__(spark, output)
        self.exceptions = AppendTable(spark, f"{output}/{feed}_exceptions", EXCEPTIONS)
        self.rejects = AppendTable(spark, f"{output}/{feed}_rejects", REJECTS)

    @abstractmethod
    def _triage(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Parse and classify the raw records of a batch."""

    @abstractmethod
    def _book(self, trades: DataFrame, batch_id: int) -> None:
        """Write the valid trades of a batch."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(self._triage(batch, batch_id), self.spark)
        trades = extraction.select_normalized_trades(parsed)
        valid_trades = trades.filter(quality.is_valid()).withColumn(
            "event_time_text", F.col("event_time")
        )
        run_in_parallel(
            self.spark,
            lambda: self._book(
                quality.enrich(quality.with_parsed_time(valid_trades)), batch_id
            ),
            lambda: self.exceptions.write(extraction.exceptions(parsed), batch_id),
            lambda: self.rejects.write(quality.select_rejected(trades), batch_id),
        )


class LedgerIngest(_BaseIngest):
    """Upserts the ledger's CSV exports into a month-partitioned table, one row per event.

    Events are deduplicated against the table itself, which unlike watermarked state never expires.
    A higher-precedence version replaces the stored one however late it arrives, even across months.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        ledger_format: LedgerFormat = STANDARD_FORMAT,
    ):
        super().__init__(spark, output, "ledger")
        self._form = ledger_format
        path = f"{output}/ledger_transactions"
        self.transactions = MonthlyTable(
            spark, path, _LEDGER_TRANSACTIONS, ["event_id"]
        )

    def stream(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return scan_ledger_csv(reader, input_dir, self._form)

    def _triage(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return extraction.parse_ledger_events(batch)

    def _book(self, trades: DataFrame, batch_id: int) -> None:
        precedence = F.struct(*nulls_last_sort_fields(trades, _VERSION_ORDER))
        deduplicated = trades.groupBy("event_id").agg(
            F.min_by(F.struct("*"), precedence).alias("best")
        )
        self.transactions.merge(
            f"batch-{batch_id}", deduplicated.select("best.*"), precedence
        )

    def table(self) -> DataFrame:
        return self.transactions.read().to(TRANSACTIONS)


class BrokerIngest(_BaseIngest):
    """Appends the valid trades of each confirmation file as it arrives.

    Each file must be delivered atomically and have a unique file ID, which makes its line IDs unique.
    A duplicate file ID fails the job before the batch writes anything; rename the file and restart.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output, "broker")
        self.trades = AppendTable(spark, f"{output}/broker_trades", TRANSACTIONS)
        self._files = BucketedTable(
            spark, f"{output}/broker_files", BROKER_FILES, ["file_id"]
        )
        self._claims = StagedCommitter(
            spark, f"{self._files.path}/_claims", self._files
        )

    def stream(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return scan_broker_text(reader, input_dir)

    def _triage(self, batch: DataFrame, batch_id: int) -> DataFrame:
        lines = add_line_numbers(batch, self.spark)

        def register_file_ids() -> tuple[list[Upsert], dict]:
            files = materialize(compute_file_digests(lines))
            check_file_id_conflicts(
                files, self._files.read_around(files), allow_copies=False
            )
            return [Upsert(self._files, files)], {}

        self._claims.apply(f"batch-{batch_id}", register_file_ids)
        return extraction.parse_broker_lines(lines)

    def _book(self, trades: DataFrame, batch_id: int) -> None:
        self.trades.write(trades, batch_id)

    def table(self) -> DataFrame:
        return self.trades.read()
