"""Extraction jobs that parse raw feed files into normalized trades and an exception queue."""

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.text import parse_broker_event_id
from tallydesk.functions.times import timestamp_ntz_literal
from tallydesk.functions.trades import is_broker_trade, is_ledger_trade
from tallydesk.operators import extraction
from tallydesk.operators.layouts import extract_confirmations, load_layouts
from tallydesk.operators.rows import figures
from tallydesk.plans.job import Metrics, batch_job
from tallydesk.schemas import ANOMALY_LABELS, BROKER_LAYOUTS, CONFIRMATIONS, EXCEPTIONS
from tallydesk.session import run_in_parallel
from tallydesk.sources import storage
from tallydesk.sources.broker_text import (
    compute_file_digests,
    add_line_numbers,
    scan_broker_text,
)
from tallydesk.sources.ledger_csv import (
    STANDARD_FORMAT,
    LedgerFormat,
    scan_ledger_export,
)
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import read_input, repartition_small_scan, write_dataset

NORMALIZED = "normalized"
EXCEPTION_QUEUE = "exceptions"
LABELS = "labels"
RECOVERED = "recovered_confirmations"
# Manifest of source broker files, relative to the root of a trades dataset.
FILE_LIST = "_origin/broker_files"

_log = logging.getLogger(__name__)


@batch_job
def extract_feeds(
    spark: SparkSession,
    ledger: str,
    broker: str,
    output: str,
    ledger_format: LedgerFormat = STANDARD_FORMAT,
    received_at: datetime | None = None,
) -> Metrics:
    """Normalize the ledger's CSV export and the brokers' text files.

    Writes the ``normalized`` trades, the ``exceptions`` and the ledger's ``labels``. Labels are
    stored separately so they are retained even if their row is dropped. ``received_at`` is required
    if the trades will be merged into an existing table.
    """
    raw_events = repartition_small_scan(
        scan_ledger_export(spark, ledger, ledger_format)
    )
    ledger_records, broker_lines = run_in_parallel(
        spark,
        lambda: materialize(extraction.parse_ledger_events(raw_events)),
        lambda: add_line_numbers(
            scan_broker_text(spark.read, broker), parse=extraction.parse_lines
        ),
    )
    records = ledger_records.unionByName(
        extraction.confirmations_to_trades(broker_lines)
    )
    is_parsed = F.col("reason").isNull()
    counts = records.agg(
        F.count_if(is_broker_trade() & is_parsed).alias("matched_lines"),
        F.count_if(is_broker_trade() & ~is_parsed).alias("unmatched_lines"),
        F.count_if(is_ledger_trade() & ~is_parsed).alias("unusable_memos"),
        F.count_if(is_parsed).alias("normalized_rows"),
    )
    labels = records.filter("known_anomaly IS NOT NULL").to(ANOMALY_LABELS)

    def write_trades() -> None:
        write_dataset(
            _normalize_with_received_at(records, received_at), f"{output}/{NORMALIZED}"
        )
        write_dataset(
            compute_file_digests(broker_lines), f"{output}/{NORMALIZED}/{FILE_LIST}"
        )

    metrics, *_ = run_in_parallel(
        spark,
        lambda: figures(counts),
        write_trades,
        lambda: write_dataset(
            extraction.exceptions(records), f"{output}/{EXCEPTION_QUEUE}"
        ),
        lambda: write_dataset(labels, f"{output}/{LABELS}"),
    )
    return metrics


def _normalize_with_received_at(
    records: DataFrame, received_at: datetime | None
) -> DataFrame:
    trades = extraction.select_normalized_trades(records)
    return (
        trades.withColumn("received_at", timestamp_ntz_literal(received_at))
        if received_at
        else trades
    )


@dataclass(frozen=True)
class RetryResult:
    """Result of reparsing the broker ``lines`` in an exception ``queue`` with new layouts."""

    queue: DataFrame
    lines: DataFrame
    skipped_layouts: list[int]

    @classmethod
    def of(cls, queue: DataFrame, layouts: str) -> Self:
        """Reparse with ``layouts``, skipping any that have a missing or duplicate placeholder."""
        valid_layouts, invalid_layouts = load_layouts(
            read_input(queue.sparkSession, layouts, BROKER_LAYOUTS)
        )
        for layout in invalid_layouts:
            _log.warning(
                "Layout %d is skipped: it lacks or repeats a placeholder.",
                layout.number,
            )
        file_id, line_no = parse_broker_event_id("event_id")
        lines = queue.filter(is_broker_trade()).select(
            file_id.alias("file_id"),
            line_no.alias("line_no"),
            F.col("raw_text").alias("line_text"),
        )
        skipped_layouts = [layout.number for layout in invalid_layouts]
        return cls(
            queue,
            materialize(extract_confirmations(lines, valid_layouts)),
            skipped_layouts,
        )

    @property
    def triaged(self) -> DataFrame:
        """The reparsed lines as trade records, with the same IDs that extraction would assign."""
        return extraction.confirmations_to_trades(self.lines)

    @property
    def remaining(self) -> DataFrame:
        """The exception queue, excluding lines that now match a layout."""
        return extraction.exceptions(self.triaged).unionByName(
            self.queue.filter(~is_broker_trade())
        )

    def figures(self) -> Metrics:
        """Return the recovered and unmatched line counts and the skipped layout numbers."""
        counts = self.lines.selectExpr(
            "count(layout_no) AS recovered_lines",
            "count_if(layout_no IS NULL) AS unmatched_lines",
        )
        return {**figures(counts), "skipped_layouts": self.skipped_layouts}


@batch_job
def replay_exceptions(
    spark: SparkSession,
    exceptions: str,
    layouts: str,
    output: str,
    received_at: datetime | None = None,
) -> Metrics:
    """Reparse the broker lines in an exception queue using a table of layouts.

    Writes matched lines both as ``recovered_confirmations`` and as ``normalized`` trades, with the
    same IDs that extraction would assign. The rest of the queue is written to ``exceptions``.
    """
    remaining_path = f"{output}/{EXCEPTION_QUEUE}"
    if storage.qualify_path(spark, exceptions) == storage.qualify_path(
        spark, remaining_path
    ):
        raise ValueError(
            "Replay into a new folder: a rerun in place would lose recovered trades."
        )
    retry = RetryResult.of(read_input(spark, exceptions, EXCEPTIONS), layouts)
    recovered_df = retry.lines.filter("layout_no IS NOT NULL").to(CONFIRMATIONS)
    metrics, *_ = run_in_parallel(
        spark,
        retry.figures,
        lambda: write_dataset(recovered_df, f"{output}/{RECOVERED}"),
        lambda: write_dataset(
            _normalize_with_received_at(retry.triaged, received_at),
            f"{output}/{NORMALIZED}",
        ),
        lambda: write_dataset(retry.remaining, remaining_path),
    )
    return metrics
