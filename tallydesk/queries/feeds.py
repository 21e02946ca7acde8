"""Queries on the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from tallydesk.operators import extraction, feed_review
from tallydesk.operators.layouts import extract_confirmations
from tallydesk.plans import extract
from tallydesk.schemas import CONFIRMATIONS, EXCEPTIONS, NORMALIZED_TRADES
from tallydesk.session import run_in_parallel
from tallydesk.sources.broker_text import read_broker_text, write_broker_text
from tallydesk.sources.ledger_csv import read_ledger_csv, write_ledger_csv
from tallydesk.sources.scratch import create_scratch_folder
from tallydesk.sources.tables import (
    read_dataset,
    read_table,
    repartition_small_scan,
    table_path,
    write_dataset,
)


def export_feeds(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Export both raw tables in their source file formats; return the ledger and broker paths."""
    output = create_scratch_folder(spark, "feeds")
    ledger_path = f"{output}/ledger"
    broker_path = f"{output}/broker"
    run_in_parallel(
        spark,
        lambda: write_ledger_csv(
            read_table(spark, data_dir, "ledger_events"), ledger_path
        ),
        lambda: write_broker_text(
            read_table(spark, data_dir, "broker_lines"), broker_path
        ),
    )
    return ledger_path, broker_path


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table, repartitioning small inputs so that parsing uses all cores."""
    return repartition_small_scan(read_table(spark, data_dir, table_name))


def read_parsed_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both raw tables, returning each record normalized or with its failure reason."""
    events_df = read_for_parsing(spark, data_dir, "ledger_events")
    return extraction.parse_feeds(
        events_df, read_for_parsing(spark, data_dir, "broker_lines")
    )


def _read_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_confirmations(read_for_parsing(spark, data_dir, "broker_lines"))


def _write_exception_queue(parsed_df: DataFrame) -> str:
    path = f"{create_scratch_folder(parsed_df.sparkSession, 'queue')}/{extract.EXCEPTION_QUEUE}"
    write_dataset(extraction.exceptions(parsed_df), path)
    return path


def extract_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extraction job on the feed files and return the normalized trades it writes."""
    output = create_scratch_folder(spark, "extract")
    extract.extract_feeds(spark, *export_feeds(spark, data_dir), output)
    return read_dataset(spark, f"{output}/{extract.NORMALIZED}", NORMALIZED_TRADES)


def ledger_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the ledger events through CSV."""
    path = f"{create_scratch_folder(spark, 'feeds')}/ledger"
    write_ledger_csv(read_table(spark, data_dir, "ledger_events"), path)
    return read_ledger_csv(spark, path)


def broker_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the non-blank broker lines through text, deriving line numbers from the files."""
    path = f"{create_scratch_folder(spark, 'feeds')}/broker"
    write_broker_text(read_table(spark, data_dir, "broker_lines"), path)
    return read_broker_text(spark, path)


def ledger_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ledger events with a valid memo to normalized trades."""
    events_df = read_for_parsing(spark, data_dir, "ledger_events")
    return extraction.select_normalized_trades(
        extraction.parse_ledger_events(events_df)
    )


def broker_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fields of each non-blank broker line using the default layouts."""
    return _read_confirmations(spark, data_dir).to(CONFIRMATIONS)


def extraction_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the exception queue of raw records that failed extraction."""
    return read_dataset(
        spark, _write_exception_queue(read_parsed_feeds(spark, data_dir)), EXCEPTIONS
    )


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each feed's records that are extracted automatically."""
    events_df = read_for_parsing(spark, data_dir, "ledger_events")
    return extraction.compute_extraction_coverage(
        events_df, read_for_parsing(spark, data_dir, "broker_lines")
    )


def exception_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the unmatched broker lines by punctuation pattern."""
    return feed_review.group_exceptions_by_pattern(_read_confirmations(spark, data_dir))


def exception_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the exception queue with the added layouts and return the recovered confirmations."""
    lines_df = read_for_parsing(spark, data_dir, "broker_lines")
    queue_path = _write_exception_queue(extraction.parse_broker_lines(lines_df))
    output = create_scratch_folder(spark, "replay")
    extract.replay_exceptions(
        spark, queue_path, table_path(data_dir, "broker_layouts"), output
    )
    return read_dataset(spark, f"{output}/{extract.RECOVERED}", CONFIRMATIONS)


def repeated_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the broker lines that duplicate an earlier confirmation."""
    return feed_review.find_duplicate_confirmations(
        _read_confirmations(spark, data_dir)
    )


def asset_class_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ledger's symbols and reported asset classes against the security master."""
    events_df = read_table(spark, data_dir, "ledger_events")
    return feed_review.check_asset_class_conformance(
        events_df, read_table(spark, data_dir, "asset_classes")
    )


def settlement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the settlements that appear in both feeds."""
    return feed_review.reconcile_settlements(
        read_table(spark, data_dir, "booked_trades")
    )
