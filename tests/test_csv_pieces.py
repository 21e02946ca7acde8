"""Tests that splitting a ledger CSV file into chunks preserves its records."""

import csv
import gzip
import random
from collections.abc import Iterator
from pathlib import Path

import pytest

from tallydesk.operators.extraction import parse_ledger_events
from tallydesk.plans.extract import extract_feeds
from tallydesk.schemas import LEDGER_EVENTS
from tallydesk.sources.csv_pieces import (
    LARGE_FILE_SETTING,
    split_large_files,
    find_large_files,
)
from tests.support import make_confirmation, values
from tests.test_sources import MEMO, make_ledger_line

HEADER = ",".join(LEDGER_EVENTS.names)
SPLIT_BYTES = 4_096


@pytest.fixture(autouse=True)
def small_files_are_large(spark) -> Iterator[None]:
    settings = {"spark.sql.files.maxPartitionBytes": SPLIT_BYTES, LARGE_FILE_SETTING: 1}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def write_lines(
    path: Path, lines: list[str], line_sep: str = "\n", header: str = HEADER
) -> None:
    path.write_text(line_sep.join([header, *lines, ""]), newline="")


def read_chunks(spark, input_dir: Path) -> list[bytes]:
    headers = find_large_files(spark, str(input_dir), LEDGER_EVENTS.names)
    files = Path(
        split_large_files(spark, str(input_dir), headers).removeprefix("file:")
    ).rglob("part-*")
    sorted_files = sorted(
        files, key=lambda file: int(file.parent.name.partition("=")[2])
    )
    return [file.read_bytes() for file in sorted_files]


def test_chunks_respect_size_limit_and_preserve_original_bytes(spark, tmp_path):
    # Each record deliberately contains one invalid UTF-8 byte.
    body = "".join(make_ledger_line(f"E{n}\xff") + "\r\n" for n in range(500)).encode(
        "latin-1"
    )
    header = f"{HEADER}\r\n".encode()
    (tmp_path / "ledger.csv").write_bytes(
        "\N{BYTE ORDER MARK}".encode() + header + body
    )
    chunks = read_chunks(spark, tmp_path)
    assert all(
        chunk.startswith(header) and len(chunk) < 1.1 * SPLIT_BYTES for chunk in chunks
    )
    assert b"".join(chunk.removeprefix(header) for chunk in chunks) == body


def test_extract_feeds_counts_all_records_in_large_file(spark, tmp_path):
    ledger_path = tmp_path / "ledger.csv"
    broker_path = tmp_path / "broker.txt"
    write_lines(
        ledger_path,
        [make_ledger_line(f"E{n}", MEMO if n % 10 else "") for n in range(300)],
    )
    broker_path.write_text(make_confirmation(1))
    summary = extract_feeds(
        spark, str(ledger_path), str(broker_path), str(tmp_path / "out")
    )
    assert (summary["normalized_rows"], summary["unusable_memos"]) == (270 + 1, 30)
