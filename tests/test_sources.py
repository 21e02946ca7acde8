"""Tests for reading and writing feed files, reports and the metrics document."""

import csv
import gzip
import os
import re

import pytest

from tallydesk.operators.extraction import parse_ledger_events
from tallydesk.schemas import BROKER_LINES, CASE_LOG, LEDGER_EVENTS, OPENED_CASES
from tallydesk.sources import reports, storage
from tallydesk.sources.broker_text import read_broker_text, write_broker_text
from tallydesk.sources.metrics import METRICS, read_metrics, write_metrics
from tallydesk.sources.reports import ReportError
from tests.support import assert_tables_equal, day, make_df, values

TRICKY_TEXTS = [
    " a ",
    "a\rb",
    "a\r\nb",
    "\n",
    "\\",
    '\\"',
    '""',
    "null",
    "#x",
    "a,b",
    "岚",
    "\t",
]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


# A synthetic memo, quoted as a CSV field.
MEMO = '"{""wallet_from"": ""0xa"", ""chain"": ""c"", ""settlement_ref"": ""r""}"'


def make_ledger_line(
    event_id: str, memo: str = MEMO, unclosed_quote_index: int | None = None
) -> str:
    """Build a synthetic ledger CSV line, optionally with an unclosed quote in the given field."""
    fields = [event_id, "2025-01-01", "AAA", "share", "BUY", "1", "2", memo, "0", "x"]
    if unclosed_quote_index is not None:
        fields[unclosed_quote_index] = '"' + fields[unclosed_quote_index].removeprefix(
            '"'
        ).removesuffix('"')
    return ",".join(fields if unclosed_quote_index == 9 else fields[:9])


# Each case is (corruption function, indices of the lines to corrupt, line terminator).
CORRUPTION_CASES = {
    "one stray quote": (lambda line: line.replace("AAA", 'AA"A'), [100], "\n"),
    "two stray quotes": (lambda line: line.replace("AAA", 'AA"A'), [100, 900], "\n"),
    "quote left open": (lambda line: line.replace("AAA", '"AAA'), [100], "\r\n"),
    "cut off in its memo": (lambda line: line[: line.index("chain")], [100, 999], "\n"),
    "carriage returns": (str, [], "\r"),
}


def test_line_numbers_are_independent_of_input_splits(spark, tmp_path, small_splits):
    texts = ["" if n % 7 == 0 else "same" + "é" * (n % 13) for n in range(5_000)]
    (tmp_path / "confirmations 12.txt").write_text("\r\n".join(texts), newline="")
    (tmp_path / "13.txt.gz").write_bytes(gzip.compress(b"\npacked\n"))
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    lines = values(read_broker_text(spark, str(tmp_path)))
    assert lines == [(12, n, text) for n, text in enumerate(texts) if text] + [
        (13, 1, "packed")
    ]


def test_broker_text_round_trip_preserves_line_positions(spark, tmp_path):
    lines = [(1, 2, "third"), (1, 5, " sixth "), (2, 0, "\N{BYTE ORDER MARK}first")]
    lines += [
        (2, line_number, f"at {line_number}")
        for line_number in (999, 1_000, 1_002, 7_500)
    ]
    write_broker_text(
        make_df(spark, reversed(lines), BROKER_LINES), str(tmp_path / "text")
    )
    (part_file,) = (tmp_path / "text" / "file_id=1").glob("part-*")
    assert part_file.read_text() == "\n\nthird\n\n\n sixth \n"
    assert values(read_broker_text(spark, str(tmp_path / "text"))) == lines


def test_rejects_duplicate_broker_file_ids(spark, tmp_path):
    (tmp_path / "north.txt").write_text("a")
    assert values(read_broker_text(spark, str(tmp_path))) == [(0, 0, "a")]
    (tmp_path / "south.txt").write_text("b")
    with pytest.raises(Exception, match="south.txt needs a number of its own"):
        read_broker_text(spark, str(tmp_path)).collect()


def test_reports_preserve_empty_strings_nulls_and_microseconds(spark, tmp_path):
    dst_gap_time = day(67, hours=2.5, microseconds=1)
    cases = [
        {
            "case_id": "C",
            "reviewer": text,
            "anomaly_score": 1 / 3,
            "detected_at": dst_gap_time,
        }
        for text in [*TRICKY_TEXTS, "", None]
    ]
    reports.OPENED_CASES.write(make_df(spark, cases, OPENED_CASES), str(tmp_path))
    actual = reports.OPENED_CASES.read(spark, str(tmp_path))
    assert_tables_equal(actual, make_df(spark, cases, OPENED_CASES))


def test_invalid_reports_raise_descriptive_errors(spark, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(ReportError, match="case_log is missing"):
        reports.CASE_LOG.read(spark, output_dir)
    case_log_df = make_df(spark, [{"case_id": "C"}], CASE_LOG)
    case_log_df.drop("reviewer").write.csv(
        reports.CASE_LOG.path(output_dir), header=True
    )
    with pytest.raises(ReportError, match="lacks the columns reviewer"):
        reports.CASE_LOG.read(spark, output_dir)
    reports.CASE_LOG.write(case_log_df, output_dir)
    os.remove(f"{reports.CASE_LOG.path(output_dir)}/_SUCCESS")
    with pytest.raises(ReportError, match="unfinished"):
        reports.CASE_LOG.read(spark, output_dir)


def test_metrics_document_round_trip(spark, tmp_path):
    sections = {name: {} for name in METRICS.names}
    sections["fpna"] = {"total_gross_volume_usd": 0.1 + 0.2, "share_flagged": None}
    sections["workflow"] = {"reviewer_caseload": {"é": 2}}
    write_metrics(spark, sections, str(tmp_path))
    (metrics,) = read_metrics(spark, str(tmp_path)).collect()
    assert (metrics.fpna.total_gross_volume_usd, metrics.fpna.share_flagged) == (
        0.1 + 0.2,
        None,
    )
    assert metrics.workflow.reviewer_caseload == {"é": 2}

    del sections["tax"]
    storage.write_json(spark, f"{tmp_path}/metrics.json", sections)
    with pytest.raises(ReportError, match="lacks the sections tax"):
        read_metrics(spark, str(tmp_path))
