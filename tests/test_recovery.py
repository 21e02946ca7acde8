"""Tests for reprocessing a completed close's exceptions with additional broker layouts."""

import json

import pytest

from tallydesk.operators.tax import TaxRules
from tallydesk.plans import close, recovery, tax
from tallydesk.schemas import LEDGER_EVENTS
from tallydesk.sources import reports
from tallydesk.sources.tables import truncate_dataset, table_path
from tests.support import make_confirmation, values, write_tables

LAYOUT = "{broker}|{client}|{side}|{qty}|{symbol}|{price}|{date}|{ref}"
# Synthetic lines. The recovered buy predates the booked one, so the sale becomes a loss, and the
# recovered repurchase turns that loss into a wash sale.
LINES = [
    make_confirmation(10, price=10, date="2025-02-05"),
    make_confirmation(4, side="SELL", price=20, date="2025-04-05"),
    make_confirmation(0),
    "B|CL-1|BUY|4|AAA|25|2024-12-01|R",
    "B|CL-1|BUY|1|AAA|20|2025-04-20|R",
    "B|CL-1|BUY|1|AAA|20|2025-02-30|R",
    "noise",
]


def test_recovery_restates_close_exactly_once_despite_failures(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "broker.txt").write_text("\n".join(LINES))
    (tmp_path / "ledger.csv").write_text(
        ",".join(LEDGER_EVENTS.names) + "\nE,,,,,,,no memo,0"
    )
    close_dir = tmp_path / "close"
    tables = write_tables(tmp_path, broker_layouts=[(1, LAYOUT, 0.8)])
    layouts_path = table_path(tables, "broker_layouts")
    output_dir = str(close_dir)
    with pytest.raises(reports.ReportError, match="no finished close"):
        recovery.recover_exceptions(spark, layouts_path, output_dir)
    feed_paths = f"{tmp_path}/ledger.csv", f"{tmp_path}/broker.txt"
    initial_metrics = close.close_desk(
        spark, *feed_paths, output_dir, table_name="recovered"
    )
    assert initial_metrics["tax"]["total_tax_liability_usd"] == 12.8
    with pytest.raises(ValueError, match="ran with"):
        recovery.recover_exceptions(
            spark, layouts_path, output_dir, rules=TaxRules(short_term_rate=0.5)
        )

    def raise_connection_error(*_):
        raise ConnectionError

    def fail_during_overwrite(_, path):
        truncate_dataset(spark, path)
        raise ConnectionError

    for failure in (tax, "stage_tax", raise_connection_error), (
        recovery,
        "write_dataset",
        fail_during_overwrite,
    ):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(*failure)
            recovery.recover_exceptions(spark, layouts_path, output_dir)
    recovery.recover_exceptions(spark, layouts_path, output_dir)

    assert values(recovery.read_monthly_metrics(spark, output_dir)) == [
        ("2024-12", 1, 100, 0, 0, 0, 0),
        ("2025-02", 1, 100, 0, 0, 0, 0),
        ("2025-04", 2, 100, 0, 1, 20, 0),
    ]
    assert values(spark.table("recovered"), "extraction_confidence") == [
        0.8,
        0.8,
        0.97,
        0.97,
    ]
    assert values(spark.read.parquet(f"{output_dir}/rejects"), "reason") == [
        "bad_quantity",
        "bad_time",
    ]
    assert values(spark.read.parquet(f"{output_dir}/exceptions"), "raw_text") == [
        "no memo",
        "noise",
    ]
    metrics = json.loads((close_dir / "metrics.json").read_text())
    assert list(metrics["etl"].values()) == [6, 0, 2, 4, 0.6667]
    assert (metrics["fpna"]["months_covered"], metrics["aml"]) == (
        3,
        initial_metrics["aml"],
    )
    resumed_metrics = close.close_desk(
        spark, *feed_paths, output_dir, table_name="recovered", resume=True
    )
    assert (
        resumed_metrics["tax"] == metrics["tax"]
        and metrics["tax"]["total_disallowed_loss_usd"] == 20
    )

    snapshot = {
        file: file.read_bytes() for file in close_dir.rglob("*") if file.is_file()
    }
    assert (
        recovery.recover_exceptions(spark, layouts_path, output_dir)["recovered_lines"]
        == 0
    )
    assert {
        file: file.read_bytes() for file in close_dir.rglob("*") if file.is_file()
    } == snapshot
