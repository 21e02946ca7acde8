"""Tests for the daily raw file load: event IDs, corrections, reloads and failure recovery."""

from datetime import timedelta, timezone

import pytest

from tallydesk.plans import delivery, load
from tallydesk.schemas import BROKER_FEED, LEDGER_EVENTS, LEDGER_FEED
from tallydesk.sources.tables import table_path
from tests.support import (
    make_broker_trade,
    make_confirmation,
    day,
    rows_moved,
    values,
    write_tables,
)

# Synthetic memo, quoted as a CSV field.
MEMO = '"{""wallet_from"": ""0xa"", ""chain"": ""c"", ""settlement_ref"": ""R""}"'


def write_delivery(folder, events=(), **broker_files):
    """Write synthetic (id, date, price) events and broker files; return both feed directories."""
    rows = [
        f"{event_id},{date},AAA,,BUY,1,{price},{MEMO},0"
        for event_id, date, price in events
    ]
    for feed in ("ledger", "broker"):
        (folder / feed).mkdir(parents=True)
    (folder / "ledger/events.csv").write_text(
        "\n".join([",".join(LEDGER_EVENTS.names), *rows])
    )
    for name, lines in broker_files.items():
        (folder / f"broker/{name}.txt").write_text("\n".join(lines))
    return str(folder / "ledger"), str(folder / "broker")


def counts(metrics, feed):
    return {name: count for name, count in metrics[feed].items() if count}


def test_record_counts_reconcile_across_deliveries_and_reload(spark, tmp_path):
    events = [("A", "2024-05-01", 2), ("A", "2024-05-01", 2), ("B", "2024-06-01", 3)]
    events.append(("C", "never", 1))
    lines = [make_confirmation(1), "noise"]
    output_dir = tmp_path / "out"

    def run_load(name, days, events, **broker_files):
        feed_dirs = write_delivery(tmp_path / name, events, **broker_files)
        return delivery.load_delivery(spark, *feed_dirs, day(days), str(output_dir))

    first_metrics = run_load("first", 0, events, north=lines, south=lines)
    assert counts(first_metrics, LEDGER_FEED) == dict(
        records=4, duplicates=1, rejected=1, inserted=2, table_rows=2, table_gross_usd=5
    )
    assert counts(first_metrics, BROKER_FEED) == dict(
        records=4, exceptions=2, inserted=2, table_rows=2, table_gross_usd=10
    )

    june_partition = output_dir / "transactions/trade_month=2024-06"
    june_files = set(june_partition.rglob("part-*"))
    second_metrics = run_load("second", 1, [("A", "2024-07-01", 99)], north=lines)
    assert counts(second_metrics, LEDGER_FEED) == dict(
        records=1, updated=1, table_rows=2, table_gross_usd=102
    )
    assert counts(second_metrics, BROKER_FEED) == dict(
        records=2, exceptions=1, inserted=1, table_rows=3, table_gross_usd=15
    )
    assert june_files and june_files == set(june_partition.rglob("part-*"))

    reload_metrics = run_load(
        "from the archive/first", 0, events, north=lines, south=lines
    )
    assert counts(reload_metrics, LEDGER_FEED) == dict(
        records=4,
        duplicates=1,
        rejected=1,
        ignored=2,
        table_rows=2,
        table_gross_usd=102,
    )
    assert counts(reload_metrics, BROKER_FEED) == dict(
        records=4, exceptions=2, ignored=2, table_rows=3, table_gross_usd=15
    )
    assert spark.read.parquet(f"{output_dir}/{delivery.EXCEPTION_QUEUE}").count() == 3
    assert values(
        spark.read.parquet(f"{output_dir}/{delivery.QUARANTINE}"), "event_id"
    ) == ["C"]
    assert values(delivery.load_log(spark, str(output_dir)).read(), "run_no") == [
        1,
        1,
        2,
        2,
        3,
        3,
    ]


def test_retried_load_into_adopted_history_is_applied_exactly_once(
    spark, tmp_path, monkeypatch
):
    trades = [make_broker_trade("BRK00000001-00000000", "BUY", 1.0, 1.0, 0)]
    trades.append(make_broker_trade("other", "BUY", 1.0, 1.0, 0))
    tables_dir = write_tables(tmp_path / "tables", booked_trades=trades)
    output_dir = f"{tmp_path}/out"
    load.adopt_history(spark, table_path(tables_dir, "booked_trades"), output_dir)
    feed_dirs = write_delivery(
        tmp_path / "day", confirmations=[make_confirmation(2), "noise"]
    )

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(delivery, "_table_totals", raise_connection_error)
        delivery.load_delivery(spark, *feed_dirs, day(9), output_dir)
    same_instant = day(9, hours=2).replace(tzinfo=timezone(timedelta(hours=2)))
    retry_metrics = delivery.load_delivery(spark, *feed_dirs, same_instant, output_dir)
    assert retry_metrics["run_no"] == 1
    assert counts(retry_metrics, BROKER_FEED) == dict(
        records=2, exceptions=1, inserted=1, table_rows=3, table_gross_usd=12
    )
    exceptions_df = spark.read.parquet(f"{output_dir}/{delivery.EXCEPTION_QUEUE}")
    assert values(exceptions_df, "event_id") == ["BRK00000002-00000001"]


def test_rejects_missing_delivery_time(spark, tmp_path):
    with pytest.raises(ValueError, match="delivery time"):
        delivery.load_delivery(
            spark, *write_delivery(tmp_path), None, f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


def test_merge_does_not_write_extra_copy_of_delivery(spark, tmp_path):
    events = [(f"E{n}", "2024-05-01", 2) for n in range(2_000)]
    feed_dirs = write_delivery(
        tmp_path / "day", [*events, ("E0", "2024-05-01", 1)], north=["noise"]
    )
    with rows_moved(spark) as row_counts:
        metrics = delivery.load_delivery(spark, *feed_dirs, day(0), f"{tmp_path}/out")
    assert counts(metrics, LEDGER_FEED) == dict(
        records=2_001,
        duplicates=1,
        inserted=2_000,
        table_rows=2_000,
        table_gross_usd=3_999,
    )
    # Five writes per row: as a record, an event and a validation result, then staged and committed.
    assert 0 < row_counts["written"] < 5.1 * len(events)
