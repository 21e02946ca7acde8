"""Tests for data quality checks on load and upserts into the transactions table."""

import csv
import json
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallydesk.plans import extract, load
from tallydesk.schemas import BROKER_FEED, LEDGER_EVENTS, LEDGER_FEED, STAGED_TRADES
from tallydesk.sources.monthly_table import MonthlyTable
from tallydesk.sources.tables import read_trades
from tests.support import (
    configured,
    make_confirmation,
    day,
    make_df,
    key_buckets,
    rows_moved,
    values,
)


def make_staged_trade(event_id, event_time="2025-01-10", received=0, **overrides):
    return {
        "event_id": event_id,
        "source_feed": LEDGER_FEED,
        "event_time": event_time,
        "side": "BUY",
        "quantity": 2.0,
        "price_usd": 3.0,
        "extraction_confidence": 1.0,
        "received_at": day(received),
        **overrides,
    }


def stage(spark, base_dir: Path, deliveries) -> str:
    make_df(spark, deliveries, STAGED_TRADES).write.mode("overwrite").parquet(
        str(base_dir / "staged")
    )
    return str(base_dir / "staged")


def list_partition_files(output_dir: Path, month: str = "*") -> set[Path]:
    return set(output_dir.glob(f"transactions/trade_month={month}/*/part-*"))


def read_event_ids(file: Path) -> list[str]:
    return pq.ParquetFile(file).read()["event_id"].to_pylist()


def stored(spark, output_dir: Path):
    return values(
        load.transactions(spark, str(output_dir)).read(), "event_id", "trade_month"
    )


def test_load_reconciles_row_counts_and_rerun_overwrites_table(spark, tmp_path):
    staged_path = stage(
        spark,
        tmp_path,
        [
            make_staged_trade("ok"),
            make_staged_trade("ok"),
            make_staged_trade("ok", source_feed=BROKER_FEED),
            make_staged_trade("zero", quantity=0.0),
            make_staged_trade("negative", quantity=-1.0),
            make_staged_trade("nan", quantity=math.nan),
            make_staged_trade("free", price_usd=0.0),
            make_staged_trade("unpriced", price_usd=None),
            make_staged_trade("undated", "soon", price_usd=math.inf),
        ],
    )
    assert load.clean_and_load(spark, staged_path, str(tmp_path), "loaded_trades") == {
        "rows_ingested": 9,
        "duplicate_rows_dropped": 1,
        "rows_rejected": 6,
        "rows_loaded": 2,
        "pass_rate": 0.2222,
    }
    published = values(spark.table("loaded_trades"), "notional_usd", "trade_month")
    assert published == [(6.0, "2025-01")] * 2
    reasons = dict(
        values(spark.read.parquet(f"{tmp_path}/rejects"), "event_id", "reason")
    )
    assert (reasons["nan"], reasons["undated"]) == (
        "bad_quantity",
        "bad_price,bad_time",
    )

    staged_path = stage(spark, tmp_path, [make_staged_trade("new", "2025-02-01")])
    load.clean_and_load(spark, staged_path, str(tmp_path), "loaded_trades")
    assert values(read_trades(spark, "table:loaded_trades"), "event_id") == ["new"]
    assert not list_partition_files(tmp_path, "2025-01")


def test_load_rejects_table_name_registered_at_another_location(spark, tmp_path):
    spark.range(3).write.saveAsTable("somebody_elses")
    with pytest.raises(ValueError, match="already exists"):
        load.clean_and_load(
            spark, stage(spark, tmp_path, []), str(tmp_path), "somebody_elses"
        )
    assert spark.table("somebody_elses").count() == 3


@pytest.fixture
def corrections(spark, tmp_path) -> str:
    """Load three months and stage later corrections; one moves February's only trade to March."""
    staged_path = stage(
        spark,
        tmp_path,
        [
            make_staged_trade("stays", "2025-01-10"),
            make_staged_trade("moves", "2025-02-10"),
            make_staged_trade("neighbour", "2025-03-10"),
            make_staged_trade("repriced", "2025-03-10"),
            make_staged_trade("moves", "2025-03-11", received=100),
            make_staged_trade("repriced", "2025-03-10", received=100, price_usd=4.0),
            make_staged_trade("stays", "2025-01-10", received=100, quantity=None),
        ],
    )
    load.clean_and_load(
        spark, staged_path, str(tmp_path), None, received_before=day(100)
    )
    return staged_path


CORRECTED = [
    ("moves", "2025-03"),
    ("neighbour", "2025-03"),
    ("repriced", "2025-03"),
    ("stays", "2025-01"),
]


def test_backfill_rewrites_only_changed_partitions(spark, tmp_path, corrections):
    january_files = list_partition_files(tmp_path, "2025-01")
    summary = load.backfill_day(
        spark, corrections, str(tmp_path), day(100).date(), "backfilled"
    )
    counts = {"inserted": 0, "updated": 2, "ignored": 0, "rejected": 1}
    assert summary == {"months_rewritten": ["2025-02", "2025-03"], **counts}
    assert stored(spark, tmp_path) == CORRECTED
    assert values(spark.table("backfilled"), "event_id", "trade_month") == CORRECTED
    assert list_partition_files(tmp_path, "2025-01") == january_files

    all_files = list_partition_files(tmp_path)
    summary = load.backfill_day(spark, corrections, str(tmp_path), day(100).date())
    assert summary == {"months_rewritten": [], **counts, "updated": 0, "ignored": 2}
    assert list_partition_files(tmp_path) == all_files


def test_empty_partition_is_dropped_from_catalog_until_repopulated(
    spark, tmp_path, corrections
):
    def list_catalog_months():
        return {
            name.split("/")[0]
            for (name,) in spark.sql("SHOW PARTITIONS shrunk").collect()
        }

    table = load.transactions(spark, str(tmp_path), "shrunk")
    table.publish()
    assert "trade_month=2025-02" in list_catalog_months()
    load.backfill_day(spark, corrections, str(tmp_path), day(100).date(), "shrunk")
    table.publish()
    assert list_catalog_months() == {"trade_month=2025-01", "trade_month=2025-03"}
    staged_path = stage(
        spark,
        tmp_path,
        [
            make_staged_trade("back", "2025-02-01"),
            make_staged_trade("stays", received=9),
        ],
    )
    load.merge_deliveries(
        spark, staged_path, str(tmp_path), batch=1, table_name="shrunk"
    )
    published = values(spark.table("shrunk"), "event_id", "trade_month")
    assert published == [("back", "2025-02"), *CORRECTED]


def test_single_update_reads_one_bucket_and_rewrites_one_partition(spark, tmp_path):
    history = [
        make_staged_trade(f"E{n:03}", f"2025-0{n % 3 + 1}-10") for n in range(120)
    ]
    with key_buckets(spark, 4):
        load.clean_and_load(spark, stage(spark, tmp_path, history), str(tmp_path), None)
    initial_files = list_partition_files(tmp_path)
    (target_file,) = (file for file in initial_files if "E050" in read_event_ids(file))
    other_bucket_files = {
        file: file.read_bytes()
        for file in initial_files
        if file.parent.name != target_file.parent.name
    }
    assert (len(initial_files), len(other_bucket_files)) == (12, 9)
    # Corrupt the other buckets so the merge fails if it reads any of them.
    for file in other_bucket_files:
        file.write_bytes(b"not Parquet")
    staged_path = stage(
        spark,
        tmp_path,
        [make_staged_trade("E050", "2025-03-10", received=1, price_usd=9.0)],
    )
    assert (
        load.merge_deliveries(spark, staged_path, str(tmp_path), batch=1)["updated"]
        == 1
    )
    assert (
        initial_files - list_partition_files(tmp_path) == {target_file}
        and len(list_partition_files(tmp_path)) == 12
    )
    for file, content in other_bucket_files.items():
        assert file.read_bytes() == b"not Parquet"
        file.write_bytes(content)
    assert values(load.transactions(spark, str(tmp_path)).read(), "price_usd") == [
        3
    ] * 119 + [9]


def extract_day(
    spark, feed_dir: Path, prices: dict, filename: str, quantity: int, **options
) -> str:
    """Write and extract synthetic feeds with one ledger event per price and one confirmation."""
    feed_dir.mkdir()
    memo = json.dumps({"wallet_from": "0xa", "chain": "c", "settlement_ref": "r"})
    events = [
        (event_id, "2025-01-05", "AAA", "", "BUY", 1, price, memo, 0)
        for event_id, price in prices.items()
    ]
    with open(feed_dir / "ledger.csv", "w", newline="") as file:
        csv.writer(file).writerows([LEDGER_EVENTS.names, *events])
    (feed_dir / filename).write_text(make_confirmation(quantity))
    feed_paths = f"{feed_dir}/ledger.csv", f"{feed_dir}/{filename}"
    extract.extract_feeds(spark, *feed_paths, str(feed_dir), **options)
    return f"{feed_dir}/{extract.NORMALIZED}"


def test_incremental_load_from_raw_files_has_no_data_loss(spark, tmp_path):
    output_dir = str(tmp_path)
    initial_path = extract_day(
        spark, tmp_path / "1", {"A": 2, "B": 3}, "confirmations.txt", 10
    )
    load.clean_and_load(spark, initial_path, output_dir, None)
    with pytest.raises(ValueError, match="without a delivery time"):
        load.merge_deliveries(spark, initial_path, output_dir, batch=1)
    with pytest.raises(ValueError, match="without a delivery time"):
        load.backfill_day(spark, initial_path, output_dir, day(5).date())
    conflicting_path = extract_day(
        spark, tmp_path / "x", {}, "confirmations.txt", 20, received_at=day(5)
    )
    with pytest.raises(
        ValueError, match="x/confirmations.txt needs a number of its own"
    ):
        load.merge_deliveries(spark, conflicting_path, output_dir, batch=1)

    incremental_path = extract_day(
        spark, tmp_path / "2", {"A": 99, "C": 0}, "2.txt", 20, received_at=day(5)
    )
    merge_summary = load.merge_deliveries(spark, incremental_path, output_dir, batch=1)
    backfill_summary = load.backfill_day(
        spark, incremental_path, output_dir, day(5).date()
    )
    outcomes = ("inserted", "updated", "ignored", "rejected")
    assert [merge_summary[name] for name in outcomes] == [1, 1, 0, 1]
    assert [backfill_summary[name] for name in outcomes] == [0, 0, 2, 1]
    booked = values(
        load.transactions(spark, output_dir).read(), "quantity", "price_usd"
    )
    assert booked == [(1, 3), (1, 99), (10, 5), (20, 5)]


def test_merge_skips_processed_batch_and_quarantines_invalid_rows(
    spark, tmp_path, corrections
):
    merge_kwargs = {
        "staged": corrections,
        "output": str(tmp_path),
        "received_since": day(100),
    }
    assert not load.merge_deliveries(spark, batch=1, **merge_kwargs)["skipped"]
    assert load.merge_deliveries(spark, batch=1, **merge_kwargs)["skipped"]
    assert values(
        spark.read.parquet(f"{tmp_path}/rejected_deliveries"), "event_id"
    ) == ["stays"]
    assert load.merge_deliveries(spark, batch=2, **merge_kwargs)["months_changed"] == []
    assert stored(spark, tmp_path) == CORRECTED


def test_merge_retry_recovers_from_partial_overwrite(
    spark, tmp_path, corrections, monkeypatch
):
    def fail_during_overwrite(*_, **__):
        for file in list_partition_files(tmp_path, "2025-03"):
            file.unlink()
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(MonthlyTable, "overwrite_from", fail_during_overwrite)
        load.merge_deliveries(spark, corrections, str(tmp_path), batch=1)
    assert ("neighbour", "2025-03") not in stored(spark, tmp_path)
    load.merge_deliveries(spark, corrections, str(tmp_path), batch=1)
    assert stored(spark, tmp_path) == CORRECTED


def test_merge_retry_inserts_new_rows_exactly_once(spark, tmp_path, monkeypatch):
    deliveries = [
        make_staged_trade("old"),
        make_staged_trade("other", "2025-02-10"),
        make_staged_trade("new", received=5),
    ]
    staged_path = stage(spark, tmp_path, deliveries)
    load.clean_and_load(spark, staged_path, str(tmp_path), None, received_before=day(5))
    february_files = list_partition_files(tmp_path, "2025-02")

    def fail_after_write(*_, **__):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(MonthlyTable, "publish", fail_after_write)
        load.merge_deliveries(spark, staged_path, str(tmp_path), batch=1)
    summary = load.merge_deliveries(spark, staged_path, str(tmp_path), batch=1)
    assert (summary["months_changed"], summary["inserted"]) == (["2025-01"], 1)
    assert february_files == list_partition_files(tmp_path, "2025-02")
    assert stored(spark, tmp_path) == [
        ("new", "2025-01"),
        ("old", "2025-01"),
        ("other", "2025-02"),
    ]


def test_load_rejects_schema_mismatch_and_accepts_empty_input(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/other")
    with pytest.raises(ValueError, match="lacks the columns event_id, source_feed"):
        load.clean_and_load(spark, f"{tmp_path}/other", str(tmp_path), None)
    load.clean_and_load(spark, stage(spark, tmp_path, []), str(tmp_path), None)
    assert read_trades(spark, f"{tmp_path}/transactions").isEmpty()


def test_merge_does_not_shuffle_unchanged_rows(spark, tmp_path):
    history = [
        make_staged_trade(f"E{n}", f"2025-0{n % 2 + 1}-10") for n in range(5_000)
    ]
    history += [make_staged_trade(None), make_staged_trade("alone", "2025-03-10")]
    load.clean_and_load(spark, stage(spark, tmp_path, history), str(tmp_path), None)
    changes = [
        make_staged_trade(key, received=1, price_usd=9.0)
        for key in ("E1", None, "alone", "new")
    ]
    staged_path = stage(
        spark, tmp_path, [*changes, make_staged_trade("E2", price_usd=7.0)]
    )
    large_table_conf = {
        "spark.tallydesk.smallFileBytes": 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, large_table_conf), rows_moved(spark) as row_metrics:
        summary = load.merge_deliveries(spark, staged_path, str(tmp_path), batch=1)
    assert [summary[name] for name in ("inserted", "updated", "ignored")] == [1, 3, 1]
    expected = {
        d["event_id"]: (d["event_time"][:7], d["price_usd"]) for d in history + changes
    }
    transactions_df = load.transactions(spark, str(tmp_path)).read()
    actual = values(transactions_df, "event_id", "trade_month", "price_usd")
    assert (
        len(actual) == len(expected)
        and {key: tuple(row) for key, *row in actual} == expected
    )
    assert 0 < row_metrics["shuffled"] < 500
