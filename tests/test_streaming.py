"""Test that streaming jobs match batch results in any arrival order and recover from failures."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallydesk.functions.times import epoch_micros
from tallydesk.operators import features
from tallydesk.operators.forest import ForestSettings
from tallydesk.operators.lots import select_taxable_trades
from tallydesk.plans.surveillance import train_detector
from tallydesk.queries import finance_sql, streams_sql, surveillance_sql
from tallydesk.queries.models import HOLDOUT_START
from tallydesk.queries.streams import stream_alert_scoring
from tallydesk.schemas import BOOKED_TRADES, CASE_EVENTS
from tallydesk.sources.broker_text import write_broker_text
from tallydesk.sources.models import load_detector
from tallydesk.sources.tables import read_table, table_path, write_dataset
from tallydesk.streaming.cases import CaseSla
from tallydesk.streaming.flash import DailyClose, FlashVariance
from tallydesk.streaming.gains import ClientGains
from tallydesk.streaming.ingest import BrokerIngest
from tallydesk.streaming.replay import replay
from tallydesk.streaming.surveillance import LIVE_SCORES, AlertScoring, RollingActivity
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_tables_equal,
    make_broker_trade,
    configured,
    make_confirmation,
    day,
    make_df,
    key_buckets,
    make_ledger_trade,
    rows_moved,
    run_sql,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=5)
    )


def replay_with_failure(job, df, arrival_order=None, write_fn=write_dataset):
    """Replay `df`, out of order by default, failing the second batch once after all its writes."""
    original_process = job.process
    original_catch_up = job.catch_up
    batch_ids = []

    def process_with_failure(batch_df, batch_id):
        original_process(batch_df, batch_id)
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise ConnectionError("lost before the commit")

    def catch_up_with_restart(input_dir):
        try:
            original_catch_up(input_dir)
        except StreamingQueryException as error:
            assert "lost before the commit" in str(error)
            original_catch_up(input_dir)

    job.process, job.catch_up = process_with_failure, catch_up_with_restart
    with key_buckets(job.spark, 2):
        result_df = replay(
            job,
            df,
            F.hash(*df.columns) if arrival_order is None else arrival_order,
            write_fn,
        )
    assert batch_ids == [0, 1, 1, 2]
    return result_df


def deliver_and_process(job, job_dir, records, schema):
    """Append the records to the input directory as one file and run the job on it."""
    make_df(job.spark, records, schema).coalesce(1).write.mode("append").parquet(
        f"{job_dir}/inbox"
    )
    job.catch_up(f"{job_dir}/inbox")


@pytest.mark.parametrize(
    ("job_class", "table", "sql"),
    [
        (ClientGains, "booked_trades", streams_sql.CLIENT_GAINS),
        (RollingActivity, "booked_trades", streams_sql.COUNTERPARTY_ACTIVITY),
        (CaseSla, "case_events", streams_sql.CASE_STATUS),
    ],
    ids=["gains", "activity", "cases"],
)
def test_keyed_tables_match_sql(spark, tables, tmp_path, job_class, table, sql):
    actual = replay_with_failure(
        job_class(spark, str(tmp_path)), read_table(spark, tables, table)
    )
    assert_tables_equal(actual, run_sql(sql, tables))


def test_flash_variance_matches_sql(spark, tables, tmp_path):
    job = FlashVariance(spark, str(tmp_path), table_path(tables, "asset_classes"))
    actual = replay_with_failure(job, read_table(spark, tables, "booked_trades"))
    assert_tables_equal(actual, run_sql(finance_sql.VARIANCE_REPORT, tables))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_broker_ingest_processes_each_line_exactly_once(spark, tables, tmp_path):
    job = BrokerIngest(spark, str(tmp_path))
    lines = read_table(spark, tables, "broker_lines")
    trades = replay_with_failure(job, lines, F.col("file_id"), write_broker_text)
    expected = run_sql(streams_sql.BROKER_TRADES, tables)["event_id"].to_pylist()
    assert values(trades, "event_id") == sorted(expected)
    processed_count = (
        trades.count() + job.rejects.read().count() + job.exceptions.read().count()
    )
    assert processed_count == sum(
        bool(text.strip()) for text in values(lines, "line_text")
    )


def test_daily_close_counts_each_trade_exactly_once(spark, tables, tmp_path):
    job = DailyClose(spark, str(tmp_path), table_path(tables, "asset_classes"))
    trades = read_table(spark, tables, "booked_trades")
    replay_with_failure(job, trades, epoch_micros(F.col("received_at")))
    for _ in range(2):
        job.close_open_days()
    assert_tables_equal(job.table(), run_sql(streams_sql.CLOSED_DAYS, tables))
    reported_count = sum(values(job.table(), "trade_count"))
    assert reported_count + job.late_trades.read().count() == trades.count()


def test_daily_close_emits_each_day_once_when_grace_period_ends(spark, tmp_path):
    job = DailyClose(spark, str(tmp_path))

    def process_trade(event_id, event_time, received_at):
        trade = make_ledger_trade(event_id, event_time, received_at=received_at)
        deliver_and_process(job, tmp_path, [trade], BOOKED_TRADES)
        daily_counts = values(job.table(), "trade_date", "trade_count")
        return [(date.day, count) for date, count in daily_counts]

    assert (
        process_trade("just in time", day(0), day(3) - timedelta(microseconds=1)) == []
    )
    assert process_trade("too late", day(0), day(3)) == [(1, 1)]
    assert process_trade("held up on the way", day(0), day(1)) == [(1, 1)]
    assert process_trade("next", day(3), day(3)) == [(1, 1)]
    job.close_open_days()
    assert process_trade("after closing by hand", day(3), day(4)) == [(1, 1), (4, 1)]
    assert job.late_trades.read().count() == 3


def partitions_rewritten(job, job_dir, trades) -> set[str]:
    """Process the trades and return the lots and gains partitions with added or removed files."""

    def list_part_files():
        return {
            file
            for name in ("lots", "gains")
            for file in job_dir.glob(f"*_{name}/**/part-*")
        }

    files_before = list_part_files()
    with key_buckets(job.spark, 16):
        deliver_and_process(job, job_dir, trades, BOOKED_TRADES)
    return {
        str(file.parent.relative_to(job_dir))
        for file in list_part_files() ^ files_before
    }


def test_late_trade_does_not_rewrite_other_buckets_or_earlier_months(spark, tmp_path):
    job = ClientGains(spark, str(tmp_path))
    history = [
        make_broker_trade("old buy", "BUY", 1, 10, 0),
        make_broker_trade("old sale", "SELL", 1, 11, 1),
        make_broker_trade("buy", "BUY", 1, 20, 40),
        make_broker_trade("sale", "SELL", 1, 30, 50),
        make_broker_trade("other", "BUY", 1, 10, 0, client_id="CL-3"),
    ]
    assert len(partitions_rewritten(job, tmp_path, history)) == 5
    rewritten = partitions_rewritten(
        job, tmp_path, [make_broker_trade("late buy", "BUY", 1, 5, 35)]
    )
    assert values(job.table()) == [
        ("CL-1", "AAA", 5, 2, 26, 1, 20),
        ("CL-3", "AAA", 1, 0, 0, 1, 10),
    ]
    parent_dirs, buckets = zip(
        *(partition.rsplit("/", 1) for partition in sorted(rewritten))
    )
    lot_dirs = (f"client_lots/sale_month={month}" for month in ("2025-02", "open"))
    assert parent_dirs == ("client_gains", *lot_dirs) and len(set(buckets)) == 1


def test_in_order_trades_upsert_only_new_and_sold_lots(spark, tmp_path):
    job = ClientGains(spark, str(tmp_path))
    buy_ids_per_batch = []
    original_upserts = job.upserts

    def record_upserted_lots(batch_df, batch_id):
        lots, totals = original_upserts(batch_df, batch_id)
        buy_ids_per_batch.append(set(values(lots.rows, "buy_event_id")))
        return lots, totals

    job.upserts = record_upserted_lots
    buys = [make_broker_trade(f"B{n:03}", "BUY", 1, 10, 0) for n in range(201)]
    for trades in (
        buys[:200],
        buys[200:],
        [make_broker_trade("S", "SELL", 1.5, 12, 1)],
    ):
        deliver_and_process(job, tmp_path, trades, BOOKED_TRADES)
    assert buy_ids_per_batch[1:] == [{"B200"}, {"B000", "B001"}]
    assert values(job.table()) == [("CL-1", "AAA", 202, 2, 3, 199.5, 1_995)]


def test_late_trade_does_not_shuffle_history_of_other_clients(spark, tmp_path):
    job = ClientGains(spark, str(tmp_path))
    other_trades = [
        make_broker_trade(f"B{n}", "BUY", 1, 10, 1, client_id=f"CL-9{n}")
        for n in range(3_000)
    ]
    history = [
        make_broker_trade("buy", "BUY", 1, 20, 2),
        make_broker_trade("sale", "SELL", 1, 30, 3),
    ]
    deliver_and_process(job, tmp_path, [*other_trades, *history], BOOKED_TRADES)
    large_table_conf = {
        "spark.tallydesk.smallFileBytes": 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    late_df = select_taxable_trades(
        make_df(spark, [make_broker_trade("late", "BUY", 1, 5, 0)], BOOKED_TRADES)
    )
    with configured(spark, large_table_conf), rows_moved(spark) as row_counts:
        job.process(late_df.withColumn("trade_month", F.lit("2025-01")), 1)
    assert values(job.table().filter("trade_count > 1")) == [
        ("CL-1", "AAA", 3, 1, 25, 1, 20)
    ]
    assert (job.table().count(), job.lots.read().count()) == (3_001, 3_002)
    assert 0 < row_counts["shuffled"] < 500


def test_selling_very_large_lot_leaves_no_rounding_error(spark, tmp_path):
    job = ClientGains(spark, str(tmp_path))

    def process_and_get_totals(*trades):
        deliver_and_process(
            job,
            tmp_path,
            [make_broker_trade(*trade) for trade in trades],
            BOOKED_TRADES,
        )
        return values(job.table())[0][3:]

    assert process_and_get_totals(("a", "BUY", 1e26, 1, 0), ("b", "BUY", 5, 2, 1)) == (
        0,
        0,
        1e26,
        1e26,
    )
    assert process_and_get_totals(("c", "SELL", 3, 4, 2)) == (1, 9, 1e26, 1e26)
    assert process_and_get_totals(("d", "SELL", 1e26, 1, 3)) == (3, 6, 2, 4)


def test_broker_ingest_limits_batch_size_and_rejects_duplicate_file_ids(
    spark, tmp_path
):
    job = BrokerIngest(spark, str(tmp_path))
    input_dir = tmp_path / "inbox"
    job.max_batch_bytes = 10
    input_dir.mkdir()
    (input_dir / "north_4.txt").write_text(make_confirmation(1))
    (input_dir / "north_5.txt").write_text(make_confirmation(2))
    job.catch_up(str(input_dir))
    assert job.trades.batches() == [0, 1]
    (input_dir / "south_5.txt").write_text(make_confirmation(3))
    with pytest.raises(
        StreamingQueryException, match="south_5.txt needs a number of its own"
    ):
        job.catch_up(str(input_dir))
    (input_dir / "south_5.txt").rename(input_dir / "south_6.txt")
    job.catch_up(str(input_dir))
    expected = [(f"BRK0000000{n + 3}-00000000", n) for n in (1, 2, 3)]
    assert values(job.table(), "event_id", "quantity") == expected


def test_idle_case_becomes_overdue_as_other_cases_advance_event_time(spark, tmp_path):
    job = CaseSla(spark, str(tmp_path))

    def process_and_get_statuses(case_id, state, event_time):
        deliver_and_process(
            job, tmp_path, [(case_id, "E", None, None, state, event_time)], CASE_EVENTS
        )
        return dict(values(job.table(), "case_id", "sla_status"))

    assert process_and_get_statuses("silent", "DETECTED", day(0)) == {
        "silent": "running"
    }
    assert (
        process_and_get_statuses("a", "CLEARED", day(0, hours=29))["silent"]
        == "running"
    )
    assert (
        process_and_get_statuses("b", "CLEARED", day(0, hours=30))["silent"]
        == "overdue"
    )
    assert process_and_get_statuses("c", "ON_HOLD", day(9)) == {
        "silent": "overdue",
        "a": "met",
        "b": "met",
    }
    assert (
        process_and_get_statuses("back-dated", "DETECTED", day(0))["back-dated"]
        == "overdue"
    )


def test_streaming_scores_and_alerts_match_batch_scoring(spark, tables, tmp_path):
    model_path = f"{tmp_path}/model"
    trades = read_table(spark, tables, "booked_trades")
    trades_path = table_path(tables, "booked_trades")
    train_detector(
        spark, trades_path, model_path, HOLDOUT_START, 0.3, ForestSettings(trees=20)
    )
    activity_df = features.with_activity_count(features.select_ledger_trades(trades))
    expected = load_detector(spark, model_path).score(activity_df).to(LIVE_SCORES)

    job = AlertScoring(spark, str(tmp_path), model_path)
    seen_alert_ids = set()
    original_upserts = job.upserts

    def record_alert_ids(batch_df, batch_id):
        seen_alert_ids.update(values(job.alerts.read(), "event_id"))
        return original_upserts(batch_df, batch_id)

    job.upserts = record_alert_ids
    assert_tables_equal(replay_with_failure(job, trades), expected)
    assert_tables_equal(job.alerts.read().to(LIVE_SCORES), expected.filter("flagged"))
    assert seen_alert_ids - set(values(job.alerts.read(), "event_id"))


def test_streaming_scoring_flags_training_rows_at_contamination_rate(spark, data_dir):
    scores = stream_alert_scoring(spark, data_dir)
    expected_counts = run_sql(surveillance_sql.ROLLING_ACTIVITY, data_dir).drop_columns(
        "counterparty"
    )
    assert_tables_equal(scores.select(expected_counts.column_names), expected_counts)
    flags = values(scores.filter(F.to_date("event_time") < HOLDOUT_START), "flagged")
    assert abs(sum(flags) - 0.012 * len(flags)) <= 1
