"""Tests for parsing confirmations and memos. All inputs, including corrupt ones, are synthetic."""

import json
import random

import pytest

from tallydesk.functions.text import WHITE_SPACE, is_blank
from tallydesk.operators import extraction
from tallydesk.operators.layouts import Layout, extract_confirmations
from tallydesk.plans import extract
from tallydesk.queries.feeds import export_feeds
from tallydesk.schemas import BROKER_LINES, LEDGER_EVENTS
from tallydesk.sources.tables import table_path
from tests.support import make_df, values, write_tables

CONFIRM = "CONFIRM North Desk: client CL-7 BUY 3.5 units AAA-1 @ 20.25 USD settle 2025-04-02 ref#R-1"
TRADE_CONF = (
    "South Desk TRADE CONF - BBB-2 SELL qty=8 px=11 settlement_date=2025-04-03 "
    "client_id=CL-8 ref=R-2"
)
ADVICE = (
    "Trade advice: SELL order for CL-9, CCC-3, quantity 2, price 7.5, broker East Desk, ref R-3, "
    "settles 2025-04-04"
)
FILL_LAYOUT = "FILL|{broker}|{client}|{side}|{symbol}|{qty}|${price}|{date}|({ref})"
MEMO = '{"wallet_from": "F", "wallet_to": "T", "chain": "main", "settlement_ref": "S"}'


def make_broker_lines(spark, *lines):
    return make_df(
        spark, [(3, line_no, text) for line_no, text in enumerate(lines)], BROKER_LINES
    )


def triage_memos(spark, memos, direction="BUY"):
    events = [
        {"event_id": f"{n:05d}", "direction": direction, "memo_json": memo}
        for n, memo in enumerate(memos)
    ]
    parsed_df = extraction.parse_ledger_events(make_df(spark, events, LEDGER_EVENTS))
    return parsed_df.orderBy("event_id").collect()


def test_parses_default_layouts_and_routes_unmatched_lines_to_exceptions(spark):
    lines_df = make_broker_lines(spark, CONFIRM, TRADE_CONF, ADVICE, "", "## lost ##")
    parsed_df = extraction.parse_broker_lines(lines_df)
    trades_df = extraction.select_normalized_trades(parsed_df)
    assert values(
        trades_df, "event_id", "chain_or_broker", "client_id", "side", "symbol"
    ) == [
        ("BRK00000003-00000000", "North Desk", "CL-7", "BUY", "AAA-1"),
        ("BRK00000003-00000001", "South Desk", "CL-8", "SELL", "BBB-2"),
        ("BRK00000003-00000002", "East Desk", "CL-9", "SELL", "CCC-3"),
    ]
    assert values(
        trades_df, "settlement_ref", "quantity", "price_usd", "event_time"
    ) == [
        ("R-1", 3.5, 20.25, "2025-04-02"),
        ("R-2", 8.0, 11.0, "2025-04-03"),
        ("R-3", 2.0, 7.5, "2025-04-04"),
    ]
    assert values(trades_df, "extraction_confidence") == [0.97] * 3
    assert values(extraction.exceptions(parsed_df)) == [
        ("broker_statement", "BRK00000003-00000004", "no_layout", "## lost ##")
    ]


def test_layout_matching_edge_cases(spark):
    expected_matches = {
        "\t\xa0" + CONFIRM: True,
        CONFIRM + " and" + " " * 50_000 + "more": True,
        CONFIRM.replace("North", "Nörth 岚"): True,
        CONFIRM.replace("3.5", "1.2.3"): True,
        CONFIRM.replace("2025-04-02", "2025-13-45"): True,
        "note: " + CONFIRM: False,
        CONFIRM.replace("BUY", "buy"): False,
        CONFIRM.replace("3.5", "-3.5"): False,
        CONFIRM.replace("3.5", "٣"): False,
        CONFIRM.replace("North", "N &"): False,
        "word " * 10_000: False,
    }
    rows = (
        extract_confirmations(make_broker_lines(spark, *expected_matches))
        .orderBy("line_no")
        .collect()
    )
    assert [row.layout_no == 1 for row in rows] == list(expected_matches.values())
    assert rows[3].quantity is None


def test_is_blank_is_consistent_with_whitespace_constant(spark):
    characters_df = make_broker_lines(spark, *map(chr, range(0x3100)))
    blank_characters = values(characters_df.filter(is_blank("line_text")), "line_text")
    assert blank_characters == sorted(WHITE_SPACE)


def test_layout_requires_each_placeholder_exactly_once():
    assert Layout(4, FILL_LAYOUT + "{other}").is_usable
    assert not Layout(4, FILL_LAYOUT + "{ref}").is_usable
    assert not Layout(4, FILL_LAYOUT.replace("{date}", "")).is_usable


@pytest.mark.parametrize(
    ("direction", "side", "counterparty"),
    [
        ("BUY", "BUY", "F"),
        ("TRANSFER_IN", "BUY", "F"),
        ("TRANSFER_OUT", "SELL", "T"),
        ("buy", "SELL", "T"),
        (None, "SELL", "T"),
    ],
)
def test_derives_side_and_counterparty_from_direction(
    spark, direction, side, counterparty
):
    (row,) = triage_memos(spark, [MEMO], direction)
    assert (row.side, row.counterparty, row.reason) == (side, counterparty, None)


def test_memo_parsing_edge_cases(spark):
    expected = {
        MEMO[:-1] + ', "chain": "last"}': (None, "last"),
        MEMO[:-1] + ', "chain": null}': (None, None),
        MEMO[:-1] + ', "inner": {"chain": "nested"}}': (None, "main"),
        MEMO.replace('"main"', "12"): (None, "12"),
        MEMO.replace('"wallet_to"', '"unused"'): (None, "main"),
        MEMO.replace('"chain"', '"Chain"'): ("missing_key", None),
        MEMO.replace('"', "'"): ("bad_memo", None),
        MEMO.replace('"main"', "NaN"): ("bad_memo", None),
        MEMO + " trailing": ("bad_memo", None),
        MEMO + "]": ("bad_memo", None),
        f"{MEMO},{MEMO}]": ("bad_memo", None),
        f"[{MEMO}]": ("bad_memo", None),
    }
    actual = [
        (row.reason, row.chain_or_broker) for row in triage_memos(spark, expected)
    ]
    assert actual == list(expected.values())


def test_fuzzed_memo_validation_matches_strict_json_parser(spark):
    rng = random.Random(0)
    valid_memo = (
        MEMO[:-1]
        + ', "fee": -1.5e3, "hops": [1, {"a": null}], "note": "q\\"\\n", "ok": true}'
    )
    memos = []
    for _ in range(5_000):
        memo = valid_memo
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(memo) + 1)
            inserted = rng.choice([*'{}[]",:\\ \t\n0e-.x', ""])
            memo = memo[:pos] + inserted + memo[pos + rng.randint(0, 2) :]
        memos.append(memo)

    def get_expected_reason(memo):
        try:
            parsed = json.loads(memo)
        except ValueError:
            return "bad_memo"
        if not isinstance(parsed, dict):
            return "bad_memo"
        return (
            None
            if {"wallet_from", "chain", "settlement_ref"} <= set(parsed)
            else "missing_key"
        )

    reasons = {memo: row.reason for memo, row in zip(memos, triage_memos(spark, memos))}
    assert reasons == {memo: get_expected_reason(memo) for memo in memos}


def test_record_counts_reconcile_across_extraction_and_replay(spark, tmp_path):
    fill_line = "FILL|West Desk|CL-1|BUY|AAA|2|$3.5|2025-01-05|(R-9)"
    tables_dir = write_tables(
        tmp_path / "tables",
        ledger_events=[
            {"event_id": "good", "memo_json": MEMO},
            {"event_id": "bad", "memo_json": "{", "known_anomaly": 1},
        ],
        broker_lines=[(1, 0, CONFIRM), (1, 1, " "), (1, 4, fill_line), (2, 0, "noise")],
        broker_layouts=[(4, "FILL|{broker}", 0.5), (5, FILL_LAYOUT, 0.9)],
    )
    extract_dir = str(tmp_path / "first")
    replay_dir = str(tmp_path / "second")
    feeds = export_feeds(spark, tables_dir)
    for _ in range(2):
        assert extract.extract_feeds(spark, *feeds, extract_dir) == {
            "matched_lines": 1,
            "unmatched_lines": 2,
            "unusable_memos": 1,
            "normalized_rows": 2,
        }
    assert spark.read.parquet(f"{extract_dir}/normalized").count() == 2
    assert values(spark.read.parquet(f"{extract_dir}/labels")) == [("bad", 1)]

    queue_path = f"{extract_dir}/exceptions"
    layouts_path = table_path(tables_dir, "broker_layouts")
    summary = extract.replay_exceptions(spark, queue_path, layouts_path, replay_dir)
    assert summary == {
        "recovered_lines": 1,
        "unmatched_lines": 1,
        "skipped_layouts": [4],
    }
    recovered_df = spark.read.parquet(f"{replay_dir}/normalized")
    assert values(recovered_df, "event_id", "extraction_confidence") == [
        ("BRK00000001-00000004", 0.9)
    ]
    assert values(spark.read.parquet(f"{replay_dir}/exceptions"), "raw_text") == [
        "noise",
        "{",
    ]
    with pytest.raises(ValueError, match="new folder"):
        extract.replay_exceptions(spark, queue_path, layouts_path, extract_dir)
