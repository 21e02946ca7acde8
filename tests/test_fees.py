"""Tests for extracting gas fees from ledger memos."""

from tallydesk.operators.fees import extract_event_fees
from tallydesk.schemas import LEDGER_EVENTS
from tests.support import make_df, values


def make_ledger_event(event_id, fee, price=10.0):
    """Build a synthetic ledger event with ``fee`` as the raw JSON value of ``gas_fee_usd``."""
    memo = f'{{"wallet_from": "0xa", "chain": "c", "settlement_ref": null, "gas_fee_usd": {fee}}}'
    return (event_id, "2025-01-05", "AAA", None, "BUY", 1.0, price, memo, 0)


def test_fee_must_be_finite_non_negative_json_number(spark):
    expected = {
        "1.5": 1.5,
        "0": 0,
        "25e-1": 2.5,
        "-1": None,
        "1e999": None,
        '"1.5"': None,
        "null": None,
        "true": None,
        "[1]": None,
        '{"gas_fee_usd": 1}': None,
        '"1", "gas_fee_usd": 2': 2,
        '1, "gas_fee_usd": "2"': None,
        '1, "gas_fee_usd": null': None,
        '3, "extra": {"twice": 1, "twice": 2}': 3,
    }
    events_df = make_df(
        spark, [make_ledger_event(fee, fee) for fee in expected], LEDGER_EVENTS
    )
    assert (
        dict(values(extract_event_fees(events_df), "event_id", "fee_usd")) == expected
    )


def test_deduplication_uses_fee_only_as_tiebreaker(spark):
    rows = [make_ledger_event("tie", fee) for fee in (1, 4, "null")]
    rows += [
        make_ledger_event("rivals", "null"),
        make_ledger_event("rivals", 5, price=11.0),
        make_ledger_event("rivals", 6, price=0.0),
    ]
    deduplicated_df = extract_event_fees(make_df(spark, rows, LEDGER_EVENTS))
    assert values(deduplicated_df, "event_id", "fee_usd") == [
        ("rivals", None),
        ("tie", 4),
    ]
