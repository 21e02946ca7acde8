"""Small random tables with many ties, duplicates, nulls, boundary values and hot keys.

All content, including the corrupted text, is synthetic test data.
"""

import json
import math
import random
from datetime import timedelta

from tallydesk.schemas import BROKER_FEED, LEDGER_FEED
from tests.support import make_broker_trade, day, make_ledger_trade

_SYMBOLS = ["AAA"] * 6 + ["BBB", "CCC", "aaa", " AAA", None]
_NUMBERS = [1.0, 2.5, 2.5, 7.25, 40.0, 0.0, -1.0, math.nan, math.inf, None]
_TIMES = [
    "2025-01-31",
    "2025-02-01T00:00:00",
    "2025-03-09 02:30:00",
    "2025-03-09T02:30:00.123456",
    "2025-05-05",
    "2025-02-30",
    "2025-03-01T24:00:00",
    "2025-03-01T10:00:00.1234567",
    "2025-03-01\n",
    "2025-3-1",
    "0000-01-01",
    "",
    None,
]


def random_broker_trades(rng: random.Random, count: int) -> list[dict]:
    """Generate broker trades over three years, skewed to one position, with some late arrivals."""
    trades = []
    for n in range(count):
        day_offset = rng.choice([rng.randrange(-30, 30) * 15, rng.randrange(-400, 450)])
        trade = make_broker_trade(
            f"B{rng.randrange(1000)}-{n}",
            rng.choice(["BUY", "BUY", "BUY", "SELL", "SELL", "sell"]),
            rng.choice([0.1, 0.2, 0.3, 1.0, 2.0, 5.0, 1e-10]),
            rng.choice([9.0, 10.0, 10.0, 11.5, 14.0]),
            day_offset,
            client_id=rng.choice(["CL-1"] * 7 + ["CL-2", "CL-3", None]),
            symbol=rng.choice(_SYMBOLS),
            received_at=day(day_offset + rng.choice([0] * 6 + [-5, 3, 45, 400])),
        )
        trades.append(trade)
    return trades


def random_ledger_trades(rng: random.Random, count: int) -> list[dict]:
    """Generate ledger trades that are often exactly one week or 30 minutes apart."""
    trades = []
    for n in range(count):
        event_time = day(
            rng.randrange(12) * 3.5 + 160, minutes=rng.choice([0, 0, 30, 60, 91])
        )
        trade = make_ledger_trade(
            f"E{rng.randrange(1000)}-{n}",
            event_time,
            counterparty=rng.choice(["VAULT"] * 6 + ["0xa", "0xb", "0xA", None]),
            symbol=rng.choice(_SYMBOLS),
            side=rng.choice(["BUY", "SELL"]),
            quantity=rng.choice([0.1, 1.0, 3.0, 50.0, 50.0, 400.0, 1000.0]),
            price_usd=rng.choice([10.0, 10.0, 12.0]),
            received_at=event_time + timedelta(days=rng.choice([0] * 5 + [3, 20, 300])),
        )
        trades.append(trade)
    return trades


def _random_ledger_event(rng: random.Random) -> dict:
    wallets = [f"0x{rng.randrange(120)}", f"0x{rng.randrange(120)}", "VAULT", None]
    memo = {
        "wallet_from": rng.choice(wallets),
        "wallet_to": rng.choice(wallets),
        "chain": rng.choice(["main", 'a "b", \\c', "é", None]),
        "settlement_ref": rng.choice(["S1", "S2", None]),
        "nested": {"chain": "other"},
    }
    memo.pop(rng.choice([*memo, *["nothing"] * 25]), None)
    text = json.dumps(
        memo, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return {
        "event_id": f"E{rng.randrange(80)}",
        "event_time": rng.choice(_TIMES[:5] * 3 + _TIMES),
        "symbol": rng.choice([*_SYMBOLS, ""]),
        "asset_class": rng.choice(["share", "bond", "null", None]),
        "direction": rng.choice(
            ["BUY", "SELL", "TRANSFER_IN", "TRANSFER_OUT", "buy", None]
        ),
        "quantity": rng.choice(_NUMBERS[:5] * 2 + _NUMBERS),
        "price_usd": rng.choice(_NUMBERS[:5] * 2 + _NUMBERS),
        "memo_json": rng.choice(
            [text] * 20 + [text[:-1], text + "]", "[]", "null", "", None]
        ),
        "known_anomaly": rng.choice([0] * 12 + [1, None]),
    }


def _random_broker_line(rng: random.Random) -> str:
    broker = rng.choice(["North Desk", "Été 7", "A & B"])
    client = f"CL-{rng.randrange(2)}"
    side = rng.choice(["BUY", "SELL"])
    symbol = rng.choice(["AAA", "BBB"])
    qty, price = (
        rng.choice(["2", "2.0", "3.", ".5", "9", "0", "1.2.3"]) for _ in range(2)
    )
    date = rng.choice(["2025-01-31", "2025-02-10", "2025-04-01", "2025-13-45"])
    line = rng.choice(
        [
            "CONFIRM North Desk: client CL-1 BUY 1.2.3 units AAA @ 5 USD settle 2025-01-02 ref#R",
            f"CONFIRM {broker}: client {client} {side} {qty} units {symbol} @ {price} USD "
            f"settle {date} ref#R",
            f"{broker} TRADE CONF - {symbol} {side} qty={qty} px={price} "
            f"settlement_date={date} client_id={client} ref=R",
            f"Trade advice: {side} order for {client}, {symbol}, quantity {qty}, price {price}, "
            f"broker {broker} , ref R, settles {date}",
            f"[{broker}|{client}|{side}|{symbol}|{qty}|${price}|{date}|R]."
            + rng.choice(["", "END"]),
            rng.choice(["", " \t", "\xa0", "\x0c", "### lost ###"]),
        ]
    )
    return (
        rng.choice(["", "", "\t", "\xa0"])
        + line
        + rng.choice(["", "", " ", "; sent again"])
    )


def _random_staged_trade(rng: random.Random) -> dict:
    return {
        "event_id": rng.choice(
            ["HOT", f"S{rng.randrange(60)}", f"S{rng.randrange(60)}"]
        ),
        "source_feed": rng.choice([LEDGER_FEED, BROKER_FEED]),
        "event_time": rng.choice(_TIMES[:5] * 3 + _TIMES),
        "symbol": rng.choice(_SYMBOLS),
        "side": "BUY",
        "quantity": rng.choice(_NUMBERS[:5] + _NUMBERS),
        "price_usd": rng.choice(_NUMBERS[:5] + _NUMBERS),
        "counterparty": rng.choice(["0xa", None]),
        "extraction_confidence": 1.0,
        "received_at": day(rng.choice([31, 32, 70, 130]), hours=rng.choice([0, 0, 5])),
    }


def _random_case_event(rng: random.Random) -> dict:
    case = rng.choice([0, rng.randrange(60), rng.randrange(60)])
    states = ["DETECTED", "ASSIGNED", "UNDER_REVIEW", "CLEARED", "ESCALATED"]
    return {
        "case_id": f"C{case}",
        "event_id": f"E{rng.randrange(3)}",
        "reviewer": rng.choice(["ann", "bo", "guest", "", None, None]),
        "anomaly_score": rng.choice([case % 7 / 10, case % 7 / 10, None]),
        "case_state": rng.choice([*states, *states, "ON_HOLD", "cleared"]),
        "state_time": day(
            50 + case // 2, hours=rng.choice([0, 0, 1, 5, 19, 29, 29.005, 48])
        ),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every trading desk table, keyed by table name."""
    rng = random.Random(seed)
    booked = random_broker_trades(rng, 400) + random_ledger_trades(rng, 300)
    for trade in booked:
        trade["settlement_ref"] = rng.choice(
            [None, "SHARED", *[f"R{rng.randrange(300)}"] * 4]
        )
    staged = [_random_staged_trade(rng) for _ in range(300)]
    for staged_trade, trade in zip(staged[:60], rng.sample(booked, 60)):
        staged_trade.update(
            event_id=trade["event_id"], source_feed=trade["source_feed"]
        )
    plan_lines = [
        (
            n,
            rng.randrange(3),
            rng.choice(["2025-01", "2025-06", "2031-01"]),
            rng.choice(["share", "unclassified", "other", None]),
            rng.choice([0.0, 100.0, 250.0, None]),
            day(rng.randrange(3)),
        )
        for n in range(60)
    ]
    screened_events = [
        (
            f"E{n}",
            rng.choice([None, day(100), day(181), day(250)]),
            rng.choice(_SYMBOLS),
            1.0,
            2.0,
            rng.choice([0.5, round(rng.random(), 2), rng.random(), math.nan, None]),
            rng.choice([0, 0, 0, 1, 2, None]),
        )
        for n in range(1500)
    ]
    line_positions = rng.sample(
        [(file, n) for file in (0, 7, 123456789) for n in range(120)], 300
    )
    return {
        "ledger_events": [_random_ledger_event(rng) for _ in range(300)] * 2,
        "broker_lines": [
            (*position, _random_broker_line(rng)) for position in line_positions
        ],
        "staged_trades": staged + staged[:40],
        "booked_trades": booked,
        "anomaly_labels": [
            (rng.choice(booked)["event_id"], rng.choice([0, 0, 1, None]))
            for _ in range(600)
        ],
        "screened_events": screened_events,
        "case_events": [_random_case_event(rng) for _ in range(400)],
        "plan_lines": plan_lines + plan_lines[:10],
        "asset_classes": [("AAA", "share"), ("BBB", "bond"), ("ZZZ", "art")],
        "broker_layouts": [
            (
                9,
                "[{broker}|{client}|{side}|{symbol}|{qty}|${price}|{date}|{ref}].",
                0.8,
            ),
            (
                5,
                "[{broker}|{client}|{side}|{symbol}|{qty}|${price}|{date}|{ref}].END",
                0.9,
            ),
            (4, "[{broker}|{client}|{side}|{symbol}|{qty}|${qty}|{date}|{ref}].", 0.5),
        ],
        "reviewers": [("ann", "a"), ("bo", None), ("cy", "a")],
    }
