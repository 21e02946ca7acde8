"""Tests for the broker scorecard against one month of hand-calculated results."""

from tallydesk.plans.brokers import score_brokers
from tallydesk.sources import reports
from tallydesk.sources.tables import table_path
from tests.support import (
    make_broker_trade,
    day,
    make_ledger_trade,
    values,
    write_tables,
)


def test_duplicate_references_and_timestamps_do_not_fan_out_trades(
    spark, tmp_path, hot_keys
):
    north = {"chain_or_broker": "North"}
    trades = [
        make_ledger_trade("a", day(1), price_usd=9.0, settlement_ref="shared"),
        make_ledger_trade("b", day(1), price_usd=10.0, settlement_ref="shared"),
        make_ledger_trade(
            "c", day(40), price_usd=99.0, quantity=2.0, settlement_ref="agrees"
        ),
        make_broker_trade(
            "before any mark", "BUY", 1, 7, 0, settlement_ref="alone", **north
        ),
        make_broker_trade(
            "overpaid", "BUY", 2, 11, 1, settlement_ref="agrees", **north
        ),
        make_broker_trade(
            "undersold", "SELL", 3, 8, 2, settlement_ref="shared", **north
        ),
        make_broker_trade("sold well", "SELL", 1, 13, 30, received_at=day(31), **north),
        make_broker_trade(
            "nameless", "BUY", 1, 5, 2, symbol=None, settlement_ref="shared"
        ),
    ]
    trades_path = table_path(
        write_tables(tmp_path / "tables", booked_trades=trades), "booked_trades"
    )
    assert score_brokers(spark, trades_path, str(tmp_path)) == {
        "brokers": 2,
        "trade_count": 5,
        "execution_cost_usd": 5,
        "late_trades": 1,
        "settlement_breaks": 2,
    }
    assert values(reports.BROKER_SCORECARD.read(spark, str(tmp_path))) == [
        ("2025-01", "(none)", 1, 5, 0, 0, 0, 0, 1, 1),
        ("2025-01", "North", 4, 66, 3, 60, 2 + 6 - 3, 1, 2, 1),
    ]
