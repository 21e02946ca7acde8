"""Tests for mark-to-market client statements."""

from datetime import date

from tallydesk.plans.statements import issue_statements
from tallydesk.sources import reports
from tallydesk.sources.tables import table_path
from tests.support import (
    make_broker_trade,
    day,
    make_ledger_trade,
    values,
    write_tables,
)


def test_statements_match_hand_computed_values_and_overwrite_previous_output(
    spark, tmp_path
):
    trades = [
        make_broker_trade("buy", "BUY", 10.0, 100.0, 0),
        make_ledger_trade("small", day(20), quantity=1.0, price_usd=140.0),
        make_ledger_trade("large", day(20, hours=5), quantity=3.0, price_usd=100.0),
        make_broker_trade("oversold", "SELL", 15.0, 120.0, 70),
        make_broker_trade("back again", "BUY", 1.0, 50.0, 130),
    ]
    tables = write_tables(tmp_path / "tables", booked_trades=trades)
    output_dir = str(tmp_path)
    (tmp_path / "client_statements/trade_month=1999-01").mkdir(parents=True)
    assert (
        issue_statements(spark, table_path(tables, "booked_trades"), output_dir)[
            "statements"
        ]
        == 4
    )
    assert values(reports.STATEMENTS.read(spark, output_dir).drop("client_id")) == [
        ("2025-01", 0, 1000, 0, 1100, 0, 100, 100),
        ("2025-02", 1100, 0, 0, 1100, 0, 100, 0),
        ("2025-03", 1100, 0, 1200, 0, 200, 0, 100),
        ("2025-05", 0, 50, 0, 50, 0, 0, 0),
    ]
    assert reports.STATEMENTS.splits(spark, output_dir) == [
        "2025-01",
        "2025-02",
        "2025-03",
        "2025-05",
    ]
    assert values(reports.STATEMENT_MARKS.read(spark, output_dir)) == [
        ("AAA", "2025-01", date(2025, 1, 21), 110),
        ("AAA", "2025-02", date(2025, 1, 21), 110),
        ("AAA", "2025-05", date(2025, 5, 11), 50),
    ]
