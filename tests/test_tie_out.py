"""Test lot-to-trade reconciliation with worked examples, a FIFO reference and a stale report."""

import random
from decimal import localcontext

import pytest
from pyspark.sql import functions as F

from tallydesk.operators import lots
from tallydesk.operators.tie_out import reconcile_lots
from tallydesk.plans import tax as jobs
from tallydesk.sources import reports
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import table_path
from tests.awkward import random_broker_trades
from tests.support import values, write_tables
from tests.test_tax import (
    group_by_position,
    reference_fifo_match,
    parse_trades,
    make_taxable_df,
)


def parse_trades_by_symbol(**specs: str) -> list[dict]:
    """Parse one position's trades per symbol, prefixing each event ID with the symbol."""
    return [
        trade | {"event_id": symbol + trade["event_id"]}
        for symbol, spec in specs.items()
        for trade in parse_trades(spec, symbol=symbol)
    ]


def test_oversized_sale_consumes_open_lots_and_reports_excess_as_uncovered(spark):
    trades_df = make_taxable_df(
        spark, parse_trades("B 10@2 d0; S 4@3 d1; S 1e25@4 d2; B 1@5 d3")
    )
    staged_df = materialize(lots.realized_lots(trades_df))
    (actual,) = (
        reconcile_lots(trades_df, staged_df).drop("client_id", "symbol").collect()
    )
    assert actual == (11, 1e25, 10, 1, 1e25, 25, 20, 5, 4e25, 36, 4e25, "oversold")
    assert values(
        reconcile_lots(trades_df, staged_df.filter("quantity = 6")), "status"
    ) == ["break"]


def test_matched_and_unmatched_quantities_equal_fifo_reference(spark, hot_keys):
    rng, expected = random.Random(5), []
    trades = random_broker_trades(rng, 300)
    for trade in rng.sample(trades, 12):
        trade["quantity"] = rng.choice([3e15, 1e25, 2e25, 1e300])
    with localcontext(prec=400):
        for position_trades in group_by_position(trades):
            original_quantities = [trade["left"] for trade in position_trades]
            list(reference_fifo_match(position_trades))
            for trade, quantity in zip(position_trades, original_quantities):
                split_quantities = quantity - trade["left"], trade["left"]
                expected.append(
                    (
                        trade["event_id"],
                        pytest.approx(tuple(map(float, split_quantities)), 1e-12),
                    )
                )
    quantities_df = lots.compute_matched_quantities(make_taxable_df(spark, trades))
    actual = values(quantities_df, "event_id", "matched_quantity", "unmatched_quantity")
    assert [(row[0], row[1:]) for row in actual] == sorted(expected)


def test_modified_missing_and_orphaned_lots_are_flagged_as_breaks(spark):
    symbols = ["cost", "invented", "kept", "lost", "proceeds"]
    trades_df = make_taxable_df(
        spark,
        parse_trades_by_symbol(**dict.fromkeys(symbols, "B 0.3@10 d0; S 0.1@20 d1")),
    )
    staged_df = lots.realized_lots(trades_df).filter("symbol != 'lost'")
    for symbol, column in {
        "cost": "cost_basis_usd",
        "proceeds": "proceeds_usd",
    }.items():
        staged_df = staged_df.withColumn(
            column, F.expr(f"{column} + IF(symbol = '{symbol}', 0.01D, 0)")
        )
    actual = values(
        reconcile_lots(trades_df.filter("symbol != 'invented'"), staged_df),
        "symbol",
        "status",
    )
    assert dict(actual) == {**dict.fromkeys(symbols, "break"), "kept": "tied_out"}


def test_reconciliation_job_flags_position_changed_by_backdated_buy(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    base_spec = "B 5@10 d1; S 5@20 d2"
    booked_trades = parse_trades_by_symbol(
        early=f"{base_spec}; B 5@8 d0", later=f"{base_spec}; B 5@8 d3", short="S 2@7 d0"
    )
    on_time_trades = [trade for trade in booked_trades if trade["price_usd"] != 8]
    before_path, after_path = (
        table_path(write_tables(tmp_path / name, booked_trades=trades), "booked_trades")
        for name, trades in {"before": on_time_trades, "after": booked_trades}.items()
    )
    with pytest.raises(reports.ReportError, match="realized_lots is missing"):
        jobs.reconcile_lots(spark, after_path, output_dir)
    jobs.stage_tax(spark, before_path, output_dir)
    assert list(jobs.reconcile_lots(spark, after_path, output_dir).values()) == [
        3,
        1,
        1,
        14,
    ]
    actual = values(
        reports.LOT_RECONCILIATION.read(spark, output_dir), "symbol", "status"
    )
    assert actual == [("early", "break"), ("later", "tied_out"), ("short", "oversold")]
