"""Test lot matching, wash sales and basis chains against worked examples and a FIFO reference."""

import random
from collections import defaultdict, deque
from datetime import timedelta
from decimal import Decimal, localcontext

import pytest

from tallydesk.operators import lots, positions, tax
from tallydesk.operators.basis_chain import wash_sale_basis_chain
from tallydesk.plans import tax as jobs
from tallydesk.queries import tax_sql
from tallydesk.schemas import BOOKED_TRADES
from tallydesk.sources import reports
from tallydesk.sources.tables import table_path
from tests.awkward import random_broker_trades
from tests.support import (
    assert_tables_equal,
    make_broker_trade,
    day,
    make_df,
    key_buckets,
    run_sql,
    values,
    write_tables,
)


def parse_trades(spec: str, **overrides) -> list[dict]:
    """Parse semicolon-separated trades, where ``B 10@100 d5`` buys 10 at 100 on day 5."""
    trades = []
    for i, entry in enumerate(spec.split(";")):
        side, quantity, price, days = entry.replace("@", " ").replace("d", "").split()
        numeric_args = float(quantity), float(price), float(days)
        trades.append(
            make_broker_trade(
                f"T{i:04d}", {"B": "BUY", "S": "SELL"}[side], *numeric_args, **overrides
            )
        )
    return trades


def make_taxable_df(spark, trades):
    return lots.select_taxable_trades(make_df(spark, trades, BOOKED_TRADES))


def group_by_position(trades) -> list[list[dict]]:
    grouped = defaultdict(list)
    for trade in sorted(
        trades, key=lambda trade: (trade["event_time"], trade["event_id"])
    ):
        if trade["client_id"] and trade["symbol"]:
            quantity = round(Decimal(str(trade["quantity"])), 9)
            grouped[trade["client_id"], trade["symbol"]].append(
                {**trade, "left": quantity}
            )
    return list(grouped.values())


def reference_fifo_match(position_trades):
    """Yield each sale with its matched ``(buy, quantity)`` lots, decrementing ``left`` in place."""
    open_buys = deque()
    for trade in position_trades:
        if trade["side"] == "BUY":
            open_buys.append(trade)
            continue
        matched_lots = []
        while trade["left"] and open_buys:
            if quantity := min(trade["left"], open_buys[0]["left"]):
                matched_lots.append((open_buys[0], float(quantity)))
            trade["left"] -= quantity
            open_buys[0]["left"] -= quantity
            if not open_buys[0]["left"]:
                open_buys.popleft()
        yield trade, matched_lots


# Each case: trades, lots as (quantity, gain, holding days, wash sale flag), disallowed loss, tax.
EXAMPLES = {
    "partial sale": ("B 10@100 d0; S 4@150 d31", [(4, 200, 31, False)], 0, 64),
    "repurchase": (
        "B 10@100 d0; S 10@80 d31; B 10@82 d45",
        [(10, -200, 31, True)],
        200,
        0,
    ),
    "sale spans buys": (
        "B 5@10 d0; B 5@20 d1; S 8@30 d50",
        [(5, 100, 50, False), (3, 30, 49, False)],
        0,
        41.6,
    ),
    "excess is dropped": (
        "B 5@10 d0; S 8@20 d1; B 4@10 d2; S 4@20 d3",
        [(5, 50, 1, False), (4, 40, 1, False)],
        0,
        28.8,
    ),
    "sale precedes the buy": ("S 3@20 d0; B 3@10 d0", [], 0, 0),
    "term boundary": (
        "B 2@10 d0.5; S 1@110 d366; S 1@110 d366.5",
        [(1, 100, 365, False), (1, 100, 366, False)],
        0,
        50,
    ),
    "buy after 30 days": (
        "B 1@100 d0; S 1@90 d50; B 1@90 d80",
        [(1, -10, 50, True)],
        10,
        0,
    ),
    "buy just too late": (
        "B 1@100 d0; S 1@90 d50; B 1@90 d80.001",
        [(1, -10, 50, False)],
        0,
        0,
    ),
    "own buy counts": ("B 1@100 d0; S 1@90 d30", [(1, -10, 30, True)], 10, 0),
    "losses offset nothing": (
        "B 2@100 d0; S 1@150 d50; S 1@50 d60",
        [(1, 50, 50, False), (1, -50, 60, False)],
        0,
        16,
    ),
    "fractions leave no residue": (
        "B 0.1@10 d0; B 0.2@10 d1; S 0.3@20 d2; S 1@20 d3",
        [(0.1, 1, 2, False), (0.2, 2, 1, False)],
        0,
        0.96,
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_taxed_lots_match_worked_examples(spark, name):
    spec, expected, disallowed_loss, tax_liability = EXAMPLES[name]
    taxed_lots = (
        tax.compute_taxed_lots(make_taxable_df(spark, parse_trades(spec)))
        .orderBy("sell_date", "buy_date")
        .collect()
    )
    actual = [
        (lot.quantity, lot.gain_loss_usd, lot.holding_days, lot.wash_sale_flag)
        for lot in taxed_lots
    ]
    assert actual == expected
    assert sum(lot.disallowed_loss_usd for lot in taxed_lots) == pytest.approx(
        disallowed_loss
    )
    assert sum(lot.est_tax_liability_usd for lot in taxed_lots) == pytest.approx(
        tax_liability
    )


def test_preserves_nine_decimal_places_with_large_totals(spark, hot_keys):
    trades = parse_trades(
        "B 1e20@1 d0; S 1e20@1 d1;" * 4 + "B 0.000000003@1 d2; S 0.000000001@1 d3"
    )
    assert values(lots.open_lots(make_taxable_df(spark, trades)), "open_quantity") == [
        2e-9
    ]
    assert (
        values(lots.realized_lots(make_taxable_df(spark, trades)), "quantity")
        == [1e-9] + [1e20] * 4
    )


def reference_lot_ledger(trades) -> list[tuple]:
    expected = []
    for position_trades in group_by_position(trades):
        for sale, matched_lots in reference_fifo_match(position_trades):
            expected += [
                (buy["event_id"], sale["event_id"], quantity)
                for buy, quantity in matched_lots
            ]
        open_buys = [
            trade
            for trade in position_trades
            if trade["side"] == "BUY" and trade["left"]
        ]
        expected += [(buy["event_id"], "held", float(buy["left"])) for buy in open_buys]
    return sorted(expected)


@pytest.mark.parametrize("seed", range(3))
def test_lot_ledger_matches_fifo_reference(spark, hot_keys, seed):
    trades = random_broker_trades(random.Random(seed), 500)
    ledger_df = (
        lots.build_lot_ledger(make_taxable_df(spark, trades))
        .withColumns(lots.valuation_columns())
        .fillna("held")
    )
    assert values(
        ledger_df, "buy_event_id", "sell_event_id", "quantity"
    ) == reference_lot_ledger(trades)


def reference_wash_sale_chain(trades) -> dict[tuple, tuple]:
    """Return each lot's ``(carried loss, deferred loss)``, keyed by buy and sell event ID."""
    wash_sale_window, result = timedelta(days=30), {}
    for position_trades in group_by_position(trades):
        buys = [
            trade
            for trade in position_trades
            if trade["side"] == "BUY" and trade["left"]
        ]
        for buy in buys:
            buy |= {"size": float(buy["left"]), "free": buy["left"], "per_unit": 0.0}
        for sale, matched_lots in reference_fifo_match(position_trades):
            for buy, _ in matched_lots:
                buy["free"] = 0
            buys_in_window = [
                buy
                for buy in buys
                if abs(buy["event_time"] - sale["event_time"]) <= wash_sale_window
            ]
            for buy, quantity in matched_lots:
                unit_loss = buy["price_usd"] + buy["per_unit"] - sale["price_usd"]
                unreplaced_qty = round(Decimal(str(quantity)), 9) * (unit_loss > 1e-9)
                deferred_loss = 0.0
                for replacement in buys_in_window:
                    replaced_qty = min(unreplaced_qty, replacement["free"])
                    unreplaced_qty, replacement["free"] = (
                        unreplaced_qty - replaced_qty,
                        replacement["free"] - replaced_qty,
                    )
                    replacement["per_unit"] += (
                        unit_loss * float(replaced_qty) / replacement["size"]
                    )
                    deferred_loss += unit_loss * float(replaced_qty)
                result[buy["event_id"], sale["event_id"]] = (
                    quantity * buy["per_unit"],
                    deferred_loss,
                )
        for buy in (buy for buy in buys if buy["left"]):
            result[buy["event_id"], None] = (float(buy["left"]) * buy["per_unit"], 0)
    return result


# Each case: trades, ordered lots as (quantity, adjusted basis, deferred loss, recognized gain).
WASH_SALE_CHAIN_CASES = {
    "one of the replacements is sold": (
        "B 100@100 d0; S 100@50 d40; B 100@50 d50; S 1@50 d200",
        [(100, 10_000, 5_000, 0), (1, 100, 0, -50), (99, 9_900, 0, None)],
    ),
    "two repurchases share the loss": (
        "B 1000@100 d0; S 1000@50 d40; B 1@50 d41; B 999@50 d42",
        [(1_000, 100_000, 50_000, 0), (1, 100, 0, None), (999, 99_900, 0, None)],
    ),
    "partial repurchase": (
        "B 100@100 d0; S 100@50 d40; B 30@60 d50",
        [(100, 10_000, 1_500, -3_500), (30, 3_300, 0, None)],
    ),
    "a replacement serves once": (
        "B 20@100 d0; S 10@90 d40; S 10@80 d41; B 15@70 d50",
        [(10, 1_000, 100, 0), (10, 1_000, 100, -100), (15, 1_250, 0, None)],
    ),
    "a later sale in one piece": (
        "B 10@100 d0; S 10@50 d40; B 20@50 d50; S 20@80 d200",
        [(10, 1_000, 500, 0), (20, 1_500, 0, 100)],
    ),
    "the same sale in two": (
        "B 10@100 d0; S 10@50 d40; B 20@50 d50; S 4@80 d200; S 16@80 d200",
        [(10, 1_000, 500, 0), (4, 300, 0, 20), (16, 1_200, 0, 80)],
    ),
    "a huge replacement keeps the loss": (
        "B 10@100 d0; S 10@50 d40; B 1e30@1 d50; S 4@2 d200",
        [(10, 1_000, 500, 0), (4, 4, 0, 4), (1e30, 1e30, 0, None)],
    ),
}


def test_wash_sale_losses_are_allocated_per_replacement_share(spark):
    trades = [
        trade
        for name, (spec, _) in WASH_SALE_CHAIN_CASES.items()
        for trade in parse_trades(spec, client_id=name)
    ]
    chain_df = wash_sale_basis_chain(make_taxable_df(spark, trades)).fillna("held")
    actual = defaultdict(list)
    for lot in chain_df.orderBy("buy_event_id", "sell_event_id").collect():
        amounts = lot.adjusted_basis_usd, lot.deferred_loss_usd, lot.recognized_gain_usd
        actual[lot.client_id].append((lot.quantity, *amounts))
    assert actual == {
        name: expected for name, (_, expected) in WASH_SALE_CHAIN_CASES.items()
    }


def test_loss_caused_by_basis_adjustment_is_deferred_again(spark):
    trades = parse_trades(
        "B 1@100 d0; S 1@70 d40; B 1@70 d50; S 1@80 d100; B 1@80 d110; S 1@130 d200"
    )
    chain_df = wash_sale_basis_chain(make_taxable_df(spark, trades))
    amount_columns = "adjusted_basis_usd", "deferred_loss_usd", "recognized_gain_usd"
    assert values(
        chain_df, "buy_event_id", *amount_columns, "replacement_event_id"
    ) == [
        ("T0000", 100, 30, 0, "T0002"),
        ("T0002", 100, 20, 0, "T0004"),
        ("T0004", 100, 0, 30, None),
    ]


def test_long_basis_chains_match_sequential_reference(spark, hot_keys):
    rng = random.Random(7)
    round_trips = [
        f"B 1@100 d{n}; S 1@{rng.choice([97, 99, 103])} d{n}" for n in range(700)
    ]
    trades = parse_trades(
        ";".join(round_trips), client_id="CL-9"
    ) + random_broker_trades(rng, 900)
    expected = reference_wash_sale_chain(trades)
    actual = wash_sale_basis_chain(
        make_taxable_df(spark, trades), slice_lots=150
    ).collect()
    assert (
        len(actual) == len(expected)
        and max(lot.carried_loss_usd for lot in actual) > 100
    )
    for lot in actual:
        expected_losses = expected[lot.buy_event_id, lot.sell_event_id]
        assert (lot.carried_loss_usd, lot.deferred_loss_usd) == pytest.approx(
            expected_losses, abs=1e-7
        )

    realized_lots = [lot for lot in actual if lot.sell_event_id]
    open_carried_loss = sum(
        lot.carried_loss_usd for lot in actual if not lot.sell_event_id
    )
    unadjusted_gain = sum(
        lot.proceeds_usd - lot.cost_basis_usd for lot in realized_lots
    )
    assert sum(lot.recognized_gain_usd for lot in realized_lots) == pytest.approx(
        unadjusted_gain + open_carried_loss
    )


def test_loss_carryforward_preserves_holding_period(spark):
    # A loss of 100 in 2026, then short-term and long-term gains of 100 each in 2028.
    gains_spec = "B 1@100 d500; S 1@200 d1100; B 1@100 d1110; S 1@200 d1150"
    trades = parse_trades(f"B 1@200 d0; S 1@100 d400; {gains_spec}", client_id="long")
    trades += parse_trades(
        f"B 1@200 d300; S 1@100 d400; {gains_spec}", client_id="short"
    )
    trades += parse_trades(
        f"B 1@250 d0; S 1@100 d400; {gains_spec}", client_id="larger"
    )
    yearly_tax_df = tax.compute_netted_yearly_tax(
        tax.compute_taxed_lots(make_taxable_df(spark, trades))
    )
    assert values(
        yearly_tax_df,
        "tax_year",
        "client_id",
        "netted_tax_usd",
        "loss_carried_forward_usd",
    ) == [
        (2026, "larger", 0, 150),
        (2026, "long", 0, 100),
        (2026, "short", 0, 100),
        (2028, "larger", 16, 0),
        (2028, "long", 32, 0),
        (2028, "short", 18, 0),
    ]


# Each case: trades, then the expected realized, open and oversold quantities.
OVERFLOW_CASES = {
    "huge sale": ("B 10@1 d0; S 4@2 d1; S 1e25@2 d2", [4, 6], [], [1e25]),
    "and on": (
        "B 10@1 d0; S 1e300@2 d1; B 3@1 d400; S 1@2 d401",
        [10, 1],
        [2],
        [1e300],
    ),
    "huge buy": (
        "B 5@1 d0; B 1e26@1 d1; S 7@2 d2; B 1@1 d3; S 1@2 d400",
        [5, 2, 1],
        [1e26, 1],
        [],
    ),
    "both": ("B 5@1 d0; B 1e40@1 d1; S 7@2 d2; S 1e40@2 d400", [5, 2, 1e40], [], [2]),
    "a speck stays": (
        "B 1e-9@1 d0; B 1e99@1 d1; S 1e99@2 d2",
        [1e-9, 1e99],
        [1e-9],
        [],
    ),
    "piled up": (
        "B 9e23@1 d0;" * 12 + "S 1e25@2 d400",
        [9e23] * 11 + [1e23],
        [8e23],
        [],
    ),
}
OVERFLOW_TRADES = [
    trade
    for name, (spec, *_) in OVERFLOW_CASES.items()
    for trade in parse_trades(spec, client_id=name)
]


@pytest.mark.parametrize(
    ("operator", "order", "column", "place"),
    [
        (lots.realized_lots, ["sell_event_id", "buy_event_id"], "quantity", 1),
        (lots.open_lots, ["buy_event_id"], "open_quantity", 2),
        (lots.oversold_sales, ["sell_event_id"], "uncovered_quantity", 3),
    ],
)
def test_huge_quantities_are_matched_without_overflow(
    spark, operator, order, column, place
):
    actual = {name: [] for name in OVERFLOW_CASES}
    for row in (
        operator(make_taxable_df(spark, OVERFLOW_TRADES)).orderBy(*order).collect()
    ):
        actual[row.client_id].append(row[column])
    assert actual == {
        name: pytest.approx(case[place], rel=1e-15)
        for name, case in OVERFLOW_CASES.items()
    }


def test_oversold_sales_report_matched_quantity(spark):
    trades = parse_trades("B 10@1 d0; S 4@2 d1; S 1e25@2 d2; B 1e30@1 d3; S 3e30@2 d4")
    oversold_df = lots.oversold_sales(make_taxable_df(spark, trades))
    assert values(oversold_df, "matched_quantity", "uncovered_proceeds_usd") == [
        (6, 2e25),
        (1e30, 4e30),
    ]


def test_mixed_magnitude_quantities_match_high_precision_reference(spark, hot_keys):
    rng = random.Random(11)
    trades = random_broker_trades(rng, 500)
    for trade in rng.sample(trades, 150):
        trade["quantity"] = rng.choice(
            [1e15, 2e15, 3e15, 1e24, 1e24, 3e24, 1e60, 1e300]
        )
    with localcontext(prec=400):
        expected = reference_lot_ledger(trades)
    ledger_df = (
        lots.build_lot_ledger(make_taxable_df(spark, trades))
        .withColumns(lots.valuation_columns())
        .fillna("held")
    )
    actual = values(ledger_df, "buy_event_id", "sell_event_id", "quantity")
    assert actual == [
        (*event_ids, pytest.approx(quantity, rel=1e-15))
        for *event_ids, quantity in expected
    ]


def test_huge_trades_are_taxed_carried_forward_exactly_and_reported_as_exceptions(
    spark, tmp_path
):
    tables = write_tables(tmp_path / "tables", booked_trades=OVERFLOW_TRADES)
    output_dir = str(tmp_path)
    summary = jobs.stage_tax(spark, table_path(tables, "booked_trades"), output_dir)
    assert (summary["huge_trades"], summary["realized_lots"]) == (20, 24)
    assert ("huge sale", "AAA", "T0002", 1e25) in values(
        reports.TAX_EXCEPTIONS.read(spark, output_dir)
    )
    staged_df = reports.TAX_STAGING.read(spark, output_dir).filter(
        "client_id = 'huge sale'"
    )
    assert values(staged_df, "net_gain_loss_usd", "lot_count") == [(10, 2)]

    jobs.close_tax_years(spark, table_path(tables, "booked_trades"), output_dir)
    year_summary_df = (
        jobs.TaxYearStore(spark, output_dir).summaries.read().filter("tax_year = 2026")
    )
    assert values(
        year_summary_df,
        "client_id",
        "opening_quantity",
        "closing_quantity",
        "lot_count",
    ) == [
        ("and on", 0, 2, 1),
        ("both", 1e40, 0, 1),
        ("huge buy", 1e26, 1e26, 1),
        ("piled up", pytest.approx(1.08e25), 8e23, 12),
    ]
    extreme_trades = parse_trades("B 1@1 d0; S 1@2e22 d1") + parse_trades(
        OVERFLOW_CASES["huge buy"][0], client_id="CL-2"
    )
    profitability_df = positions.compute_client_profitability(
        make_df(spark, extreme_trades, BOOKED_TRADES)
    )
    assert values(profitability_df, "realized_gain_usd", "open_quantity") == [
        (8, 1e26),
        (2e22, 0),
    ]


@pytest.fixture
def tables(tmp_path):
    return write_tables(
        tmp_path / "tables", booked_trades=random_broker_trades(random.Random(3), 300)
    )


def test_staging_job_writes_unadjusted_lots_and_balanced_totals(
    spark, tmp_path, tables
):
    summary = jobs.stage_tax(spark, table_path(tables, "booked_trades"), str(tmp_path))
    assert summary.pop("huge_trades") == 0
    assert summary == pytest.approx(run_sql(tax_sql.TAX_SUMMARY, tables).to_pylist()[0])
    lot_detail_df = reports.LOT_DETAIL.read(spark, str(tmp_path))
    assert_tables_equal(
        lot_detail_df.drop("wash_sale_flag"), run_sql(tax_sql.REALIZED_LOTS, tables)
    )
    for row in reports.TAX_STAGING.read(spark, str(tmp_path)).collect():
        unadjusted_gain = row.total_proceeds_usd - row.total_cost_basis_usd
        disallowed_loss = row.disallowed_wash_sale_loss_usd
        assert row.net_gain_loss_usd == pytest.approx(unadjusted_gain + disallowed_loss)


def test_close_tax_years_resumes_after_failure_without_duplicate_lots(
    spark, tmp_path, tables, monkeypatch
):
    trades_path = table_path(tables, "booked_trades")
    output_dir = str(tmp_path)
    assert jobs.close_tax_years(spark, trades_path, output_dir, 2024)[
        "years_closed"
    ] == [2023, 2024]

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(positions, "period_summary", raise_connection_error)
        jobs.close_tax_years(spark, trades_path, output_dir)
    assert jobs.close_tax_years(spark, trades_path, output_dir)["years_closed"] == [
        2025,
        2026,
    ]

    columns = ["sell_event_id", "buy_event_id", "quantity", "gain_loss_usd"]
    realized_df = (
        jobs.TaxYearStore(spark, output_dir)
        .realized.read()
        .withColumns(lots.valuation_columns())
    )
    assert_tables_equal(
        realized_df.select(columns),
        run_sql(tax_sql.REALIZED_LOTS, tables).select(columns),
    )


def test_corrections_replace_only_affected_rows_and_delete_stale_rows(spark, tmp_path):
    affected_trades = parse_trades("B 1@10 d0; S 1@20 d10; S 1@30 d400")
    affected_trades[1]["received_at"] = day(500)
    unaffected_trades = [
        make_broker_trade("U1", "BUY", 1, 10, 0, client_id="CL-3"),
        make_broker_trade("U2", "SELL", 1, 20, 5, client_id="CL-3"),
    ]
    tables = write_tables(
        tmp_path / "tables", booked_trades=affected_trades + unaffected_trades
    )
    trades_path = table_path(tables, "booked_trades")
    with key_buckets(spark, 16):
        jobs.stage_on_time_trades(spark, trades_path, str(tmp_path))
    initial_files = set(tmp_path.glob("staged_totals/*/part-*"))
    for _ in range(2):
        summary = jobs.correct_late_trades(spark, trades_path, str(tmp_path))
        assert summary == {"positions_corrected": 1, "huge_trades": 0}

    first_staged_df = spark.read.parquet(f"{tmp_path}/{jobs.FIRST_STAGED}")
    assert ("CL-1", "long_term") in values(
        first_staged_df, "client_id", "holding_period"
    )
    staging_table = jobs.get_correctable_staging_table(spark, str(tmp_path))
    assert_tables_equal(staging_table.read(), run_sql(tax_sql.STAGING_TOTALS, tables))
    (rewritten_file,) = set(tmp_path.glob("staged_totals/*/part-*")) - initial_files
    assert set(values(spark.read.parquet(str(rewritten_file)), "client_id")) == {"CL-1"}
