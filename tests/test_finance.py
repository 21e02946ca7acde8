"""Tests for budget and variance calculations, and for sketch accuracy against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tallydesk.operators import finance, sketches
from tallydesk.plans.finance import report_flash
from tallydesk.queries.finance import active_parties_approx, ticket_quantiles_approx
from tallydesk.queries.surveillance import heavy_counterparties_approx
from tallydesk.schemas import BOOKED_TRADES, DOUBLE, STRING, record
from tallydesk.sources.tables import table_path
from tests.awkward import generate_edge_case_tables
from tests.support import make_broker_trade, make_df, run_sql, write_tables


@pytest.mark.parametrize(
    ("volumes", "budgets", "flagged"),
    [
        (
            {1: 100, 2: 200, 3: 300, 4: 400, 5: 306},
            [102, 102, 153, 204, 306],
            [2, 3, 4],
        ),
        ({1: 0, 2: 50}, [0, 0], []),
        ({1: 100, 6: 100}, [102, 102], []),
        (
            {1: 1_429_963.53, 2: 1_312_254.03, 3: 1_413_267.11},
            [1_458_562.80, 1_458_562.80, 1_398_530.95],
            [2],
        ),
    ],
)
def test_trailing_budget_and_variance_flags(spark, volumes, budgets, flagged):
    schema = record(trade_month=STRING, asset_class=STRING, gross_volume_usd=DOUBLE)
    flash_df = make_df(
        spark, [(f"2025-0{month}", "bond", v) for month, v in volumes.items()], schema
    )
    budget_df = finance.with_trailing_budget(flash_df)
    report = finance.with_variance(budget_df).orderBy("trade_month").collect()
    assert [row.budget_gross_volume_usd for row in report] == pytest.approx(
        budgets, abs=0.01
    )
    assert [row.variance_flag for row in report] == [
        month in flagged for month in volumes
    ]


def test_flash_job_writes_sorted_report_for_standard_instruments(spark, tmp_path):
    trades = [
        make_broker_trade("1", "SELL", 1, 300, 40, symbol="TREIT-A"),
        make_broker_trade("2", "BUY", 1, 100, 0, symbol="TREIT-A"),
        make_broker_trade("3", "BUY", 1, 50, 0, symbol=None),
    ]
    trades_path = table_path(
        write_tables(tmp_path / "tables", booked_trades=trades), "booked_trades"
    )
    assert report_flash(spark, trades_path, str(tmp_path)) == {
        "months_covered": 2,
        "classes_covered": 2,
        "total_gross_volume_usd": 450,
        "rows_flagged": 1,
        "share_flagged": 0.3333,
    }
    (file,) = (tmp_path / "flash_variance").glob("part-*")
    assert [line.split(",")[:4] for line in file.read_text().splitlines()] == [
        ["trade_month", "asset_class", "gross_volume_usd", "net_flow_usd"],
        ["2025-01", "tokenized_reit", "100.0", "-100.0"],
        ["2025-02", "tokenized_reit", "300.0", "300.0"],
        ["2025-01", "unclassified", "50.0", "-50.0"],
    ]


@pytest.fixture(scope="module", params=["sample", "awkward", "large"])
def tables(request, spark, data_dir, tmp_path_factory):
    """Return a directory of input tables; the large dataset exceeds every sketch's capacity."""
    if request.param == "sample":
        return data_dir
    tables_dir = write_tables(
        tmp_path_factory.mktemp("tables"), **generate_edge_case_tables(seed=2)
    )
    if request.param == "large":
        trades_df = spark.range(120_000).selectExpr(
            "'blockchain_ledger' AS source_feed",
            "make_timestamp_ntz(2025, INT(id % 2 + 1), 1, 0, 0, 0) AS event_time",
            "IF(id % 3 = 0, 1, exp(randn(1))) AS quantity",
            "2D AS price_usd",
            "STRING(id DIV 3) AS client_id",
            "STRING(IF(id % 5 < 3, -id, floor(exp(rand(2) * 6)))) AS counterparty",
        )
        trades_df.to(BOOKED_TRADES).toPandas().to_parquet(
            table_path(tables_dir, "booked_trades"),
            schema=to_arrow_schema(BOOKED_TRADES),
        )
    return tables_dir


@pytest.fixture(scope="module")
def trades(tables):
    sql = """
        SELECT strftime(event_time, '%Y-%m') AS month,
               coalesce(asset_class, 'unclassified') AS class,
               quantity * price_usd AS value, client_id, counterparty, source_feed
        FROM booked_trades LEFT JOIN asset_classes USING (symbol)"""
    return run_sql(sql, tables).to_pylist()


def test_ticket_quantiles_are_within_rank_tolerance(spark, tables, trades):
    ticket_sizes = defaultdict(list)
    for trade in sorted(trades, key=lambda trade: trade["value"]):
        ticket_sizes[trade["month"], trade["class"]].append(trade["value"])
    for row in ticket_quantiles_approx(spark, tables).collect():
        exact = ticket_sizes.pop((row.trade_month, row.asset_class))
        assert (
            row.trade_count == len(exact) and row.p50_usd <= row.p90_usd <= row.p99_usd
        )
        for name, fraction in sketches.TICKET_QUANTILES.items():
            assert bisect_left(exact, row[name]) <= (fraction + 0.002) * len(exact) + 1
            assert bisect_right(exact, row[name]) >= (fraction - 0.002) * len(exact) - 1
    assert not ticket_sizes


def test_active_party_counts_are_within_tolerance_at_every_cube_level(
    spark, tables, trades
):
    groups = defaultdict(list)
    for trade in trades:
        for key in product([trade["month"], "all"], [trade["class"], "all"]):
            groups[key].append(trade)
    for row in active_parties_approx(spark, tables).collect():
        group = groups.pop((row.trade_month, row.asset_class))
        assert row.trade_count == len(group)
        estimates = {
            "client_id": row.active_clients,
            "counterparty": row.active_counterparties,
        }
        for party_col, estimate in estimates.items():
            exact = len({trade[party_col] for trade in group} - {None})
            assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)
    assert not groups


def test_heavy_hitters_include_frequent_and_exclude_rare_counterparties(
    spark, tables, trades
):
    ledger = [
        t
        for t in trades
        if t["source_feed"] == "blockchain_ledger" and t["counterparty"]
    ]
    monthly_counts = Counter(trade["month"] for trade in ledger)
    actual = {
        tuple(row[:2]): row
        for row in heavy_counterparties_approx(spark, tables).collect()
    }
    for key, exact in Counter(
        (trade["month"], trade["counterparty"]) for trade in ledger
    ).items():
        month_trades = monthly_counts[key[0]]
        if row := actual.pop(key, None):
            assert row.month_trades == month_trades and exact >= 0.001 * month_trades
            assert abs(row.est_trades - exact) <= 0.001 * month_trades
        else:
            assert exact < 0.002 * month_trades
    assert not actual
