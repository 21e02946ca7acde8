"""Tests for scalability regressions in physical plans: shuffles, scans, joins and pushdown."""

import re

import pytest

from tallydesk.queries import cases, feeds, finance, loading, models, surveillance, tax


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query) -> str:
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def list_operators(plan: str) -> list[str]:
    """Return the physical plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (tax.fifo_lots, 1),
        (tax.wash_sale_lots, 1),
        (tax.open_lots, 1),
        (surveillance.anomaly_features, 1),
        (surveillance.off_market_trades, 1),
        (surveillance.activity_bursts, 1),
        (surveillance.symbol_zscores, 0),
        (feeds.settlement_reconciliation, 1),
        (cases.case_log, 1),
    ],
)
def test_shuffle_count_without_hot_keys(plan_of, query, shuffles):
    assert list_operators(plan_of(query)).count("Exchange") == shuffles


@pytest.mark.parametrize(
    ("query", "table_scans", "shuffles"),
    [
        (tax.fifo_lots, 1, 4),
        (tax.open_lots, 1, 8),
        (surveillance.anomaly_features, 2, 4),
        (surveillance.activity_bursts, 1, 10),
    ],
)
def test_hot_keys_do_not_add_table_scans(
    spark, plan_of, hot_keys, query, table_scans, shuffles
):
    # A key is hot if it exceeds the average rows per task, so simulate a larger cluster.
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        plan = plan_of(query)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert "_slice" in plan and list_operators(plan).count("Exchange") <= shuffles
    assert len(re.findall("Location: .*booked_trades", plan)) == table_scans


@pytest.mark.parametrize(
    "query",
    [
        finance.missed_plan_from_feeds,
        feeds.repeated_confirmations,
        tax.wash_sale_replacements,
        tax.month_end_positions,
        surveillance.off_market_trades,
        models.roc_auc,
        cases.case_backlog_daily,
    ],
)
def test_no_cartesian_products_nested_loop_joins_or_python_udfs(
    plan_of, hot_keys, query
):
    operators = " ".join(list_operators(plan_of(query)))
    assert "Scan" in operators and not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow", operators
    )


@pytest.mark.parametrize(
    "query", [loading.dedupe_events, cases.case_log, finance.daily_flash]
)
def test_partial_aggregation_precedes_shuffle(plan_of, query):
    operators = list_operators(plan_of(query))
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(tax.fifo_lots)
    assert re.search(r"PushedFilters: .*EqualTo\(source_feed,broker_statement\)", plan)
    assert not re.search(
        "ReadSchema: .*(counterparty|settlement_ref|received_at)", plan
    )
