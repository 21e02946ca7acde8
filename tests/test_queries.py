"""Compare each query with its DuckDB reference SQL on sample, edge-case and empty tables."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallydesk.queries import (
    cases,
    cases_sql,
    close,
    close_sql,
    feeds,
    feeds_sql,
    finance,
    finance_sql,
    loading,
    loading_sql,
    models,
    models_sql,
    streams,
    streams_sql,
    surveillance,
    surveillance_sql,
    tax,
    tax_sql,
)
from tests.awkward import generate_edge_case_tables
from tests.support import assert_tables_equal, run_sql, tiny_hot_keys, write_tables

EQUIVALENT_SQL = {
    feeds.extract_feeds_job: feeds_sql.NORMALIZED_TRADES,
    feeds.ledger_csv_scan: feeds_sql.LEDGER_CELLS,
    feeds.broker_text_scan: feeds_sql.NON_BLANK_LINES,
    feeds.ledger_normalize: feeds_sql.NORMALIZED_LEDGER,
    feeds.broker_extract: feeds_sql.EXTRACTED_CONFIRMATIONS,
    feeds.extraction_exceptions: feeds_sql.EXCEPTION_QUEUE,
    feeds.extraction_coverage: feeds_sql.COVERAGE,
    feeds.exception_shapes: feeds_sql.EXCEPTION_PATTERNS,
    feeds.exception_replay: feeds_sql.RECOVERED_CONFIRMATIONS,
    feeds.repeated_confirmations: feeds_sql.DUPLICATE_CONFIRMATIONS,
    feeds.asset_class_conformance: feeds_sql.CLASS_CONFORMANCE,
    feeds.settlement_reconciliation: feeds_sql.SETTLEMENT_RECONCILIATION,
    loading.clean_load_job: loading_sql.TRANSACTIONS,
    loading.dedupe_events: loading_sql.DELIVERY_HISTORY,
    loading.quality_rejects: loading_sql.REJECTS,
    loading.quality_report: loading_sql.QUALITY_REPORT,
    loading.feed_health_daily: loading_sql.FEED_HEALTH,
    loading.incremental_merge_load: loading_sql.MERGED_TRANSACTIONS,
    loading.month_backfill: loading_sql.BACKFILLED_MONTHS,
    loading.daily_load_job: loading_sql.LOAD_LOG,
    finance.finance_flash_job: finance_sql.VARIANCE_REPORT,
    finance.missed_plan_from_feeds: finance_sql.FLAGGED_VARIANCES,
    finance.daily_flash: finance_sql.DAILY_FLASH,
    finance.finance_summary: finance_sql.FINANCE_SUMMARY,
    finance.plan_feed_variance: finance_sql.PLAN_VARIANCE,
    finance.variance_drivers: finance_sql.VARIANCE_BY_SYMBOL,
    finance.flash_restatement: finance_sql.RESTATEMENT,
    finance.volume_forecast: finance_sql.VOLUME_FORECAST,
    finance.network_fee_report: finance_sql.NETWORK_FEES,
    finance.broker_scorecard_job: finance_sql.BROKER_SCORECARD,
    tax.tax_staging_job: tax_sql.STAGING_TOTALS,
    tax.fifo_lots: tax_sql.REALIZED_LOTS,
    tax.wash_sale_lots: tax_sql.TAXED_LOTS,
    tax.tax_summary: tax_sql.TAX_SUMMARY,
    tax.tax_year_staging: tax_sql.YEARLY_STAGING_TOTALS,
    tax.netted_tax_years: tax_sql.NETTED_TAX_YEARS,
    tax.open_lots: tax_sql.OPEN_LOTS,
    tax.oversold_sales: tax_sql.OVERSOLD_SALES,
    tax.lot_reconciliation_job: tax_sql.RECONCILED_POSITIONS,
    tax.wash_sale_replacements: tax_sql.REPLACEMENT_BUYS,
    tax.lot_carry_forward: tax_sql.YEAR_SUMMARIES,
    tax.late_trade_corrections: tax_sql.LATE_TRADE_CORRECTIONS,
    tax.client_profitability: tax_sql.CLIENT_PROFITABILITY,
    tax.month_end_positions: tax_sql.MONTH_END_POSITIONS,
    tax.client_statement_job: tax_sql.CLIENT_STATEMENTS,
    surveillance.labelled_ledger: surveillance_sql.LABELLED_LEDGER,
    surveillance.symbol_zscores: surveillance_sql.SYMBOL_Z_SCORES,
    surveillance.rolling_activity: surveillance_sql.ROLLING_ACTIVITY,
    surveillance.anomaly_features: surveillance_sql.FEATURES,
    surveillance.point_in_time_zscores: surveillance_sql.POINT_IN_TIME_Z_SCORES,
    surveillance.activity_bursts: surveillance_sql.ACTIVITY_BURSTS,
    surveillance.structured_trades: surveillance_sql.STRUCTURED_TRADES,
    surveillance.off_market_trades: surveillance_sql.OFF_MARKET_TRADES,
    surveillance.wallet_clusters: surveillance_sql.WALLET_CLUSTERS,
    surveillance.wallet_exposure_hops: surveillance_sql.WALLET_EXPOSURE,
    models.contamination_alerts: models_sql.RANKED_ALERTS,
    models.alert_metrics: models_sql.ALERT_METRICS,
    models.roc_auc: models_sql.ROC_AUC,
    models.contamination_sweep: models_sql.CONTAMINATION_SWEEP,
    cases.case_log_job: cases_sql.CASE_LOG,
    cases.incremental_case_opening: cases_sql.CASE_REGISTER,
    cases.workflow_summary: cases_sql.WORKFLOW_SUMMARY,
    cases.reviewer_caseload: cases_sql.CASELOAD,
    cases.case_funnel: cases_sql.FUNNEL,
    cases.stage_sla_report: cases_sql.TIME_IN_STAGE,
    cases.case_transition_audit: cases_sql.INVALID_TRANSITIONS,
    cases.case_backlog_daily: cases_sql.DAILY_BACKLOG,
    cases.feedback_validation: cases_sql.FEEDBACK_BY_DECILE,
    cases.compliance_referral_job: cases_sql.REFERRALS,
    close.desk_close_restart: close_sql.STAGING_FROM_FEEDS,
    close.dashboard_data_job: close_sql.CHART_SERIES,
    close.close_to_dashboard_job: close_sql.DASHBOARD_FROM_FEEDS,
    close.exception_recovery_job: close_sql.RESTATED_MONTHS,
    close.kpi_row: close_sql.KPIS,
    streams.stream_ledger_ingest: streams_sql.LEDGER_TRANSACTIONS,
    streams.stream_broker_ingest: streams_sql.BROKER_TRADES,
    streams.stream_flash_variance: finance_sql.VARIANCE_REPORT,
    streams.stream_daily_close: streams_sql.CLOSED_DAYS,
    streams.stream_client_gains: streams_sql.CLIENT_GAINS,
    streams.stream_rolling_activity: streams_sql.COUNTERPARTY_ACTIVITY,
    streams.stream_case_sla: streams_sql.CASE_STATUS,
}

# Expected row counts on empty input for queries that have no reference SQL.
EMPTY_INPUT_ROW_COUNTS = {
    finance.ticket_quantiles_approx: 0,
    finance.active_parties_approx: 1,
    tax.wash_sale_basis_chain: 0,
    surveillance.heavy_counterparties_approx: 0,
    models.aml_detection_job: 0,
    models.forest_fit: 0,
    models.forest_score: 0,
    models.alert_reasons: 0,
    models.feature_drift: 0,
    models.forest_backtest: 0,
    models.supervised_alert_model: 0,
    models.contamination_cut_approx: 1,
    models.roc_auc_approx: 0,
    cases.case_opening_job: 0,
    cases.escalation_model: 0,
    close.desk_close_job: 1,
    streams.stream_alert_scoring: 0,
}


def run_selected_queries(request, spark, tables_dir) -> dict[Callable, Future]:
    """Concurrently run the queries of all selected tests that use the requesting fixture.

    On tables this small, a single query leaves most cores idle.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, tables_dir).toArrow(), query
            )
            for query in (test.callspec.params["query"] for test in reversed(tests))
        }


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def on_sample(request, spark, data_dir):
    return run_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    with tiny_hot_keys(spark):
        return run_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize("query", EQUIVALENT_SQL)
def test_query_matches_sql_on_sample_tables(on_sample, data_dir, query):
    assert_tables_equal(
        on_sample[query].result(), run_sql(EQUIVALENT_SQL[query], data_dir)
    )


@pytest.mark.parametrize("query", EQUIVALENT_SQL)
def test_query_matches_sql_on_edge_case_tables(on_awkward, awkward_dir, query):
    expected = run_sql(EQUIVALENT_SQL[query], awkward_dir)
    assert expected.num_rows > 0
    assert_tables_equal(on_awkward[query].result(), expected)


@pytest.mark.parametrize("query", EQUIVALENT_SQL)
def test_query_matches_sql_on_empty_tables(on_empty, empty_dir, query):
    assert_tables_equal(
        on_empty[query].result(), run_sql(EQUIVALENT_SQL[query], empty_dir)
    )


@pytest.mark.parametrize("query", EMPTY_INPUT_ROW_COUNTS)
def test_query_without_sql_has_expected_row_count_on_empty_tables(on_empty, query):
    assert on_empty[query].result().num_rows == EMPTY_INPUT_ROW_COUNTS[query]
