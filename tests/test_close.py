"""End-to-end tests for the close pipeline, its failure recovery and the CLI."""

import json

import pytest

from tallydesk import cli
from tallydesk.plans import close, extract, load
from tallydesk.plans.dashboard import read_chart_series
from tallydesk.queries import close_sql
from tallydesk.queries.close import desk_close_job
from tallydesk.queries.feeds import export_feeds
from tallydesk.schemas import LEDGER_EVENTS
from tallydesk.sources import reports
from tallydesk.sources.metrics import METRICS
from tallydesk.sources.reports import Report, ReportError
from tallydesk.sources.tables import read_table, table_path
from tallydesk.streaming.flash import FlashVariance
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_tables_equal,
    make_confirmation,
    run_sql,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=4)
    )


def test_close_reports_expected_stage_metrics(spark, data_dir):
    metrics = desk_close_job(spark, data_dir).toArrow()
    expected = run_sql(close_sql.NON_MODEL_METRICS, data_dir)
    assert_tables_equal(metrics.select(expected.column_names), expected)
    (actual,) = metrics.to_pylist()
    assert (
        actual["total_cases_opened"] == actual["n_flagged"] > 0
        and actual["roc_auc"] > 0.95
    )


def test_close_resumes_from_failed_tax_stage(spark, tables, tmp_path, monkeypatch):
    feeds = export_feeds(spark, tables)
    output_dir = str(tmp_path)
    original_write = Report.write

    def fail_on_tax_staging(report, df, folder):
        if report is reports.TAX_STAGING:
            raise ConnectionError
        original_write(report, df, folder)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Report, "write", fail_on_tax_staging)
        close.close_desk(spark, *feeds, output_dir, table_name="resumed")
    assert not (tmp_path / "metrics.json").exists()
    with pytest.raises(ReportError):
        reports.TAX_STAGING.read(spark, output_dir)

    spark.sql("DROP TABLE resumed")
    tax_reports = (reports.LOT_DETAIL.name, reports.TAX_EXCEPTIONS.name)
    completed_files = {
        file for file in tmp_path.rglob("part-*") if file.parent.name not in tax_reports
    }
    resumed = close.close_desk(
        spark, *feeds, output_dir, table_name="resumed", resume=True
    )
    assert completed_files <= set(tmp_path.rglob("part-*"))
    expected = run_sql(close_sql.STAGING_FROM_FEEDS, tables)
    assert_tables_equal(reports.TAX_STAGING.read(spark, output_dir), expected)
    assert list(json.loads((tmp_path / "metrics.json").read_text())) == METRICS.names

    rerun = close.close_desk(spark, *feeds, output_dir, table_name="resumed")
    assert not completed_files & set(tmp_path.rglob("part-*"))
    assert rerun.pop("workflow") == resumed["workflow"]
    assert all(
        metrics == pytest.approx(resumed[stage]) for stage, metrics in rerun.items()
    )


def test_close_reports_corrupt_quantity_and_computes_tax_for_other_clients(
    spark, tmp_path
):
    # Synthetic data: CL-1 sells 4 of 10 units at a gain of 50 each; CL-2 has a corrupt quantity.
    sale = make_confirmation(4, side="SELL", price=55, date="2025-03-05")
    lines = [make_confirmation(10), sale, make_confirmation(10**25, client="CL-2")]
    (tmp_path / "broker.txt").write_text("\n".join(lines))
    (tmp_path / "ledger.csv").write_text(",".join(LEDGER_EVENTS.names))
    feeds = (f"{tmp_path}/ledger.csv", f"{tmp_path}/broker.txt")
    output_dir = f"{tmp_path}/close"
    close.close_desk(spark, *feeds, output_dir, table_name="garbled")
    tax_metrics = json.loads((tmp_path / "close" / "metrics.json").read_text())["tax"]
    assert (tax_metrics["huge_trades"], tax_metrics["total_tax_liability_usd"]) == (
        1,
        64,
    )
    assert values(reports.TAX_EXCEPTIONS.read(spark, output_dir), "client_id") == [
        "CL-2"
    ]
    assert values(reports.TAX_STAGING.read(spark, output_dir), "client_id") == ["CL-1"]


def test_close_rejects_mixing_stages_from_different_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(extract, "extract_feeds", lambda *_: {})
    monkeypatch.setattr(
        load, "clean_and_load", lambda *_: pytest.fail("the load must not start")
    )
    close.close_desk(spark, "ledger", "broker", str(tmp_path), stages=["extract"])
    with pytest.raises(ValueError, match="was started with"):
        close.close_desk(spark, "other ledger", "broker", str(tmp_path), resume=True)
    with pytest.raises(ValueError, match="needs stage extract"):
        close.close_desk(spark, "ledger", "broker", str(tmp_path), stages=["etl"])


def test_dashboard_reads_reports_from_upstream_commands(
    spark, tables, tmp_path, capsys
):
    trade_args = ["--trades", table_path(tables, "booked_trades")]
    output_args = ["--output", str(tmp_path)]
    assert cli.main(["flash", *trade_args, *output_args, "--tolerance", "1e9"]) == 0
    assert json.loads(capsys.readouterr().out)["rows_flagged"] == 0
    assert cli.main(["dashboard", "--folder", str(tmp_path)]) == 1
    assert "tax_staging is missing" in capsys.readouterr().err

    assert cli.main(["stage-tax", *trade_args, *output_args]) == 0
    assert (
        cli.main(
            ["log-cases", "--events", table_path(tables, "case_events"), *output_args]
        )
        == 0
    )
    assert cli.main(["dashboard", "--folder", str(tmp_path)]) == 0
    files = (tmp_path / "chart_series").glob("part-*")
    lines = [line for file in files for line in file.read_text().splitlines()]
    series = {json.loads(line)["series"] for line in lines}
    assert series == {"gross", "budget", "variance", "tax", "funnel", "reviewers"}


def test_cli_close_to_dashboard_end_to_end(spark, tables, tmp_path, capsys):
    def run_cli(*args):
        assert cli.main(args) == 0
        return json.loads(capsys.readouterr().out)

    (ledger, broker), output_dir = export_feeds(spark, tables), str(tmp_path)
    options = ["--table-name", "closed", "--trees", "10", "--contamination", "0.2"]
    close_args = [
        "close",
        "--ledger",
        ledger,
        "--broker",
        broker,
        "--output",
        output_dir,
        *options,
    ]
    close_metrics = run_cli(*close_args)
    assert (
        close_metrics["workflow"]["still_open"]
        == close_metrics["aml"]["n_flagged"]
        > 10
    )
    assert run_cli("dashboard", "--folder", output_dir)["points"] > 5
    kpis = run_cli("kpis", "--folder", output_dir)
    assert (kpis["pass_rate"], kpis["escalated"]) == (
        close_metrics["etl"]["pass_rate"],
        0,
    )

    event_args = ["--events", table_path(tables, "case_events")]
    case_metrics = run_cli("log-cases", *event_args, "--output", output_dir)
    assert run_cli(*close_args, "--resume") == close_metrics
    assert (
        run_cli("kpis", "--folder", output_dir)["escalated"]
        == case_metrics["escalated"]
        > 0
    )

    assert not list((tmp_path / "chart_series").glob("part-*"))
    run_cli("refresh-cases", *event_args, "--output", output_dir)
    refreshed_series = read_chart_series(spark, output_dir).toArrow()
    expected = {name: close_metrics[name] for name in METRICS.names} | {
        "workflow": case_metrics
    }
    assert json.loads((tmp_path / "metrics.json").read_text()) == expected

    run_cli(*close_args, *event_args, "--stages", "extract")
    assert cli.main(["refresh-cases", *event_args, "--output", output_dir]) == 1
    assert cli.main(["dashboard", "--folder", output_dir]) == 1
    assert not list((tmp_path / "chart_series").glob("part-*"))
    assert run_cli(*close_args, *event_args, "--resume")["workflow"] == case_metrics
    assert_tables_equal(read_chart_series(spark, output_dir), refreshed_series)
    assert run_cli("dashboard", "--folder", output_dir)["points"] > 5


def test_stream_command_processes_only_new_files(spark, tables, tmp_path):
    inbox_dir = f"{tmp_path}/inbox"
    output_dir = f"{tmp_path}/output"
    trades_df = read_table(spark, tables, "booked_trades")
    for delivery_no in (1, 2):
        trades_df.write.parquet(f"{inbox_dir}/{delivery_no}")
        assert (
            cli.main(["stream-flash", "--inbox", inbox_dir, "--output", output_dir])
            == 0
        )
        total_trades = sum(
            values(FlashVariance(spark, output_dir).table(), "trade_count")
        )
        assert total_trades == delivery_no * trades_df.count()


@pytest.mark.parametrize("command", [*cli.BATCH_JOBS, *cli.STREAM_JOBS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"tallydesk {command}" in capsys.readouterr().out
