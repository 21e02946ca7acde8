"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import SparkSession

from tallydesk.plans import (
    brokers,
    cases,
    close,
    dashboard,
    delivery,
    extract,
    finance,
    load,
    recovery,
    referrals,
    statements,
    surveillance,
    tax,
)
from tallydesk.session import session_builder
from tallydesk.sources.reports import ReportError
from tallydesk.streaming.cases import CaseSla
from tallydesk.streaming.flash import DailyClose, FlashVariance
from tallydesk.streaming.gains import ClientGains
from tallydesk.streaming.ingest import BrokerIngest, LedgerIngest
from tallydesk.streaming.surveillance import AlertScoring, RollingActivity

BATCH_JOBS = {
    "close": close.close_desk,
    "refresh-cases": close.refresh_cases,
    "recover-exceptions": recovery.recover_exceptions,
    "load-delivery": delivery.load_delivery,
    "extract": extract.extract_feeds,
    "replay-exceptions": extract.replay_exceptions,
    "load": load.clean_and_load,
    "adopt-history": load.adopt_history,
    "merge": load.merge_deliveries,
    "backfill": load.backfill_day,
    "flash": finance.report_flash,
    "stage-tax": tax.stage_tax,
    "reconcile-lots": tax.reconcile_lots,
    "stage-tax-years": tax.stage_tax_years,
    "close-tax-years": tax.close_tax_years,
    "correct-late-trades": tax.correct_late_trades,
    "statements": statements.issue_statements,
    "score-brokers": brokers.score_brokers,
    "detect": surveillance.detect_anomalies,
    "raise-alerts": surveillance.raise_alerts,
    "fit-forest": surveillance.fit_forest,
    "score": surveillance.score_with_forest,
    "explain-alerts": surveillance.explain_alerts,
    "train-detector": surveillance.train_detector,
    "backtest": surveillance.backtest_detector,
    "train-challenger": surveillance.train_challenger,
    "score-challenger": surveillance.score_with_challenger,
    "open-cases": cases.open_cases,
    "open-new-cases": cases.open_new_cases,
    "log-cases": cases.log_cases,
    "refer-cases": referrals.refer_cases,
    "model-escalation": cases.model_escalation,
    "dashboard": dashboard.build_chart_series,
    "kpis": dashboard.report_kpis,
}

STREAM_JOBS = {
    "stream-ledger": LedgerIngest,
    "stream-broker": BrokerIngest,
    "stream-flash": FlashVariance,
    "stream-daily-close": DailyClose,
    "stream-gains": ClientGains,
    "stream-activity": RollingActivity,
    "stream-alerts": AlertScoring,
    "stream-cases": CaseSla,
}


def hours(text: str) -> timedelta:
    """Parse a number of hours into a duration."""
    return timedelta(hours=float(text))


def names(text: str) -> list[str]:
    """Parse a comma-separated list."""
    return text.split(",")


# Maps each job parameter and settings field to its type converter and help text.
OPTIONS: dict[str, tuple[Callable[[str], Any], str]] = {
    "ledger": (str, "the ledger's CSV file, or a folder of them"),
    "header": (names, "what the ledger's files call their nine columns"),
    "single_line": (
        bool,
        "no ledger cell holds a line break, so large files split without a copy",
    ),
    "broker": (str, "a broker's text file, or a folder of them"),
    "exceptions": (str, "an exception queue"),
    "layouts": (str, "the table of added confirmation layouts"),
    "staged": (str, "normalized trades"),
    "trades": (str, "clean trades"),
    "labels": (str, "the table of known anomalies"),
    "scores": (str, "events with a raw_score"),
    "events": (str, "the case system's history"),
    "asset_classes": (str, "the security master"),
    "roster": (str, "the compliance roster"),
    "alerts_folder": (str, "the folder that holds the alert report"),
    "folder": (str, "the folder that holds the reports"),
    "model": (str, "the model's folder"),
    "output": (str, "the folder in which the job keeps its datasets"),
    "table_name": (str, "the catalog name of the transactions table"),
    "stages": (names, "the stages to run now"),
    "resume": (bool, "continue the last run and skip its complete stages"),
    "batch": (int, "the batch's number"),
    "run": (int, "the run's number"),
    "through_year": (int, "the last year to close"),
    "day": (date.fromisoformat, "the day of delivery"),
    "received_at": (datetime.fromisoformat, "the delivery time to give the trades"),
    "received_since": (
        datetime.fromisoformat,
        "take only deliveries from this time on",
    ),
    "received_before": (
        datetime.fromisoformat,
        "take only deliveries before this time",
    ),
    "events_before": (datetime.fromisoformat, "take only events before this time"),
    "before": (datetime.fromisoformat, "learn from the trades before this time"),
    "since": (datetime.fromisoformat, "score the trades from this time on"),
    "contamination": (float, "the share of events to alert"),
    "max_batch_bytes": (int, "how many bytes of files a batch takes; the others wait"),
    "grace": (hours, "hours after a day's end until it is reported"),
    "trailing_months": (int, "how many earlier months form a budget"),
    "growth": (float, "the factor from their mean to the budget"),
    "tolerance": (float, "the variance, as a fraction, above which a month is flagged"),
    "long_term_after_days": (int, "the days after which a lot is long term"),
    "wash_window": (
        hours,
        "hours on either side of a sale in which a buy makes a wash sale",
    ),
    "short_term_rate": (float, "the tax rate on short-term gains"),
    "long_term_rate": (float, "the tax rate on long-term gains"),
    "trees": (int, "the number of trees"),
    "sample_size": (int, "the number of rows behind each tree"),
    "seed": (int, "the seed of the forest's draws"),
    "detected": (hours, "hours allowed until a case is assigned"),
    "assigned": (hours, "hours allowed until its review begins"),
    "under_review": (hours, "hours allowed for the review"),
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    flag, (arg_type, text) = "--" + name.replace("_", "-"), OPTIONS[name]
    if arg_type is bool:
        parser.add_argument(flag, action="store_true", help=text)
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True, help=text)
    else:
        help_suffix = "" if default is None else " (default: %(default)s)"
        parser.add_argument(
            flag, type=arg_type, default=default, help=text + help_suffix
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="tallydesk",
        description="Run one of the desk's jobs. A table is a Parquet path or table:NAME.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in {**BATCH_JOBS, **STREAM_JOBS}.items():
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        if name in STREAM_JOBS:
            subparser.add_argument(
                "--inbox", required=True, help="the folder in which files land"
            )
            subparser.add_argument(
                "--every", help='keep running, at an interval like "1 minute"'
            )
            _add_option(subparser, "max_batch_bytes", job.max_batch_bytes)
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for field, default in vars(parameter.default).items():
                    _add_option(subparser, field, default)
            else:
                _add_option(subparser, parameter.name, parameter.default)
    return parser


def _build_job_kwargs(job: Callable, options: argparse.Namespace) -> dict[str, Any]:
    """Build a job's keyword arguments, including its settings dataclasses, from parsed options."""
    kwargs = {}
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            fields = {
                field: getattr(options, field) for field in vars(parameter.default)
            }
            kwargs[parameter.name] = dataclasses.replace(parameter.default, **fields)
        else:
            kwargs[parameter.name] = getattr(options, parameter.name)
    return kwargs


def _run_command(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, Any] | None:
    if job := BATCH_JOBS.get(options.command):
        return job(spark, **_build_job_kwargs(job, options))
    job = STREAM_JOBS[options.command]
    stream = job(spark, **_build_job_kwargs(job, options))
    stream.max_batch_bytes = options.max_batch_bytes
    if options.every:
        stream.start(options.inbox, processingTime=options.every).awaitTermination()
    else:
        stream.catch_up(options.inbox)
    return None


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its summary metrics as JSON and return the exit code."""
    options = build_parser().parse_args(argv)
    builder = session_builder(f"tallydesk {options.command}")
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    try:
        summary = _run_command(spark, options)
    except (ReportError, FileNotFoundError, ValueError) as error:
        print(f"tallydesk {options.command}: {error}", file=sys.stderr)
        return 1
    if summary is not None:
        print(json.dumps(summary, indent=2))
    return 0
