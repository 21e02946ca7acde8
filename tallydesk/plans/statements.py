"""Monthly client statements."""

from pyspark.sql import SparkSession

from tallydesk.operators.lots import build_lot_ledger, select_taxable_trades
from tallydesk.operators.positions import compute_month_end_holdings
from tallydesk.operators.statements import (
    build_client_statements,
    compute_month_end_marks,
)
from tallydesk.plans.job import Metrics, batch_job
from tallydesk.plans.tax import report_exceptions
from tallydesk.schemas import LOT_LEDGER
from tallydesk.session import run_in_parallel
from tallydesk.sources import reports
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import read_trades


@batch_job
def issue_statements(spark: SparkSession, trades: str, output: str) -> Metrics:
    """Build each client's monthly market value roll-forward from purchases, sales and profit.

    Writes ``client_statements`` partitioned by month, the prices used to value the holdings as
    ``statement_marks``, and trades with suspect quantities as ``tax_exceptions``.
    """
    booked_trades = read_trades(spark, trades)
    taxable_trades = select_taxable_trades(booked_trades)
    lot_ledger = materialize(
        build_lot_ledger(taxable_trades)
        .to(LOT_LEDGER)
        .drop("buy_event_id", "sell_event_id")
    )
    holdings = materialize(compute_month_end_holdings(taxable_trades, lot_ledger))
    marks = materialize(compute_month_end_marks(booked_trades, holdings))
    statements = build_client_statements(taxable_trades, lot_ledger, holdings, marks)
    exception_metrics, *_ = run_in_parallel(
        spark,
        lambda: report_exceptions(spark, trades, output),
        lambda: reports.STATEMENTS.write(
            statements.hint("rebalance", "trade_month"), output
        ),
        lambda: reports.STATEMENT_MARKS.write(marks, output),
    )
    return {
        "statements": reports.STATEMENTS.read(spark, output).count(),
        **exception_metrics,
    }
