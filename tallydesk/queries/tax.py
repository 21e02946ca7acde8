"""Queries for tax lots, wash sales, holdings and tax staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.operators import basis_chain, lots, positions, tax
from tallydesk.plans import tax as jobs
from tallydesk.plans.statements import issue_statements
from tallydesk.schemas import REALIZED_LOTS
from tallydesk.sources import reports
from tallydesk.sources.scratch import create_scratch_folder
from tallydesk.sources.tables import read_dataset, read_table, table_path


def _read_taxable_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return lots.select_taxable_trades(read_table(spark, data_dir, "booked_trades"))


def tax_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tax staging job and return the saved report."""
    output_dir = create_scratch_folder(spark, "tax")
    jobs.stage_tax(spark, table_path(data_dir, "booked_trades"), output_dir)
    return reports.TAX_STAGING.read(spark, output_dir)


def fifo_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sale to buys in FIFO order and return the realized lots."""
    return lots.realized_lots(_read_taxable_trades(spark, data_dir)).to(REALIZED_LOTS)


def wash_sale_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wash-sale flag, disallowed loss and estimated tax for each realized lot."""
    return tax.compute_taxed_lots(_read_taxable_trades(spark, data_dir)).select(
        "sell_event_id",
        "buy_event_id",
        *tax.STAGING_KEY,
        "gain_loss_usd",
        "wash_sale_flag",
        "disallowed_loss_usd",
        "adjusted_gain_usd",
        "est_tax_liability_usd",
    )


def tax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all taxed lots into a single summary row."""
    return tax.summarize_tax(
        tax.compute_taxed_lots(_read_taxable_trades(spark, data_dir))
    )


def tax_year_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the yearly tax staging job and return the saved totals per calendar year."""
    output_dir = create_scratch_folder(spark, "tax")
    jobs.stage_tax_years(spark, table_path(data_dir, "booked_trades"), output_dir)
    return reports.YEARLY_TAX_STAGING.read(spark, output_dir)


def netted_tax_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's yearly tax, both as staged and after loss netting and carryforward."""
    return tax.compute_netted_yearly_tax(
        tax.compute_taxed_lots(_read_taxable_trades(spark, data_dir))
    )


def open_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buy lots that still have an open quantity."""
    return lots.open_lots(_read_taxable_trades(spark, data_dir))


def oversold_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that exceeded the client's holdings."""
    return lots.oversold_sales(_read_taxable_trades(spark, data_dir))


def lot_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each position's purchases and sales against the lots saved by the tax job."""
    output_dir = create_scratch_folder(spark, "tax")
    trades_path = table_path(data_dir, "booked_trades")
    jobs.stage_tax(spark, trades_path, output_dir)
    jobs.reconcile_lots(spark, trades_path, output_dir)
    return reports.LOT_RECONCILIATION.read(spark, output_dir)


def wash_sale_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replacement purchase for each lot flagged as a wash sale."""
    return tax.find_wash_sale_replacements(_read_taxable_trades(spark, data_dir))


def wash_sale_basis_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot with its carried-in and deferred wash-sale losses."""
    return basis_chain.wash_sale_basis_chain(_read_taxable_trades(spark, data_dir))


def lot_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the first tax year in one run and the rest in another, then return all summaries."""
    output_dir = create_scratch_folder(spark, "tax")
    trades_path = table_path(data_dir, "booked_trades")
    (first_year,) = (
        _read_taxable_trades(spark, data_dir).agg(F.year(F.min("event_time"))).first()
    )
    if first_year is not None:
        jobs.close_tax_years(spark, trades_path, output_dir, through_year=first_year)
    jobs.close_tax_years(spark, trades_path, output_dir)
    return jobs.TaxYearStore(spark, output_dir).summaries.read()


def late_trade_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged totals before and after correction for each position with late trades."""
    output_dir = create_scratch_folder(spark, "tax")
    jobs.correct_late_trades(spark, table_path(data_dir, "booked_trades"), output_dir)
    return read_dataset(spark, f"{output_dir}/{jobs.CORRECTIONS}", jobs.CORRECTION)


def client_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realized and unrealized P&L per client and symbol."""
    return positions.compute_client_profitability(
        read_table(spark, data_dir, "booked_trades")
    )


def month_end_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's holdings and cost basis at each month end."""
    return positions.compute_month_end_positions(_read_taxable_trades(spark, data_dir))


def client_statement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statement job and return the saved monthly statements, marked to market."""
    output_dir = create_scratch_folder(spark, "statements")
    issue_statements(spark, table_path(data_dir, "booked_trades"), output_dir)
    return reports.STATEMENTS.read(spark, output_dir)
