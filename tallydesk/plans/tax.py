"""Tax jobs: full-history staging, year-end close, and corrections for late-arriving trades.

Each of these also writes ``tax_exceptions``, the trades with an implausibly large quantity. These
trades are still included in lot matching, so review them and reconcile the lots before issuing forms.
"""

from datetime import MAXYEAR
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.trades import is_received_after_trade_month
from tallydesk.operators import positions, tax, tie_out
from tallydesk.operators.huge_trades import is_huge
from tallydesk.operators.lots import (
    TAXABLE_TRADES,
    lots_to_buys,
    build_lot_ledger,
    select_taxable_trades,
)
from tallydesk.operators.rows import figures
from tallydesk.operators.tax import DEFAULT_TAX_RULES, TaxRules
from tallydesk.plans.job import Metrics, batch_job
from tallydesk.schemas import (
    DOUBLE,
    INT,
    LONG,
    LOT_LEDGER,
    POSITION_KEY,
    TAX_STAGING,
    STRING,
    record,
)
from tallydesk.session import run_in_parallel
from tallydesk.sources import reports, storage
from tallydesk.sources.batch_tables import AppendTable
from tallydesk.sources.bucketed_table import BucketedTable, StagedCommitter, Upsert
from tallydesk.sources.scratch import materialize, scratch_scope
from tallydesk.sources.tables import read_dataset, read_trades, write_dataset

CORRECTIONS = "tax_corrections"
FIRST_STAGED = "first_staged_totals"

YEAR_SUMMARY = record(
    tax_year=INT,
    client_id=STRING,
    symbol=STRING,
    opening_quantity=DOUBLE,
    closing_quantity=DOUBLE,
    closing_cost_basis_usd=DOUBLE,
    lot_count=LONG,
    realized_gain_usd=DOUBLE,
)

CORRECTION = record(
    client_id=STRING,
    symbol=STRING,
    late_trades=LONG,
    lots_before=LONG,
    lots_after=LONG,
    disallowed_before_usd=DOUBLE,
    disallowed_after_usd=DOUBLE,
    tax_before_usd=DOUBLE,
    tax_after_usd=DOUBLE,
)


def report_exceptions(spark: SparkSession, trades: str, output: str) -> Metrics:
    """Write the taxable trades with an implausibly large quantity and return their count."""
    taxable_df = select_taxable_trades(read_trades(spark, trades))
    reports.TAX_EXCEPTIONS.write(taxable_df.filter(is_huge()), output)
    return {"huge_trades": reports.TAX_EXCEPTIONS.read(spark, output).count()}


@batch_job
def stage_tax(
    spark: SparkSession, trades: str, output: str, rules: TaxRules = DEFAULT_TAX_RULES
) -> Metrics:
    """Match lots, flag wash sales and stage the totals for Form 1099-DA.

    Writes ``realized_lots``, with unadjusted gains, and ``tax_staging``.
    """
    lots_df = materialize(
        tax.compute_taxed_lots(select_taxable_trades(read_trades(spark, trades)), rules)
    )
    summary_metrics, exception_metrics, *_ = run_in_parallel(
        spark,
        lambda: figures(tax.summarize_tax(lots_df)),
        lambda: report_exceptions(spark, trades, output),
        lambda: reports.LOT_DETAIL.write(lots_df, output),
        lambda: reports.TAX_STAGING.write(tax.compute_staging_totals(lots_df), output),
    )
    return summary_metrics | exception_metrics


@batch_job
def reconcile_lots(spark: SparkSession, trades: str, output: str) -> Metrics:
    """Reconcile the saved ``realized_lots`` against the current trades.

    Writes ``lot_reconciliation``, with one row per position. Rerun staging if there is a mismatch.
    """
    lots_df = reports.LOT_DETAIL.read(spark, output)
    taxable_df = select_taxable_trades(read_trades(spark, trades))
    reports.LOT_RECONCILIATION.write(
        tie_out.reconcile_lots(taxable_df, lots_df), output
    )
    return figures(
        tie_out.summarize_reconciliation(reports.LOT_RECONCILIATION.read(spark, output))
    )


@batch_job
def stage_tax_years(
    spark: SparkSession, trades: str, output: str, rules: TaxRules = DEFAULT_TAX_RULES
) -> Metrics:
    """Stage the tax totals per calendar year of sale, matching lots over the full history.

    Writes ``tax_staging_by_year``, partitioned by year.
    """
    lots_df = tax.compute_taxed_lots(
        select_taxable_trades(read_trades(spark, trades)), rules
    )
    reports.YEARLY_TAX_STAGING.write(tax.compute_yearly_staging_totals(lots_df), output)
    years = sorted(map(int, reports.YEARLY_TAX_STAGING.splits(spark, output)))
    return {"years": years, **report_exceptions(spark, trades, output)}


class TaxYearStore:
    """Output tables for closed tax years. A year is closed once its summary is written."""

    def __init__(self, spark: SparkSession, output: str):
        self.open_lots = AppendTable(
            spark, f"{output}/year_end_lots", LOT_LEDGER, unit="year"
        )
        self.realized = AppendTable(
            spark, f"{output}/lots_sold", LOT_LEDGER, unit="year"
        )
        self.summaries = AppendTable(
            spark, f"{output}/year_summaries", YEAR_SUMMARY, unit="year"
        )


@batch_job
def close_tax_years(
    spark: SparkSession, trades: str, output: str, through_year: int = MAXYEAR
) -> Metrics:
    """Close each tax year after the last closed one, carrying forward the prior year's open lots.

    Writes ``year_end_lots``, ``lots_sold`` and ``year_summaries``, partitioned by year.
    Closed years are never rewritten, so an interrupted run is safe to restart.
    """
    store = TaxYearStore(spark, output)
    taxable_df = select_taxable_trades(read_trades(spark, trades)).to(TAXABLE_TRADES)
    is_pending = F.col("year").between(
        max(store.summaries.batches(), default=0) + 1, through_year
    )
    pending_df = taxable_df.withColumn("year", F.year("event_time")).filter(is_pending)
    # Scan the history once. Sorting by year lets each year's filter skip the other row groups.
    pending_df = materialize(pending_df.sortWithinPartitions("year"))
    years = sorted(pending_df.agg(F.collect_set("year")).first()[0])
    for year in years:
        with scratch_scope(spark):
            _close_year(
                spark,
                store,
                pending_df.filter(F.col("year") == year).drop("year"),
                year,
            )
    return {"years_closed": years, **report_exceptions(spark, trades, output)}


def _close_year(
    spark: SparkSession, books: TaxYearStore, traded: DataFrame, year: int
) -> None:
    opening_lots_df = books.open_lots.read_latest(before=year)
    ledger_df = materialize(
        build_lot_ledger(materialize(lots_to_buys(opening_lots_df)).unionByName(traded))
    )
    run_in_parallel(
        spark,
        lambda: books.open_lots.write(ledger_df.filter("sell_date IS NULL"), year),
        lambda: books.realized.write(ledger_df.filter("sell_date IS NOT NULL"), year),
    )
    summary_df = positions.period_summary(opening_lots_df, traded, ledger_df)
    books.summaries.write(summary_df.withColumn("tax_year", F.lit(year)), year)


def get_correctable_staging_table(spark: SparkSession, output: str) -> BucketedTable:
    """Return the staging table in ``output`` that supports upserts by position key."""
    return BucketedTable(spark, f"{output}/staged_totals", TAX_STAGING, POSITION_KEY)


@batch_job
def stage_on_time_trades(
    spark: SparkSession, trades: str, output: str, rules: TaxRules = DEFAULT_TAX_RULES
) -> Metrics:
    """Stage the tax totals, excluding trades received after the end of their trade month.

    Writes ``staged_totals`` and ``first_staged_totals``, a snapshot that corrections never modify.
    """
    on_time_df = select_taxable_trades(read_trades(spark, trades)).filter(
        ~is_received_after_trade_month()
    )
    staged_df = materialize(
        tax.compute_staging_totals(tax.compute_taxed_lots(on_time_df, rules))
    )
    get_correctable_staging_table(spark, output).replace(staged_df)
    write_dataset(staged_df, f"{output}/{FIRST_STAGED}")
    return {
        "rows_staged": staged_df.count(),
        **report_exceptions(spark, trades, output),
    }


@batch_job
def correct_late_trades(
    spark: SparkSession, trades: str, output: str, rules: TaxRules = DEFAULT_TAX_RULES
) -> Metrics:
    """Rematch lots for positions with late-arriving trades and upsert only their staged totals.

    Updates ``staged_totals``, initializing it from the on-time trades if needed, and writes the
    before and after values to ``tax_corrections``.
    """
    staging_table = get_correctable_staging_table(spark, output)
    if not storage.is_committed(spark, f"{output}/{FIRST_STAGED}"):
        stage_on_time_trades(spark, trades, output, rules)
    taxable_df = select_taxable_trades(read_trades(spark, trades))
    late_by_position = taxable_df.filter(is_received_after_trade_month()).groupBy(
        *POSITION_KEY
    )
    affected_df = materialize(late_by_position.agg(F.count("*").alias("late_trades")))

    def select_metrics(totals_df: DataFrame, label: str) -> DataFrame:
        return totals_df.selectExpr(
            *POSITION_KEY,
            f"lot_count AS lots_{label}",
            f"disallowed_wash_sale_loss_usd AS disallowed_{label}_usd",
            f"est_tax_liability_usd AS tax_{label}_usd",
        )

    first_staged_df = read_dataset(spark, f"{output}/{FIRST_STAGED}", TAX_STAGING)
    before_df = first_staged_df.join(affected_df, list(POSITION_KEY), "left_semi")
    history_df = materialize(
        taxable_df.join(affected_df, list(POSITION_KEY), "left_semi").to(TAXABLE_TRADES)
    )
    after_df = materialize(
        tax.compute_staging_totals(tax.compute_taxed_lots(history_df, rules))
    )
    changes_df = positions.aggregate_positions(
        affected_df,
        select_metrics(before_df, "before"),
        select_metrics(after_df, "after"),
    )
    committer = StagedCommitter(
        spark, f"{staging_table.path}/_corrections", staging_table
    )
    upsert = Upsert(staging_table, after_df, replacing=affected_df)
    corrected_count, *_ = run_in_parallel(
        spark,
        affected_df.count,
        lambda: committer.apply(uuid4().hex, lambda: ([upsert], {})),
        lambda: write_dataset(changes_df.to(CORRECTION), f"{output}/{CORRECTIONS}"),
    )
    return {
        "positions_corrected": corrected_count,
        **report_exceptions(spark, trades, output),
    }
