"""Wash sales, estimated tax and the totals staged for Form 1099-DA.

These are staging estimates, with deliberately simple rules. Any buy within the window makes a
loss a wash sale, regardless of size and including the lot's own buy. The whole loss is disallowed,
and losses do not offset gains. See ``basis_chain`` for how losses would be deferred instead.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.numbers import total
from tallydesk.operators.lots import LONG_TERM_AFTER_DAYS, realized_lots
from tallydesk.operators.ordered import (
    OrderedRows,
    WindowFrame,
    running_max,
    running_min,
    running_sum,
)
from tallydesk.operators.rows import union_by_name
from tallydesk.schemas import POSITION_KEY
from tallydesk.sources.scratch import materialize

STAGING_KEY = (*POSITION_KEY, "holding_period")


@dataclass(frozen=True)
class TaxRules:
    """Thresholds and flat estimated rates used for tax staging."""

    long_term_after_days: int = LONG_TERM_AFTER_DAYS
    wash_window: timedelta = timedelta(days=30)
    short_term_rate: float = 0.32
    long_term_rate: float = 0.18


DEFAULT_TAX_RULES = TaxRules()


def compute_taxed_lots(
    taxable_trades: DataFrame, rules: TaxRules = DEFAULT_TAX_RULES
) -> DataFrame:
    """Compute realized lots with their wash-sale flag, disallowed loss, adjusted gain and tax.

    The wash-sale window contains a buy if and only if it contains the sale's previous or next buy.
    Checking only those two avoids a range join, which would pair every loss with every nearby buy.
    """
    buy_time = F.expr("IF(is_buy, event_time, NULL)")
    lots = realized_lots(
        taxable_trades,
        rules.long_term_after_days,
        previous_buy=running_max(buy_time, WindowFrame.BEFORE),
        next_buy=running_min(buy_time, WindowFrame.AFTER),
    )
    nearest_buy_gap = F.expr("least(sell_date - previous_buy, next_buy - sell_date)")
    is_wash_sale = (F.col("gain_loss_usd") < 0) & (
        nearest_buy_gap <= F.lit(rules.wash_window)
    )
    flagged_lots = lots.withColumn("wash_sale_flag", is_wash_sale).drop(
        "previous_buy", "next_buy"
    )
    return with_tax(flagged_lots, rules)


def with_tax(flagged_lots: DataFrame, rules: TaxRules = DEFAULT_TAX_RULES) -> DataFrame:
    """Add the disallowed loss, adjusted gain and tax to lots with a ``wash_sale_flag`` column."""
    is_long_term = F.col("holding_period") == "long_term"
    tax_rate = F.when(is_long_term, rules.long_term_rate).otherwise(
        rules.short_term_rate
    )
    return flagged_lots.withColumns(
        {
            "disallowed_loss_usd": F.expr("IF(wash_sale_flag, -gain_loss_usd, 0)"),
            "adjusted_gain_usd": F.expr("IF(wash_sale_flag, 0, gain_loss_usd)"),
            "est_tax_liability_usd": F.greatest("gain_loss_usd", F.lit(0.0)) * tax_rate,
        }
    )


def compute_staging_totals(lots: DataFrame, *leading_keys: Column) -> DataFrame:
    """Aggregate taxed lots by any ``leading_keys``, then client, symbol and holding period."""
    return lots.groupBy(*leading_keys, *STAGING_KEY).agg(
        F.sum("proceeds_usd").alias("total_proceeds_usd"),
        F.sum("cost_basis_usd").alias("total_cost_basis_usd"),
        F.sum("adjusted_gain_usd").alias("net_gain_loss_usd"),
        F.sum("disallowed_loss_usd").alias("disallowed_wash_sale_loss_usd"),
        F.sum("est_tax_liability_usd").alias("est_tax_liability_usd"),
        F.count("*").alias("lot_count"),
    )


def compute_yearly_staging_totals(lots: DataFrame) -> DataFrame:
    """Compute the staging totals for each calendar year of sale."""
    return compute_staging_totals(lots, F.year("sell_date").alias("tax_year"))


def compute_netted_yearly_tax(
    lots: DataFrame, rules: TaxRules = DEFAULT_TAX_RULES
) -> DataFrame:
    """Compute each client's yearly tax with loss netting, alongside the staged estimate.

    Losses offset gains across symbols, first within the same holding period and then in the other.
    Any remaining loss carries forward and keeps its holding period.
    """
    is_long_term = F.col("holding_period") == "long_term"
    gain = F.col("adjusted_gain_usd")
    yearly_totals = lots.groupBy(
        F.year("sell_date").alias("tax_year"), "client_id"
    ).agg(
        total(F.when(~is_long_term, gain)).alias("short_term_gain_usd"),
        total(F.when(is_long_term, gain)).alias("long_term_gain_usd"),
        F.sum("est_tax_liability_usd").alias("staged_tax_usd"),
    )
    # Each client has one row per year, so the collected array stays small.
    history = F.sort_array(F.collect_list(F.struct(*yearly_totals.columns)))

    def offset_losses(acc: Column, year: Column) -> Column:
        short = year.short_term_gain_usd + F.least(acc.short, F.lit(0.0))
        long = year.long_term_gain_usd + F.least(acc.long, F.lit(0.0))
        offset = F.when(short * long < 0, F.least(F.abs(short), F.abs(long))).otherwise(
            0.0
        )
        net_gains = {
            "short": short - F.sign(short) * offset,
            "long": long - F.sign(long) * offset,
        }
        return F.struct(*(value.alias(name) for name, value in net_gains.items()))

    history_to_date = F.slice("history", 1, F.col("place") + 1)
    return (
        yearly_totals.groupBy("client_id")
        .agg(history.alias("history"))
        .select("history", F.posexplode("history").alias("place", "year"))
        .withColumn(
            "net",
            F.aggregate(
                history_to_date,
                F.expr("struct(0D AS short, 0D AS long)"),
                offset_losses,
            ),
        )
        .selectExpr(
            "year.*",
            f"""greatest(net.short, 0) * {rules.short_term_rate}D
                + greatest(net.long, 0) * {rules.long_term_rate}D AS netted_tax_usd""",
            "0 - least(net.short, 0) - least(net.long, 0) AS loss_carried_forward_usd",
        )
    )


def summarize_tax(lots: DataFrame) -> DataFrame:
    """Aggregate taxed lots into a single summary row."""
    return lots.agg(
        F.count_distinct("client_id").alias("clients_processed"),
        F.count("*").alias("realized_lots"),
        F.count_if("wash_sale_flag").alias("wash_sale_flagged_lots"),
        total("adjusted_gain_usd").alias("total_net_gain_loss_usd"),
        total("est_tax_liability_usd").alias("total_tax_liability_usd"),
        total("disallowed_loss_usd").alias("total_disallowed_loss_usd"),
    )


# Tie-break order for entries with the same timestamp on a position's timeline.
_WINDOW_OPENS, _BUY, _SALE, _WINDOW_CLOSES = range(4)


def find_wash_sale_replacements(
    taxable_trades: DataFrame, rules: TaxRules = DEFAULT_TAX_RULES
) -> DataFrame:
    """For each wash sale, count the other buys in its window and find the one nearest the sale.

    Each flagged lot adds three marker rows to its position's timeline of buys: window start, sale
    and window end. The difference in the running buy count between the window bounds gives the
    candidate count, and the buys adjacent to the sale give the nearest. Ties go to the earlier buy,
    then to the lower event ID.
    """
    lot_key = ["sell_event_id", "buy_event_id", *POSITION_KEY]
    wash_sales = compute_taxed_lots(taxable_trades, rules).filter("wash_sale_flag")
    wash_sales = materialize(wash_sales.select(*lot_key, "sell_date", "buy_date"))
    window = F.lit(rules.wash_window)
    sold_at = F.col("sell_date")
    marker_times = {
        _WINDOW_OPENS: sold_at - window,
        _SALE: sold_at,
        _WINDOW_CLOSES: sold_at + window,
    }
    markers = [
        F.struct(ts.alias("at"), F.lit(kind).alias("kind"))
        for kind, ts in marker_times.items()
    ]
    timeline = union_by_name(
        wash_sales.select(
            *lot_key,
            (F.col("buy_date") >= sold_at - window).cast("long").alias("own_buys"),
            F.xxhash64(*lot_key).alias("spread"),
            F.inline(F.array(*markers)),
        ),
        taxable_trades.filter("is_buy").selectExpr(
            *POSITION_KEY, "event_time AS at", f"{_BUY} AS kind", "event_id"
        ),
    )
    marker_rows = _with_neighbouring_buys(timeline).filter(F.col("kind") != _BUY)

    previous_buy = F.expr(
        "IF(before.first.event_id = buy_event_id, before.second, before.first)"
    )
    next_buy = F.col("after")
    ts = F.col("at")
    kind = F.col("kind")
    is_next_nearer = previous_buy.isNull() | (
        next_buy["at"] - ts < ts - previous_buy["at"]
    )
    signed_count = (
        F.when(kind == _WINDOW_OPENS, F.col("buys_ahead"))
        .when(kind == _WINDOW_CLOSES, -F.col("buys_ahead"))
        .otherwise(-F.col("own_buys"))
    )
    nearest_buy = F.when(
        kind == _SALE, F.when(is_next_nearer, next_buy).otherwise(previous_buy)
    )
    return (
        marker_rows.groupBy(*lot_key)
        .agg(
            F.sum(signed_count).alias("candidate_count"),
            F.max(nearest_buy).alias("nearest"),
        )
        .selectExpr(
            *lot_key,
            "candidate_count",
            "IF(candidate_count > 0, nearest.event_id, NULL) AS replacement_event_id",
            "IF(candidate_count > 0, nearest.at, NULL) AS replacement_time",
        )
    )


def _with_neighbouring_buys(timeline: DataFrame) -> DataFrame:
    """Add ``buys_ahead``, the next buy (``after``) and the two previous buys (``before``) to each row.

    The timeline is sorted by time descending, with event IDs ascending within a timestamp, which
    matches the priority order for previous buys. Two are needed because the nearest may be the
    lot's own buy.
    """
    with_sort_keys = timeline.selectExpr(
        "*", "TIMESTAMP_NTZ '1970-01-01' - at AS age", "-kind AS turn"
    )
    is_buy = F.col("kind") == _BUY
    buy = F.when(is_buy, F.struct("at", "event_id"))
    sortable_buy = F.when(is_buy, F.struct("age", buy.alias("first")))
    buy_pair = sortable_buy.withField("second", F.col("before.first"))
    return (
        OrderedRows.of(
            with_sort_keys, POSITION_KEY, ["age", "turn", "event_id", "spread"]
        )
        .with_running(
            buys_ahead=running_sum(is_buy.cast("long")),
            after=running_min(buy),
            before=running_min(sortable_buy, WindowFrame.AFTER),
        )
        .with_running(before=running_min(buy_pair, WindowFrame.AFTER))
        .rows
    )
