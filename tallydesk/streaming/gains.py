"""Streaming updates of each client's holdings and realized gains."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallydesk.functions.numbers import total
from tallydesk.functions.times import month_key
from tallydesk.operators.lots import (
    TAXABLE_TRADES,
    lots_to_buys,
    build_lot_ledger,
    select_taxable_trades,
)
from tallydesk.operators.ordered import OrderedRows, WindowFrame, running_sum
from tallydesk.operators.positions import OPEN_QUANTITY, build_lot_entries
from tallydesk.operators.rows import union_by_name, with_bloom_filter_flag
from tallydesk.schemas import (
    BOOKED_TRADES,
    DOUBLE,
    LONG,
    LOT_LEDGER,
    MONEY,
    POSITION_KEY,
    STRING,
    TIMESTAMP,
    UNITS,
    record,
)
from tallydesk.session import run_in_parallel
from tallydesk.sources.bucketed_table import BucketedTable, HistoryTable, Upsert
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import empty_table, stream_dataset
from tallydesk.streaming.job import UpsertJob

_TRADES = record(TAXABLE_TRADES, trade_month=STRING)
# Lots are partitioned by sale month. The open-lot partition sorts after all months.
_LOTS = record(LOT_LEDGER, sale_month=STRING)
_LOT_KEY = (*POSITION_KEY, "buy_event_id", "sell_event_id")
_OPEN_LOT_PARTITION = "open"

# USD amounts are repeatedly added and reversed, so they are stored as exact decimals. Amounts that
# would overflow use doubles, which cannot be reversed exactly and are recomputed from the lots.
_USD_COLUMNS = ("realized_gain_usd", "open_cost_basis_usd")
_MAX_EXACT_USD = 1e15
_EXACT_TOTALS = record(
    **dict.fromkeys(("trade_count", "lot_count", "huge_lots"), LONG),
    **dict.fromkeys(_USD_COLUMNS, MONEY),
    open_units=UNITS,
)
_OVERFLOW_COLUMNS = ("open_excess", *(f"huge_{name}" for name in _USD_COLUMNS))
_TOTALS = record(
    _EXACT_TOTALS,
    **dict.fromkeys(_OVERFLOW_COLUMNS, DOUBLE),
    client_id=STRING,
    symbol=STRING,
    last=record(event_time=TIMESTAMP, event_id=STRING),
)


class ClientGains(UpsertJob):
    """Incrementally maintains the FIFO lots and totals of each position.

    In-order trades only add lots and update the open lots that their sales consume. A late trade
    changes the matching from its trade date onward, so its position is rolled back to that date
    by reversing the lots sold since, and the subsequent trades are rematched.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.trades = HistoryTable(
            spark, f"{output}/client_trades", _TRADES, "client_id", "trade_month"
        )
        self.lots = BucketedTable(
            spark, f"{output}/client_lots", _LOTS, _LOT_KEY, "sale_month"
        )
        self.totals = BucketedTable(
            spark, f"{output}/client_gains", _TOTALS, POSITION_KEY
        )
        self.tables = [self.lots, self.totals]

    def stream(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        trades = select_taxable_trades(stream_dataset(reader, input_dir, BOOKED_TRADES))
        return trades.withColumn("trade_month", month_key("event_time")).to(_TRADES)

    def upserts(self, batch: DataFrame, batch_id: int) -> list[Upsert]:
        positions, _ = run_in_parallel(
            self.spark,
            lambda: materialize(self._touched(batch)),
            lambda: self.trades.add(batch, batch_id),
        )
        earliest_late_month, late_count, selling_count, overflow_count = positions.agg(
            month_key(F.expr("min(IF(is_late, since, NULL))")),
            F.count_if("is_late"),
            F.count_if("draws_on_holdings"),
            F.count_if("was_huge"),
        ).first()

        in_order_trades = batch
        if late_count:
            # Materialize separately so a small set of late positions is broadcast and the history is not shuffled.
            late_positions = materialize(
                positions.filter("is_late").select(*POSITION_KEY, "since")
            )
            in_order_trades = batch.join(
                late_positions, list(POSITION_KEY), "left_anti"
            )
        tasks = [
            lambda: (empty_table(self.spark, _LOTS), in_order_trades.to(TAXABLE_TRADES))
        ]
        if selling_count:
            tasks.append(lambda: self._drawn_on(positions.filter("draws_on_holdings")))
        if earliest_late_month:
            tasks.append(lambda: self._wound_back(late_positions, earliest_late_month))
        reversed_lots, trades_to_match = (
            union_by_name(*dfs) for dfs in zip(*run_in_parallel(self.spark, *tasks))
        )
        sale_month = F.coalesce(month_key("sell_date"), F.lit(_OPEN_LOT_PARTITION))
        new_lots = build_lot_ledger(materialize(trades_to_match)).withColumn(
            "sale_month", sale_month
        )
        new_lots = materialize(new_lots.to(_LOTS))

        entries = [
            positions.filter("known IS NOT NULL")
            .select("known.*")
            .drop(*_OVERFLOW_COLUMNS, "last"),
            positions.select(*POSITION_KEY, "trade_count"),
            _compute_position_deltas(reversed_lots, sign=-1).drop(*_OVERFLOW_COLUMNS),
            _compute_position_deltas(new_lots),
        ]
        if overflow_count:
            unchanged_lots = self._lots_of(positions.filter("was_huge")).subtract(
                reversed_lots
            )
            entries.append(
                _compute_position_deltas(unchanged_lots).select(
                    *POSITION_KEY, *_OVERFLOW_COLUMNS
                )
            )
        sums = (
            total(name).alias(name)
            for name in (*_EXACT_TOTALS.names, *_OVERFLOW_COLUMNS)
        )
        # Join the last trade after aggregating: a struct in the aggregation would force a sort of all lots.
        last_trades = positions.selectExpr(
            *POSITION_KEY, "greatest(last, known.last) AS last"
        )
        totals = (
            union_by_name(*entries)
            .groupBy(*POSITION_KEY)
            .agg(*sums)
            .join(last_trades, list(POSITION_KEY))
        )
        lots_upsert = Upsert(self.lots, new_lots, reversed_lots, otherwise_new=True)
        return [lots_upsert, Upsert(self.totals, materialize(totals))]

    def _touched(self, batch: DataFrame) -> DataFrame:
        """Aggregate the batch by position and attach the stored totals as the ``known`` struct.

        ``sold`` is null if a sale quantity overflows, since that sale may consume any lot.
        """
        sort_key = F.struct("event_time", "event_id")
        batch_summary = batch.groupBy(*POSITION_KEY).agg(
            F.count("*").alias("trade_count"),
            F.expr(
                "IF(every(is_buy OR excess IS NULL), sum(IF(is_buy, 0, units)), NULL) AS sold"
            ),
            F.to_date(F.min("event_time")).alias("since"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
        is_late = F.expr("nvl(first <= known.last, false)")
        flags = {
            "is_late": is_late,
            "draws_on_holdings": ~is_late
            & F.expr("NOT sold <=> 0 AND known.open_units > 0"),
            "was_huge": F.col("known.huge_lots") > 0,
        }
        candidates = self.totals.read_around(batch).to(_TOTALS)
        prefiltered = with_bloom_filter_flag(
            candidates, "_wanted", batch, POSITION_KEY
        ).filter("_wanted")
        stored_totals = prefiltered.select(
            *POSITION_KEY, F.struct(*_TOTALS.names).alias("known")
        )
        return batch_summary.join(
            stored_totals, list(POSITION_KEY), "left"
        ).withColumns(flags)

    def _lots_of(self, positions: DataFrame) -> DataFrame:
        candidates = self.lots.read_around(positions)
        return candidates.join(positions, list(POSITION_KEY), "left_semi").to(_LOTS)

    def _drawn_on(self, sales: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the open lots that the batch's sales consume in FIFO order, as lots and as buys."""
        sales = materialize(sales.select(*POSITION_KEY, "sold"))
        open_lots = materialize(
            self._lots_of(sales.withColumn("sale_month", F.lit(_OPEN_LOT_PARTITION)))
        )
        ordered_lots = OrderedRows.of(
            open_lots, POSITION_KEY, ["buy_date", "buy_event_id"]
        )
        cumulative_lots = ordered_lots.with_running(
            ahead=running_sum("units", WindowFrame.BEFORE)
        ).rows
        consumed_lots = cumulative_lots.join(sales, list(POSITION_KEY)).filter(
            "sold IS NULL OR ahead < sold"
        )
        reversed_lots = materialize(consumed_lots.to(_LOTS))
        return reversed_lots, lots_to_buys(reversed_lots)

    def _wound_back(
        self, late_positions: DataFrame, earliest_month: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the lots that late trades may invalidate and the trades to rematch in their place."""

        def read_affected_rows(table: BucketedTable, time_col: str) -> DataFrame:
            candidates = table.read_around(late_positions, since=earliest_month)
            prefiltered = with_bloom_filter_flag(
                candidates, "_wanted", late_positions, POSITION_KEY
            ).filter("_wanted")
            matched = prefiltered.join(late_positions, list(POSITION_KEY))
            return matched.filter(f"{time_col} IS NULL OR DATE({time_col}) >= since")

        reversed_lots = materialize(
            read_affected_rows(self.lots, "sell_date").to(_LOTS)
        )
        opening_lots = reversed_lots.join(late_positions, list(POSITION_KEY)).filter(
            "DATE(buy_date) < since"
        )
        trades_to_replay = read_affected_rows(self.trades, "event_time")
        return reversed_lots, lots_to_buys(opening_lots).unionByName(
            trades_to_replay.to(TAXABLE_TRADES)
        )

    def table(self) -> DataFrame:
        usd_totals = {
            name: F.col(name).cast(DOUBLE) + F.col(f"huge_{name}")
            for name in _USD_COLUMNS
        }
        totals = self.totals.read().withColumns(usd_totals)
        return totals.selectExpr(
            *POSITION_KEY,
            "trade_count",
            "lot_count",
            "realized_gain_usd",
            f"{OPEN_QUANTITY} AS open_quantity",
            "open_cost_basis_usd",
        )


def _compute_position_deltas(lots: DataFrame, sign: int = 1) -> DataFrame:
    """Return each lot's contribution to its position's totals, negated if ``sign`` is negative."""
    amounts: dict[str, Column] = {
        c: F.col(c) for c in ("lot_count", "open_units", "open_excess")
    }
    for name in _USD_COLUMNS:
        fits_decimal = F.abs(name) < _MAX_EXACT_USD
        amounts[name] = F.when(fits_decimal, F.col(name)).cast(MONEY)
        amounts[f"huge_{name}"] = F.when(~fits_decimal, F.col(name))
    amounts["huge_lots"] = F.greatest(
        *(amounts[name] != 0 for name in _OVERFLOW_COLUMNS)
    ).cast(LONG)
    signed_amounts = (
        (-value if sign < 0 else value).alias(name) for name, value in amounts.items()
    )
    return build_lot_entries(lots).select(*POSITION_KEY, *signed_amounts)
