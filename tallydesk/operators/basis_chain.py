"""Carry deferred wash-sale losses into the basis of replacement lots, through chains of sales.

The rules, per client and symbol:

* A unit's adjusted basis is its cost plus the loss carried into it. If it sells for less, its loss
  is deferred to a replacement unit. A carried loss can therefore turn a gain into a loss, which is
  deferred in turn.
* Replacement units come from buys within the sale's wash window that are still entirely unsold
  after the sale. They are matched oldest first, one for one, and each is used only once. The loss
  on a unit with no replacement is recognized.
* Losses carried into a buy are allocated evenly across its units, and so are released pro rata as
  those units are sold. Holding periods are not adjusted.
* The excess quantity of a huge trade, in practice a corrupt value, is excluded from replacement
  matching on both sides. It only receives its pro rata share of the losses carried into its buy.

Invariant: recognized gains equal the unadjusted FIFO gains plus the losses still deferred in open
lots.

Which units are available depends on all earlier sales, so lots are processed in order. Large
positions are split into slices that run in parallel. A slice is reprocessed whenever its carryover
from earlier slices changes. Since a chain ends at its first gain, this converges quickly, taking at
most as many passes as the position has slices.
"""

from collections import deque
from collections.abc import Callable, Iterator
from decimal import Decimal, localcontext

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.operators.huge_trades import excess_quantity
from tallydesk.operators.lots import build_lot_ledger, valuation_columns
from tallydesk.operators.ordered import (
    OrderedRows,
    WindowFrame,
    as_of_join,
    running_sum,
)
from tallydesk.operators.rows import union_by_name
from tallydesk.operators.tax import DEFAULT_TAX_RULES, TaxRules
from tallydesk.schemas import DOUBLE, POSITION_KEY, UNITS, record
from tallydesk.sources.scratch import materialize

LOTS_PER_SLICE = 500_000

_SLICE_KEYS = [*POSITION_KEY, "slice"]
# A lot's per-unit ``loss`` is deferred to units ``start`` to ``end`` on its position's FIFO axis.
_WASH_SCHEMA = record(start=UNITS, end=UNITS, loss=DOUBLE)
# Losses below this fraction of the price are rounding error and must not consume replacement units.
_EPSILON = 1e-12


def wash_sale_basis_chain(
    taxable: DataFrame,
    rules: TaxRules = DEFAULT_TAX_RULES,
    slice_lots: int = LOTS_PER_SLICE,
) -> DataFrame:
    """Return every sold or open lot with its carried and deferred losses.

    ``washed_quantity`` is the quantity replaced, starting with the buy ``replacement_event_id``.
    """
    ledger = materialize(build_lot_ledger(taxable))
    buy_key = [*POSITION_KEY, "buy_event_id"]
    huge_buys = ledger.filter("excess IS NOT NULL").groupBy(*buy_key)
    excess_by_buy = materialize(
        huge_buys.agg(F.sum(excess_quantity()).alias("buy_excess"))
    )
    ordered_ledger = OrderedRows.of(ledger, POSITION_KEY, ["axis_start"])
    numbered = ordered_ledger.with_running(
        slice=running_sum(F.lit(1), WindowFrame.BEFORE)
    ).rows
    numbered = numbered.join(excess_by_buy, buy_key, "left").fillna({"buy_excess": 0})
    lots = materialize(numbered.withColumn("slice", F.expr(f"slice DIV {slice_lots}")))
    processed = _propagate_until_converged(
        materialize(_with_replacement_range(lots, rules))
    )
    wash_sales = processed.filter("wash IS NOT NULL")
    buy_cols = ["buy_start", "buy_event_id"]
    with_replacement = as_of_join(
        wash_sales, lots, POSITION_KEY, F.col("wash.start"), buy_cols, "replacement"
    )
    return (
        union_by_name(with_replacement, processed.filter("wash IS NULL"))
        .withColumns(
            {
                **valuation_columns(),
                "washed": F.expr("DOUBLE(nvl(wash.end - wash.start, 0))"),
            }
        )
        .withColumn("carried", F.expr("carried * quantity"))
        .withColumn("deferred", F.expr("nvl(wash.loss, 0) * washed"))
        .selectExpr(
            *POSITION_KEY,
            "buy_event_id",
            "sell_event_id",
            "buy_date",
            "sell_date",
            "quantity",
            "proceeds_usd",
            "cost_basis_usd",
            "carried AS carried_loss_usd",
            "cost_basis_usd + carried AS adjusted_basis_usd",
            "washed AS washed_quantity",
            "deferred AS deferred_loss_usd",
            "IF(washed = quantity, 0, gain_loss_usd - carried + deferred) AS recognized_gain_usd",
            "replacement.buy_event_id AS replacement_event_id",
        )
    )


def _with_replacement_range(lots: DataFrame, rules: TaxRules) -> DataFrame:
    """Add each sold lot's range of eligible replacement units on the axis, ``low`` to ``high``."""
    sale_key = [*POSITION_KEY, "sell_event_id", "sell_date"]
    sold_lots = lots.filter("sell_event_id IS NOT NULL")
    sales = materialize(
        sold_lots.groupBy(*sale_key).agg(F.max("buy_end").alias("drawn_to"))
    )
    buys = lots.filter("axis_start = buy_start")
    window_start, window_end = (
        F.col("sell_date") + F.lit(sign * rules.wash_window) for sign in (-1, 1)
    )
    start_cols = ["buy_date", "buy_start"]
    end_cols = ["buy_date", "buy_end"]
    sales = as_of_join(
        sales, buys, POSITION_KEY, window_start, start_cols, "oldest", "forward"
    )
    sales = as_of_join(
        materialize(sales), buys, POSITION_KEY, window_end, end_cols, "newest"
    )
    ranges = sales.filter("oldest IS NOT NULL").selectExpr(
        *sale_key,
        "greatest(drawn_to, oldest.buy_start) AS low",
        "newest.buy_end AS high",
    )
    return union_by_name(
        sold_lots.join(ranges, sale_key, "left"), lots.filter("sell_event_id IS NULL")
    )


def _propagate_until_converged(lots: DataFrame) -> DataFrame:
    """Add each lot's per-unit ``carried`` loss and ``wash``, if any, iterating to convergence."""
    first_pass = materialize(
        _process_slices(lots.withColumn("wash", F.lit(None).cast(_WASH_SCHEMA)))
    )
    later_lots = lots.filter("slice > 0")
    if later_lots.isEmpty():
        return first_pass
    bounds = F.min("buy_start").alias("first"), F.max("buy_end").alias("last")
    slices = materialize(later_lots.groupBy(*_SLICE_KEYS).agg(*bounds))
    processed = materialize(first_pass.join(slices, list(POSITION_KEY), "left_semi"))
    carryover = processed.select(*_SLICE_KEYS, "wash").limit(0)
    while True:
        previous = carryover
        carryover = materialize(_get_carryover_washes(processed, slices))
        diff = union_by_name(
            previous.exceptAll(carryover), carryover.exceptAll(previous)
        )
        changed = materialize(diff.select(*_SLICE_KEYS).distinct())
        if changed.isEmpty():
            return union_by_name(
                processed, first_pass.join(slices, list(POSITION_KEY), "left_anti")
            )
        reprocessed = _process_slices(
            union_by_name(later_lots, carryover).join(changed, _SLICE_KEYS, "left_semi")
        )
        processed = materialize(
            union_by_name(
                processed.join(changed, _SLICE_KEYS, "left_anti"), reprocessed
            )
        )


def _get_carryover_washes(processed: DataFrame, slices: DataFrame) -> DataFrame:
    """Return, for each of ``slices``, the washes from earlier slices that overlap its buys.

    An extra zero-length wash marks how far those slices have consumed the replacement units.
    """
    washes = processed.filter("wash IS NOT NULL").selectExpr(
        *POSITION_KEY, "slice AS giver", "wash"
    )
    source_slices = washes.groupBy(*POSITION_KEY, "giver").agg(
        F.min("wash.start").alias("start"), F.max("wash.end").alias("end")
    )
    overlap_condition = "giver < slice AND start < last AND end > first"
    target_slices = source_slices.join(slices, list(POSITION_KEY)).filter(
        overlap_condition
    )
    candidates = washes.join(target_slices, [*POSITION_KEY, "giver"])
    overlapping = candidates.filter("wash.start < last AND wash.end > first")
    high_water_mark = F.max("end").over(
        Window.partitionBy(*POSITION_KEY).orderBy("slice")
    )
    markers = (
        union_by_name(slices, source_slices.withColumn("slice", F.col("giver") + 1))
        .withColumn("end", high_water_mark)
        .filter("giver IS NULL AND end IS NOT NULL")
        .withColumn("wash", F.expr("struct(end AS start, end, 0D AS loss)"))
    )
    return union_by_name(overlapping, markers).select(*_SLICE_KEYS, "wash")


def _process_slices(df: DataFrame) -> DataFrame:
    """Process each slice in order: first its carryover washes, which have no lot, then its lots."""
    sorted_df = df.repartition(*_SLICE_KEYS).sortWithinPartitions(
        *_SLICE_KEYS, "axis_start", "wash"
    )
    schema = record(df.drop("wash").schema, carried=DOUBLE, wash=_WASH_SCHEMA)
    return sorted_df.mapInArrow(_make_slice_processor(), schema).filter(
        "axis_start IS NOT NULL"
    )


def _make_slice_processor() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the task function for :func:`_process_slices`, as a closure so it pickles by value."""
    input_cols = [
        *_SLICE_KEYS,
        "wash",
        "buy_start",
        "buy_end",
        "buy_excess",
        "units",
        "low",
        "high",
    ]
    price_cols = ["buy_price_usd", "sell_price_usd"]

    class SliceState:
        """Tracks pending washes and the high-water mark of consumed replacement units."""

        def __init__(self) -> None:
            self.waiting: deque[dict] = deque()
            self.used_to = Decimal(0)
            self.buy_start = None
            self.carried = 0.0

        def add(self, wash: dict) -> dict:
            self.waiting.append(wash)
            self.used_to = max(self.used_to, wash["end"])
            return wash

        def enter_buy(self, start: Decimal, end: Decimal, excess: float) -> None:
            total_loss = 0.0
            while self.waiting and (wash := self.waiting[0])["start"] < end:
                overlap = min(wash["end"], end) - max(wash["start"], start)
                total_loss += wash["loss"] * max(float(overlap), 0)
                if wash["end"] > end:
                    break
                self.waiting.popleft()
            self.buy_start, self.carried = start, total_loss / (
                float(end - start) + excess
            )

        def step(self, lot: dict) -> dict | None:
            if lot["wash"]:
                return self.add(lot["wash"])
            if lot["buy_start"] != self.buy_start:
                self.enter_buy(lot["buy_start"], lot["buy_end"], lot["buy_excess"])
            if lot["low"] is None:
                return None
            loss = lot["buy_price_usd"] + self.carried - lot["sell_price_usd"]
            start = max(self.used_to, lot["low"])
            end = min(start + lot["units"], lot["high"])
            is_wash = loss > _EPSILON * lot["sell_price_usd"] and end > start
            return (
                self.add({"start": start, "end": end, "loss": loss})
                if is_wash
                else None
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, state = None, SliceState()
        for batch in batches:
            carried_losses, washes = [], []
            with localcontext(prec=UNITS.precision + 1):
                for lot in batch.select(input_cols + price_cols).to_pylist():
                    if (
                        slice_key := [lot[name] for name in _SLICE_KEYS]
                    ) != current_key:
                        current_key, state = slice_key, SliceState()
                    washes.append(state.step(lot))
                    carried_losses.append(state.carried)
            result = batch.drop_columns("wash").append_column(
                "carried", pa.array(carried_losses)
            )
            yield result.append_column("wash", pa.array(washes, batch["wash"].type))

    return process_partition
