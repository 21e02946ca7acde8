"""Exact FIFO matching for quantities that could overflow Spark's 38-digit decimals.

A position's few huge trades, in practice corrupt values, are first matched against each other
using high-precision Python decimals. The position's other trades can change each resulting lot
segment by at most their total quantity, so anything above that bound, the ``excess``, is guaranteed
to stay in the segment. Subtracting the excess from its trades affects no other segment and brings
the quantities within range. Regular matching then runs over all trades, and the excess is added
back to its segment.

The excess is stored as a string so that it can be carried forward across years at full precision.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallydesk.functions.numbers import is_finite
from tallydesk.schemas import POSITION_KEY, STRING, UNITS, record
from tallydesk.sources.scratch import materialize

# The decimal type can sum ten billion quantities of this size without overflow.
HUGE_QUANTITY = 1e15

_PIECE_KEY = (*POSITION_KEY, "buy_event_id", "sell_event_id")
_PIECES = record(**dict.fromkeys(_PIECE_KEY, STRING), units=UNITS, excess=STRING)
# Enough digits for any sum of doubles, to nine decimal places.
_DECIMAL_PRECISION = 350


def is_huge() -> Column:
    """Test for a finite quantity above ``HUGE_QUANTITY``; supports Parquet data skipping."""
    return (F.col("quantity") > HUGE_QUANTITY) & is_finite(F.col("quantity"))


def excess_quantity() -> Column:
    """Return a lot segment's excess as a double, or zero if it is null."""
    return F.expr("nvl(DOUBLE(excess), 0)")


@dataclass(frozen=True)
class ReducedTrades:
    """``trades`` reduced to decimal range, and the lot segments (``pieces``) holding the excess."""

    trades: DataFrame
    pieces: DataFrame | None = None

    def with_excess(self, segments: DataFrame) -> DataFrame:
        """Add ``excess`` to each lot segment. A segment without a sell id is still open, and
        one without a buy id is oversold."""
        null_string = F.lit(None).cast(STRING)
        if self.pieces is None:
            return segments.withColumn("excess", null_string)
        join_key = F.array(
            *(name if name in segments.columns else null_string for name in _PIECE_KEY)
        )
        excess_lookup = self.pieces.select(
            F.array(*_PIECE_KEY).alias("_piece"), "excess"
        )
        return segments.join(excess_lookup, join_key == F.col("_piece"), "left").drop(
            "_piece"
        )

    def with_trade_excess(self, trades: DataFrame) -> DataFrame:
        """Add each trade's ``matched_excess`` and ``unmatched_excess`` as doubles."""
        is_matched = F.expr("buy_event_id IS NOT NULL AND sell_event_id IS NOT NULL")
        conditions = {"matched_excess": is_matched, "unmatched_excess": ~is_matched}
        if self.pieces is None:
            return trades.withColumns(dict.fromkeys(conditions, F.lit(0.0)))
        totals = _group_by_trade(self.pieces).agg(
            *(
                F.sum(F.when(cond, excess_quantity())).alias(name)
                for name, cond in conditions.items()
            )
        )
        return trades.join(totals, [*POSITION_KEY, "event_id"], "left").fillna(
            0, list(conditions)
        )


def _group_by_trade(segments: DataFrame) -> GroupedData:
    """Group lot segments by trade, including each under both its buy and its sale."""
    exploded = segments.withColumn(
        "event_id", F.explode(F.array("buy_event_id", "sell_event_id"))
    )
    return exploded.groupBy(*POSITION_KEY, "event_id")


def reduce_huge_trades(taxable: DataFrame) -> ReducedTrades:
    """Subtract the excess from the huge trades in a set of trades to be matched together.

    A trade's quantity is its ``units`` plus the space-separated values in its ``excess``.
    """
    has_excess = is_huge() if "quantity" in taxable.columns else F.isnotnull("excess")
    if taxable.where(has_excess).count() == 0:
        return ReducedTrades(taxable.drop("excess"))
    huge_trades = materialize(taxable.where(has_excess))
    same_position_trades = taxable.join(huge_trades, list(POSITION_KEY), "left_semi")
    margins = same_position_trades.groupBy(*POSITION_KEY).agg(
        F.expr("2 * sum(IF(excess IS NULL, DOUBLE(units), 0)) + 1 AS margin")
    )
    partitioned = huge_trades.join(margins, list(POSITION_KEY)).repartition(
        *POSITION_KEY
    )
    ordered = partitioned.sortWithinPartitions(*POSITION_KEY, "event_time", "event_id")
    segments = materialize(
        ordered.drop("event_time").mapInArrow(_make_matching_udf(), _PIECES)
    )
    capped_units = _group_by_trade(segments).agg(
        F.sum("units").cast(UNITS).alias("units")
    )
    reduced = materialize(
        huge_trades.drop("units").join(capped_units, [*POSITION_KEY, "event_id"])
    )
    trades = taxable.where("excess IS NULL").unionByName(reduced)
    return ReducedTrades(trades.drop("excess"), segments)


def _make_matching_udf() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the UDF for :func:`reduce_huge_trades` as a closure, so it is pickled by value."""
    schema = to_arrow_schema(_PIECES)

    def match_fifo(
        trades: Iterator[dict],
    ) -> Iterator[tuple[str | None, str | None, Decimal]]:
        open_buys: deque[tuple[str, Decimal]] = deque()
        for trade in trades:
            quantity = sum(map(Decimal, trade["excess"].split()), trade["units"])
            if trade["is_buy"]:
                open_buys.append((trade["event_id"], quantity))
                continue
            while quantity > 0:
                buy_id, available = (
                    open_buys.popleft() if open_buys else (None, quantity)
                )
                yield buy_id, trade["event_id"], min(available, quantity)
                quantity -= available
            if quantity < 0:
                open_buys.appendleft((buy_id, -quantity))
        yield from ((buy_id, None, quantity) for buy_id, quantity in open_buys)

    def generate_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (*position, margin), trades in groupby(
            rows, itemgetter(*POSITION_KEY, "margin")
        ):
            for buy_id, sell_id, quantity in match_fifo(trades):
                units = min(quantity, Decimal(int(margin)))
                yield *position, buy_id, sell_id, units, str(quantity - units)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = generate_segments(batches)
        with localcontext(prec=_DECIMAL_PRECISION):
            while chunk := list(islice(segments, 10_000)):
                yield pa.record_batch(
                    list(map(list, zip(*chunk, strict=True))), schema=schema
                )

    return match_partition
