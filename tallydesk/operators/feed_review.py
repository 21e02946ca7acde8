"""Data quality and reconciliation reports for the raw feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.text import (
    NONE_LABEL,
    SPACE_CLASS,
    WORD_CLASS,
    fill_null_label,
    strip_whitespace,
)
from tallydesk.functions.trades import is_broker_trade, is_ledger_trade
from tallydesk.operators.finance import UNCLASSIFIED
from tallydesk.operators.layouts import CONFIRMATION_FIELDS
from tallydesk.operators.ordered import (
    OrderedRows,
    WindowFrame,
    running_min,
    running_sum,
)
from tallydesk.sources.scratch import materialize


def group_exceptions_by_pattern(confirmations: DataFrame) -> DataFrame:
    """Group unmatched lines by punctuation pattern to show which new layout would recover the most.

    Each run of words, numbers and whitespace is collapsed to a single ``x``.
    """
    text_regex = f"[{WORD_CLASS}{SPACE_CLASS}.-]+"
    patterns = materialize(
        confirmations.filter("layout_no IS NULL")
        .groupBy(
            F.regexp_replace(strip_whitespace("line_text"), text_regex, "x").alias(
                "shape"
            ),
            "file_id",
        )
        .agg(
            F.count("*").alias("lines"),
            F.min_by("line_text", "line_no").alias("first_text"),
        )
        .groupBy("shape")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("file_count"),
            F.min_by("first_text", "file_id").alias("example_text"),
        )
    )
    line_share = F.col("line_count") / patterns.agg(F.sum("line_count")).scalar()
    return patterns.select(
        "shape",
        "line_count",
        "file_count",
        line_share.alias("line_share"),
        "example_text",
    )


def find_duplicate_confirmations(confirmations: DataFrame) -> DataFrame:
    """Return duplicate confirmation lines, each with its first occurrence and copy number.

    A re-sent line has a new position and therefore a new ID, so deduplicating by ID misses it.
    """
    position_cols = ["file_id", "line_no"]
    matched = confirmations.filter("layout_no IS NOT NULL").select(
        *position_cols, *CONFIRMATION_FIELDS
    )
    occurrences = OrderedRows.of(
        materialize(matched), CONFIRMATION_FIELDS, position_cols
    ).with_running(
        original=running_min(F.struct(*position_cols), WindowFrame.BEFORE),
        copy_no=running_sum(F.lit(1), WindowFrame.BEFORE),
    )
    return occurrences.rows.filter("copy_no > 0").selectExpr(
        *position_cols,
        "original.file_id AS first_file_id",
        "original.line_no AS first_line_no",
        "copy_no",
        "client_id",
        "settlement_ref",
    )


def check_asset_class_conformance(
    events: DataFrame, asset_classes: DataFrame
) -> DataFrame:
    """Compare the asset class the ledger reports for each symbol with the security master."""
    class_counts = events.groupBy(
        fill_null_label("symbol").alias("symbol"),
        fill_null_label("asset_class").alias("claimed_class"),
    ).agg(F.count_distinct("event_id").alias("event_count"))
    master_class = F.col("asset_class")
    claimed_class = F.col("claimed_class")
    status = (
        F.when(master_class.isNull(), "unlisted")
        .when(claimed_class == NONE_LABEL, "unclaimed")
        .when(claimed_class == master_class, "agrees")
        .otherwise("differs")
    )
    return class_counts.join(asset_classes, "symbol", "left").select(
        "symbol",
        "claimed_class",
        F.coalesce(master_class, F.lit(UNCLASSIFIED)).alias("master_class"),
        status.alias("status"),
        "event_count",
    )


def reconcile_settlements(trades: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Reconcile the broker and ledger records for each settlement present in both feeds.

    Uses a single aggregation instead of a join, so a heavily repeated ``settlement_ref`` cannot
    fan out rows. With one leg per feed, the legs match on a column when its min equals its max.
    """
    legs = trades.filter(
        F.col("settlement_ref").isNotNull() & (is_ledger_trade() | is_broker_trade())
    )
    settlements = legs.groupBy("settlement_ref").agg(
        F.count_if(is_ledger_trade()).alias("ledger_rows"),
        F.count_if(is_broker_trade()).alias("broker_rows"),
        F.sum(F.when(is_ledger_trade(), F.col("quantity"))).alias("ledger_quantity"),
        F.sum(F.when(is_broker_trade(), F.col("quantity"))).alias("broker_quantity"),
        F.expr("count(symbol) = 1 OR min(symbol) != max(symbol) AS symbols_differ"),
        F.expr("min(side) != max(side) AS sides_differ"),
    )
    status = (
        F.when(F.greatest("ledger_rows", "broker_rows") > 1, "multiple")
        .when(F.col("symbols_differ"), "symbol_break")
        .when(F.col("sides_differ"), "side_break")
        .when(
            F.expr("abs(ledger_quantity - broker_quantity)") > tolerance,
            "quantity_break",
        )
        .otherwise("matched")
    )
    return (
        settlements.filter("ledger_rows > 0 AND broker_rows > 0")
        .withColumn("status", status)
        .drop("symbols_differ", "sides_differ")
    )
