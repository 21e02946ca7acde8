"""Deduplication, data quality validation and related reports.

Events are deduplicated with an aggregation rather than a window, so partial aggregation reduces
even a heavily redelivered event to one row per task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.numbers import is_positive, nan_to_null, safe_ratio, total
from tallydesk.functions.times import (
    epoch_micros,
    hours_between,
    month_key,
    parse_event_time,
)
from tallydesk.functions.trades import notional
from tallydesk.operators.rows import nulls_last_sort_fields, with_bloom_filter_flag
from tallydesk.schemas import (
    DOUBLE,
    NORMALIZED_TRADES,
    REJECTS,
    STAGED_TRADES,
    TRANSACTIONS,
)

EVENT_KEY = ("source_feed", "event_id")

# Raw ledger events have no delivery time. Among an event's valid versions, keep the one that sorts
# first by its event time string and then by these columns.
LEDGER_VERSION_ORDER = (
    "symbol",
    "side",
    "quantity",
    "price_usd",
    "counterparty",
    "chain_or_broker",
    "settlement_ref",
)

_CONTENT_COLUMNS = [name for name in NORMALIZED_TRADES.names if name not in EVENT_KEY]
_NUMERIC_COLUMNS = [
    field.name for field in NORMALIZED_TRADES if field.dataType == DOUBLE
]


def defect_conditions() -> dict[str, Column]:
    """Return the quality rules by name. Each is true, never null, for a row that violates it."""
    return {
        "bad_quantity": ~is_positive(F.col("quantity")),
        "bad_price": ~is_positive(F.col("price_usd")),
        "bad_time": parse_event_time(F.col("event_time")).isNull(),
    }


def is_valid() -> Column:
    """Return whether a normalized trade passes all quality rules."""
    return ~F.greatest(*defect_conditions().values())


def rejection_reason() -> Column:
    """Return the comma-separated names of all rules that a normalized trade violates."""
    return F.concat_ws(
        ",",
        *(
            F.when(is_violated, name)
            for name, is_violated in defect_conditions().items()
        ),
    )


def latest_first_sort_key() -> Column:
    """A value that sorts the latest delivery first, and one without a delivery time last."""
    return F.coalesce(-epoch_micros(F.col("received_at")), F.lit(2**63 - 1))


def _select_preferred_rows(deliveries_df: DataFrame, *count_aggs: Column) -> DataFrame:
    """Return the highest-priority row per event, with ``is_valid`` and the given aggregates."""
    sort_key = F.struct(
        (~is_valid()).alias("is_invalid"),
        latest_first_sort_key().alias("age"),
        *nulls_last_sort_fields(deliveries_df, _CONTENT_COLUMNS),
        "received_at",
        F.struct(*_NUMERIC_COLUMNS).alias("as_sent"),
    )
    events_df = deliveries_df.groupBy(*EVENT_KEY).agg(
        F.min(sort_key).alias("kept"), *count_aggs
    )
    return events_df.selectExpr(
        "* EXCEPT (kept)",
        *(
            f"kept.as_sent.{name}" if name in _NUMERIC_COLUMNS else f"kept.{name}"
            for name in _CONTENT_COLUMNS
        ),
        "kept.received_at",
        "NOT kept.is_invalid AS is_valid",
    )


def deduplicate(deliveries_df: DataFrame, stored: bool = False) -> DataFrame:
    """Return one row per feed and event, with ``is_valid`` and ``delivery_count``.

    Valid deliveries take precedence, so a malformed retry cannot overwrite a valid row. Ties are
    broken by latest delivery, then by smallest values, so the result is independent of row order.

    Set ``stored`` if the input is cheap to rescan. Keys are then counted first, so that events
    delivered only once can skip the sort and shuffle.
    """
    count_agg = F.count("*").alias("delivery_count")
    if not stored:
        return _select_preferred_rows(deliveries_df, count_agg)
    duplicate_keys_df = (
        deliveries_df.groupBy(*EVENT_KEY).agg(count_agg).filter("delivery_count > 1")
    )
    flagged_df = with_bloom_filter_flag(
        deliveries_df, "_may_repeat", duplicate_keys_df, EVENT_KEY
    )
    deduped_df = _select_preferred_rows(flagged_df.filter("_may_repeat"), count_agg)
    singleton_cols = {"delivery_count": F.lit(1), "is_valid": is_valid()}
    return (
        flagged_df.filter("NOT _may_repeat")
        .withColumns(singleton_cols)
        .select(deduped_df.columns)
        .union(deduped_df)
    )


def build_delivery_history(deliveries_df: DataFrame) -> DataFrame:
    """Like :func:`deduplicate`, plus ``version_count``: the number of distinct payloads per event."""
    versions_df = (
        deliveries_df.withColumns(
            {name: nan_to_null(name) for name in _NUMERIC_COLUMNS}
        )
        .groupBy(*EVENT_KEY, *_CONTENT_COLUMNS)
        .agg(
            F.max("received_at").alias("received_at"), F.count("*").alias("deliveries")
        )
    )
    return _select_preferred_rows(
        versions_df,
        F.sum("deliveries").alias("delivery_count"),
        F.count("*").alias("version_count"),
    )


def enrich(trades_df: DataFrame) -> DataFrame:
    """Add notional, trade date and trade month. ``event_time`` must already be a timestamp."""
    return trades_df.withColumns(
        {
            "notional_usd": notional(),
            "trade_date": F.to_date("event_time"),
            "trade_month": month_key("event_time"),
        }
    )


def with_parsed_time(trades_df: DataFrame) -> DataFrame:
    """Parse the ``event_time`` string of normalized trades into a timestamp."""
    return trades_df.withColumn("event_time", parse_event_time(F.col("event_time")))


def select_accepted(events_df: DataFrame) -> DataFrame:
    """Return the valid deduplicated events, conformed to the transactions schema."""
    return enrich(with_parsed_time(events_df.filter("is_valid"))).to(TRANSACTIONS)


def select_rejected(trades_df: DataFrame) -> DataFrame:
    """Return the trades that fail validation, with a flag per rule and a ``reason``.

    For deduplicated input, these are the events with no valid delivery.
    """
    rejection_cols = {**defect_conditions(), "reason": rejection_reason()}
    return trades_df.filter(~is_valid()).withColumns(rejection_cols).to(REJECTS)


def clean(deliveries_df: DataFrame, stored: bool = False) -> DataFrame:
    """Deduplicate, validate and enrich. Trades without ``received_at`` count as one delivery."""
    return select_accepted(deduplicate(deliveries_df.to(STAGED_TRADES), stored))


def compute_event_outcomes(deliveries_df: DataFrame) -> DataFrame:
    """Compute only ``is_valid`` and ``delivery_count``; much cheaper than :func:`deduplicate`."""
    return deliveries_df.groupBy(*EVENT_KEY).agg(
        F.bool_or(is_valid()).alias("is_valid"), F.count("*").alias("delivery_count")
    )


def quality_metric_columns(
    ingested: Column, rejected: Column, loaded: Column
) -> list[Column]:
    """Build the quality report columns. Rows neither rejected nor loaded count as duplicates."""
    return [
        ingested.alias("rows_ingested"),
        (ingested - rejected - loaded).alias("duplicate_rows_dropped"),
        rejected.alias("rows_rejected"),
        loaded.alias("rows_loaded"),
        safe_ratio(loaded, ingested).alias("pass_rate"),
    ]


def build_quality_report(events_df: DataFrame) -> DataFrame:
    """Count the duplicate, rejected and loaded deliveries of the deduplicated ``events_df``."""
    loaded = F.count_if("is_valid")
    return events_df.agg(
        *quality_metric_columns(total("delivery_count"), F.count("*") - loaded, loaded)
    )


def compute_feed_health(
    deliveries_df: DataFrame, late_after_hours: float = 24
) -> DataFrame:
    """Compute validity, redelivery and lateness metrics per feed and delivery date."""
    group_cols = ["source_feed", "received_date"]
    delay_hours = hours_between(
        parse_event_time(F.col("event_time")), F.col("received_at")
    )
    delays_df = deliveries_df.select(
        *EVENT_KEY,
        F.to_date("received_at").alias("received_date"),
        F.when(is_valid(), delay_hours).alias("delay"),
    )
    daily_metrics_df = delays_df.groupBy(*group_cols).agg(
        F.count("*").alias("rows_received"),
        F.count_if(F.isnull("delay")).alias("rows_invalid"),
        F.count_if(F.col("delay") > late_after_hours).alias("rows_late"),
        F.max("delay").alias("max_delay_hours"),
    )
    first_seen_df = delays_df.groupBy(*EVENT_KEY).agg(
        F.min("received_date").alias("received_date")
    )
    new_events_df = first_seen_df.groupBy(*group_cols).agg(
        F.count("*").alias("arrivals")
    )
    return daily_metrics_df.join(new_events_df, group_cols, "left").selectExpr(
        *group_cols,
        "rows_received",
        "rows_invalid",
        "coalesce(arrivals, 0) AS new_events",
        "rows_received - coalesce(arrivals, 0) AS rows_redelivered",
        "rows_late",
        "max_delay_hours",
    )
