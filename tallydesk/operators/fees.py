"""On-chain gas fees, which are excluded from the flash report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.memo import memo_number
from tallydesk.functions.numbers import is_finite, total
from tallydesk.functions.text import fill_null_label
from tallydesk.operators import extraction, quality
from tallydesk.operators.rows import nulls_last_sort_fields


def _parse_valid_fee() -> Column:
    fee = memo_number(F.col("memo"), "memo_json", "gas_fee_usd")
    return F.get(
        F.filter(F.array(fee), lambda value: is_finite(value) & (value >= 0)), 0
    )


def extract_event_fees(events: DataFrame) -> DataFrame:
    """Validate and deduplicate raw ledger events as ingestion does, and add ``fee_usd``.

    The fee is null unless it is a finite, non-negative JSON number. Ties between otherwise equal
    versions of an event are broken by the highest fee.
    """
    parsed_events = extraction.parse_ledger_events(events, fee_usd=_parse_valid_fee())
    valid_events = parsed_events.filter(F.isnull("reason") & quality.is_valid())
    with_sort_key = valid_events.withColumn("dearest_first", -F.col("fee_usd"))
    sort_fields = nulls_last_sort_fields(
        with_sort_key, ["event_time", *quality.LEDGER_VERSION_ORDER, "dearest_first"]
    )
    deduplicated = with_sort_key.groupBy("event_id").agg(
        F.min(F.struct(*sort_fields, "fee_usd")).alias("kept")
    )
    output_cols = ("event_time", "quantity", "price_usd", "chain_or_broker", "fee_usd")
    flattened = deduplicated.select(
        "event_id", *(f"kept.{name}" for name in output_cols)
    )
    return quality.enrich(quality.with_parsed_time(flattened))


def summarize_network_fees(events: DataFrame) -> DataFrame:
    """Aggregate gas fees by month and chain, with their share of the volume whose fee is known."""
    volume_with_fee = F.sum(F.when(F.isnotnull("fee_usd"), F.col("notional_usd")))
    return (
        extract_event_fees(events)
        .groupBy("trade_month", fill_null_label("chain_or_broker").alias("chain"))
        .agg(
            F.count("*").alias("event_count"),
            F.sum("notional_usd").alias("gross_volume_usd"),
            F.count_if(F.isnull("fee_usd")).alias("events_without_fee"),
            total("fee_usd").alias("total_fee_usd"),
            F.try_divide(F.sum("fee_usd"), volume_with_fee).alias("fee_share"),
        )
    )
