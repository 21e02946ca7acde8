"""Normalize both raw feeds to a common trade schema and quarantine malformed records.

``parse_ledger_events`` and ``parse_broker_lines`` return one row per raw record: the normalized
columns, plus ``reason`` and ``raw_text`` if the record is malformed. Bad records never fail a run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.csv_records import ran_on
from tallydesk.functions.memo import memo_object, memo_value, parse_memo
from tallydesk.functions.numbers import nan_to_null
from tallydesk.functions.text import broker_event_id, is_blank
from tallydesk.operators.layouts import (
    DEFAULT_LAYOUTS,
    Layout,
    extract_confirmations,
    with_confirmation,
)
from tallydesk.operators.rows import union_by_name, with_column_evaluated_once
from tallydesk.schemas import (
    BROKER_FEED,
    EXCEPTIONS,
    LEDGER_FEED,
    NORMALIZED_TRADES,
    RAW_RECORD,
    STRING,
    record,
)

# Ledger directions in which the desk receives the asset.
INBOUND_DIRECTIONS = ("BUY", "TRANSFER_IN")

PARSED_RECORDS = record(NORMALIZED_TRADES, reason=STRING, raw_text=STRING)


def with_memo(events: DataFrame) -> DataFrame:
    """Parse ``memo_json`` into a ``memo`` map, which is null unless it is a valid JSON object."""
    parsed = with_column_evaluated_once(events, "memo", parse_memo("memo_json"))
    return parsed.withColumn("memo", memo_object(F.col("memo")))


def parse_ledger_events(events: DataFrame, **extra_cols: Column) -> DataFrame:
    """Flatten each ledger event's memo into the ``PARSED_RECORDS`` schema.

    The counterparty is the sending wallet for inbound events and the receiving wallet otherwise.
    A record read from a file is also rejected if an unclosed quote made it span multiple lines.
    ``extra_cols`` are added to the result and may reference the parsed ``memo``.
    """
    memo = F.col("memo")
    is_inbound = F.col("direction").isin(*INBOUND_DIRECTIONS)
    memo_keys = {
        "counterparty": F.when(is_inbound, "wallet_from").otherwise("wallet_to"),
        "chain_or_broker": F.lit("chain"),
        "settlement_ref": F.lit("settlement_ref"),
    }
    reason = F.when(memo.isNull(), "bad_memo")
    for key in memo_keys.values():
        reason = reason.when(~F.array_contains(F.map_keys(memo), key), "missing_key")
    raw_text = F.col("memo_json")
    if RAW_RECORD in events.columns:
        reason = reason.when(ran_on(RAW_RECORD), "open_quote")
        raw_text = F.coalesce(RAW_RECORD, raw_text)
    columns = {
        **{name: F.nullif(name, F.lit("")) for name in ("event_time", "symbol")},
        **{name: nan_to_null(name) for name in ("quantity", "price_usd")},
        **{name: memo_value(memo, key) for name, key in memo_keys.items()},
        "event_id": F.expr("IF(reason IS NULL, nullif(event_id, ''), event_id)"),
        "source_feed": F.lit(LEDGER_FEED),
        "side": F.when(is_inbound, "BUY").otherwise("SELL"),
        "extraction_confidence": F.lit(1.0),
        "raw_text": F.when(F.isnotnull("reason"), raw_text),
    }
    flattened = (
        with_memo(events)
        .withColumn("reason", reason)
        .withColumns({**columns, **extra_cols})
    )
    return flattened.to(
        record(
            PARSED_RECORDS,
            **{name: flattened.schema[name].dataType for name in extra_cols}
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into confirmation fields, keeping its text only if no layout matches."""
    unmatched_text = F.expr("IF(layout_no IS NULL, line_text, NULL)")
    return with_confirmation(lines).withColumn("line_text", unmatched_text)


def confirmations_to_trades(confirmations: DataFrame) -> DataFrame:
    """Map confirmations to ``PARSED_RECORDS``, using the settlement date as the event time."""
    is_unmatched = F.col("layout_no").isNull()
    return confirmations.withColumns(
        {
            "event_id": broker_event_id("file_id", "line_no"),
            "source_feed": F.lit(BROKER_FEED),
            "event_time": F.col("settle_date"),
            "chain_or_broker": F.col("broker"),
            "reason": F.when(is_unmatched, "no_layout"),
            "raw_text": F.when(is_unmatched, F.col("line_text")),
        }
    ).to(PARSED_RECORDS)


def parse_broker_lines(
    lines: DataFrame, layouts: Sequence[Layout] = DEFAULT_LAYOUTS
) -> DataFrame:
    """Parse each non-blank confirmation line into a trade record."""
    return confirmations_to_trades(extract_confirmations(lines, layouts))


def parse_feeds(
    events: DataFrame, lines: DataFrame, layouts: Sequence[Layout] = DEFAULT_LAYOUTS
) -> DataFrame:
    """Parse the ledger and broker feeds and union the results."""
    return parse_ledger_events(events).unionByName(parse_broker_lines(lines, layouts))


def select_normalized_trades(parsed_records: DataFrame) -> DataFrame:
    """Return successfully parsed records as trades, without deduplication or validation."""
    return parsed_records.filter("reason IS NULL").to(NORMALIZED_TRADES)


def exceptions(parsed_records: DataFrame) -> DataFrame:
    """Return the malformed records with their rejection reason and full raw text."""
    return parsed_records.filter("reason IS NOT NULL").to(EXCEPTIONS)


def compute_extraction_coverage(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the count and share of successfully parsed records, per feed and overall."""
    parse_results = union_by_name(
        parse_feeds(events, lines).selectExpr(
            "source_feed", "reason IS NULL AS usable"
        ),
        lines.filter(is_blank("line_text")).select(
            F.lit(BROKER_FEED).alias("source_feed")
        ),
    )
    feed_filters = {
        feed: F.col("source_feed") == feed for feed in (LEDGER_FEED, BROKER_FEED)
    }
    is_usable = F.col("usable")
    counts = [
        F.struct(
            F.lit(label).alias("source_feed"),
            F.count_if(feed_filter & is_usable.isNotNull()).alias("records"),
            F.count_if(feed_filter & is_usable).alias("normalized"),
            F.count_if(feed_filter & ~is_usable).alias("exceptions"),
            F.count_if(feed_filter & is_usable.isNull()).alias("blank_lines"),
        )
        for label, feed_filter in {**feed_filters, "all": F.lit(True)}.items()
    ]
    feed_counts = parse_results.agg(F.array(*counts).alias("counts")).select(
        F.inline("counts")
    )
    return feed_counts.withColumn("coverage", F.try_divide("normalized", "records"))
