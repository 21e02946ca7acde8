"""Compliance referrals for escalated cases, each with a seven-day lookback window of trades.

The windows of a high-volume counterparty overlap heavily, so cases are never joined to their
evidence. Time is bucketed into fixed weeks instead. A trade's lookback window then holds the earlier
trades of its own week plus the unexpired trades of the previous week. Both are running sums with
no subtraction, so one very large trade leaves no rounding error in later metrics.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.times import timestamp_ntz_literal
from tallydesk.functions.trades import is_broker_trade, is_ledger_trade, notional
from tallydesk.operators.cases import ESCALATED
from tallydesk.operators.features import ACTIVITY_WINDOW
from tallydesk.operators.ordered import (
    OrderedRows,
    WindowFrame,
    as_of_join,
    running_sum,
)
from tallydesk.operators.rows import union_by_name
from tallydesk.schemas import BOOKED_TRADES, REFERRALS
from tallydesk.sources.scratch import materialize

_PARTY_WEEK = ["party", "week"]
_EVIDENCE_METRICS = ("evidence_trades", "evidence_gross_usd", "linked_clients")
# Event types at one position in a party's timeline, in processing order: exit, entry, lookup.
_LEAVES, _ARRIVES, _IS_READ = range(3)
# A settlement reference is a hot key if its client count and party-week count both exceed this.
_CROWD = 16
# Clients with more hot references than this get no equivalence class, which bounds class key size.
_MAX_CLASS_REFERENCES = 1_000


def _with_window_bounds(trades: DataFrame) -> DataFrame:
    """Add each trade's ``party``, ``week``, window entry (``arrives``) and exit (``leaves``).

    A trade without a counterparty is treated as its own party.
    """

    def build_sort_key(timestamp: Column, is_arrival: bool) -> Column:
        return F.struct(
            timestamp.alias("time"), F.lit(is_arrival).alias("is_arrival"), "event_id"
        )

    event_time = F.col("event_time")
    return trades.withColumns(
        {
            "party": F.expr(
                "coalesce('wallet ' || counterparty, 'trade ' || event_id)"
            ),
            "week": F.call_function(
                "div",
                event_time - timestamp_ntz_literal(datetime.min),
                F.lit(ACTIVITY_WINDOW),
            ),
            "arrives": build_sort_key(event_time, True),
            "leaves": build_sort_key(event_time + ACTIVITY_WINDOW, False),
        }
    )


def select_escalated_cases(case_rollup_df: DataFrame) -> DataFrame:
    """Return the rolled-up cases whose final state is escalated, with the escalation time."""
    escalated = case_rollup_df.filter(F.col("final_state") == ESCALATED)
    return escalated.selectExpr(
        "case_id", "event_id", "reviewer", "updated_at AS escalated_at"
    )


def select_referred_trades(trades: DataFrame, escalated: DataFrame) -> DataFrame:
    """Return the ledger trades referenced by the ``escalated`` cases, without duplicates."""
    return trades.filter(is_ledger_trade()).join(
        escalated.select("event_id").distinct(), "event_id"
    )


def evidence_trades(trades: DataFrame, referred_df: DataFrame) -> DataFrame:
    """Return a counterparty's distinct ledger trades in the seven days up to a referred trade."""
    referred_df = _with_window_bounds(referred_df)
    weeks_df = referred_df.selectExpr(
        "party", "explode(array(week - 1, week)) AS week"
    ).distinct()
    candidates_df = _with_window_bounds(trades.filter(is_ledger_trade())).join(
        weeks_df, _PARTY_WEEK, "left_semi"
    )
    candidates_df = _with_window_bounds(materialize(candidates_df.to(BOOKED_TRADES)))
    matched_df = as_of_join(
        candidates_df,
        referred_df,
        ["party"],
        F.col("arrives"),
        ["arrives"],
        "due",
        "forward",
    )
    return matched_df.filter("due.arrives.time < leaves.time").to(BOOKED_TRADES)


def linked_trades(trades: DataFrame, evidence_df: DataFrame) -> DataFrame:
    """Return broker trades of any date that share a settlement reference with ``evidence_df``."""
    references = evidence_df.select("settlement_ref").distinct()
    return (
        trades.filter(is_broker_trade())
        .join(references, "settlement_ref")
        .to(BOOKED_TRADES)
    )


def _expand_window_events(evidence_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Emit two rows per trade: a window entry in its own week and a window exit in the next."""
    bounds_df = _with_window_bounds(evidence_df)
    next_week = (F.col("week") + 1).alias("week")
    return union_by_name(
        bounds_df.select("party", "week", "arrives", *columns),
        bounds_df.select("party", next_week, "leaves", *columns),
    )


def _merge_intervals(intervals_df: DataFrame, *by: str) -> DataFrame:
    """Return the earliest entry and latest exit per party, week and the ``by`` columns."""
    bounds = F.min("arrives").alias("arrives"), F.max("leaves").alias("leaves")
    return intervals_df.groupBy(*_PARTY_WEEK, *by).agg(*bounds)


def weighted_stays(references: DataFrame, clients: DataFrame) -> DataFrame:
    """Return intervals weighted by ``linked_clients``, counting a client once per party and week.

    ``references`` holds the settlement references' intervals, and ``clients`` maps them to clients.
    Clients with the same set of hot references form an equivalence class that shares one interval.
    A client only gets an individual interval, replacing their contribution to the class's, in weeks
    where they also have another reference. This avoids a join explosion between a hot reference's
    parties and its individual clients.
    """

    def find_frequent_keys(df: DataFrame, key: str, threshold: int) -> DataFrame:
        return df.groupBy(key).count().filter(F.col("count") > threshold).select(key)

    ref_col, unit_weight = "settlement_ref", F.lit(1)
    hot_refs_df = find_frequent_keys(references, ref_col, _CROWD).join(
        find_frequent_keys(clients, ref_col, _CROWD), ref_col
    )
    hot_links_df = materialize(clients.join(hot_refs_df, ref_col))
    if hot_links_df.isEmpty():
        per_client_df = _merge_intervals(references.join(clients, ref_col), "client_id")
        return per_client_df.withColumn("linked_clients", unit_weight)
    hot_links_df = hot_links_df.join(
        find_frequent_keys(hot_links_df, "client_id", _MAX_CLASS_REFERENCES),
        "client_id",
        "left_anti",
    )
    class_key = F.sort_array(F.collect_list(ref_col)).alias("class")
    members_df = materialize(hot_links_df.groupBy("client_id").agg(class_key))
    class_sizes_df = members_df.groupBy("class").agg(
        F.count("*").alias("linked_clients")
    )
    class_refs_df = class_sizes_df.withColumn(ref_col, F.explode("class"))
    per_class_df = materialize(
        _merge_intervals(
            references.join(class_refs_df, ref_col), "class", "linked_clients"
        )
    )

    other_links_df = clients.join(hot_links_df, clients.columns, "left_anti")
    per_client_df = materialize(
        _merge_intervals(references.join(other_links_df, ref_col), "client_id")
    )
    member_weeks_df = per_client_df.select(*_PARTY_WEEK, "client_id").join(
        members_df, "client_id"
    )
    overlap_df = member_weeks_df.join(per_class_df, [*_PARTY_WEEK, "class"]).select(
        per_client_df.columns
    )
    merged_df = _merge_intervals(
        union_by_name(per_client_df, overlap_df), "client_id"
    ).withColumn("linked_clients", unit_weight)
    return union_by_name(
        per_class_df, merged_df, overlap_df.withColumn("linked_clients", -unit_weight)
    )


def _count_client_changes(evidence_df: DataFrame, linked_df: DataFrame) -> DataFrame:
    """Count client entries and exits per timeline position, pre-aggregating both join sides."""
    references = _merge_intervals(
        _expand_window_events(evidence_df, "settlement_ref"), "settlement_ref"
    )
    clients = (
        linked_df.filter("client_id IS NOT NULL")
        .select("settlement_ref", "client_id")
        .distinct()
    )
    return (
        weighted_stays(materialize(references), materialize(clients))
        # Cap the previous week's interval at the start of this week's to avoid double counting.
        .withColumn(
            "leaves", F.when(F.isnotnull("leaves"), F.least("leaves", "arrives"))
        )
        .groupBy(*_PARTY_WEEK, "arrives", "leaves")
        .agg(F.sum("linked_clients").alias("linked_clients"))
    )


def compute_evidence_metrics(
    referred_df: DataFrame, evidence_df: DataFrame, linked_df: DataFrame
) -> DataFrame:
    """Compute the evidence trade count, gross notional and distinct clients per referred trade."""
    metric_cols = (
        F.lit(1).alias("evidence_trades"),
        notional().alias("evidence_gross_usd"),
    )
    intervals_df = union_by_name(
        _expand_window_events(evidence_df, *metric_cols),
        _count_client_changes(evidence_df, linked_df),
    )
    unpivot_expr = f"stack(2, leaves, {_LEAVES}, arrives, {_ARRIVES}) AS (place, step)"
    events_df = intervals_df.selectExpr(
        *_PARTY_WEEK, *_EVIDENCE_METRICS, unpivot_expr
    ).filter("place IS NOT NULL")
    lookups_df = _with_window_bounds(referred_df).selectExpr(
        *_PARTY_WEEK, "arrives AS place", f"{_IS_READ} AS step"
    )
    components = {
        "arrived": (_ARRIVES, WindowFrame.THROUGH),
        "staying": (_LEAVES, WindowFrame.AFTER),
    }
    running_sums = {
        f"{name}_{suffix}": running_sum(
            F.when(F.col("step") == step, F.col(name)), frame
        )
        for name in _EVIDENCE_METRICS
        for suffix, (step, frame) in components.items()
    }
    timeline = OrderedRows.of(
        materialize(union_by_name(events_df, lookups_df)),
        _PARTY_WEEK,
        ["place", "step"],
    )
    metrics_df = timeline.with_running(**running_sums).rows.filter(
        F.col("step") == _IS_READ
    )
    return metrics_df.selectExpr(
        "place.event_id",
        *(f"{name}_arrived + {name}_staying AS {name}" for name in _EVIDENCE_METRICS),
    )


def _count_prior_escalations(cases_df: DataFrame) -> DataFrame:
    """Count strictly earlier escalations for each counterparty and escalation time."""
    grouped = cases_df.filter("counterparty IS NOT NULL").groupBy(
        "counterparty", "escalated_at"
    )
    ordered = OrderedRows.of(
        materialize(grouped.count()), ["counterparty"], ["escalated_at"]
    )
    return ordered.with_running(
        earlier=running_sum("count", WindowFrame.BEFORE)
    ).rows.drop("count")


def referrals(
    escalated: DataFrame,
    referred_df: DataFrame,
    evidence_df: DataFrame,
    linked_df: DataFrame,
) -> DataFrame:
    """Build one referral per ``escalated`` case. Metrics are null if its trade was never booked."""
    cases_df = escalated.join(
        referred_df.withColumn("notional_usd", notional()), "event_id", "left"
    )
    prior_count = F.when(F.isnotnull("source_feed"), F.coalesce("earlier", F.lit(0)))
    return (
        cases_df.join(
            compute_evidence_metrics(referred_df, evidence_df, linked_df),
            "event_id",
            "left",
        )
        .join(
            _count_prior_escalations(cases_df), ["counterparty", "escalated_at"], "left"
        )
        .withColumn("earlier_escalations", prior_count)
        .to(REFERRALS)
    )
