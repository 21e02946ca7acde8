"""Explicit schemas for input tables and saved reports. Readers never use schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LEDGER_FEED = "blockchain_ledger"
BROKER_FEED = "broker_statement"

# Composite key of a position: one client's holding of one instrument.
POSITION_KEY = ("client_id", "symbol")

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
# Timestamps are timezone-naive UTC values, so results do not depend on the session time zone.
TIMESTAMP = TimestampNTZType()
# Quantities are matched as scale-9 decimals to avoid floating-point error on fractional units.
# The precision leaves headroom for a few additions before Spark starts reducing the scale.
UNITS = DecimalType(34, 9)
# For USD amounts that are repeatedly added and subtracted, where doubles would accumulate error.
MONEY = DecimalType(34, 12)


def record(base_schema: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a schema from ``base_schema``, if given, followed by ``fields`` as nullable columns."""
    new_fields = [StructField(name, data_type) for name, data_type in fields.items()]
    return StructType([*(base_schema or []), *new_fields])


LEDGER_EVENTS = record(
    event_id=STRING,
    event_time=STRING,
    symbol=STRING,
    asset_class=STRING,
    direction=STRING,
    quantity=DOUBLE,
    price_usd=DOUBLE,
    memo_json=STRING,
    known_anomaly=INT,
)
# Corrupt-record column: holds the raw text of a malformed record when reading ledger files.
RAW_RECORD = "raw_record"

BROKER_LINES = record(file_id=LONG, line_no=LONG, line_text=STRING)
BROKER_FILES = record(file_id=LONG, path=STRING, digest=LONG)

CONFIRMATIONS = record(
    file_id=LONG,
    line_no=LONG,
    layout_no=LONG,
    extraction_confidence=DOUBLE,
    broker=STRING,
    client_id=STRING,
    side=STRING,
    quantity=DOUBLE,
    symbol=STRING,
    price_usd=DOUBLE,
    settle_date=STRING,
    settlement_ref=STRING,
)


def _trade_schema(time_type: DataType) -> StructType:
    return record(
        event_id=STRING,
        source_feed=STRING,
        event_time=time_type,
        symbol=STRING,
        side=STRING,
        quantity=DOUBLE,
        price_usd=DOUBLE,
        client_id=STRING,
        counterparty=STRING,
        chain_or_broker=STRING,
        settlement_ref=STRING,
        extraction_confidence=DOUBLE,
    )


NORMALIZED_TRADES = record(_trade_schema(STRING), known_anomaly=INT)
STAGED_TRADES = record(NORMALIZED_TRADES, received_at=TIMESTAMP)
BOOKED_TRADES = record(_trade_schema(TIMESTAMP), received_at=TIMESTAMP)
TRANSACTIONS = record(
    _trade_schema(TIMESTAMP),
    known_anomaly=INT,
    received_at=TIMESTAMP,
    notional_usd=DOUBLE,
    trade_date=DATE,
    trade_month=STRING,
)

REJECTS = record(
    STAGED_TRADES,
    bad_quantity=BOOLEAN,
    bad_price=BOOLEAN,
    bad_time=BOOLEAN,
    reason=STRING,
)

EXCEPTIONS = record(source_feed=STRING, event_id=STRING, reason=STRING, raw_text=STRING)

ANOMALY_LABELS = record(event_id=STRING, known_anomaly=INT)

SCREENED_EVENTS = record(
    event_id=STRING,
    event_time=TIMESTAMP,
    symbol=STRING,
    quantity=DOUBLE,
    price_usd=DOUBLE,
    raw_score=DOUBLE,
    known_anomaly=INT,
)

CASE_EVENTS = record(
    case_id=STRING,
    event_id=STRING,
    reviewer=STRING,
    anomaly_score=DOUBLE,
    case_state=STRING,
    state_time=TIMESTAMP,
)

PLAN_LINES = record(
    plan_line_id=LONG,
    book_id=LONG,
    trade_month=STRING,
    asset_class=STRING,
    budget_usd=DOUBLE,
    submitted_at=TIMESTAMP,
)

ASSET_CLASSES = record(symbol=STRING, asset_class=STRING)
BROKER_LAYOUTS = record(layout_no=LONG, layout_text=STRING, confidence=DOUBLE)
REVIEWERS = record(reviewer=STRING, team=STRING)

VARIANCE_REPORT = record(
    trade_month=STRING,
    asset_class=STRING,
    gross_volume_usd=DOUBLE,
    net_flow_usd=DOUBLE,
    trade_count=LONG,
    avg_ticket_usd=DOUBLE,
    budget_gross_volume_usd=DOUBLE,
    variance_usd=DOUBLE,
    variance_pct=DOUBLE,
    variance_flag=BOOLEAN,
)

REALIZED_LOTS = record(
    sell_event_id=STRING,
    buy_event_id=STRING,
    client_id=STRING,
    symbol=STRING,
    sell_date=TIMESTAMP,
    buy_date=TIMESTAMP,
    quantity=DOUBLE,
    proceeds_usd=DOUBLE,
    cost_basis_usd=DOUBLE,
    gain_loss_usd=DOUBLE,
    holding_days=LONG,
    holding_period=STRING,
)

LOT_DETAIL = record(REALIZED_LOTS, wash_sale_flag=BOOLEAN)

TAX_STAGING = record(
    client_id=STRING,
    symbol=STRING,
    holding_period=STRING,
    total_proceeds_usd=DOUBLE,
    total_cost_basis_usd=DOUBLE,
    net_gain_loss_usd=DOUBLE,
    disallowed_wash_sale_loss_usd=DOUBLE,
    est_tax_liability_usd=DOUBLE,
    lot_count=LONG,
)

TAX_EXCEPTIONS = record(
    client_id=STRING, symbol=STRING, event_id=STRING, quantity=DOUBLE
)

# One row per lot split from a buy. The three ``sell_`` columns are null while the lot is open.
# ``excess`` is set only for very large trades: the lot's quantity beyond ``units``, as a string.
LOT_LEDGER = record(
    client_id=STRING,
    symbol=STRING,
    buy_event_id=STRING,
    buy_date=TIMESTAMP,
    buy_price_usd=DOUBLE,
    sell_event_id=STRING,
    sell_date=TIMESTAMP,
    sell_price_usd=DOUBLE,
    units=UNITS,
    excess=STRING,
)

FOREST_NODES = record(
    tree_id=INT,
    node_id=INT,
    depth=INT,
    feature=STRING,
    threshold=DOUBLE,
    left_id=INT,
    right_id=INT,
    sample_size=INT,
)

ALERTS = record(
    event_id=STRING,
    event_time=TIMESTAMP,
    symbol=STRING,
    quantity=DOUBLE,
    price_usd=DOUBLE,
    notional_usd=DOUBLE,
    anomaly_score=DOUBLE,
    known_anomaly=INT,
    alert_rank=LONG,
)

OPENED_CASES = record(
    case_id=STRING,
    event_id=STRING,
    anomaly_score=DOUBLE,
    case_state=STRING,
    reviewer=STRING,
    escalation_priority=DOUBLE,
    detected_at=TIMESTAMP,
    assign_due=TIMESTAMP,
    review_due=TIMESTAMP,
    resolve_due=TIMESTAMP,
)

CASE_LOG = record(
    case_id=STRING,
    event_id=STRING,
    reviewer=STRING,
    final_state=STRING,
    anomaly_score=DOUBLE,
    cycle_time_hours=DOUBLE,
    sla_breached=BOOLEAN,
)

CASE_FUNNEL = record(stage_no=INT, stage=STRING, case_count=LONG)

CHART_SERIES = record(series=STRING, label=STRING, amount=DOUBLE, sort_order=INT)

REFERRALS = record(
    case_id=STRING,
    event_id=STRING,
    reviewer=STRING,
    escalated_at=TIMESTAMP,
    event_time=TIMESTAMP,
    symbol=STRING,
    counterparty=STRING,
    notional_usd=DOUBLE,
    evidence_trades=LONG,
    evidence_gross_usd=DOUBLE,
    linked_clients=LONG,
    earlier_escalations=LONG,
)

LOT_RECONCILIATION = record(
    client_id=STRING,
    symbol=STRING,
    bought_quantity=DOUBLE,
    sold_quantity=DOUBLE,
    staged_quantity=DOUBLE,
    open_quantity=DOUBLE,
    uncovered_quantity=DOUBLE,
    purchases_usd=DOUBLE,
    staged_cost_basis_usd=DOUBLE,
    open_cost_basis_usd=DOUBLE,
    sales_usd=DOUBLE,
    staged_proceeds_usd=DOUBLE,
    uncovered_proceeds_usd=DOUBLE,
    status=STRING,
)

BROKER_SCORECARD = record(
    trade_month=STRING,
    broker=STRING,
    trade_count=LONG,
    gross_volume_usd=DOUBLE,
    marked_trades=LONG,
    marked_value_usd=DOUBLE,
    execution_cost_usd=DOUBLE,
    late_trades=LONG,
    linked_trades=LONG,
    settlement_breaks=LONG,
)

MARKS = record(symbol=STRING, trade_month=STRING, mark_date=DATE, mark_price_usd=DOUBLE)

CLIENT_STATEMENTS = record(
    client_id=STRING,
    trade_month=STRING,
    opening_value_usd=DOUBLE,
    bought_usd=DOUBLE,
    sold_usd=DOUBLE,
    closing_value_usd=DOUBLE,
    realized_gain_usd=DOUBLE,
    unrealized_gain_usd=DOUBLE,
    profit_usd=DOUBLE,
)

LOAD_COUNTS = record(
    records=LONG,
    exceptions=LONG,
    duplicates=LONG,
    rejected=LONG,
    inserted=LONG,
    updated=LONG,
    ignored=LONG,
    table_rows=LONG,
    table_gross_usd=DOUBLE,
)
LOAD_LOG = StructType(
    [*record(run_no=INT, received_at=TIMESTAMP, source_feed=STRING), *LOAD_COUNTS]
)
