"""Shared test helpers for building small tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydesk.operators.layouts import DEFAULT_LAYOUTS
from tallydesk.operators.ordered import HOT_KEY_ROWS_SETTING
from tallydesk.schemas import BROKER_FEED, LEDGER_FEED
from tallydesk.sources.bucketed_table import BUCKETS_SETTING
from tallydesk.sources.tables import TABLE_SCHEMAS, table_path

Record = Mapping[str, Any]

START = datetime(2025, 1, 1)


@contextmanager
def tiny_hot_keys(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that skewed keys are split even in tiny tables."""
    spark.conf.set(HOT_KEY_ROWS_SETTING, "2")
    try:
        yield
    finally:
        spark.conf.unset(HOT_KEY_ROWS_SETTING)


@contextmanager
def key_buckets(spark: SparkSession, buckets: int) -> Iterator[None]:
    """Set the bucket count for tables created inside the block."""
    spark.conf.set(BUCKETS_SETTING, buckets)
    try:
        yield
    finally:
        spark.conf.unset(BUCKETS_SETTING)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily set Spark config values. On exit, the keys are unset rather than restored."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of rows ``shuffled`` and ``written`` in the block, populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    job_tag = uuid4().hex
    row_counts = Counter()
    sc.addJobTag(job_tag)
    try:
        yield row_counts
    finally:
        sc.removeJobTag(job_tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = (
        tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(job_tag)
    )
    for stage_id in {stage for job in jobs for stage in job.stageIds()}:
        stage = sc.statusStore().lastStageAttempt(stage_id)
        row_counts.update(
            shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
        )


def day(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2025-01-01."""
    return START + timedelta(days=days, **timedelta_kwargs)


def make_arrow_table(records: Iterable[Record | tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts (missing columns are null) or tuples in column order."""
    rows = [dict(zip(schema.names, r)) if isinstance(r, tuple) else r for r in records]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, records: Iterable[Record | tuple], schema: StructType
) -> DataFrame:
    """Build a DataFrame from records using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_tables(folder: Path, **tables: Iterable[Record | tuple]) -> str:
    """Write all source tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(folder), name),
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, sorted with nulls last."""
    rows = sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=_sort_key
    )
    return [value for (value,) in rows] if len(columns) == 1 else rows


def make_broker_trade(
    event_id: str, side: str, quantity: float, price: float, days: float, **overrides
) -> dict:
    """Build a booked broker trade with a default client and symbol, received at event time."""
    return {
        "event_id": event_id,
        "source_feed": BROKER_FEED,
        "event_time": day(days),
        "received_at": day(days),
        "symbol": "AAA",
        "client_id": "CL-1",
        "side": side,
        "quantity": quantity,
        "price_usd": price,
        "extraction_confidence": 0.97,
        **overrides,
    }


def make_ledger_trade(event_id: str, timestamp: datetime, **overrides) -> dict:
    """Build a booked on-chain trade, received at event time by default."""
    return {
        "event_id": event_id,
        "source_feed": LEDGER_FEED,
        "event_time": timestamp,
        "received_at": timestamp,
        "symbol": "AAA",
        "counterparty": "0xa",
        "side": "BUY",
        "quantity": 1.0,
        "price_usd": 10.0,
        "extraction_confidence": 1.0,
        **overrides,
    }


def make_confirmation(quantity: int, **overrides) -> str:
    """Build a synthetic broker confirmation line, by default for a buy at 5 USD."""
    identifiers = {"broker": "B", "client": "CL-1", "symbol": "AAA", "ref": "R"}
    trade = {"side": "BUY", "qty": quantity, "price": 5, "date": "2025-01-05"}
    return DEFAULT_LAYOUTS[0].text.format(**(identifiers | trade | overrides))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, value != value, value if value == value else 0) for value in row
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-double columns first so that rounding errors cannot change the order."""
    types = table.schema.types
    sort_indices = sorted(range(len(types)), key=lambda i: types[i] == pa.float64())
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: _sort_key(tuple(row[i] for i in sort_indices)))


def _values_match(found: Any, expected: Any) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-7)
    return found == expected


def assert_tables_equal(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and within float tolerance."""
    found, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (found, expected)
    )
    schemas = [
        [(field.name, str(field.type)) for field in t.schema] for t in (found, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows, not {expected.num_rows}"
    for row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} differs from {expected_row}"
