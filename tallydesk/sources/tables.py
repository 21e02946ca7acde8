"""Typed access to Parquet datasets and catalog tables."""

from collections.abc import Collection
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallydesk import schemas
from tallydesk.sources import storage

CATALOG_PREFIX = "table:"
_ROW_GROUP_BYTES = 128 * 2**20

TABLE_SCHEMAS = {
    "ledger_events": schemas.LEDGER_EVENTS,
    "broker_lines": schemas.BROKER_LINES,
    "staged_trades": schemas.STAGED_TRADES,
    "booked_trades": schemas.BOOKED_TRADES,
    "anomaly_labels": schemas.ANOMALY_LABELS,
    "screened_events": schemas.SCREENED_EVENTS,
    "case_events": schemas.CASE_EVENTS,
    "plan_lines": schemas.PLAN_LINES,
    "asset_classes": schemas.ASSET_CLASSES,
    "broker_layouts": schemas.BROKER_LAYOUTS,
    "reviewers": schemas.REVIEWERS,
}

# Default symbol-to-asset-class mapping, used when no security master is provided.
STANDARD_ASSET_CLASSES = {
    "TBOND-24": "tokenized_treasury",
    "TREIT-A": "tokenized_reit",
    "TEQ-MSFT": "tokenized_equity",
    "TEQ-NVDA": "tokenized_equity",
    "TCORP-HY": "tokenized_corp_bond",
    "TCASH-USD": "tokenized_money_market",
}


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.range(0).drop("id").to(schema).limit(0)


def read_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset with ``schema``, assuming all of its columns are present."""
    return spark.read.schema(schema).parquet(path).to(schema)


def read_input(
    spark: SparkSession,
    location: str,
    schema: StructType,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read a job input from a Parquet path, or from the catalog when given ``table:NAME``.

    All columns except those in ``optional`` are required. With an explicit schema, a missing column
    would otherwise silently read as null, and a wrong path would produce an empty report.
    """
    is_catalog_table = location.startswith(CATALOG_PREFIX)
    name = location.removeprefix(CATALOG_PREFIX)
    try:
        source_df = (
            spark.table(name) if is_catalog_table else spark.read.parquet(location)
        )
    except AnalysisException as error:
        # An empty partitioned dataset has no data files to infer a schema from.
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA" and storage.is_committed(
            spark, name
        ):
            return empty_table(spark, schema)
        raise
    if missing := [
        column
        for column in schema.names
        if column not in (*source_df.columns, *optional)
    ]:
        raise ValueError(f"{location} lacks the columns {', '.join(missing)}.")
    return (
        source_df.to(schema)
        if is_catalog_table
        else read_dataset(spark, location, schema)
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    Spark cannot split a row group across tasks. Larger inputs are returned unchanged.
    """
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = max(spark.sparkContext.defaultParallelism, 2)
    if len(files) >= num_cores:
        return df
    total_bytes = sum(storage.file_size(spark, unquote(file)) for file in files)
    return (
        df.repartition(num_cores) if total_bytes < num_cores * _ROW_GROUP_BYTES else df
    )


def write_dataset(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as Parquet, overwriting the existing dataset."""
    rows.write.mode("overwrite").parquet(path)


def truncate_dataset(spark: SparkSession, path: str) -> None:
    """Truncate a dataset with an empty partitioned write, which produces no data files."""
    empty_writer = (
        spark.range(0).selectExpr("id", "id AS part").write.partitionBy("part")
    )
    empty_writer.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite"
    )


def read_trades(spark: SparkSession, location: str) -> DataFrame:
    """Read clean trades from the published transactions table or another booked-trades dataset."""
    return read_input(spark, location, schemas.BOOKED_TRADES)


def read_asset_classes(spark: SparkSession, location: str | None) -> DataFrame:
    """Read the security master at ``location``, or return the default mapping if it is None."""
    if location is not None:
        return read_input(spark, location, schemas.ASSET_CLASSES)
    symbols, classes = zip(*STANDARD_ASSET_CLASSES.items(), strict=True)
    return spark.createDataFrame(pa.table({"symbol": symbols, "asset_class": classes}))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its registered schema."""
    return read_dataset(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_dataset(
    reader: DataStreamReader, input_dir: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories."""
    return reader.schema(schema).option("recursiveFileLookup", True).parquet(input_dir)
