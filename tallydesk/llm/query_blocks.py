"""Run any number of queries against stored index shards in bounded-size blocks.

Shards are never shuffled. Each query block is broadcast, every task reads its own shards, and only
the top hits per task and query are shuffled.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.numbers import total
from tallydesk.operators.ordered import OrderedRows, WindowFrame, running_sum
from tallydesk.sources.scratch import materialize, create_scratch_folder

# Each shard is one large row. Write one per file so a reader never holds more than one in memory.
SHARD_WRITE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": 1,
    "parquet.enable.dictionary": False,
}


def iter_query_blocks(
    queries: DataFrame, size_col: Column, block_size: int
) -> Iterator[pa.Table]:
    """Collect the queries to the driver one block at a time, adding a ``query_no`` id.

    A block's total size exceeds ``block_size`` by at most one query.
    """
    extra_columns = {
        "query_no": F.monotonically_increasing_id(),
        "size": size_col.cast("long"),
    }
    numbered = materialize(queries.withColumns(extra_columns))
    (total_size,) = numbered.agg(total("size")).first()
    if total_size <= block_size:
        numbered = numbered.withColumn("ahead", F.lit(0))
    else:
        ordered = OrderedRows.of(numbered, [], ["query_no"])
        numbered = materialize(
            ordered.with_running(ahead=running_sum("size", WindowFrame.BEFORE)).rows
        )
    for start in range(0, total_size, block_size):
        block_df = numbered.filter(
            F.col("ahead").between(start, start + block_size - 1)
        )
        if block := block_df.select("query_no", *queries.columns).toArrow():
            yield block.combine_chunks()


def materialize_results(
    spark: SparkSession, results: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Write each block's results before fetching the next block, then return a scan of them all."""
    folder = create_scratch_folder(spark, "answers")
    for result_df in results:
        result_df.write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)
