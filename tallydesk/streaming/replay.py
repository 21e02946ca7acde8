"""Replay a stored table through a streaming job to backfill it or test its recovery."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.session import run_in_parallel
from tallydesk.sources import storage
from tallydesk.sources.scratch import create_scratch_folder
from tallydesk.sources.tables import write_dataset
from tallydesk.streaming.job import StreamJob


def split_into_deliveries(
    df: DataFrame, arrival: Column, num_deliveries: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of the numeric ``arrival`` column.

    Rows with equal values stay together, and nulls go in the first range. Boundaries are approximate
    quantiles of the distinct values, so skew toward one value cannot leave a range empty.
    """
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    distinct_arrivals = df.select(arrival.alias("arrival")).distinct()
    bounds = distinct_arrivals.approxQuantile(
        "arrival", probabilities, relativeError=0.001
    )
    above_bound_flags = (F.when(arrival > bound, 1).otherwise(0) for bound in bounds)
    delivery_index = sum(above_bound_flags, F.lit(0))
    return [df.filter(delivery_index == i) for i in range(num_deliveries)]


def replay(
    job: StreamJob,
    df: DataFrame,
    arrival: Column,
    write: Callable[[DataFrame, str], None] = write_dataset,
    num_deliveries: int = 3,
) -> DataFrame:
    """Replay ``df`` in ``arrival`` order as files produced by ``write``, and return the job's table.

    The job is stopped after each delivery and restarted from its checkpoint for the next.
    """
    spark = job.spark
    staging_dir = create_scratch_folder(spark, "deliveries")
    input_dir = create_scratch_folder(spark, "inbox")
    splits = dict(enumerate(split_into_deliveries(df, arrival, num_deliveries)))
    run_in_parallel(
        spark,
        *(partial(write, split, f"{staging_dir}/{i}") for i, split in splits.items()),
    )
    for i in splits:
        file_system, staged_path = storage.resolve_path(spark, f"{staging_dir}/{i}")
        if not file_system.rename(
            staged_path, storage.resolve_path(spark, f"{input_dir}/{i}")[1]
        ):
            raise OSError(f"Delivery {i} could not be moved into {input_dir}.")
        job.catch_up(input_dir)
    return job.table()
