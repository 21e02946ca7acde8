"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written there survives the loss of any executor. Every scratch folder has a fresh random
name, and only those folders are ever removed.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallydesk.sources import storage

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallydesk-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder, deleted when the :func:`scratch_scope` or application exits."""
    folder = f"{shared_root(spark)}/tallydesk-{label}-{uuid4().hex}"
    file_system, hadoop_path = storage.resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    scope = _scoped_folders.get()
    if scope is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Required for long-lived sessions."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            file_system, hadoop_path = storage.resolve_path(spark, folder)
            file_system.delete(hadoop_path, True)


def materialize(
    rows: DataFrame, session: SparkSession | None = None, **options: Any
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using ``session`` if given.

    This truncates the lineage and gives the planner the result's actual size: Spark broadcasts it
    in a later join if it is under the broadcast threshold, and shuffles it otherwise. ``options``
    are passed to Spark's Parquet writer.
    """
    spark = session or rows.sparkSession
    folder = create_scratch_folder(spark, "step")
    rows.write.mode("append").options(**options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
