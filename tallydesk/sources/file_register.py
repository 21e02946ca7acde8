"""Registry that assigns each delivered broker file the file ID used in its trade IDs."""

import re
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.functions.text import parse_broker_event_id
from tallydesk.functions.times import timestamp_ntz_literal
from tallydesk.functions.trades import is_broker_trade
from tallydesk.schemas import BROKER_FILES, STRING, TIMESTAMP, record
from tallydesk.sources import storage
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import empty_table, read_dataset

DELIVERED_FILES = record(BROKER_FILES, name=STRING, received_at=TIMESTAMP)

_FILE_KEY = ["received_at", "name", "digest"]


class FileRegistry:
    """Tracks the broker files loaded into a trades table.

    A file is keyed by delivery time, name within the delivery and content digest. Names can
    therefore repeat across days, and a delivery can be reloaded from a different folder.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """Read all entries. ``received_at`` is null for files whose ID came from the file name."""
        if not storage.exists(self.spark, self.path):
            return empty_table(self.spark, DELIVERED_FILES)
        return read_dataset(self.spark, self.path, DELIVERED_FILES)

    def enter(
        self,
        files_df: DataFrame,
        folder: str,
        received_at: datetime,
        read_trades: Callable[[], DataFrame],
    ) -> DataFrame:
        """Register the files delivered in ``folder`` and return their ``path`` and ``file_id``.

        New IDs start above all file IDs in the registry and in the trades from ``read_trades``.
        They are persisted before returning, so retrying a failed load reuses the same IDs.
        """
        received_at_col = timestamp_ntz_literal(received_at).alias("received_at")
        incoming_df = materialize(
            files_df.select("path", "digest", self._name_in(folder), received_at_col)
        )
        # The unpartitioned window is safe: one row per delivered file, all already listed by Spark.
        row_number = F.row_number().over(Window.orderBy("name")).cast("long")
        unregistered_df = incoming_df.join(self.read(), _FILE_KEY, "left_anti")
        new_entries_df = unregistered_df.withColumn(
            "file_id", row_number + self._highest_number(read_trades)
        )
        new_entries_df.to(DELIVERED_FILES).write.parquet(self.path, mode="append")
        registered_df = incoming_df.join(self.read().drop("path"), _FILE_KEY)
        return materialize(registered_df.select("path", "file_id"))

    def _name_in(self, folder: str) -> Column:
        """Return the path relative to ``folder``, or the base name if ``folder`` is the file."""
        depth = len(re.split("/+", storage.qualify_path(self.spark, folder)))
        parts = F.split("path", "/+")
        start = F.least(F.lit(depth + 1), F.size(parts))
        return F.array_join(F.slice(parts, start, F.size(parts)), "/").alias("name")

    def _highest_number(self, read_trades: Callable[[], DataFrame]) -> int:
        """Return the highest file ID in use. Only the first delivery scans pre-existing trades."""
        max_registered_id, delivered_count = (
            self.read().agg(F.max("file_id"), F.count("received_at")).first()
        )
        if delivered_count:
            return max_registered_id
        file_id, _ = parse_broker_event_id("event_id")
        (max_historical_id,) = (
            read_trades().filter(is_broker_trade()).agg(F.max(file_id)).first()
        )
        return max(max_registered_id or 0, max_historical_id or 0)
