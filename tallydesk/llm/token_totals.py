"""Incrementally maintain token totals by source, language and tokenizer version.

The totals are additive, so inserts, deletes and updates are applied as signed deltas without
rescanning the corpus. The cost of a commit depends on the size of the batch and the totals table,
not on the size of the corpus.
"""

from hashlib import sha256
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm.batches import broadcast, chunked_udf
from tallydesk.llm.documents import sanitize_text
from tallydesk.llm.tokenizer import Encoder
from tallydesk.schemas import LONG, STRING, record
from tallydesk.sources import storage
from tallydesk.sources.tables import empty_table, read_dataset

KEY_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("n_docs", "n_tokens", "n_bytes")
TOTALS_SCHEMA = record(
    **dict.fromkeys(KEY_COLUMNS, STRING), **dict.fromkeys(MEASURE_COLUMNS, LONG)
)


def count_tokens(
    docs: DataFrame, encoder: Encoder, version: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer``, ``n_tokens`` and ``n_bytes`` per row.

    ``tokenizer`` is set to ``version``, which defaults to the encoder's file name. Null text counts
    as a document with zero tokens, and duplicate rows are counted separately. Other columns are
    ignored, so they cannot cause name collisions. Empty input returns an empty DataFrame. Each task
    needs about twelve times the size of its longest text in memory.
    """
    encoder_bc = broadcast(docs.sparkSession, encoder)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(encoder_bc.value.encode(texts).lengths)

    return docs.select(
        "doc_id",
        "source",
        "lang",
        F.lit(version or encoder.name).alias("tokenizer"),
        chunked_udf(count_batch_tokens, "long")(sanitize_text()).alias("n_tokens"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )


def inserted(counts_df: DataFrame) -> DataFrame:
    """Build the delta that adds the given document counts to the totals."""
    return _to_signed_delta(counts_df, 1)


def build_delete_delta(counts_df: DataFrame) -> DataFrame:
    """Build the delta that subtracts previously added document counts from the totals."""
    return _to_signed_delta(counts_df, -1)


def build_update_delta(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Build the delta that replaces ``before_df`` with ``after_df``. Their keys may differ."""
    return build_delete_delta(before_df).unionByName(inserted(after_df))


def _to_signed_delta(counts_df: DataFrame, sign: int) -> DataFrame:
    measures = {
        name: sign * F.coalesce(name, F.lit(0)) for name in ("n_tokens", "n_bytes")
    }
    return counts_df.withColumns({"n_docs": F.lit(sign), **measures}).to(TOTALS_SCHEMA)


class TokenTotals:
    """Versioned totals table in ``folder``, supporting a single writer and concurrent readers.

    A commit records the batch's target version under ``batches/``, writes a new snapshot under
    ``totals/``, and becomes visible once its ``log/`` entry is written. Orphan files from failed
    commits are never read. Nothing is deleted, so old versions remain readable.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def version(self) -> int:
        """Return the current version, which is the number of committed batches."""
        n_entries = len(storage.list_dir(self._spark, f"{self._folder}/log"))
        return n_entries if not n_entries or self._entry(n_entries) else n_entries - 1

    def totals(self, version: int | None = None) -> DataFrame:
        """Return totals by source, language and tokenizer as of ``version`` (default: latest).

        Null keys form their own groups. Groups whose totals are all zero are omitted, and totals
        are negative if more was deleted than inserted.
        """
        version = self.version() if version is None else version
        if version == 0:
            return empty_table(self._spark, TOTALS_SCHEMA)
        if not (log_entry := self._entry(version)):
            raise ValueError(f"{self._folder} has no version {version}.")
        return read_dataset(
            self._spark, f"{self._folder}/{log_entry['totals']}", TOTALS_SCHEMA
        )

    def is_committed(self, batch_id: str | int) -> bool:
        """Return whether the batch has been committed."""
        plan = storage.read_json(self._spark, self._plan_path(batch_id))
        return plan is not None and self._entry(plan["version"]).get("batch_id") == str(
            batch_id
        )

    def commit(self, changes_df: DataFrame, batch_id: str | int) -> bool:
        """Atomically apply a batch of changes, unless ``batch_id`` is already committed.

        Returns whether the batch was applied. The signature matches ``foreachBatch``, so a stream
        of changes is counted exactly once.
        """
        if self.is_committed(batch_id):
            return False
        version = self.version() + 1
        storage.write_json(self._spark, self._plan_path(batch_id), {"version": version})
        log_entry = {
            "batch_id": str(batch_id),
            "totals": f"totals/{version}-{uuid4().hex}",
        }
        updated_df = (
            changes_df.select(*TOTALS_SCHEMA.names)
            .unionByName(self.totals(version - 1))
            .groupBy(*KEY_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in MEASURE_COLUMNS))
            .filter(" OR ".join(f"{name} != 0" for name in MEASURE_COLUMNS))
        )
        updated_df.write.parquet(f"{self._folder}/{log_entry['totals']}")
        storage.write_json(self._spark, f"{self._folder}/log/{version}.json", log_entry)
        return True

    def _entry(self, version: int) -> dict[str, Any]:
        return (
            storage.read_json(self._spark, f"{self._folder}/log/{version}.json") or {}
        )

    def _plan_path(self, batch_id: str | int) -> str:
        return (
            f"{self._folder}/batches/{sha256(str(batch_id).encode()).hexdigest()}.json"
        )
