"""Document join keys and size-bounded sampling."""

from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MIN_ROWS_PER_LABEL = 8


def document_key() -> Column:
    """Return the ``key`` struct used to join results back to their documents.

    Ids may be null or duplicated, so the key includes a hash of the text. Equality on structs is
    null-safe for their fields.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias("key")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the document ``key`` and nest all input columns in ``row`` to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(col_name), F.lit(""))


@dataclass(frozen=True)
class Sample:
    """Distinct texts in random order. ``classes`` holds each text's index into ``labels``, and
    ``label_rows`` holds the row count per label in the full input."""

    texts: pa.Array
    classes: np.ndarray
    labels: list[Any]
    label_rows: np.ndarray


def bounded_sample(
    df: DataFrame, label: Column, max_rows: int, max_bytes: int
) -> Sample:
    """Draw a label-balanced sample of whole texts, within ``max_rows`` and ``max_bytes`` in total.

    Sampling is by text hash, so it is independent of ids and partitioning, and duplicate texts
    count once. Rows with a null label or text are dropped. If there are too many labels to sample
    a few rows from each, the rarest labels are dropped too.
    """
    labelled_df = df.select(label.alias("label"), "text").dropna()
    label_stats = (
        labelled_df.groupBy("label")
        .agg(
            F.count("*").alias("rows"),
            F.approx_count_distinct("text").alias("texts"),
            F.sum(F.octet_length("text") + 1).alias("bytes"),
        )
        .orderBy(F.desc("rows"), "label")
        .take(max(max_rows // _MIN_ROWS_PER_LABEL, 2))
    )
    if not label_stats:
        return Sample(pa.array([], pa.string()), np.zeros(0, int), [], np.zeros(0, int))

    def lookup_by_label(values: list[float]) -> Column:
        return F.map_from_arrays(
            F.lit([stats.label for stats in label_stats]), F.lit(values)
        )[F.col("label")]

    row_limits = [
        min(max_rows, max_bytes * stats.rows / stats.bytes) for stats in label_stats
    ]
    quota = lookup_by_label(
        [float(max(n / len(label_stats), _MIN_ROWS_PER_LABEL)) for n in row_limits]
    )
    # Estimate each text's rank by hash within its label.
    approx_rank = (F.xxhash64("text") / 2.0**64 + 0.5) * lookup_by_label(
        [stats.texts for stats in label_stats]
    )
    cumulative_window = Window.orderBy("turn", "class").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sample_table = (
        labelled_df.filter(
            (approx_rank <= quota) & (F.octet_length("text") <= max_bytes)
        )
        .select(
            approx_rank.alias("turn"),
            lookup_by_label(list(range(len(label_stats)))).alias("class"),
            "text",
        )
        .distinct()
        .withColumn("rows", F.count("*").over(cumulative_window))
        .withColumn("bytes", F.sum(F.octet_length("text")).over(cumulative_window))
        .filter((F.col("rows") <= max_rows) & (F.col("bytes") <= max_bytes))
        .select("rows", "class", sanitize_text().alias("text"))
        .toArrow()
        .sort_by("rows")
    )
    return Sample(
        sample_table["text"].combine_chunks(),
        sample_table["class"].to_numpy(),
        [stats.label for stats in label_stats],
        np.array([stats.rows for stats in label_stats]),
    )
