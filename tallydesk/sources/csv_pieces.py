"""Split large CSV files with multiline fields into smaller chunks in parallel.

Spark reads a multiline CSV in one task, because a reader starting mid-file cannot tell whether it
is inside a quoted field. Some lines are unambiguous (Ge et al., 2019): a lone quote followed by
ordinary text can only open a field, so if it is the first quote on its line, that line starts a
record. Nearly every ledger line qualifies because of its quoted memo.

The file is therefore read as plain text using Spark's input splits, and each split's first such
line becomes a chunk boundary. Chunks preserve the original bytes and repeat the header, so Spark's
CSV reader parses them normally. Unlike counting quotes from the start, this tolerates stray quotes.
"""

import csv
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.functions.numbers import total
from tallydesk.sources import storage
from tallydesk.sources.scratch import materialize, create_scratch_folder

# Files below this size are never split: the copy would cost more than it saves.
LARGE_FILE_SETTING = "spark.tallydesk.minLargeFileBytes"
_DEFAULT_LARGE_FILE_BYTES = 2**30
_MIN_TASKS = 8

_RECORD_START_PATTERN = r'\A(?:[^"\r]*,)?"[^",\r]'
_HEADER_BYTES = 2**16


def source_file() -> Column:
    """Return each row's source file path. Filtering on it prunes other files from the scan."""
    return F.col("_metadata.file_path")


def find_large_files(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> dict[str, str]:
    """Map each file under ``path`` that is large enough to split to its header line.

    These files exceed twice the average bytes per core, so there are fewer of them than cores. A
    file is skipped unless it starts with a plain-text header of ``columns`` and a line feed, which
    excludes compressed files.
    """
    listing_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    files_df = listing_df.select(source_file(), "length")
    total_bytes, max_bytes = files_df.agg(total("length"), F.max("length")).first()
    num_tasks = max(spark.sparkContext.defaultParallelism, _MIN_TASKS)
    min_threshold = int(
        spark.conf.get(LARGE_FILE_SETTING, str(_DEFAULT_LARGE_FILE_BYTES))
    )
    threshold = max(2 * total_bytes // num_tasks, min_threshold)
    if (max_bytes or 0) <= threshold:
        return {}
    large_files = files_df.filter(F.col("length") > threshold).collect()
    return {
        file: header
        for file, _ in large_files
        if (header := _read_header_line(spark, unquote(file), columns))
    }


def _read_header_line(
    spark: SparkSession, file: str, columns: Sequence[str]
) -> str | None:
    """Return the text before the file's first line feed if it is a header matching ``columns``."""
    match = re.match(
        rb"[^\r\n]+\r?(?=\n)", storage.read_first_bytes(spark, file, _HEADER_BYTES)
    )
    line = match and match[0].decode("utf-8-sig", "replace")
    return line if line and next(csv.reader([line])) == list(columns) else None


def split_large_files(spark: SparkSession, path: str, headers: dict[str, str]) -> str:
    """Copy files from :func:`find_large_files` to a scratch folder, one CSV file per input split.

    A split with no unambiguous record start is appended to the previous chunk.
    """
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    # Materialize the lines so that both passes see the same splits and line IDs.
    lines_df = materialize(
        text_df.filter(source_file().isin(*headers)).select(
            source_file().alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            "value",
        )
    )
    boundaries_df = materialize(_find_chunk_boundaries(lines_df))
    chunk_lines_df = lines_df.join(boundaries_df, ["file", "split"]).selectExpr(
        "file",
        "IF(place >= cut, split, earlier_piece) AS piece",
        "split",
        "place",
        "value",
    )
    header = F.map_from_arrays(F.lit(list(headers)), F.lit(list(headers.values())))[
        F.col("file")
    ]
    headers_df = boundaries_df.filter("split > 0 AND cut IS NOT NULL").withColumn(
        "value", header
    )
    headers_df = headers_df.selectExpr(
        "file", "split AS piece", "split", "-1L AS place", "value"
    )
    chunks_df = chunk_lines_df.unionByName(headers_df).withColumn(
        "file", F.xxhash64("file")
    )

    folder = f"{create_scratch_folder(spark, 'pieces')}/csv"
    chunk_keys = ["file", "piece"]
    sorted_df = chunks_df.repartition(
        boundaries_df.count(), *chunk_keys
    ).sortWithinPartitions(*chunk_keys, "split", "place")
    sorted_df.select(*chunk_keys, "value").write.partitionBy(*chunk_keys).text(folder)
    return folder


def _find_chunk_boundaries(lines_df: DataFrame) -> DataFrame:
    """For each split, find the line ID where its chunk starts and the preceding chunk."""
    record_start = F.when(F.col("value").rlike(_RECORD_START_PATTERN), F.col("place"))
    boundary = F.when(F.col("split") == 0, 0).otherwise(F.min(record_start))
    splits_df = lines_df.groupBy("file", "split").agg(boundary.alias("cut"))
    window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_id = F.when(F.isnotnull("cut"), F.col("split"))
    return splits_df.withColumn("earlier_piece", F.max(chunk_id).over(window))
