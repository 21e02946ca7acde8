"""Read and write broker confirmation files: plain text whose line numbers become trade IDs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallydesk.functions.text import is_blank
from tallydesk.schemas import BROKER_LINES
from tallydesk.sources.scratch import materialize

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_LINES_PER_BLOCK = 1_000
# Files sharing an ID would produce duplicate trade IDs, and the load would drop valid trades.
_DUPLICATE_FILE_ID_MESSAGE = "Broker file %s needs a number of its own in its name."


def _parse_file_id(path: Column) -> Column:
    """Parse the ID from a ``file_id=N`` parent directory, else the file name's digits, else 0."""
    decoded_path = F.url_decode(path)
    dir_digits = F.regexp_extract(decoded_path, r"/file_id=(\d+)/[^/]*$", 1)
    name_digits = F.regexp_replace(
        F.substring_index(decoded_path, "/", -1), r"\.[^.]*$|\D", ""
    )
    digits = F.when(dir_digits != "", dir_digits).otherwise(name_digits)
    return F.concat(F.lit("0"), digits).try_cast("long")


def scan_broker_text(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Scan ``path`` recursively, in batch or streaming mode, for :func:`add_line_numbers`."""
    return reader.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def add_line_numbers(
    raw_lines: DataFrame,
    spark: SparkSession | None = None,
    parse: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    file_id: Callable[[Column], Column] = _parse_file_id,
) -> DataFrame:
    """Return the non-blank lines with their ``path``, ``file_id`` and zero-based ``line_no``.

    Large files are read in parallel splits. Each task numbers its own lines, and only one row per
    split is shuffled to compute that split's line offset. The counters are materialized before
    use because Spark may split the same files differently on another scan. ``parse`` can add
    expensive columns to be materialized with them; it must preserve every row. ``file_id`` maps
    a path to a file ID, which by default is parsed from the file name.
    """
    line_hash = F.when(~is_blank("line_text"), F.xxhash64("line_text"))
    indexed_lines = raw_lines.withColumns(
        {"counter": F.monotonically_increasing_id(), "hash": line_hash}
    )
    lines = materialize(parse(indexed_lines), spark)
    splits = (
        lines.groupBy("path", "split_start")
        .agg(F.min("counter").alias("first_counter"), F.count("*").alias("lines"))
        .withColumn("file_id", file_id(F.col("path")))
    )
    file_window = Window.partitionBy("file_id")
    lines_before = F.sum("lines").over(file_window.orderBy("split_start")) - F.col(
        "lines"
    )
    has_valid_id = F.col("file_id").isNotNull() & (
        F.min("path").over(file_window) == F.col("path")
    )
    error_message = F.format_string(_DUPLICATE_FILE_ID_MESSAGE, "path")
    offset = F.when(has_valid_id, lines_before - F.col("first_counter"))
    offsets = splits.select(
        "path",
        "split_start",
        "file_id",
        offset.otherwise(F.raise_error(error_message)).alias("offset"),
    )
    return (
        lines.filter("hash IS NOT NULL")
        .join(materialize(offsets), ["path", "split_start"])
        .selectExpr(
            "* EXCEPT (split_start, counter, offset)", "counter + offset AS line_no"
        )
    )


def read_broker_text(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered, non-blank lines from one confirmation file or all files under a directory."""
    return add_line_numbers(scan_broker_text(spark.read, path)).select(
        *BROKER_LINES.names
    )


def compute_file_digests(lines: DataFrame) -> DataFrame:
    """Compute a content ``digest`` for each file from its numbered lines."""
    digest = F.bit_xor(F.xxhash64("line_no", "hash"))
    return lines.groupBy("file_id", "path").agg(digest.alias("digest"))


def check_file_id_conflicts(
    new_files: DataFrame, ingested_files: DataFrame, allow_copies: bool
) -> None:
    """Raise if a new file reuses an ingested file's ID. ``allow_copies`` exempts equal digests."""
    is_conflict = F.col("new.file_id") == F.col("old.file_id")
    if allow_copies:
        is_conflict &= F.col("new.digest") != F.col("old.digest")
    if (
        conflict := new_files.alias("new")
        .join(ingested_files.alias("old"), is_conflict, "left_semi")
        .first()
    ):
        raise ValueError(_DUPLICATE_FILE_ID_MESSAGE % conflict.path)


def write_broker_text(lines: DataFrame, path: str) -> None:
    """Write numbered lines to a new directory as broker text files, one per ``file_id``.

    Missing line numbers become empty lines. A text file can have only one writer, so lines are
    first sorted and assembled into bounded blocks in parallel across the cluster. Each file's
    writer task then only concatenates its blocks.
    """
    text = F.col("line_text")
    # Readers strip one leading byte order mark (BOM), so double it if it is part of the content.
    starts_with_bom = (F.col("line_no") == 0) & text.startswith(_BYTE_ORDER_MARK)
    escaped_text = F.when(
        starts_with_bom, F.concat(F.lit(_BYTE_ORDER_MARK), text)
    ).otherwise(text)
    line = F.struct("line_no", escaped_text.alias("text"))
    newline_count_sql = "INT(line.line_no - lines[greatest(i - 1, 0)].line_no)"
    blocks = (
        lines.groupBy("file_id", F.expr(f"line_no DIV {_LINES_PER_BLOCK} AS block"))
        .agg(F.sort_array(F.collect_list(line)).alias("lines"))
        .selectExpr(
            "file_id",
            "block",
            "lines[0].line_no AS first",
            "element_at(lines, -1).line_no AS last",
            f"transform(lines, (line, i) -> repeat(chr(10), {newline_count_sql}) || line.text) AS texts",
        )
    )
    prev_line_no = F.lag("last", default=-1).over(
        Window.partitionBy("file_id").orderBy("block")
    )
    padding = F.repeat(F.lit("\n"), (F.col("first") - prev_line_no - 1).cast("int"))
    text_blocks = blocks.withColumn("value", F.concat_ws("", padding, "texts"))
    sorted_blocks = text_blocks.sortWithinPartitions("file_id", "block").select(
        "file_id", "value"
    )
    sorted_blocks.write.partitionBy("file_id").text(path)
