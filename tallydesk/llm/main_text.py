"""Main text extraction from web pages by removing boilerplate repeated within a host.

Each page is tokenized into tags and words. A host's token streams are concatenated, and a suffix
array finds long substrings shared by distinct pages. Blocks covered by those substrings are
boilerplate, and runs of unique blocks are kept.

Large hosts are partitioned into shards of bounded size, each with its own suffix array, and their
counts are aggregated per host. Most substrings occur only once, so shards first compare short
fingerprints and shuffle a count and a 64-bit hash only for fingerprints that match another.

Each page is added to its shard once. Its duplicates are partitioned separately into small groups
(the ``lot`` column) and reuse the block selection that :mod:`page_body` made for it.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import compress, groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from xxhash import xxh3_128_digest

from tallydesk.llm.batches import chunks
from tallydesk.llm.documents import sanitize_text
from tallydesk.llm.html_blocks import Block, Container, parse_blocks
from tallydesk.llm.page_body import RepeatFlags, select_main_blocks
from tallydesk.llm.ragged import Ragged, lengths_to_offsets, run_offsets
from tallydesk.llm.shard_totals import (
    PARTIAL_COUNTS_SCHEMA,
    aggregate_partial_counts,
    partition_counts,
    decode_totals,
)
from tallydesk.llm.suffix_array import (
    covering_support,
    repeat_support,
    support_by_start,
)
from tallydesk.llm.words import Words, build_word_rule
from tallydesk.schemas import LONG, record
from tallydesk.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_TOKEN_RULE = build_word_rule(b" ", lower_case=False)
_TO_JSON = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode
_BYTES = BinaryType()
_EXTRACTION_RESULT_SCHEMA = record(
    content=_BYTES, kept=_BYTES, n_repeated=LONG, n_marked=LONG
)
_MIN_PAGE_BYTES = 2_048
# With fewer articles than this, all of them may contain the same stock phrase by chance.
_MIN_TEMPLATE_PAGES = 10
# A passage shared by only two or three articles is treated as a quotation.
_MIN_NOTICE_PAGES = 4
# Maximum content hashes cached per task for deduplication, and pages per group of duplicates.
_KNOWN_CONTENTS, _LOT_PAGES = 2**18, 1_024


@dataclass(frozen=True)
class ExtractionSettings:
    """Settings for boilerplate detection.

    A repeat is at least ``min_repeat`` tokens (tags and words) long, and a block is covered if
    repeats span ``covered_share`` of its words. Content repeated on ``template_share`` of a host's
    pages is template, while a stock phrase may appear in up to ``stock_share`` of the articles.
    Hosts are partitioned into shards of about ``shard_bytes`` of HTML, which affects only the
    execution plan, not the result.
    """

    min_repeat: int = 6
    covered_share: float = 0.8
    template_share: float = 0.9
    shard_bytes: int = 2 * 2**20
    stock_share: float = 0.2


def extract_main_text(
    pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, extracted from its full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. ``n_repeated`` counts the dropped blocks that were covered by repeats, and
    ``n_marked`` counts those dropped for their markup or position alone.

    A null or empty page produces an empty text, and a page without a host is processed in
    isolation. Duplicate pages count as one, so they never turn each other into boilerplate, and
    each gets an output row. Identical articles within a page are all kept. Other columns are
    ignored, and empty input produces empty output. A task needs about 20 times the larger of
    ``shard_bytes`` and its longest page in memory.
    """
    sharded, max_shards = _shard_pages(pages, settings)

    def classify_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _Shard(shard_rows, settings).verdicts()
            for shard_rows in _iter_shards(batches)
        )

    def select_content_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A native projection would make Spark parse and shuffle the pages again.
        return (batch.select(["shard", "content"]) for batch in batches)

    def assemble_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in _split_batches_by_shard(batches):
            if response := batch["verdicts"][0].as_py():
                results_by_hash = {
                    result.pop("content"): tuple(result.values()) for result in response
                }
            keep_masks, *counts = zip(
                *map(results_by_hash.get, batch["content"].to_pylist()), strict=True
            )
            blocks = (
                json.loads(decompressor.decompress(page))[0]
                for page in batch["parsed"].to_pylist()
            )
            texts = [
                "\n".join(block[1] for block in compress(*pair))
                for pair in zip(blocks, keep_masks)
            ]
            yield pa.record_batch(
                [batch["page"], texts, *map(list, counts)], names=schema.names
            )

    distinct_pages = _distinct_pages(_with_host_totals(sharded, max_shards, settings))
    page_results = distinct_pages.mapInArrow(classify_blocks, _EXTRACTION_RESULT_SCHEMA)
    content_keys = sharded.filter("NOT is_copy").mapInArrow(
        select_content_keys, "shard long, content binary"
    )
    grouped = content_keys.join(page_results.hint("merge"), "content").groupBy("shard")
    shard_results = grouped.agg(
        F.collect_list(F.struct(*page_results.columns)).alias("verdicts")
    )
    schema = sharded.selectExpr(
        "page", "'' AS text", "0L AS n_repeated", "0L AS n_marked"
    ).schema
    return (
        _with_shard_responses(sharded, shard_results)
        .sortWithinPartitions("shard", "place")
        .mapInArrow(assemble_texts, schema)
        .select("page.*", "text", "n_repeated", "n_marked")
    )


def _shard_pages(
    pages: DataFrame, settings: ExtractionSettings
) -> tuple[DataFrame, int]:
    """Return the parsed pages partitioned by ``shard``, and the maximum shard count of any host.

    ``place`` is the row number within a shard, and each group of duplicates forms its own shard.
    All later passes reuse this single shuffle, which excludes scripts and attributes.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    rows = pages.select(
        F.struct("page_id", "url").alias("page"), host.alias("host"), "html"
    )
    host_bytes = F.sum(F.greatest(F.octet_length("html"), F.lit(_MIN_PAGE_BYTES)))
    shard_counts = rows.groupBy("host").agg(
        F.ceil(host_bytes / settings.shard_bytes).alias("shards")
    )
    shard_counts = materialize(shard_counts.filter("shards > 1 AND host IS NOT NULL"))
    rows = rows.withColumns(
        {"html": sanitize_text("html"), "lot": F.xxhash64("page", "html")}
    )
    schema = record(
        rows.select("page", "host").schema, lot=LONG, parsed=_BYTES, content=_BYTES
    )
    # Partition by content hash so that duplicates of a page are never counted in two shards.
    shard_expr = "xxhash64(host, pmod(xxhash64(content), nvl(shards, 1)))"
    shard_window = Window.partitionBy("shard").orderBy("content")
    sharded = (
        # Sort deterministically so that a retried task marks the same pages as duplicates.
        rows.sortWithinPartitions("lot")
        .mapInArrow(_parse_pages, schema)
        .join(shard_counts, "host", "left")
        .selectExpr(
            f"coalesce(lot, IF(host IS NULL, xxhash64(content), {shard_expr})) AS shard",
            "xxhash64(host) AS host",
            "* EXCEPT (host)",
        )
        .repartition("shard")
        .withColumn("place", F.row_number().over(shard_window))
        .withColumn(
            "is_copy", F.lag("content").over(shard_window).eqNullSafe(F.col("content"))
        )
    )
    return sharded, shard_counts.agg(F.max("shards")).first()[0] or 1


def _distinct_pages(sharded: DataFrame) -> DataFrame:
    return sharded.filter("NOT is_copy AND lot IS NULL").sortWithinPartitions(
        "shard", "place"
    )


def _with_shard_responses(sharded: DataFrame, responses: DataFrame) -> DataFrame:
    """Left-join each shard's response onto the first row of that shard."""
    join_condition = (F.col("shard") == F.col("to")) & (F.col("place") == 1)
    keyed_responses = responses.withColumnRenamed("shard", "to").hint("merge")
    return sharded.join(keyed_responses, join_condition, "left").drop("to")


def _with_host_totals(
    sharded: DataFrame, max_shards: int, settings: ExtractionSettings
) -> DataFrame:
    """Add fingerprint ``matches`` and host-wide substring ``totals`` for multi-shard hosts."""

    def emit_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_rows in _iter_shards(batches):
            hashes, _, _ = _Shard(shard_rows, settings).substrings()
            # Make the fingerprint space several times larger than the host's size in bytes.
            bits = min(
                (shard_rows["shards"][0].as_py() * settings.shard_bytes).bit_length()
                + 2,
                64,
            )
            yield partition_counts(shard_rows, hashes, np.ones_like(hashes), bits)

    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_rows in _iter_shards(batches):
            hashes, counts = _Shard(shard_rows, settings).matched_counts()
            if len(hashes):
                yield partition_counts(shard_rows, hashes, counts, 64)

    for column, emit in ("matches", emit_fingerprints), ("totals", emit_counts):
        partial_counts = _distinct_pages(sharded.filter("shards > 1")).mapInArrow(
            emit, PARTIAL_COUNTS_SCHEMA
        )
        sharded = _with_shard_responses(
            sharded, aggregate_partial_counts(partial_counts, column, max_shards)
        )
    return sharded


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each page's HTML with its ``parsed`` form and a hash of that form and its host.

    ``lot`` is set only for pages whose ``content`` hash this task has already seen. It identifies
    a group of duplicates by the row hash of the group's first page.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    seen = set()
    duplicate_count = 0
    group_id = None
    for chunk in chunks(batches, "html"):
        results = []
        for host, html, row_hash in zip(
            *(chunk[name].to_pylist() for name in ("host", "html", "lot"))
        ):
            parsed = compressor.compress(_TO_JSON(parse_blocks(html)).encode())
            content_hash = xxh3_128_digest(repr(host).encode() + parsed)
            if is_duplicate := content_hash in seen:
                group_id = group_id if duplicate_count % _LOT_PAGES else row_hash
                duplicate_count += 1
            elif len(seen) == _KNOWN_CONTENTS:
                seen.clear()
            seen.add(content_hash)
            results.append((group_id if is_duplicate else None, parsed, content_hash))
        group_ids, *values = zip(*results, strict=True)
        columns = [
            chunk["page"],
            chunk["host"],
            pa.array(group_ids, pa.int64()),
            *map(pa.array, values),
        ]
        yield pa.record_batch(
            columns, names=["page", "host", "lot", "parsed", "content"]
        )


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches so that each one contains rows from a single shard."""
    for chunk in chunks(batches, "parsed"):
        offsets = run_offsets(chunk["shard"].to_numpy())
        yield from (chunk[start:stop] for start, stop in pairwise(offsets))


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    groups = groupby(
        _split_batches_by_shard(batches), lambda batch: batch["shard"][0].as_py()
    )
    return (pa.Table.from_batches(group) for _, group in groups)


class _Shard:
    """The distinct pages of a host, or of one of its shards."""

    def __init__(self, rows: pa.Table, settings: ExtractionSettings):
        decompressor = zstandard.ZstdDecompressor()
        self.rows, self.settings = rows, settings
        self.pages = [
            json.loads(decompressor.decompress(page))
            for page in rows["parsed"].to_pylist()
        ]
        parts = [
            part for blocks, _ in self.pages for block in blocks for part in block[:2]
        ]
        self.words = Words.split(pa.array(parts, pa.string()), _TOKEN_RULE)
        lengths = [2 * len(blocks) for blocks, _ in self.pages]
        self.page_offsets = self.words.offsets[lengths_to_offsets(lengths)]

    def streams(self) -> Ragged:
        """Return each page's tags and words as token ids."""
        return Ragged(self.words.coded()[0], self.page_offsets)

    def substrings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct hashes, and each substring's start offset and hash index.

        The first hash, zero, represents the empty substring, which occurs in every page.
        """
        length = self.settings.min_repeat
        starts = replace(self.words, offsets=self.page_offsets).window_starts(length)
        hashes = np.insert(np.maximum(self.words.gram_hashes(length)[starts], 1), 0, 0)
        distinct_hashes, hash_indices = np.unique(hashes, return_inverse=True)
        return distinct_hashes, starts, hash_indices[1:]

    def matched(self) -> np.ndarray:
        """Return a mask of the distinct hashes whose fingerprint recurs within the host."""
        return decode_totals(self.rows["matches"][0]) > 1

    def matched_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes that may occur in other shards, and their page counts in this shard."""
        hashes, starts, hash_indices = self.substrings()
        counts = np.full(len(hashes), len(self.pages))
        matched = self.matched()
        counts[hash_indices] = support_by_start(
            self.streams(), self.settings.min_repeat
        )[starts]
        return hashes[matched], counts[matched]

    def host_support(self) -> tuple[np.ndarray, int]:
        """Return each token's host-wide support, and the host's page count.

        Support is the number of pages that share a substring covering the token.
        """
        length = self.settings.min_repeat
        if not self.rows["totals"][0].is_valid:
            return repeat_support(self.streams(), length), len(self.pages)
        hashes, starts, hash_indices = self.substrings()
        totals = np.zeros(len(hashes), dtype=np.int64)
        totals[self.matched()] = decode_totals(self.rows["totals"][0])
        start_support = support_by_start(self.streams(), length)
        start_support[starts] = np.maximum(start_support[starts], totals[hash_indices])
        return covering_support(start_support, length), max(totals[0], len(self.pages))

    def covered_blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return masks of the blocks covered by any other page, by the template and by a notice."""
        (support, host_pages), words, settings = (
            self.host_support(),
            self.words,
            self.settings,
        )

        def is_covered(min_pages: float) -> np.ndarray:
            counts = np.diff(lengths_to_offsets(support >= min_pages)[words.offsets])
            return counts[1::2] >= settings.covered_share * words.counts[1::2]

        is_template = is_covered(
            max(settings.template_share * host_pages, _MIN_TEMPLATE_PAGES)
        )
        # The number of articles with a stock phrase stays within three standard deviations.
        stock_pages = settings.stock_share * host_pages
        upper_bound = stock_pages + 3 * np.sqrt(
            stock_pages * (1 - settings.stock_share)
        )
        # A subheading or table cell that only forms a repeat with its tags is not a notice.
        is_passage = words.counts[1::2] >= settings.min_repeat
        return (
            is_covered(2),
            is_template,
            is_covered(max(upper_bound, _MIN_NOTICE_PAGES)) & is_passage,
        )

    def verdicts(self) -> pa.RecordBatch:
        """Return each page's keep mask (one byte per block) and its counts of dropped blocks."""
        block_flags = map(
            RepeatFlags, *(mask.tolist() for mask in self.covered_blocks())
        )
        results = []
        for blocks, containers in self.pages:
            page_flags = list(islice(block_flags, len(blocks)))
            keep_mask = select_main_blocks(
                list(map(Block._make, blocks)),
                list(map(Container._make, containers)),
                page_flags,
            )
            dropped_flags = [
                flags.anywhere
                for flags, is_kept in zip(page_flags, keep_mask)
                if not is_kept
            ]
            results.append(
                (
                    bytes(keep_mask),
                    sum(dropped_flags),
                    len(dropped_flags) - sum(dropped_flags),
                )
            )
        columns = [
            self.rows["content"].combine_chunks(),
            *map(pa.array, zip(*results, strict=True)),
        ]
        return pa.record_batch(columns, names=_EXTRACTION_RESULT_SCHEMA.names)
