"""Near-duplicate detection with SimHash (Charikar, 2002) and sharded BK-trees.

Fingerprints are deduplicated first, so any number of exact copies is searched as one point. Each
distinct fingerprint is assigned to a few shards, such that two fingerprints within the Hamming
radius always share one (Manku, Jain and Das Sarma, 2007). Oversized shards are split recursively on
their varying bits until all are small. Each shard is indexed in a BK-tree, which is joined to the
fingerprints that probe it.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallydesk.llm import bk_tree
from tallydesk.llm.batches import chunked_udf, chunks, group_batches_by_key
from tallydesk.llm.documents import document_key, with_document_key
from tallydesk.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from tallydesk.llm.words import WHITE_SPACE, Words, build_word_rule
from tallydesk.operators.components import find_connected_components
from tallydesk.operators.kernels import component_roots
from tallydesk.operators.rows import union_by_name
from tallydesk.sources.scratch import materialize

HASH_SEED = 42

_WORD_RULE = build_word_rule(WHITE_SPACE, lower_case=True)
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_NODE_BYTES = 12
_MAX_MATCHING_BLOCKS = 4


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash near-duplicate detection.

    Fingerprints are computed from shingles of ``shingle_words`` words and match when their Hamming
    distance is at most ``radius``.

    The other settings affect only the execution plan, never the result. Trees hold about
    ``shard_size`` fingerprints, and shards larger than ``max_tree_size`` are split. The trees are
    broadcast if they total at most ``max_broadcast_bytes``, and searched in place otherwise.
    """

    shingle_words: int = 3
    radius: int = 3
    shard_size: int = 128
    max_tree_size: int = 1_024
    max_broadcast_bytes: int = 4 * 2**20


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a long.

    Each bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace and A-Z is lowercased. A text shorter than a shingle is treated as a single
    shingle, and null or blank text hashes to zero.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        words = Words.split(texts, _WORD_RULE)
        shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        starts = concat_ranges(words.offsets[:-1], shingle_counts)
        stops = starts + np.repeat(
            np.minimum(words.counts, shingle_words), shingle_counts
        )
        hashes = map(xxh64_intdigest, words.phrases(starts, stops), repeat(HASH_SEED))
        hash_bytes = (
            np.fromiter(hashes, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)
        )
        bin_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ _BITS_OF_BYTE
            for byte in hash_bytes.T
        ]
        majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
        return pa.array(np.packbits(majority, bitorder="little").view("<i8"))

    return chunked_udf(simhash, "long")(text)


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, including its own. Texts
    without words have fingerprint zero and are matched like any other. Duplicate input rows each
    produce an output row. Rows with a null id are matched too, and a group of only such rows has a
    null ``component_id``. Other columns are not read, and empty input gives empty output. A task
    needs memory of about thirty times the size of its longest text.
    """
    members = _assign_groups(docs, settings)
    component_ids = members.groupBy("leader").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return members.join(materialize(component_ids), "leader").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row, unchanged, from each of the :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a content hash.
    All columns pass through, regardless of their names.

    The rows to keep are selected using only their keys. All texts are shuffled only if the keys to
    drop are too many to broadcast. Otherwise, only those of kept rows with a duplicate key are.
    """
    members = _assign_groups(docs, settings)
    canonical_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"].alias(
        "keeper"
    )
    groups = members.groupBy("leader").agg(canonical_key, F.count("*").alias("size"))
    duplicates = members.join(materialize(groups.filter("size > 1")), "leader")
    key_counts = duplicates.groupBy("key", F.expr("key = keeper AS stays")).count()
    dedup_keys = materialize(
        key_counts.filter("NOT stays OR count > 1").select("key.*", "stays")
    )
    keyed_docs = with_document_key(docs)
    same_key = F.expr("key.doc_id <=> doc_id AND key.text_hash = text_hash")
    deduped = keyed_docs.join(dedup_keys, same_key, "left_anti")
    tied_keys = dedup_keys.filter("stays")
    if not tied_keys.isEmpty():
        tiebreaker = F.xxhash64(F.col("row").dropFields("text").cast("string"))
        row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
        ranked = keyed_docs.join(
            materialize(tied_keys), same_key, "left_semi"
        ).withColumn("copy", row_number)
        deduped = union_by_name(deduped, ranked.filter("copy = 1"))
    return deduped.select("row.*")


def fingerprint_links(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same components as all pairs within the radius.

    Each task reduces the edges it finds to a spanning forest, so a dense cluster produces about as
    many edges as it has fingerprints.
    """
    if not 0 <= settings.radius < 32:
        raise ValueError(
            "The radius has to be at least 0 and less than half of the 64 bits."
        )
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    sharded, clique_edges = assign_shards(distinct_fingerprints, settings)
    trees = materialize(_build_shard_trees(sharded, settings))
    (node_count,) = trees.agg(F.sum("size")).first()
    queries = trees.withColumn("probes", F.col("nodes"))
    if (node_count or 0) * _NODE_BYTES <= settings.max_broadcast_bytes:
        queries = queries.select("tree", "probes").join(F.broadcast(trees), "tree")

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "probes", 8 * settings.max_tree_size):
            yield _spanning_links(chunk, settings.radius)

    return union_by_name(
        queries.mapInArrow(search_trees, "one long, other long"), *clique_edges
    )


def assign_shards(
    distinct_fingerprints: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, list[DataFrame]]:
    """Return (``shard``, ``fingerprint``) assignments and clique edges for materialized input.

    Cliques are oversized shards with so few varying bits that all their fingerprints match.
    """
    masks = F.lit(_shard_masks(distinct_fingerprints.count(), settings)).cast(
        "array<long>"
    )
    pending = distinct_fingerprints.withColumns({"shard": F.lit(0), "masks": masks})
    n_blocks = settings.radius + 1
    completed = []
    clique_edges = []
    while True:
        sharded = pending.select(
            "shard", "fingerprint", F.explode("masks").alias("mask")
        )
        sharded = sharded.selectExpr(
            "xxhash64(shard, mask, fingerprint & mask) shard", "fingerprint"
        )
        shard_stats = sharded.groupBy("shard").agg(
            F.count("*").alias("size"),
            F.min("fingerprint").alias("other"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        oversized = materialize(
            shard_stats.filter(F.col("size") > settings.max_tree_size)
        )
        if oversized.isEmpty():
            return union_by_name(*completed, sharded), clique_edges
        completed.append(sharded.join(oversized, "shard", "left_anti"))
        members = materialize(sharded.join(oversized, "shard", "left_semi"))
        cliques = members.join(
            oversized.filter(F.bit_count("varying") < n_blocks), "shard"
        )
        clique_edges.append(
            cliques.selectExpr("fingerprint AS one", "other").filter("one != other")
        )
        split_masks = oversized.filter(F.bit_count("varying") >= n_blocks).select(
            "shard", _block_masks(n_blocks)
        )
        pending = members.join(split_masks, "shard")


def _block_masks(n_blocks: int) -> Column:
    """Build ``masks`` by distributing the ``varying`` bits round-robin over ``n_blocks`` blocks."""
    bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    block_bits = f"filter({bits}, (bit, turn) -> turn % {n_blocks} = part)"
    mask = f"aggregate({block_bits}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    return F.expr(f"transform(sequence(0, {n_blocks - 1}), part -> {mask}) AS masks")


def _assign_groups(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and component label (``leader``)."""
    simhash = fingerprint("text", settings.shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(document_key(), simhash))
    components = find_connected_components(
        fingerprint_links(fingerprints, settings), "one", "other"
    )
    members = fingerprints.join(components, F.expr("fingerprint = node"), "left")
    return materialize(
        members.selectExpr("key", "fingerprint", "nvl(leader, fingerprint) leader")
    )


def _shard_masks(n_fingerprints: int, settings: SimHashSettings) -> list[int]:
    """Return bit masks such that two fingerprints within the radius are equal under at least one.

    Out of ``radius + m`` bit blocks, at least ``m`` are identical in both. More fingerprints need
    a larger ``m``, which gives more masks, each wide enough to keep the shards small.
    """
    for n_matching in range(1, _MAX_MATCHING_BLOCKS + 1):
        n_blocks = settings.radius + n_matching
        if 2 ** (64 // n_blocks * n_matching) * settings.shard_size >= n_fingerprints:
            break
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_matching)]
    return np.array(masks, dtype=np.uint64).view(np.int64).tolist()


def _build_shard_trees(sharded: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Build BK-trees, one per row. Small shards share a tree, and singleton shards are skipped."""

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in group_batches_by_key(
            batches, "shard", 64 * settings.max_tree_size
        ):
            sizes = np.diff(run_offsets(rows["shard"].to_numpy()))
            rows = rows.filter(np.repeat(sizes > 1, sizes))
            offsets = lengths_to_offsets(sizes[sizes > 1])
            offsets = offsets[run_offsets(offsets[:-1] // settings.shard_size)]
            trees = Ragged(rows["fingerprint"].to_numpy().view("<u8"), offsets)
            parents = replace(trees, values=bk_tree.build(trees).astype("<i4"))
            yield pa.record_batch(
                {
                    "tree": rows["shard"].to_numpy()[offsets[:-1]],
                    "size": trees.lengths,
                    "nodes": trees.to_binary().cast(pa.binary()),
                    "parents": parents.to_binary().cast(pa.binary()),
                }
            )

    sorted_shards = sharded.repartition("shard").sortWithinPartitions(
        "shard", "fingerprint"
    )
    return sorted_shards.mapInArrow(
        build_trees, "tree long, size long, nodes binary, parents binary"
    )


def _spanning_links(queries: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    trees, probes = (
        Ragged.from_binary(queries[name], "<u8") for name in ("nodes", "probes")
    )
    parents = Ragged.from_binary(queries["parents"], "<i4").values
    vertices, vertex_ids = np.unique(
        np.append(probes.values, trees.values), return_inverse=True
    )
    probe_ids, node_ids = np.split(vertex_ids, [len(probes.values)])
    probe_idx, node_idx = np.hstack(
        list(bk_tree.search(trees, parents, probes, radius))
    )
    roots = vertices[
        component_roots(probe_ids[probe_idx], node_ids[node_idx], len(vertices))
    ]
    non_root = roots != vertices
    return pa.record_batch(
        {"one": vertices[non_root].view("<i8"), "other": roots[non_root].view("<i8")}
    )
