"""Test near-duplicate detection, passage deduplication and decontamination against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallydesk.llm import bk_tree, decontamination, simhash
from tallydesk.llm.decontamination import drop_contaminated, find_contamination
from tallydesk.llm.ragged import Ragged
from tallydesk.llm.simhash import SimHashSettings
from tallydesk.llm.substrings import SubstringSettings, remove_repeated_passages
from tallydesk.operators.kernels import component_roots
from tallydesk.schemas import LONG, record
from tallydesk.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    to_multiset,
    reference_clusters,
    reference_dedup_words,
    reference_simhash,
    random_text,
    split_words,
    table,
)
from tests.support import make_df


def clustered_fingerprints(rng: random.Random) -> list[int]:
    """Generate a dense cluster, a chain with steps at and just past the radius, and outliers."""

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(200):
        chain.append(flip_bits(chain[-1], rng.choice([3, 3, 3, 4])))
    cluster = [
        flip_bits(centre, rng.randint(0, 6), range(0, 64, 4)) for _ in range(300)
    ]
    return sorted(
        {*chain, *cluster, *(rng.getrandbits(64) for _ in range(200)), 0, 2**64 - 1}
    )


def test_bk_trees_find_exactly_the_pairs_within_the_radius():
    points = np.array(clustered_fingerprints(random.Random(0)), dtype=np.uint64)
    trees = Ragged(points, np.array([0, 1, 300, len(points)]))
    probes = Ragged(np.tile(points, 3), len(points) * np.arange(4))
    probe, node = np.hstack(
        list(bk_tree.search(trees, bk_tree.build(trees), probes, 3))
    )
    expected = np.argwhere(np.bitwise_count(points[:, None] ^ points) <= 3)
    assert sorted(zip(probe % len(points), node)) == list(map(tuple, expected))


@pytest.mark.parametrize("count", [1, 10**8, 10**11])
def test_fingerprints_within_the_radius_share_a_shard_at_any_scale(count):
    rng = random.Random(count)
    masks = simhash._shard_masks(count, SimHashSettings())
    assert min(2 ** (mask % 2**64).bit_count() for mask in masks) * 128 >= count
    for _ in range(2_000):
        difference = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(difference & mask == 0 for mask in masks)


@pytest.mark.parametrize("limit", [0, 2**20], ids=["shuffled", "broadcast"])
def test_connected_components_match_brute_force_when_shards_are_split(spark, limit):
    points = np.array(clustered_fingerprints(random.Random(1)), dtype=np.uint64)
    df = make_df(
        spark,
        [(value,) for value in points.view(np.int64)] * 2,
        record(fingerprint=LONG),
    )
    options = SimHashSettings(shard_size=8, max_tree_size=16, max_broadcast_bytes=limit)
    edges = np.array(simhash.fingerprint_links(df, options).collect()).view(np.uint64)
    roots = points[component_roots(*np.searchsorted(points, edges).T, len(points))]
    assert dict(zip(points.tolist(), roots.tolist())) == reference_clusters(
        points.tolist()
    )


def test_oversized_shard_of_connected_fingerprints_needs_no_bk_tree(spark):
    options = SimHashSettings(shard_size=2, max_tree_size=2)
    edges = simhash.fingerprint_links(
        spark.range(8).toDF("fingerprint"), options
    ).collect()
    assert not component_roots(*np.array(edges).T, 8).any()


def test_shard_assignments_scale_linearly_and_shards_stay_bounded_under_skew(spark):
    # Only 24 bits vary, all outside the first mask, so one shard initially holds every fingerprint.
    varying_bits = 0x0000_0000_EEEE_EEEE
    assignment_counts = []
    for count in (10_000, 20_000):
        skewed = spark.range(count).selectExpr(
            f"xxhash64(id) & {varying_bits} AS fingerprint"
        )
        sharded, _ = simhash.assign_shards(skewed, SimHashSettings())
        sizes = (
            sharded.groupBy("shard")
            .count()
            .selectExpr("sum(count)", "max(count)")
            .first()
        )
        assert sizes[1] <= SimHashSettings().max_tree_size
        assignment_counts.append(sizes[0])
    assert assignment_counts == [70_000, 140_000]


@pytest.fixture(scope="module")
def near_copies():
    rng = random.Random(2)
    originals = [random_text(rng, 600) for _ in range(6)]
    rows = [
        (n, f"{rng.choice(originals)} {random_text(rng, n % 4)}") for n in range(60)
    ]
    return [
        *rows,
        (70, originals[0].upper()),
        (None, originals[1]),
        (71, "a b"),
        *EDGE_CASE_DOCUMENTS,
    ]


def test_near_duplicate_groups_match_brute_force(spark, near_copies):
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in near_copies]
    groups = reference_clusters(value for _, value in rows)

    def get_min_doc_id(value):
        return min(
            {n for n, v in rows if groups[v] == groups[value]} - {None}, default=None
        )

    result = simhash.near_duplicate_groups(
        table(spark, "documents", near_copies)
    ).collect()
    assert Counter(
        (n, value % 2**64, component) for n, value, component in result
    ) == Counter((n, value, get_min_doc_id(value)) for n, value in rows)
    assert len(set(groups.values())) < len(groups) - 10


def test_drop_near_duplicates_keeps_one_row_per_group(spark, near_copies):
    groups = reference_clusters(reference_simhash(text) for _, text in near_copies)
    min_ids = {}
    for doc_id, text in sorted(
        near_copies, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        min_ids.setdefault(groups[reference_simhash(text)], doc_id)
    docs = table(spark, "documents", near_copies)
    deduped = simhash.drop_near_duplicates(docs)
    result = [
        (groups[reference_simhash(row.text)], row.doc_id) for row in deduped.collect()
    ]
    assert (
        Counter(result) == Counter(min_ids.items()) and deduped.columns == docs.columns
    )


@pytest.mark.parametrize(("threshold", "shuffles"), [("10MB", 0), ("-1", 1)])
def test_drop_near_duplicates_shuffles_text_at_most_once(
    spark, capsys, threshold, shuffles
):
    docs = materialize(
        table(spark, "documents", [(1, "a b c"), (2, "a b c"), (3, "d e f")])
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        simhash.drop_near_duplicates(docs).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        sum(bool(re.search(r"\b(row|text)#", columns)) for columns in exchanges)
        == shuffles
    )


@pytest.mark.parametrize(
    "options",
    [SubstringSettings(), SubstringSettings(window=12, minimiser=2, max_parcels=16)],
    ids=["standard", "crowded buckets"],
)
def test_remove_repeated_passages_matches_brute_force(spark, options):
    rng, window = random.Random(3), options.window
    shared = [random_text(rng, size) for size in (window - 1, window, window + 1, 150)]
    rows = [
        (n, f"{random_text(rng, n)}\n{shared[n % 4]}  {random_text(rng, n % 7)}")
        for n in range(40)
    ]
    rows += [(50 + n, " ".join(rng.choices("xy", k=150))) for n in range(6)]
    passage = random_text(rng, window)
    duplicate = random_text(rng, 80)
    rows += [
        (60, f"{passage} between {passage}"),
        (61, "la " * 900),
        (62, shared[3].upper()),
    ]
    rows += [
        (None, duplicate),
        (None, duplicate),
        (63, "to " * window),
        (64, random_text(rng, 30_000)),
    ]
    rows += EDGE_CASE_DOCUMENTS

    expected_words = reference_dedup_words((text for _, text in rows), window)
    expected = Counter(
        (
            n,
            text,
            len(split_words(text)),
            len(split_words(text)) - len(words),
            tuple(words),
        )
        for (n, text), words in zip(rows, expected_words)
    )
    docs = table(spark, "documents", rows).selectExpr("*", "text AS original")
    result = remove_repeated_passages(docs, options).collect()
    assert expected == Counter(
        (row.doc_id, row.original, n_words, n_removed, tuple(split_words(row.text)))
        for row, n_words, n_removed in result
    )
    assert all(
        row.text == row.original for row, _, n_removed in result if not n_removed
    )


def test_remove_repeated_passages_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " first\tline\nsame three words\nlast  line\n"),
        (2, "same three  words"),
    ]
    result = remove_repeated_passages(
        table(spark, "documents", rows), SubstringSettings(3, 2)
    )
    assert to_multiset(result, "row.text") == Counter(
        [(" first\tline\nlast  line\n",), ("",)]
    )


def test_winnowing_finds_every_occurrence_of_every_window(spark):
    rng = random.Random(4)
    items = [
        (n, random_text(rng, size))
        for n, size in enumerate([1, 2, 5, 9, 10, 11, 40, 40])
    ]
    items += [
        (6, items[7][1]),
        (None, random_text(rng, 12)),
        (20, None),
        (21, "?!"),
        (22, "x " * 14),
    ]
    items += [(30 + n, " ".join(rng.choices("xy", k=13))) for n in range(5)]
    rows = [
        (200 + n, " ".join(rng.choices("xy", k=80))) for n in range(10)
    ] + EDGE_CASE_DOCUMENTS
    for n in range(120):
        words = items[n % 10][1].split()
        start = rng.choice([0, rng.randrange(len(words))])
        excerpt = ", ".join(words[start : start + rng.choice([9, 10, 11, 40])]).title()
        rows.append(
            (
                n or None,
                f"{random_text(rng, n % 5)}_{excerpt}\n{random_text(rng, n % 3)}",
            )
        )
    rows += rows[-4:]

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    expected, expected_clean = Counter(), Counter()
    for doc_id, text in rows:
        words, hits, item_ids = tokenize(text), set(), set()
        for item_id, item_words in (
            (item_id, tokenize(item)) for item_id, item in items
        ):
            size = min(len(item_words), 10)
            windows = [
                item_words[n : n + size] for n in range(len(item_words) - size + 1)
            ]
            for n in (
                n for n in range(len(words)) if size and words[n : n + size] in windows
            ):
                hits |= set(range(n, n + size))
                item_ids |= {item_id} - {None}
        expected[
            doc_id, len(words), len(hits), tuple(sorted(hits)), tuple(sorted(item_ids))
        ] += 1
        expected_clean[doc_id, text] += not hits

    docs = table(spark, "documents", rows)
    benchmark = table(spark, "benchmark", items)
    assert expected == Counter(
        (
            *row[:3],
            tuple(n for span in row.spans for n in range(*span)),
            tuple(row.item_ids),
        )
        for row in find_contamination(docs, benchmark).collect()
    )
    clean = drop_contaminated(docs, benchmark)
    assert (
        to_multiset(clean, "doc_id", "text") == expected_clean
        and clean.columns == docs.columns
    )
    assert 30 < expected_clean.total() < len(rows) - 30


def test_instruction_shared_by_all_items_and_documents_avoids_join_explosion(
    spark, monkeypatch
):
    rng, row_counts = random.Random(5), []
    instruction = random_text(rng, 14)

    def materialize_and_count(df):
        row_counts[-1] += (materialized := materialize(df)).count()
        return materialized

    monkeypatch.setattr(decontamination, "materialize", materialize_and_count)
    for count in (300, 600):
        row_counts.append(0)
        docs, benchmark = (
            table(
                spark,
                name,
                [
                    (n, f"{instruction} {random_text(rng, 12, alphabet)}")
                    for n in range(count)
                ],
            )
            for name, alphabet in {"documents": "abcde", "benchmark": "vwxyz"}.items()
        )
        result = find_contamination(docs, benchmark).selectExpr(
            "n_hit", "size(item_ids) AS items"
        )
        assert to_multiset(result) == {(14, count): count}
        row_counts[-1] += decontamination._winnow_and_join(docs, benchmark, 10)[
            2
        ].count()
    assert row_counts[1] < 2.1 * row_counts[0] < 40_000
