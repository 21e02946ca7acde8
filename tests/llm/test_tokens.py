"""Tests for token ids, token files, token totals and packing against the tokenizers library."""

import json
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallydesk.llm import packing, stream_vbyte, tokenizer
from tallydesk.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tallydesk.llm.ragged import Ragged, lengths_to_offsets
from tallydesk.llm.token_files import read_shard, read_token_files, write_token_files
from tallydesk.llm.token_totals import (
    TOTALS_SCHEMA,
    TokenTotals,
    count_tokens,
    build_delete_delta,
    inserted,
    build_update_delta,
)
from tallydesk.llm.tokenizer import Encoder, tokenizer_file
from tallydesk.sources import storage
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    ids_to_bytes,
    reference_token_ids,
    random_text,
    table,
)
from tests.support import make_df

TRICKY_PARTS = [
    *"aZ7 \n\t\r\x0b\x1c\x7f.'|<=éßİΣ×²岚\x85\xa0\u2003\u3000\u0301\u0338\u037e\U0001f600",
    *(
        "'s",
        "'ll",
        "'re",
        "the",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endoftext",
    ),
]


@cache
def encoder(name: str) -> Encoder:
    return Encoder(tokenizer_file(name))


def ragged_to_lists(ragged: Ragged) -> list[list[int]]:
    return [row.tolist() for row in np.split(ragged.values, ragged.offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TRICKY_PARTS)).map("".join) | st.text(), min_size=1
    )
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    actual = encoder(name).encode(pa.array([*texts, None]))
    assert ragged_to_lists(actual) == [
        reference_token_ids(name, text) for text in [*texts, None]
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_splitting_after_low_code_points_preserves_token_ids(name):
    texts = [
        f"ab{chr(code_point)}{suffix}"
        for code_point in range(0x900)
        for suffix in (",", "  x", "'s", "1")
    ]
    assert ragged_to_lists(encoder(name).encode(pa.array(texts))) == [
        reference_token_ids(name, t) for t in texts
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_words_with_low_code_points_match_reference_token_ids(name):
    templates = ("{0}", " A{0}", "\n\t{0}{0}", "  {0}e", "\x0c{0}\n", " ΑΣ{0}Σ")
    texts = [
        template.format(chr(code_point))
        for code_point in range(0x900)
        for template in templates
    ]
    assert ragged_to_lists(encoder(name).encode(pa.array(texts))) == [
        reference_token_ids(name, t) for t in texts
    ]


def test_added_token_is_matched_inside_word(tmp_path):
    extended_tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    extended_tokenizer.add_special_tokens(["qzq"])
    extended_tokenizer.save(str(tmp_path / "extended.json"))
    actual = Encoder(str(tmp_path / "extended.json")).encode(
        pa.array(["one aqzqb two"])
    )
    assert ragged_to_lists(actual) == [extended_tokenizer.encode("one aqzqb two").ids]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMO_BYTES", 5_000)
    rng = random.Random(0)
    small_cache_encoder = Encoder(tokenizer_file(BYTE_TOKENIZER))
    for text in (random_text(rng, 100, "ab") for _ in range(20)):
        assert ragged_to_lists(small_cache_encoder.encode(pa.array([text]))) == [
            reference_token_ids(BYTE_TOKENIZER, text)
        ]
        assert small_cache_encoder._memo.nbytes < 10_000


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(tokenizer_file(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    expected = Tokenizer.from_str(json.dumps(config)).encode("one,two.\nthree").ids
    actual = Encoder(str(tmp_path / "other.json")).encode(pa.array(["one,two.\nthree"]))
    assert ragged_to_lists(actual) == [expected]


def test_stream_vbyte_control_and_data_byte_layout():
    values = np.array([1, 0x0203, 0x040506, 0x0708090A, 0xFF], dtype=np.uint32)
    control, data = stream_vbyte.encode(Ragged(values, np.array([0, 5])))
    assert control.values.tolist() == [0b11100100, 0]
    assert data.values.tolist() == [1, 3, 2, 6, 5, 4, 10, 9, 8, 7, 0xFF, 0, 0, 0]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1) | st.integers(254, 257)), min_size=1)
)
def test_stream_vbyte_round_trip(rows):
    counts = np.array(list(map(len, rows)))
    values = np.array([value for row in rows for value in row], dtype=np.uint32)
    control, data = stream_vbyte.encode(Ragged(values, lengths_to_offsets(counts)))
    assert (
        ragged_to_lists(stream_vbyte.decode(control.values, data.values, counts))
        == rows
    )


def test_token_files_round_trip_in_id_order_across_shards(spark, tmp_path):
    rng = random.Random(1)
    output_dir = tmp_path / "with space"
    rows = [
        (n - 50, random_text(rng, rng.randint(1, 90)))
        for n in rng.sample(range(200), 200)
    ]
    rows += EDGE_CASE_DOCUMENTS
    docs_df = table(spark, "documents", rows)
    write_token_files(
        docs_df, str(output_dir), encoder(WORD_TOKENIZER), 70_000, shard_bytes=4_000
    )
    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )

    expected = [
        (n, [*reference_token_ids(WORD_TOKENIZER, text), 70_000]) for n, text in rows
    ]
    assert Counter((row.doc_id, row.ids) for row in actual) == Counter(
        (n, ids_to_bytes(ids)) for n, ids in expected
    )
    assert [row.doc_id for row in actual] == [
        *sorted(n for n, _ in rows[:-2]),
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) // 4 for row in actual),
    ][:-1]

    ids_by_rank = np.array(
        json.loads((output_dir / "format.json").read_text())["ids_by_rank"], "<u4"
    )
    token_freqs = Counter(token for _, ids in expected for token in ids)
    assert np.all(np.diff([token_freqs[token] for token in ids_by_rank]) <= 0)
    shards = sorted((output_dir / "shards").glob("*.svb"))
    local_batches = [
        batch for shard in shards for batch in read_shard(shard.as_uri(), ids_by_rank)
    ]
    assert len(shards) > 5
    assert pa.Table.from_batches(local_batches)["ids"].to_pylist() == [
        row.ids for row in actual
    ]


def test_token_files_ignore_orphan_shards_and_reject_corruption_and_overwrite(
    spark, tmp_path
):
    docs_df = table(spark, "documents", [(1, "some words")])
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, output_dir)
    write_token_files(docs_df, output_dir, encoder(BYTE_TOKENIZER), end_id=0)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, encoder(BYTE_TOKENIZER), end_id=0)
    (shard,) = (tmp_path / "shards").iterdir()
    shard.with_stem("from-a-lost-executor").write_bytes(shard.read_bytes())
    assert read_token_files(spark, output_dir).count() == 1
    # Deliberately corrupt the shard's last byte.
    shard.write_bytes(shard.read_bytes()[:-1] + b"\xff")
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, output_dir).collect()


def reference_token_counts(rows, name) -> Counter:
    groups = defaultdict(list)
    for _, text, lang, source in rows:
        n_bytes = len((text or "").encode())
        groups[source, lang, name].append(
            (1, len(reference_token_ids(name, text)), n_bytes)
        )
    return Counter((*key, *map(sum, zip(*counts))) for key, counts in groups.items())


def test_totals_match_full_recount_after_inserts_deletes_and_updates(spark, tmp_path):
    def build_counts(rows, name=BYTE_TOKENIZER):
        return count_tokens(table(spark, "documents", rows), encoder(name))

    web_rows = [(n, text, "en", "web") for n, text in EDGE_CASE_DOCUMENTS]
    original_rows = [(1, "a draft", "en", "books")]
    null_key_rows = [(2, "from nowhere", None, None)]
    updated_rows = [(1, "die längere, endgültige Fassung", "de", "books")]
    totals = TokenTotals(spark, str(tmp_path))
    assert totals.totals().isEmpty()
    assert totals.commit(
        inserted(build_counts(web_rows + original_rows + null_key_rows)), "load"
    )
    assert totals.commit(build_delete_delta(build_counts(web_rows[:8])), 7)
    assert totals.commit(
        build_update_delta(build_counts(original_rows), build_counts(updated_rows)),
        "edit/1",
    )
    assert totals.commit(
        inserted(build_counts(updated_rows, WORD_TOKENIZER)), "second tokenizer"
    )
    assert totals.commit(inserted(build_counts([])), "nothing")
    assert not TokenTotals(spark, str(tmp_path)).commit(
        build_delete_delta(build_counts(web_rows[:8])), 7
    )

    expected = reference_token_counts(
        web_rows[8:] + updated_rows + null_key_rows, BYTE_TOKENIZER
    ) + reference_token_counts(updated_rows, WORD_TOKENIZER)
    assert to_multiset(totals.totals()) == expected and totals.version() == 5
    assert to_multiset(totals.totals(version=1)) == reference_token_counts(
        web_rows + original_rows + null_key_rows, BYTE_TOKENIZER
    )


def test_failed_commit_has_no_effect_and_can_be_retried(spark, tmp_path, monkeypatch):
    def make_delta(n_tokens):
        return make_df(spark, [("web", "en", "v1", 1, n_tokens, 0)], TOTALS_SCHEMA)

    def fail_on_log_write(session, path, document, original_write=storage.write_json):
        original_write(session, path, document)
        if "/log/" in path:
            Path(path).write_text("")
            raise ConnectionError

    totals = TokenTotals(spark, str(tmp_path))
    totals.commit(make_delta(1), "a")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "write_json", fail_on_log_write)
        totals.commit(make_delta(10), "b")
    assert to_multiset(totals.totals(), "n_tokens") == {(1,): 1}
    applied = [
        totals.commit(make_delta(n), batch_id)
        for n, batch_id in [(100, "c"), (10, "b"), (10, "b")]
    ]
    assert applied == [True, True, False]
    assert to_multiset(totals.totals(), "n_docs", "n_tokens") == {(3, 111): 1}


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=80), st.integers(1, 5))
def test_open_bins_match_bounded_best_fit_reference(lengths, max_open):
    bins = packing.OpenBins(12, max_open)
    free_space_by_bin = {}
    next_bin_id = 0
    for length in lengths:
        latest_first = dict(reversed(free_space_by_bin.items()))
        candidates = [
            bin_id
            for bin_id, free_space in latest_first.items()
            if free_space >= length
        ]
        if not candidates and length < 12 and len(free_space_by_bin) == max_open:
            del free_space_by_bin[min(latest_first, key=free_space_by_bin.get)]
        bin_id = min(candidates, key=free_space_by_bin.get, default=next_bin_id)
        next_bin_id, free_space = next_bin_id + (not candidates), free_space_by_bin.pop(
            bin_id, 12
        )
        if free_space > length:
            free_space_by_bin[bin_id] = free_space - length
        assert bins.place(length) == (bin_id, 12 - free_space)
        assert bins.open == len(free_space_by_bin) <= max_open


def test_packing_places_every_token_once_regardless_of_partitioning(spark):
    rng = random.Random(2)
    options = packing.PackingSettings(64, open_bins=32, lane_pieces=400)
    rows = [
        (n, random_text(rng, rng.randint(1, 40))) for n in range(400)
    ] + EDGE_CASE_DOCUMENTS
    rows += [(500 + extra, " a" * (63 + extra)) for extra in (0, 1, 64)]
    docs_df = table(spark, "documents", rows)
    pieces_df = packing.split_into_pieces(docs_df, encoder(BYTE_TOKENIZER), 0, options)
    packed_df = packing.pack_pieces(
        pieces_df.selectExpr("*", "'extra' AS lane", "'extra' AS offset"), options
    )

    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference_token_ids(BYTE_TOKENIZER, text), 0]
        for piece, stop in enumerate(reversed(range(len(ids), 0, -64))):
            start = max(stop - 64, 0)
            expected[
                doc_id, piece, start, stop - start, ids_to_bytes(ids[start:stop])
            ] += 1
    assert to_multiset(packed_df, *pieces_df.columns) == expected

    sequences = defaultdict(bytes)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.offset):
        assert (
            4 * piece.offset == len(sequences[piece.sequence_id])
            and piece.lane == "extra"
        )
        sequences[piece.sequence_id] += piece.ids
    sizes = [len(ids) // 4 for ids in sequences.values()]
    assert max(sizes) == 64 and sum(sizes) > 0.95 * 64 * len(sizes)
    assert (
        dict(
            packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
        )
        == sequences
    )
    repacked_df = packing.pack_pieces(pieces_df.coalesce(1), options)
    assert to_multiset(repacked_df) == to_multiset(packed_df, *repacked_df.columns)
