"""Test token alignment against the tokenizer libraries and a byte-by-byte reference."""

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallydesk.llm import queries
from tallydesk.llm.alignment import align, count_pairs, with_support
from tallydesk.llm.merge_path import find_overlaps
from tallydesk.llm.spelled_tokens import ByteLevelEncoder, SentencePieceEncoder
from tallydesk.llm.tokenizer import tokenizer_file
from tallydesk.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    ids_to_bytes,
    read_sample_rows,
    table,
)

FRAGMENTS = [*" \n\t.,!?:;'\"-0é岚▁\x00", "  ", "the", "'s", "..."]
FRAGMENTS += ["<s>", "<|endoftext|>", "<0x41>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)
SPLIT_POINTS = st.sets(st.integers(1, 59))


def tokenizer_paths() -> tuple[str, str]:
    model_path = tokenizer_file(queries.PIECE_TOKENIZER, suffix="model")
    return tokenizer_file(queries.BYTE_TOKENIZER), model_path


@cache
def encoders() -> tuple[ByteLevelEncoder, SentencePieceEncoder]:
    return ByteLevelEncoder(tokenizer_paths()[0]), SentencePieceEncoder(
        tokenizer_paths()[1]
    )


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_level = Tokenizer.from_file(tokenizer_paths()[0])
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=tokenizer_paths()[1])


def reference_links(a_ends: list[int], b_ends: list[int]) -> list[tuple[int, int]]:
    """Return the index pairs of tokens whose byte spans overlap."""
    byte_to_token = (
        [token for token, span in enumerate(pairwise([0, *ends])) for _ in range(*span)]
        for ends in (a_ends, b_ends)
    )
    return sorted(set(zip(*byte_to_token, strict=True)))


def reference_alignment(
    text: str | None,
) -> tuple[list[int], list[int], list[str], list[tuple]]:
    """Return both tokenizers' IDs, the serialized groups and the links for one text."""
    byte_level, model = libraries()
    if not text or "▁" in text:
        return [], [], [], []
    a = byte_level.encode(f" {text}", add_special_tokens=False)
    b = model.encode(text)
    pieces = (
        "." if model.is_byte(n) else model.id_to_piece(n).replace("▁", " ") for n in b
    )
    a_ends = list(accumulate(map(len, a.tokens)))
    b_ends = list(accumulate(len(piece.encode()) for piece in pieces))
    shared_ends = set(a_ends) & set(b_ends)
    groups = []
    for ids, ends in ((a.ids, a_ends), (b, b_ends)):
        delimited_ids = (
            f"{n}{' ' if end in shared_ends else ','}" for n, end in zip(ids, ends)
        )
        groups.append("".join(delimited_ids).split())
    return (
        a.ids,
        b,
        list(map("|".join, zip(*groups, strict=True))),
        reference_links(a_ends, b_ends),
    )


def reference_rows(docs: list[tuple]) -> list[tuple]:
    """Build the expected row for each document: ID, six counts, serialized groups and links."""
    alignments = [reference_alignment(text) for _, text in docs]
    pairs = [[(a[i], b[j]) for i, j in links] for a, b, _, links in alignments]
    counts = Counter(pair for doc_pairs in pairs for pair in set(doc_pairs))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            doc_id,
            *map(len, alignment),
            sum(counts[pair] == max_counts[pair[0]] for pair in doc_pairs),
            sum(counts[pair] for pair in doc_pairs),
            ";".join(alignment[2]),
            ids_to_bytes(alignment[3]),
        )
        for (doc_id, _), alignment, doc_pairs in zip(docs, alignments, pairs)
    ]


@settings(deadline=None, database=None)
@given(SPLIT_POINTS, SPLIT_POINTS, st.integers(1, 9))
def test_find_overlaps_matches_reference_for_any_chunk_size(
    a_splits, b_splits, chunk_size
):
    a_ends = sorted({*a_splits, 60})
    b_ends = sorted({*b_splits, 60})
    links = find_overlaps(np.array(a_ends), np.array(b_ends), chunk_size)
    expected = [
        (i, j, a_ends[i] == b_ends[j]) for i, j in reference_links(a_ends, b_ends)
    ]
    assert list(zip(*links)) == expected


@settings(deadline=None, database=None, max_examples=150)
@given(TEXTS.filter(bool))
def test_chunked_encoding_matches_tokenizer_libraries(text):
    (a, b), (byte_level, model), prefixed = (
        encoders(),
        libraries(),
        pa.array([f" {text}"]),
    )
    expected = byte_level.encode(f" {text}", add_special_tokens=False).ids
    assert a.encode(prefixed).values.tolist() == expected
    assert b.encode(prefixed).values.tolist() == model.encode(text)
    assert a.spell_out(a.encode(prefixed), prefixed).all()
    assert b.spell_out(b.encode(prefixed), prefixed).all() == ("▁" not in text)


@pytest.mark.parametrize("broadcast_pairs", [2**21, 20, 0])
def test_edge_case_documents_match_reference_for_any_broadcast_limit(
    spark, broadcast_pairs
):
    texts = [
        "a <|endoftext|> b </s>",
        "low▁block",
        "  two  spaces ",
        "unbelievably " * 90_000,
    ]
    docs = [
        *enumerate([*texts, "2025 was 1,024 days", "it was 2024"]),
        *EDGE_CASE_DOCUMENTS,
    ]
    aligned = materialize(align(table(spark, "documents", docs), *encoders()))
    result = with_support(aligned, count_pairs(aligned), broadcast_pairs)
    count_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    assert to_multiset(result, "doc_id", *count_cols, "groups", "links") == Counter(
        reference_rows(docs)
    )


def test_corpus_without_tokens_has_zero_counts(spark):
    rows = [(1, None), (2, ""), (3, "a long text " * 100_000 + "▁")]
    aligned = align(table(spark, "documents", rows), *encoders())
    result = with_support(aligned, count_pairs(aligned))
    assert to_multiset(result, "n_a", "n_links", "n_best", "count_sum", "groups") == {
        (0, 0, 0, 0, ""): 3
    }


def test_aligned_tokens_query_matches_reference_on_sample_data(spark, data_dir):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_sample_rows(data_dir, "documents")
    ]
    expected = Counter(
        (*counts, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *counts, groups, _ in reference_rows(docs)
    )
    assert to_multiset(queries.aligned_tokens(spark, data_dir)) == expected
