"""Tests for the built-in corpus queries and the pipeline on sample and empty tables."""

import html
import random
import re
import zlib
from collections import Counter
from itertools import accumulate, groupby
from operator import itemgetter

import pytest

import corpus_pipeline
from tallydesk.llm import queries, queries_sql
from tallydesk.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    SCHEMAS,
    to_multiset,
    ids_to_bytes,
    reference_clusters,
    reference_token_ids,
    reference_simhash,
    random_text,
    read_sample_rows,
    table,
    write_corpus,
)
from tests.llm.test_tokens import reference_token_counts
from tests.support import assert_tables_equal, run_sql, values


@pytest.fixture(scope="module")
def documents(data_dir):
    return sorted(
        read_sample_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    )


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP_SQL),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES_SQL),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS_SQL),
        (queries.ranked_documents, queries_sql.RANKED_DOCUMENTS_SQL),
    ],
    ids=["benchmark", "passages", "vectors", "ranking"],
)
def test_query_matches_reference_sql(spark, data_dir, tmp_path, query, sql):
    tables = {name: read_sample_rows(data_dir, name) for name in SCHEMAS}
    tables["documents"] += [(-n, text) for n, text in EDGE_CASE_DOCUMENTS[:7]]
    corpus_dir = write_corpus(tmp_path, **tables)
    assert_tables_equal(query(spark, corpus_dir), run_sql(sql, corpus_dir))


def test_incremental_token_totals_match_full_recount(spark, documents, tmp_path):
    rows = [
        (doc["doc_id"], doc["text"], doc["lang"], doc["source"]) for doc in documents
    ]
    rows += [(*row, None, None) for row in EDGE_CASE_DOCUMENTS]
    expected = reference_token_counts(
        rows, queries.BYTE_TOKENIZER
    ) + reference_token_counts(rows, queries.WORD_TOKENIZER)
    assert (
        to_multiset(queries.token_totals(spark, write_corpus(tmp_path, documents=rows)))
        == expected
    )


def test_language_detection_accuracy_on_held_out_fold(spark, data_dir, documents):
    actual = values(
        queries.document_languages(spark, data_dir), "doc_id", "held_out", "lang_pred"
    )
    assert [row[1] for row in actual] == [
        assign_fold(doc["doc_id"], 4) == 2 for doc in documents
    ]
    correct = [
        lang == doc["lang"]
        for (_, held_out, lang), doc in zip(actual, documents)
        if held_out
    ]
    assert sum(correct) > 0.98 * len(correct)


def test_toxicity_scores_do_not_leak_held_out_labels(
    spark, data_dir, documents, tmp_path
):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(data_dir, "labels")
    }
    actual = values(queries.toxicity_scores(spark, data_dir))
    correct = [
        labels[n] == prediction
        for n, held_out, _, prediction in actual
        if held_out and n in labels
    ]
    assert sum(correct) > 0.93 * len(correct)
    flipped_labels = [
        (n, toxic ^ (assign_fold(n, 5) == 0)) for n, toxic in labels.items()
    ]
    corpus_dir = write_corpus(tmp_path, documents=documents, labels=flipped_labels)
    assert values(queries.toxicity_scores(spark, corpus_dir)) == actual


def test_stored_token_ids(spark, data_dir, documents):
    token_ids = [
        [*reference_token_ids(queries.WORD_TOKENIZER, doc["text"]), 1]
        for doc in documents
    ]
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(ids_to_bytes(ids)))
        for doc, ids, start in zip(
            documents, token_ids, accumulate(map(len, token_ids), initial=0)
        )
    ]
    assert values(queries.stored_token_ids(spark, data_dir)) == expected


def test_simhash_groups(spark, data_dir, documents):
    fingerprints = {doc["doc_id"]: reference_simhash(doc["text"]) for doc in documents}
    clusters = reference_clusters(fingerprints.values())
    canonical_ids = {}
    expected = [
        (n, f"{x:016x}", canonical_ids.setdefault(clusters[x], n))
        for n, x in fingerprints.items()
    ]
    assert values(queries.simhash_groups(spark, data_dir)) == expected


def test_page_texts_extracts_article_text(spark, data_dir):
    expected = Counter()
    for page in read_sample_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert (
        to_multiset(
            queries.page_texts(spark, data_dir), "page_id", "url", "text", "n_chars"
        )
        == expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.token_totals,
        queries.document_languages,
        queries.benchmark_overlap,
        queries.stored_token_ids,
        queries.simhash_groups,
        queries.repeated_passages,
        queries.toxicity_scores,
        queries.packed_sequences,
        queries.nearest_vectors,
        queries.page_texts,
        queries.ranked_documents,
        queries.repeated_bytes,
        queries.aligned_tokens,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_each_pipeline_stage_removes_only_expected_rows(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = {
        n: random_text(rng, 80, "abcdefgh" if n % 2 else "stuvwxyz") for n in range(100)
    }
    long_text, passage, benchmark_text, prefix = (
        random_text(rng, size, "abcdefgh") for size in (3_000, 60, 12, 200)
    )
    texts = clean_texts | {
        200: long_text,
        201: f"{long_text} dab",
        202: clean_texts[3],
        203: "404 ...",
        204: None,
    }
    texts |= {
        205: f"{prefix}\n{passage}",
        206: passage,
        207: f"{random_text(rng, 50, 'abc')} {benchmark_text}",
    }
    rows = [
        (n, texts[n], "bb" if n in clean_texts and n % 2 == 0 else "aa", None, -1)
        for n in texts
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=rows + rows[:2], benchmark=[(1, benchmark_text)]
    )

    docs_df, removed_ids = table(spark, "documents", rows + rows[:2]), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        removed_ids.append(
            sorted(
                n
                for (n,) in to_multiset(input_df, "doc_id")
                - to_multiset(docs_df, "doc_id")
            )
        )
    assert removed_ids == [[203, 204], [0, 1, 201, 202], [206], [207]]
    expected_rows = [(n, texts[n], -1) for n in [*clean_texts, 200]] + [
        (205, f"{prefix}\n", len(prefix) + 1)
    ]
    assert values(docs_df, "doc_id", "text", "n_chars") == expected_rows

    token_counts = Counter()
    for piece in corpus_pipeline.run(spark, corpus_dir).collect():
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        n: len(reference_token_ids(queries.BYTE_TOKENIZER, text)) + 1
        for n, text, _ in expected_rows
    }


def test_downstream_stages_each_handle_null_empty_and_duplicate_rows(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, benchmark=[(1, "a question")])
    passage = "word " * 40
    rows = [
        (1, None),
        (2, ""),
        *[(3, "A question?"), (4, passage), (None, "no id")] * 2,
    ]
    docs_df = table(spark, "documents", rows)
    stages = corpus_pipeline.STAGES[1:]
    assert {
        name: values(stage(spark, docs_df, corpus_dir), "doc_id")
        for name, stage in stages
    } == {
        "simhash_near_dedup": [1, 3, 4, None],
        "substring_dedup": [1, 2, 3, 3, None, None],
        "benchmark_decontamination": [1, 2, 4, 4, None, None],
        "best_fit_packing": [1, 2, 3, 3, 4, 4, None, None],
    }


def test_training_set_contains_token_ids_of_retained_documents(
    spark, data_dir, tmp_path
):
    corpus_pipeline.write_training_set(spark, data_dir, str(tmp_path))
    retained_docs = spark.read.parquet(f"{tmp_path}/documents").collect()
    parts = []
    for sequence in spark.read.parquet(f"{tmp_path}/sequences").collect():
        assert (
            len(sequence.ids)
            == 4 * sum(piece.length for piece in sequence.pieces)
            <= 4 * 2_048
        )
        for offset, length, doc_id, piece in sequence.pieces:
            parts.append(
                (doc_id, piece, sequence.ids[4 * offset : 4 * (offset + length)])
            )
    actual = {
        n: b"".join(p[2] for p in group)
        for n, group in groupby(sorted(parts), itemgetter(0))
    }
    expected = {
        doc.doc_id: [*reference_token_ids(queries.BYTE_TOKENIZER, doc.text), 0]
        for doc in retained_docs
    }
    assert len(retained_docs) > 500 and actual == {
        n: ids_to_bytes(ids) for n, ids in expected.items()
    }
