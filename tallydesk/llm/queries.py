"""Run the corpus operators with default settings on a directory of Parquet tables.

The tables are ``documents``, ``benchmark``, ``labels``, ``embeddings`` and ``pages``. Large outputs
such as text and token ids are reported as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm import (
    alignment,
    decontamination,
    language,
    lexical_search,
    main_text,
    packing,
    simhash,
    substrings,
    suffix_dedup,
    token_files,
    top_k,
    toxicity,
)
from tallydesk.llm.batches import configure_arrow_batch_size
from tallydesk.llm.spelled_tokens import ByteLevelEncoder, SentencePieceEncoder
from tallydesk.llm.token_totals import (
    TokenTotals,
    count_tokens,
    build_delete_delta,
    inserted,
    build_update_delta,
)
from tallydesk.llm.tokenizer import Encoder, tokenizer_file
from tallydesk.sources.scratch import materialize, create_scratch_folder
from tallydesk.sources.tables import repartition_small_scan, table_path

BYTE_TOKENIZER = "byte_bpe_50k"
WORD_TOKENIZER = "word_bpe_49k"
PIECE_TOKENIZER = "piece_bpe_32k"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session's Arrow batch size for long texts and read a corpus table."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))


def _assign_fold(num_folds: int) -> Column:
    """Assign a deterministic fold by id. Null ids are in neither the training nor holdout set."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incrementally maintained token totals by source, language and tokenizer.

    Documents are loaded in two batches. The first is counted with the wrong tokenizer and then
    updated; the second is deleted and reinserted. A replayed batch then adds a second tokenizer.
    """
    docs = _read_documents(spark, data_dir)
    is_first = _assign_fold(2).eqNullSafe(0)
    byte_bpe_counts, word_bpe_counts = (
        materialize(count_tokens(docs, Encoder(tokenizer_file(name))))
        for name in (BYTE_TOKENIZER, WORD_TOKENIZER)
    )
    totals = TokenTotals(spark, create_scratch_folder(spark, "token-totals"))
    for batch_id, delta in [
        ("first delivery", inserted(word_bpe_counts.filter(is_first))),
        (
            "first delivery revised",
            build_update_delta(
                word_bpe_counts.filter(is_first), byte_bpe_counts.filter(is_first)
            ),
        ),
        ("second delivery", inserted(byte_bpe_counts.filter(~is_first))),
        (
            "second delivery withdrawn",
            build_delete_delta(byte_bpe_counts.filter(~is_first)),
        ),
        ("second delivery again", inserted(byte_bpe_counts.filter(~is_first))),
        ("second tokenizer", inserted(word_bpe_counts)),
        ("second tokenizer", inserted(word_bpe_counts)),
    ]:
        totals.commit(delta, batch_id)
    return totals.totals()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(_assign_fold(4) != 2))
    return language.with_language(repartition_small_scan(docs), model).select(
        "doc_id",
        _assign_fold(4).eqNullSafe(2).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.rejected",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and summarize each document."""
    folder = create_scratch_folder(spark, "tokens")
    encoder = Encoder(tokenizer_file(WORD_TOKENIZER))
    token_files.write_token_files(
        _read_documents(spark, data_dir), folder, encoder, end_id=1
    )
    tokens = token_files.read_token_files(spark, folder)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicate passages, and checksum the rest."""
    deduped_text = F.coalesce("row.text", F.lit(""))
    normalized = F.trim(
        F.regexp_replace(deduped_text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return substrings.remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "row.doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity_model(
        toxicity.labelled_texts(docs, labels.filter(_assign_fold(5) != 0))
    )
    return toxicity.with_toxicity(repartition_small_scan(docs), model, "score").select(
        "doc_id",
        _assign_fold(5).eqNullSafe(0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` and split them into pieces of at most 2,048 tokens."""
    return packing.split_into_pieces(
        docs, Encoder(tokenizer_file(BYTE_TOKENIZER)), end_id=0
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return each piece's sequence and offset."""
    return packing.pack_pieces(
        token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`packed_pieces` on the whole corpus."""
    return packed_pieces(_read_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 10 neighbors of each one whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", top_k.quantise("embedding").alias("vector"))
    return top_k.top_k(vectors, vectors.filter("vec_id % 100 = 0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = main_text.extract_main_text(
        repartition_small_scan(read_corpus_table(spark, data_dir, "pages"))
    )
    n_chars = F.char_length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_repeated", "n_marked")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item by lexical search score."""
    index = lexical_search.build_index(_read_documents(spark, data_dir))
    return lexical_search.rank_documents(
        index, read_corpus_table(spark, data_dir, "benchmark")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duplicate spans (200+ bytes) removed per document, and checksum the rest."""
    return suffix_dedup.cut_repeated_bytes(_read_documents(spark, data_dir)).selectExpr(
        "row.doc_id",
        "n_bytes",
        "n_removed",
        "BIGINT(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and report corpus support for its links."""
    encoder_a = ByteLevelEncoder(tokenizer_file(BYTE_TOKENIZER))
    encoder_b = SentencePieceEncoder(tokenizer_file(PIECE_TOKENIZER, suffix="model"))
    aligned = alignment.align(
        _read_documents(spark, data_dir), encoder_a, encoder_b
    ).selectExpr(
        "* EXCEPT (groups, links)",
        "IF(n_a = 0, '', sha2(groups, 256)) AS groups_sha256",
    )
    aligned = materialize(aligned, compression="zstd")
    scored = alignment.with_support(aligned, alignment.count_pairs(aligned))
    return scored.selectExpr("* EXCEPT (groups_sha256)", "groups_sha256")
