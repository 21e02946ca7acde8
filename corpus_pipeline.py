"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm import decontamination, language, packing, simhash, substrings
from tallydesk.llm.batches import configure_arrow_batch_size
from tallydesk.llm.queries import packed_pieces, read_corpus_table, token_pieces
from tallydesk.session import session_builder
from tallydesk.sources.scratch import materialize, scratch_scope
from tallydesk.sources.tables import repartition_small_scan


def _prepare_documents(docs: DataFrame) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    return repartition_small_scan(docs)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop the documents it rejects.

    Texts that are null or contain no letters are dropped. Without labels, the result is empty.
    """
    model = language.fit_language_model(docs)
    nested_df = _prepare_documents(docs).select(F.struct("*").alias("row"), "text")
    return (
        language.with_language(nested_df, model)
        .filter("NOT language.rejected")
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    Null and blank texts form one cluster. Duplicate rows collapse to one, and null ids sort last.
    """
    return simhash.drop_near_duplicates(_prepare_documents(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and drop documents that contain nothing else.

    ``n_chars`` is recomputed for modified documents. The rest, including null and empty texts,
    pass through unchanged. Duplicate rows are all dropped unless they are shorter than a passage.
    """
    deduped_df = substrings.remove_repeated_passages(_prepare_documents(docs))
    row = F.col("row")
    if "n_chars" in docs.columns:
        n_chars = F.expr("IF(n_removed = 0, row.n_chars, char_length(row.text))")
        row = row.withField("n_chars", n_chars)
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(row.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(_prepare_documents(docs), benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences, returning one row per piece.

    A null or empty text yields one piece with only the EOS token. Rows are not deduplicated.
    """
    return packed_pieces(_prepare_documents(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: list[tuple[str, Callable]]
) -> DataFrame:
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    return _apply_stages(spark, sf_dir, STAGES)


def write_training_set(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Write the training set, which :func:`run` only reports as checksums, to a new directory.

    ``documents`` contains the cleaned rows and ``sequences`` contains their packed token ids.
    """
    with scratch_scope(spark):
        cleaned_df = _apply_stages(spark, sf_dir, STAGES[:-1])
        cleaned_df.write.parquet(f"{output}/documents")
        packed_df = packing.pack_pieces(token_pieces(_prepare_documents(cleaned_df)))
        packing.assemble_sequences(packed_df).write.parquet(f"{output}/sequences")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--tables", required=True, help="the folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the training set"
    )
    options = parser.parse_args()
    write_training_set(
        session_builder("corpus").getOrCreate(), options.tables, options.output
    )
