"""Command-line interface for running corpus operators on Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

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
    token_totals,
    top_k,
    toxicity,
)
from tallydesk.llm.batches import configure_arrow_batch_size
from tallydesk.llm.spelled_tokens import ByteLevelEncoder, SentencePieceEncoder
from tallydesk.llm.tokenizer import Encoder
from tallydesk.session import session_builder
from tallydesk.sources.scratch import materialize, scratch_scope


def extract_text(pages: DataFrame, output: str) -> None:
    """Extract the main text from web pages."""
    main_text.extract_main_text(pages).write.parquet(output)


def identify_languages(docs: DataFrame, labelled: DataFrame, output: str) -> None:
    """Predict each document's language with a classifier fitted on the labelled documents."""
    language.with_language(docs, language.fit_language_model(labelled)).write.parquet(
        output
    )


def score_toxicity(docs: DataFrame, labels: DataFrame, output: str) -> None:
    """Score each document's toxicity with a model fitted on the labelled subset."""
    model = toxicity.fit_toxicity_model(toxicity.labelled_texts(docs, labels))
    toxicity.with_toxicity(docs, model).write.parquet(output)


def drop_near_duplicates(docs: DataFrame, output: str) -> None:
    """Keep one document per near-duplicate cluster."""
    simhash.drop_near_duplicates(docs).write.parquet(output)


def cut_repeats(docs: DataFrame, output: str) -> None:
    """Remove repeated passages from the documents."""
    substrings.remove_repeated_passages(docs).select("row.*").write.parquet(output)


def decontaminate(docs: DataFrame, benchmark: DataFrame, output: str) -> None:
    """Drop documents that contain a benchmark passage."""
    decontamination.drop_contaminated(docs, benchmark).write.parquet(output)


def add_tokens(docs: DataFrame, tokenizer: Encoder, batch: str, output: str) -> None:
    """Add a named batch's token counts to the totals in the output directory."""
    delta = token_totals.inserted(token_totals.count_tokens(docs, tokenizer))
    token_totals.TokenTotals(docs.sparkSession, output).commit(delta, batch)


def subtract_tokens(
    docs: DataFrame, tokenizer: Encoder, batch: str, output: str
) -> None:
    """Subtract a named batch's token counts from the totals in the output directory."""
    delta = token_totals.build_delete_delta(token_totals.count_tokens(docs, tokenizer))
    token_totals.TokenTotals(docs.sparkSession, output).commit(delta, batch)


def write_tokens(docs: DataFrame, tokenizer: Encoder, end_id: int, output: str) -> None:
    """Write the documents' token ids as binary shards."""
    token_files.write_token_files(docs, output, tokenizer, end_id)


def pack(
    docs: DataFrame, tokenizer: Encoder, end_id: int, capacity: int, output: str
) -> None:
    """Pack the documents into training sequences."""
    settings = packing.PackingSettings(capacity)
    pieces = packing.split_into_pieces(docs, tokenizer, end_id, settings)
    packing.assemble_sequences(packing.pack_pieces(pieces, settings)).write.parquet(
        output
    )


def search(embeddings: DataFrame, queries: DataFrame, k: int, output: str) -> None:
    """Find the top k embeddings by inner product for each query."""
    vector = top_k.quantise("embedding")
    quantised_dfs = (df.withColumn("vector", vector) for df in (embeddings, queries))
    top_k.top_k(*quantised_dfs, top_k.SearchSettings(k)).write.parquet(output)


def rank(docs: DataFrame, benchmark: DataFrame, k: int, output: str) -> None:
    """Find the top k documents by lexical relevance for each benchmark item."""
    index = lexical_search.build_index(docs)
    settings = lexical_search.RankingSettings(k)
    lexical_search.rank_documents(index, benchmark, settings).write.parquet(output)


def cut_repeated_bytes(docs: DataFrame, output: str) -> None:
    """Remove long repeated byte sequences from the documents."""
    suffix_dedup.cut_repeated_bytes(docs).select("row.*").write.parquet(output)


def align_tokens(
    docs: DataFrame,
    tokenizer: ByteLevelEncoder,
    model: SentencePieceEncoder,
    output: str,
) -> None:
    """Align two tokenizations of each document and score the links by corpus frequency."""
    aligned_df = materialize(
        alignment.align(docs, tokenizer, model), compression="zstd"
    )
    alignment.with_support(aligned_df, alignment.count_pairs(aligned_df)).write.parquet(
        output
    )


def map_vocabulary(
    docs: DataFrame,
    tokenizer: ByteLevelEncoder,
    model: SentencePieceEncoder,
    output: str,
) -> None:
    """Compute the document frequency of each overlapping token id pair across two tokenizers."""
    alignment.count_pairs(alignment.align(docs, tokenizer, model)).write.parquet(output)


COMMANDS = (
    extract_text,
    identify_languages,
    score_toxicity,
    drop_near_duplicates,
    cut_repeats,
    decontaminate,
    add_tokens,
    subtract_tokens,
    write_tokens,
    pack,
    search,
    rank,
    cut_repeated_bytes,
    align_tokens,
    map_vocabulary,
)

_HELP = {
    DataFrame: "a Parquet table",
    Encoder: "a definition file of the tokenizers library",
    ByteLevelEncoder: "a byte-level definition file of the tokenizers library",
    SentencePieceEncoder: "a SentencePiece model file",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Its first parameter maps to ``--input`` and the rest to same-named options."""
    parser = argparse.ArgumentParser(prog="tallydesk.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in COMMANDS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        )
        _, *params = inspect.signature(job).parameters.values()
        arg_types = {
            "input": DataFrame,
            **{param.name: param.annotation for param in params},
        }
        subparser.set_defaults(job=job, kinds=arg_types)
        for name, arg_type in arg_types.items():
            subparser.add_argument(
                f"--{name.replace('_', '-')}", required=True, help=_HELP.get(arg_type)
            )
    options = parser.parse_args(argv)

    spark = (
        SparkSession.getActiveSession()
        or session_builder("tallydesk.llm").getOrCreate()
    )
    configure_arrow_batch_size(spark)
    job_args = [
        (spark.read.parquet if arg_type is DataFrame else arg_type)(
            getattr(options, name)
        )
        for name, arg_type in options.kinds.items()
    ]
    with scratch_scope(spark):
        options.job(*job_args)


if __name__ == "__main__":
    main()
