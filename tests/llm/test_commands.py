"""Smoke test each corpus CLI command on a few synthetic rows."""

import inspect

import pytest

from tallydesk.llm.__main__ import COMMANDS, main
from tallydesk.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER
from tallydesk.llm.token_files import read_token_files
from tallydesk.llm.token_totals import TokenTotals
from tallydesk.llm.tokenizer import tokenizer_file
from tallydesk.sources.tables import table_path
from tests.llm.support import write_corpus
from tests.support import values

# Command name -> (input table, output column to check, expected values).
EXPECTED = {
    "extract_text": ("pages", "text", ["Hello"]),
    "identify_languages": ("documents", "language.lang", ["en"] * 3),
    "score_toxicity": ("documents", "toxicity", [0.5] * 3),
    "drop_near_duplicates": ("documents", "doc_id", [1, 3]),
    "cut_repeats": ("documents", "doc_id", [1, 2, 3]),
    "decontaminate": ("documents", "doc_id", [1, 2]),
    "add_tokens": ("documents", "n_tokens", [6]),
    "subtract_tokens": ("documents", "n_tokens", [-6]),
    "write_tokens": ("documents", "start", [0, 3, 6]),
    "pack": ("documents", "sequence_id", [0, 1]),
    "search": ("embeddings", "score", [2**19] * 2),
    "rank": ("documents", "doc_id", [3]),
    "cut_repeated_bytes": ("documents", "text", ["a question", "one two", "one two"]),
    "align_tokens": ("documents", "count_sum", [2, 4, 4]),
    "map_vocabulary": ("documents", "documents", [1, 1, 2, 2]),
}


@pytest.mark.parametrize("job", COMMANDS)
def test_command_writes_expected_output(spark, tmp_path, job):
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(1, "one two", "en"), (2, "one two", "en"), (3, "a question", "en")],
        benchmark=[(1, "A question?")],
        embeddings=[(1, [1.0]), (2, [0.5])],
        pages=[(1, "http://a.example", "<nav>Home</nav><p>Hello")],
    )
    (source, column, expected), output = EXPECTED[job.__name__], f"{tmp_path}/output"
    tables = {"input": source, "labelled": source, "queries": source}
    options = {
        "tokenizer": tokenizer_file(BYTE_TOKENIZER),
        "output": output,
        "batch": "first",
    }
    options |= {"end_id": 0, "capacity": 6, "k": 1}
    options["model"] = tokenizer_file(PIECE_TOKENIZER, suffix="model")
    arguments = []
    for name in ["input", *list(inspect.signature(job).parameters)[1:]]:
        value = options.get(name, table_path(corpus_dir, tables.get(name, name)))
        arguments.append(f"--{name.replace('_', '-')}={value}")
    main([job.__name__.replace("_", "-"), *arguments])
    readers = {
        "n_tokens": lambda path: TokenTotals(spark, path).totals(),
        "start": lambda path: read_token_files(spark, path),
    }
    assert values(readers.get(column, spark.read.parquet)(output), column) == expected
