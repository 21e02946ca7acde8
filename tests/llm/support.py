"""Small synthetic corpora and reference implementations shared by the corpus tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tallydesk.llm.tokenizer import tokenizer_file
from tallydesk.schemas import INT, LONG, STRING, record
from tallydesk.sources.tables import table_path
from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": record(
        doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
    ),
    "benchmark": record(item_id=LONG, text=STRING),
    "labels": record(doc_id=LONG, toxic=INT),
    "embeddings": record(vec_id=LONG, embedding=ArrayType(FloatType())),
    "pages": record(page_id=LONG, url=STRING, html=STRING),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row label toxic fingerprint leader node copy bucket first windows packed repeats cut "
    "n_words hash window found ids length lane turn serial text_hash n_tokens n_docs tokenizer "
    "host shard draw page parsed content copies block score rank language anchor home lone data "
    "start stop size spans kept query_no ahead groups links pairs support rare"
).split()

EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "One"),
    (904, "123 -- ?!"),
    (905, "Zwölf\N{NO-BREAK SPACE}Boxkämpfer 岚 \U0001f600\x00 İ,"),
    (906, "x" * 70_000),
    (907, "given twice in a row"),
    (907, "given twice in a row"),
    (907, "another text under that id"),
    (None, "a text without an id"),
    (None, None),
]


def table(spark: SparkSession, name: str, rows: Iterable) -> DataFrame:
    """Build a corpus table with three partitions and extra columns to expose name collisions."""
    extra_cols = {
        col: F.lit("extra")
        for col in CONFLICTING_COLUMN_NAMES
        if col not in SCHEMAS[name].names
    }
    return make_df(spark, rows, SCHEMAS[name]).repartition(3).withColumns(extra_cols)


def write_corpus(folder: Path, **tables: Iterable) -> str:
    """Write all corpus tables to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(folder), name),
        )
    return str(folder)


def read_sample_rows(data_dir: str, name: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) into a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def random_text(rng: random.Random, n_words: int, alphabet: str = "abcdefghij") -> str:
    """Generate space-separated random words."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Encode the full text with the `tokenizers` library and return its token IDs."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(ids: Iterable[int]) -> bytes:
    """Serialize IDs as little-endian unsigned 32-bit integers."""
    return np.array(ids, dtype="<u4").tobytes()


def reference_simhash(text: str | None) -> int:
    """Compute the unsigned SimHash one bit at a time."""
    words = split_words(ascii_lower(text))
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(fingerprints: Iterable[int], radius: int = 3) -> dict[int, int]:
    """Map each fingerprint to the minimum of its connected component by comparing all pairs."""
    unvisited, roots = set(fingerprints), {}
    while unvisited:
        component = [min(unvisited)]
        unvisited.remove(component[0])
        for member in component:
            neighbors = {
                other for other in unvisited if (member ^ other).bit_count() <= radius
            }
            component += neighbors
            unvisited -= neighbors
        roots |= dict.fromkeys(component, component[0])
    return roots


def reference_dedup_words(texts: Iterable[str | None], width: int) -> list[list[str]]:
    """Count all sliding windows and return each text's words not covered by a repeated one."""
    word_lists = [split_words(text) for text in texts]
    windows = [
        [tuple(w[n : n + width]) for n in range(len(w) - width + 1)] for w in word_lists
    ]
    counts = Counter(ngram for doc_windows in windows for ngram in doc_windows)
    deduped = []
    for words, doc_windows in zip(word_lists, windows):
        starts = [n for n, ngram in enumerate(doc_windows) if counts[ngram] > 1]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        deduped.append(
            [word for n, word in enumerate(words) if n not in removed_positions]
        )
    return deduped
