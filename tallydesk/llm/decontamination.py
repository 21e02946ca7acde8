"""Detect benchmark passages in training documents by winnowing (Schleimer et al., 2003).

Each window of words is fingerprinted by its minimum-hash k-gram. Identical windows select the same
k-gram, so joining on fingerprints never misses a shared window. Each fingerprint stores its
surrounding words, which are used to expand a match into the windows that selected its k-gram.
This gives exact results without shuffling full documents.

Documents are never joined to individual benchmark items, however many items share a phrase.
Windows found in the same set of items form an equivalence class, and item ids are looked up once
per distinct set of classes.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.batches import broadcast, chunked_udf, to_struct_array
from tallydesk.llm.bitmap import Bitmap
from tallydesk.llm.documents import document_key, with_document_key
from tallydesk.llm.ragged import run_offsets
from tallydesk.llm.words import Words, sliding_argmin, build_word_rule
from tallydesk.sources.scratch import materialize

WINDOW_WORDS = 10

_WORD_RULE = build_word_rule(
    (byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)
# ``context`` is the text of the windows that selected the k-gram, starting at word index ``first``.
_FINGERPRINT_SCHEMA = "struct<window: long, hash: long, first: long, context: binary>"
_WINNOWED_SCHEMA = f"struct<n_words: long, marks: array<{_FINGERPRINT_SCHEMA}>>"
_FILTER_BITS_PER_FINGERPRINT = 2**12
_FINGERPRINT = ["window", "hash"]
_WINDOW = ["window", "hash", "phrase"]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return one row per row of ``docs``, with the passages it shares with ``benchmark`` items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII case ignored. A
    window is ``window`` consecutive words of an item's ``text``, or all words of a shorter item.
    The output columns are ``doc_id``, ``n_words``, ``n_hit`` (number of words in matching windows),
    ``spans`` (those words as zero-based ``[start, stop)`` ranges) and the sorted ``item_ids``.

    Null or empty text has no words and matches nothing. Duplicate documents each get their own
    row, while item ids are deduplicated. An item with a null id matches but is not listed. Other
    columns are ignored, so their names cannot collide. Empty input gives empty output. A task
    needs memory of about 13 times the size of its longest text.
    """
    word_counts, item_windows, doc_windows = _winnow_and_join(docs, benchmark, window)
    item_ids_agg = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    class_id = F.unhex(F.sha2(F.to_json("item_ids"), 256))
    classes = materialize(
        item_windows.groupBy(*_WINDOW).agg(item_ids_agg).withColumn("class", class_id)
    )
    matches = doc_windows.join(classes.drop("item_ids"), _WINDOW).groupBy("key")
    doc_matches = materialize(
        matches.agg(
            F.collect_set(F.expr("struct(start, start + window AS stop)")).alias(
                "ranges"
            ),
            F.sort_array(F.collect_set("class")).alias("classes"),
        )
    )
    class_sets = (
        doc_matches.select("classes")
        .distinct()
        .withColumn("class", F.explode("classes"))
    )
    class_items = classes.dropDuplicates(["class"]).selectExpr(
        "class", "explode(item_ids) AS item_id"
    )
    item_lookup = materialize(
        class_sets.join(class_items, "class").groupBy("classes").agg(item_ids_agg)
    )
    doc_matches = doc_matches.join(item_lookup, "classes", "left")
    word_indices = F.flatten(
        F.transform("ranges", lambda span: F.sequence(span.start, span.stop - 1))
    )
    spans = F.expr("""
        zip_with(
            filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1),
            filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1),
            (first, last) -> named_struct('start', first, 'stop', last + 1))
        """)
    contamination = doc_matches.withColumn(
        "hit", F.sort_array(F.array_distinct(word_indices))
    ).select(
        "key",
        F.size("hit").cast("long").alias("n_hit"),
        spans.alias("spans"),
        "item_ids",
    )
    return word_counts.join(contamination, "key", "left").select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, where :func:`find_contamination` finds no match."""
    _, item_windows, doc_windows = _winnow_and_join(docs, benchmark, window)
    matches = doc_windows.join(item_windows.select(*_WINDOW).distinct(), _WINDOW)
    contaminated_keys = materialize(matches.select("key").distinct())
    return (
        with_document_key(docs)
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def _winnow_and_join(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document word counts (``key``, ``n_words``), all benchmark item windows, and the
    candidate document windows whose fingerprint also occurs in the benchmark."""
    if window < 1:
        raise ValueError("A window needs at least one word.")

    def winnow_items(texts: pa.Array) -> pa.Array:
        return _winnow(texts, range(1, window + 1))

    winnowed_item_col = chunked_udf(winnow_items, _WINNOWED_SCHEMA)("text")
    item_fingerprints = materialize(
        benchmark.select("item_id", F.inline(winnowed_item_col["marks"]))
    )
    window_sizes = item_fingerprints.agg(F.collect_set("window")).first()[0] or [window]
    hash_filter = broadcast(
        docs.sparkSession,
        Bitmap.of(item_fingerprints, F.col("hash"), _FILTER_BITS_PER_FINGERPRINT),
    )

    def winnow_documents(texts: pa.Array) -> pa.Array:
        return _winnow(texts, window_sizes, hash_filter.value)

    winnowed_doc_col = chunked_udf(winnow_documents, _WINNOWED_SCHEMA)("text").alias(
        "found"
    )
    winnowed = materialize(
        docs.select(document_key(), winnowed_doc_col).select("key", "found.*")
    )
    doc_fingerprints = winnowed.select("key", F.inline("marks"))
    candidates = doc_fingerprints.join(
        item_fingerprints.select(*_FINGERPRINT).distinct(), _FINGERPRINT
    )
    return (
        winnowed.drop("marks"),
        _expand_to_windows(item_fingerprints, "item_id"),
        _expand_to_windows(candidates, "key"),
    )


def _expand_to_windows(marks: DataFrame, id_col: str) -> DataFrame:
    """Explode fingerprints into the windows that selected them, with ``start`` and ``phrase``."""
    return (
        marks.withColumn("words", F.split(F.col("context").cast("string"), " "))
        .withColumn("shift", F.expr("explode(sequence(0, size(words) - INT(window)))"))
        .withColumn(
            "phrase", F.expr("array_join(slice(words, shift + 1, INT(window)), ' ')")
        )
        .selectExpr(id_col, *_WINDOW, "first + shift AS start")
    )


def _winnow(
    texts: pa.Array, windows: Sequence[int], hash_filter: Bitmap | None = None
) -> pa.Array:
    """Compute each text's word count and winnowing fingerprints.

    With ``hash_filter`` (documents), keep the fingerprints that pass it, at every size in
    ``windows``. Without it (benchmark items), keep all fingerprints at the largest window size
    that fits each text.
    """
    words = Words.split(texts, _WORD_RULE)
    max_window_sizes = np.minimum(words.counts, max(windows))
    text_index_chunks, fingerprints = [], []
    for window in windows:
        gram_size = window // 2 + 1
        hashes = words.gram_hashes(gram_size)
        starts = words.window_starts(window)
        min_indices = sliding_argmin(hashes, window - gram_size + 1)[starts]
        runs = run_offsets(min_indices)
        hashes = hashes[min_indices[runs[:-1]]].view(np.int64)
        if hash_filter is None:
            selected = np.flatnonzero(
                max_window_sizes[words.text_of(starts[runs[:-1]])] == window
            )
        else:
            selected = np.flatnonzero(hash_filter.may_hold(hashes))
        start = starts[runs[selected]]
        stop = starts[runs[selected + 1] - 1] + window
        text_index_chunks.append(words.text_of(start))
        fingerprints.append(
            to_struct_array(
                window=np.full(len(selected), window),
                hash=hashes[selected],
                first=start - words.offsets[text_index_chunks[-1]],
                context=pa.array(words.phrases(start, stop), pa.binary()),
            )
        )
    text_indices = np.concatenate(text_index_chunks)
    by_text = np.argsort(text_indices, kind="stable")
    offsets = np.searchsorted(text_indices[by_text], np.arange(len(texts) + 1)).astype(
        np.int32
    )
    fingerprint_lists = pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(fingerprints).take(by_text)
    )
    return to_struct_array(n_words=words.counts, marks=fingerprint_lists)
