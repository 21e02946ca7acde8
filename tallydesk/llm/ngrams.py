"""Hashed character n-gram features for the text classifiers."""

import codecs
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallydesk.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from tallydesk.llm.words import SPACE

_HASH_BASE = np.uint32(0x9E3779B1)


def normalize_characters(texts: pa.Array, is_allowed: Callable[[str], bool]) -> Ragged:
    """Return each text's lowercased code points, padded with a space on each side.

    Each run of disallowed characters collapses to one space, so a text with no allowed characters
    becomes a single space.
    """
    padded = pc.binary_join_element_wise(
        " ", texts.cast(pa.string()).fill_null(""), " ", ""
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    concatenated = Ragged.from_binary(padded).values.tobytes().decode()
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
    alphabet = np.union1d(np.arange(128), code_points[code_points > 127])
    lookup = np.zeros(alphabet[-1] + 1, dtype=np.uint32)
    lookup[alphabet] = [
        ord(c.lower()[0]) if is_allowed(c) else SPACE for c in map(chr, alphabet)
    ]
    code_points = lookup.take(code_points)
    is_space = code_points == SPACE
    is_extra_space = is_space & np.roll(is_space, 1)
    is_extra_space[offsets[:-1]] = False
    return Ragged(
        code_points[~is_extra_space],
        offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets),
    )


def ngram_buckets(characters: Ragged, sizes: Sequence[int], bits: int) -> np.ndarray:
    """Return the hash bucket of the n-gram starting at each character, for each n in ``sizes``.

    N-grams that would extend past the end of their row map to the padding bucket, ``2**bits``.
    """
    code_points = characters.values
    buckets = np.empty((len(sizes), len(code_points)), dtype=np.uint32)
    hashes = np.ones(len(code_points), dtype=np.uint32)
    for size in range(1, max(sizes) + 1):
        last_chars = code_points[size - 1 :]
        hashes[: len(last_chars)] ^= last_chars
        hashes *= _HASH_BASE
        if size in sizes:
            bucket_row = np.right_shift(
                hashes, 32 - bits, out=buckets[sizes.index(size)]
            )
            pad_lengths = np.minimum(characters.lengths, size - 1)
            bucket_row[
                concat_ranges(characters.offsets[1:] - pad_lengths, pad_lengths)
            ] = (2**bits)
    return buckets


def count_ngrams_in_slices(
    text: pa.Array,
    is_allowed: Callable[[str], bool],
    sizes: Sequence[int],
    bits: int,
    slice_bytes: int,
) -> tuple[np.ndarray, int]:
    """Return the n-gram count per bucket and the normalized length of one long text.

    The text is processed ``slice_bytes`` at a time. Each slice is prefixed with the last normalized
    characters of the previous one, so n-grams that span a boundary are counted exactly once.
    """
    data = Ragged.from_binary(text).values
    counts = np.zeros(2**bits + 1, dtype=np.int64)
    slices = (
        data[start : start + slice_bytes].tobytes()
        for start in range(0, len(data), slice_bytes)
    )
    overlap = np.array([SPACE], dtype=np.uint32)
    length = 0
    for chunk in chain(codecs.iterdecode(slices, "utf-8"), [None]):
        # Wrap the slice in sentinel letters so that its ends normalize as they do in the full text.
        code_points = normalize_characters(
            pa.array([f"a{chunk or ' '}a"]), is_allowed
        ).values[2:-2]
        code_points = np.append(
            overlap, code_points[int(overlap[-1] == code_points[0] == SPACE) :]
        )
        consumed = (
            len(code_points) if chunk is None else max(len(code_points) - max(sizes), 0)
        )
        buckets = ngram_buckets(
            Ragged(code_points, np.array([0, len(code_points)])), sizes, bits
        )
        np.add.at(counts, buckets[:, :consumed].ravel(), 1)
        overlap = code_points[consumed:]
        length = length + consumed
    return counts[:-1], length
