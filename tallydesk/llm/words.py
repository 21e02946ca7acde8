"""Word tokenization, n-gram hashing and minimiser selection for batches of texts."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tallydesk.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW_HALF = np.uint64(2**32 - 1)


def build_word_rule(separators: Iterable[int], lower_case: bool) -> bytes:
    """Build a byte translation table: ASCII ``separators`` to spaces, and optionally A-Z to a-z."""
    table = bytearray(range(256))
    for separator in separators:
        table[separator] = SPACE
    return bytes(table.lower() if lower_case else table)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    ``spelling`` holds each word followed by one space, with word ``i`` starting at byte
    ``starts[i]``. Text ``t`` spans words ``offsets[t]`` to ``offsets[t + 1]`` (exclusive).
    """

    spelling: bytes
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, rule: bytes) -> Self:
        """Tokenize ``texts`` with a rule from :func:`build_word_rule`. Null texts have no words."""
        raw = Ragged.from_binary(texts).padded(1, SPACE)
        data = np.frombuffer(raw.values.tobytes().translate(rule), np.uint8)
        in_word = data != SPACE
        keep_mask = in_word.copy()
        keep_mask[1:] |= in_word[:-1]
        data = data[keep_mask]
        starts = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        text_starts = raw.offsets - np.searchsorted(
            np.flatnonzero(~keep_mask), raw.offsets
        )
        return cls(data.tobytes(), starts, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def phrases(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> list[bytes]:
        """Return the words in each ``[start, stop)`` range, joined by single spaces."""
        buffer = self.spelling
        bounds = zip(
            self.starts[start_indices].tolist(),
            (self.starts[stop_indices] - 1).tolist(),
            strict=True,
        )
        return [buffer[start:end] for start, end in bounds]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every ``size``-word window that lies within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the batch's vocabulary."""
        words = Ragged(np.frombuffer(self.spelling, np.uint8), self.starts)
        encoded = words.to_binary().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def gram_hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of every n-gram of ``size`` words, ignoring text boundaries."""
        word_hashes = self._word_hashes()
        ngram_hashes = np.zeros(max(len(word_hashes) - size + 1, 0), dtype=np.uint64)
        for offset in range(size):
            ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
            ngram_hashes *= _HASH_BASE
        return ngram_hashes

    def _word_hashes(self) -> np.ndarray:
        """Hash each word by splitting it into 8-byte lanes, mixing each lane and summing them."""
        lane_counts = (np.diff(self.starts) + 7) >> 3
        lane_offsets = 8 * concat_ranges(0, lane_counts)
        lane_starts = np.repeat(self.starts[:-1], lane_counts) + lane_offsets
        widths = np.minimum(np.repeat(self.starts[1:], lane_counts) - lane_starts, 8)
        uint64_view = np.ndarray(
            len(self.spelling), "<u8", self.spelling + bytes(8), strides=1
        )
        lanes = uint64_view[lane_starts] << (64 - 8 * widths).view(np.uint64)
        lanes += lane_offsets.view(np.uint64) * _HASH_BASE
        for _ in range(2):
            lanes ^= lanes >> 31
            lanes *= _HASH_BASE
        return Ragged(lanes ^ lanes >> 32, lengths_to_offsets(lane_counts)).sums()


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``window_size`` hashes.

    Hashes are compared by their upper 32 bits and ties go to the leftmost, so the selection
    depends only on the window's contents.
    """
    minima = (hashes & ~_LOW_HALF) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _LOW_HALF).view(np.int64)
