"""Encode texts to token ids using a ``tokenizers`` definition file.

A corpus consists mostly of repeated words, so texts are split into pieces at guaranteed token
boundaries, and each distinct piece is encoded once per worker and cached. A piece that is a single
plain word is passed directly to the tokenizer's model. The ids are identical to those from
encoding the full text.
"""

import json
import os
import re
import unicodedata
from abc import ABC, abstractmethod
from array import array
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallydesk.llm.batches import byte_slices
from tallydesk.llm.ragged import Ragged, lengths_to_offsets
from tallydesk.llm.words import WHITE_SPACE

# Token ids in a binary column are little-endian unsigned 32-bit integers.
ID_DTYPE = "<u4"

_MEMO_BYTES = 16 * 2**20
_PORTION_BYTES, _LIBRARY_CALL_BYTES = 2**18, 2**11

# The two configurations known to start a new token after a run of letters and before whitespace:
# byte-level BPE, and lowercased BPE with end-of-word suffixes.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_BYTE_SETUP = None, _BYTE_LEVEL | {"use_regex": True}
_WORD_SETUP = (
    {"type": "Sequence", "normalizers": _WORD_NORMALIZERS},
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
    },
)
_AFTER_LETTER, _BEFORE_SPACE = 1, 2
# Latin, Greek and Cyrillic letters that are unchanged by NFC and lowercase to a single letter.
_PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-ώЀ-џ]"

# A byte-level vocabulary maps visible bytes to themselves and the rest to code points from 256 up.
_SUBSTITUTE_CODE_POINTS = count(256)
BYTE_ALPHABET = pa.array(
    chr(
        byte
        if chr(byte).isprintable() and byte != ord(" ")
        else next(_SUBSTITUTE_CODE_POINTS)
    )
    for byte in range(256)
)


def tokenizer_file(name: str, folder: str | None = None, suffix: str = "json") -> str:
    """Return the file path of tokenizer ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.{suffix}")


@dataclass(frozen=True)
class SplitRule:
    """Allows a split wherever the preceding byte pair and the following byte share a bit flag."""

    before: np.ndarray
    after: np.ndarray

    def pieces(self, texts: Ragged) -> Ragged:
        """Split the texts at text boundaries and at every safe split point."""
        data = texts.values
        pairs = data[:-2].astype(np.uint16) << 8 | data[1:-1]
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[2:-1] = self.before.take(pairs) & self.after.take(data[2:])
        is_boundary[texts.offsets] = True
        return Ragged(data, np.flatnonzero(is_boundary))


def _detect_setup(definition: dict) -> tuple | None:
    """Return the tokenizer's configuration if it is a known one and added tokens match verbatim."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    is_verbatim = not any(
        token[option] for token in definition["added_tokens"] for option in options
    )
    setup = definition["normalizer"], definition["pre_tokenizer"]
    return setup if is_verbatim and setup in (_BYTE_SETUP, _WORD_SETUP) else None


def _build_split_rule(definition: dict) -> SplitRule:
    """Build a tokenizer's split rule. Unknown configurations have no safe split points."""
    before = np.zeros((256, 256), dtype=np.uint8)
    after = np.zeros(256, dtype=np.uint8)
    for character in map(chr, range(0x21, 0x800)):
        normalized = unicodedata.normalize("NFC", character).lower()
        flags = _BEFORE_SPACE * (not character.isspace())
        flags |= _AFTER_LETTER * (character + normalized).isalpha()
        *lead_bytes, last_byte = character.encode()
        before[lead_bytes or slice(None), last_byte] = flags
    if _detect_setup(definition):
        after[[byte for byte in range(128) if not chr(byte).isalpha()]] = _AFTER_LETTER
        after[list(WHITE_SPACE)] |= _BEFORE_SPACE
    for token in definition["added_tokens"]:
        token_bytes = b" " + token["content"].encode()
        for pair, byte in zip(pairwise(token_bytes), token_bytes[2:], strict=False):
            after[byte] &= ~before[pair]
    return SplitRule(before.ravel(), after)


class MemoEncoder(ABC):
    """A caching tokenizer that can be broadcast, so only the driver needs access to its file.

    It adds no special tokens and never truncates or pads. Workers reuse broadcast values, so the
    bounded cache of encoded pieces persists across tasks.
    """

    def __init__(self, name: str, rule: SplitRule) -> None:
        self.name = name
        self._rule = rule
        self._memo = pa.schema({"piece": pa.binary(), "ids": pa.binary()}).empty_table()

    @abstractmethod
    def _encode_each(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece with the underlying tokenizer library."""

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return the interior byte offsets where a text can be split without changing its ids."""
        return self._rule.pieces(Ragged(data, np.array([0, len(data)]))).offsets[1:-1]

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Null text produces no tokens."""
        text_bytes = Ragged.from_binary(texts)
        pieces = self._rule.pieces(text_bytes)
        dict_encoded = pieces.to_binary().dictionary_encode()
        ids_by_piece = self._ids_of(dict_encoded.dictionary.cast(pa.binary()))
        ids = Ragged.from_binary(ids_by_piece.take(dict_encoded.indices), ID_DTYPE)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(pieces.offsets, text_bytes.offsets)]
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Look up the token ids of distinct pieces, encoding and storing any cache misses."""
        while self._memo.nbytes > _MEMO_BYTES:
            # Evict the newest entries, since the pieces seen first tend to be the most frequent.
            self._memo = self._memo[: len(self._memo) * 3 // 4]
        match_idx = pc.index_in(self._memo["piece"], pieces)
        hit_idx = match_idx.drop_null().to_numpy()
        cached_ids = self._memo["ids"].filter(match_idx.is_valid())
        miss_idx = np.delete(np.arange(len(pieces)), hit_idx)
        new_pieces = pieces.take(miss_idx)
        id_batches = [
            self._encode_each(new_pieces[batch_slice])
            for batch_slice in byte_slices(new_pieces, _PORTION_BYTES)
        ]
        new_ids = pa.chunked_array(id_batches, pa.binary()).combine_chunks()
        if len(new_pieces):
            self._memo = pa.concat_tables(
                [self._memo, pa.table({"piece": new_pieces, "ids": new_ids})]
            )
        ids = pa.concat_arrays([*cached_ids.chunks, new_ids])
        return ids.take(np.argsort(np.append(hit_idx, miss_idx))).cast(
            pa.large_binary()
        )


class Encoder(MemoEncoder):
    """An encoder loaded from a ``tokenizers`` definition file."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        added_tokens = (token["content"] for token in definition["added_tokens"])
        can_match_in_word = any(
            re.fullmatch(rf"\s*{_PLAIN_LETTER}*", token) for token in added_tokens
        )
        self._setup = None if can_match_in_word else _detect_setup(definition)
        super().__init__(Path(path).stem, _build_split_rule(definition))

    def __getstate__(self) -> dict:
        # Pickling a tokenizer drops ``encode_special_tokens``, so each process builds its own.
        return {
            name: value
            for name, value in vars(self).items()
            if not isinstance(value, Tokenizer)
        }

    @property
    def id_count(self) -> int:
        """The largest token id plus one."""
        return max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model_alone(self) -> Tokenizer:
        return Tokenizer(self._tokenizer.model)

    def _encode_each(self, pieces: pa.Array) -> pa.Array:
        pieces = pieces.cast(pa.string())
        if self._setup is None:
            return _encode_in_batches(self._tokenizer, pieces)
        prefix = r"\s*" if self._setup == _WORD_SETUP else " ?"
        is_word = pc.match_substring_regex(
            pieces, f"^{prefix}{_PLAIN_LETTER}+$"
        ).to_numpy(False)
        other_ids = _encode_in_batches(self._tokenizer, pieces.filter(~is_word))
        word_ids = _encode_in_batches(
            self._model_alone, self._as_entries(pieces.filter(is_word))
        )
        return pa.concat_arrays([other_ids, word_ids]).take(
            is_word.argsort(stable=True).argsort()
        )

    def _as_entries(self, words: pa.Array) -> pa.Array:
        """Transform plain words to match the output of the normalizer and pre-tokenizer."""
        if self._setup == _WORD_SETUP:
            words = pc.utf8_lower(pc.ascii_ltrim_whitespace(words))
        word_bytes = Ragged.from_binary(words)
        mapped = Ragged.from_binary(BYTE_ALPHABET.take(word_bytes.values))
        return (
            Ragged(mapped.values, mapped.offsets[word_bytes.offsets])
            .to_binary()
            .cast(pa.string())
        )


def _encode_in_batches(tokenizer: Tokenizer, pieces: pa.Array) -> pa.Array:
    """Encode each string to token ids. ``tokenizers`` is fastest on batches of a few hundred."""
    words = pieces.to_numpy(False).tolist()
    ids = array("I")
    lengths = np.zeros(len(pieces), int)
    for batch_slice in byte_slices(pieces, _LIBRARY_CALL_BYTES):
        encoded = tokenizer.encode(
            words[batch_slice], is_pretokenized=True, add_special_tokens=False
        )
        ids.fromlist(encoded.ids)
        lengths[batch_slice] = np.bincount(
            array("i", encoded.word_ids), minlength=batch_slice.stop - batch_slice.start
        )
    return (
        Ragged(np.array(ids, dtype=ID_DTYPE), lengths_to_offsets(lengths))
        .to_binary()
        .cast(pa.binary())
    )
