"""Tokenizers whose tokens map to known byte sequences: byte-level BPE and SentencePiece.

Both encode text verbatim. They add no prefix space and treat special token strings in the input as
plain text.
"""

import json
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallydesk.llm.ragged import Ragged, lengths_to_offsets
from tallydesk.llm.tokenizer import (
    BYTE_ALPHABET,
    ID_DTYPE,
    SplitRule,
    Encoder,
    MemoEncoder,
)

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# SentencePiece input is split before these characters, unless a piece could span the boundary.
_SPLIT_BEFORE = " \n.,!?:;"


class TokenBytesEncoder(MemoEncoder):
    """An encoder that stores the bytes of each token id in ``spellings``."""

    spellings: pa.Array

    def spell_out(self, ids: Ragged, texts: pa.Array) -> np.ndarray:
        """Check whether each row of ``ids`` decodes to its exact text. Null texts never match."""
        tokens = Ragged.from_binary(self.spellings.take(ids.values))
        decoded = Ragged(tokens.values, tokens.offsets[ids.offsets]).to_binary()
        return (
            pc.equal(decoded, texts.cast(decoded.type)).fill_null(False).to_numpy(False)
        )


class ByteLevelEncoder(Encoder, TokenBytesEncoder):
    """A byte-level BPE encoder loaded from a ``tokenizers`` definition file."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        char_to_byte = {
            char: byte for byte, char in enumerate(BYTE_ALPHABET.to_pylist())
        }
        token_bytes = [b""] * self.id_count
        for token, token_id in json.loads(self._definition)["model"]["vocab"].items():
            if not char_to_byte.keys() >= set(token):
                raise ValueError(
                    f"{path} is no byte-level tokenizer: it has the entry {token!r}."
                )
            token_bytes[token_id] = bytes(map(char_to_byte.get, token))
        self.spellings = pa.array(token_bytes, pa.large_binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = super()._tokenizer
        tokenizer.encode_special_tokens = True
        return tokenizer


class SentencePieceEncoder(TokenBytesEncoder):
    """An encoder for SentencePiece models that use byte fallback and preserve whitespace.

    The library adds a prefix space to every input. To keep that space out of the text's tokens, a
    newline, which is always a separate token, is prepended and the ids through it are dropped.
    """

    def __init__(self, path: str) -> None:
        self._model = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=self._model)
        pieces = model.id_to_piece(list(range(model.vocab_size())))
        self.spellings = pa.array(
            [
                (
                    bytes.fromhex(piece[3:5])
                    if model.is_byte(token_id)
                    else piece.replace(_SPACE_MARKER, " ")
                )
                for token_id, piece in enumerate(pieces)
            ],
            pa.large_binary(),
        )
        sample = "\n  a  \N{LATIN SMALL LIGATURE FI} "
        if model.decode(model.encode(sample)) != sample or any(
            "\n" in piece for piece in pieces
        ):
            raise ValueError(
                f"{path} has to keep texts as they are, with line breaks as bytes."
            )
        self._lead = len(model.encode("\n"))
        super().__init__(Path(path).stem, _split_rule_from_vocab(pieces))

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def _encode_each(self, pieces: pa.Array) -> pa.Array:
        prefixed = ["\n" + piece for piece in pieces.cast(pa.string()).to_numpy(False)]
        encoded = [
            ids[self._lead :] for ids in self._processor.encode(prefixed, num_threads=1)
        ]
        ids = np.fromiter(chain.from_iterable(encoded), ID_DTYPE)
        return (
            Ragged(ids, lengths_to_offsets(list(map(len, encoded))))
            .to_binary()
            .cast(pa.binary())
        )


def _split_rule_from_vocab(pieces: list[str]) -> SplitRule:
    """Derive safe split points: no token can span two characters never adjacent in any piece."""
    before = np.full((256, 256), 255, dtype=np.uint8)
    after = np.zeros(256, dtype=np.uint8)
    after[list(_SPLIT_BEFORE.encode())] = 1 << np.arange(len(_SPLIT_BEFORE))
    for left, right in {pair for piece in pieces for pair in pairwise(piece)}:
        next_byte = right.replace(_SPACE_MARKER, " ").encode()[0]
        for variant in (left, left.replace(_SPACE_MARKER, " ")):
            before[:, variant.encode()[-1]] &= ~after[next_byte]
    return SplitRule(before.ravel(), after)
