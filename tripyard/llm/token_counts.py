"""Exact token counts that skip BPE merges for pre-tokens known to be a single token.

Before the job runs, each vocabulary string is encoded on its own to find those that yield a single
token. Each task pre-tokenizes its texts, counts the single-token strings by lookup, and runs the
tokenizer only on the remaining distinct pre-tokens of each block. Documents are never shuffled.
"""

from __future__ import annotations

import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripyard.llm.byte_vocabulary import ByteVocabulary, PreTokenizer
from tripyard.llm.texts import (
    map_text_blocks,
    lengths_to_offsets,
    strings_from_buffers,
    to_valid_utf8,
    get_utf8_buffers,
)

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count the tokenizer's own library gives for the full ``text``.

    The file must be a SentencePiece BPE ``.model`` or a byte-level BPE ``.json``. It is rejected
    unless its pre-tokens can be shown to encode independently. BOS and EOS tokens are not counted,
    and null or empty text has a count of 0. All rows are preserved, including duplicates, and an
    existing ``n_tokens`` column is overwritten.
    """
    model = load_tokenizer(tokenizer_path)
    block_fn = partial(count_block, model, get_single_token_strings(model))
    return docs.withColumn(
        "n_tokens", map_text_blocks(block_fn, "long", to_valid_utf8())
    )


class SentencePieceTokenizer:
    """A SentencePiece model. A pre-token is a run of spaces with the word that follows it."""

    def __init__(self, path: str) -> None:
        self._processor = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        probe = " \N{LATIN SMALL LIGATURE FI}  A\t"
        preserves_text = self._processor.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARKER
        )
        has_byte_fallback = self._processor.is_byte(
            self._processor.piece_to_id("<0x00>")
        )
        spans_words = any(re.search("[^ ] ", piece) for piece in self._pieces())
        if spans_words or not (
            preserves_text and has_byte_fallback and " " in self._pieces()
        ):
            raise ValueError(
                f"the words of a text are not encoded independently by {path}"
            )

    def _pieces(self) -> list[str]:
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        return [piece.replace(_SPACE_MARKER, " ") for piece in pieces]

    def strings(self) -> list[str]:
        """Return the vocabulary strings that can be a pre-token."""
        return [piece for piece in self._pieces() if piece.startswith(" ")]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens and the offsets of each text within it."""
        data, offsets = get_utf8_buffers(
            pc.replace_substring(texts, _SPACE_MARKER, " ")
        )
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_nonempty)
        is_space = data == ord(" ")
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[1:-1] = is_space[1:] & ~is_space[:-1]
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        return strings_from_buffers(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def merge(self, pre_tokens: list[str]) -> list[int]:
        """Return the token count of each pre-token. SentencePiece re-adds the leading space."""
        encoded = self._processor.encode(
            [piece[1:] for piece in pre_tokens], num_threads=1
        )
        return [len(ids) or 1 for ids in encoded]


class ByteLevelBpeTokenizer(PreTokenizer):
    """A byte-level BPE tokenizer."""

    def __init__(self, path: str) -> None:
        super().__init__(ByteVocabulary.read(path).specials)
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.pre_tokenizer.use_regex = False

    def strings(self) -> list[str]:
        """Return the vocabulary strings that can be a pre-token."""
        ids = [[token_id] for token_id in range(self._tokenizer.get_vocab_size())]
        return self._tokenizer.decode_batch(ids, skip_special_tokens=False)

    def merge(self, pre_tokens: list[str]) -> list[int]:
        """Return the token count of each pre-token."""
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return [len(encode(piece)) for piece in pre_tokens]


def load_tokenizer(path: str) -> SentencePieceTokenizer | ByteLevelBpeTokenizer:
    """Load a tokenizer, choosing the implementation by file extension."""
    return (
        SentencePieceTokenizer(path)
        if path.endswith(".model")
        else ByteLevelBpeTokenizer(path)
    )


def get_single_token_strings(
    model: SentencePieceTokenizer | ByteLevelBpeTokenizer,
) -> pa.Array:
    """Return the vocabulary strings that yield exactly one token when encoded on their own."""
    strings = model.strings()
    single_token_strings = [
        string for string, count in zip(strings, model.merge(strings)) if count == 1
    ]
    return pa.array(single_token_strings, pa.large_string())


def count_block(
    model: SentencePieceTokenizer | ByteLevelBpeTokenizer,
    whole: pa.Array,
    texts: pa.Array,
) -> pa.Array:
    """Return the token count of each text. ``whole`` lists the known single-token strings."""
    pre_tokens, offsets = model.split(texts)
    pre_tokens = pre_tokens.dictionary_encode()
    distinct = pre_tokens.dictionary
    unmatched_indices = np.flatnonzero(pc.invert(pc.is_in(distinct, whole)))
    counts = np.ones(len(distinct), np.int64)
    counts[unmatched_indices] = model.merge(
        distinct.take(unmatched_indices).to_pylist()
    )
    return pa.array(
        np.diff(lengths_to_offsets(counts[pre_tokens.indices.to_numpy()])[offsets])
    )
