"""Byte-level BPE vocabulary loading and pre-tokenization."""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterable
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from tokenizers.pre_tokenizers import ByteLevel

from tripyard.llm.texts import (
    lengths_to_offsets,
    strings_from_buffers,
    get_utf8_buffers,
)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# English contraction suffixes, which form separate pre-tokens.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
# Bytes that byte-level BPE maps to their own code point. The rest map to code points from 256 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class ByteVocabulary(NamedTuple):
    """Token bytes by id, merges (left, right, result) in rank order, and special tokens."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    specials: dict[str, int]

    @classmethod
    def read(cls, path: str) -> ByteVocabulary:
        """Load a ``tokenizers`` JSON file; raise ``ValueError`` if not plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        special_tokens = {
            added["content"]: added["id"] for added in spec["added_tokens"]
        }
        codes = count(256)
        to_byte = {
            byte if byte in _PRINTABLE_BYTES else next(codes): byte
            for byte in range(256)
        }
        tokens = {token_id: text.encode() for text, token_id in special_tokens.items()}
        for text, token_id in vocab.items():
            if token_id not in tokens:
                tokens[token_id] = text.translate(to_byte).encode("latin-1")
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        tokens_by_id = [
            tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)
        ]
        return cls(tokens_by_id, merges, special_tokens)


class PreTokenizer:
    """Splits texts into special tokens and pre-tokens, whose boundaries BPE merges never cross.

    A pre-token is a contraction suffix or a run of letters, numbers, other symbols or whitespace.
    The last whitespace character before a run is a separate pre-token, unless it is a plain space,
    which becomes the run's prefix.
    """

    def __init__(self, special_tokens: Iterable[str]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._kinds = _build_character_classes()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all pre-tokens and each text's offsets into it."""
        strings = texts.to_pylist()
        block = "".join(strings)
        offsets = lengths_to_offsets([len(text) for text in strings])
        special_spans = [
            (offset + match.start(), offset + match.end())
            for offset, text in zip(offsets, strings)
            for match in self._special.finditer(text)
        ]
        hard_boundaries = np.zeros(len(block) + 1, bool)
        hard_boundaries[offsets] = hard_boundaries[
            np.array(special_spans, np.int64)
        ] = True
        splits = self._cuts(block, hard_boundaries)
        for start, end in special_spans:
            splits[start + 1 : end] = False

        data, _ = get_utf8_buffers(texts)
        splits = np.flatnonzero(splits)
        char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        return strings_from_buffers(data, char_starts[splits]), np.searchsorted(
            splits, offsets
        )

    def _cuts(self, block: str, hard_boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token start positions. No pre-token crosses a hard boundary."""
        code_points = np.frombuffer(block.encode("utf-32-le"), "<u4")
        classes = self._kinds[code_points]
        is_last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~hard_boundaries[1:-1]
        )
        splits = hard_boundaries.copy()
        splits[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        splits[:-2] |= is_last_space
        for start, end in (match.span() for match in _CONTRACTION.finditer(block)):
            if splits[start] and not hard_boundaries[start + 1 : end].any():
                splits[start + 1], splits[end] = False, True
        return splits


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (spec["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(model.get(option) for option in model_options)
        and not any(
            added[option] for added in spec["added_tokens"] for option in token_options
        )
    )


def _build_character_classes() -> np.ndarray:
    """Map every code point to the character class that the ``tokenizers`` library gives it.

    Packages follow different Unicode versions, so a character is assigned to a class only if the
    library does not split it from a known member of that class.
    """
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    classes = np.full(len(all_chars), _OTHER, np.uint8)
    class_specs = {
        _LETTER: (r"\p{L}+", "a"),
        _NUMBER: (r"\p{N}+", "0"),
        _SPACE: (r"\s+", "\n"),
    }
    for class_id, (pattern, member) in class_specs.items():
        for run in regex.finditer(pattern, all_chars):
            if len(pre_tokenize(member + run[0])) == 1:
                classes[run.start() : run.end()] = class_id
            else:
                classes[
                    [ord(c) for c in run[0] if len(pre_tokenize(member + c)) == 1]
                ] = class_id
    return classes
