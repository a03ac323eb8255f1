"""Byte-level BPE encoding and decoding. The encoder uses dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*:
encoding the pair's bytes on their own yields the same two tokens. Each prefix of a text therefore
has a unique last token, the only one that ends there and is compatible with the last token of the
preceding prefix. Merges are never replayed, so encoding takes linear time even for an arbitrarily
long word. See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

from __future__ import annotations

from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tripyard.llm.byte_vocabulary import ByteVocabulary, PreTokenizer
from tripyard.llm.memo import Memo
from tripyard.llm.texts import (
    map_text_blocks,
    to_valid_utf8,
    get_utf8_buffers,
    with_struct_fields,
)

# The encoder caches pre-tokens across blocks, so larger blocks would only use more memory.
_BLOCK_BYTES = 512 * 1024


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode the full ``text`` into a ``token_ids`` column, matching the ``tokenizers`` library.

    No special tokens are added, but any in the text map to their own IDs. Null or empty text
    yields no tokens. All rows are preserved, regardless of values or duplicates in other columns,
    and an existing ``token_ids`` column is replaced. The tokenizer file is read once on the driver.
    """
    encoder = PrefixEncoder(ByteVocabulary.read(tokenizer_path))
    token_ids = map_text_blocks(
        encoder.encode_block, "array<int>", to_valid_utf8(), _BLOCK_BYTES
    )
    return docs.withColumn("token_ids", token_ids)


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens.

    Null and unknown IDs are skipped, a null list decodes to an empty string, and invalid UTF-8
    becomes U+FFFD. All rows are preserved, and an existing ``decoded`` column is replaced.
    """
    tokens = _token_bytes(ByteVocabulary.read(tokenizer_path))

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode_block(tokens, id_lists)

    return df.withColumn("decoded", decode_ids(col("token_ids").try_cast("array<int>")))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return the result of :func:`encode` then :func:`decode`, using one Python worker per task."""
    vocabulary = ByteVocabulary.read(tokenizer_path)
    encoder = PrefixEncoder(vocabulary)
    tokens = _token_bytes(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = encoder.encode_block(texts)
        columns = {"token_ids": token_ids, "decoded": _decode_block(tokens, token_ids)}
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    results = map_text_blocks(
        encode_and_decode,
        "token_ids array<int>, decoded string",
        to_valid_utf8(),
        _BLOCK_BYTES,
    )
    return with_struct_fields(docs, results)


def _token_bytes(vocabulary: ByteVocabulary) -> pa.Array:
    """Return token bytes indexed by ID, with a trailing empty entry for unknown IDs."""
    return pa.array([*vocabulary.tokens, b""], pa.binary())


def _decode_block(tokens: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    unknown_id = len(tokens) - 1

    def decode_row(ids: pa.ListScalar) -> str:
        if not ids.is_valid:
            return ""
        indices = np.minimum(
            ids.values.fill_null(unknown_id).to_numpy().view(np.uint32), unknown_id
        )
        return str(tokens.take(indices).buffers()[2], "utf-8", "replace")

    return pa.array(map(decode_row, id_lists), pa.string(), size=len(id_lists))


class PrefixEncoder:
    """BPE encoder for blocks of texts that caches pre-token encodings and pair compatibility."""

    def __init__(self, vocabulary: ByteVocabulary) -> None:
        self._specials = vocabulary.specials
        self._pre_tokenizer = PreTokenizer(vocabulary.specials)
        self._lengths = [len(token) for token in vocabulary.tokens]
        self._stride = len(vocabulary.tokens)
        self._pair_ranks: dict[int, int] = {}
        # Map each token reachable by merging to (rank, left, right). Single bytes have rank -1.
        self._origins = {
            t: (-1, t, t) for t, size in enumerate(self._lengths) if size == 1
        }
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            pair = left * self._stride + right
            if (
                left in self._origins
                and right in self._origins
                and self._is_compatible(pair)
            ):
                self._origins[merged] = rank, left, right
                self._pair_ranks[pair] = rank

        self._suffixes = ahocorasick.Automaton()
        for token in self._origins:
            latin1_text = vocabulary.tokens[token].decode("latin-1")
            self._suffixes.add_word(latin1_text, (token, len(latin1_text)))
        self._suffixes.make_automaton()
        self._compatible = Memo(self._is_compatible)
        self._packed_ids = Memo(self._encode_pre_token)

    def encode_block(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text."""
        pre_tokens, bounds = self._pre_tokenizer.split(texts)
        pre_tokens = pre_tokens.dictionary_encode()
        packed = [
            self._packed_ids[pre_token]
            for pre_token in pre_tokens.dictionary.to_numpy(False)
        ]
        data, offsets = get_utf8_buffers(
            pa.array(packed, pa.large_binary()).take(pre_tokens.indices)
        )
        ids = data.view(np.int32)
        return pa.ListArray.from_arrays(
            pa.array(offsets[bounds] // ids.itemsize, pa.int32()), ids
        )

    def _encode_pre_token(self, pre_token: str) -> bytes:
        if pre_token in self._specials:
            return array("i", [self._specials[pre_token]]).tobytes()
        latin1_text = pre_token.encode().decode("latin-1")
        compatible = self._compatible
        stride = self._stride
        last_tokens, prefix_end = [], -1
        for end, (token, size) in self._suffixes.iter(latin1_text):
            if end > prefix_end and (
                size > end or compatible[last_tokens[end - size] * stride + token]
            ):
                last_tokens.append(token)
                prefix_end = end
        ids = array("i")
        while prefix_end >= 0:
            ids.append(last_tokens[prefix_end])
            prefix_end -= self._lengths[last_tokens[prefix_end]]
        ids.reverse()
        return ids.tobytes()

    def _is_compatible(self, pair: int) -> bool:
        """Check that no merge across a token pair's boundary takes priority over their own merges.

        The tokens' merges are undone in reverse order. Rank ties go to the leftmost merge.
        """
        left, right = divmod(pair, self._stride)
        rank_limit = float("inf")
        while (
            self._pair_ranks.get(left * self._stride + right, rank_limit) >= rank_limit
        ):
            left_rank, _, left_edge = self._origins[left]
            right_rank, right_edge, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_edge, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_edge, right_rank + 1
            else:
                return True
        return False
