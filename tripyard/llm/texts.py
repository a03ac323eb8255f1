"""Helpers for Spark text columns and for processing blocks of text within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

# Approximate bytes of text a task processes at a time. Bounds the memory used by its arrays.
BLOCK_BYTES = 4 * 1024 * 1024


def to_valid_utf8(column: str = "text") -> Column:
    """Cast a column to valid UTF-8. Nulls become empty strings and invalid bytes become U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_digest(text: Column) -> Column:
    """Return a 16-byte hash of the text, for use as a join or grouping key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    return unpack_row(
        rows.select(struct("*").alias("row"), record.alias("new")), col("new")
    )


def unpack_row(packed_df: DataFrame, record: Column) -> DataFrame:
    """Flatten the ``row`` struct, then ``record``, whose fields take precedence on name conflicts.

    Operators pack their input into ``row`` to avoid name collisions with intermediate columns.
    """
    structs_df = packed_df.select("row", record.alias("record"))
    row_fields, new_fields = (field.dataType.names for field in structs_df.schema)
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in row_fields
        if name.lower() not in new_fields
    ]
    return structs_df.select(*passthrough_cols, "record.*")


def with_new_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace ``text`` with ``new_text`` where it is not null, updating ``n_chars`` if present."""
    return unpack_row_with_text(
        docs.select(struct("*").alias("row"), new_text.alias("new"))
    )


def unpack_row_with_text(packed_df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct, replacing its ``text`` with ``new`` where that is not null."""
    row_schema = packed_df.schema["row"].dataType
    updated_row = col("row").withField("text", col("new"))
    if "n_chars" in row_schema.names:
        length = F.length("new").cast(row_schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = when(col("new").isNull(), col("row")).otherwise(updated_row)
    return packed_df.select(row.alias("row")).select("row.*")


def map_text_blocks(
    block_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column,
    block_bytes: int | None = None,
) -> Column:
    """Apply ``block_fn`` to blocks of texts in an Arrow UDF, producing one value per text.

    Each block's results are yielded before the next block is processed.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (block_fn(texts[block]) for block in blocks(texts, block_bytes))
            # Workers are reused across tasks and would otherwise retain their largest buffers.
            pa.default_memory_pool().release_unused()

    return arrow_udf(compute, result_type)(text)


def blocks(texts: pa.Array, size: int | None = None) -> list[slice]:
    """Return slices of whole texts, each of about ``size`` bytes plus at most one longer text."""
    _, offsets = get_utf8_buffers(texts)
    starts = run_starts(offsets[:-1] // (size or BLOCK_BYTES)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def to_code_point_offsets(
    texts: pa.Array, text_indices: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert block-relative byte offsets to code point offsets within the corresponding texts."""
    data, offsets = get_utf8_buffers(texts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    text_starts = offsets[text_indices]
    num_continuations = np.searchsorted(continuations, byte_offsets) - np.searchsorted(
        continuations, text_starts
    )
    return byte_offsets - text_starts - num_continuations


class Words(NamedTuple):
    """A block's dictionary-encoded words, in order. Text ``i`` spans ``bounds[i]:bounds[i+1]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def split_words(texts: pa.Array, marks: bytes = b"", joiners: bytes = b"") -> Words:
    """Split texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z.

    Each ASCII character in ``marks`` is a separate word, and ``joiners`` are treated as letters.
    """
    data, offsets = get_utf8_buffers(texts)
    raw = data.tobytes()
    letter_table = bytes(
        b >= 0x80 or chr(b).isalnum() or b in joiners for b in range(256)
    )
    token_table = bytes(letter_table[b] or b in marks for b in range(256))
    letter_mask = np.frombuffer(raw.translate(letter_table), bool)
    token_mask = (
        np.frombuffer(raw.translate(token_table), bool) if marks else letter_mask
    )

    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = letter_mask[1:] & letter_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(token_mask & ~continues_word[:-1])
    ends = np.flatnonzero(token_mask & ~continues_word[1:]) + 1

    packed = np.compress(token_mask, data).tobytes().lower()
    words = strings_from_buffers(
        packed, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, offsets)
    return Words(words.indices.to_numpy(), words.dictionary, bounds, starts, ends)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, returning the range index and value of every element."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def group_values_by_owner(
    values: pa.Array, owner_indices: np.ndarray, num_owners: int
) -> pa.Array:
    """Group values into one list per owner. The input must be sorted by ``owner_indices``."""
    offsets = np.searchsorted(owner_indices, np.arange(num_owners + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def replace_spans(text: str, spans: list[dict], replacement: str) -> str:
    """Replace spans with ``replacement``, merging overlaps. Spans must be sorted by start."""
    pieces, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            pieces += [text[cursor : span["start"]], replacement]
        cursor = max(cursor, span["end"])
    return "".join([*pieces, text[cursor:]])
