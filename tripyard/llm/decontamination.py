"""Benchmark contamination detection and removal, using one FM-index per corpus shard.

Documents are never shuffled. Each task splits its input into shards of a few megabytes, indexes the
words of each, and runs a backward search for every benchmark n-gram. Texts are tokenized with
:func:`tripyard.llm.texts.split_words`.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_union,
    arrow_udf,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tripyard.llm.fm_index import FMIndex
from tripyard.llm.texts import (
    Words,
    map_text_blocks,
    to_code_point_offsets,
    expand_ranges,
    group_values_by_owner,
    replace_spans,
    split_words,
    to_valid_utf8,
    unpack_row,
    unpack_row_with_text,
    with_new_text,
)
from tripyard.operators.frames import union_all
from tripyard.storage import materialize, new_work_folder

WINDOW_WORDS = 10
# The benchmark is sent to tasks in parts of about this many bytes. Each part costs one corpus scan.
BENCHMARK_PART_BYTES = 8 * 1024 * 1024

# FM-index alphabet: 0 is the end sentinel, 1 is the document separator, and word ids start at 2.
_SEPARATOR, _FIRST_WORD = 1, 2
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_FINDINGS_SCHEMA = (
    "n_words long, item_ids array<string>, "
    "spans array<struct<first_word long, end_word long, start long, end long>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    An n-gram is ``window`` consecutive words of a benchmark item, or the whole item if it is
    shorter. The added columns overwrite existing columns of the same name:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    - ``item_ids``: the items with a matching n-gram, as sorted, distinct strings;
    - ``spans``: the matches, merged where overlapping or adjacent, as half-open ranges of words
      (``first_word``, ``end_word``) and of code points (``start``, ``end``).

    Each row is evaluated independently on its full text, so duplicate rows and null ids are
    preserved. A null text has no words. An item without words matches nothing, and one with a null
    id still matches but is omitted from ``item_ids``. Empty ``docs`` produce no rows, and an empty
    benchmark produces no matches.
    """
    results = _search_benchmark_parts(docs, _split_benchmark(benchmark), window)
    n_hit = aggregate(
        "findings.spans",
        lit(0).cast("long"),
        lambda acc, s: acc + s.end_word - s.first_word,
    )
    return unpack_row(results, col("findings").withField("n_hit", n_hit))


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from ``text`` and update ``n_chars``.

    Modified texts are searched again, because the words around a removed span may form a new match.
    All rows and other columns are preserved. Clean, empty and null texts are unchanged, and a fully
    contaminated text is left with no words.
    """
    parts = _split_benchmark(benchmark)
    if len(parts) > 1:
        return _remove_spans_iteratively(docs, parts, window)
    decontaminate = partial(_remove_spans, _NgramIndex.of(parts[0].toArrow(), window))
    return with_new_text(
        docs, map_text_blocks(decontaminate, "string", to_valid_utf8())
    )


def _search_benchmark_parts(
    docs: DataFrame, parts: list[DataFrame], window: int
) -> DataFrame:
    """Return each input ``row`` with its ``findings`` merged across all benchmark parts."""
    results = docs.select(struct("*").alias("row"))
    for part_index, part in enumerate(parts):
        search = partial(_compute_findings, _NgramIndex.of(part.toArrow(), window))
        findings = map_text_blocks(search, _FINDINGS_SCHEMA, to_valid_utf8("row.text"))
        if part_index:
            results = materialize(
                results, new_work_folder(docs.sparkSession, "contamination")
            )
            results = results.withColumn("more", findings)
            findings = _combined(col("findings"), col("more"))
        results = results.select("row", findings.alias("findings"))
    return results


def _remove_spans_iteratively(
    docs: DataFrame, parts: list[DataFrame], window: int
) -> DataFrame:
    """Remove spans matching a multi-part benchmark until no matches remain.

    Each pass searches all parts before removing anything, since removing one part's spans could
    break another's matches. Later passes read only the texts modified by the previous pass.
    """

    @arrow_udf("string")
    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        stripped = [
            replace_spans(text.as_py(), s.as_py(), "") for text, s in zip(texts, spans)
        ]
        return pa.array(stripped, pa.string())

    clean_dfs = []
    is_contaminated = size("findings.spans") > 0
    while True:
        results = materialize(
            _search_benchmark_parts(docs, parts, window),
            new_work_folder(docs.sparkSession, "cuts"),
        )
        clean_dfs.append(results.filter(~is_contaminated).select("row.*"))
        if results.filter(is_contaminated).isEmpty():
            return union_all(clean_dfs)
        new_text = strip_spans(to_valid_utf8("row.text"), "findings.spans").alias("new")
        docs = unpack_row_with_text(
            results.filter(is_contaminated).select("row", new_text)
        )


def _split_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into one or more parts, based on total size."""
    items = benchmark.select(
        col("item_id").cast("string"), to_valid_utf8().alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_parts = (total_bytes or 0) // BENCHMARK_PART_BYTES + 1
    part_id = pmod(xxhash64("item_id", "text"), lit(n_parts))
    return [items.filter(part_id == i) for i in range(n_parts)]


def _combined(left: Column, right: Column) -> Column:
    """Merge a document's findings from two benchmark parts."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", greatest(last.end_word, span.end_word))
        extended = extended.withField("end", greatest(last.end, span.end))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        can_merge = span.first_word <= last.end_word
        return when(can_merge, merged).otherwise(array_append(acc, span))

    spans = sort_array(concat(left.spans, right.spans))
    return struct(
        left.n_words.alias("n_words"),
        sort_array(array_union(left.item_ids, right.item_ids)).alias("item_ids"),
        aggregate(spans, F.slice(spans, 1, 0), merge_span).alias("spans"),
    )


class _NgramIndex(NamedTuple):
    """Distinct n-grams as rows of word ids padded with -1, and the items containing each n-gram."""

    vocabulary: pa.Array
    phrases: np.ndarray
    item_ids: pa.ListArray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _NgramIndex:
        words = split_words(items["text"].combine_chunks())
        word_counts = np.diff(words.bounds)
        ngram_counts = np.minimum(word_counts, np.maximum(word_counts - window + 1, 1))
        item_indices, starts = expand_ranges(words.bounds[:-1], ngram_counts)
        positions = starts[:, None] + np.arange(window)
        in_bounds = positions < words.bounds[item_indices + 1, None]
        ngrams = np.where(in_bounds, np.pad(words.ids, (0, window))[positions], -1)
        ngrams, ngram_ids = np.unique(ngrams, axis=0, return_inverse=True)
        order = np.argsort(ngram_ids)
        ids = items["item_id"].combine_chunks().take(item_indices[order])
        return cls(
            words.vocabulary,
            ngrams,
            group_values_by_owner(ids, ngram_ids[order], len(ngrams)),
        )


def _find_ngram_matches(
    windows: _NgramIndex, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram id and starting word offset of each match in a shard, sorted by offset."""
    index = FMIndex(np.insert(words.ids + _FIRST_WORD, words.bounds[1:], _SEPARATOR))
    shard_symbols = pc.add(
        pc.index_in(windows.vocabulary, words.vocabulary), _FIRST_WORD
    )
    ngrams = np.append(shard_symbols.fill_null(-1).to_numpy(), 0)[windows.phrases]
    candidate_ids = np.flatnonzero((ngrams >= 0).all(axis=1))
    candidate_indices, rows = expand_ranges(*index.search(ngrams[candidate_ids]))
    positions = index.locate(rows)
    separators = words.bounds[1:] + np.arange(len(words.bounds) - 1)
    starts = positions - np.searchsorted(separators, positions)
    order = np.argsort(starts)
    return candidate_ids[candidate_indices[order]], starts[order]


def _compute_findings(windows: _NgramIndex, texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    ngram_ids, starts = _find_ngram_matches(windows, words)
    ends = starts + (windows.phrases >= 0).sum(axis=1)[ngram_ids]
    columns = {
        "n_words": pa.array(np.diff(words.bounds)),
        "item_ids": _items_by_text(
            windows, ngram_ids, words.owners(starts), len(texts)
        ),
        "spans": _merge_spans(texts, words, starts, ends),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _items_by_text(
    windows: _NgramIndex, ngram_ids: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> pa.Array:
    stride = len(windows.phrases) + 1
    text_idx, ngram_ids = np.divmod(np.unique(text_idx * stride + ngram_ids), stride)
    items = windows.item_ids.take(ngram_ids)
    text_idx = text_idx[pc.list_parent_indices(items).to_numpy()]
    pairs = pa.table({"owner": text_idx, "id": items.flatten()}).drop_null()
    pairs = pairs.group_by(["owner", "id"], use_threads=False).aggregate([])
    pairs = pairs.sort_by([("owner", "ascending"), ("id", "ascending")])
    return group_values_by_owner(
        pairs["id"].combine_chunks(), pairs["owner"].to_numpy(), n_texts
    )


def _merge_spans(
    texts: pa.Array, words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    text_idx = words.owners(starts)
    max_ends = np.maximum.accumulate(ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = (starts[1:] > max_ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    text_idx = text_idx[is_start]
    starts = starts[is_start]
    ends = max_ends[np.roll(is_start, -1)]
    word_offsets = np.stack((starts, ends)) - words.bounds[text_idx]
    byte_offsets = np.stack((words.byte_starts[starts], words.byte_ends[ends - 1]))
    fields = [*word_offsets, *to_code_point_offsets(texts, text_idx, byte_offsets)]
    return group_values_by_owner(
        pa.StructArray.from_arrays(fields, _SPAN_FIELDS), text_idx, len(texts)
    )


def _remove_spans(windows: _NgramIndex, texts: pa.Array) -> pa.Array:
    """Return each text with its matching spans removed, or null if it has no matches."""
    results: list[str | None] = [None] * len(texts)
    pending_indices = np.arange(len(texts))
    while len(texts):
        spans = _compute_findings(windows, texts).field("spans")
        matched_indices = np.flatnonzero(spans.value_lengths())
        for i in matched_indices:
            stripped = replace_spans(texts[i].as_py(), spans[i].as_py(), "")
            results[pending_indices[i]] = stripped
        pending_indices = pending_indices[matched_indices]
        texts = pa.array([results[index] for index in pending_indices], pa.string())
    return pa.array(results, pa.string())
