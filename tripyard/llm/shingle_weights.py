"""TF-IDF weights of word shingles, with document frequencies over the whole corpus.

One row per shingle would shuffle several times the corpus size, so shingles are shuffled as packed
arrays:

1. Each block of texts hash-partitions its distinct shingles into buckets (the ``tally`` column).
   Document counts are pre-aggregated within the block, so no shingle becomes a hot key.
2. Each bucket sums the document frequencies and responds to the blocks, but only for the few
   shingles that occur in more than one text.
3. Each block builds the weighted sets of its texts from the responses.

Shingles unique to one text can never be in an intersection. They are collapsed into one element
with their total weight, which preserves every weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tripyard.llm.texts import (
    blocks,
    expand_ranges,
    lengths_to_offsets,
    run_starts,
    split_words,
    get_utf8_buffers,
)
from tripyard.llm.weighted_minhash import ELEMENT_DTYPE, combine_hashes
from tripyard.operators.frames import get_shuffle_partitions

# Bytes of input text per hash bucket. This much text yields at most half as many shingles.
TALLY_BYTES = 4 * 1024 * 1024

# A message between a block and a bucket. For each shingle, ``holders`` is the index of its text if
# it occurs exactly once in the block, and otherwise the negated number of texts that contain it.
# A message with ``digests`` is block metadata, passed back to the block unchanged: it lists every
# occurrence of the repeated shingles by text index, and ``counts`` holds each text's shingle count.
# In a response, ``counts`` holds document frequencies.
_MESSAGE_SCHEMA = pa.schema(
    {
        "tally": pa.int32(),
        "block": pa.binary(),
        "shingles": pa.binary(),
        "holders": pa.binary(),
        "counts": pa.binary(),
        "digests": pa.list_(pa.binary()),
    }
)
_SET_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "weight": pa.float64(),
        "shared": pa.float64(),
        "elements": pa.binary(),
    }
)


@dataclass(frozen=True)
class TfIdfConfig:
    """TF-IDF settings for shingles of ``words`` words.

    A shingle's weight is ``(1 + log(tf)) * (idf_floor + log(N / df) / log(N))``, where N is the
    number of texts plus one. Sublinear TF scaling keeps a passage that two texts both repeat from
    outweighing all their differences.

    A floor of 0 is classic TF-IDF, under which the shared shingles of a large near-duplicate
    cluster get almost no weight and the cluster goes undetected. With a floor of 1, a shingle in
    every text still has half the weight of a shingle unique to one.
    """

    words: int = 5
    idf_floor: float = 1.0

    def idf(self, doc_freqs: np.ndarray | int, num_texts: int) -> np.ndarray:
        """Return the IDF weights for the given document frequencies."""
        return self.idf_floor + np.log((num_texts + 1) / doc_freqs) / np.log(
            num_texts + 1
        )


def build_weighted_sets(
    texts: DataFrame,
    num_texts: int,
    total_bytes: int,
    config: TfIdfConfig,
    min_shared: float,
) -> DataFrame:
    """Build weighted shingle sets from distinct texts, each identified by its ``digest``.

    Each output row has the ``digest``, the packed ``elements``, their total ``weight`` and the
    weight ``shared`` with any other text. Texts whose shared fraction is below ``min_shared`` are
    dropped, because they cannot reach that similarity with any other text.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    num_buckets = num_partitions * (total_bytes // (TALLY_BYTES * num_partitions) + 1)

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                yield from _build_block_messages(
                    batch[block], config.words, num_buckets
                )

    def build_sets(letters: pa.Table) -> pa.Table:
        return _build_block_sets(letters, config, num_texts, min_shared)

    # Sort so that a retried task produces the same block boundaries.
    messages = texts.sortWithinPartitions("digest").mapInArrow(
        emit_messages, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    by_bucket = messages.repartitionById(num_partitions, "tally").groupBy("tally")
    responses = by_bucket.applyInArrow(
        _build_frequency_responses, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    return responses.groupBy("block").applyInArrow(
        build_sets, from_arrow_schema(_SET_SCHEMA)
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every shingle.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = split_words(texts)
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
        words.ids
    ]
    padded = np.insert(word_hashes, np.repeat(words.bounds[1:], width), 0)
    window_hashes = combine_hashes(
        [padded[shift : len(padded) - width + shift] for shift in range(width)]
    )
    word_counts = np.diff(words.bounds)
    shingle_counts = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
    text_indices, starts = expand_ranges(
        words.bounds[:-1] + width * np.arange(len(texts)), shingle_counts
    )
    return text_indices.astype(np.int32), window_hashes[starts]


def _build_block_messages(
    block: pa.RecordBatch, width: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    text_indices, shingles = shingle_hashes(block["text"], width)
    shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
    is_singleton = np.bincount(shingle_ids)[shingle_ids] == 1
    block_id = block["digest"][0].as_py()
    metadata = {
        "tally": int.from_bytes(block_id) % num_buckets,
        "block": block_id,
        "shingles": shingles[~is_singleton].tobytes(),
        "holders": text_indices[~is_singleton].tobytes(),
        "counts": np.bincount(text_indices, minlength=len(block)).tobytes(),
        "digests": block["digest"].to_pylist(),
    }
    yield pa.RecordBatch.from_pylist([metadata], _MESSAGE_SCHEMA)

    per_text_shingles = _term_frequencies(
        text_indices[~is_singleton], shingles[~is_singleton]
    )[1]
    repeated, doc_freqs = np.unique(per_text_shingles, return_counts=True)
    shingles = np.concatenate((shingles[is_singleton], repeated))
    holders = np.concatenate((text_indices[is_singleton], -doc_freqs), dtype=np.int32)
    bucket_ids = (shingles % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = run_starts(bucket_ids[order])
    columns = {
        "tally": bucket_ids[order[starts]],
        "block": [block_id] * len(starts),
        "shingles": _pack_runs(shingles[order], starts),
        "holders": _pack_runs(holders[order], starts),
    }
    yield _to_message_batch(columns)


def _build_frequency_responses(letters: pa.Table) -> pa.Table:
    metadata, letters = _split_metadata_messages(letters)
    shingles, offsets = _unpack_runs(letters["shingles"], np.uint64)
    holders, _ = _unpack_runs(letters["holders"], np.int32)
    shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
    doc_freqs = np.bincount(shingle_ids, np.maximum(-holders, 1)).astype(np.int64)[
        shingle_ids
    ]
    shared_indices = np.flatnonzero(doc_freqs > 1)
    message_indices = np.searchsorted(offsets, shared_indices, side="right") - 1
    starts = run_starts(message_indices)
    columns = {
        "block": letters["block"].take(message_indices[starts]).combine_chunks(),
        "shingles": _pack_runs(shingles[shared_indices], starts),
        "holders": _pack_runs(holders[shared_indices], starts),
        "counts": _pack_runs(doc_freqs[shared_indices], starts),
    }
    return pa.Table.from_batches(
        [_to_message_batch(columns), *metadata.cast(_MESSAGE_SCHEMA).to_batches()]
    )


def _build_block_sets(
    letters: pa.Table, config: TfIdfConfig, num_texts: int, min_shared: float
) -> pa.Table:
    metadata, responses = _split_metadata_messages(letters)
    digests, (tf_totals, _) = metadata["digests"][0].as_py(), _unpack_runs(
        metadata["counts"], np.int64
    )
    repeated = (
        _unpack_runs(metadata["holders"], np.int32)[0],
        _unpack_runs(metadata["shingles"], np.uint64)[0],
    )
    text_indices, keys, raw_tf = _term_frequencies(*repeated)
    sublinear_tf = 1 + np.log(raw_tf)
    tf_totals = tf_totals - np.bincount(
        text_indices, raw_tf - sublinear_tf, len(digests)
    )

    text_indices, keys, sublinear_tf, doc_freqs = _shared_shingles(
        responses, text_indices, keys, sublinear_tf
    )
    weights = sublinear_tf * config.idf(doc_freqs, num_texts)
    shared_weight = np.bincount(text_indices, weights, len(digests))
    unique_weight = (
        tf_totals - np.bincount(text_indices, sublinear_tf, len(digests))
    ).round(6) * config.idf(1, num_texts)

    order = np.argsort(text_indices, kind="stable")
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(digests)))
    rows = []
    for i in np.flatnonzero(
        (shared_weight > 0)
        & (shared_weight >= min_shared * (shared_weight + unique_weight))
    ):
        shingle_indices = order[offsets[i] : offsets[i + 1]]
        elements = np.empty(len(shingle_indices) + 1, ELEMENT_DTYPE)
        elements["key"][1:], elements["weight"][1:] = (
            keys[shingle_indices],
            weights[shingle_indices],
        )
        elements[0] = xxhash.xxh3_64_intdigest(digests[i]), unique_weight[i]
        elements = elements[elements["weight"] > 0]
        packed = elements[np.argsort(elements["key"])].tobytes()
        rows.append(
            (digests[i], shared_weight[i] + unique_weight[i], shared_weight[i], packed)
        )
    return pa.Table.from_pylist(
        [dict(zip(_SET_SCHEMA.names, row)) for row in rows], _SET_SCHEMA
    )


def _shared_shingles(
    responses: pa.Table,
    text_indices: np.ndarray,
    keys: np.ndarray,
    sublinear_tf: np.ndarray,
) -> list[np.ndarray]:
    """Return the text index, hash, sublinear TF and document frequency of each shared shingle.

    The array arguments describe the repeated shingles listed in the block's metadata message.
    """
    shingles, _ = _unpack_runs(responses["shingles"], np.uint64)
    holders, _ = _unpack_runs(responses["holders"], np.int32)
    doc_freqs, _ = _unpack_runs(responses["counts"], np.int64)
    is_singleton = holders >= 0
    singletons = (
        holders[is_singleton],
        shingles[is_singleton],
        np.ones(is_singleton.sum()),
        doc_freqs[is_singleton],
    )

    response_indices = (
        pc.index_in(keys, pa.array(shingles[~is_singleton])).fill_null(-1).to_numpy()
    )
    found = response_indices >= 0
    repeated = (
        text_indices[found],
        keys[found],
        sublinear_tf[found],
        doc_freqs[~is_singleton][response_indices[found]],
    )
    return [np.concatenate(pair) for pair in zip(singletons, repeated)]


def _term_frequencies(
    text_indices: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct (text index, shingle) pairs and their occurrence counts."""
    pairs = pa.table({"slot": text_indices, "shingle": shingles})
    counts = pairs.group_by(["slot", "shingle"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return tuple(counts[name].to_numpy() for name in ("slot", "shingle", "count_all"))


def _split_metadata_messages(letters: pa.Table) -> tuple[pa.Table, pa.Table]:
    digests = letters["digests"]
    return letters.filter(digests.is_valid()), letters.filter(digests.is_null())


def _to_message_batch(columns: dict) -> pa.RecordBatch:
    nulls = pa.nulls(len(columns["block"]))
    all_columns = {name: columns.get(name, nulls) for name in _MESSAGE_SCHEMA.names}
    return pa.record_batch(all_columns).cast(_MESSAGE_SCHEMA)


def _pack_runs(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` at ``starts`` and pack each run into one binary value."""
    offsets = np.append(starts, len(values)) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def _unpack_runs(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of values and the offsets of its runs."""
    data, offsets = get_utf8_buffers(column.combine_chunks())
    values = np.require(data.view(dtype), requirements="A")
    return values, offsets // values.itemsize
