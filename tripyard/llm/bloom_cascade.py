"""Exact set membership over a known universe of keys, using a Bloom filter cascade.

The first filter contains the member keys. The second contains the first filter's false positives
from the universe, the third contains the members that are false positives in the second, and so on
until no false positives remain. A key is a member if and only if it passes an odd number of
consecutive filters, starting from the first. See Larisch et al., "CRLite" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, bit_or, every, explode

from tripyard.llm.texts import group_values_by_owner
from tripyard.storage import materialize, temporary_folder

# Gives each filter a false positive rate of about 1 in 2,000.
BITS_PER_KEY = 16


@dataclass(frozen=True)
class BloomCascade:
    """A cascade of Bloom filters, each stored as a broadcast bit array."""

    levels: tuple[Broadcast, ...]
    probes: int

    @classmethod
    def build(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        bits_per_key: int = BITS_PER_KEY,
    ) -> BloomCascade:
        """Build the cascade from two DataFrames, each with a single non-null string column ``key``.

        The universe may contain duplicates. It is scanned once and not shuffled: only keys that
        pass the first filter are retained. Bits are set on the executors, and only the filters
        are collected to the driver.
        """
        cascade = cls((), max(1, round(bits_per_key * np.log(2))))
        with temporary_folder(members_df.sparkSession, "cascade") as folder:
            included_df, excluded_df = (
                materialize(members_df.distinct(), f"{folder}/0"),
                universe_df,
            )
            while key_count := included_df.count():
                cascade = cascade._with_level(
                    included_df, key_count * bits_per_key // 64 + 1
                )
                matched_df = excluded_df.select(
                    explode(cascade._passing(array("key"))).alias("key")
                )
                false_positives_df = (
                    _distinct_unlisted_keys(matched_df, included_df)
                    if len(cascade.levels) == 1
                    else matched_df
                )
                included_df, excluded_df = (
                    materialize(false_positives_df, f"{folder}/{len(cascade.levels)}"),
                    included_df,
                )
        return cascade

    def listed(self, keys: Column) -> Column:
        """Filter an array of keys to the set members. All keys must belong to the universe."""
        return self._chosen(keys, range(1, len(self.levels) + 1, 2))

    def _passing(self, keys: Column) -> Column:
        return self._chosen(keys, range(len(self.levels), len(self.levels) + 1))

    def _chosen(self, keys: Column, depths: range) -> Column:
        """Return the keys whose count of consecutive filters passed is in ``depths``."""
        levels, num_hashes = self.levels, self.probes

        @arrow_udf("array<string>")
        def filter_keys(key_lists: pa.Array) -> pa.Array:
            flat_keys = key_lists.flatten()
            pass_counts = _filters_passed(
                flat_keys, [level.value for level in levels], num_hashes
            )
            key_indices = np.flatnonzero(np.isin(pass_counts, depths))
            row_indices = pc.list_parent_indices(key_lists).to_numpy()[key_indices]
            return group_values_by_owner(
                flat_keys.take(key_indices), row_indices, len(key_lists)
            )

        return filter_keys(keys)

    def _with_level(self, keys_df: DataFrame, num_words: int) -> BloomCascade:
        level, num_hashes = len(self.levels), self.probes

        def hash_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                word_indices, masks = _bits(batch["key"], level, num_words, num_hashes)
                yield pa.record_batch(
                    {"place": word_indices.ravel(), "mask": masks.ravel()}
                )

        bits_df = keys_df.mapInArrow(hash_keys, "place long, mask long")
        nonzero_words = (
            bits_df.groupBy("place").agg(bit_or("mask").alias("word")).toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
        return BloomCascade(
            (*self.levels, keys_df.sparkSession.sparkContext.broadcast(words)),
            num_hashes,
        )


def _distinct_unlisted_keys(keys_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return distinct non-member keys. Partial aggregation reduces hot keys to one row per task."""
    tagged_df = keys_df.selectExpr("key", "true AS is_other").union(
        members_df.selectExpr("key", "false")
    )
    membership_df = tagged_df.groupBy("key").agg(every("is_other").alias("is_other"))
    return membership_df.filter("is_other").select("key")


def _filters_passed(
    keys: pa.Array, filters: list[np.ndarray], num_hashes: int
) -> np.ndarray:
    pass_counts = np.zeros(len(keys), np.int64)
    active_indices = np.arange(len(keys))
    for level, words in enumerate(filters):
        word_indices, masks = _bits(
            keys.take(active_indices), level, len(words), num_hashes
        )
        active_indices = active_indices[(words[word_indices] & masks != 0).all(axis=1)]
        pass_counts[active_indices] += 1
    return pass_counts


def _bits(
    keys: pa.Array, level: int, num_words: int, num_hashes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each key and hash in a filter of ``num_words`` words.

    Each level rehashes the full key with its own seed, so no two keys collide at every level.
    """
    key_bytes = keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digests = b"".join(xxhash.xxh3_128_digest(key, level) for key in key_bytes)
    base_hash, stride = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    hashes = base_hash[:, None] + stride[:, None] * np.arange(
        num_hashes, dtype=np.uint64
    )
    bit_indices = (hashes >> np.uint64(16)).view(np.int64) % (num_words * 64)
    return bit_indices >> 6, 1 << (bit_indices & 63)
