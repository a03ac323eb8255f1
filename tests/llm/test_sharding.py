"""Tests for Hilbert curve indexing, shard assignment and min/max data skipping."""

import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tests.llm.support import edge_case_documents, prose, table
from tests.support import assert_same_rows
from tripyard.llm import queries
from tripyard.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_manifest,
    write_shards,
)


def assert_balanced_contiguous_shards(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert indices == sorted(indices)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_hilbert_shards_query_distributes_all_documents_evenly(spark, medium_dir):
    actual = queries.hilbert_shards(spark, medium_dir)
    assert_balanced_contiguous_shards(actual.collect(), 40)
    texts = {
        row["doc_id"]: row["text"].encode() for row in table(medium_dir, "documents")
    }
    assert_same_rows(
        actual.select("doc_id", "size", "text_crc32", "law", "grown_shard"),
        [
            (n, len(text) + 16, zlib.crc32(text), "rows", None)
            for n, text in texts.items()
        ],
    )


def test_filter_on_either_skewed_dimension_skips_most_shards(spark, tmp_path):
    grid = spark.range(4096).selectExpr(
        "id AS doc_id", "exp(id % 64) AS x", "format_string('s%02d', id div 64) AS y"
    )
    write_shards(assign_shards(grid, ["x", "y"], 16), str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(stored.select(grid.columns), grid.collect())
    manifest = shard_manifest(stored, ["x", "y"])
    assert manifest.filter("exp(20) BETWEEN min_x AND max_x").count() == 4
    assert manifest.filter("'s20' BETWEEN min_y AND max_y").count() == 4


def test_hot_key_sharding_is_independent_of_input_partitioning(spark):
    df = spark.range(1001).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 0, nullif(id % 7, 3)) AS x"
    )
    sharded_rows = assign_shards(df, ["x"], 10).collect()
    assert_balanced_contiguous_shards(sharded_rows, 10)
    assert_same_rows(assign_shards(df.repartition(3), ["x"], 10), sharded_rows)


def test_assign_shards_handles_edge_cases(spark):
    docs = edge_case_documents(spark, prose(0, 100_000))
    actual = assign_shards(docs, ["lang", "source", "n_chars"], 40).collect()
    assert_balanced_contiguous_shards(actual, 40)
    assert [(row.position, row.row) for row in actual] == [("mine", "mine")] * 7
    assert assign_shards(docs.limit(0), ["lang"], 40).collect() == []
