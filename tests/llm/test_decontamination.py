"""Test the FM-index and contamination detection against brute-force word matching."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    lowercase_words,
    edge_case_documents,
    prose,
    sha256,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan
from tripyard.llm import decontamination, queries
from tripyard.llm.decontamination import find_contamination, remove_contamination
from tripyard.llm.fm_index import FMIndex, build_suffix_array
from tripyard.operators.frames import create_literal_df

SYMBOLS = st.lists(st.integers(1, 3), min_size=1, max_size=200)


def benchmark(spark, *items):
    return create_literal_df(spark, items, "item_id long, text string")


def brute_force_contamination(docs, items, ngram_size=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = lowercase_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(
                str(item_id)
            )
    sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = lowercase_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids)


@given(SYMBOLS, st.integers(1, 5))
def test_suffix_array_is_sorted_for_repetitive_text(symbols, repeats):
    text = [*symbols * repeats, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@given(SYMBOLS, st.data())
def test_fm_index_locates_every_occurrence(symbols, data):
    phrase = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=4))
    index = FMIndex(np.array(symbols))
    (first,), (count,) = index.search(np.array([[*phrase, 0]]))
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_contamination_query_matches_brute_force(spark, medium_dir):
    docs = [(row["doc_id"], row["text"]) for row in table(medium_dir, "documents")]
    items = [tuple(row.values()) for row in table(medium_dir, "benchmark")]
    expected = [
        (doc_id, n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0)
        for doc_id, n_words, n_hit, item_ids in brute_force_contamination(docs, items)
    ]
    result_df = queries.benchmark_contamination(spark, medium_dir)
    assert_same_rows(result_df.drop("removal_spans"), expected)
    assert any(row[-1] for row in expected) and "Exchange" not in get_physical_plan(
        result_df
    )


def test_detection_is_independent_of_benchmark_partitioning(
    spark, small_blocks, monkeypatch
):
    rng = random.Random(1)

    def random_text(length_limit):
        return " ".join(
            rng.choices(["a", "B,", "é", "É", "d'e"], k=rng.randrange(length_limit))
        )

    texts = [random_text(200) for _ in range(60)]
    items = [(item_id, random_text(9)) for item_id in range(5, 17)]
    args = documents(spark, texts).coalesce(2), benchmark(spark, *items), 4
    baseline_df = find_contamination(*args)
    assert_same_rows(
        baseline_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force_contamination(enumerate(texts), items, 4),
    )
    monkeypatch.setattr(decontamination, "BENCHMARK_PART_BYTES", 70)
    assert_same_rows(find_contamination(*args), baseline_df.collect())


def test_spans_are_merged_and_never_cross_documents(spark):
    docs = documents(
        spark, ["Né: ONE two, three four! x two three", "one", "two", "three four"]
    )
    result_df = find_contamination(
        docs.coalesce(1), benchmark(spark, (7, "one two three four")), 2
    )
    spans = [[tuple(span) for span in row.spans] for row in result_df.collect()]
    assert spans == [[(1, 5, 4, 23), (6, 8, 27, 36)], [], [], [(0, 2, 0, 10)]]


def test_removes_matches_created_by_earlier_removals(spark):
    docs = documents(spark, ["Keep é a a b b this.", "Clean.", None, "a b"])
    cleaned_df = remove_contamination(docs, benchmark(spark, (1, "a b"))).select(
        "text", "n_chars"
    )
    assert_same_rows(
        cleaned_df, [("Keep é  this.", 13), ("Clean.", 6), (None, 0), ("", 0)]
    )


@pytest.mark.parametrize("part_bytes", [1000, 6])
def test_removal_is_independent_of_benchmark_partitioning(
    spark, monkeypatch, part_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_PART_BYTES", part_bytes)
    overlapping = "x a b c d é"
    nested = ["x a c d b y", "x c a b d y"]
    docs = with_conflicting_columns(
        documents(spark, [overlapping, *nested, "Clean.", None])
    )
    cleaned_df = remove_contamination(
        docs, benchmark(spark, (1, "a b"), (2, "b c"), (3, "c d"))
    )
    expected = [("x  é", 4), ("x  y", 4), ("x  y", 4), ("Clean.", 6), (None, 0)]
    assert cleaned_df.dtypes == docs.dtypes
    assert_same_rows(cleaned_df.select("text", "n_chars"), expected)


def test_handles_edge_case_rows_and_benchmark_items(spark):
    docs = edge_case_documents(spark, f"{prose(0, 300_000)} the very end")
    benchmark_df = benchmark(
        spark, (9, "very end"), (9, "very end"), (None, "the"), (4, None), (5, "?")
    )
    result_df = find_contamination(docs, benchmark_df).select(
        "n_words", "n_hit", "item_ids", "row"
    )
    assert_same_rows(
        result_df, [(300_003, 3, ["9"], "mine")] * 4 + [(0, 0, [], "mine")] * 3
    )
    cleaned_df = remove_contamination(docs, benchmark_df)
    assert (
        cleaned_df.dtypes == docs.dtypes
        and cleaned_df.filter("text LIKE '%very end'").isEmpty()
    )


@pytest.mark.parametrize("texts", [[], ["some text"], ["", "..."]])
def test_empty_benchmark_produces_no_matches(spark, texts):
    result_df = find_contamination(documents(spark, texts), benchmark(spark))
    assert [row.n_hit for row in result_df.collect()] == [0] * len(texts)
