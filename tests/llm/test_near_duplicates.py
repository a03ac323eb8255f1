"""Test near-duplicate detection against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENTS,
    documents,
    lowercase_words,
    edge_case_documents,
    prose,
    table,
)
from tests.support import assert_same_rows
from tripyard.llm import near_duplicates, queries
from tripyard.llm.components import connected_components
from tripyard.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from tripyard.llm.weighted_minhash import (
    ELEMENT_DTYPE,
    common_weight,
    compute_signature,
)
from tripyard.operators.frames import create_literal_df


def brute_force_duplicate_classes(texts):
    shingle_counts = {}
    for text in texts:
        words = lowercase_words(text)
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingle_counts[text] = Counter(
            tuple(words[start : start + 5]) for start in starts
        )
    doc_frequency = Counter(s for counts in shingle_counts.values() for s in counts)
    total = len(shingle_counts) + 1
    idf = {
        shingle: 1 + math.log(total / n, total) for shingle, n in doc_frequency.items()
    }
    weights = {
        text: {
            shingle: (1 + math.log(n)) * idf[shingle] for shingle, n in counts.items()
        }
        for text, counts in shingle_counts.items()
    }
    classes = {
        text: {doc_id for doc_id, other in enumerate(texts) if other == text}
        for text in shingle_counts
    }
    for (text_a, weights_a), (text_b, weights_b) in combinations(weights.items(), 2):
        intersection = sum(
            min(weights_a[s], weights_b[s]) for s in weights_a.keys() & weights_b.keys()
        )
        if (
            intersection
            and intersection
            / (sum(weights_a.values()) + sum(weights_b.values()) - intersection)
            >= 0.8
        ):
            merged_class = classes[text_a] | classes[text_b]
            classes.update({texts[doc_id]: merged_class for doc_id in merged_class})
    return [
        (doc_id, min(classes[text]), len(classes[text]))
        for doc_id, text in enumerate(texts)
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}".replace(".", "")
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled():
    """Build a corpus of near-threshold clusters, a long chain, boilerplate, duplicates and short texts."""
    rng = random.Random(0)
    chain_words = prose("chain", 400).split()
    texts = [
        apply_random_edits(prose(n % 4, 150), rng, rng.randrange(6)) for n in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{prose('licence', 70)} {prose(n, 12)}" for n in range(10, 40)]
    texts += [" ".join([prose("refrain", 20)] * repeats) for repeats in (3, 9, 10, 30)]
    texts += ["Two words", "two, words!", "words two", "###", "$$$", "###", ""]
    rng.shuffle(texts)
    return texts


def test_minhash_match_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    original = np.array(list(enumerate(rng.lognormal(size=600))), ELEMENT_DTYPE)
    for scale in (0.05, 0.5, 2):
        perturbed = original[100:].copy()
        perturbed["weight"] *= rng.lognormal(sigma=scale, size=len(perturbed))
        match_rate = np.mean(
            compute_signature(original, 4000) == compute_signature(perturbed, 4000)
        )
        intersection = common_weight(original, perturbed)
        union = original["weight"].sum() + perturbed["weight"].sum() - intersection
        assert match_rate == pytest.approx(intersection / union, abs=0.025)


def test_duplicate_classes_match_brute_force(spark, tangled, small_blocks, table_size):
    result_df = find_duplicate_classes(documents(spark, tangled))
    assert_same_rows(result_df, brute_force_duplicate_classes(tangled))


def test_oversized_lsh_buckets_do_not_miss_duplicates(spark, tangled, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_MEMBERS", 4)
    result_df = find_duplicate_classes(
        documents(spark, tangled), SimilarityConfig(bands=8, band_size=1)
    )
    assert_same_rows(result_df, brute_force_duplicate_classes(tangled))


def test_near_duplicate_query_matches_brute_force(spark, small_dir):
    texts = [row["text"] for row in table(small_dir, "documents")]
    expected = [
        (*row, row[0] != row[1]) for row in brute_force_duplicate_classes(texts)
    ]
    assert_same_rows(queries.near_duplicate_classes(spark, small_dir), expected)


def test_large_duplicate_class_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(0)
    original_compare = near_duplicates._compared
    pair_counts = []
    texts = [apply_random_edits(prose("hot", 200), rng, 1) for _ in range(1000)]

    def compare_spy(pairs, sets):
        pair_counts.append(pairs.count())
        return original_compare(pairs, sets)

    monkeypatch.setattr(near_duplicates, "_compared", compare_spy)
    deduplicated_df = drop_near_duplicates(documents(spark, [*texts, prose("other")]))
    assert_same_rows(deduplicated_df.select("doc_id"), [(0,), (1000,)])
    assert sum(pair_counts) < 5 * len(texts)


def test_texts_sharing_only_a_repeated_phrase_are_not_duplicates(spark):
    texts = [prose(n, 30) + " la di" * 500 for n in range(2)]
    assert_same_rows(
        find_duplicate_classes(documents(spark, texts)), [(0, 0, 1), (1, 1, 1)]
    )


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark, prose(0, 100_000))
    expected = [(1, 1, 4)] * 3 + [(None, 1, 4), (2, 2, 3), (3, 2, 3), (None, 2, 3)]
    assert_same_rows(find_duplicate_classes(docs), expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(deduplicated_df, docs.filter("doc_id < 3").distinct().collect())


def test_keeps_one_document_per_class_with_duplicate_or_null_ids(spark):
    text = prose(0, 100_000)
    rows = [
        (5, text),
        (5, f"{text} more"),
        (5, prose(1)),
        (None, prose(2)),
        (None, prose(3)),
    ]
    docs = create_literal_df(
        spark, [(*row, None, None, None) for row in rows], DOCUMENTS
    )
    deduplicated_df = drop_near_duplicates(docs).selectExpr("doc_id", "left(text, 5)")
    assert_same_rows(deduplicated_df, [(doc_id, text[:5]) for doc_id, text in rows[1:]])


def test_empty_input_produces_no_classes(spark):
    docs = documents(spark, [])
    assert (
        find_duplicate_classes(docs).collect()
        == drop_near_duplicates(docs).collect()
        == []
    )


def test_connected_components_of_path_and_star_graphs(spark, tmp_path):
    edges = [(n, n + 1) for n in range(199)] + [
        (300, n) for n in range(200, 400) if n != 300
    ]
    components_df = connected_components(
        create_literal_df(spark, edges, "a long, b long"), str(tmp_path)
    )
    node_counts = Counter(
        (node < 200, component) for node, component in components_df.collect()
    )
    assert (
        sorted(node_counts.values()) == [200, 200]
        and len({component for _, component in node_counts}) == 2
    )
