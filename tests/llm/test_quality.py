"""Test quality counts against a Python reference, and outlier thresholds on synthetic groups."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import documents, edge_case_documents, prose, table
from tests.support import assert_same_rows, get_physical_plan
from tripyard.llm import quantile_sketch, queries
from tripyard.llm.quality import drop_low_quality, evaluate_quality, text_counts
from tripyard.operators.frames import create_literal_df, union_all

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counted(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(spark):
    rng, alphabet = random.Random(0), [
        *"ab😀#|\xa0\u2028",
        *" " * 5,
        "\n",
        "\n",
        "\r",
        "\t",
        "\x0b",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(200)]
    texts += ["", "a", "a a", "a a a", "a a a a", prose(0, 49), prose(0, 50)]
    texts += [
        f"{prose(0, 20)} {prose(1, n_unique)} {prose(0, 20)}" for n_unique in (39, 40)
    ]
    result_df = evaluate_quality(documents(spark, texts)).select("doc_id", *COUNTS)
    assert_same_rows(
        result_df, [(doc_id, *counted(text)) for doc_id, text in enumerate(texts)]
    )


def test_quality_query_matches_reference_counts_and_labels(spark, medium_dir):
    results_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, medium_dir).collect()
    }
    for row in table(medium_dir, "documents"):
        assert results_by_id[row["doc_id"]][1:7] == counted(row["text"])
    for label in table(medium_dir, "labels"):
        row = results_by_id[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark, table_size):
    def make_group(lang, source, *word_lengths):
        texts = [
            prose((lang, source, n), letters=length)
            for n, length in enumerate(word_lengths)
        ]
        return documents(spark, texts, lang=lang, source=source)

    docs = union_all(
        [
            make_group("en", "web", 12, *[4] * 150),
            make_group("en", "chemistry", 4, *[12] * 60),
            make_group("fi", None, 4, *[12] * 60),
            make_group("fi", "rare", 4, 12),
            make_group(None, "rare", 12, 4),
        ]
    )
    rejected_df = evaluate_quality(docs).where("NOT kept").select("doc_id", "outliers")
    assert_same_rows(rejected_df, [(0, ["word_length"])] * 5)


def test_thresholds_are_robust_to_one_third_outliers(spark):
    clean_texts = [prose(n) for n in range(60)]
    noisy_texts = [prose("junk").replace(" ", " | ")] * 30
    filtered_df = drop_low_quality(documents(spark, clean_texts + noisy_texts))
    assert_same_rows(filtered_df.select("text"), zip(clean_texts))


def test_quantile_sketches_merge_exactly_and_have_bounded_error(spark):
    values = np.random.default_rng(0).lognormal(size=3000)
    rows = [(0, i % 7, value) for i, value in enumerate(values)]
    df = create_literal_df(spark, rows, "k int, p int, v double")
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketches(df, ["k", "p"], "v"), ["k"]
    )
    assert_same_rows(
        merged_df, quantile_sketch.build_sketches(df, ["k"], "v").collect()
    )
    probabilities = {"low": 0.01, "median": 0.5, "high": 0.99}
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    estimated = quantile_sketch.estimate_quantiles(
        merged_df, ["k"], probabilities
    ).first()
    assert estimated[2:] == pytest.approx(exact, rel=quantile_sketch.RELATIVE_ERROR)


def test_handles_edge_case_rows(spark, table_size):
    docs = edge_case_documents(spark, f"{prose(0, 100_000)} {prose(0, 20)}")
    result_df = evaluate_quality(docs).select("n_words", "n_repeat_words", "kept")
    assert_same_rows(result_df, [(100_020, 40, True)] * 4 + [(0, 0, False)] * 3)
    assert_same_rows(drop_low_quality(docs), docs.where("text != ''").collect())
    assert (
        evaluate_quality(docs.limit(0)).collect()
        == drop_low_quality(docs.limit(0)).collect()
        == []
    )


def test_physical_plan_has_no_python_udfs(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for df in (docs.select(text_counts(col("text"))), drop_low_quality(docs)):
        assert not re.search("Python|Arrow|Pandas", get_physical_plan(df))
