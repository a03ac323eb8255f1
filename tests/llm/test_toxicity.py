"""Tests for clause-level toxicity scoring and lexicon learning. All abusive text is synthetic."""

import zlib

import pytest

from tests.llm.support import documents, edge_case_documents, prose, table
from tests.support import assert_same_rows
from tripyard.llm import queries
from tripyard.llm.insult_lexicon import ENGLISH_INSULTS, learn_insults
from tripyard.llm.toxicity import score_toxicity
from tripyard.operators.frames import create_literal_df

TOXIC = [
    "You are such an IDIOT.",
    "You’re a stupid loser",
    "I will kill you!",
    "I am not angry. You are a moron.",
    "It is not nice but you are a coward",
    'She said "hello". You idiot.',
    "Idiots, morons, everywhere.",
]
HARMLESS = [
    "You are not an idiot.",
    "I would never hurt you.",
    "The witness said you are an idiot.",
    'The note read "I will kill you".',
    "This will kill the process.",
    "That was a stupid mistake.",
    "Thank you. Stupid weather, though.",
]


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


def test_toxicity_depends_on_clause_context(spark):
    scored = score_toxicity(documents(spark, TOXIC + HARMLESS).coalesce(1)).collect()
    assert [
        row.text for row in scored if row.score >= queries.TOXICITY_THRESHOLD
    ] == TOXIC


def test_weights_multiply_within_clause_and_clauses_combine_by_noisy_or(spark):
    texts = [
        "you oaf",
        "not you oaf",
        "he said not you oaf",
        "you oaf. you oaf",
        "you",
        "oaf",
    ]
    actual = score_toxicity(documents(spark, texts).coalesce(1), {"oaf": 0.5}).collect()
    direct = 0.95 * 0.5
    expected = [
        direct,
        direct * 0.1,
        direct * 0.1 * 0.25,
        1 - (1 - direct) ** 2,
        0,
        0.4 * 0.5,
    ]
    assert [row.score for row in actual] == pytest.approx(expected)
    assert [row.matched_clauses for row in actual] == [1, 1, 1, 2, 0, 1]


def test_learns_insults_and_stems_without_overfitting_to_duplicate_text(
    spark, small_blocks
):
    unique = [
        f"{prose(n)} Zörk {prose(-n)} grumbix{n} grumbix{n}a" for n in range(1, 31)
    ]
    near_duplicates = [f"{prose('copied')} {n} zörk grumbixer" for n in range(20)]
    texts = [*unique, *near_duplicates, *map(prose, range(100, 200))]
    label_rows = [(n, int(n < 50)) for n in range(len(texts))]
    insults = learn_insults(documents(spark, texts), labels(spark, label_rows))
    assert len(insults) < len(ENGLISH_INSULTS) + 6
    unseen_docs = documents(spark, ["ZÖRK", "grumbixing grumbixes", prose("new")])
    assert [
        row.score > 0.3 for row in score_toxicity(unseen_docs, insults).collect()
    ] == [1, 1, 0]


def test_learns_low_weight_insult_despite_many_higher_weight_terms(spark, table_size):
    near_duplicates = [f"{prose('copied', 60_000)} {n}" for n in range(4)]
    unique = [f"{prose(n, letters=4)} zörk" for n in range(3)]
    texts = [
        text.replace("\n", " ") for text in [*near_duplicates, *unique, "A kind word."]
    ]
    label_rows = [(n, int(n < 7)) for n in range(len(texts))]
    insults = learn_insults(documents(spark, texts), labels(spark, label_rows))
    first_terms = sorted(set(prose("copied", 60_000).split()))[:3]
    assert insults == ENGLISH_INSULTS | dict.fromkeys(first_terms, 4 / 6) | {
        "zörk": 3 / 5
    }


def test_held_out_precision_and_recall_are_at_least_90_percent(spark, large_dir):
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, large_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 4 == 2) for n, row in scores.items()
    )
    held_out = [
        row for row in table(large_dir, "labels") if scores[row["doc_id"]].held_out
    ]
    toxic_ids = {row["doc_id"] for row in held_out if row["toxic"]}
    flagged_ids = {row["doc_id"] for row in held_out if scores[row["doc_id"]].predicted}
    assert len(toxic_ids & flagged_ids) >= 0.9 * max(len(toxic_ids), len(flagged_ids))


def test_held_out_labels_do_not_leak_into_scores(spark, medium_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    flip_expr = "if(crc32(binary(string(doc_id))) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet").selectExpr(
        "doc_id", flip_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    expected = queries.toxicity_scores(spark, medium_dir).collect()
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), expected)


def test_learning_and_scoring_handle_edge_cases(spark):
    docs = edge_case_documents(spark, f"{prose(0, 100_000)} you idiot")
    edge_case_labels = labels(
        spark, [(1, 1), (1, 0), (2, 0), (3, None), (None, 1), (99, 1)]
    )
    assert learn_insults(docs, edge_case_labels) == ENGLISH_INSULTS
    assert learn_insults(docs.limit(0), labels(spark, [])) == ENGLISH_INSULTS
    actual = score_toxicity(docs).select("score", "row")
    assert_same_rows(actual, [(0.95 * 0.6, "mine")] * 4 + [(0.0, "mine")] * 3)
    assert score_toxicity(docs.limit(0)).collect() == []
