"""End-to-end pipeline tests using synthetic documents that exercise each stage."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import documents, edge_case_documents, prose
from tripyard.llm.byte_vocabulary import resolve_tokenizer_path
from tripyard.llm.queries import TRAINING_TOKENIZER
from tripyard.operators.frames import create_literal_df

QUESTION = prose("question", 20)


def run(spark, docs, folder):
    """Run the pipeline and return the sorted (document ID, decoded text) pairs of its output."""
    docs.write.parquet(str(folder / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(folder)).collect()
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TRAINING_TOKENIZER))
    return sorted((row.doc_id, tokenizer.decode(row.token_ids)) for row in rows)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_literal_df(
        spark, [(0, QUESTION)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return tmp_path


def test_applies_every_stage_and_preserves_clean_documents(spark, folder):
    clean_texts = [prose(n, 200) for n in range(4)]
    texts = [
        *clean_texts,
        f"{prose(4)} {QUESTION} {prose(5)}",
        f"{prose(6)} password=MadeUpForTheTest",
        "Too short.",
        prose(7).replace(" ", "### "),
        clean_texts[0],
        f"{clean_texts[1]} again",
    ]
    expected = [
        *clean_texts,
        f"{prose(4)}  {prose(5)}",
        f"{prose(6)} password=[SECRET]",
    ]
    assert run(spark, documents(spark, texts), folder) == list(enumerate(expected))


def test_edge_case_rows_reduce_to_one_document(spark, folder):
    text = prose(0, 50_000)
    assert run(spark, edge_case_documents(spark, text), folder) == [(1, text)]


def test_empty_input_produces_no_tokens(spark, folder):
    assert run(spark, documents(spark, []), folder) == []


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_cleaning_stage_preserves_input_schema(spark, folder, stage):
    docs = edge_case_documents(spark, prose(0))
    result_df = stage(spark, docs, str(folder))
    assert result_df.dtypes == docs.dtypes and set(result_df.collect()) <= set(
        docs.collect()
    )
