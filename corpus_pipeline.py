"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tripyard.llm import bpe
from tripyard.llm.byte_vocabulary import resolve_tokenizer_path
from tripyard.llm.decontamination import remove_contamination
from tripyard.llm.near_duplicates import drop_near_duplicates
from tripyard.llm.quality import drop_low_quality
from tripyard.llm.queries import TRAINING_TOKENIZER
from tripyard.llm.secret_scan import mask_secrets
from tripyard.llm.texts import to_valid_utf8
from tripyard.session import start_session
from tripyard.sources.datasets import read_table
from tripyard.storage import materialize, temporary_folder, new_work_folder


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that overlap with the benchmark table in ``data_dir``."""
    return remove_contamination(docs, read_table(spark, data_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask every detected credential."""
    return mask_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's token IDs, token count, and whether decoding restores its text."""
    return bpe.round_trip(
        docs.select("doc_id", "text"), resolve_tokenizer_path(TRAINING_TOKENIZER)
    ).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == to_valid_utf8()).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", hide_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result as Parquet.

    Only the final result is retained. It is written to the new directory ``output`` if given,
    otherwise under ``spark.checkpoint.dir``.
    """
    docs = read_table(spark, data_dir, "documents")
    *cleaning_stages, (final_name, final_stage) = STAGES
    with temporary_folder(spark, "corpus") as temp_dir:
        for name, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, data_dir), f"{temp_dir}/{name}")
        return materialize(
            final_stage(spark, docs, data_dir),
            output or new_work_folder(spark, final_name),
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    run(start_session(), **vars(parser.parse_args()))
