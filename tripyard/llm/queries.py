"""Queries that run each corpus operator on a full table and return a summary row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tripyard.llm import bpe
from tripyard.llm.byte_vocabulary import resolve_tokenizer_path
from tripyard.llm.decontamination import find_contamination
from tripyard.llm.insult_lexicon import learn_insults
from tripyard.llm.near_duplicates import find_duplicate_classes
from tripyard.llm.quality import evaluate_quality
from tripyard.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from tripyard.llm.sharding import assign_shards
from tripyard.llm.style_tree import extract_main_text
from tripyard.llm.texts import to_valid_utf8
from tripyard.llm.token_counts import count_tokens
from tripyard.llm.toxicity import score_toxicity
from tripyard.llm.url_filter import apply_url_rules
from tripyard.operators.frames import create_literal_df
from tripyard.sources.datasets import read_table

TRAINING_TOKENIZER = "byte_bpe_50k.json"
BUDGET_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHARDS = 40
# Storage size of a record, excluding its text.
RECORD_OVERHEAD_BYTES = 16
TOXICITY_THRESHOLD = 0.3
# Verdict, host and path of each URL rule.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark and the spans to remove."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _sha256_of_list(col("item_ids")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _format_structs(col("spans"), "start", "end").alias("removal_spans"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of equal row count, clustered by language, source and size."""
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (octet_length(to_valid_utf8()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(to_valid_utf8().cast("binary")).alias("text_crc32"),
    )
    sharded = assign_shards(
        metadata, ["lang", "source", "size"], SHARDS, ["doc_id", "text_crc32"]
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
        "lang",
        "source",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with an insult lexicon learned from the training labels."""
    docs = _read_texts(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    insults = learn_insults(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, insults).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "matched_clauses",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base-rule secret counts and digest, and the spans of all its secrets.

    Base-rule spans cover the whole match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    fields = ("kind", "start", "end")
    rules = [*(rule._replace(with_context=True) for rule in BASE_RULES), *FORMAT_RULES]
    return find_secrets(_read_texts(spark, data_dir), rules).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        sha2(_format_structs(filter_by_kind(*base_kinds), *fields), 256).alias(
            "base_sha256"
        ),
        _format_structs(col("secrets"), *fields).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    return bpe.round_trip(
        _read_texts(spark, data_dir), resolve_tokenizer_path(TRAINING_TOKENIZER)
    ).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        _sha256_of_list(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(
        _read_texts(spark, data_dir), resolve_tokenizer_path(BUDGET_TOKENIZER)
    ).select(
        "doc_id",
        octet_length(to_valid_utf8()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, flagging all but the class representative."""
    classes = find_duplicate_classes(_read_texts(spark, data_dir))
    return classes.withColumn(
        "is_duplicate", ~col("doc_id").eqNullSafe(col("class_id"))
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and the number of boilerplate blocks removed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "template_blocks",
        "marked_blocks",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, quality filter result and outlier signals."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's best-matching URL rule and whether the page is allowed or blocked."""
    rules = create_literal_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(items: Column | str) -> Column:
    return size(items).cast("long")


def _sha256_of_list(strings: Column) -> Column:
    return sha2(concat_ws(",", strings), 256)


def _format_structs(records: Column, *fields: str) -> Column:
    """Format an array of structs as a comma-separated string, with colons between fields."""
    formatted = transform(
        records, lambda x: concat_ws(":", *(x[name] for name in fields))
    )
    return concat_ws(",", formatted)
