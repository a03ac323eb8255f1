"""The insult lexicon used by the toxicity grammar, learned from labelled documents.

A lexicon maps terms to strengths from 0 to 1. A term is a word or a stem such as ``idio*``, which
also matches inflections not seen in the training data.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    max_by,
    row_number,
    struct,
    xxhash64,
)

from tripyard.llm.texts import (
    Words,
    blocks,
    text_digest,
    run_starts,
    split_words,
    to_valid_utf8,
)
from tripyard.operators.joins import lookup_join
from tripyard.storage import materialize, temporary_folder

# Common English insults. Most have benign uses, so one alone scores too low without a target.
ENGLISH_INSULTS = dict.fromkeys(
    """asshole bastard bitch coward cretin dumb fool idiot idiots imbecile jerk liar loser losers
    moron morons scum stupid ugly vermin""".split(),
    0.6,
)
# Maximum number of labelled rows used for training, sampled by a hash of their id.
MAX_TRAINING_ROWS = 30_000

_STEM_LENGTHS = (5, 7)
_MIN_TOXIC_TEXTS = 3
_MIN_STRENGTH = 0.55
# Strength is the fraction of a term's texts that are toxic, smoothed by this clean pseudo-count.
_PRIOR_CLEAN_TEXTS = 2
_VOTES_PER_TEXT = 3


def learn_insults(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> dict[str, float]:
    """Extend ``ENGLISH_INSULTS`` from ``labels`` (``doc_id``, ``toxic``) and the texts of ``docs``.

    Terms that occur mostly in toxic texts are candidates. Each toxic text then votes for only its
    strongest few, so that incidental words in a frequently duplicated toxic text are not learned.

    Rows with a null id or label are ignored, and conflicting labels resolve to toxic. Texts are
    deduplicated per label, and null texts are treated as empty. Nothing is learned unless both
    classes are present.
    """
    doc_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_training_rows)
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    texts = texts.select(to_valid_utf8().alias("text"), "toxic").distinct()
    with temporary_folder(docs.sparkSession, "insults") as folder:
        texts = materialize(texts, f"{folder}/texts")
        if texts.select("toxic").distinct().count() < 2:
            return dict(ENGLISH_INSULTS)
        candidates = materialize(_find_candidate_terms(texts), f"{folder}/candidates")
        votes = _top_terms_per_text(texts.filter("toxic"), candidates)
        selected_terms = (
            votes.groupBy("term", "strength").count().filter("count > 1").collect()
        )
    return ENGLISH_INSULTS | {row.term: row.strength for row in sorted(selected_terms)}


def tokenize_clauses(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase words and clause punctuation, keeping internal apostrophes."""
    normalized = pc.replace_substring_regex(texts, "[“”„«»]", '"')
    words = split_words(
        pc.replace_substring(normalized, "’", "'"), marks=b'.!?;\n"', joiners=b"'"
    )
    return words._replace(
        vocabulary=pc.utf8_trim(pc.utf8_lower(words.vocabulary), "'‘¡¿…")
    )


def find_strongest_terms(
    vocabulary: pa.Array, lexicon: Mapping[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the strength and lexicon index of each word's strongest term, or 0 and -1 if none."""
    entries = pa.array(lexicon, vocabulary.type)
    strengths = np.array([*lexicon.values(), 0.0])
    indices = np.stack(
        [pc.index_in(terms, entries).fill_null(-1) for terms in _iter_terms(vocabulary)]
    )
    best_indices = indices[
        strengths[indices].argmax(axis=0), np.arange(len(vocabulary))
    ]
    return strengths[best_indices], best_indices


def _iter_terms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their stems of each length, null where a word is too short."""
    yield vocabulary
    for length in _STEM_LENGTHS:
        stems = pc.utf8_rpad(
            pc.utf8_slice_codeunits(vocabulary, 0, length), length + 1, "*"
        )
        yield pc.if_else(pc.greater(pc.utf8_length(vocabulary), length), stems, None)


def _find_candidate_terms(texts: DataFrame) -> DataFrame:
    counts = texts.mapInArrow(_count_terms, "term string, toxic long, texts long")
    totals = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("n")
    )
    scored = totals.withColumn(
        "strength", col("toxic") / (col("n") + _PRIOR_CLEAN_TEXTS)
    )
    candidates = scored.filter(
        (scored.toxic >= _MIN_TOXIC_TEXTS) & (scored.strength >= _MIN_STRENGTH)
    )
    return candidates.select("term", "strength")


def _distinct_pairs(
    text_idx: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_idx << 32 | ids)
    pairs = pairs[run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _distinct_words_per_text(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    words = tokenize_clauses(texts)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    return words.vocabulary, *_distinct_pairs(text_idx, words.ids)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's total and toxic document frequency, per block."""
    for block in (batch[part] for batch in batches for part in blocks(batch["text"])):
        vocabulary, text_idx, word_ids = _distinct_words_per_text(block["text"])
        is_toxic = block["toxic"].to_numpy(zero_copy_only=False)
        for terms in _iter_terms(vocabulary):
            terms = terms.dictionary_encode(null_encoding="encode")
            row_idx, term_ids = _distinct_pairs(
                text_idx, terms.indices.to_numpy()[word_ids]
            )
            counts = {
                "term": terms.dictionary.cast(pa.string()),
                "toxic": np.bincount(
                    term_ids[is_toxic[row_idx]], minlength=len(terms.dictionary)
                ),
                "texts": np.bincount(term_ids),
            }
            yield pa.record_batch(counts).drop_null()


def _word_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the terms of each text's distinct words. ``form`` is 0 for a word, 1 and up for stems."""
    for block in (batch[part] for batch in batches for part in blocks(batch["text"])):
        vocabulary, text_idx, ids = _distinct_words_per_text(block["text"])
        word_cols = {"digest": block["digest"].take(text_idx), "word": ids}
        for form, terms in enumerate(_iter_terms(vocabulary)):
            term_cols = {
                "form": np.full(len(ids), form),
                "term": terms.take(ids).cast(pa.string()),
            }
            yield pa.record_batch(word_cols | term_cols).drop_null()


def _top_terms_per_text(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each text's top terms by strength, considering only the strongest term per word."""
    texts = texts.select("text", text_digest(col("text")).alias("digest"))
    terms = texts.mapInArrow(
        _word_terms, "digest binary, word long, form long, term string"
    )
    scored = lookup_join(terms, candidates, {"term": "term"}, "inner")
    best = max_by(struct("term", "strength"), struct("strength", -col("form")))
    best_terms = (
        scored.groupBy("digest", "word")
        .agg(best.alias("best"))
        .select("digest", "best.*")
    )
    rank = row_number().over(
        Window.partitionBy("digest").orderBy(desc("strength"), "term")
    )
    return (
        best_terms.distinct()
        .withColumn("place", rank)
        .filter(col("place") <= _VOTES_PER_TEXT)
    )
