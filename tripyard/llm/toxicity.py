"""Score documents for toxicity by matching their clauses against a weighted grammar."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripyard.llm.insult_lexicon import (
    ENGLISH_INSULTS,
    find_strongest_terms,
    tokenize_clauses,
)
from tripyard.llm.texts import map_text_blocks, to_valid_utf8, with_struct_fields
from tripyard.llm.toxicity_grammar import (
    FUNCTION_WORDS,
    ClauseWeights,
    Symbol,
    Transducer,
    build_clause_grammar,
)


def score_toxicity(
    docs: DataFrame,
    insults: Mapping[str, float] = ENGLISH_INSULTS,
    weights: ClauseWeights = ClauseWeights(),
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``matched_clauses`` columns, overwriting them if they exist.

    A match's probability is its grammar weight times the strength of its insult. The score is the
    probability that at least one match is toxic, so extra clean text neither raises nor dilutes it.

    Reads only the ``text`` column, in full, and requires no shuffle. Null or empty text scores 0.
    All rows are preserved, including duplicates.
    """
    block_fn = partial(_score_block, build_clause_grammar(weights), dict(insults))
    scores = map_text_blocks(
        block_fn, "score double, matched_clauses long", to_valid_utf8()
    )
    return with_struct_fields(docs, scores)


def _score_block(
    grammar: Transducer, insults: dict[str, float], texts: pa.Array
) -> pa.Array:
    words = tokenize_clauses(texts)
    vocab_symbols, strengths = _encode_vocabulary(words.vocabulary, insults)
    symbols = vocab_symbols[words.ids]
    boundaries = np.union1d(words.bounds, np.flatnonzero(symbols == Symbol.STOP))
    # Only clauses that contain a SLUR or HARM symbol can match.
    triggers = np.flatnonzero((symbols == Symbol.SLUR) | (symbols == Symbol.HARM))
    clauses = np.unique(np.searchsorted(boundaries, triggers, side="right") - 1)

    non_toxic_probs = np.ones(len(texts))
    match_counts = np.zeros(len(texts), np.int64)
    for start, end, text_index in zip(
        boundaries[clauses], boundaries[clauses + 1], words.owners(boundaries[clauses])
    ):
        probability = _non_toxic_probability(
            grammar, symbols[start:end], strengths[words.ids[start:end]]
        )
        non_toxic_probs[text_index] *= probability
        match_counts[text_index] += probability < 1
    return pa.StructArray.from_arrays(
        [1 - non_toxic_probs, match_counts], ["score", "matched_clauses"]
    )


def _encode_vocabulary(
    vocabulary: pa.Array, insults: dict[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Map each vocabulary word to its grammar input symbol and weight."""
    strengths, _ = find_strongest_terms(vocabulary, insults)
    symbols = np.where(strengths > 0, Symbol.SLUR, Symbol.WORD).astype(np.uint8)
    for symbol, words in FUNCTION_WORDS.items():
        symbols[
            np.flatnonzero(pc.is_in(vocabulary, pa.array(words, vocabulary.type)))
        ] = symbol
    return symbols, np.where(symbols == Symbol.SLUR, strengths, 1.0)


def _non_toxic_probability(
    grammar: Transducer, symbols: np.ndarray, strengths: np.ndarray
) -> float:
    """Return the probability that none of a clause's matches is toxic."""
    state, probability = 0, 1.0
    for symbol, strength in zip(symbols.tolist(), strengths.tolist()):
        state, output_symbol, weight = grammar.arcs[state][symbol]
        if output_symbol == Symbol.MATCH:
            probability *= 1 - weight * strength
    return probability
