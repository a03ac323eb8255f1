"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripyard.operators.frames import create_literal_df

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """row record new digest count score shard slot position host path rule spans secrets
    token_ids decoded n_tokens n_words findings class_id kept limits _key_0 _salt""".split()


def documents(
    spark: SparkSession, texts: Iterable[str | None], **overrides: object
) -> DataFrame:
    """Create a DataFrame with one document per text and sequential IDs starting at 0."""
    metadata = {"lang": "en", "source": "web", **overrides}
    rows = [
        (doc_id, text, *metadata.values(), text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return create_literal_df(spark, rows, DOCUMENTS)


def prose(seed: object, words: int = 80, letters: int = 5) -> str:
    """Generate random words, ten per line. Texts from different seeds share no passages."""
    rng = random.Random(str(seed))
    random_words = [
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=letters)) for _ in range(words)
    ]
    return "\n".join(
        " ".join(random_words[start : start + 10]) for start in range(0, words, 10)
    )


def edge_case_rows(text: str) -> list[tuple]:
    """Return document rows covering nulls in every column, empty text, and three identical rows."""
    return [
        *[(1, text, "en", "web", len(text))] * 3,
        (2, None, "en", "web", None),
        (3, "", None, None, 0),
        (None, text, None, "web", None),
        (None, None, None, None, None),
    ]


def edge_case_documents(spark: SparkSession, text: str) -> DataFrame:
    """Return ``edge_case_rows`` as a DataFrame with the ``CONFLICTING_COLUMNS`` added."""
    return with_conflicting_columns(
        create_literal_df(spark, edge_case_rows(text), DOCUMENTS)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of the ``CONFLICTING_COLUMNS`` with the sentinel value ``mine``."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def table(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def lowercase_words(text: str | None) -> list[str]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z only."""
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of ``text``."""
    return hashlib.sha256(text.encode()).hexdigest()
