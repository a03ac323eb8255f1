"""Allow or block URLs by host and path rules, using a Bloom filter cascade.

Each URL is expanded into a few candidate rule keys. The cascade is built over the candidate keys
of the whole corpus, so membership tests are exact. This avoids joining or shuffling the pages and
uses about two bytes per rule on each executor.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from tripyard.llm.bloom_cascade import BloomCascade
from tripyard.llm.texts import to_valid_utf8, unpack_row
from tripyard.storage import materialize, new_work_folder

# Larger rule sets are applied in batches of about this size to limit the broadcast size.
RULES_PER_CASCADE = 20_000_000

_VERDICTS = ("allow", "block")
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add or replace the ``host``, ``path``, matched ``rule`` and ``verdict`` columns.

    ``rules`` has ``verdict`` (``allow`` or ``block``), ``host`` and ``path``, which is empty or
    begins with a slash. A rule matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest match wins, and ``block`` wins ties. If no rule matches, ``rule`` is
    null and the verdict is ``default``. Rules with a null field or an unknown verdict are ignored.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path follows it, up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    All rows are preserved, including duplicates, regardless of URL length or other column values.
    """
    rules = rules.select(
        "verdict", _ascii_lower(col("host")).alias("host"), "path"
    ).dropna()
    rules = rules.filter(col("verdict").isin(*_VERDICTS))
    rule_key = concat("verdict", lit(" "), "host", "path")
    num_batches = rules.count() // RULES_PER_CASCADE + 1

    path = regexp_extract(to_valid_utf8("url"), _HOST_AND_PATH_PATTERN, 2).alias("path")
    urls = pages.select(
        struct("*").alias("row"), extract_host("url").alias("host"), path
    )
    urls = urls.withColumn("fitting", array().cast("array<string>"))
    candidate_keys = _candidate_join_keys(rules)
    for batch in range(num_batches):
        if batch:
            urls = materialize(urls, new_work_folder(pages.sparkSession, "urls"))
        batch_keys = rules.filter(
            pmod(xxhash64(rule_key), lit(num_batches)) == batch
        ).select(rule_key.alias("key"))
        cascade = BloomCascade.build(
            batch_keys, urls.select(explode(candidate_keys).alias("key"))
        )
        urls = urls.withColumn(
            "fitting", concat("fitting", cascade.listed(candidate_keys))
        )

    matches_with_length = transform(
        "fitting", lambda key: struct(length(key), key.alias("key"))
    )
    best_match = split(array_max(matches_with_length).key, " ", 2)
    verdict = coalesce(best_match[0], lit(default)).alias("verdict")
    return unpack_row(
        urls, struct("host", "path", best_match[1].alias("rule"), verdict)
    )


def extract_host(url: str) -> Column:
    """Extract the host from a URL column, as described in :func:`apply_url_rules`."""
    return _ascii_lower(regexp_extract(to_valid_utf8(url), _HOST_AND_PATH_PATTERN, 1))


def _candidate_join_keys(rules: DataFrame) -> Column:
    """Build a candidate key from the URL's host suffix and path prefix for each rule shape.

    A shape is (verdict, host label count, path length), so each count and length has at most two.
    """
    label_count = regexp_count("host", lit(r"\.")) + 1
    shape_rows = sorted(
        rules.select("verdict", label_count, length("path")).distinct().collect()
    )
    shapes = lit([[_VERDICTS.index(verdict), *sizes] for verdict, *sizes in shape_rows])

    def build_key(shape: Column) -> Column:
        suffix = call_function("substring_index", col("host"), lit("."), -shape[1])
        verdict = lit(list(_VERDICTS))[shape[0]]
        return concat(verdict, lit(" "), suffix, left("path", shape[2]))

    return array_distinct(transform(shapes.cast("array<array<int>>"), build_key))


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)
