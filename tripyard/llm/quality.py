"""Quality rules whose limits adapt to each language and source, in SQL functions only.

Documents are measured, the measures are sketched per language and source, each sketch gives its
group's limits, and the limits are joined back. Words are runs of anything but ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tripyard.llm import quantile_sketch
from tripyard.llm.screening import prefilter_by_keys
from tripyard.llm.texts import text_digest, to_valid_utf8
from tripyard.operators.joins import lookup_join
from tripyard.storage import materialize, new_work_folder

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_GROUP_KEYS = ["lang", "source"]


@dataclass(frozen=True)
class QualityRules:
    """What counts as a usable document.

    The base rules refuse a text with under ``min_words`` words, or with more than
    ``max_repeat_percent`` of them repeated. Among the other documents of a group, a signal may lie
    ``reach`` spreads from its median, and at least its ``margins`` entry, since most signals are
    zero in most prose. The spread is the distance to the nearer quartile, which junk that piles up
    on one side cannot widen; seven of them are Tukey's far-out fence. A group with under
    ``min_group`` such documents takes the limits of its language, or else of the corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 7.0
    min_group: int = 50
    margins: Mapping[str, float] = field(
        default_factory=lambda: {
            "word_length": 2.0,
            "symbol_share": 0.03,
            "dup_line_share": 0.5,
            "repeat_share": 0.45,
        }
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row per row of ``docs``, which has ``doc_id``, ``text``, ``lang`` and ``source``.

    It has ``doc_id``, ``lang``, ``source``, the text's ``digest``, the counts of
    :func:`text_counts`, ``base_failed``, the ``outliers`` among its signals and ``kept``.

    A null or empty text has no words and fails the base rules. A null language or source is a
    group of its own, repeated rows each count and get the same verdict, and a value on a limit is
    inside it. Texts are measured whole, other columns are ignored, and no rows give no rows.
    """
    folder = new_work_folder(docs.sparkSession, "quality")
    texts = docs.select("doc_id", *_group_columns(), to_valid_utf8().alias("text"))
    counts = text_counts(col("text")).alias("counts")
    digest = text_digest(col("text"))
    measured = texts.select("doc_id", *_GROUP_KEYS, digest.alias("digest"), counts)
    measured = (
        materialize(measured, f"{folder}/counts").select("*", "counts.*").drop("counts")
    )

    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    measured = measured.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | repetitive
    )
    sketches = materialize(build_signal_sketches(measured), f"{folder}/sketches")
    limits = materialize(compute_group_limits(sketches, rules), f"{folder}/limits")

    joined = lookup_join(
        measured, limits, dict(zip(_GROUP_KEYS, _GROUP_KEYS)), nulls_match=True
    )
    broken = F.filter(
        "limits", lambda it: ~_signals()[it.signal].between(it.low, it.high)
    )
    outliers = when(col("base_failed"), array()).otherwise(broken.signal)
    kept = ~col("base_failed") & (size("outliers") == 0)
    return (
        joined.withColumn("outliers", outliers).withColumn("kept", kept).drop("limits")
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, unchanged and with all their columns.

    Only the texts that a bitmap of the rejected ones does not clear are joined with that list.
    """
    keys = ["doc_id", *_GROUP_KEYS, "digest"]
    rejected = (
        evaluate_quality(docs, rules).filter(~col("kept")).select(keys).distinct()
    )
    rejected = materialize(rejected, new_work_folder(docs.sparkSession, "rejected"))
    digest = text_digest(to_valid_utf8()).alias("digest")
    keyed = docs.select(struct("*").alias("row"), "doc_id", *_group_columns(), digest)
    cleared, suspects = prefilter_by_keys(keyed, rejected, keys)
    kept = lookup_join(
        suspects, rejected, dict(zip(keys, keys)), "left_anti", nulls_match=True
    )
    return cleared.union(kept).select("row.*")


def text_counts(text: Column) -> Column:
    """A struct of the ``COUNTS`` of a text.

    They are its words, the code points in them, its symbols, its lines with a word, those of them
    that equal an earlier one, and the words inside a three-word window that occurs more than once.
    """

    def counts(words: Column, lines: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            size(lines),
            _count_duplicates(lines),
            _let(_word_trigrams(words), _count_repeated_words),
        )
        return struct(
            *(value.cast("long").alias(name) for name, value in zip(COUNTS, values))
        )

    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return _let(
        all_words, lambda words: _let(all_lines, lambda lines: counts(words, lines))
    )


def build_signal_sketches(measured: DataFrame) -> DataFrame:
    """The sketch of each signal per language and source, over what passes the base rules."""
    passed = measured.filter(~col("base_failed"))
    values = passed.select(*_GROUP_KEYS, explode(_signals()).alias("signal", "value"))
    return quantile_sketch.build_sketches(values, [*_GROUP_KEYS, "signal"], "value")


def compute_group_limits(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per language and source, ``limits``: a list of ``signal``, ``low`` and ``high``."""
    median = col("median")
    margin = create_map(*(lit(x) for pair in rules.margins.items() for x in pair))
    spread = least(median - col("lower"), col("upper") - median)
    width = greatest(rules.reach * spread, margin[col("signal")])
    limit = struct(
        "signal", (median - width).alias("low"), (median + width).alias("high")
    )

    def of_scope(scope: list[str]) -> DataFrame:
        keys = [*scope, "signal"]
        shares = {"lower": 0.25, "median": 0.5, "upper": 0.75}
        found = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge(sketches, keys), keys, shares
        )
        enough = col("count") >= (rules.min_group if scope else 0)
        return found.select(*keys, when(enough, limit).alias(f"limit_{len(scope)}"))

    scopes = of_scope(_GROUP_KEYS)
    for scope in (["lang"], []):
        keys = [*scope, "signal"]
        scopes = lookup_join(
            scopes, of_scope(scope), dict(zip(keys, keys)), nulls_match=True
        )
    narrowest = coalesce("limit_2", "limit_1", "limit_0")
    return scopes.groupBy(_GROUP_KEYS).agg(
        sort_array(collect_list(narrowest)).alias("limits")
    )


def _group_columns() -> list[Column]:
    return [col(name).cast("string") for name in _GROUP_KEYS]


def _signals() -> Column:
    def ratio(part: str, whole: str) -> Column:
        return col(part) / greatest(col(whole), lit(1))

    signals = {
        "word_length": ratio("word_chars", "n_words"),
        "symbol_share": ratio("n_symbols", "word_chars"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "repeat_share": ratio("n_repeat_words", "n_words"),
    }
    return create_map(
        *(part for name, value in signals.items() for part in (lit(name), value))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Catalyst may copy a mere alias into every lambda."""
    return transform(array(value), body)[0]


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _word_trigrams(words: Column) -> Column:
    thirds = F.slice(words, 3, size(words))
    return transform(
        thirds, lambda third, i: concat_ws(" ", words[i], words[i + 1], third)
    )


def _count_repeated_words(windows: Column) -> Column:
    """Sorting brings equal windows together; most texts have none and skip it."""

    def covered(ordered: Column) -> Column:
        def has_twin(one: Column, i: Column) -> Column:
            return one.window.isin(
                get(ordered, i - 1).window, get(ordered, i + 1).window
            )

        places = transform(
            F.filter(ordered, has_twin).at, lambda at: array(at, at + 1, at + 2)
        )
        return size(array_distinct(flatten(places)))

    placed = transform(
        windows, lambda one, at: struct(one.alias("window"), at.alias("at"))
    )
    return when(_count_duplicates(windows) == 0, 0).otherwise(
        _let(sort_array(placed), covered)
    )
