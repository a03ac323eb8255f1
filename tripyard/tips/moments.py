"""Aggregate training data into sufficient statistics for linear regression.

Squared error depends on the data only through the means of the terms, the label and their pairwise
products. Spark computes these in two passes, regardless of row count. Every regularization penalty,
tuning trial and descent step then uses these statistics without rescanning the data.

The terms are the standardized numeric features, followed by one 0/1 indicator per category. Only
the indicator co-occurrence counts can grow larger than the model. The most frequent pairs are
collected to the driver; the rest, the *tail*, stay distributed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate, combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripyard.functions.quoting import identifier, number
from tripyard.operators.frames import create_literal_df
from tripyard.operators.joins import lookup_join
from tripyard.storage import materialize, temporary_folder
from tripyard.tips.encoding import ScaleStats, compute_scale_stats
from tripyard.tips.features import TIP_MODEL_SPEC, ModelSpec

# Maximum pairs collected to the driver. Affects the number of Spark jobs per fit, not the result.
COLLECTED_PAIRS = 1_000_000

# Key of the constant indicator shared by every row, which holds the global sums.
_ALL_ROWS_KEY = "all"


class Term(NamedTuple):
    """A numeric feature (category ``''``) or one value of a categorical feature, including null."""

    feature: str
    category: str | None


@dataclass(frozen=True)
class Moments:
    """First and second moments of the training data. Each array has one entry per term."""

    design: ModelSpec
    row_count: int
    terms: Sequence[Term]
    scales: Mapping[str, ScaleStats]
    label_mean: float
    label_variance: float
    means: np.ndarray
    mean_squares: np.ndarray
    label_covariances: np.ndarray
    # The term covariance matrix is never materialized. It is the sum of a driver-side part, which
    # multiplies one vector, and the tail, which multiplies a batch of row vectors in one Spark job.
    collected_times: Callable[[np.ndarray], np.ndarray]
    tail_times: Callable[[np.ndarray], np.ndarray]

    def covariances_times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the full covariance matrix by a weight vector."""
        return self.collected_times(weights) + self.tail_times(weights[None])[0]

    def best_intercept(self, weights: np.ndarray) -> float:
        """Return the intercept that makes the mean prediction equal the label mean."""
        return float(self.label_mean - self.means @ weights)

    def mse(self, weights: np.ndarray, intercept: float) -> float | None:
        """Return the model's mean squared error, or None if there are no rows."""
        if not self.row_count:
            return None
        explained_variance = weights @ (
            2 * self.label_covariances - self.covariances_times(weights)
        )
        bias = intercept - self.best_intercept(weights)
        return max(float(self.label_variance - explained_variance), 0.0) + bias**2


@contextmanager
def gathered_moments(
    rows: DataFrame, design: ModelSpec = TIP_MODEL_SPEC
) -> Iterator[Moments]:
    """Yield the moments of labelled rows. The files backing the tail are deleted on exit."""
    scales = compute_scale_stats(rows, (*design.numbers, design.label))
    label_stats = scales.pop(design.label)
    with temporary_folder(rows.sparkSession, "moments") as temp_dir:
        sums_df = materialize(
            _sums_per_indicator_pair(rows, design, scales, label_stats), temp_dir
        )
        yield _build_moments(sums_df, design, scales, label_stats)


def _sums_per_indicator_pair(
    rows: DataFrame,
    design: ModelSpec,
    scales: Mapping[str, ScaleStats],
    label: ScaleStats,
) -> DataFrame:
    """Compute ``row_count`` for each co-occurring indicator pair (``term``, ``other``).

    Diagonal entries (``term = other``) also hold the ``sums`` of the centred measures, with the
    label last. The all-rows entry additionally holds the sums of their pairwise ``products``.
    """
    centred_exprs = [
        scales[name].standardized(identifier(name)) for name in design.numbers
    ]
    centred_exprs.append(f"{identifier(design.label)} - {number(label.mean)}")
    measures = {f"measure_{i}": expr for i, expr in enumerate(centred_exprs)}
    group_keys = {
        f"key_{i}": f"concat_ws('=', '{i}', {identifier(name)})"
        for i, name in enumerate(design.categories)
    }
    products = {
        f"{a}_{b}": f"{a} * {b}" for a, b in combinations_with_replacement(measures, 2)
    }
    group_sums_df = (
        rows.selectExpr(
            *(f"{expr} AS {name}" for name, expr in (group_keys | measures).items())
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS row_count"),
            *(
                F.expr(f"sum({products.get(name, name)}) AS {name}")
                for name in measures | products
            ),
        )
    )
    key_pairs = [
        (f"'{_ALL_ROWS_KEY}'",) * 2,
        *combinations_with_replacement(group_keys, 2),
    ]
    structs_sql = ", ".join(
        f"struct({term} AS term, {other} AS other)" for term, other in key_pairs
    )

    def build_sums_expr(columns: Sequence[str]) -> str:
        return f"array({', '.join(f'coalesce(sum({name}), 0)' for name in columns)})"

    return (
        group_sums_df.selectExpr("*", f"inline(array({structs_sql}))")
        .groupBy("term", "other")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr(f"if(term = other, {build_sums_expr(measures)}, NULL) AS sums"),
            F.expr(
                f"if(term = '{_ALL_ROWS_KEY}', {build_sums_expr(products)}, NULL) AS products"
            ),
        )
    )


def _build_moments(
    sums_df: DataFrame,
    design: ModelSpec,
    scales: Mapping[str, ScaleStats],
    label: ScaleStats,
) -> Moments:
    numeric_count = len(design.numbers)
    diagonal_pdf = (
        sums_df.where("term = other")
        .drop("other")
        .toArrow()
        .to_pandas()
        .set_index("term")
    )
    totals_pdf = diagonal_pdf[diagonal_pdf.index == _ALL_ROWS_KEY]
    diagonal_pdf = diagonal_pdf[diagonal_pdf.index != _ALL_ROWS_KEY]
    diagonal_pdf = diagonal_pdf.sort_index()
    row_count = int(totals_pdf["row_count"].sum())
    divisor = max(row_count, 1)
    frequencies = diagonal_pdf["row_count"].to_numpy() / divisor
    # The measures are centred, so these are their covariances with each indicator and each other.
    indicator_cov = (
        np.reshape(diagonal_pdf["sums"].tolist(), (-1, numeric_count + 1)) / divisor
    )
    measure_cov = np.zeros((numeric_count + 1, numeric_count + 1))
    upper_indices = np.triu_indices(numeric_count + 1)
    measure_cov[upper_indices] = measure_cov.T[upper_indices] = (
        sum(totals_pdf["products"]) / divisor
    )

    pairs_df = sums_df.where("term != other").selectExpr(
        "term",
        "other",
        f"row_count / {divisor}D AS share",
        "int(log2(row_count)) AS magnitude",
    )
    collect_threshold = _find_collect_threshold(pairs_df, len(diagonal_pdf))
    term_keys = pd.Index(
        [*(f"number {name}" for name in design.numbers), *diagonal_pdf.index]
    )
    pairs_matvec = _build_local_matvec(
        pairs_df.where(col("magnitude") > collect_threshold), term_keys
    )
    tail_df = pairs_df.where(col("magnitude") <= collect_threshold)

    def local_matvec(weights: np.ndarray) -> np.ndarray:
        numeric_weights, indicator_weights = np.split(weights, [numeric_count])
        numeric_result = (
            measure_cov[:-1, :-1] @ numeric_weights
            + indicator_cov[:, :-1].T @ indicator_weights
        )
        centred_weights = indicator_weights - frequencies @ indicator_weights
        indicator_result = (
            indicator_cov[:, :-1] @ numeric_weights + frequencies * centred_weights
        )
        return np.concatenate([numeric_result, indicator_result]) + pairs_matvec(
            weights
        )

    return Moments(
        design=design,
        row_count=row_count,
        terms=[Term(name, "") for name in design.numbers]
        + _parse_terms(diagonal_pdf.index, design),
        scales=scales,
        label_mean=label.mean,
        label_variance=float(measure_cov[-1, -1]),
        means=np.concatenate([np.zeros(numeric_count), frequencies]),
        mean_squares=np.concatenate([measure_cov.diagonal()[:-1], frequencies]),
        label_covariances=np.concatenate([measure_cov[:-1, -1], indicator_cov[:, -1]]),
        collected_times=local_matvec,
        tail_times=(
            np.zeros_like
            if collect_threshold < 0
            else _build_distributed_matvec(tail_df, term_keys)
        ),
    )


def _parse_terms(term_keys: pd.Index, design: ModelSpec) -> list[Term]:
    return [
        Term(design.categories[int(feature_index)], category if separator else None)
        for feature_index, separator, category in (
            key.partition("=") for key in term_keys
        )
    ]


def _find_collect_threshold(pairs_df: DataFrame, indicator_count: int) -> int:
    """Return the magnitude above which pairs fit within ``COLLECTED_PAIRS``, or -1 if all fit."""
    if indicator_count**2 / 2 <= COLLECTED_PAIRS:
        return -1
    histogram = dict(
        sorted(pairs_df.groupBy("magnitude").count().collect(), reverse=True)
    )
    cumulative_counts = zip(histogram, accumulate(histogram.values()), strict=True)
    return next(
        (
            magnitude
            for magnitude, total in cumulative_counts
            if total > COLLECTED_PAIRS
        ),
        -1,
    )


def _build_local_matvec(
    pairs_df: DataFrame, term_keys: pd.Index
) -> Callable[[np.ndarray], np.ndarray]:
    pairs_pdf = pairs_df.toArrow().to_pandas().sort_values(["term", "other"])
    term_indices = term_keys.get_indexer(pairs_pdf["term"])
    other_indices = term_keys.get_indexer(pairs_pdf["other"])
    row_indices = np.concatenate([term_indices, other_indices])
    col_indices = np.concatenate([other_indices, term_indices])
    frequencies = np.tile(pairs_pdf["share"].to_numpy(float), 2)
    return lambda weights: np.bincount(
        row_indices, frequencies * weights[col_indices], len(term_keys)
    )


def _build_distributed_matvec(
    pairs_df: DataFrame, term_keys: pd.Index
) -> Callable[[np.ndarray], np.ndarray]:
    symmetric_df = pairs_df.selectExpr(
        "stack(2, term, other, other, term) AS (target, source)", "share"
    )

    def matvec(vectors: np.ndarray) -> np.ndarray:
        weight_rows = zip(term_keys, vectors.T.tolist(), strict=True)
        weights_df = create_literal_df(
            pairs_df.sparkSession, weight_rows, "term string, weights array<double>"
        )
        weighted_df = lookup_join(
            symmetric_df, weights_df, {"source": "term"}, how="inner"
        )
        sum_exprs = (F.expr(f"sum(share * weights[{i}])") for i in range(len(vectors)))
        result_pdf = weighted_df.groupBy("target").agg(*sum_exprs).toArrow().to_pandas()
        return (
            result_pdf.set_index("target")
            .reindex(term_keys, fill_value=0.0)
            .to_numpy()
            .T
        )

    return matvec
