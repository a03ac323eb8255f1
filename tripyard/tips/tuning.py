"""Hyperparameter search for the tip model's L1 and L2 penalties, scored on the holdout set."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame

from tripyard.operators.frames import create_literal_df
from tripyard.tips.evaluation import ALL_ROWS, ROW_SET, expand_row_sets, metrics
from tripyard.tips.features import EVAL, training_rows
from tripyard.tips.model import VERSION, LinearModel, ModelVersions
from tripyard.tips.moments import gathered_moments
from tripyard.tips.training import fit_elastic_net

# Search space: L1 is continuous up to the maximum, and L2 is one of the discrete candidates.
L1_MAX = 20.0
L2_CANDIDATES = (0.0, 0.1, 1.0, 10.0)
_L1_MIN = 1e-4


@dataclass(frozen=True)
class Trial:
    """A model fitted with one penalty pair, and its R-squared on holdout and on all rows."""

    trial_no: int
    l1: float
    l2: float
    eval_r2: float | None
    all_r2: float | None
    model: LinearModel


def generate_penalty_candidates(num_trials: int = 5) -> list[tuple[float, float]]:
    """Return a deterministic list of distinct ``(l1, l2)`` pairs. The first is unregularized.

    L1 values are log-spaced, because an L1 near the tip's standard deviation already shrinks
    every weight to zero.
    """
    if num_trials < 1:
        raise ValueError(f"a search needs at least one trial, not {num_trials}")
    l1_values = np.geomspace(_L1_MIN, L1_MAX, num_trials - 1, endpoint=False)
    return [
        (0.0, 0.0),
        *zip((float(f"{l1:.3g}") for l1 in l1_values), cycle(L2_CANDIDATES)),
    ]


def run_trials(
    split_df: DataFrame, penalties: Sequence[tuple[float, float]]
) -> list[Trial]:
    """Fit a model on the training rows for each penalty pair and evaluate it.

    The input is scanned three times in total, regardless of the number of trials.
    """
    spark = split_df.sparkSession
    with gathered_moments(training_rows(split_df)) as moments:
        fits = fit_elastic_net(moments, penalties)
    models = {
        trial_no: fit.to_model(spark) for trial_no, fit in enumerate(fits, start=1)
    }

    group_keys = [
        (trial_no, row_set) for trial_no in models for row_set in (EVAL, ALL_ROWS)
    ]
    metrics_df = metrics(
        expand_row_sets(ModelVersions.of(models).predict_with_each(split_df)),
        create_literal_df(spark, group_keys, f"{VERSION} bigint, {ROW_SET} string"),
    )
    r2_scores = {(row[VERSION], row[ROW_SET]): row.r2 for row in metrics_df.collect()}
    return [
        Trial(
            trial_no,
            l1,
            l2,
            r2_scores[trial_no, EVAL],
            r2_scores[trial_no, ALL_ROWS],
            models[trial_no],
        )
        for trial_no, (l1, l2) in enumerate(penalties, start=1)
    ]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest holdout R-squared, or the earliest one on a tie."""
    return max(
        trials, key=lambda trial: -math.inf if trial.eval_r2 is None else trial.eval_r2
    )
