"""Evaluate model predictions against actual tips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, desc, explode, lit, row_number

from tripyard.functions.quoting import text
from tripyard.operators.frames import create_literal_df
from tripyard.operators.joins import lookup_join
from tripyard.operators.profile import aggregate_to_rows
from tripyard.tips.features import EVAL, FEATURES, LABEL, SPLIT, TRAIN
from tripyard.tips.model import PREDICTION, VERSION, LinearModel, ModelVersions

ROW_SET = "row_set"
ALL_ROWS = "all"

_ERROR = f"({LABEL} - {PREDICTION})"
# Metrics are null when undefined: on empty input, or when the label has zero variance.
_METRICS = {
    "row_count": f"count({LABEL})",
    "mae": f"avg(abs({_ERROR}))",
    "mse": f"avg({_ERROR} * {_ERROR})",
    "rmse": f"sqrt(avg({_ERROR} * {_ERROR}))",
    "r2": f"1 - try_divide(avg({_ERROR} * {_ERROR}), var_pop({LABEL}))",
    "explained_variance": f"1 - try_divide(var_pop({_ERROR}), var_pop({LABEL}))",
}


def metrics(predictions_df: DataFrame, groups_df: DataFrame | None = None) -> DataFrame:
    """Compute regression metrics, either overall or for each group in ``groups_df``."""
    group_keys = []
    if groups_df is not None:
        # Add a null-label row per group so that groups with no trips are still reported.
        group_keys = groups_df.columns
        predictions_df = predictions_df.unionByName(groups_df, allowMissingColumns=True)
    return predictions_df.groupBy(*group_keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in _METRICS.items())
    )


def expand_row_sets(split_df: DataFrame) -> DataFrame:
    """Emit each row twice, with ``row_set`` set to its split and to ``all``."""
    return split_df.withColumn(ROW_SET, explode(array(SPLIT, lit(ALL_ROWS))))


def metrics_by_row_set(predictions_df: DataFrame) -> DataFrame:
    """Compute metrics for the training set, the evaluation set and all rows in a single pass."""
    row_sets = [(TRAIN,), (EVAL,), (ALL_ROWS,)]
    groups_df = create_literal_df(
        predictions_df.sparkSession, row_sets, f"{ROW_SET} string"
    )
    return metrics(expand_row_sets(predictions_df), groups_df)


def compare_versions(versions: ModelVersions, df: DataFrame) -> DataFrame:
    """Evaluate every model version on the same labelled data in a single pass.

    ``is_best`` marks the lowest mean squared error, with ties broken by highest version.
    """
    groups_df = create_literal_df(
        df.sparkSession, zip(versions.numbers), f"{VERSION} bigint"
    )
    # All versions have the same row count, so the window is one partition with a row per version.
    rank_window = Window.partitionBy("row_count").orderBy("mse", desc(VERSION))
    is_best = (row_number().over(rank_window) == 1) & col("mse").isNotNull()
    return metrics(versions.predict_with_each(df), groups_df).withColumn(
        "is_best", is_best
    )


def errors_by_pickup_zone(predictions_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Compute the mean tip, mean prediction and mean absolute error per pickup zone ID."""
    errors_df = predictions_df.groupBy(
        col("pulocationid").cast("bigint").alias("pulocationid")
    ).agg(
        count("*").alias("trips"),
        avg(LABEL).alias("mean_tip"),
        avg(PREDICTION).alias("mean_predicted"),
        F.expr(_METRICS["mae"]).alias("mae"),
    )
    zone_names_df = zones_df.selectExpr(
        "locationid", "borough AS pickup_borough", "zone AS pickup_zone"
    )
    return lookup_join(errors_df, zone_names_df, {"pulocationid": "locationid"}).select(
        "pulocationid", "pickup_borough", "pickup_zone", *errors_df.columns[1:]
    )


def feature_importance(model: LinearModel, df: DataFrame) -> DataFrame:
    """Summarize each feature's contribution to the model's predictions on ``df``, in dollars.

    The signed mean is 0 on the training data, so a value far from 0 indicates feature drift.
    """
    agg_templates = {
        "mean_abs_contribution": "avg(abs({}_contribution))",
        "max_abs_contribution": "max(abs({}_contribution))",
        "mean_contribution": "avg({}_contribution)",
    }
    row_exprs = [
        {
            "feature": text(feature),
            **{name: sql.format(feature) for name, sql in agg_templates.items()},
        }
        for feature in FEATURES
    ]
    return aggregate_to_rows(model.contributions(df), row_exprs)
