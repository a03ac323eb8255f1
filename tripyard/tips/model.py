"""Inference for linear models stored as tables of terms.

Each term has a ``feature``, a ``category``, a ``weight`` and the ``train_mean`` of its value. The
value is 1 for the intercept, the feature value for a numeric term (nulls are imputed with the
training mean), and a 0/1 indicator for a categorical term. A prediction is the weighted sum of
these values, computed with column expressions and one lookup join per categorical feature.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from tripyard.functions.quoting import identifier, number, text
from tripyard.operators.frames import union_all
from tripyard.operators.joins import lookup_join
from tripyard.operators.profile import aggregate_to_rows
from tripyard.tips.features import INTERCEPT, TIP_MODEL_SPEC, ModelSpec

PREDICTION = TIP_MODEL_SPEC.prediction
VERSION = "model_version"
# Schema of the trained terms. ``train_rows`` counts the rows that had a value for the term. Only
# numeric terms have a stddev, min and max. Prediction needs only the first four columns.
TERMS_SCHEMA = (
    "feature string, category string, weight double, train_mean double, train_rows bigint, "
    "train_stddev double, train_min double, train_max double, label string"
)


@dataclass(frozen=True)
class LinearModel:
    """A linear model fully defined by its terms table, including preprocessing."""

    terms: DataFrame
    design: ModelSpec = TIP_MODEL_SPEC

    @classmethod
    def stored(cls, terms_df: DataFrame) -> LinearModel:
        """Load a trained model from its saved terms, inferring the label and features from them."""
        metadata_df = terms_df.selectExpr(
            "feature", "train_stddev IS NOT NULL AS is_number", "label"
        )
        metadata_rows = sorted(metadata_df.distinct().collect())
        feature_rows = [row for row in metadata_rows if row.feature != INTERCEPT]
        numeric_cols = tuple(row.feature for row in feature_rows if row.is_number)
        categorical_cols = tuple(
            row.feature for row in feature_rows if not row.is_number
        )
        return cls(
            terms_df, ModelSpec(metadata_rows[0].label, numeric_cols, categorical_cols)
        )

    def predict(self, df: DataFrame, output_col: str | None = None) -> DataFrame:
        """Add an unclipped prediction column. Unseen categories have zero weight."""
        prediction = _prediction_column(self.design).alias(
            output_col or self.design.prediction
        )
        return self._with_weights(df).select(*map(identifier, df.columns), prediction)

    def contributions(self, df: DataFrame) -> DataFrame:
        """Add the prediction, its ``baseline`` and a ``<feature>_contribution`` per feature.

        For a linear model with independent features, a feature's Shapley value is its weighted
        value minus the training mean of that weighted value (Lundberg and Lee, 2017). The baseline
        and contributions sum to the prediction.
        """
        return self._with_weights(df).select(
            *map(identifier, df.columns),
            _prediction_column(self.design).alias(self.design.prediction),
            col("_baseline").alias("baseline"),
            *(
                F.expr(f"{expr} - {_usual(name)}").alias(f"{name}_contribution")
                for name, expr in _feature_contribution_exprs(self.design).items()
            ),
        )

    def explain(self, df: DataFrame, top: int = 3) -> DataFrame:
        """Add the prediction, its ``baseline`` and its ``top`` most influential features.

        ``feature_<n>`` and ``contribution_<n>`` are ranked by descending absolute contribution,
        with ties broken by name. ``other_contribution`` is the sum of the remaining contributions.
        """
        contribution_cols = {
            name: identifier(f"{name}_contribution") for name in self.design.features
        }
        if not 1 <= top <= len(contribution_cols):
            raise ValueError(
                f"top must be from 1 to {len(contribution_cols)}, not {top}"
            )
        structs_sql = ", ".join(
            f"struct(-abs({column}) AS rank, {text(name)} AS feature, {column} AS contribution)"
            for name, column in contribution_cols.items()
        )
        sort_expr = f"sort_array(array({structs_sql})) AS _ranked"
        ranked_df = self.contributions(df).selectExpr("*", sort_expr)
        top_exprs = [
            f"_ranked[{i}].{field} AS {field}_{i + 1}"
            for i in range(top)
            for field in ("feature", "contribution")
        ]
        remaining_exprs = [
            "0D",
            *(f"_ranked[{i}].contribution" for i in range(top, len(contribution_cols))),
        ]
        return ranked_df.selectExpr(
            *map(identifier, [*df.columns, self.design.prediction, "baseline"]),
            *top_exprs,
            f"{' + '.join(remaining_exprs)} AS other_contribution",
        )

    def feature_info(self) -> DataFrame:
        """Return training statistics for each feature, using only the terms table."""
        train_count_expr = f"max(if(feature = {text(INTERCEPT)}, train_rows, NULL))"

        def build_stat_exprs(name: str) -> dict[str, str]:
            is_numeric = name in self.design.numbers
            feature_filter = f"feature = {text(name)} AND category IS NOT NULL"
            observed_filter = f"{feature_filter} AND train_rows > 0"
            return {
                "feature": text(name),
                "kind": text("numeric" if is_numeric else "categorical"),
                "min_value": f"max(if({observed_filter}, train_min, NULL))",
                "max_value": f"max(if({observed_filter}, train_max, NULL))",
                "mean_value": f"max(if({observed_filter} AND {is_numeric}, train_mean, NULL))",
                "stddev_value": f"max(if({feature_filter} AND train_rows > 1, train_stddev, NULL))",
                "category_count": (
                    "bigint(NULL)" if is_numeric else f"count_if({observed_filter})"
                ),
                "null_count": f"{train_count_expr} - sum(if({feature_filter}, train_rows, 0))",
                "training_rows": train_count_expr,
            }

        return aggregate_to_rows(
            self.terms, [build_stat_exprs(name) for name in self.design.features]
        )

    @cached_property
    def _constant_values(self) -> list[str]:
        constant_exprs = _model_constant_exprs(self.design)
        values = self.terms.selectExpr(*constant_exprs.values()).collect()[0]
        if None in values:
            raise ValueError("the model has no terms")
        named_values = zip(constant_exprs, values, strict=True)
        return [f"{number(value)} AS {name}" for name, value in named_values]

    def _with_weights(self, df: DataFrame) -> DataFrame:
        weighted_df = _with_category_weights(df, self.terms, self.design)
        return weighted_df.selectExpr("*", *self._constant_values)


@dataclass(frozen=True)
class ModelVersions:
    """Multiple tip models in one terms table, keyed by ``model_version``."""

    terms: DataFrame

    @classmethod
    def of(cls, models: Mapping[int, LinearModel]) -> ModelVersions:
        """Union the models' terms, tagging each with its version number."""
        return cls(
            union_all(
                model.terms.selectExpr(f"{version:d}L AS {VERSION}", "*")
                for version, model in models.items()
            )
        )

    @cached_property
    def numbers(self) -> list[int]:
        """The available version numbers, in ascending order."""
        return sorted(
            version for (version,) in self.terms.select(VERSION).distinct().collect()
        )

    def latest(self) -> LinearModel:
        """Return the model with the highest version."""
        if not self.numbers:
            raise LookupError("there is no model version")
        return LinearModel(
            self.terms.filter(col(VERSION) == self.numbers[-1]).drop(VERSION)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Score each row with its ``model_version``. Unknown versions yield a null prediction."""
        constants_df = self.terms.groupBy(VERSION).agg(
            *(
                F.expr(f"{expr} AS {name}")
                for name, expr in _model_constant_exprs(TIP_MODEL_SPEC).items()
            )
        )
        weighted_df = _with_category_weights(
            df, self.terms, TIP_MODEL_SPEC, also_on=[VERSION]
        )
        return lookup_join(weighted_df, constants_df, {VERSION: VERSION}).select(
            *df.columns, _prediction_column(TIP_MODEL_SPEC).alias(PREDICTION)
        )

    def predict_with_each(self, df: DataFrame) -> DataFrame:
        """Score with every version in a single pass, returning each input row once per version."""
        versions = lit(self.numbers).cast("array<bigint>")
        return self.predict(df.withColumn(VERSION, explode(versions)))


def _weight(feature: str) -> str:
    return identifier(f"_{feature}_weight")


def _usual(feature: str) -> str:
    return identifier(f"_{feature}_usual")


def _model_constant_exprs(design: ModelSpec) -> dict[str, str]:
    """Return SQL aggregates over the terms table that compute the per-model constants."""

    def sum_for_feature(feature: str, value_expr: str) -> str:
        return f"sum(if(feature = {text(feature)}, {value_expr}, 0D))"

    return {
        **{
            _weight(name): sum_for_feature(name, "weight")
            for name in (INTERCEPT, *design.numbers)
        },
        **{
            _usual(name): sum_for_feature(name, "weight * train_mean")
            for name in design.features
        },
        "_baseline": "sum(weight * train_mean)",
    }


def _feature_contribution_exprs(design: ModelSpec) -> dict[str, str]:
    """Return SQL for each feature's uncentred contribution to the prediction."""
    return {
        name: (
            f"coalesce({identifier(name)} * {_weight(name)}, {_usual(name)})"
            if name in design.numbers
            else f"coalesce({_weight(name)}, 0D)"
        )
        for name in design.features
    }


def _prediction_column(design: ModelSpec) -> Column:
    return F.expr(
        " + ".join([_weight(INTERCEPT), *_feature_contribution_exprs(design).values()])
    )


def _with_category_weights(
    df: DataFrame, terms_df: DataFrame, design: ModelSpec, also_on: Sequence[str] = ()
) -> DataFrame:
    for name in design.categories:
        weights_df = terms_df.filter(f"feature = {text(name)}").selectExpr(
            *also_on, "category", f"weight AS {_weight(name)}"
        )
        join_keys = {name: "category", **{column: column for column in also_on}}
        df = lookup_join(df, weights_df, join_keys, nulls_match=True)
    return df
