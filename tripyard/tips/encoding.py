"""Feature preprocessing: standardize numeric features and index categories for one-hot encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tripyard.functions.quoting import identifier, number, text
from tripyard.operators.frames import create_literal_df
from tripyard.operators.joins import lookup_join
from tripyard.operators.ordering import with_running_total
from tripyard.operators.profile import aggregate_to_rows
from tripyard.tips.features import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from tripyard.warehouse.layer import Layer

_SCALES_SCHEMA = "feature string, mean double, stddev double, value_count bigint, least double, greatest double"


@dataclass(frozen=True)
class ScaleStats:
    """A column's mean and sample standard deviation, each 0 when undefined.

    Also holds the non-null count and the min and max, which are None if there are no values.
    """

    mean: float
    stddev: float
    value_count: int
    least: float | None
    greatest: float | None

    def standardized(self, expr: str) -> str:
        """Return SQL for the z-score of ``expr``, which is 0 for nulls or zero variance."""
        if not self.stddev:
            return "0D"
        return f"coalesce(({expr} - {number(self.mean)}) / {number(self.stddev)}, 0D)"


def compute_scale_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, ScaleStats]:
    """Compute scaling statistics for each column in a single pass."""
    stats_template = "array(avg({0}), stddev_samp({0}), count({0}), min({0}), max({0}))"
    stats_df = df.selectExpr(
        *(stats_template.format(f"double({identifier(name)})") for name in columns)
    )
    return {
        name: ScaleStats(mean or 0.0, stddev or 0.0, int(count), *min_max)
        for name, (mean, stddev, count, *min_max) in zip(
            columns, stats_df.collect()[0], strict=True
        )
    }


@dataclass(frozen=True)
class Encoder:
    """A fitted encoder. ``slots`` indexes each ``feature`` and ``category``, including null."""

    scales: Mapping[str, ScaleStats]
    slots: DataFrame

    @classmethod
    def fit(cls, df: DataFrame) -> Encoder:
        """Compute scaling statistics and index each feature's categories from 0 in sorted order."""
        categories_df = (
            df.select(*CATEGORICAL_FEATURES)
            .unpivot([], None, "feature", "category")
            .distinct()
        )
        indexed_df = with_running_total(
            categories_df, ["feature", "category"], "position"
        )
        offsets_df = indexed_df.groupBy("feature").agg(F.min("position").alias("first"))
        # Safe to broadcast: ``offsets_df`` has one row per feature.
        slots_df = indexed_df.join(broadcast(offsets_df), "feature").selectExpr(
            "feature", "category", "int(position - first) AS slot"
        )
        return cls(compute_scale_stats(df, NUMERIC_FEATURES), slots_df)

    def store(self, layer: Layer, name: str) -> None:
        """Save the encoder, overwriting the ``<name>_scales`` and ``<name>_slots`` tables."""
        scale_rows = [
            (feature, *astuple(stats)) for feature, stats in self.scales.items()
        ]
        layer.replace_table(
            f"{name}_scales", create_literal_df(layer.spark, scale_rows, _SCALES_SCHEMA)
        )
        layer.replace_table(f"{name}_slots", self.slots)

    @classmethod
    def load(cls, layer: Layer, name: str) -> Encoder:
        """Load an encoder saved by :meth:`store` to encode new data consistently."""
        scale_rows = layer.read(f"{name}_scales").collect()
        return cls(
            {row.feature: ScaleStats(*row[1:]) for row in scale_rows},
            layer.read(f"{name}_slots"),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``<numeric>_z`` and ``<categorical>_slot``. Unseen categories get a null slot."""
        encoded_df = df.selectExpr(
            "*",
            *(
                f"{self.scales[name].standardized(name)} AS {name}_z"
                for name in NUMERIC_FEATURES
            ),
        )
        for name in CATEGORICAL_FEATURES:
            feature_slots_df = self.slots.filter(col("feature") == name)
            lookup_df = feature_slots_df.selectExpr("category", f"slot AS {name}_slot")
            encoded_df = lookup_join(
                encoded_df, lookup_df, {name: "category"}, nulls_match=True
            )
        return encoded_df


def feature_info(df: DataFrame) -> DataFrame:
    """Return one row per feature with its kind (numeric or categorical) and summary statistics."""

    def build_stat_exprs(name: str) -> dict[str, str]:
        is_numeric = name in NUMERIC_FEATURES
        numeric_expr = f"double({name if is_numeric else 'NULL'})"
        return {
            "feature": text(name),
            "kind": text("numeric" if is_numeric else "categorical"),
            "min_value": f"min({numeric_expr})",
            "max_value": f"max({numeric_expr})",
            "mean_value": f"avg({numeric_expr})",
            "stddev_value": f"stddev_samp({numeric_expr})",
            "category_count": (
                "bigint(NULL)" if is_numeric else f"count(DISTINCT {name})"
            ),
            "null_count": f"count_if({name} IS NULL)",
        }

    return aggregate_to_rows(df, [build_stat_exprs(name) for name in FEATURES])
