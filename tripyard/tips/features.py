"""Feature extraction and train/eval splitting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, pmod, when, xxhash64
from pyspark.sql.types import NumericType, StringType

from tripyard.functions.casts import FLOAT_TYPES, finite, to_integer
from tripyard.functions.payments import CARD_PAYMENT
from tripyard.functions.quoting import identifier
from tripyard.operators.merge import repeat_rows
from tripyard.storage import materialize, new_work_folder

LABEL = "tip_amount"
# Zone IDs and payment type are strings because they are unordered categorical codes.
FEATURE_TABLE_SCHEMA = {
    "passenger_count": "bigint",
    "trip_distance": "double",
    "pulocationid": "string",
    "dolocationid": "string",
    "payment_type": "string",
    "fare_amount": "double",
    "tolls_amount": "double",
    LABEL: "double",
}
FEATURES = tuple(name for name in FEATURE_TABLE_SCHEMA if name != LABEL)
CATEGORICAL_FEATURES = tuple(
    name for name in FEATURES if FEATURE_TABLE_SCHEMA[name] == "string"
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)

SPLIT = "data_split"
TRAIN, EVAL = "train", "eval"
_SPLIT_BUCKETS = 10_000
INTERCEPT = "intercept"


@dataclass(frozen=True)
class ModelSpec:
    """A model's label column and its numeric and categorical feature columns."""

    label: str
    numbers: tuple[str, ...]
    categories: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, label: str) -> ModelSpec:
        """Infer a spec from the schema. Non-label columns are features; strings are categorical."""
        numeric_cols, string_cols = (
            tuple(
                field.name
                for field in df.schema
                if isinstance(field.dataType, data_type)
            )
            for data_type in (NumericType, StringType)
        )
        if label not in numeric_cols:
            raise ValueError(
                f"the label must be one of the numeric columns {numeric_cols}"
            )
        if unsupported_cols := set(df.columns) - {*numeric_cols, *string_cols}:
            raise ValueError(
                f"features must be numbers or texts, unlike {sorted(unsupported_cols)}"
            )
        if reserved_cols := {INTERCEPT, SPLIT} & set(df.columns):
            raise ValueError(f"no feature can be called {sorted(reserved_cols)}")
        return cls(
            label, tuple(name for name in numeric_cols if name != label), string_cols
        )

    @property
    def features(self) -> list[str]:
        """All feature names, sorted."""
        return sorted((*self.numbers, *self.categories))

    @property
    def prediction(self) -> str:
        """The name of the prediction column."""
        return f"predicted_{self.label}"

    def usable_rows(self, df: DataFrame) -> DataFrame:
        """Replace NaN and infinite values with null, then drop rows with a null label."""
        float_cols = (name for name, sql_type in df.dtypes if sql_type in FLOAT_TYPES)
        cleaned_df = df.withColumns(
            {name: F.expr(finite(identifier(name))) for name in float_cols}
        )
        return cleaned_df.filter(f"{identifier(self.label)} IS NOT NULL")


TIP_MODEL_SPEC = ModelSpec(LABEL, NUMERIC_FEATURES, CATEGORICAL_FEATURES)


def extract_features(trips_df: DataFrame) -> DataFrame:
    """Select features and label for trips with a finite, nonzero fare, nulling NaN and infinity."""
    source_types = {name.lower(): sql_type for name, sql_type in trips_df.dtypes}
    select_exprs = []
    for name, sql_type in FEATURE_TABLE_SCHEMA.items():
        expr = (
            finite(name)
            if sql_type == "double"
            else to_integer(name, source_types[name])
        )
        select_exprs.append(f"CAST({expr} AS {sql_type}) AS {name}")
    return trips_df.filter(
        f"fare_amount != 0 AND {finite('fare_amount')} IS NOT NULL"
    ).selectExpr(*select_exprs)


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null tip amount."""
    return df.filter(col(LABEL).isNotNull())


def filter_card_payments(df: DataFrame) -> DataFrame:
    """Keep card payments, the only payment type for which the meter records tips reliably."""
    return df.filter(col("payment_type") == str(CARD_PAYMENT))


def with_hash_split(df: DataFrame, eval_fraction: float = 0.2) -> DataFrame:
    """Add ``data_split``: ``eval`` for about ``eval_fraction`` of the rows, otherwise ``train``.

    Rows are assigned by a hash of their values, so duplicates never leak across splits, and
    assignments are stable across repartitioning, reruns and newly added data.
    """
    bucket = pmod(xxhash64(*FEATURE_TABLE_SCHEMA), _SPLIT_BUCKETS)
    is_eval = bucket < eval_fraction * _SPLIT_BUCKETS
    return df.withColumn(SPLIT, when(is_eval, EVAL).otherwise(TRAIN))


def with_holdout_split(df: DataFrame, eval_fraction: float = 0.2) -> DataFrame:
    """Add ``data_split``, holding out ``eval_fraction`` even when rows are heavily duplicated.

    Of ``n`` identical rows, ``floor(eval_fraction * n + u)`` are held out, where ``u`` is the row
    hash scaled to [0, 1). The split is deterministic and independent of partitioning. The result
    is materialized because training reads it several times.
    """
    columns = [identifier(name) for name in df.columns]
    rounding_offset = pmod(xxhash64(*columns), _SPLIT_BUCKETS) / _SPLIT_BUCKETS
    counts_df = df.groupBy(*columns).agg(count("*").alias("_all"))
    split_counts_df = counts_df.withColumn(
        "_out", floor(eval_fraction * col("_all") + rounding_offset)
    ).selectExpr(
        *columns,
        f"stack(2, '{TRAIN}', _all - _out, '{EVAL}', _out) AS ({SPLIT}, _copies)",
    )
    return materialize(
        repeat_rows(split_counts_df, "_copies"),
        new_work_folder(df.sparkSession, "hold-out"),
    )


def training_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return split_df.filter(col(SPLIT) == TRAIN)
