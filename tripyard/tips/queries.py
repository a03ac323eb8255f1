"""Tip model jobs that run on the yellow trips, models and requests in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripyard.operators.frames import create_literal_df, union_all
from tripyard.session import run_concurrently
from tripyard.sources.datasets import read_table, read_zones
from tripyard.storage import new_work_folder
from tripyard.tips import evaluation, release, tuning
from tripyard.tips.encoding import Encoder, feature_info
from tripyard.tips.features import (
    extract_features,
    filter_labelled,
    filter_card_payments,
    training_rows,
    with_holdout_split,
    with_hash_split,
)
from tripyard.tips.model import VERSION, LinearModel, ModelVersions
from tripyard.tips.moments import Term, gathered_moments
from tripyard.tips.registry import ModelRegistry
from tripyard.tips.serving import (
    score_requests,
    aggregate_daily_serving_metrics,
    deduplicate_requests,
)
from tripyard.tips.training import (
    FitResult,
    run_gradient_descent,
    fit_elastic_net,
    train,
)
from tripyard.warehouse.layer import Layer

MODEL_NAME = "tip_model"


def tip_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed features and tip label of every yellow trip that has a fare."""
    return Layer.private(spark, "tips").replace_table(
        "tip_features", _read_features(spark, data_dir)
    )


def split_train_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled trips deterministically, holding out about 20% for evaluation."""
    return with_hash_split(_read_labelled_features(spark, data_dir))


def tip_feature_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoding and summary statistics of each feature of the labelled trips."""
    return feature_info(_read_labelled_features(spark, data_dir))


def encode_tip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an encoder on the labelled trips, then reload it and encode them."""
    labelled_df = _read_labelled_features(spark, data_dir)
    layer = Layer.private(spark, "tips")
    Encoder.fit(labelled_df).store(layer, "tip_encoding")
    return Encoder.load(layer, "tip_encoding").encode(labelled_df)


def train_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, train and save the model, then reload it and predict."""
    layer = Layer.private(spark, "tips")
    split_df = with_holdout_split(
        filter_labelled(
            layer.replace_table("tip_features", _read_features(spark, data_dir))
        )
    )
    layer.replace_table(MODEL_NAME, train(training_rows(split_df)).terms)
    return LinearModel(layer.read(MODEL_NAME)).predict(split_df)


def evaluate_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all-payment and card-only models; evaluate each on training, holdout and all rows."""
    split_df = with_holdout_split(_read_labelled_features(spark, data_dir))
    dfs_by_segment = {"any": split_df, "card": filter_card_payments(split_df)}

    def evaluate(segment: str) -> DataFrame:
        segment_df = dfs_by_segment[segment]
        metrics_df = evaluation.metrics_by_row_set(
            train(training_rows(segment_df)).predict(segment_df)
        )
        return metrics_df.select(lit(segment).alias("payments"), "*")

    return union_all(
        run_concurrently(spark, evaluate, dfs_by_segment, at_once=len(dfs_by_segment))
    )


def explain_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and explain each prediction with its top three feature contributions."""
    split_df = with_holdout_split(_read_labelled_features(spark, data_dir))
    return train(training_rows(split_df)).explain(split_df)


def tune_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate five L1/L2 penalty pairs, save the best model and return one row per trial."""
    trials = tuning.run_trials(
        with_holdout_split(_read_labelled_features(spark, data_dir)),
        tuning.generate_penalty_candidates(),
    )
    best_trial = tuning.select_best_trial(trials)
    Layer.private(spark, "tips").replace_table(
        f"tuned_{MODEL_NAME}", best_trial.model.terms
    )
    return create_literal_df(
        spark,
        [
            (t.trial_no, t.l1, t.l2, t.eval_r2, t.all_r2, t is best_trial)
            for t in trials
        ],
        "trial_no int, l1 double, l2 double, eval_r2 double, all_r2 double, is_best boolean",
    )


def export_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the all-payment and card-only models, then load the latest and roll back."""
    df = _read_labelled_features(spark, data_dir)
    registry, (full_model, _) = _export_full_and_card_models(df)
    df = full_model.predict(df, "trained_prediction")
    df = registry.load(MODEL_NAME).predict(df, "latest_prediction")
    return registry.load(MODEL_NAME, version=1).predict(df, "rollback_prediction")


def exported_model_feature_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export two model versions and return their feature info, using only the exported files."""
    registry, _ = _export_full_and_card_models(_read_labelled_features(spark, data_dir))
    return union_all(
        registry.load(MODEL_NAME, version)
        .feature_info()
        .selectExpr(f"{version}L AS {VERSION}", "*")
        for version in registry.versions(MODEL_NAME)
    )


def train_chosen_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a ``total_amount`` model on the 2024 trips, then reload it and predict."""
    numeric_cols = [
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tolls_amount",
        "airport_fee",
    ]
    categorical_cols = [
        "vendorid",
        "store_and_fwd_flag",
        "pulocationid",
        "payment_type",
    ]
    trips_df = read_table(spark, data_dir, "yellow_trips_2024").select(
        *numeric_cols,
        *(col(name).cast("string") for name in categorical_cols),
        "total_amount",
    )
    layer = Layer.private(spark, "tips")
    return release.train_and_predict(
        layer, "total_model", trips_df, label="total_amount"
    )


def trips_to_served_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline, from the yellow trips to scoring the logged requests."""
    trips_df, requests_df = (
        read_table(spark, data_dir, n) for n in ("yellow_trips", "tip_requests")
    )
    layer = Layer.private(spark, "tips")
    registry = ModelRegistry(spark, new_work_folder(spark, "exports"))
    return release.train_and_serve_tip_model(
        layer, trips_df, requests_df, registry, MODEL_NAME, version=1
    )


def fit_tip_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 20 gradient descent steps, save the final model and return the loss at each step."""
    with gathered_moments(_read_labelled_features(spark, data_dir)) as moments:
        history = []
        for step_no, fit in enumerate(
            run_gradient_descent(moments, steps=20, rate=0.1)
        ):
            fare_weight = fit.weight_by_term()[Term("fare_amount", "")]
            history.append((step_no, fit.mse, fit.intercept, fare_weight))
    Layer.private(spark, "tips").replace_table(MODEL_NAME, fit.to_model(spark).terms)
    schema = "step_no int, mse double, intercept double, fare_weight double"
    return create_literal_df(spark, history, schema)


def fit_tip_ridge_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge regularization path: every weight at each positive L2 candidate."""
    l2_values = [l2 for l2 in tuning.L2_CANDIDATES if l2]
    with gathered_moments(_read_labelled_features(spark, data_dir)) as moments:
        fits_by_l2 = dict(
            zip(l2_values, fit_elastic_net(moments, [(0.0, l2) for l2 in l2_values]))
        )
    return create_literal_df(
        spark,
        [(l2, *row) for l2, fit in fits_by_l2.items() for row in _get_weight_rows(fit)],
        "l2 double, feature string, category string, weight double",
    )


def select_tip_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all elastic net weights. Uninformative indicators are shrunk to exactly zero."""
    l1, l2 = 0.001, 0.1
    with gathered_moments(_read_labelled_features(spark, data_dir)) as moments:
        (fit,) = fit_elastic_net(moments, [(l1, l2)])
        objective = fit.loss(l1, l2)
    return create_literal_df(
        spark,
        [
            (*term, weight, weight != 0, objective)
            for *term, weight in _get_weight_rows(fit)
        ],
        "feature string, category string, weight double, selected boolean, objective double",
    )


def predict_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip that has a fare, labelled or not, with the latest exported model."""
    return _exported(spark, data_dir).latest().predict(_read_features(spark, data_dir))


def explain_tip_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the latest exported model's predictions with their top three contributions."""
    explained_df = (
        _exported(spark, data_dir)
        .latest()
        .explain(_read_labelled_features(spark, data_dir))
    )
    return explained_df.drop("other_contribution")


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every exported version on the labelled trips to inform a rollback decision."""
    return evaluation.compare_versions(
        _exported(spark, data_dir), _read_labelled_features(spark, data_dir)
    )


def tip_errors_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest exported model's prediction errors by pickup zone."""
    predictions_df = (
        _exported(spark, data_dir)
        .latest()
        .predict(_read_labelled_features(spark, data_dir))
    )
    return evaluation.errors_by_pickup_zone(predictions_df, read_zones(spark, data_dir))


def tip_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importance and drift for the latest exported model."""
    model = _exported(spark, data_dir).latest()
    return evaluation.feature_importance(model, _read_features(spark, data_dir))


def score_json_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the logged JSON requests and score each with its requested model version."""
    requests_df = deduplicate_requests(read_table(spark, data_dir, "tip_requests"))
    return score_requests(requests_df, _exported(spark, data_dir))


def request_outcomes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the outcomes of the logged requests by day to monitor serving health."""
    requests_df = deduplicate_requests(read_table(spark, data_dir, "tip_requests"))
    return aggregate_daily_serving_metrics(requests_df, _exported(spark, data_dir))


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_features(read_table(spark, data_dir, "yellow_trips"))


def _read_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(_read_features(spark, data_dir))


def _export_full_and_card_models(
    df: DataFrame,
) -> tuple[ModelRegistry, list[LinearModel]]:
    """Train and export an all-payment model as version 1 and a card-only model as version 2."""
    spark = df.sparkSession
    models = run_concurrently(spark, train, [df, filter_card_payments(df)], at_once=2)
    registry = ModelRegistry(spark, new_work_folder(spark, "exports"))
    for version, model in enumerate(models, start=1):
        registry.export(MODEL_NAME, version, model)
    return registry, models


def _exported(spark: SparkSession, data_dir: str) -> ModelVersions:
    return ModelVersions(read_table(spark, data_dir, "tip_models"))


def _get_weight_rows(fit: FitResult) -> list[tuple[str, str, float]]:
    return [
        (feature, "null" if category is None else category, weight)
        for (feature, category), weight in fit.weight_by_term().items()
    ]
