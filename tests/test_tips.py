"""Tests for the tip model, using NumPy dense least squares and MLlib as references."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_files,
    run_sql,
    make_trips_df,
)
from tripyard.operators.frames import create_literal_df
from tripyard.services import YELLOW
from tripyard.sources.datasets import read_table
from tripyard.tips import moments, queries, training, tuning
from tripyard.tips.encoding import Encoder
from tripyard.tips.equivalent_sql import LABELLED_ROWS
from tripyard.tips.evaluation import compare_versions
from tripyard.tips.features import (
    CATEGORICAL_FEATURES,
    FEATURE_TABLE_SCHEMA,
    FEATURES,
    NUMERIC_FEATURES,
    extract_features,
    filter_labelled,
    training_rows,
    with_holdout_split,
    with_hash_split,
)
from tripyard.tips.model import ModelVersions
from tripyard.tips.moments import gathered_moments
from tripyard.tips.registry import ModelRegistry
from tripyard.tips.release import train_and_predict
from tripyard.tips.serving import REQUESTS_SCHEMA, score_requests
from tripyard.tips.training import ConvergenceError, fit_elastic_net, train


def labelled_table(data_dir):
    columns, rows = run_sql(LABELLED_ROWS, data_dir)
    return pd.DataFrame(rows, columns=columns)


def design(pdf):
    """Return the terms, dense design matrix (intercept, z-scores, one-hot columns) and labels."""
    terms = {("intercept", ""): np.ones(len(pdf))}
    for name in NUMERIC_FEATURES:
        values = pdf[name].astype(float)
        terms[name, ""] = ((values - values.mean()) / values.std()).fillna(0).to_numpy()
    for name in CATEGORICAL_FEATURES:
        values = pdf[name].fillna("null")
        terms |= {
            (name, value): (values == value).to_numpy(float)
            for value in sorted(set(values))
        }
    return list(terms), np.column_stack(list(terms.values())), pdf.tip_amount.to_numpy()


def least_squares_mse(pdf):
    _, matrix, tips = design(pdf)
    return np.mean((matrix @ np.linalg.lstsq(matrix, tips)[0] - tips) ** 2)


def mse(pdf, prediction_col="predicted_tip_amount"):
    return np.mean((pdf.tip_amount - pdf[prediction_col]) ** 2)


def make_features(spark, *overrides):
    return extract_features(make_trips_df(spark, YELLOW, *overrides))


@pytest.fixture
def awkward_rows(spark, awkward_dir):
    return filter_labelled(
        extract_features(read_table(spark, awkward_dir, "yellow_trips"))
    )


@pytest.fixture(params=["small", "awkward"])
def trips_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.mark.parametrize(
    "query",
    [
        queries.split_train_eval,
        queries.encode_tip_features,
        queries.train_tip_model,
        queries.explain_tip_model,
        queries.export_tip_model,
    ],
)
def test_query_returns_each_labelled_row_once(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir).select(*FEATURE_TABLE_SCHEMA), LABELLED_ROWS, data_dir
    )


def test_hash_split_holds_out_20_percent_and_is_stable_on_subsets(spark, medium_dir):
    split_df = queries.split_train_eval(spark, medium_dir)
    pdf = split_df.toPandas()
    for subset in (pdf, pdf[pdf.tip_amount > 0]):
        assert (subset.data_split == "eval").mean() == pytest.approx(0.2, abs=0.02)
    subset_df = with_hash_split(
        split_df.drop("data_split").where("fare_amount > 9").repartition(5)
    )
    assert Counter(subset_df.collect()) <= Counter(split_df.collect())


def test_encoding_standardizes_numeric_and_indexes_categorical_features(
    spark, trips_dir
):
    pdf = queries.encode_tip_features(spark, trips_dir).toPandas()
    _, matrix, _ = design(pdf)
    np.testing.assert_allclose(
        pdf[[f"{name}_z" for name in NUMERIC_FEATURES]], matrix[:, 1:5], atol=1e-9
    )
    for name in CATEGORICAL_FEATURES:
        pairs = set(zip(pdf[name], pdf[f"{name}_slot"], strict=True))
        assert sorted(slot for _, slot in pairs) == list(range(len(set(pdf[name]))))


def test_saved_encoder_applies_fitted_encoding_to_new_rows(spark, layer):
    train_df = make_features(
        spark, {"fare_amount": 8.0}, {"fare_amount": 12.0, "pulocationid": None}
    )
    Encoder.fit(train_df).store(layer, "tips")
    new_df = make_features(
        spark, {"fare_amount": 10 + 8**0.5, "trip_distance": 50.0, "dolocationid": 99}
    )
    row = Encoder.load(layer, "tips").encode(new_df).first()
    assert (row.fare_amount_z, row.trip_distance_z, row.tolls_amount_z) == (
        pytest.approx(1),
        0,
        0,
    )
    assert (row.pulocationid_slot, row.dolocationid_slot) == (1, None)


def test_training_mse_matches_least_squares(spark, trips_dir):
    pdf = queries.train_tip_model(spark, trips_dir).toPandas()
    train_pdf = pdf[pdf.data_split == "train"]
    assert mse(train_pdf) == pytest.approx(least_squares_mse(train_pdf), rel=1e-9)
    assert np.isfinite(pdf.predicted_tip_amount).all()


@pytest.mark.parametrize(
    "changes",
    [
        [{}],
        [{}, {}, {"tip_amount": 5.0}],
        [
            {"fare_amount": float(n), "trip_distance": 2.0 * n, "tip_amount": 3.0 * n}
            for n in range(1, 6)
        ],
        [
            {"pulocationid": n, "dolocationid": n, "tip_amount": float(n)}
            for n in range(5)
        ],
        [
            {
                "fare_amount": 1e9 + n,
                "tolls_amount": 1e-9 * n * n,
                "tip_amount": float(n % 3),
            }
            for n in range(9)
        ],
    ],
    ids=[
        "one row",
        "constant features",
        "collinear numbers",
        "a zone per row",
        "extreme scales",
    ],
)
def test_degenerate_fit_is_optimal_and_bounded_on_unseen_categories(spark, changes):
    train_df = make_features(spark, *changes)
    model = train(train_df)
    pdf = model.predict(train_df).toPandas()
    assert mse(pdf) == pytest.approx(least_squares_mse(pdf), abs=1e-6)
    unseen = {
        **changes[0],
        "pulocationid": 777,
        "dolocationid": None,
        "passenger_count": None,
    }
    assert (
        abs(model.predict(make_features(spark, unseen)).first().predicted_tip_amount)
        < 10
    )


def test_covariances_from_distributed_pair_counts_match_numpy(
    awkward_dir, awkward_rows, table_size
):
    terms, matrix, _ = design(labelled_table(awkward_dir))
    with gathered_moments(awkward_rows) as stats:
        order = [
            terms.index((f, "null" if value is None else value))
            for f, value in stats.terms
        ]
        weights = np.random.default_rng(0).normal(size=len(order))
        expected = np.cov(matrix[:, order].T, bias=True) @ weights
        np.testing.assert_allclose(
            stats.covariances_times(weights), expected, atol=1e-12
        )


@pytest.mark.parametrize("collected_pairs", [0, 150])
def test_fits_are_independent_of_pair_collection_limit(
    awkward_rows, monkeypatch, collected_pairs
):
    def fit_models():
        with gathered_moments(awkward_rows) as stats:
            ols, *penalized = fit_elastic_net(
                stats, [(0.0, 0.0), (0.001, 0.1), (0.02, 0.0)]
            )
            return ols.mse, np.array([fit.weights for fit in penalized])

    expected_mse, expected_weights = fit_models()
    monkeypatch.setattr(moments, "COLLECTED_PAIRS", collected_pairs)
    actual_mse, actual_weights = fit_models()
    assert actual_mse == pytest.approx(expected_mse, rel=1e-10)
    np.testing.assert_allclose(actual_weights, expected_weights, atol=1e-5)
    assert ((actual_weights == 0) == (expected_weights == 0)).all()


@pytest.mark.parametrize("l1", [0.0, 0.001])
def test_training_raises_when_not_converged(awkward_rows, monkeypatch, l1):
    monkeypatch.setattr(training, "_MAX_ITERATIONS", 3)
    with pytest.raises(ConvergenceError):
        train(awkward_rows, l1=l1)


def test_holdout_split_is_20_percent_with_many_duplicate_rows(spark):
    df = spark.range(6000).selectExpr("if(id % 3 = 0, 0, id) AS x", "string(NULL) AS y")
    split_rows = with_holdout_split(df).collect()
    assert Counter(row.data_split for row in split_rows if row.x == 0)["eval"] == 400
    assert np.mean([row.data_split == "eval" for row in split_rows]) == pytest.approx(
        0.2, abs=0.02
    )
    assert_same_rows(with_holdout_split(df.repartition(5)), split_rows)


@pytest.mark.parametrize("features", [["a.b", "zone=id"], ["a.b"], ["zone=id"], []])
def test_training_supports_arbitrary_label_and_feature_columns(spark, layer, features):
    feature_exprs = {"a.b": "id % 5", "zone=id": "nullif(string(id % 3), '0')"}
    label_terms = {"a.b": "2 * (id % 5)", "zone=id": "pow(id % 3, 2)"}
    label = f"if(id = 0, double('NaN'), {' + '.join(['7', *map(label_terms.get, features)])}) AS y"
    df = spark.range(200).selectExpr(
        label, *(f"{feature_exprs[f]} AS `{f}`" for f in features)
    )
    predictions = train_and_predict(layer, "model", df, "y").toPandas()
    assert len(predictions) == 199
    np.testing.assert_allclose(predictions.predicted_y, predictions.y)


def test_total_amount_model_matches_least_squares(spark, trips_dir):
    pdf = queries.train_chosen_label_model(spark, trips_dir).toPandas()
    train_pdf = pdf[pdf.data_split == "train"]
    numeric = train_pdf.iloc[:, :5]
    one_hot = pd.get_dummies(train_pdf.iloc[:, 5:9], dummy_na=True)
    matrix = np.column_stack(
        [((numeric - numeric.mean()) / numeric.std()).fillna(0), one_hot]
    )
    expected = matrix @ np.linalg.lstsq(matrix, train_pdf.total_amount)[0]
    np.testing.assert_allclose(train_pdf.predicted_total_amount, expected, atol=1e-5)
    assert np.isfinite(pdf.predicted_total_amount).all()


def test_end_to_end_pipeline_scores_requests_with_trained_model(spark, data_dir):
    df = with_holdout_split(
        filter_labelled(extract_features(read_table(spark, data_dir, "yellow_trips")))
    )
    versions = ModelVersions.of({1: train(training_rows(df))})
    expected = score_requests(
        read_table(spark, data_dir, "tip_requests").distinct(), versions
    )
    assert_same_rows(queries.trips_to_served_tips(spark, data_dir), expected.collect())


def test_request_body_must_be_a_single_json_object(spark):
    statuses = {
        '{"instances":[{}]}],"x":[1': "invalid",
        '{"instances":[{}]}],"length":36}junk': "invalid",
        '1],"bodies":[{"instances":[{}]}': "invalid",
        '{"instances":[{"PULocationID":{"a":1,"a":2}}]}': "ok",
    }
    request_rows = [
        (request_id, None, None, body) for request_id, body in enumerate(statuses)
    ]
    versions = ModelVersions.of({1: train(make_features(spark, {}))})
    responses = score_requests(
        create_literal_df(spark, request_rows, REQUESTS_SCHEMA), versions
    )
    assert_same_rows(
        responses.select("request_id", "status"), enumerate(statuses.values())
    )


def test_evaluation_reports_metrics_per_split(spark, medium_dir):
    metrics = {
        row[:2]: row[2:]
        for row in queries.evaluate_tip_model(spark, medium_dir).collect()
    }
    pdf = queries.train_tip_model(spark, medium_dir).toPandas()
    for split in ("train", "eval", "all"):
        subset = pdf if split == "all" else pdf[pdf.data_split == split]
        errors = subset.tip_amount - subset.predicted_tip_amount
        variance = np.var(subset.tip_amount)
        expected = (len(subset), errors.abs().mean(), mse(subset), mse(subset) ** 0.5)
        expected += (1 - mse(subset) / variance, 1 - np.var(errors) / variance)
        assert metrics["any", split] == pytest.approx(expected)
    for payment_filter, subset in {
        "any": pdf,
        "card": pdf[pdf.payment_type == "1"],
    }.items():
        row_count, _, actual_mse, *_ = metrics[payment_filter, "all"]
        assert (
            row_count == len(subset)
            and 1 <= actual_mse / least_squares_mse(subset) <= 1.15
        )
        assert metrics[payment_filter, "eval"][4] > 0.2


def test_explanations_sum_to_prediction_and_rank_features(spark, trips_dir):
    explained = queries.explain_tip_model(spark, trips_dir).collect()
    mean = np.mean(
        [row.predicted_tip_amount for row in explained if row.data_split == "train"]
    )
    contributions_by_value = defaultdict(set)
    for row in explained:
        top = [(row[f"feature_{n}"], row[f"contribution_{n}"]) for n in (1, 2, 3)]
        assert top == sorted(top, key=lambda pair: (-abs(pair[1]), pair[0]))
        total = (
            row.baseline
            + sum(contribution for _, contribution in top)
            + row.other_contribution
        )
        assert (row.baseline, total) == pytest.approx(
            (mean, row.predicted_tip_amount), abs=1e-9
        )
        for feature, contribution in top:
            contributions_by_value[feature, row[feature]].add(contribution)
    assert all(
        len(contributions) == 1 for contributions in contributions_by_value.values()
    )


def test_contributions_have_zero_mean_on_training_set(spark, awkward_dir):
    train_df = training_rows(queries.split_train_eval(spark, awkward_dir))
    pdf = train(train_df).contributions(train_df).toPandas()
    np.testing.assert_allclose(
        pdf[[f"{name}_contribution" for name in FEATURES]].mean(), 0, atol=1e-9
    )


def test_gradient_descent_matches_full_batch_reference(spark, trips_dir):
    terms, matrix, tips = design(labelled_table(trips_dir))
    weights, expected = np.zeros(len(terms)), []
    for step_no in range(21):
        errors = matrix @ weights - tips
        metrics = (
            np.mean(errors**2),
            weights[0],
            weights[terms.index(("fare_amount", ""))],
        )
        expected.append((step_no, *map(float, metrics)))
        weights = weights - 0.1 * matrix.T @ errors / len(tips)
    assert_same_rows(queries.fit_tip_gradient_descent(spark, trips_dir), expected)


def test_ridge_weights_solve_normal_equations(spark, trips_dir):
    terms, matrix, tips = design(labelled_table(trips_dir))
    penalty_mask = np.diag([0.0] + [1.0] * (len(terms) - 1))
    expected = []
    for l2 in (0.1, 1.0, 10.0):
        weights = np.linalg.solve(
            matrix.T @ matrix + len(tips) * l2 * penalty_mask, matrix.T @ tips
        )
        expected += [
            (l2, *term, weight)
            for term, weight in zip(terms, weights.tolist(), strict=True)
        ]
    assert_same_rows(queries.fit_tip_ridge_path(spark, trips_dir), expected)


def test_selected_terms_satisfy_kkt_conditions(spark, trips_dir):
    terms, matrix, tips = design(labelled_table(trips_dir))
    actual = {
        row[:2]: row for row in queries.select_tip_terms(spark, trips_dir).collect()
    }
    weights = np.array([actual[term].weight for term in terms])
    errors = matrix @ weights - tips
    gradient = (matrix.T @ errors / len(tips))[1:]
    weights = weights[1:]
    is_nonzero = weights != 0

    assert len(actual) == len(terms) and abs(errors.mean()) < 1e-9
    np.testing.assert_allclose(
        (gradient + 0.1 * weights)[is_nonzero],
        -0.001 * np.sign(weights[is_nonzero]),
        atol=1e-9,
    )
    assert (np.abs(gradient[~is_nonzero]) <= 0.001).all()
    objective = (
        np.mean(errors**2) / 2
        + 0.001 * np.abs(weights).sum()
        + 0.05 * weights @ weights
    )
    assert all(
        row[3:] == (row.weight != 0, pytest.approx(objective))
        for row in actual.values()
    )


def test_lasso_agrees_with_mllib(spark, awkward_dir, awkward_rows):
    _, matrix, tips = design(labelled_table(awkward_dir))
    examples = [
        (tip, Vectors.dense(row[1:]))
        for tip, row in zip(tips.tolist(), matrix, strict=True)
    ]
    lasso = LinearRegression(
        regParam=0.02, elasticNetParam=1, standardization=False, tol=1e-12, maxIter=999
    )
    mllib_model = lasso.fit(spark.createDataFrame(examples, ["label", "features"]))

    with gathered_moments(awkward_rows) as stats:
        (fit,) = fit_elastic_net(stats, [(0.02, 0.0)])
    np.testing.assert_allclose(
        sorted(fit.weights), sorted(mllib_model.coefficients), atol=1e-4
    )
    nonzero_count = np.count_nonzero(fit.weights)
    assert (
        0 < nonzero_count == mllib_model.coefficients.numNonzeros() < len(fit.weights)
    )


def test_tuning_selects_best_of_five_distinct_trials(spark, medium_dir):
    trials = queries.tune_tip_model(spark, medium_dir).collect()
    pdf = labelled_table(medium_dir)
    max_r2 = 1 - least_squares_mse(pdf) / np.var(pdf.tip_amount)
    assert [trial.trial_no for trial in trials] == [1, 2, 3, 4, 5]
    assert len({(trial.l1, trial.l2) for trial in trials}) == 5
    assert all(
        0 <= t.l1 <= 20 and t.l2 in tuning.L2_CANDIDATES and t.all_r2 <= max_r2
        for t in trials
    )
    (best,) = [trial for trial in trials if trial.is_best]
    assert best.eval_r2 == max(trial.eval_r2 for trial in trials)
    assert best.all_r2 >= max_r2 - 0.06


@pytest.mark.parametrize(
    ("query", "row_count"),
    [
        (queries.evaluate_tip_model, 6),
        (queries.tune_tip_model, 5),
        (queries.fit_tip_gradient_descent, 21),
        (queries.fit_tip_ridge_path, 15),
        (queries.select_tip_terms, 5),
    ],
)
def test_reports_have_expected_row_count_on_empty_input(
    spark, empty_dir, query, row_count
):
    assert query(spark, empty_dir).count() == row_count


def test_exported_models_support_loading_latest_and_rollback(spark, trips_dir):
    pdf = queries.export_tip_model(spark, trips_dir).toPandas()
    card_pdf = pdf[pdf.payment_type == "1"]
    assert (pdf.rollback_prediction == pdf.trained_prediction).all()
    assert mse(pdf, "trained_prediction") == pytest.approx(least_squares_mse(pdf))
    assert mse(card_pdf, "latest_prediction") == pytest.approx(
        least_squares_mse(card_pdf)
    )


def test_registry_versions_are_numerically_ordered_and_immutable(spark, tmp_path):
    train_df = make_features(spark, {})
    registry = ModelRegistry(spark, str(tmp_path))
    model = train(train_df)
    with pytest.raises(LookupError):
        registry.load("tips")
    registry.export("tips", 9, model)
    exported_files = data_files(tmp_path)
    registry.export("tips", 10, train(make_features(spark, {"tip_amount": 7.0})))
    (tmp_path / "tips" / "11").mkdir()

    assert registry.versions("tips") == registry.load_all("tips").numbers == [9, 10]
    assert registry.load("tips").predict(train_df).first().predicted_tip_amount == 7
    with pytest.raises(FileExistsError):
        registry.export("tips", 9, model)
    for version in ("3", 1.0, True, -1):
        with pytest.raises(ValueError):
            registry.export("tips", version, model)
    assert exported_files.items() <= data_files(tmp_path).items()


def test_highest_version_wins_ties_and_r2_is_null_for_constant_labels(spark):
    train_df = make_features(spark, {}, {"fare_amount": 3.0})
    versions = ModelVersions.of(dict.fromkeys([1, 2], train(train_df)))
    comparison_df = compare_versions(versions, train_df).select(
        "model_version", "r2", "is_best"
    )
    assert_same_rows(comparison_df, [(1, None, False), (2, None, True)])
