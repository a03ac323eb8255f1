"""DuckDB reference queries over the data folder, for testing features and exported model output."""

from __future__ import annotations

from tripyard.tips.features import (
    CATEGORICAL_FEATURES,
    FEATURE_TABLE_SCHEMA,
    FEATURES,
    NUMERIC_FEATURES,
)

_COLUMNS = ", ".join(FEATURE_TABLE_SCHEMA)
_LATEST_VERSION = "(SELECT max(model_version) FROM tip_models)"
_EACH_VERSION = "unnest((SELECT list(DISTINCT model_version) FROM tip_models))"

FEATURE_ROWS = """
    SELECT passenger_count, if(isfinite(trip_distance), trip_distance, NULL) AS trip_distance,
        pulocationid::TEXT AS pulocationid, dolocationid::TEXT AS dolocationid,
        payment_type::TEXT AS payment_type, fare_amount,
        if(isfinite(tolls_amount), tolls_amount, NULL) AS tolls_amount,
        if(isfinite(tip_amount), tip_amount, NULL) AS tip_amount
    FROM yellow_trips WHERE isfinite(fare_amount) AND fare_amount != 0
"""
LABELLED_ROWS = f"SELECT * FROM ({FEATURE_ROWS}) WHERE tip_amount IS NOT NULL"


def _sum_over_terms(feature: str, value_expr: str) -> str:
    """Return SQL summing ``weight * value_expr`` over a feature's terms for ``trip``'s version."""
    return f"""(
        SELECT coalesce(sum(weight * ({value_expr})), 0) FROM tip_models term
        WHERE term.model_version = trip.model_version AND feature = '{feature}')"""


def _term_value(feature: str) -> str:
    if feature in CATEGORICAL_FEATURES:
        return f"if(trip.{feature} = category, 1, 0)"
    return f"coalesce(trip.{feature}, train_mean)"


_PREDICTION = " + ".join(
    [
        _sum_over_terms("intercept", "1"),
        *(_sum_over_terms(f, _term_value(f)) for f in FEATURES),
    ]
)


def _predictions_sql(source_sql: str, version_expr: str = _LATEST_VERSION) -> str:
    return f"""
        SELECT *, {_PREDICTION} AS predicted_tip_amount
        FROM (SELECT *, {version_expr} AS model_version FROM ({source_sql})) trip
    """


def _feature_statistics_sql(source_sql: str) -> str:
    return " UNION ALL BY NAME ".join(
        [f"""
            SELECT '{name}' AS feature, 'numeric' AS kind, min({name})::DOUBLE AS min_value,
                max({name})::DOUBLE AS max_value, avg({name}) AS mean_value,
                stddev_samp({name}) AS stddev_value, NULL::BIGINT AS category_count,
                count(*) - count({name}) AS null_count
            FROM ({source_sql})
            """ for name in NUMERIC_FEATURES]
        + [f"""
            SELECT '{name}' AS feature, 'categorical' AS kind,
                count(DISTINCT {name}) AS category_count, count(*) - count({name}) AS null_count
            FROM ({source_sql})
            """ for name in CATEGORICAL_FEATURES]
    )


FEATURE_STATISTICS = _feature_statistics_sql(LABELLED_ROWS)

_CARD_ROWS = f"FROM ({LABELLED_ROWS}) WHERE payment_type = '1'"
EXPORTED_FEATURE_STATISTICS = " UNION ALL ".join(f"""
    SELECT {version}::BIGINT AS model_version, *, (SELECT count(*) FROM ({source_sql})) AS training_rows
    FROM ({_feature_statistics_sql(source_sql)})
    """ for version, source_sql in {1: LABELLED_ROWS, 2: _CARD_ROWS}.items())

LATEST_PREDICTIONS = (
    f"SELECT {_COLUMNS}, predicted_tip_amount FROM ({_predictions_sql(FEATURE_ROWS)})"
)

_CONTRIBUTIONS = ", ".join(
    f"{_sum_over_terms(name, f'{_term_value(name)} - train_mean')} AS of_{name}"
    for name in FEATURES
)
_RANKED_CONTRIBUTIONS = ", ".join(
    f"{{size: -abs(of_{name}), name: '{name}', part: of_{name}}}" for name in FEATURES
)
_TOP_THREE = ", ".join(
    f"ranked[{n}].name AS feature_{n}, ranked[{n}].part AS contribution_{n}"
    for n in (1, 2, 3)
)

LATEST_EXPLANATIONS = f"""
    SELECT {_COLUMNS}, predicted_tip_amount,
        (SELECT sum(weight * train_mean) FROM tip_models WHERE model_version = {_LATEST_VERSION})
            AS baseline,
        {_TOP_THREE}
    FROM (
        SELECT *, list_sort([{_RANKED_CONTRIBUTIONS}]) AS ranked
        FROM (SELECT *, {_CONTRIBUTIONS} FROM ({_predictions_sql(LABELLED_ROWS)}) trip)
    )
"""

FEATURE_IMPORTANCE = f"""
    SELECT unnest({list(FEATURES)}) AS feature,
        unnest([{", ".join(f"avg(abs(of_{name}))" for name in FEATURES)}]) AS mean_abs_contribution,
        unnest([{", ".join(f"max(abs(of_{name}))" for name in FEATURES)}]) AS max_abs_contribution,
        unnest([{", ".join(f"avg(of_{name})" for name in FEATURES)}]) AS mean_contribution
    FROM (SELECT {_CONTRIBUTIONS} FROM ({_predictions_sql(FEATURE_ROWS)}) trip)
"""

VERSION_METRICS = f"""
    WITH errors AS (
        SELECT model_version, tip_amount, tip_amount - predicted_tip_amount AS error
        FROM ({_predictions_sql(LABELLED_ROWS, _EACH_VERSION)})
    )
    SELECT model_version, count(error) AS row_count, avg(abs(error)) AS mae,
        avg(error * error) AS mse, sqrt(mse) AS rmse,
        1 - mse / nullif(var_pop(tip_amount), 0) AS r2,
        1 - var_pop(error) / nullif(var_pop(tip_amount), 0) AS explained_variance,
        mse IS NOT NULL AND row_number() OVER (ORDER BY mse, model_version DESC) = 1 AS is_best
    FROM (SELECT DISTINCT model_version FROM tip_models) LEFT JOIN errors USING (model_version)
    GROUP BY model_version
"""

ERRORS_BY_ZONE = f"""
    SELECT pulocationid::BIGINT AS pulocationid, borough AS pickup_borough, zone AS pickup_zone,
        count(*) AS trips, avg(tip_amount) AS mean_tip, avg(predicted_tip_amount) AS mean_predicted,
        avg(abs(tip_amount - predicted_tip_amount)) AS mae
    FROM ({_predictions_sql(LABELLED_ROWS)}) LEFT JOIN zone_lookup ON locationid::TEXT = pulocationid
    GROUP BY ALL
"""

_JSON_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_HAS_VALID_NUMERIC_TYPES = " AND ".join(
    f"coalesce(nullif(json_type(item, '{name}'), 'NULL') IN {_JSON_NUMERIC_TYPES}, true)"
    for name in NUMERIC_FEATURES
)
_REQUESTED_NUMBERS = ", ".join(
    f"try((item->>'{name}')::DOUBLE) AS {name}" for name in NUMERIC_FEATURES
)
_REQUESTED_CATEGORIES = ", ".join(f"""CASE
        WHEN json_type(item, '{key}') = 'VARCHAR' THEN item->>'{key}'
        WHEN json_type(item, '{key}') IN {_JSON_NUMERIC_TYPES} AND try((item->>'{key}')::DOUBLE % 1 = 0)
            THEN try((item->>'{key}')::HUGEINT::TEXT)
    END AS {key.lower()}""" for key in ("PULocationID", "DOLocationID", "payment_type"))

RESPONSES = f"""
    WITH requests AS (
        SELECT DISTINCT request_id, coalesce(model_version, {_LATEST_VERSION}) AS model_version,
            if(json_valid(body), body, NULL) AS body
        FROM tip_requests
    ),
    judged AS (
        SELECT request_id, model_version, json_extract(body, '$.instances[*]') AS items, CASE
            WHEN list_bool_and([json_type(item) = 'OBJECT' AND {_HAS_VALID_NUMERIC_TYPES}
                FOR item IN items]) IS NOT TRUE THEN 'invalid'
            WHEN model_version IN (SELECT model_version FROM tip_models) THEN 'ok'
            ELSE 'unknown_version' END AS status
        FROM requests
    ),
    instances AS (
        SELECT request_id, generate_subscripts(items, 1)::INTEGER AS instance_no, model_version,
            status, unnest(items) AS item
        FROM judged WHERE status = 'ok'
    )
    SELECT request_id, instance_no, model_version, status, {_PREDICTION} AS predicted_tip_amount
    FROM (SELECT *, {_REQUESTED_NUMBERS}, {_REQUESTED_CATEGORIES} FROM instances) trip
    UNION ALL
    SELECT request_id, 0, model_version, status, NULL FROM judged WHERE status != 'ok'
"""

DAILY_OUTCOMES = f"""
    SELECT request_day, model_version, status, count(DISTINCT request_id) AS requests,
        count(*) FILTER (status = 'ok') AS scored_trips, avg(predicted_tip_amount) AS mean_predicted
    FROM ({RESPONSES})
    JOIN (SELECT DISTINCT request_id, received_at::DATE AS request_day FROM tip_requests)
        USING (request_id)
    GROUP BY ALL
"""
