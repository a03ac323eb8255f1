"""Parse and score JSON requests of the form ``{"instances": [{...}, ...]}``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    from_json,
    lit,
    regexp_replace,
)

from tripyard.functions.casts import to_integer
from tripyard.tips.features import NUMERIC_FEATURES
from tripyard.tips.model import PREDICTION, VERSION, ModelVersions

REQUESTS_SCHEMA = (
    f"request_id bigint, received_at timestamp_ntz, {VERSION} bigint, body string"
)
RESPONSES_SCHEMA = f"request_id bigint, instance_no int, {VERSION} bigint, status string, {PREDICTION} double"

# Maps each categorical feature to its JSON key in an instance. Keys are case-sensitive.
_CATEGORY_KEYS = {
    "pulocationid": "PULocationID",
    "dolocationid": "DOLocationID",
    "payment_type": "payment_type",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Spark returns every JSON value as text. This marker is prepended to each string, including
# keys, before parsing so that ``"9"`` can still be distinguished from ``9``.
_STRING_MARKER = "_"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Duplicates within a task are dropped before the shuffle."""
    return requests_df.dropDuplicates(["request_id"])


def score_requests(
    requests_df: DataFrame,
    versions: ModelVersions,
    keep: Sequence[str] = ("request_id",),
) -> DataFrame:
    """Score requests, returning the ``keep`` columns followed by the response columns.

    Each request uses the model version it specifies, or the highest by default. A valid request
    produces one row per instance with status ``ok``. Any other produces one row with
    ``instance_no`` 0 and status ``invalid`` or ``unknown_version``. A malformed body never fails
    the job.
    """
    known_versions_sql = (
        ", ".join(f"{version}L" for version in versions.numbers) or "bigint(NULL)"
    )
    version_sql = f"coalesce({VERSION}, array_max(array({known_versions_sql})))"
    validated_df = _with_trip_features(requests_df).selectExpr(
        *keep,
        f"{version_sql} AS {VERSION}",
        f"""CASE
            WHEN array_min(trips.is_valid) IS NOT TRUE THEN 'invalid'
            WHEN {version_sql} IN ({known_versions_sql}) THEN 'ok'
            ELSE 'unknown_version'
        END AS status""",
        "trips",
    )
    instances_df = validated_df.selectExpr(
        "*", "posexplode_outer(if(status = 'ok', trips, NULL)) AS (place, trip)"
    ).selectExpr(
        *keep, "coalesce(place + 1, 0) AS instance_no", VERSION, "status", "trip.*"
    )
    return versions.predict(instances_df).selectExpr(
        *keep,
        "instance_no",
        VERSION,
        "status",
        f"if(status = 'ok', {PREDICTION}, NULL) AS {PREDICTION}",
    )


def aggregate_daily_serving_metrics(
    requests_df: DataFrame, versions: ModelVersions
) -> DataFrame:
    """Return request count, scored trip count and mean prediction by day, version and status."""
    responses_df = score_requests(requests_df, versions, keep=["received_at"])
    request_day = col("received_at").cast("date").alias("request_day")
    return responses_df.groupBy(request_day, VERSION, "status").agg(
        count_if(col("instance_no") <= 1).alias("requests"),
        count(PREDICTION).alias("scored_trips"),
        avg(PREDICTION).alias("mean_predicted"),
    )


def _with_trip_features(requests_df: DataFrame) -> DataFrame:
    """Add a ``trips`` array with each instance's features and ``is_valid`` flag.

    The array is null if the request has no list of instances.
    """
    field_sql = f"item.{_STRING_MARKER}{{}}".format
    numeric_checks = (
        _is_number_or_null_sql(field_sql(name)) for name in NUMERIC_FEATURES
    )
    is_valid_sql = " AND ".join(["item IS NOT NULL", *numeric_checks])
    feature_exprs = [
        f"try_cast({field_sql(name)} AS double) AS {name}" for name in NUMERIC_FEATURES
    ]
    feature_exprs += [
        f"{_to_category_sql(field_sql(key))} AS {name}"
        for name, key in _CATEGORY_KEYS.items()
    ]
    trip_sql = f"struct({is_valid_sql} AS is_valid, {', '.join(feature_exprs)})"
    return _with_instances(requests_df).selectExpr(
        "*", f"transform(instances, item -> {trip_sql}) trips"
    )


def _with_instances(requests_df: DataFrame) -> DataFrame:
    """Add the parsed ``instances`` of each body, or null unless it is exactly one JSON object.

    Spark's parser stops after the first JSON value, so the body is parsed twice: wrapped in an
    array and wrapped in an object. Any trailing content, including a comma or a closing bracket
    or brace, makes at least one of the two parses fail.
    """
    fields_ddl = ", ".join(
        f"{_STRING_MARKER}{key}: string"
        for key in (*NUMERIC_FEATURES, *_CATEGORY_KEYS.values())
    )
    bodies_ddl = (
        f"bodies array<struct<{_STRING_MARKER}instances: array<struct<{fields_ddl}>>>>"
    )
    marked_body = regexp_replace("body", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1')
    array_json = concat(lit('{"bodies":['), marked_body, lit("]}"))
    object_json = concat(lit('{"body":'), "body", lit(',"end":1}'))
    parsed_df = requests_df.withColumns(
        {
            "listed": from_json(
                array_json, f"{bodies_ddl}, error string", _STRICT_JSON_OPTIONS
            ),
            "nested": from_json(
                object_json, "end int, error string", _STRICT_JSON_OPTIONS
            ),
        }
    )
    is_well_formed_sql = (
        "coalesce(listed.error, nested.error) IS NULL AND size(listed.bodies) = 1"
    )
    instances_sql = f"get(listed.bodies, 0).{_STRING_MARKER}instances"
    return parsed_df.selectExpr(
        "*", f"if({is_well_formed_sql}, {instances_sql}, NULL) AS instances"
    )


def _is_number_or_null_sql(expr: str) -> str:
    return f"coalesce(left({expr}, 1) NOT IN ('{_STRING_MARKER}', '{{', '[', 't', 'f'), true)"


def _to_category_sql(expr: str) -> str:
    """Build SQL that keeps JSON strings, casts whole numbers to strings and nulls the rest."""
    digits_sql = f"string({to_integer(expr, 'string')})"
    return f"if(startswith({expr}, '{_STRING_MARKER}'), substring({expr}, 2), {digits_sql})"
