"""Tests for non-deterministic or approximate queries, and for the physical plans of the rest."""

import math
from collections import Counter

import pytest

from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    run_sql,
    session_settings,
    make_trips_df,
)
from tripyard.plans import queries
from tripyard.quality import queries as quality
from tripyard.services import YELLOW
from tripyard.tips import queries as tips


def test_sort_ranks_all_trips_by_descending_distance(spark, data_dir):
    ranked_df = queries.sort_trips_by_distance(spark, data_dir)
    reference_sql = """
        SELECT nullif(trip_distance, 'NaN') AS trip_distance, vendorid, tpep_pickup_datetime,
            pulocationid, dolocationid, fare_amount
        FROM yellow_trips ORDER BY 1 DESC NULLS LAST
    """
    assert_matches_sql(ranked_df.drop("sort_position"), reference_sql, data_dir)
    distances = [row[0] for row in run_sql(reference_sql, data_dir)[1]]
    actual = sorted(row[:2] for row in ranked_df.collect())
    assert actual == list(enumerate(distances, start=1))


def test_preview_returns_up_to_ten_source_rows(spark, data_dir):
    source_rows = Counter(map(repr, run_sql("SELECT * FROM yellow_trips", data_dir)[1]))
    preview_rows = Counter(
        repr(tuple(row)) for row in queries.preview_trips(spark, data_dir).collect()
    )
    assert preview_rows <= source_rows and preview_rows.total() == min(
        source_rows.total(), 10
    )


@pytest.fixture(params=["medium", "awkward", "empty"])
def sketched_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_approx_distinct_counts_are_within_tolerance(spark, sketched_dir):
    _, rows = run_sql(
        """
        SELECT coalesce(strftime(file_month, '%Y-%m'), 'all'), count(*),
            count(DISTINCT pulocationid),
            count(DISTINCT pulocationid || ' ' || dolocationid),
            count(DISTINCT vendorid || ' ' || tpep_pickup_datetime)
        FROM yellow_trips GROUP BY ROLLUP (file_month)
        """,
        sketched_dir,
    )
    estimates = sorted(queries.approx_distinct_counts(spark, sketched_dir).collect())
    for estimated, exact in zip(estimates, sorted(rows), strict=True):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.03, abs=1)


def test_approx_quartiles_are_input_values_within_rank_tolerance(spark, sketched_dir):
    stats = queries.approx_numeric_quartiles(spark, sketched_dir).collect()
    assert len(stats) == 9
    for column, count, min_value, *quartiles, max_value in stats:
        _, rows = run_sql(
            f"SELECT {column} FROM yellow_trips WHERE {column} IS NOT NULL",
            sketched_dir,
        )
        values = [value for (value,) in rows if math.isfinite(value)]
        assert count == len(values)
        assert (min_value, max_value) == (
            min(values, default=None),
            max(values, default=None),
        )
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert quartile in (values or [None])
            assert (
                sum(value < quartile for value in values)
                <= (probability + 0.001) * count + 1
            )
            assert (
                sum(value <= quartile for value in values)
                >= (probability - 0.001) * count - 1
            )


@pytest.mark.parametrize(
    ("query", "pushed", "read"),
    [
        (
            queries.vendor_trip_count,
            "EqualTo(vendorid,1)",
            "vendorid:bigint,tpep_pickup_datetime:timestamp_ntz",
        ),
        (
            queries.zero_fare_count,
            "LessThan(fare_amount,4.9E-324)",
            "fare_amount:double",
        ),
        (
            queries.busiest_pickup_zone,
            "GreaterThanOrEqual(lpep_pickup_datetime,2025-11-18T00:00)",
            "lpep_pickup_datetime:timestamp_ntz,pulocationid:bigint",
        ),
        (
            queries.trips_in_year,
            "GreaterThanOrEqual(tpep_pickup_datetime,2020-01-01T00:00)",
            "tpep_pickup_datetime:timestamp_ntz,file_month:date",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, query, pushed, read
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(query(spark, small_dir))
    assert pushed in plan and f"ReadSchema: struct<{read}>" in plan


@pytest.mark.parametrize(
    "query",
    [
        queries.busiest_pickup_zone_per_day,
        queries.daily_column_maxima,
        queries.describe_numeric_columns,
        queries.top_tip_dropoff_per_zone,
        quality.run_staging_checks,
        quality.reconcile_raw_to_fact,
        tips.compare_model_versions,
        tips.score_json_requests,
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoop", "Python")
    )


@pytest.mark.parametrize(
    "query",
    [queries.trips_with_zone_names, tips.predict_tips, tips.explain_tip_predictions],
)
def test_row_level_queries_do_not_shuffle(spark, small_dir, query):
    assert ") Exchange" not in get_physical_plan(query(spark, small_dir))


def test_negative_zero_fares_are_counted_in_file_without_positive_zeros(
    spark, tmp_path
):
    trips_df = make_trips_df(spark, YELLOW, *[{"fare_amount": -0.0}, {}] * 500)
    trips_df.write.parquet(str(tmp_path / "yellow_trips_2024.parquet"))
    assert queries.zero_fare_count(spark, str(tmp_path)).first().zero_fare_trips == 500
