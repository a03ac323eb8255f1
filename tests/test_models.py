"""Tests for the staging views and the star schema."""

from decimal import Decimal
from math import nan

from tests.support import (
    ZONES_SCHEMA,
    assert_same_rows,
    make_csv_line,
    get_physical_plan,
    run_sql,
    make_trips_df,
    write_csv,
)
from tripyard.models import equivalent_sql, queries
from tripyard.models.core import build_trip_facts
from tripyard.models.staging import stage_services, stage_trips
from tripyard.models.star_schema import StarSchema, staging_view_name
from tripyard.operators.frames import create_literal_df
from tripyard.services import GREEN, YELLOW
from tripyard.sources.datasets import read_services, read_zones

ZONES = [
    (4, "Uplands", "Kiln", "Boro Zone"),
    (17, "Harbour", None, None),
    (9, "Unknown", "", ""),
]


def test_deduplication_keeps_lowest_sorting_row_regardless_of_input_order(spark):
    candidates = [
        {"dropoff": None},
        {"pulocationid": 30},
        {"trip_distance": None},
        {"trip_distance": nan},
        {"trip_distance": 99.0, "tip_amount": 7.0},
        {"trip_distance": 0.0, "vendorid": None},
    ]
    for input_rows in (candidates, candidates[::-1]):
        (result,) = stage_trips(
            make_trips_df(spark, GREEN, *input_rows), GREEN
        ).collect()
        assert (result.trip_distance, result.tip_amount) == (Decimal(99), Decimal(7))


def test_unknown_borough_filter_applies_after_deduplication(spark, table_size):
    trips = {
        GREEN: make_trips_df(spark, GREEN, {"dolocationid": 9}, {}, {"vendorid": 2}),
        YELLOW: make_trips_df(spark, YELLOW, {"vendorid": 2}),
    }
    facts = build_trip_facts(
        stage_services(trips), create_literal_df(spark, ZONES, ZONES_SCHEMA)
    ).collect()
    assert [fact.vendor_id for fact in facts] == [2, 2]
    assert facts[0].trip_id == facts[1].trip_id


def test_fact_build_shuffles_once_per_service(spark, small_dir):
    staged = stage_services(read_services(spark, small_dir))
    plan = get_physical_plan(build_trip_facts(staged, read_zones(spark, small_dir)))
    assert (
        plan.count("hashpartitioning(") == plan.count("row_number(), 1, Partial") == 2
    )
    assert "SortMergeJoin" not in plan and "Python" not in plan


def test_stage_test_run_limits_each_view_after_deduplication(spark, data_dir):
    _, staged_rows = run_sql(equivalent_sql.STAGED_SERVICES, data_dir)
    limited_rows = [
        (*row[1:], row.service_type)
        for row in queries.stage_test_run(spark, data_dir).collect()
    ]
    assert len(set(limited_rows)) == len(limited_rows) and set(limited_rows) <= set(
        staged_rows
    )
    for service_type in ("Green", "Yellow"):
        staged_count = sum(row[-1] == service_type for row in staged_rows)
        assert sum(row[-1] == service_type for row in limited_rows) == min(
            staged_count, 100
        )


def test_refresh_from_files_is_idempotent_and_warns_on_failed_checks(
    spark, tmp_path, caplog
):
    star = StarSchema.private(spark)
    zones_df = create_literal_df(spark, ZONES, ZONES_SCHEMA)
    same_vendor = [
        make_csv_line(GREEN, vendorid="2.0", pulocationid=17),
        make_csv_line(GREEN, vendorid=2),
    ]
    write_csv(
        tmp_path,
        GREEN,
        "2019-01",
        [*same_vendor, make_csv_line(GREEN, payment_type=None)],
    )
    expected = [(2, 4), (1, 4)]
    for _ in range(2):
        facts_df = star.refresh_from_files(str(tmp_path), zones_df)
        assert_same_rows(facts_df.select("vendor_id", "pickup_location_id"), expected)
    assert (
        "accepted_values on stg_green_tripdata.payment_type has 1 failures"
        in caplog.text
    )

    write_csv(tmp_path, YELLOW, "2019-01", [make_csv_line(YELLOW, vendorid=6)])
    facts_df = star.refresh_from_files(str(tmp_path), zones_df)
    assert_same_rows(
        facts_df.select("vendor_id", "pickup_location_id"), [*expected, (6, 4)]
    )
    assert (
        spark.newSession()
        .table(star.staging.qualified(staging_view_name(YELLOW)))
        .count()
        == 1
    )
