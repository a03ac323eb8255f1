"""Tests for the generic operators, against naive reference implementations and on skewed data."""

import random
from collections import Counter
from datetime import date, datetime
from itertools import accumulate
from math import nan

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, get_physical_plan, session_settings
from tripyard.operators import balance, checks, frames, joins, merge, sketches
from tripyard.operators.align import align_to_schema
from tripyard.operators.dedup import first_per_key
from tripyard.operators.frames import create_literal_df
from tripyard.operators.ordering import with_running_total
from tripyard.operators.profile import describe_numbers
from tripyard.operators.resample import daily_maxima

NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def hot_rows(spark):
    """A skewed DataFrame of 90,000 rows in 32 partitions, a third of them with key 0."""
    return spark.range(0, 90_000, 1, 32).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_join_matches_builtin_join(spark, table_size, how, nulls_match):
    df = create_literal_df(
        spark, enumerate([1, 1, 1, 2, 3, None, None]), "id int, key int"
    )
    lookup_df = create_literal_df(
        spark, [(1, "a"), (2, "b"), (9, "z"), (None, "n")], "code bigint, name string"
    )
    condition = (
        df.key.eqNullSafe(lookup_df.code) if nulls_match else df.key == lookup_df.code
    )
    expected = df.join(lookup_df, condition, how).drop("code").collect()
    assert_same_rows(
        joins.lookup_join(df, lookup_df, {"key": "code"}, how, nulls_match), expected
    )


def test_lookup_join_broadcasts_small_table_and_salts_hot_keys_otherwise(
    spark, hot_rows, monkeypatch
):
    lookup_df = spark.range(90_000).selectExpr("int(id) AS code", "-id AS name")
    with session_settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        assert "BroadcastHashJoin" in get_physical_plan(
            joins.lookup_join(hot_rows, lookup_df, {"key": "code"})
        )

        monkeypatch.setattr(frames, "SMALL_TABLE_BYTES", 1000)
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5000)
        joined_df = joins.lookup_join(hot_rows, lookup_df, {"key": "code"})
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert joined_df.filter("name = -key").count() == joined_df.count() == 90_000
        assert max_partition_fraction(joined_df) < 0.25


def test_first_per_key_sorts_nulls_last_and_reduces_before_shuffle(spark):
    values = [
        (1, None),
        (1, nan),
        (1, 3.0),
        (2, None),
        (2, nan),
        (None, 2.0),
        (None, 1.0),
    ]
    deduped_df = first_per_key(
        create_literal_df(spark, values, "key int, x double"), ["key"], ["x"]
    )
    assert_same_rows(deduped_df, [(1, 3.0), (2, nan), (None, 1.0)])
    assert "row_number(), 1, Partial" in get_physical_plan(deduped_df)


def test_salted_range_partition_splits_hot_key(hot_rows):
    duplicates_df = hot_rows.select("key")
    single_partition_df = hot_rows.coalesce(1)
    for df in (duplicates_df, single_partition_df):
        assert (
            max_partition_fraction(balance.salted_range_partition(df, ["key"], tasks=8))
            < 0.2
        )


@pytest.mark.parametrize("payload", ["id", "0"], ids=["different rows", "copies"])
def test_repartition_by_group_size_splits_only_skewed_group(
    spark, hot_rows, monkeypatch, payload
):
    monkeypatch.setattr(balance, "MIN_TASK_ROWS", 9000)
    monkeypatch.setattr(balance, "MAX_TASK_ROWS", 9000)
    df = hot_rows.selectExpr("nullif(key % 51, 1) AS day", f"{payload} AS payload")
    group_sizes = dict(df.groupBy("day").count().collect())
    repartitioned_df = balance.repartition_by_group_size(df, "day", group_sizes)
    assert dict(repartitioned_df.groupBy("day").count().collect()) == group_sizes
    assert max_partition_fraction(repartitioned_df) < 0.2
    partitions_per_day = Counter(
        day
        for day, _ in repartitioned_df.select("day", spark_partition_id())
        .distinct()
        .collect()
    )
    assert [day for day in partitions_per_day if partitions_per_day[day] > 1] == [0]


def test_partition_assignment_is_deterministic_on_task_retry(hot_rows, monkeypatch):
    monkeypatch.setattr(balance, "MIN_TASK_ROWS", 1)
    df = hot_rows.selectExpr("0 AS day", "key")

    def get_assignments(input_df):
        repartitioned_df = balance.repartition_by_group_size(
            input_df, "day", {0: 90_000}
        )
        return Counter(repartitioned_df.select("key", spark_partition_id()).collect())

    assert get_assignments(df) == get_assignments(df.sortWithinPartitions(desc("key")))


def test_row_numbers_are_contiguous_across_range_partitions(spark, hot_rows):
    with session_settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        numbered_df = with_running_total(hot_rows, [desc("key")], "position")
        assert "SinglePartition" not in get_physical_plan(numbered_df)
        positions, ids, keys = zip(*sorted(numbered_df.collect()), strict=True)
    assert positions == tuple(range(1, 90_001))
    assert list(keys) == sorted(keys, reverse=True)
    assert sorted(ids) == list(range(90_000))


def test_running_total_of_weights(spark):
    df = spark.range(500).selectExpr("id", "id % 7 AS weight")
    with session_settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        totals_df = with_running_total(df, ["id"], "total", weight="weight").select(
            "id", "total"
        )
        assert_same_rows(totals_df, enumerate(accumulate(i % 7 for i in range(500))))


def test_rows_to_insert_matches_sequential_merges(spark, table_size, tmp_path):
    rng = random.Random(3)
    existing_keys = [rng.randrange(20) for _ in range(30)]
    batch = [(rng.randrange(60), rng.randint(1, 4)) for _ in range(200)]
    seen, expected = set(existing_keys), []
    for delivery in range(1, 5):
        expected += [row for row in batch if row[1] == delivery and row[0] not in seen]
        seen.update(key for key, _ in expected)

    inserts_df = merge.rows_to_insert(
        create_literal_df(spark, batch, "key int, delivery int"),
        create_literal_df(spark, zip(existing_keys), "key int"),
        "key",
        col("delivery"),
        str(tmp_path / "scratch"),
    )
    assert_same_rows(inserts_df, expected)


@pytest.mark.parametrize(
    ("batch", "stored", "expected"),
    [
        ([1, 1, 2], [1, 2, 2, 3], []),
        ([1, 4, 4], [1, 2], [4, 4]),
        ([1, None, None], [1, None], [None, None]),
        ([1], [], [1]),
        ([], [1], []),
        ([], [], []),
    ],
)
def test_rows_to_insert_handles_nulls_duplicates_and_empty_inputs(
    spark, tmp_path, batch, stored, expected
):
    input_dfs = (
        create_literal_df(spark, zip(keys), "key int") for keys in (batch, stored)
    )
    inserts_df = merge.rows_to_insert(
        *input_dfs, "key", lit(1), str(tmp_path / "scratch")
    )
    assert_same_rows(inserts_df, zip(expected))


def test_filter_new_rows_excludes_existing_keys(spark, table_size):
    new_df = merge.filter_new_rows(spark.range(5), spark.range(3, 100), "id")
    assert_same_rows(new_df, [(0,), (1,), (2,)])


def test_except_all_balanced_respects_duplicate_counts_and_spreads_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(merge, "COPIES_PER_TASK", 7)
    left = ["hot"] * 500 + ["a", "b", None, None]
    right = ["hot"] * 3 + ["b", "b", "c", None]
    result_df = merge.except_all_balanced(
        *(create_literal_df(spark, zip(r), "x string") for r in (left, right))
    )
    assert Counter(x for (x,) in result_df.collect()) == Counter(left) - Counter(right)
    assert max_partition_fraction(result_df) < 0.3


def test_align_to_schema_adds_and_drops_columns_and_quarantines_lossy_rows(spark):
    batch_df = create_literal_df(
        spark,
        [(2.0, 1, "x"), (nan, None, "x"), (1.5, 1, "x"), (3e9, 2**53 + 1, "x")],
        "Riders double, fare bigint, extra string",
    )
    aligned_df, quarantined_df = align_to_schema(
        batch_df, StructType.fromDDL("fare double, riders int, tip double")
    )
    assert aligned_df.dtypes == [
        ("fare", "double"),
        ("riders", "int"),
        ("tip", "double"),
    ]
    assert_same_rows(aligned_df, [(1.0, 2, None), (None, None, None)])
    assert_same_rows(
        quarantined_df.select("lossy_columns"), [(["riders"],), (["fare", "riders"],)]
    )


def test_daily_maxima_keeps_empty_days_and_aggregates_columns_independently(spark):
    df = create_literal_df(
        spark,
        [
            (datetime(2025, 1, 1), 5.0, "a"),
            (datetime(2025, 1, 1, 9), nan, "é"),
            (datetime(2025, 1, 3), nan, None),
            (None, 9.0, "z"),
        ],
        "moment timestamp_ntz, x double, label string",
    )
    expected = [
        (date(2025, 1, 1), 5.0, "é"),
        (date(2025, 1, 2), None, None),
        (date(2025, 1, 3), None, None),
    ]
    assert_same_rows(daily_maxima(df, "moment", "day"), expected)


def test_sketches_stay_accurate_when_merged_across_partitions(spark):
    row_count = 1_000_000
    df = spark.range(0, row_count, 1, 40).selectExpr("id", "id % 2 AS half")
    (stats,) = sketches.approximate_quartiles(df, ["id"]).collect()
    assert stats[2:] == pytest.approx(
        [row_count * n / 4 for n in range(5)], abs=row_count / 1000
    )
    for group in sketches.estimate_distinct_counts(
        df, "half", {"ids": ["id"]}
    ).collect():
        assert group.ids == pytest.approx(
            row_count if group.is_total else row_count / 2, rel=0.03
        )


def test_exact_quartiles_interpolate_across_range_partitions(spark):
    values = np.random.default_rng(5).lognormal(size=3002).round(3)
    values[::3] = 1.25
    with session_settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        stats = describe_numbers(
            create_literal_df(spark, zip(values), "x double")
        ).first()
    quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    assert stats[1:] == pytest.approx(
        (3002, values.mean(), values.std(ddof=1), *quantiles)
    )


def test_checks_report_failure_counts_and_severity(spark, table_size):
    values = [1, 1, 1, 2, 9, 9, 8, None, None]
    df = create_literal_df(spark, [(value, 1) for value in values], "x int, y int")
    quality_checks = [
        checks.Unique("x"),
        checks.NotNull("x", severity="error"),
        checks.NotNull("y", severity="error"),
        checks.AcceptedValues("x", [1, 2]),
        checks.Relationship(
            "x", create_literal_df(spark, zip([1, 1, 2, None]), "id int"), "id"
        ),
    ]
    assert_same_rows(
        checks.run_checks(df, quality_checks),
        [
            ("unique", "x", 2, "warn", "warn"),
            ("not_null", "x", 2, "error", "error"),
            ("not_null", "y", 0, "error", "pass"),
            ("accepted_values", "x", 2, "warn", "warn"),
            ("relationships", "x", 3, "warn", "warn"),
        ],
    )
    with pytest.raises(ValueError, match="uniqueness"):
        checks.find_failing_rows(df, quality_checks)
