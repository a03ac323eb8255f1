"""Tests for external tables, storage layouts and their scan costs."""

from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import (
    assert_matches_sql,
    assert_parsed_in_parallel,
    assert_same_rows,
    make_csv_line,
    data_files,
    session_settings,
    make_trips_df,
    write_csv,
)
from tripyard.services import GREEN, YELLOW
from tripyard.warehouse import comparison, equivalent_sql, queries
from tripyard.warehouse.advice import recommend_layout
from tripyard.warehouse.comparison import LayoutSet
from tripyard.warehouse.external import (
    create_external_csv_table,
    create_external_parquet_table,
)
from tripyard.warehouse.layer import DateRangeRequiredError, Layer
from tripyard.warehouse.layouts import DayTable, write_clustered
from tripyard.warehouse.measurement import measure_scan_costs


@pytest.fixture
def skewed_trips(spark):
    """Return ten days of trips from 2019-05-27; a third share the same day, vendor and zones."""
    return spark.range(0, 60_000, 1, 16).selectExpr(
        "id",
        "timestamp_ntz '2019-05-27' + make_dt_interval(int(if(id % 3 = 0, 6, id % 10))) "
        "AS tpep_pickup_datetime",
        "if(id % 3 = 0, 2, nullif(id % 7, 0)) AS vendorid",
        "if(id % 3 = 0, 5, nullif(id % 11, 0)) AS pulocationid",
        "if(id % 3 = 0, 5, id % 13) AS dolocationid",
    )


def read_keys_by_file(folder, *columns):
    """Return the row keys of each non-empty file, mapping nulls to -1 so that they sort first."""
    return [
        [
            tuple(-1 if value is None else value for value in row.values())
            for row in rows
        ]
        for part_file in data_files(folder)
        if (rows := pq.read_table(part_file, columns=list(columns)).to_pylist())
    ]


def get_scan_metrics(df):
    """Execute a shuffle-free plan and return the file and row counts from Spark's scan metrics."""
    df.collect()
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return tuple(metrics.apply(name).value() for name in ("numFiles", "numOutputRows"))


def test_external_csv_table_reflects_source_files_without_managing_them(
    spark, layer, tmp_path
):
    def create_table(*patterns):
        create_external_csv_table(
            layer, "trips", str(tmp_path), patterns, YELLOW.layout
        )

    def read_vendor_ids():
        return sorted(row.vendorid for row in layer.read("trips").collect())

    write_csv(
        tmp_path,
        YELLOW,
        "2019-01",
        [make_csv_line(YELLOW), "", make_csv_line(YELLOW, extra="x")],
    )
    write_csv(tmp_path, YELLOW, "2021-01", [make_csv_line(YELLOW, vendorid=3)])
    write_csv(tmp_path, GREEN, "2019-01", [make_csv_line(YELLOW, vendorid=4)])
    create_table("yellow_*_2019-*", "yellow_*_2020-*", "yellow_*_2019-01*")
    assert read_vendor_ids() == [1]

    multipart_dir = tmp_path / "yellow_tripdata_2020-05.csv.gz"
    part_file = write_csv(
        multipart_dir, YELLOW, "2020-05", [make_csv_line(YELLOW, vendorid="2.0")]
    )
    part_file.rename(part_file.with_name("part-0.gz"))
    assert read_vendor_ids() == [1, 2]
    assert not data_files(layer.folder)

    create_table("yellow_*_2021-*")
    assert read_vendor_ids() == [3]
    layer.drop("trips")
    assert not spark.catalog.tableExists(layer.qualified("trips"))
    assert len(list(tmp_path.iterdir())) == 4


def test_external_parquet_files_are_never_modified(spark, layer, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "delivery.parquet"))
    files = data_files(tmp_path)
    for _ in range(2):
        assert create_external_parquet_table(layer, "trips", str(tmp_path)).count() == 3
    with pytest.raises(ValueError, match="external"):
        layer.create_if_absent("trips", {"id": "bigint"})
    layer.replace_table("trips", spark.range(1))
    layer.drop("trips")
    assert data_files(tmp_path) == files


def test_layer_rejects_conflicting_location(spark, layer, tmp_path):
    with pytest.raises(ValueError, match="is kept in"):
        Layer(spark, layer.name, str(tmp_path))


@pytest.mark.parametrize("name", ["", "..", "../other"])
def test_layer_rejects_empty_and_path_traversal_table_names(layer, name):
    with pytest.raises(ValueError, match="table name"):
        layer.create_if_absent(name, {"id": "bigint"})


def test_replace_table_can_change_schema_and_partitioning(spark, layer):
    for column, partition_by in [("a", "a"), ("b", "b"), ("c", None), ("a", "a")]:
        df = spark.range(3).selectExpr("id", f"id * 2 AS {column}")
        replaced_df = layer.replace_table("trips", df, partition_by)
        assert replaced_df.columns == df.columns
        assert_same_rows(replaced_df, df.collect())


def test_replace_table_can_read_from_target_table(spark, layer):
    stored_df = layer.replace_table("trips", spark.range(3))
    layer.replace_table("trips", stored_df.filter("id > 0"))
    assert_same_rows(layer.read("trips"), [(1,), (2,)])


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_failed_replace_preserves_existing_rows(spark, layer, partition_by):
    original_df = spark.range(5).selectExpr("id", "id % 2 AS part")
    layer.replace_table("trips", original_df, partition_by)
    failing_df = spark.range(0, 64, 1, 32).selectExpr(
        "if(id < 63, 0, raise_error('')) id", "7 part"
    )
    with pytest.raises(SparkRuntimeException):
        layer.replace_table("trips", failing_df, partition_by)
    for reader in (layer, Layer(spark, f"{layer.name}_later", layer.folder)):
        assert_same_rows(reader.read("trips"), original_df.collect())


def test_external_csv_table_parses_in_parallel_and_reports_crlf(
    layer, tmp_path, caplog
):
    header = f"{','.join(GREEN.layout)}\r"
    line = f"{make_csv_line(GREEN)}\r"
    write_csv(tmp_path, GREEN, "2019-01", [line] * 50_000, header)
    args = layer, "trips", str(tmp_path), ["*.gz"], GREEN.layout
    assert (
        create_external_csv_table(*args).isEmpty()
        and "has CRLF line ends" in caplog.text
    )
    trips = create_external_csv_table(*args, ordinary_csv=True)
    assert trips.count() == 50_000
    assert_parsed_in_parallel(trips)


def test_rewriting_day_partitioned_table_overwrites_all_partitions(spark, layer):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for days in (["2019-01-01", "2019-01-02"], ["2019-01-03", None, None]):
            trips = make_trips_df(spark, YELLOW, *({"pickup": day} for day in days))
            DayTable.write(layer, "trips", trips, YELLOW.pickup, "day")
    stats = DayTable.open(layer, "trips").partition_stats().collect()
    assert list(map(tuple, stats)) == [("trips", None, 2), ("trips", "20190103", 1)]
    assert len(data_files(layer.location("trips"))) == 2


def test_required_date_range_prunes_partitions_and_rejects_unbounded_reads(
    spark, layer
):
    times = [
        "2019-05-31 23:59:59",
        "2019-06-01",
        "2019-06-30 23:59:59",
        "2019-07-01",
        None,
    ]
    trips = make_trips_df(spark, YELLOW, *({"pickup": time} for time in times))
    DayTable.write(layer, "trips", trips, YELLOW.pickup, "day", requires_range=True)
    reopened_layer = Layer(spark, f"{layer.name}_later", layer.folder)
    for reader in (layer, reopened_layer):
        with pytest.raises(DateRangeRequiredError):
            reader.read("trips")
    table = DayTable.open(reopened_layer, "trips")
    assert get_scan_metrics(table.read(date(2019, 6, 1), date(2019, 6, 30))) == (2, 2)
    for bounds in ({}, {"first": date(2019, 6, 1)}, {"last": date(2019, 6, 1)}):
        with pytest.raises(DateRangeRequiredError):
            table.read(**bounds)


@pytest.mark.parametrize("cluster_by", [(), ("vendorid",)])
def test_skewed_partition_of_large_table_is_split_across_files(
    spark, layer, skewed_trips, table_size, cluster_by
):
    table = DayTable.write(
        layer, "trips", skewed_trips, YELLOW.pickup, "day", cluster_by
    )
    keys_by_file = read_keys_by_file(layer.location("trips"), "vendorid")
    assert table.read().exceptAll(skewed_trips).isEmpty()
    assert sum(map(len, keys_by_file)) == 60_000
    if cluster_by:
        assert all(keys == sorted(keys) for keys in keys_by_file)
    if table_size == "large":
        assert max(map(len, keys_by_file)) < 12_000
    else:
        assert len(keys_by_file) == 10


@pytest.mark.parametrize("table_size", ["large"], indirect=True)
def test_clustered_files_are_sorted_and_overlap_only_at_their_bounds(
    layer, skewed_trips, table_size
):
    write_clustered(layer, "trips", skewed_trips, ["pulocationid", "dolocationid"])
    keys_by_file = read_keys_by_file(
        layer.location("trips"), "pulocationid", "dolocationid"
    )
    assert all(keys == sorted(keys) for keys in keys_by_file)
    bounds = sorted((keys[0], keys[-1]) for keys in keys_by_file)
    assert all(previous[1] <= current[0] for previous, current in pairwise(bounds))
    assert max(map(len, keys_by_file)) < 12_000


@pytest.mark.parametrize("columns", ["", "aa", "abcde"])
def test_clustering_requires_one_to_four_distinct_columns(spark, layer, columns):
    with pytest.raises(ValueError, match="1 to 4"):
        write_clustered(layer, "trips", spark.range(1), list(columns))


@pytest.mark.parametrize(
    ("days", "table_bytes", "advice"),
    [
        (4000, 999_999_999, "none"),
        (4000, 10**15, "coarsen"),
        (101, 1_000_000_000, "cluster"),
        (100, 1_000_000_000, "partition"),
        (3999, 10**15, "partition"),
    ],
)
def test_layout_advice_thresholds(spark, days, table_bytes, advice):
    df = spark.range(days).selectExpr("date_from_unix_date(int(id)) AS moment")
    assert recommend_layout(df, "moment", table_bytes).first().advice == advice


def test_layout_advice_reports_partition_stats_and_table_size(spark, data_dir):
    advice = queries.layout_advice(spark, data_dir)
    assert_matches_sql(
        advice.drop("table_bytes", "advice"),
        equivalent_sql.PROJECTED_PARTITION_STATS,
        data_dir,
    )
    for row in advice.collect():
        with open(f"{data_dir}/{row.table_name}.parquet", "rb") as parquet_file:
            assert (row.table_bytes, row.advice) == (len(parquet_file.read()), "none")


def test_scan_costs_match_spark_scan_metrics(
    spark, layer, skewed_trips, table_size, tmp_path
):
    skewed_trips.write.parquet(str(tmp_path / "trips"))
    tables = LayoutSet(layer, YELLOW)
    create_external_parquet_table(
        layer, tables.table("external"), str(tmp_path / "trips")
    )
    tables.build_copies()
    query = comparison.VENDOR_TRIPS
    costs = {row.layout: row for row in measure_scan_costs(tables, [query]).collect()}

    for layout, cost in costs.items():
        filtered_df = tables.trips(layout, query).filter(query.filter(YELLOW))
        assert (filtered_df.count(), *get_scan_metrics(filtered_df)) == cost[2:5]
    assert (
        costs["clustered"].rows_read
        < costs["partitioned"].rows_read
        < costs["plain"].rows_read
    )
    assert_same_rows(
        tables.answers([query]), [(layout, filtered_df.count()) for layout in costs]
    )


def test_partition_and_column_pruning_reduce_scan_costs(spark, large_dir):
    costs = {
        row[:2]: row for row in queries.layout_scan_costs(spark, large_dir).collect()
    }
    assert len(costs) == 20
    partitioned = costs["partitioned", "june_vendors"]
    plain = costs["plain", "june_vendors"]
    assert (
        partitioned.rows_read < plain.rows_read / 3
        and partitioned.answer == plain.answer
    )
    assert partitioned.bytes_read < costs["partitioned", "total_rows"].bytes_read / 3
    # A daily partition file is smaller than the read buffer, so column pruning saves no I/O there.
    for layout in ("external", "plain"):
        bytes_read = [
            costs[layout, name].bytes_read
            for name in ("total_rows", "pickup_zones", "routes")
        ]
        assert 0 < bytes_read[0] < bytes_read[1] < bytes_read[2]
