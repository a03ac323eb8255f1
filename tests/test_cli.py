"""End-to-end tests for the CLI subcommands, invoked as a scheduler would invoke them."""

import shutil
from pathlib import Path

import pytest

from tests.support import assert_matches_sql
from tripyard.cli import main
from tripyard.models.equivalent_sql import TRIP_FACTS_FROM_FILES
from tripyard.plans.equivalent_sql import ZERO_FARE_COUNT


def run(command, **options):
    """Run a subcommand and return its exit status. List options expand to zero or more values."""
    argv = [command]
    for name, value in options.items():
        argv.append(f"--{name.replace('_', '-')}")
        argv += value if isinstance(value, list) else [value]
    return main(list(map(str, argv)))


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory):
    return tmp_path_factory.mktemp("layers") / "ware house"


def test_lay_out_partitions_by_day_or_clusters_by_columns(
    spark, awkward_dir, warehouse, capsys
):
    options = {
        "trips": f"{awkward_dir}/green_trips.parquet",
        "warehouse": warehouse,
        "table": "t",
    }
    for layout in (
        {"by_day_of": "lpep_pickup_datetime"},
        {"cluster_by": ["vendorid", "extra"]},
    ):
        run("lay-out", **options, **layout)
        assert_matches_sql(
            spark.table("trips_core.t").drop("day"), "FROM green_trips", awkward_dir
        )
    assert "20190601" in capsys.readouterr().out


def test_reports_all_partitions_and_reads_date_range(
    spark, warehouse, tmp_path, capsys
):
    days = spark.range(150).selectExpr("date_from_unix_date(int(id)) AS moment")
    days.write.parquet(str(tmp_path / "days"))
    table_options = {"warehouse": warehouse, "table": "days"}
    run(
        "lay-out",
        **table_options,
        trips=tmp_path / "days",
        by_day_of="moment",
        require_range=[],
    )
    assert len(capsys.readouterr().out.splitlines()) == 1 + 150
    spark.sql("DROP TABLE trips_core.days")
    run("read-range", **table_options, first_day="1970-01-02", last_day="1970-01-03")
    assert sorted(capsys.readouterr().out.split()) == [
        "1970-01-02",
        "1970-01-03",
        "moment",
    ]


def test_trains_predicts_and_serves_latest_model(spark, awkward_dir, tmp_path):
    trips = f"{awkward_dir}/yellow_trips.parquet"
    registry = tmp_path / "models"
    run("train", trips=trips, registry=registry, version=1)
    run("train", trips=trips, registry=registry, version=2, tune=[])
    run("predict", trips=trips, registry=registry, output=tmp_path / "predicted")
    (tmp_path / "inbox").mkdir()
    shutil.copy(Path(awkward_dir) / "tip_requests.parquet", tmp_path / "inbox")
    run(
        "answer",
        requests=tmp_path / "inbox",
        registry=registry,
        output=tmp_path / "served",
    )

    assert "contribution_3" in spark.read.parquet(str(tmp_path / "predicted")).columns
    responses = spark.read.parquet(str(tmp_path / "served" / "responses")).collect()
    assert {row.model_version for row in responses if row.status == "ok"} == {2}


def test_training_pipelines_produce_feature_info_and_predictions(
    spark, awkward_dir, warehouse, tmp_path, capsys
):
    inputs = {"trips": "yellow_trips", "requests": "tip_requests"}
    paths = {
        option: f"{awkward_dir}/{table}.parquet" for option, table in inputs.items()
    }
    registry = {"registry": tmp_path / "models", "version": 3}
    run(
        "train-and-serve",
        **paths,
        **registry,
        warehouse=warehouse,
        output=tmp_path / "answers",
    )
    run("feature-info", **registry)
    assert "pulocationid\tcategorical" in capsys.readouterr().out

    spark.range(50).selectExpr("id", "2 * id AS twice").write.parquet(
        str(tmp_path / "rows")
    )
    options = {
        "rows": tmp_path / "rows",
        "label": "twice",
        "output": tmp_path / "fitted",
    }
    run("train-table", **options, warehouse=warehouse, model="doubling")
    predictions = spark.read.parquet(str(tmp_path / "fitted"))
    assert predictions.filter("abs(predicted_twice - twice) < 1e-6").count() == 50


def test_query_writes_result_and_rejects_unknown_name(spark, awkward_dir, tmp_path):
    run("query", name="zero_fare_count", data=awkward_dir, output=tmp_path / "answer")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "answer")), ZERO_FARE_COUNT, awkward_dir
    )
    with pytest.raises(SystemExit):
        run("query", name="read_table", data=awkward_dir)
