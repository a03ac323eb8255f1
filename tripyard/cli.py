"""Command-line interface: one subcommand per job, with options derived from its parameters."""

from __future__ import annotations

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripyard.ingest import conversion, database, inspection, lake, landing
from tripyard.models.star_schema import StarSchema
from tripyard.months import Month
from tripyard.services import SERVICES, get_service
from tripyard.session import start_session
from tripyard.sources.archive import Archive
from tripyard.sources.jdbc import BATCH_SIZE, CONNECTIONS, Database
from tripyard.sources.lookup_csv import read_lookup_csv
from tripyard.streaming.file_watch import watch_folder
from tripyard.streaming.inbox import read_inbox
from tripyard.streaming.scoring import RequestScoringJob
from tripyard.tips import evaluation, features, release, training, tuning
from tripyard.tips.registry import ModelRegistry
from tripyard.tips.serving import REQUESTS_SCHEMA
from tripyard.warehouse.layouts import DayTable, write_clustered

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "ingest",
    "warehouse",
    "models",
    "quality",
    "plans",
    "tips",
    "streaming",
)
_SERVICE_NAMES = tuple(service.name for service in SERVICES)


def named_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    modules = [
        import_module(f"tripyard.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame | None:
    """Run a named query on a data folder and print or write the result."""
    result_df = named_queries()[name](spark, data)
    return result_df.write.parquet(output) if output else result_df


def restore(
    spark: SparkSession, data: str, files: str, in_pieces: bool = False
) -> None:
    """Restore the archived monthly CSV files from a data folder."""
    Archive.open(spark, data).restore(files, in_pieces)


def audit(spark: SparkSession, files: str, first: Month, last: Month) -> DataFrame:
    """Report the presence, line count and size of every expected monthly file."""
    return inspection.audit_files(spark, files, SERVICES, first.through(last))


def ingest_trips(
    spark: SparkSession,
    files: str,
    jdbc_url: str,
    table: str,
    jdbc_properties: Path | None = None,
    service: str = "yellow",
    year: int = 2021,
    month: int = 1,
    batch_size: int = BATCH_SIZE,
    connections: int = CONNECTIONS,
    ordinary_csv: bool = False,
) -> None:
    """Overwrite a database table with the trips from one monthly file."""
    target_db = replace(
        _load_database_config(jdbc_url, jdbc_properties), connections=connections
    )
    database.ingest_month(
        spark, files, target_db, table, year, month, batch_size, service, ordinary_csv
    )


def ingest_zones(
    spark: SparkSession,
    zones: str,
    jdbc_url: str,
    jdbc_properties: Path | None = None,
    table: str = "zones",
) -> None:
    """Overwrite a database table with the zone lookup."""
    database.ingest_zones(
        spark, zones, _load_database_config(jdbc_url, jdbc_properties), table
    )


def load_month(
    spark: SparkSession,
    files: str,
    warehouse: str,
    service: str = "green",
    year: int = 2019,
    month: int = 1,
) -> list[landing.FileLoad]:
    """Load one month into its landing table. Reruns are idempotent."""
    return [
        landing.load_month(
            StarSchema.at(spark, warehouse).raw, files, service, year, month
        )
    ]


def load_scheduled(
    spark: SparkSession, files: str, warehouse: str, service: str, scheduled_for: date
) -> list[landing.FileLoad]:
    """Load the month containing the scheduled date, waiting for any run in progress."""
    layer = StarSchema.at(spark, warehouse).raw
    return [landing.load_scheduled(layer, files, service, scheduled_for)]


def backfill(
    spark: SparkSession,
    files: str,
    warehouse: str,
    first: Month,
    last: Month,
    services: Sequence[str] = _SERVICE_NAMES,
) -> list[landing.FileLoad]:
    """Backfill a range of months. Rerun with the same options to resume after an interruption."""
    results = landing.backfill(
        StarSchema.at(spark, warehouse).raw, files, services, first, last
    )
    return [result for service in services for result in results[service]]


def load_folder(
    spark: SparkSession,
    files: str,
    warehouse: str,
    service: str,
    ordinary_csv: bool = False,
) -> list[landing.FileLoad]:
    """Load all new or republished files in month order."""
    layer = StarSchema.at(spark, warehouse).raw
    return landing.Landing(layer, get_service(service), ordinary_csv).load_folder(files)


def watch(
    spark: SparkSession,
    files: str,
    warehouse: str,
    service: str,
    ordinary_csv: bool = False,
) -> None:
    """Load the files that have arrived since the last run, in order of arrival."""
    layer = StarSchema.at(spark, warehouse).raw
    landing_table = landing.Landing(layer, get_service(service), ordinary_csv)
    watch_folder(
        landing_table, files, f"{warehouse}/checkpoints/{service}"
    ).awaitTermination()


def build(
    spark: SparkSession, files: str, zones: str, warehouse: str, test_run: bool = False
) -> DataFrame:
    """Ingest new files, rebuild staging views, dimension and fact tables, and run data tests."""
    star_schema = StarSchema.at(spark, warehouse)
    star_schema.refresh_from_files(files, read_lookup_csv(spark, zones), test_run)
    return star_schema.inventory()


def lay_out(
    spark: SparkSession,
    trips: str,
    warehouse: str,
    table: str,
    by_day_of: str | None = None,
    cluster_by: Sequence[str] = (),
    require_range: bool = False,
) -> DataFrame | None:
    """Write trips to a core table that is partitioned by day, clustered, or both."""
    layer = StarSchema.at(spark, warehouse).core
    trips_df = spark.read.parquet(trips)
    if by_day_of is None:
        write_clustered(layer, table, trips_df, cluster_by)
        return None
    partitioned_table = DayTable.write(
        layer, table, trips_df, by_day_of, "day", cluster_by, require_range
    )
    return partitioned_table.partition_stats()


def read_range(
    spark: SparkSession,
    warehouse: str,
    table: str,
    first_day: date | None = None,
    last_day: date | None = None,
    output: str | None = None,
) -> DataFrame | None:
    """Print or write a date range from a day-partitioned core table."""
    df = DayTable.open(StarSchema.at(spark, warehouse).core, table).read(
        first_day, last_day
    )
    return df.write.parquet(output) if output else df


def convert(
    spark: SparkSession,
    files: str,
    output: str,
    service: str,
    years: Sequence[int],
    ordinary_csv: bool = False,
) -> list[conversion.Conversion]:
    """Convert monthly files to Parquet, skipping those with a completed output."""
    return conversion.convert_years(spark, files, output, service, years, ordinary_csv)


def publish(
    spark: SparkSession,
    trips: str,
    output: str,
    months: Sequence[Month],
    service: str = "yellow",
) -> list[lake.Publication]:
    """Copy monthly Parquet data to the data lake and verify each copy."""
    return lake.publish_months(spark, trips, output, get_service(service), months)


def write_month(
    spark: SparkSession, trips: str, output: str, year: int, month: int
) -> None:
    """Write or overwrite one month's Parquet output without modifying other months."""
    lake.write_month_partitions(spark.read.parquet(trips), output, Month(year, month))


def train(
    spark: SparkSession,
    trips: str,
    registry: str,
    version: int,
    model: str = "tip_model",
    tune: bool = False,
) -> DataFrame:
    """Train the tip model, export it under the given version and report evaluation metrics."""
    labelled_df = features.filter_labelled(
        features.extract_features(spark.read.parquet(trips))
    )
    split_df = features.with_holdout_split(labelled_df)
    if tune:
        trained_model = tuning.select_best_trial(
            tuning.run_trials(split_df, tuning.generate_penalty_candidates())
        ).model
    else:
        trained_model = training.train(features.training_rows(split_df))
    ModelRegistry(spark, registry).export(model, version, trained_model)
    return evaluation.metrics_by_row_set(trained_model.predict(split_df))


def train_table(
    spark: SparkSession, rows: str, label: str, warehouse: str, model: str, output: str
) -> None:
    """Train a model using all non-label columns as features, save it and write its predictions."""
    layer = StarSchema.at(spark, warehouse).core
    release.train_and_predict(
        layer, model, spark.read.parquet(rows), label
    ).write.parquet(output)


def train_and_serve(
    spark: SparkSession,
    trips: str,
    requests: str,
    warehouse: str,
    registry: str,
    version: int,
    output: str,
    model: str = "tip_model",
) -> None:
    """Train a tip model on raw trips, export it and write predictions for logged requests."""
    layer = StarSchema.at(spark, warehouse).core
    model_registry = ModelRegistry(spark, registry)
    inputs = spark.read.parquet(trips), spark.read.parquet(requests)
    release.train_and_serve_tip_model(
        layer, *inputs, model_registry, model, version
    ).write.parquet(output)


def feature_info(
    spark: SparkSession,
    registry: str,
    model: str = "tip_model",
    version: int | None = None,
) -> DataFrame:
    """Summarize the training features of an exported model (latest version by default)."""
    return ModelRegistry(spark, registry).load(model, version).feature_info()


def predict(
    spark: SparkSession,
    trips: str,
    registry: str,
    output: str,
    model: str = "tip_model",
    version: int | None = None,
) -> None:
    """Predict and explain tips using an exported model (latest version by default)."""
    tip_model = ModelRegistry(spark, registry).load(model, version)
    tip_model.explain(
        features.extract_features(spark.read.parquet(trips))
    ).write.parquet(output)


def answer(
    spark: SparkSession,
    requests: str,
    registry: str,
    output: str,
    model: str = "tip_model",
) -> None:
    """Score the JSON requests that have arrived since the last run."""
    job = RequestScoringJob(output, ModelRegistry(spark, registry).load_all(model))
    job.catch_up(read_inbox(spark, requests, REQUESTS_SCHEMA))


_COMMANDS = (
    query,
    restore,
    audit,
    ingest_trips,
    ingest_zones,
    load_month,
    load_scheduled,
    backfill,
    load_folder,
    watch,
    build,
    lay_out,
    read_range,
    convert,
    publish,
    write_month,
    train,
    train_table,
    train_and_serve,
    feature_info,
    predict,
    answer,
)

_OPTIONS = {
    "batch_size": {"type": int, "help": "rows per insert batch"},
    "by_day_of": {"help": "time column whose date partitions the table"},
    "cluster_by": {"nargs": "+", "help": "one to four columns that order the files"},
    "connections": {
        "type": int,
        "help": "how many tasks may talk to the database at once",
    },
    "data": {"help": "data folder with one <table>.parquet per table"},
    "files": {"help": "folder of monthly gzip CSV files"},
    "first": {"type": Month.parse, "help": "first month, as yyyy-MM"},
    "first_day": {"type": date.fromisoformat, "help": "first day, as yyyy-MM-dd"},
    "in_pieces": {
        "action": "store_true",
        "help": "make each file a folder of gzip pieces",
    },
    "jdbc_properties": {
        "type": Path,
        "help": "file of key=value lines, such as user and password",
    },
    "jdbc_url": {"help": "JDBC URL of the database"},
    "label": {"help": "numeric column to predict"},
    "last": {"type": Month.parse, "help": "last month, as yyyy-MM"},
    "last_day": {"type": date.fromisoformat, "help": "last day, as yyyy-MM-dd"},
    "model": {"help": "name of the model"},
    "month": {"type": int, "choices": range(1, 13), "metavar": "1..12"},
    "months": {"type": Month.parse, "nargs": "+", "help": "months, as yyyy-MM"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "as listed below",
    },
    "ordinary_csv": {
        "action": "store_true",
        "help": "also take plain files, CRLF and quotes",
    },
    "output": {"help": "folder to write to"},
    "registry": {"help": "folder of exported models"},
    "requests": {"help": "folder in which Parquet request logs arrive"},
    "require_range": {
        "action": "store_true",
        "help": "refuse reads without a range of days",
    },
    "rows": {"help": "path of a Parquet table of numbers and texts"},
    "scheduled_for": {
        "type": date.fromisoformat,
        "help": "the run's date, as yyyy-MM-dd",
    },
    "service": {"choices": _SERVICE_NAMES},
    "services": {"choices": _SERVICE_NAMES, "nargs": "+"},
    "table": {"help": "name of the table"},
    "test_run": {"action": "store_true", "help": "cap each staging view at 100 rows"},
    "trips": {"help": "path of typed trips in Parquet"},
    "tune": {
        "action": "store_true",
        "help": "search L1 and L2 penalties and keep the best",
    },
    "version": {"type": int, "help": "model version"},
    "warehouse": {"help": "folder of the raw, staging and core layers"},
    "year": {"type": int},
    "years": {"type": int, "nargs": "+"},
    "zones": {"help": "CSV file of the zone lookup"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, print its result and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripyard").setLevel(logging.INFO)
    try:
        result = options.pop("command")(start_session(), **options)
    except database.FileRefused as exc:
        log.error("nothing was loaded: %s", exc)
        return 1
    if isinstance(result, DataFrame):
        writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
        writer.writerow(result.columns)
        writer.writerows(result.toLocalIterator())
    else:
        for item in result or ():
            print(item)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tripyard", description="Spark jobs over taxi trip records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            epilog=_format_query_summaries() if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=is_required,
                default=None if is_required else parameter.default,
                **_OPTIONS[parameter.name],
            )
    return parser


def _format_query_summaries() -> str:
    return "named queries:\n" + "\n".join(
        f"  {name}\n      {function.__doc__.splitlines()[0]}"
        for name, function in named_queries().items()
    )


def _load_database_config(url: str, properties_file: Path | None) -> Database:
    lines = properties_file.read_text().splitlines() if properties_file else []
    return Database(url, dict(line.split("=", 1) for line in lines if "=" in line))
