"""Publish the models to the catalog in dependency order."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from tripyard.functions.quoting import text
from tripyard.ingest.landing import load_services
from tripyard.models.core import build_trip_facts, build_zone_dimension
from tripyard.models.staging import staging_checks, staging_sql, union_staged
from tripyard.operators.checks import run_checks
from tripyard.operators.frames import union_all
from tripyard.services import GREEN, SERVICES, Service
from tripyard.warehouse.external import create_external_parquet_table
from tripyard.warehouse.layer import Layer

log = logging.getLogger(__name__)

ZONE_SEED = "zone_lookup"
DIM_ZONES = "dim_zones"
FACT_TRIPS = "fact_trips"

_LAYERS = ("raw", "staging", "core")


def staging_view_name(service: Service) -> str:
    """Return the name of a service's staging view."""
    return f"stg_{service.dataset}"


@dataclass(frozen=True)
class StarSchema:
    """A star schema in three layers: raw (sources and seed), staging views and core tables."""

    raw: Layer
    staging: Layer
    core: Layer

    @classmethod
    def at(cls, spark: SparkSession, folder: str, prefix: str = "trips") -> StarSchema:
        """Use databases ``<prefix>_raw``, ``<prefix>_staging`` and ``<prefix>_core`` under ``folder``."""
        return cls(
            *(
                Layer(spark, f"{prefix}_{layer}", f"{folder}/{layer}")
                for layer in _LAYERS
            )
        )

    @classmethod
    def private(cls, spark: SparkSession) -> StarSchema:
        """Create empty layers in the shared folder, isolated from other runs."""
        return cls(*(Layer.private(spark, layer) for layer in _LAYERS))

    def declare_source(self, service: Service, path: str) -> None:
        """Register an external Parquet table as a service's source instead of a landing table."""
        create_external_parquet_table(self.raw, service.dataset, path)

    def store_seed(self, zone_lookup: DataFrame) -> DataFrame:
        """Overwrite the zone lookup seed table."""
        return self.raw.replace_table(ZONE_SEED, zone_lookup)

    def publish_staging(self, service: Service, test_run: bool = False) -> DataFrame:
        """Create or replace a service's staging view over its source table."""
        source_types = dict(self.raw.read(service.dataset).dtypes)
        query = staging_sql(
            self.raw.qualified(service.dataset), source_types, service, test_run
        )
        return self.staging.replace_view(staging_view_name(service), query)

    def publish_all_staging(self, test_run: bool = False) -> None:
        """Create or replace both staging views."""
        for service in SERVICES:
            self.publish_staging(service, test_run)

    def staged_trips(self) -> DataFrame:
        """Return the union of both staging views with a ``service_type`` column."""
        return union_staged(
            {s: self.staging.read(staging_view_name(s)) for s in SERVICES}
        )

    def build_dimension(self) -> DataFrame:
        """Rebuild the zone dimension from the seed."""
        return self.core.replace_table(
            DIM_ZONES, build_zone_dimension(self.raw.read(ZONE_SEED))
        )

    def build_facts(self) -> DataFrame:
        """Rebuild the fact table from the staging views and the dimension."""
        facts = build_trip_facts(self.staged_trips(), self.core.read(DIM_ZONES))
        return self.core.replace_table(FACT_TRIPS, facts)

    def build(self, zone_lookup: DataFrame, test_run: bool = False) -> DataFrame:
        """Rebuild every model from the source tables, and return the fact table."""
        self.store_seed(zone_lookup)
        self.publish_all_staging(test_run)
        self.build_dimension()
        return self.build_facts()

    def test(self, service: Service = GREEN) -> list[Row]:
        """Run the data quality checks on a staging view, log failures, and return all results."""
        view = staging_view_name(service)
        checks = staging_checks(self.raw.read(ZONE_SEED))
        results = run_checks(self.staging.read(view), checks).collect()
        for check, column, failures, _, status in results:
            if status != "pass":
                log.warning(
                    "%s on %s.%s has %d failures", check, view, column, failures
                )
        return results

    def build_and_test(
        self, zone_lookup: DataFrame, test_run: bool = False
    ) -> DataFrame:
        """Rebuild every model, run the data quality checks, and return the fact table."""
        facts = self.build(zone_lookup, test_run)
        self.test()
        return facts

    def refresh_from_files(
        self, folder: str, zone_lookup: DataFrame, test_run: bool = False
    ) -> DataFrame:
        """Ingest new CSV files from ``folder``, rebuild and test, and return the fact table."""
        load_services(self.raw, folder, [service.name for service in SERVICES])
        return self.build_and_test(zone_lookup, test_run)

    def inventory(self) -> DataFrame:
        """List each published model with its layer, materialization, and row and column counts."""
        models = [
            ("staging", self.staging, staging_view_name(service))
            for service in SERVICES
        ]
        models += [("core", self.core, DIM_ZONES), ("core", self.core, FACT_TRIPS)]
        return union_all(_describe_model(*model) for model in models)


def _describe_model(layer_name: str, layer: Layer, model_name: str) -> DataFrame:
    df = layer.read(model_name)
    return df.selectExpr(
        f"{text(model_name)} AS model_name",
        f"{text(layer_name)} AS layer",
        f"{text('view' if layer.is_view(model_name) else 'table')} AS stored_as",
        "count(*) AS row_count",
        f"{len(df.columns)} AS column_count",
    )
