"""The two taxi services and their trip record schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tripyard.months import Month


@dataclass(frozen=True)
class Service:
    """A taxi service. ``layout`` maps its column names to SQL types, in file order."""

    name: str
    pickup: str
    dropoff: str
    layout: Mapping[str, str] = field(compare=False, repr=False)

    @property
    def label(self) -> str:
        """The display name used in reports."""
        return self.name.capitalize()

    @property
    def dataset(self) -> str:
        """The prefix of the service's file and table names."""
        return f"{self.name}_tripdata"

    @property
    def csv_pattern(self) -> str:
        """The glob pattern matching all of the service's CSV files."""
        return f"{self.dataset}_????-??.csv.gz"

    def csv_name(self, month: Month) -> str:
        """Return the published gzip CSV file name for a month."""
        return f"{self.dataset}_{month}.csv.gz"

    def parquet_name(self, month: Month) -> str:
        """Return the published Parquet file name for a month."""
        return f"{self.dataset}_{month}.parquet"

    def with_common_times(self, trips: DataFrame) -> DataFrame:
        """Rename the timestamp columns to the names shared by both services."""
        return trips.withColumnsRenamed(
            {self.pickup: "pickup_datetime", self.dropoff: "dropoff_datetime"}
        )


# The published schema of each service, with columns in file order.
YELLOW = Service(
    name="yellow",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    layout={
        "vendorid": "bigint",
        "tpep_pickup_datetime": "timestamp_ntz",
        "tpep_dropoff_datetime": "timestamp_ntz",
        "passenger_count": "bigint",
        "trip_distance": "double",
        "ratecodeid": "bigint",
        "store_and_fwd_flag": "string",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "payment_type": "bigint",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "congestion_surcharge": "double",
    },
)

GREEN = Service(
    name="green",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    layout={
        "vendorid": "bigint",
        "lpep_pickup_datetime": "timestamp_ntz",
        "lpep_dropoff_datetime": "timestamp_ntz",
        "store_and_fwd_flag": "string",
        "ratecodeid": "bigint",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "passenger_count": "bigint",
        "trip_distance": "double",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "ehail_fee": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "payment_type": "bigint",
        "trip_type": "bigint",
        "congestion_surcharge": "double",
    },
)

SERVICES = (GREEN, YELLOW)


def get_service(name: str) -> Service:
    """Look up a service by name, raising ``ValueError`` if it is unknown."""
    for service in SERVICES:
        if service.name == name:
            return service
    raise ValueError(f"unknown service {name!r}: expected 'green' or 'yellow'")
