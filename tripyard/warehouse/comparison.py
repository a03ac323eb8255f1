"""Four storage layouts of the same trips, and the benchmark queries used to compare them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from tripyard.functions.dates import within_date_range
from tripyard.functions.quoting import text
from tripyard.operators.frames import union_all
from tripyard.services import Service
from tripyard.session import run_concurrently
from tripyard.warehouse.layer import Layer
from tripyard.warehouse.layouts import DayTable

PICKUP_DAY = "pickup_day"
# Layouts partitioned by pickup day, mapped to their clustering columns.
PARTITIONED_LAYOUTS = {"partitioned": (), "clustered": ("vendorid",)}
LAYOUTS = ("external", "plain", *PARTITIONED_LAYOUTS)


@dataclass(frozen=True)
class BenchmarkQuery:
    """A trip count, optionally filtered by pickup date range (``days``) and ``vendor``.

    If ``distinct`` columns are given, counts their distinct combinations, including nulls.
    """

    name: str
    distinct: tuple[str, ...] = ()
    days: tuple[date, date] | None = None
    vendor: int | None = None

    def filter(self, service: Service) -> str:
        """Return the SQL predicate that selects the trips to count."""
        date_filter = (
            within_date_range(service.pickup, *self.days) if self.days else "true"
        )
        return (
            date_filter
            if self.vendor is None
            else f"{date_filter} AND vendorid = {self.vendor:d}"
        )

    def count(self, service: Service) -> str:
        """Return the SQL aggregate expression that computes the count."""
        count_arg = (
            f"DISTINCT struct({', '.join(self.distinct)})" if self.distinct else "*"
        )
        return f"count({count_arg}) FILTER (WHERE {self.filter(service)})"


TOTAL_ROWS = BenchmarkQuery("total_rows")
JUNE_VENDORS = BenchmarkQuery(
    "june_vendors", ("vendorid",), (date(2019, 6, 1), date(2019, 6, 30))
)
VENDOR_TRIPS = BenchmarkQuery(
    "vendor_trips", days=(date(2019, 6, 1), date(2020, 12, 31)), vendor=1
)
PICKUP_ZONES = BenchmarkQuery("pickup_zones", ("pulocationid",))
ROUTES = BenchmarkQuery("routes", ("pulocationid", "dolocationid"))


@dataclass(frozen=True)
class LayoutSet:
    """A service's external table in a layer, and its plain, partitioned and clustered copies."""

    layer: Layer
    service: Service

    def table(self, layout: str) -> str:
        """Return the table name for a layout."""
        return f"{self.service.dataset}_{layout}"

    def build_copies(self) -> None:
        """Create or replace the three materialized copies, scanning the external table once."""
        external_df = self.layer.read(self.table("external"))
        plain_df = self.layer.replace_table(self.table("plain"), external_df)

        def write_partitioned(layout: str) -> DayTable:
            table_name = self.table(layout)
            pickup_col = self.service.pickup
            return DayTable.write(
                self.layer,
                table_name,
                plain_df,
                pickup_col,
                PICKUP_DAY,
                PARTITIONED_LAYOUTS[layout],
            )

        run_concurrently(
            self.layer.spark,
            write_partitioned,
            PARTITIONED_LAYOUTS,
            at_once=len(PARTITIONED_LAYOUTS),
        )

    def trips(self, layout: str, query: BenchmarkQuery) -> DataFrame:
        """Read a layout's table, pruning to the query's date range if it is partitioned."""
        if layout in PARTITIONED_LAYOUTS:
            return DayTable.open(self.layer, self.table(layout)).read(*query.days or ())
        return self.layer.read(self.table(layout))

    def answers(self, queries: Sequence[BenchmarkQuery]) -> DataFrame:
        """Run the queries on every layout, returning one row per layout and one column per query.

        Partitioned tables are scanned once per query, pruned to its date range. The other layouts
        cannot be pruned by date, so they evaluate all queries in a single scan.
        """
        results = []
        for layout in LAYOUTS:
            if layout in PARTITIONED_LAYOUTS:
                results += [
                    self._ask(layout, self.trips(layout, q), [q]) for q in queries
                ]
            else:
                results.append(
                    self._ask(layout, self.layer.read(self.table(layout)), queries)
                )
        query_names = [query.name for query in queries]
        return (
            union_all(results)
            .groupBy("layout")
            .pivot("question", query_names)
            .max("answer")
        )

    def _ask(
        self, layout: str, trips_df: DataFrame, queries: Sequence[BenchmarkQuery]
    ) -> DataFrame:
        map_entries_sql = ", ".join(
            f"{text(q.name)}, {q.count(self.service)}" for q in queries
        )
        return (
            trips_df.filter(
                " OR ".join(query.filter(self.service) for query in queries)
            )
            .selectExpr(f"map({map_entries_sql}) AS counts")
            .select(
                lit(layout).alias("layout"),
                explode("counts").alias("question", "answer"),
            )
        )
