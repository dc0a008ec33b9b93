"""SQL views over the operational database.

The views are not materialised, so derived values such as fares and usage counts never go stale.
Trips are aggregated before they are joined to avoid skew from high-volume drivers.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.trips import FARE_SQL, MINUTES_SQL
from tripmill.plans.operational.tables import (
    DRIVERS,
    LOCATIONS,
    PASSENGERS,
    PROMO_CODES,
    TRIP_CANCELLATIONS,
    TRIPS,
)
from tripmill.schema import TableSpec
from tripmill.sources import catalog
from tripmill.sources.dataset import live_source_sql


@dataclass(frozen=True)
class View:
    """A named Spark SQL query with a ``{name}`` placeholder for each of its ``tables``."""

    name: str
    tables: tuple[TableSpec, ...]
    query: str

    def save(self, spark: SparkSession, database: str) -> None:
        """Create or replace the view in a catalog database that contains its source tables."""
        table_refs = {
            spec.name: catalog.quote_identifier(f"{database}.{spec.name}")
            for spec in self.tables
        }
        catalog.create_view(
            spark, f"{database}.{self.name}", self.query.format(**table_refs)
        )

    def create_temporary(self, spark: SparkSession, data_dir: str) -> None:
        """Create or replace a session-scoped temporary view over the tables in ``data_dir``."""
        table_refs = {
            spec.name: live_source_sql(spark, data_dir, spec) for spec in self.tables
        }
        catalog.create_view(
            spark, self.name, self.query.format(**table_refs), temporary=True
        )

    def suits(self, columns_by_table: Mapping[str, Collection[str]]) -> bool:
        """Return whether the view is compatible with these tables. Normalised rides lack the fare component columns."""
        has_tables = all(spec.name in columns_by_table for spec in self.tables)
        return has_tables and (
            FARE_SQL not in self.query or "base_fare" in columns_by_table[TRIPS.name]
        )


TRIP_DETAILS = View(
    "trip_details",
    (TRIPS, TRIP_CANCELLATIONS),
    f"""
    SELECT trip.*, {FARE_SQL} AS fare_amount, {MINUTES_SQL} AS duration_minutes,
           cancelled_at, cancelled_by, cancellation_reason
    FROM {{trips}} AS trip
    LEFT JOIN {{trip_cancellations}} AS cancellation ON cancellation.trip_id = trip.trip_id
    """,
)

COMPLETED_TRIPS = View(
    "completed_trips",
    (TRIPS, DRIVERS, PASSENGERS, LOCATIONS),
    f"""
    SELECT trip_id, driver.name AS driver_name, passenger.name AS passenger_name, pickup.city_name AS pickup_city,
           dropoff.city_name AS dropoff_city, fare_amount, requested_at
    FROM (SELECT *, {FARE_SQL} AS fare_amount FROM {{trips}} WHERE status = 'completed')
    JOIN {{drivers}} AS driver USING (driver_id)
    JOIN {{passengers}} AS passenger USING (passenger_id)
    JOIN {{locations}} AS pickup ON pickup.location_id = pickup_location_id
    JOIN {{locations}} AS dropoff ON dropoff.location_id = dropoff_location_id
    """,
)

PROMO_USAGE = View(
    "promo_usage",
    (PROMO_CODES, TRIPS),
    """
    WITH uses AS (SELECT promo_code_id, count(*) AS trips FROM {trips} GROUP BY promo_code_id)
    SELECT promo.*, coalesce(uses.trips, 0) AS times_used
    FROM {promo_codes} AS promo
    LEFT JOIN uses ON uses.promo_code_id = promo.promo_code_id
    """,
)

DRIVER_CANCELLATIONS = View(
    "driver_cancellations",
    (DRIVERS, TRIPS),
    """
    WITH driven AS (
        SELECT driver_id, count(*) AS trips, count_if(status = 'cancelled') AS cancelled
        FROM {trips} GROUP BY driver_id
    )
    SELECT driver_id, name AS driver_name, coalesce(trips, 0) AS total_trips, coalesce(cancelled, 0) AS cancelled_trips,
           CAST(100.00 * cancelled / trips AS DECIMAL(5,2)) AS cancellation_rate
    FROM {drivers} LEFT JOIN driven USING (driver_id)
    """,
)

VIEWS = (TRIP_DETAILS, COMPLETED_TRIPS, PROMO_USAGE, DRIVER_CANCELLATIONS)


def compute_view_totals(spark: SparkSession, database: str) -> DataFrame:
    """Return the current row count, trip count and, where available, total fare of each view in ``database``."""
    trip_level_aggregates = "count(*) AS trip_count, CAST(coalesce(sum(fare_amount), 0) AS DECIMAL(24,2)) AS total_fare"
    aggregates_by_view = {
        TRIP_DETAILS: trip_level_aggregates,
        COMPLETED_TRIPS: trip_level_aggregates,
        PROMO_USAGE: "coalesce(sum(times_used), 0), NULL",
        DRIVER_CANCELLATIONS: "coalesce(sum(cancelled_trips), 0), NULL",
    }
    queries = (
        f"SELECT '{view.name}' AS view_name, count(*) AS row_count, {aggregates} FROM {catalog.quote_identifier(database)}.{view.name}"
        for view, aggregates in aggregates_by_view.items()
    )
    return spark.sql(" UNION ALL ".join(queries))
