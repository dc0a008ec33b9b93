"""Completed trip aggregates by pickup and dropoff location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.numbers import truncated_quotient
from tripmill.functions.trips import is_completed, trip_fare
from tripmill.operators.ordering import number_rows

_ROUTE_KEYS = ["pickup_location_id", "dropoff_location_id"]


def aggregate_routes(trips: DataFrame) -> DataFrame:
    """Count completed trips and sum their fares per route. Routes with no completed trips are omitted."""
    trips_by_route = trips.filter(is_completed()).groupBy(*_ROUTE_KEYS)
    return trips_by_route.agg(
        F.count("*").alias("trip_count"), F.sum(trip_fare()).alias("total_fare")
    )


def build_origin_destination_matrix(
    trips: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return completed trip counts and fares for every pair of locations, with 0 for unserved routes.

    The output size is quadratic in the number of locations, which is fine at city level. For
    finer-grained locations, use ``aggregate_routes``. Trips are aggregated before the join to avoid fan-out.
    """
    return (
        _generate_matrix_cells(locations)
        .join(aggregate_routes(trips), _ROUTE_KEYS, "left")
        .fillna(0)
    )


def _generate_matrix_cells(locations: DataFrame) -> DataFrame:
    """Generate all origin-destination index pairs from a distributed range, then join each to its locations."""
    indexed_locations = number_rows(
        locations.select("location_id", "city_name"), ["location_id"], "place"
    )
    num_locations = indexed_locations.count()
    index_pairs = locations.sparkSession.range(num_locations * num_locations).select(
        (truncated_quotient(F.col("id"), F.lit(num_locations)) + 1).alias("origin"),
        (F.col("id") % num_locations + 1).alias("destination"),
    )
    return (
        index_pairs.join(
            indexed_locations.toDF("pickup_location_id", "pickup_city", "origin"),
            "origin",
        )
        .join(
            indexed_locations.toDF(
                "dropoff_location_id", "dropoff_city", "destination"
            ),
            "destination",
        )
        .select(*_ROUTE_KEYS, "pickup_city", "dropoff_city")
    )
