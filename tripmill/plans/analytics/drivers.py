"""Driver-level analytics. Drivers are keyed by ID, so drivers with the same name are never merged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.numbers import percentage, rounded_mean
from tripmill.functions.trips import is_cancelled, is_completed, trip_fare
from tripmill.operators.joins import (
    join_parents_to_children,
    with_child_aggregates,
    without_children,
)
from tripmill.operators.ordering import first_per_key, paginate


def select_driver_names(drivers: DataFrame) -> DataFrame:
    """Select ``driver_id`` and ``driver_name`` for each driver."""
    return drivers.select("driver_id", F.col("name").alias("driver_name"))


def build_scorecards(drivers: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute trip counts, cancellation rate and average rating per driver.

    Drivers with no trips get zero counts and null ratios.
    """
    count_aggs = {
        "total_trips": F.count("*"),
        "completed_trips": F.count_if(is_completed()),
        "cancelled_trips": F.count_if(is_cancelled()),
    }
    rating_aggs = {"avg_rating": rounded_mean("driver_rating", precision=3)}
    cancellation_rate = percentage(F.col("cancelled_trips"), F.col("total_trips"))
    return with_child_aggregates(
        select_driver_names(drivers), trips, "driver_id", count_aggs, rating_aggs
    ).select(
        "driver_id",
        "driver_name",
        *count_aggs,
        cancellation_rate.alias("cancellation_rate"),
        "avg_rating",
    )


def find_drivers_without_trips(drivers: DataFrame, trips: DataFrame) -> DataFrame:
    """Return drivers with no trips of any status."""
    return without_children(select_driver_names(drivers), trips, "driver_id")


def get_highest_fare_trips(
    drivers: DataFrame, trips: DataFrame, count: int = 1
) -> DataFrame:
    """Return each driver's top ``count`` trips by fare, breaking ties by lowest trip ID."""
    fares = trips.select("driver_id", "trip_id", trip_fare().alias("fare_amount"))
    top_trips = first_per_key(
        fares, ["driver_id"], [F.desc("fare_amount"), "trip_id"], count
    )
    return select_driver_names(drivers).join(top_trips, "driver_id")


def get_top_earner_trips(
    drivers: DataFrame, trips: DataFrame, count: int, offset: int = 0
) -> DataFrame:
    """Return all completed trips of the top ``count`` drivers by earnings, after skipping ``offset`` drivers."""
    fares = trips.filter(is_completed()).select(
        "trip_id", "driver_id", "requested_at", trip_fare().alias("fare_amount")
    )
    earnings = select_driver_names(drivers).join(
        fares.groupBy("driver_id").agg(F.sum("fare_amount").alias("earned")),
        "driver_id",
    )
    top_earners = paginate(earnings, [F.desc("earned"), "driver_id"], count, offset)
    return fares.join(top_earners, "driver_id").selectExpr(
        *fares.columns, "driver_name", "position AS driver_position"
    )


def compute_driver_totals(
    drivers: DataFrame, trips: DataFrame, licenses: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return one row per driver with the total fare and counts of trips, licences, assignments and vehicles."""
    assignment_counts = assignments.groupBy("driver_id", "vehicle_id").count()
    child_aggs = (
        (trips, {"trip_count": F.count("*"), "total_fare": F.sum(trip_fare())}),
        (licenses, {"license_count": F.count("*")}),
        (
            assignment_counts,
            {
                "assignment_count": F.sum("count"),
                "vehicle_count": F.count("vehicle_id"),
            },
        ),
    )
    totals = drivers.select("driver_id")
    for child_df, aggs in child_aggs:
        totals = with_child_aggregates(totals, child_df, "driver_id", aggs)
    return totals


def with_valid_licenses(
    drivers: DataFrame, licenses: DataFrame, today: date
) -> DataFrame:
    """Left join drivers to their current, unexpired licences. Drivers with none get null licence columns."""
    valid_licenses = licenses.filter(
        F.col("is_current") & (F.col("expiry_date") >= F.lit(today))
    )
    joined = join_parents_to_children(
        select_driver_names(drivers), valid_licenses, "driver_id"
    )
    return joined.select(
        "driver_id", "driver_name", "license_id", "license_number", "expiry_date"
    )


def with_open_assignments(drivers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Full outer join drivers to their open vehicle assignments, labelling each row with ``match_kind``."""
    known_drivers = select_driver_names(drivers).withColumn("is_known", F.lit(True))
    open_assignments = assignments.filter(F.col("unassigned_at").isNull())
    joined = join_parents_to_children(
        known_drivers, open_assignments, "driver_id", keep_orphans=True
    )
    match_kind = (
        F.when(F.col("is_known").isNull(), "assignment_only")
        .when(F.col("assignment_id").isNull(), "driver_only")
        .otherwise("both")
    )
    return joined.select(
        "driver_id",
        "driver_name",
        "assignment_id",
        "vehicle_id",
        match_kind.alias("match_kind"),
    )
