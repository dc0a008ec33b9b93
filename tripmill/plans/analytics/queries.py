"""Entry points that run the standard reports and models on the operational tables in a dataset directory."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.dates import timestamp_ntz_literal
from tripmill.functions.trips import is_cancelled, trip_minutes
from tripmill.operators.joins import without_children
from tripmill.plans import REPORTING_TIME
from tripmill.plans.analytics import (
    drivers,
    histories,
    models,
    passengers,
    routes,
    trips,
)
from tripmill.plans.operational.tables import (
    DRIVER_LICENSES,
    DRIVERS,
    LOCATIONS,
    PASSENGERS,
    PAYMENT_METHODS,
    TRIP_CANCELLATIONS,
    TRIPS,
    VEHICLE_ASSIGNMENTS,
)
from tripmill.sources.dataset import read_table, read_tables

# Models are trained on trips requested before this timestamp and score the remaining trips.
TRAINING_CUTOFF = datetime(2026, 1, 1)

RECENT_WINDOWS = {f"last_{days}_days": timedelta(days=days) for days in (1, 7, 30, 90)}


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts, cancellation rate and average rating per driver, including drivers with no trips."""
    return drivers.build_scorecards(*read_tables(spark, data_dir, DRIVERS, TRIPS))


def idle_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drivers who signed up but have no trips."""
    return drivers.find_drivers_without_trips(
        *read_tables(spark, data_dir, DRIVERS, TRIPS)
    )


def driver_top_trip(spark: SparkSession, data_dir: str, count: int = 1) -> DataFrame:
    """Return each driver's top ``count`` trips by fare."""
    return drivers.get_highest_fare_trips(
        *read_tables(spark, data_dir, DRIVERS, TRIPS), count
    )


def top_earner_trips(
    spark: SparkSession, data_dir: str, count: int = 10, offset: int = 0
) -> DataFrame:
    """Return all completed trips of the highest-earning drivers, for payout audits."""
    return drivers.get_top_earner_trips(
        *read_tables(spark, data_dir, DRIVERS, TRIPS), count, offset
    )


def driver_fanout_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip, licence and assignment totals per driver, without double counting from join fan-out."""
    return drivers.compute_driver_totals(
        *read_tables(
            spark, data_dir, DRIVERS, TRIPS, DRIVER_LICENSES, VEHICLE_ASSIGNMENTS
        )
    )


def drivers_with_valid_license(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return all drivers with their valid licences, including drivers who have none."""
    return drivers.with_valid_licenses(
        *read_tables(spark, data_dir, DRIVERS, DRIVER_LICENSES), as_of.date()
    )


def driver_vehicle_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current vehicle assignments, including unassigned drivers and assignments with no matching driver."""
    return drivers.with_open_assignments(
        *read_tables(spark, data_dir, DRIVERS, VEHICLE_ASSIGNMENTS)
    )


def driver_trip_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each driver's trips in request order."""
    return histories.number_trips(*read_tables(spark, data_dir, TRIPS, DRIVERS))


def driver_running_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of each driver's earnings at each trip."""
    return histories.compute_running_earnings(
        *read_tables(spark, data_dir, TRIPS, DRIVERS)
    )


def driver_fare_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fare with the same driver's previous and next fares."""
    return histories.compute_fare_changes(*read_tables(spark, data_dir, TRIPS, DRIVERS))


def driver_moving_average(
    spark: SparkSession, data_dir: str, span: int = 7
) -> DataFrame:
    """Return each driver's moving average fare and rating over a trailing window of ``span`` trips."""
    return histories.compute_moving_averages(
        *read_tables(spark, data_dir, TRIPS, DRIVERS), span
    )


def trip_fare_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all trips by fare."""
    return histories.rank_fares(*read_tables(spark, data_dir, TRIPS, DRIVERS))


def trip_fare_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fare as a percentage of its driver's earnings and of overall earnings."""
    return histories.compute_fare_shares(*read_tables(spark, data_dir, TRIPS, DRIVERS))


def completed_trip_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed trips enriched with driver, passenger and city names."""
    return trips.build_completed_trip_log(
        *read_tables(spark, data_dir, TRIPS, DRIVERS, PASSENGERS, LOCATIONS)
    )


def trip_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's date parts, formatted request time and duration."""
    return trips.build_time_labels(read_table(spark, data_dir, TRIPS))


def trip_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and average duration by day, week, month, hour and weekday."""
    return trips.aggregate_by_time_bucket(read_table(spark, data_dir, TRIPS))


def recent_trip_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return trip, cancellation and fare totals for the 1, 7, 30 and 90 days before ``as_of``."""
    return trips.aggregate_recent_activity(
        read_table(spark, data_dir, TRIPS), as_of, RECENT_WINDOWS
    )


def cancellation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellation counts, average wait time and lost fares by cancelling party and reason."""
    return trips.aggregate_cancellations_by_cause(
        *read_tables(spark, data_dir, TRIPS, TRIP_CANCELLATIONS)
    )


def served_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed trip counts and fares for served routes only, which scales to any number of locations."""
    return routes.aggregate_routes(read_table(spark, data_dir, TRIPS))


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination matrix of completed trips, including unserved routes."""
    return routes.build_origin_destination_matrix(
        *read_tables(spark, data_dir, TRIPS, LOCATIONS)
    )


def unused_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment methods that are not referenced by any trip."""
    unused = without_children(
        *read_tables(spark, data_dir, PAYMENT_METHODS, TRIPS), "payment_method_id"
    )
    return unused.select("payment_method_id", "name")


def vehicles_not_in_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag assigned vehicles that no trip references, and whether null vehicle IDs make that inconclusive."""
    return trips.check_vehicle_usage(
        *read_tables(spark, data_dir, VEHICLE_ASSIGNMENTS, TRIPS)
    )


def approx_active_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active passengers and drivers, per month and overall."""
    return trips.estimate_active_users(read_table(spark, data_dir, TRIPS))


def passenger_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trip activity for each passenger sign-up cohort."""
    return passengers.compute_cohort_activity(
        *read_tables(spark, data_dir, PASSENGERS, TRIPS)
    )


def passenger_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate passenger accounts by shared email or phone number."""
    return passengers.find_duplicate_accounts(read_table(spark, data_dir, PASSENGERS))


def trip_duration_model(
    spark: SparkSession, data_dir: str, training_ends: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on plausible trips before ``training_ends`` and return predicted and actual minutes for later ones."""
    plausible_trips = models.filter_plausible_trips(read_table(spark, data_dir, TRIPS))
    is_training = F.col("requested_at") < timestamp_ntz_literal(training_ends)
    predictions = models.DurationModel.fit(plausible_trips.filter(is_training)).predict(
        plausible_trips.filter(~is_training)
    )
    return predictions.select(
        "trip_id", trip_minutes().alias("actual_minutes"), "predicted_minutes"
    )


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, training_ends: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on trips before ``training_ends`` and return the cancellation risk and outcome for later ones."""
    all_trips = read_table(spark, data_dir, TRIPS)
    is_training = F.col("requested_at") < timestamp_ntz_literal(training_ends)
    predictions = models.CancellationModel.fit(all_trips.filter(is_training)).predict(
        all_trips.filter(~is_training)
    )
    return predictions.select("trip_id", is_cancelled().alias("was_cancelled"), "risk")
