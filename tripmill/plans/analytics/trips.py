"""Trip reports: the completed trip log, cancellations, time-based aggregates and vehicle usage."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions import dates
from tripmill.functions.numbers import ratio
from tripmill.functions.trips import is_cancelled, is_completed, trip_fare, trip_seconds
from tripmill.operators.joins import with_absence_flags
from tripmill.operators.reshape import explode_labelled_values
from tripmill.scratch import stage
from tripmill.sources.generated import create_literal_df


def build_completed_trip_log(
    trips: DataFrame, drivers: DataFrame, passengers: DataFrame, locations: DataFrame
) -> DataFrame:
    """Enrich completed trips with driver, passenger and city names, dropping trips with unmatched foreign keys."""
    cities = locations.select("location_id", "city_name")
    name_cols = ("driver_name", "passenger_name", "pickup_city", "dropoff_city")
    return (
        trips.filter(is_completed())
        .withColumn("fare_amount", trip_fare())
        .join(
            drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id"
        )
        .join(
            passengers.select("passenger_id", F.col("name").alias("passenger_name")),
            "passenger_id",
        )
        .join(cities.toDF("pickup_location_id", "pickup_city"), "pickup_location_id")
        .join(cities.toDF("dropoff_location_id", "dropoff_city"), "dropoff_location_id")
        .select("trip_id", *name_cols, "fare_amount", "requested_at")
    )


def aggregate_cancellations_by_cause(
    trips: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Compute cancellation count, percentage, average wait time and lost fares by cancelling party and reason."""
    wait_seconds = F.expr("CAST(cancelled_at - requested_at AS DECIMAL(18,6))")
    cancelled_trips = trips.filter(is_cancelled()).select(
        "trip_id", "requested_at", trip_fare().alias("fare_amount")
    )
    cause_metrics = stage(
        cancelled_trips.join(cancellations, "trip_id")
        .groupBy(
            "cancelled_by", F.coalesce("cancellation_reason", F.lit("")).alias("reason")
        )
        .agg(
            F.count("*").alias("cancelled_trips"),
            ratio(F.sum(wait_seconds), F.count("*") * 60).alias("avg_wait_minutes"),
            F.sum("fare_amount").alias("lost_fare"),
        )
    )
    pct_of_all = ratio(
        F.col("cancelled_trips") * 100,
        cause_metrics.agg(F.sum("cancelled_trips")).scalar(),
    ).alias("pct_of_all")
    return cause_metrics.select(
        "cancelled_by",
        "reason",
        "cancelled_trips",
        pct_of_all,
        "avg_wait_minutes",
        "lost_fare",
    )


def build_time_labels(trips: DataFrame) -> DataFrame:
    """Return each trip's request time as date parts and formatted strings, and its duration rounded to 0.1 minutes."""
    requested_at = F.col("requested_at")
    return trips.select(
        "trip_id",
        dates.period_start(requested_at, "day").cast("timestamp_ntz").alias("trip_day"),
        F.hour(requested_at).alias("hour_of_day"),
        dates.day_of_week(requested_at).alias("day_of_week"),
        dates.date_label(requested_at).alias("ymd"),
        dates.display_label(requested_at).alias("pretty"),
        F.round(trip_seconds() / 60, 1).cast("decimal(12,1)").alias("duration_minutes"),
    )


def aggregate_by_time_bucket(trips: DataFrame) -> DataFrame:
    """Compute trip counts and average duration by day, week, month, hour of day and weekday.

    Trips are pre-aggregated by hour once, and all five grains are rolled up from that result.
    """
    hourly_totals = trips.groupBy(
        F.col("requested_at").cast("date").alias("day"),
        F.hour("requested_at").alias("hour"),
    ).agg(
        F.count("*").alias("trips"),
        F.count("completed_at").alias("ended"),
        F.sum(trip_seconds()).alias("seconds"),
    )
    day = F.col("day")
    buckets = {
        **{
            period: dates.date_label(dates.period_start(day, period))
            for period in ("day", "week", "month")
        },
        "hour": dates.pad_two_digits(F.col("hour")),
        "weekday": dates.day_of_week(day).cast("string"),
    }
    return (
        hourly_totals.select("*", explode_labelled_values(buckets, "grain", "bucket"))
        .groupBy("grain", "bucket")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum("ended").alias("ended_trips"),
            ratio(F.sum("seconds"), F.sum("ended") * 60).alias("avg_minutes"),
        )
    )


def aggregate_recent_activity(
    trips: DataFrame, as_of: datetime, windows: Mapping[str, timedelta]
) -> DataFrame:
    """Aggregate trips, cancellations and completed fares for each named lookback window ending at ``as_of``.

    Windows are start-inclusive and end-exclusive. Only trips within the longest window are read.
    """
    requested_at = F.col("requested_at")
    recent_trips = trips.filter(
        (requested_at >= dates.timestamp_ntz_literal(as_of - max(windows.values())))
        & (requested_at < dates.timestamp_ntz_literal(as_of))
    )
    window_predicates = {
        name: requested_at >= dates.timestamp_ntz_literal(as_of - lookback)
        for name, lookback in windows.items()
    }
    metrics = (
        recent_trips.select(
            "*", explode_labelled_values(window_predicates, "period", "inside")
        )
        .filter("inside")
        .groupBy("period")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(is_cancelled()).alias("cancelled_trips"),
            F.sum(F.when(is_completed(), trip_fare())).alias("completed_fare"),
        )
    )
    period_rows = [
        {"period": name, "starts_at": (as_of - lookback).isoformat()}
        for name, lookback in windows.items()
    ]
    periods = create_literal_df(
        trips.sparkSession, period_rows, "period string, starts_at timestamp_ntz"
    )
    return periods.join(metrics, "period", "left").fillna(0)


def check_vehicle_usage(assignments: DataFrame, trips: DataFrame) -> DataFrame:
    """Flag assigned vehicles that no trip references, using both NOT EXISTS and NOT IN semantics.

    A trip with a null ``vehicle_id`` could have used any vehicle, so a single such trip makes
    ``certainly_unused`` null for every unreferenced vehicle.
    """
    vehicles = with_absence_flags(
        assignments.select("vehicle_id").distinct(), trips, "vehicle_id"
    )
    return vehicles.withColumnsRenamed(
        {"not_exists": "never_seen", "not_in": "certainly_unused"}
    )


def estimate_active_users(trips: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Estimate distinct passenger and driver counts per month and overall (period ``all``).

    Each month has two HyperLogLog sketches of ``2 ** sketch_bits`` buckets (a standard error of
    0.6 percent by default). The overall estimates merge the monthly sketches, so trips are scanned once.
    """
    id_cols_by_metric = {
        "approx_passengers": "passenger_id",
        "approx_drivers": "driver_id",
    }
    monthly_sketches = trips.groupBy(
        dates.period_start(F.col("requested_at"), "month").alias("month")
    ).agg(
        F.count("*").alias("trips"),
        *(
            F.hll_sketch_agg(column, sketch_bits).alias(name)
            for name, column in id_cols_by_metric.items()
        ),
    )
    period_sketches = monthly_sketches.withColumn(
        "period", F.explode(F.array(dates.month_label(F.col("month")), F.lit("all")))
    )
    return period_sketches.groupBy("period").agg(
        F.sum("trips").alias("trip_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in id_cols_by_metric
        ),
    )
