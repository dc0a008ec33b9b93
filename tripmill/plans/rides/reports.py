"""Filters and aggregations over the flat rides table. Names and cities are grouped without normalisation."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.dates import timestamp_ntz_literal
from tripmill.functions.numbers import rounded_mean, truncated_quotient
from tripmill.functions.text import (
    contains_ignoring_case,
    money_label,
    pad_left,
    pad_right,
)
from tripmill.operators.ordering import paginate
from tripmill.operators.reshape import explode_labelled_values
from tripmill.scratch import stage

# The currency of the fares, as printed in reports.
CURRENCY = "NPR"

# Drivers must exceed this number of completed rides to earn the loyalty bonus.
LOYALTY_THRESHOLD = 100


def _is_completed() -> Column:
    return F.col("ride_status") == "completed"


def filter_completed_on_route(
    rides: DataFrame, pickup_city: str, dropoff_city: str
) -> DataFrame:
    """Return completed rides from ``pickup_city`` to ``dropoff_city``."""
    matches_route = (F.col("pickup_city") == pickup_city) & (
        F.col("dropoff_city") == dropoff_city
    )
    return rides.filter(matches_route & _is_completed()).select(
        "ride_id", "driver_name", "passenger_name", "fare_amount"
    )


def filter_by_driver_name(rides: DataFrame, term: str) -> DataFrame:
    """Return rides whose driver name contains ``term``, ignoring case."""
    return rides.filter(contains_ignoring_case(F.col("driver_name"), term))


def exclude_payment_method(rides: DataFrame, payment_method: str) -> DataFrame:
    """Return rides whose payment method is null or differs from ``payment_method``."""
    filtered_rides = rides.filter(~F.col("payment_method").eqNullSafe(payment_method))
    return filtered_rides.select("ride_id", "driver_name", "payment_method")


def filter_ended_after(rides: DataFrame, cutoff_date: date) -> DataFrame:
    """Return rides that ended on a date after ``cutoff_date``, ordered by completion time."""
    next_midnight = timestamp_ntz_literal(
        datetime.combine(cutoff_date + timedelta(days=1), time.min)
    )
    return rides.filter(F.col("completed_at") >= next_midnight).orderBy(
        "completed_at", "ride_id"
    )


def get_top_fare_rides(rides: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` rides with the highest fares, breaking ties by lowest ride id."""
    top_rides = paginate(rides, [F.desc("fare_amount"), "ride_id"], count)
    return top_rides.select(
        "ride_id",
        F.col("position").cast("int"),
        "driver_name",
        "passenger_name",
        "fare_amount",
    )


def filter_above_mean_fare(rides: DataFrame) -> DataFrame:
    """Return rides whose fare exceeds the exact overall mean.

    Fares are whole cents, so exceeding the mean is equivalent to exceeding the mean rounded down to
    a cent. That threshold has the same type as the column, which enables predicate pushdown.
    """
    total_cents = F.sum("fare_amount") * 100
    fare_count = F.count("fare_amount")
    floored_mean_cents = truncated_quotient(
        total_cents - F.pmod(total_cents, F.greatest(fare_count, F.lit(1))), fare_count
    )
    threshold = rides.agg(
        (floored_mean_cents.cast("decimal(18,0)") / 100).cast(
            rides.schema["fare_amount"].dataType
        )
    )
    return rides.filter(F.col("fare_amount") > threshold.scalar()).select(
        "ride_id", "driver_name", "fare_amount"
    )


def get_max_fare_rides_per_driver(rides: DataFrame) -> DataFrame:
    """Return each driver's highest-fare rides, including ties."""
    max_fares = stage(
        rides.groupBy("driver_name").agg(F.max("fare_amount").alias("fare_amount"))
    )
    max_fare_rides = rides.join(max_fares, ["driver_name", "fare_amount"], "left_semi")
    return max_fare_rides.select("ride_id", "driver_name", "fare_amount")


def compute_overall_totals(rides: DataFrame) -> DataFrame:
    """Return a single row with rating and payment method counts, total and mean fare, and the distance range."""
    payment_method = F.col("payment_method")
    return rides.agg(
        F.count("*").alias("total_rides"),
        F.count("rating").alias("rated_rides"),
        F.count_if(F.col("rating").isNull()).alias("unrated_rides"),
        F.count_if(payment_method == "cash").alias("cash_rides"),
        F.count_if(payment_method != "cash").alias("other_payment_rides"),
        F.count_if(payment_method.isNull()).alias("no_payment_rides"),
        F.sum("fare_amount").alias("total_fare"),
        rounded_mean("fare_amount", precision=10).alias("avg_fare"),
        F.min("ride_distance_km").alias("min_distance_km"),
        F.max("ride_distance_km").alias("max_distance_km"),
    )


def compute_totals_by(rides: DataFrame, *keys: str) -> DataFrame:
    """Return ride count and total fare grouped by ``keys``, most frequent first."""
    totals = rides.groupBy(*keys).agg(
        F.count("*").alias("total_count"), F.sum("fare_amount").alias("total_fare")
    )
    return totals.orderBy(F.desc("total_count"), *keys)


def compute_fare_range_by_distance(rides: DataFrame) -> DataFrame:
    """Return ride count and minimum and maximum fare per distance, shortest distance first."""
    fare_ranges = rides.groupBy("ride_distance_km").agg(
        F.count("*").alias("ride_count"),
        F.min("fare_amount").alias("min_fare"),
        F.max("fare_amount").alias("max_fare"),
    )
    return fare_ranges.orderBy("ride_distance_km")


def compute_city_revenue(rides: DataFrame) -> DataFrame:
    """Return ride count, revenue and mean fare per pickup city, with a formatted report ``line``."""
    city_stats = rides.groupBy("pickup_city").agg(
        F.count("*").alias("total_rides"),
        F.sum("fare_amount").alias("total_revenue"),
        rounded_mean("fare_amount", precision=10).alias("avg_fare"),
    )
    report_line = F.format_string(
        "%s | rides: %s | revenue: %s | avg fare: %s",
        pad_right(F.col("pickup_city"), 15),
        pad_left(F.col("total_rides"), 4),
        money_label(F.col("total_revenue"), CURRENCY),
        money_label(F.col("avg_fare"), CURRENCY),
    )
    return city_stats.withColumn("line", report_line)


def find_loyal_drivers(
    rides: DataFrame, threshold: int = LOYALTY_THRESHOLD
) -> DataFrame:
    """Return drivers with more than ``threshold`` completed rides."""
    driver_counts = (
        rides.filter(_is_completed())
        .groupBy("driver_name")
        .agg(F.count("*").alias("completed_rides"))
    )
    return driver_counts.filter(F.col("completed_rides") > threshold)


def summarise_by_status(rides: DataFrame) -> DataFrame:
    """Return ride count and mean distance per status."""
    return rides.groupBy("ride_status").agg(
        F.count("*").alias("ride_count"),
        rounded_mean("ride_distance_km", precision=10).alias("avg_distance_km"),
    )


def compare_city_sets(rides: DataFrame) -> DataFrame:
    """Compute the union, intersection and differences of pickup and dropoff cities in a single scan."""
    city_columns = {"pickup": F.col("pickup_city"), "dropoff": F.col("dropoff_city")}
    city_counts = (
        rides.select(explode_labelled_values(city_columns, "side", "city"))
        .groupBy("city")
        .agg(
            F.count("*").alias("mentions"),
            F.count_if(F.col("side") == "pickup").alias("pickups"),
        )
    )
    pickups = F.col("pickups")
    set_name = (
        F.when(pickups == F.col("mentions"), "pickup_only")
        .when(pickups == 0, "dropoff_only")
        .otherwise("both")
    )
    return city_counts.select(
        F.explode(F.array(F.lit("either"), set_name)).alias("set_name"),
        "city",
        "mentions",
    )


def estimate_city_fare_quantiles(
    rides: DataFrame, quantiles: Mapping[str, float], rank_error: float = 0.001
) -> DataFrame:
    """Return approximate fare quantiles per pickup city; each estimate is a fare observed in that city.

    Each task keeps a small mergeable sketch per city, which avoids sorting all fares of a high-volume city.
    """
    estimates = F.percentile_approx(
        "fare_amount", list(quantiles.values()), round(1 / rank_error)
    )
    city_stats = rides.groupBy("pickup_city").agg(
        F.count("*").alias("ride_count"), estimates.alias("estimates")
    )
    quantile_columns = (
        F.col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return city_stats.select("pickup_city", "ride_count", *quantile_columns)
