"""Aggregate reports on the star schema and its source data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.dates import month_label, period_start
from tripmill.functions.numbers import percentage, ratio
from tripmill.operators.joins import join_null_safe
from tripmill.plans.warehouse.dimensions import (
    LOCATION,
    PAYMENT_METHOD,
    PROMO_CODE,
    Dimension,
)
from tripmill.plans.warehouse.tables import ADDITIVE_MEASURES, AVERAGED_MEASURES


def compute_subtotals(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Pre-aggregate facts by ``keys`` into sums and counts that can be rolled up further."""
    return facts.groupBy(*keys).agg(
        F.count("*").alias("trip_count"),
        *(
            F.sum(measure).alias(measure)
            for measure in ADDITIVE_MEASURES | AVERAGED_MEASURES
        ),
        *(F.count(measure).alias(f"{measure}_count") for measure in AVERAGED_MEASURES),
    )


def aggregate_subtotals(subtotals: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Roll up ``compute_subtotals`` output, summing additive measures and averaging the rest. Nulls are ignored."""
    dtypes = dict(subtotals.dtypes)
    return subtotals.groupBy(*group_cols).agg(
        F.sum("trip_count").alias("trip_count"),
        *(
            F.sum(measure).cast(dtypes[measure]).alias(name)
            for measure, name in ADDITIVE_MEASURES.items()
        ),
        *(
            ratio(F.sum(measure), F.sum(f"{measure}_count")).alias(name)
            for measure, name in AVERAGED_MEASURES.items()
        ),
    )


def build_quarterly_summary(
    facts: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Summarize measures by quarter, pickup city and payment method, pre-aggregating before the dimension joins."""
    cities = (
        dimensions[LOCATION]
        .select("location_key", "city_name")
        .toDF("pickup_location_key", "pickup_city")
    )
    payment_methods = dimensions[PAYMENT_METHOD].select("payment_method_key", "name")
    _, unknown_label = PAYMENT_METHOD.placeholder
    quarter = F.quarter("requested_at").cast("smallint").alias("quarter")
    subtotals = compute_subtotals(
        facts, "year", quarter, "pickup_location_key", "payment_method_key"
    )
    enriched = subtotals.join(cities, "pickup_location_key").join(
        payment_methods, "payment_method_key", "left"
    )
    return aggregate_subtotals(
        enriched,
        "year",
        "quarter",
        "pickup_city",
        F.coalesce("name", F.lit(unknown_label)).alias("payment_name"),
    )


def compute_payment_promo_revenue(
    facts: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Total trips, discounts and fares by payment method and promo code. Requires facts loaded with placeholders."""
    totals = facts.groupBy(PAYMENT_METHOD.spec.key, PROMO_CODE.spec.key).agg(
        F.count("*").alias("trip_count"),
        F.sum("discount_amount").alias("total_discount"),
        F.sum("fare_amount").alias("total_fare"),
    )
    for dimension in (PAYMENT_METHOD, PROMO_CODE):
        totals = totals.join(dimensions[dimension], dimension.spec.key)
    return totals.select(
        member_label(PAYMENT_METHOD).alias("payment_member"),
        member_label(PROMO_CODE).alias("promo_member"),
        F.col("name").alias("payment_name"),
        F.col("code").alias("promo_code"),
        "trip_count",
        "total_discount",
        "total_fare",
    )


def member_label(dimension: Dimension) -> Column:
    """Return a dimension member's natural key as a string, or ``none`` for the placeholder member."""
    return F.coalesce(F.col(dimension.source.key).cast("string"), F.lit("none"))


def with_trip_counts(
    members: DataFrame, join_key: str, trips: DataFrame, foreign_key: Column
) -> DataFrame:
    """Add a ``trip_count`` to each dimension member, matching its ``join_key`` to the trips' ``foreign_key``.

    Members without trips get 0. The join is null-safe, so a member with a null key counts trips with a null key.
    """
    counts = trips.groupBy(foreign_key.alias(join_key)).agg(
        F.count("*").alias("trip_count")
    )
    return join_null_safe(members, counts, [join_key], "left").fillna(
        0, subset=["trip_count"]
    )


def count_late_arriving_trips(
    trips: DataFrame, lookback_days: Sequence[int]
) -> DataFrame:
    """Count trips whose request-to-recording delay exceeds each lookback window, by recorded month.

    An incremental load with that lookback may miss these trips, so use the counts to size the window.
    """
    delay = F.col("recorded_at") - F.col("requested_at")
    monthly_counts = trips.groupBy(
        period_start(F.col("recorded_at"), "month").alias("month")
    ).agg(
        F.count("*").alias("trip_count"),
        F.array(
            *(
                F.count_if(delay > F.make_dt_interval(F.lit(days)))
                for days in lookback_days
            )
        ).alias("late"),
    )
    per_lookback = F.explode(
        F.map_from_arrays(F.lit(list(lookback_days)), "late")
    ).alias("lookback_days", "late_trips")
    return monthly_counts.select("*", per_lookback).select(
        month_label(F.col("month")).alias("recorded_month"),
        "lookback_days",
        "trip_count",
        "late_trips",
        percentage(F.col("late_trips"), F.col("trip_count")).alias("late_pct"),
    )
