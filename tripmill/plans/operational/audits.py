"""Cross-row and cross-table business rule checks that cannot be declared as constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.text import clean_name
from tripmill.functions.trips import is_cancelled
from tripmill.operators.constraints import unique_violations
from tripmill.operators.joins import scalar_lookup
from tripmill.operators.periods import with_covering_counts
from tripmill.operators.windows import with_row_number
from tripmill.plans.operational.tables import TRIPS
from tripmill.schema import Unique

# Natural key of a trip: a passenger cannot request the same ride twice at the same timestamp.
_UNIQUE_REQUEST = Unique(
    "request",
    (
        "passenger_id",
        "driver_id",
        "pickup_location_id",
        "dropoff_location_id",
        "requested_at",
    ),
)


def find_names_with_multiple_phones(drivers: DataFrame) -> DataFrame:
    """Return cleaned driver names that map to multiple phone numbers and so cannot identify a driver."""
    phone_counts = drivers.groupBy(
        clean_name(F.col("name")).alias("driver_name"), "phone_number"
    ).count()
    name_stats = phone_counts.groupBy("driver_name").agg(
        F.sum("count").alias("driver_count"),
        F.count("phone_number").alias("phone_count"),
        F.min("phone_number").alias("first_phone"),
        F.max("phone_number").alias("last_phone"),
    )
    return name_stats.filter(F.col("phone_count") > 1)


def find_resubmitted_trips(trips: DataFrame) -> DataFrame:
    """Return trips that duplicate the request of a trip with a lower ID and would be double-counted."""
    duplicates = unique_violations(trips, TRIPS, _UNIQUE_REQUEST).filter(
        "row_id > first_id"
    )
    return duplicates.selectExpr(
        "row_id AS trip_id", "first_id AS first_trip_id", "group_size AS submissions"
    )


def find_inconsistent_cancellations(
    trips: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Return mismatches between trips and cancellations. Each cancelled trip needs one cancellation record."""
    has_details = F.col("cancelled_at").isNotNull()
    problem = (
        F.when(F.col("status").isNull(), "unknown_trip")
        .when(is_cancelled() & ~has_details, "no_details")
        .when(~is_cancelled() & has_details, "not_cancelled")
        .when(F.col("cancelled_at") < F.col("requested_at"), "before_request")
    )
    joined = trips.join(cancellations, "trip_id", "full")
    return joined.select("trip_id", "status", problem.alias("problem")).dropna(
        subset=["problem"]
    )


def reconcile_promo_discounts(trips: DataFrame, promo_codes: DataFrame) -> DataFrame:
    """Compare each trip's stored discount with the discount expected from its promo code.

    A discount is a percentage of the base fare or a flat amount, capped at the base fare. The
    expected discount is 0 for trips without a code and null for unknown codes.
    """
    base_fare = F.col("base_fare")
    discount_value = F.col("discount_value")
    uncapped = F.when(
        F.col("discount_type") == "percent", base_fare * discount_value / 100
    ).otherwise(discount_value)
    expected = F.when(F.col("promo_code_id").isNull(), 0).when(
        discount_value.isNotNull(), F.least(uncapped, base_fare)
    )
    return (
        trips.join(promo_codes, "promo_code_id", "left")
        .select(
            "trip_id",
            "promo_code_id",
            "discount_amount",
            expected.cast("decimal(16,2)").alias("expected"),
        )
        .withColumn(
            "difference",
            (F.col("discount_amount") - F.col("expected")).cast("decimal(16,2)"),
        )
        .withColumnRenamed("expected", "expected_discount")
    )


def find_promo_term_violations(trips: DataFrame, promo_codes: DataFrame) -> DataFrame:
    """Return trips that used a promo code outside its validity period or beyond its usage limit.

    ``use_number`` numbers each code's uses by request time. A null limit is treated as unbounded.
    """
    redemptions = trips.select("trip_id", "promo_code_id", "requested_at").dropna(
        subset=["promo_code_id"]
    )
    numbered = with_row_number(
        redemptions, ["promo_code_id"], ["requested_at", "trip_id"], "use_number"
    )
    flagged = numbered.join(promo_codes, "promo_code_id").selectExpr(
        "trip_id",
        "promo_code_id",
        "use_number",
        "(requested_at < valid_from) IS TRUE AS too_early",
        "(requested_at > valid_until) IS TRUE AS too_late",
        "(use_number > max_uses) IS TRUE AS over_limit",
    )
    return flagged.filter("too_early OR too_late OR over_limit")


def check_trip_assignments(trips: DataFrame, assignments: DataFrame) -> DataFrame:
    """Check whether each trip's vehicle was assigned at request time, and if so, to the trip's driver."""
    key_exprs = ("vehicle_id AS subject", "driver_id AS holder")
    assignment_counts = with_covering_counts(
        trips.selectExpr("trip_id AS event_id", *key_exprs, "requested_at AS time"),
        assignments.selectExpr(
            *key_exprs, "assigned_at AS start", "unassigned_at AS end"
        ),
    )
    status = (
        F.when(F.col("subject").isNull(), "no_vehicle")
        .when(F.col("own") > 0, "assigned")
        .when(F.col("covering") > 0, "other_driver")
        .otherwise("unassigned")
    )
    return assignment_counts.select("event_id", "covering", status).toDF(
        "trip_id", "covering_assignments", "verdict"
    )


def join_current_license(
    trips: DataFrame, licenses: DataFrame, strict: bool = False
) -> DataFrame:
    """Look up the driver's current license for each trip. With ``strict``, multiple matches raise an error."""
    current = licenses.filter("is_current")
    joined = scalar_lookup(
        trips.select("trip_id", "driver_id"),
        current,
        "driver_id",
        "license_number",
        strict,
    )
    outcome = (
        F.when(F.col("matches") == 0, "none")
        .when(F.col("matches") == 1, "found")
        .otherwise("ambiguous")
    )
    return joined.select(
        "trip_id", "driver_id", "license_number", outcome.alias("outcome")
    )
