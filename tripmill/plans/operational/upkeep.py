"""Routine maintenance of the persisted operational tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.changes import update_matching
from tripmill.operators.gates import insert_parents_with_children
from tripmill.operators.joins import with_child_aggregates
from tripmill.operators.referential import delete_parents
from tripmill.plans.operational.tables import (
    DRIVERS,
    PAYMENT_METHODS,
    TRIP_CANCELLATIONS,
    TRIPS,
)
from tripmill.sources.table import Table


def suspend_drivers_with_expired_license(
    drivers: Table, licenses: DataFrame, today: date
) -> int:
    """Suspend drivers whose current licence expired before ``today`` and return their count."""
    expired = licenses.filter(
        F.col("is_current") & (F.col("expiry_date") < F.lit(today))
    )
    return update_matching(
        drivers,
        expired.select("driver_id"),
        {"status": F.lit("suspended")},
        keep_old_faults=True,
    )


def onboard_drivers(drivers: DataFrame, trips: DataFrame, root: str) -> DataFrame:
    """Insert drivers and their trips under ``root``; one invalid row rejects the driver and all their trips.

    Returns each driver's validation result, whether the driver is stored, and their stored trip count.
    """
    driver_table, trip_table = (
        Table.under(drivers.sparkSession, root, spec) for spec in (DRIVERS, TRIPS)
    )
    report = insert_parents_with_children(driver_table, drivers, trip_table, trips)
    for table, count_column in (
        (driver_table, "drivers_stored"),
        (trip_table, "trips_stored"),
    ):
        report = with_child_aggregates(
            report, table.read(), "driver_id", {count_column: F.count("*")}
        )
    return report.select(
        "driver_id",
        F.col("children_offered").alias("trips_offered"),
        F.col("bad_children").alias("bad_trips"),
        "accepted",
        (F.col("drivers_stored") > 0).alias("driver_stored"),
        "trips_stored",
    )


def delete_retired_payment_methods(
    payment_methods: DataFrame, trips: DataFrame, root: str
) -> DataFrame:
    """Delete inactive payment methods, set their trips' foreign key to null, and write both tables under ``root``.

    Returns each stored trip's ``payment_method_id`` and a ``was_cleared`` flag marking those this delete set to null.
    """
    deletion = delete_parents(
        {PAYMENT_METHODS: payment_methods, TRIPS: trips},
        PAYMENT_METHODS,
        ~F.col("is_active"),
    )
    stored_trips = deletion.store(root)[TRIPS].select("trip_id", "payment_method_id")
    cleared_trips = deletion.effects.filter("action = 'cleared'").selectExpr(
        "row_id AS trip_id", "true AS was_cleared"
    )
    # Only trips with a null payment method can have been cleared, so exclude the rest from the join.
    is_method_null = F.col("payment_method_id").isNull()
    flagged_trips = stored_trips.filter(is_method_null).join(
        cleared_trips, "trip_id", "left"
    )
    return flagged_trips.unionByName(
        stored_trips.filter(~is_method_null), allowMissingColumns=True
    ).fillna(False)


def delete_trips_outside_range(
    trips: DataFrame,
    cancellations: DataFrame,
    root: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Delete trips requested before ``start_date`` or after ``end_date`` and write both tables under ``root``.

    The delete cascades to cancellations. Returns the ``table_name``, ``trip_id`` and ``action`` of each deleted row.
    """
    is_out_of_range = ~F.col("requested_at").cast("date").between(start_date, end_date)
    deletion = delete_parents(
        {TRIPS: trips, TRIP_CANCELLATIONS: cancellations}, TRIPS, is_out_of_range
    )
    deletion.store(root)
    return deletion.effects.select(
        "table_name", F.col("row_id").alias("trip_id"), "action"
    )
