"""Standard checks, views and DML operations on the operational tables of a dataset directory.

Queries that write or modify a table use the shared scratch directory and leave the dataset unchanged.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.concurrency import map_concurrently
from tripmill.functions.dates import timestamp_ntz_literal
from tripmill.operators.changes import delete_where, create_snapshot
from tripmill.operators.ordering import number_rows
from tripmill.operators.referential import delete_parents
from tripmill.operators.reshape import union_all
from tripmill.plans import REPORTING_TIME
from tripmill.plans.operational import audits, integrity, upkeep, views
from tripmill.plans.operational.handovers import VehicleHistory
from tripmill.plans.operational.load import validate_and_load, register_in_catalog
from tripmill.plans.operational.lookup import ClusteredTrips, with_fare_total
from tripmill.plans.operational.tables import (
    DRIVER_LICENSES,
    DRIVERS,
    OPERATIONAL_TABLES,
    PAYMENT_METHODS,
    PROMO_CODES,
    TRIP_CANCELLATIONS,
    TRIPS,
    VEHICLE_ASSIGNMENTS,
)
from tripmill.scratch import new_scratch_path, stage
from tripmill.sources.dataset import read_database, read_table, read_tables
from tripmill.sources.table import Table

# The first day on which trips were requested.
SERVICE_START = date(2023, 1, 1)


def _query_view(spark: SparkSession, data_dir: str, view: views.View) -> DataFrame:
    view.create_temporary(spark, data_dir)
    return spark.table(view.name)


def operational_checked_load(
    spark: SparkSession, data_dir: str, database: str = "ride_operations_trial"
) -> DataFrame:
    """Validate and load all operational tables, returning row counts by table and load status."""
    source = read_database(spark, data_dir, OPERATIONAL_TABLES)
    return validate_and_load(
        spark, source, new_scratch_path(spark, "operational"), database
    )


def operational_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per violation of a row-level rule or length limit."""
    return integrity.find_all_rule_violations(
        read_database(spark, data_dir, OPERATIONAL_TABLES)
    )


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that violate a unique constraint."""
    specs = [spec for spec in OPERATIONAL_TABLES if spec.uniques]
    return integrity.find_unique_violations(read_database(spark, data_dir, specs))


def current_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drivers with multiple current licenses and vehicles with multiple open assignments."""
    return integrity.find_conflicting_current_rows(
        read_database(spark, data_dir, [DRIVER_LICENSES, VEHICLE_ASSIGNMENTS])
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key values with no matching parent row."""
    return integrity.missing_parents(read_database(spark, data_dir, OPERATIONAL_TABLES))


def name_phone_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driver names with multiple phone numbers, showing that name is not a candidate key."""
    return audits.find_names_with_multiple_phones(read_table(spark, data_dir, DRIVERS))


def repeated_trip_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trips submitted under a different ID, which a primary key cannot catch."""
    return audits.find_resubmitted_trips(read_table(spark, data_dir, TRIPS))


def cancellation_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancelled trips with no cancellation record, and cancellation records that match no cancelled trip."""
    return audits.find_inconsistent_cancellations(
        *read_tables(spark, data_dir, TRIPS, TRIP_CANCELLATIONS)
    )


def promo_discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trip's discount with the discount expected from its promo code."""
    return audits.reconcile_promo_discounts(
        *read_tables(spark, data_dir, TRIPS, PROMO_CODES)
    )


def promo_terms_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that used a promo code outside its validity period or beyond its usage limit."""
    return audits.find_promo_term_violations(
        *read_tables(spark, data_dir, TRIPS, PROMO_CODES)
    )


def trip_assignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each trip's vehicle was assigned to its driver at request time."""
    return audits.check_trip_assignments(
        *read_tables(spark, data_dir, TRIPS, VEHICLE_ASSIGNMENTS)
    )


def trip_license_lookup(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Look up the driver's current license for each trip, flagging missing or ambiguous matches."""
    return audits.join_current_license(
        *read_tables(spark, data_dir, TRIPS, DRIVER_LICENSES), strict=strict
    )


def trip_detail_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the trip details view for trips with their fare, duration and cancellation."""
    return _query_view(spark, data_dir, views.TRIP_DETAILS).drop("recorded_at")


def promo_usage_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the promo usage view and rank promo codes from most to least used."""
    usage = _query_view(spark, data_dir, views.PROMO_USAGE)
    return number_rows(usage, [F.desc("times_used"), "promo_code_id"], "position")


def high_cancellation_drivers(
    spark: SparkSession, data_dir: str, percent: int = 20
) -> DataFrame:
    """Query the driver cancellations view for drivers whose cancellation rate exceeds ``percent``."""
    return _query_view(spark, data_dir, views.DRIVER_CANCELLATIONS).filter(
        F.col("cancellation_rate") > percent
    )


def operational_live_views(
    spark: SparkSession,
    data_dir: str,
    published_at: datetime = datetime(2026, 1, 1),
    keep_from: datetime = datetime(2024, 1, 1),
    database: str = "ride_views_trial",
) -> DataFrame:
    """Register the views once and snapshot their totals after the initial load, an append and a purge of old trips."""
    root = new_scratch_path(spark, "operational")
    specs = {spec for view in views.VIEWS for spec in view.tables}
    source = read_database(spark, data_dir, specs)
    trips = Table.under(spark, root, TRIPS)
    in_initial_load = F.col("recorded_at") < timestamp_ntz_literal(published_at)
    initial_load = source | {TRIPS: source[TRIPS].filter(in_initial_load)}
    map_concurrently(
        spark,
        specs,
        lambda spec: Table.under(spark, root, spec).replace(initial_load[spec]),
    )
    register_in_catalog(spark, database, root, specs)

    def snapshot_totals(snapshot_id: int) -> DataFrame:
        return stage(
            views.compute_view_totals(spark, database).select(
                F.lit(snapshot_id).alias("reading"), "*"
            )
        )

    snapshots = [snapshot_totals(1)]
    trips.append(source[TRIPS].filter(~in_initial_load))
    snapshots.append(snapshot_totals(2))
    delete_where(trips, F.col("requested_at") < timestamp_ntz_literal(keep_from))
    return union_all([*snapshots, snapshot_totals(3)])


def vehicle_handover_history(
    spark: SparkSession, data_dir: str, first_load_at: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Build the vehicle assignment history in two batches; each new assignment closes the previous one."""
    assignments = read_table(spark, data_dir, VEHICLE_ASSIGNMENTS)
    history = VehicleHistory(spark, new_scratch_path(spark, "vehicles"))
    in_initial_load = F.col("assigned_at") < timestamp_ntz_literal(first_load_at)
    history.apply(assignments.filter(in_initial_load))
    history.apply(assignments.filter(~in_initial_load))
    return history.periods()


def driver_onboarding_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each driver and their trips on an all-or-nothing basis, and report what was written per driver."""
    drivers, trips = read_tables(spark, data_dir, DRIVERS, TRIPS)
    return upkeep.onboard_drivers(drivers, trips, new_scratch_path(spark, "onboarding"))


def drivers_update_by_subquery(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return a copy of the drivers table after suspending drivers whose current license has expired."""
    drivers, licenses = read_tables(spark, data_dir, DRIVERS, DRIVER_LICENSES)
    snapshot = create_snapshot(drivers, DRIVERS)
    upkeep.suspend_drivers_with_expired_license(snapshot, licenses, as_of.date())
    joined = snapshot.read().join(
        drivers.select("driver_id", F.col("status").alias("old_status")), "driver_id"
    )
    return joined.select(
        *DRIVERS.columns, (F.col("status") != F.col("old_status")).alias("changed")
    )


def drivers_delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete inactive drivers with no trips, cascading to licenses and assignments, and report the effects."""
    database = read_database(
        spark, data_dir, [DRIVERS, TRIPS, DRIVER_LICENSES, VEHICLE_ASSIGNMENTS]
    )
    deletion = delete_parents(database, DRIVERS, F.col("status") == "inactive")
    deletion.store(new_scratch_path(spark, "operational"))
    return deletion.effects.withColumnsRenamed(
        {"parent_id": "driver_id", "blocking_rows": "blocking_trips"}
    )


def payment_method_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete retired payment methods; return each trip's resulting method and whether it was set to null."""
    payment_methods, trips = read_tables(spark, data_dir, PAYMENT_METHODS, TRIPS)
    return upkeep.delete_retired_payment_methods(
        payment_methods, trips, new_scratch_path(spark, "operational")
    )


def misdated_trips_delete(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Delete trips with out-of-range request times, cascading to cancellations, and report the deleted rows."""
    trips, cancellations = read_tables(spark, data_dir, TRIPS, TRIP_CANCELLATIONS)
    root = new_scratch_path(spark, "operational")
    return upkeep.delete_trips_outside_range(
        trips, cancellations, root, SERVICE_START, as_of.date()
    )


def trips_clustered_lookup(
    spark: SparkSession, data_dir: str, driver_id: int = 3
) -> DataFrame:
    """Cluster the trips, then look up a driver's trips, all cancelled trips and the driver's completed trips."""
    trips = ClusteredTrips.write(
        read_table(spark, data_dir, TRIPS), new_scratch_path(spark, "lookups")
    )
    lookups = {
        "driver": trips.find(driver_id=driver_id),
        "status": trips.find(status="cancelled"),
        "driver_status": trips.find(driver_id=driver_id, status="completed"),
    }
    return union_all(
        with_fare_total(df).select(F.lit(name).alias("lookup"), "*")
        for name, df in lookups.items()
    )
