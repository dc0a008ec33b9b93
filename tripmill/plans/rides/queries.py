"""Standard queries over the flat rides table and its feed in a dataset directory.

Queries that write or modify a table use the shared scratch directory and leave the source dataset unchanged.
"""

from __future__ import annotations

from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.dates import timestamp_ntz_literal
from tripmill.operators.changes import (
    Update,
    delete_where,
    create_snapshot,
    update_rows,
)
from tripmill.operators.joins import with_group_aggregates
from tripmill.operators.ordering import asc_nulls_last, desc_nulls_first, paginate
from tripmill.operators.rulebook import RuleRegistry
from tripmill.plans.rides import feed, reports
from tripmill.plans.rides.evolution import RidesCatalogTable
from tripmill.plans.rides.summary import publish_report
from tripmill.plans.rides.tables import MERGED_RIDES, RIDE_FILE_LINES, RIDES
from tripmill.schema import Check, Field
from tripmill.scratch import new_scratch_path, stage
from tripmill.sources import catalog
from tripmill.sources.database import Database, private_database
from tripmill.sources.dataset import read_for_parsing, read_table

# Proposed check constraint on the allowed payment methods.
PAYMENT_RULE = Check(
    "payment_method", "payment_method IN ('cash', 'esewa', 'khalti', 'card', 'wallet')"
)


def _read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RIDES)


def _read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, RIDE_FILE_LINES)


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride count, revenue, mean fare and a formatted report line per pickup city, highest revenue first."""
    return reports.compute_city_revenue(_read_rides(spark, data_dir)).orderBy(
        F.desc("total_revenue"), "pickup_city"
    )


def loyalty_drivers(
    spark: SparkSession, data_dir: str, threshold: int = reports.LOYALTY_THRESHOLD
) -> DataFrame:
    """Return the drivers eligible for the loyalty bonus, ordered by completed rides descending."""
    return reports.find_loyal_drivers(_read_rides(spark, data_dir), threshold).orderBy(
        F.desc("completed_rides"), "driver_name"
    )


def outcomes_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride count and mean distance per status, most frequent first."""
    return reports.summarise_by_status(_read_rides(spark, data_dir)).orderBy(
        F.desc("ride_count"), "ride_status"
    )


def ride_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report of revenue, loyalty bonuses and outcomes, and return its rows."""
    return publish_report(
        _read_rides(spark, data_dir), new_scratch_path(spark, "reports")
    )


def route_rides(
    spark: SparkSession,
    data_dir: str,
    pickup: str = "Velmorath",
    dropoff: str = "Quorinel",
) -> DataFrame:
    """Return the completed rides on one route, for spot-checking fares."""
    return reports.filter_completed_on_route(
        _read_rides(spark, data_dir), pickup, dropoff
    )


def driver_name_search(
    spark: SparkSession, data_dir: str, term: str = "zevrin"
) -> DataFrame:
    """Return rides whose driver name contains ``term``, ignoring case."""
    return reports.filter_by_driver_name(_read_rides(spark, data_dir), term)


def non_cash_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides with a non-cash or null payment method."""
    return reports.exclude_payment_method(_read_rides(spark, data_dir), "cash")


def top_fares(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """The most expensive rides."""
    return reports.get_top_fare_rides(_read_rides(spark, data_dir), count)


def rides_sorted_page(
    spark: SparkSession, data_dir: str, size: int = 100, offset: int = 20
) -> DataFrame:
    """Return a page of rides sorted by payment method (desc), rating (asc) and fare (desc); nulls sort as largest."""
    sort_order = [
        desc_nulls_first("payment_method"),
        asc_nulls_last("rating"),
        desc_nulls_first("fare_amount"),
        asc_nulls_last("ride_id"),
    ]
    rides = _read_rides(spark, data_dir).select(
        "ride_id", "payment_method", "rating", "fare_amount"
    )
    return paginate(rides, sort_order, size, offset).select(
        "ride_id", "position", "payment_method", "rating", "fare_amount"
    )


def rides_completed_after(
    spark: SparkSession, data_dir: str, day: date = date(2024, 6, 1)
) -> DataFrame:
    """Return rides that ended after ``day``, ordered by completion time."""
    return reports.filter_ended_after(_read_rides(spark, data_dir), day)


def ride_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall metrics for rating and payment method coverage, fares and distances."""
    return reports.compute_overall_totals(_read_rides(spark, data_dir))


def driver_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride count and total fare per driver and status."""
    return reports.compute_totals_by(
        _read_rides(spark, data_dir), "driver_name", "ride_status"
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride count and total fare per rating, with unrated rides as a separate group."""
    return reports.compute_totals_by(_read_rides(spark, data_dir), "rating")


def fare_range_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum fare per distance, to reveal inconsistent pricing."""
    return reports.compute_fare_range_by_distance(_read_rides(spark, data_dir))


def above_average_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides whose fare exceeds the overall mean."""
    return reports.filter_above_mean_fare(_read_rides(spark, data_dir))


def driver_max_fare_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's most expensive rides."""
    return reports.get_max_fare_rides_per_driver(_read_rides(spark, data_dir))


def city_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify cities by whether they have pickups, dropoffs or both."""
    return reports.compare_city_sets(_read_rides(spark, data_dir))


def approx_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 fares per pickup city, which are more robust to outliers than the mean."""
    return reports.estimate_city_fare_quantiles(
        _read_rides(spark, data_dir), {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def ride_line_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed field that violates the rides schema, with the violated rule."""
    return feed.find_line_violations(_read_feed_lines(spark, data_dir))


def ride_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride ids that loading the feed would duplicate, and whether their values conflict."""
    return feed.find_key_conflicts(
        _read_rides(spark, data_dir), read_table(spark, data_dir, RIDE_FILE_LINES)
    )


def rides_rating_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new rides and late-arriving ratings into a rides snapshot and return the result."""
    return feed.merge_ratings(
        create_snapshot(_read_rides(spark, data_dir), MERGED_RIDES),
        _read_feed_lines(spark, data_dir),
    )


def payment_rule_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to add the payment method constraint to a rides snapshot and return the rides that violate it."""
    registry = RuleRegistry(create_snapshot(_read_rides(spark, data_dir), RIDES))
    registry.adopt(PAYMENT_RULE)
    violations = registry.blockers(PAYMENT_RULE).select("ride_id", "payment_method")
    return with_group_aggregates(
        violations, ["payment_method"], {"rides_with_value": F.count("*")}
    )


def rides_snapshot_update(
    spark: SparkSession,
    data_dir: str,
    driver_name: str = "Halorv Tovquel",
    old_phone: str = "+999-000-0001",
    new_phone: str = "+999-000-0002",
    changed_at: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Return a rides snapshot with ``phone_number`` backfilled for a driver whose number changed at ``changed_at``."""
    snapshot = create_snapshot(
        _read_rides(spark, data_dir),
        RIDES.with_fields(Field("phone_number", "string", nullable=True)),
    )
    matches_driver = F.col("driver_name").contains(driver_name)
    update_rows(
        snapshot,
        Update(matches_driver, {"phone_number": F.lit(old_phone)}),
        Update(
            matches_driver
            & (F.col("requested_at") >= timestamp_ntz_literal(changed_at)),
            {"phone_number": F.lit(new_phone)},
        ),
        keep_old_faults=True,
    )
    return snapshot.read()


def rides_delete_where(
    spark: SparkSession, data_dir: str, lowest_rating: int = 2
) -> DataFrame:
    """Delete rides rated below ``lowest_rating`` from a snapshot and return the rest, including unrated rides."""
    snapshot = create_snapshot(_read_rides(spark, data_dir), RIDES)
    delete_where(snapshot, F.col("rating") < lowest_rating)
    return snapshot.read()


def rides_schema_evolution(
    spark: SparkSession, data_dir: str, upgraded_at: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Simulate the schema upgrade: write the earlier rides, upgrade the table, append the rest and return all rows."""
    rides = _read_rides(spark, data_dir)
    table = RidesCatalogTable(spark, f"rides_{uuid4().hex}")
    is_before_upgrade = F.col("requested_at") < timestamp_ntz_literal(upgraded_at)
    table.create(new_scratch_path(spark, "rides"))
    try:
        table.append(rides.filter(is_before_upgrade))
        table.upgrade()
        table.append(rides.filter(~is_before_upgrade))
        return table.read()
    finally:
        # This drops only the catalog entry. The data files remain, so the returned DataFrame is still readable.
        catalog.drop_table(spark, table.name)


def rides_database_write(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Bulk load the rides into the ``target`` database and return the resulting table.

    Falls back to a process-local database if no URL is given or configured.
    """

    def load(database: Database) -> DataFrame:
        database.load(_read_rides(spark, data_dir), RIDES)
        return database.read(RIDES)

    if configured_db := Database.from_settings(spark, "target", url):
        return load(configured_db)
    with private_database(spark) as fallback_db:
        return stage(load(fallback_db))
