"""Standard loads and summary queries for the ride warehouse, run against a dataset directory.

Each load populates a new warehouse in the shared scratch directory and returns the stored data. Loads with a
``first_load_at`` replay history: their first run reads only the rows that existed at that time.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.concurrency import run_concurrently
from tripmill.functions.dates import date_key, timestamp_ntz_literal, time_key
from tripmill.operators.reshape import union_all
from tripmill.plans import REPORTING_TIME
from tripmill.plans.operational.tables import DRIVERS, PASSENGERS, TRIPS
from tripmill.plans.warehouse import dimensions, facts, reports
from tripmill.plans.warehouse.calendars import (
    RIDE_CALENDAR,
    build_date_dimension,
    build_time_dimension,
)
from tripmill.plans.warehouse.dimensions import Dimension
from tripmill.plans.warehouse.store import RideWarehouse
from tripmill.plans.warehouse.tables import (
    FACT_TRIPS,
    LOAD_AUDIT,
    REJECTED_TRIPS,
    SOURCE_TABLES,
)
from tripmill.schema import TableSpec
from tripmill.scratch import new_scratch_path
from tripmill.sources.dataset import read_database, read_table
from tripmill.sources.table import rebalance_for_write

LOOKBACK_CHOICES = (1, 3, 7, 14, 30, 60)

# The row creation timestamp column of each source table.
_CREATED_AT_COLUMNS = {
    TRIPS: "recorded_at",
    DRIVERS: "joined_at",
    PASSENGERS: "created_at",
}


def _create_scratch_warehouse(
    spark: SparkSession, placeholders: bool = False
) -> RideWarehouse:
    return RideWarehouse(
        spark, new_scratch_path(spark, "warehouse"), RIDE_CALENDAR[1], placeholders
    )


def _filter_source_as_of(
    source: dict[TableSpec, DataFrame], cutoff: datetime, *specs: TableSpec
) -> dict[TableSpec, DataFrame]:
    """Return ``source`` with the tables in ``specs`` filtered to rows created before ``cutoff``."""
    return source | {
        spec: source[spec].filter(
            F.col(_CREATED_AT_COLUMNS[spec]) < timestamp_ntz_literal(cutoff)
        )
        for spec in specs
    }


def _read_dimension_members(
    warehouse: RideWarehouse, dimension: Dimension
) -> DataFrame:
    surrogate_key, natural_key, *attributes = dimension.spec.columns
    return warehouse.read(dimension.spec).select(
        natural_key, surrogate_key, *attributes
    )


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension, as_of: datetime
) -> DataFrame:
    warehouse = _create_scratch_warehouse(spark, placeholders=True)
    warehouse.load_dimension(
        dimension, read_table(spark, data_dir, dimension.source), as_of, run=1
    )
    return _read_dimension_members(warehouse, dimension).drop("load_run")


def ride_warehouse_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Run a full load of the star schema and return the facts with surrogate keys mapped back to natural keys."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.refresh(read_database(spark, data_dir, SOURCE_TABLES), as_of)
    return facts.with_source_ids(
        warehouse.read(FACT_TRIPS), warehouse.dimensions()
    ).select(
        "source_trip_id",
        "trip_key",
        "date_key",
        *(role.id_column for role in facts.DIMENSION_ROLES),
        "base_fare",
        "tip_amount",
        "discount_amount",
        "fare_amount",
        "distance_km",
        "duration_minutes",
        "trip_count",
        "driver_rating",
        "passenger_rating",
        "surge_multiplier",
        "requested_at",
    )


def ride_warehouse_incremental(
    spark: SparkSession,
    data_dir: str,
    first_load_at: datetime = datetime(2026, 1, 1),
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return the facts after an initial load, an incremental load and a backfill of late-arriving trips.

    The backfill starts ``lookback`` before the initial load's high-water mark. ``load_run`` identifies the
    trips that only the backfill found. Late-arriving trips outside the lookback window remain missing.
    """
    source = read_database(spark, data_dir, SOURCE_TABLES)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.refresh(_filter_source_as_of(source, first_load_at, TRIPS), first_load_at)
    initial_progress = warehouse.progress()
    warehouse.refresh(source, REPORTING_TIME, after=initial_progress.extract_start())
    warehouse.refresh(
        source, REPORTING_TIME, after=initial_progress.extract_start(lookback)
    )
    return warehouse.read(FACT_TRIPS).select(
        "source_trip_id", "load_run", "requested_at", "date_key", "fare_amount"
    )


def warehouse_load_audit(
    spark: SparkSession, data_dir: str, first_load_at: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Run a historical and a current full load; return extracted, inserted, existing and skipped counts per table."""
    source = read_database(spark, data_dir, SOURCE_TABLES)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.refresh(
        _filter_source_as_of(source, first_load_at, TRIPS, DRIVERS, PASSENGERS),
        first_load_at,
    )
    warehouse.refresh(source, REPORTING_TIME)
    return warehouse.read(LOAD_AUDIT).drop(
        "last_load", "high_water_mark", "finished_at"
    )


def warehouse_placeholder_load(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Load the star schema with its 'Unknown' and 'No Promo' members; return revenue per payment method and promo."""
    warehouse = _create_scratch_warehouse(spark, placeholders=True)
    warehouse.refresh(read_database(spark, data_dir, SOURCE_TABLES), as_of)
    return reports.compute_payment_promo_revenue(
        warehouse.read(FACT_TRIPS), warehouse.dimensions()
    )


def warehouse_reject_replay(
    spark: SparkSession,
    data_dir: str,
    accounts_until: datetime = datetime(2026, 1, 1),
    first_load_at: datetime = REPORTING_TIME,
    as_of: datetime = datetime(2027, 1, 1),
) -> DataFrame:
    """Load with stale driver and passenger exports, replay the rejected trips and return the outcome of each."""
    source = read_database(spark, data_dir, SOURCE_TABLES)
    warehouse = RideWarehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.refresh(
        _filter_source_as_of(source, accounts_until, DRIVERS, PASSENGERS), first_load_at
    )
    initial_rejects = warehouse.read(REJECTED_TRIPS).selectExpr(
        "trip_id", "reason AS first_reason"
    )
    replay_run = warehouse.replay_rejects(source, as_of)

    remaining_rejects = warehouse.open_rejects().selectExpr(
        "trip_id", "reason AS final_reason"
    )
    inserted_facts = (
        warehouse.read(FACT_TRIPS)
        .filter(F.col("load_run") == replay_run)
        .withColumnRenamed("source_trip_id", "trip_id")
    )
    trips_with_keys = inserted_facts.select(
        "trip_id", "date_key", "driver_key", "passenger_key", "fare_amount"
    )
    recovered_trips = facts.with_source_ids(trips_with_keys, warehouse.dimensions())
    return (
        initial_rejects.join(remaining_rejects, "trip_id", "left")
        .join(recovered_trips, "trip_id", "left")
        .select(
            "trip_id",
            "first_reason",
            "final_reason",
            "date_key",
            "driver_id",
            "passenger_id",
            "fare_amount",
        )
    )


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the trips that a load rejects, each with its first failed lookup."""
    source = read_database(spark, data_dir, SOURCE_TABLES)
    rejected = facts.get_rejected_trips(
        facts.resolve(source[TRIPS], dimensions.preview_dimensions(source))
    )
    return (
        _create_scratch_warehouse(spark)
        .table(REJECTED_TRIPS.without_fields("load_run"))
        .append(rebalance_for_write(rejected))
    )


def star_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the measures of loadable trips by quarter, pickup city and payment method."""
    source = read_database(spark, data_dir, SOURCE_TABLES)
    dimension_dfs = dimensions.preview_dimensions(source)
    return reports.build_quarterly_summary(
        facts.build_trip_facts(source[TRIPS], dimension_dfs), dimension_dfs
    )


def late_trip_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving trips that fall outside each candidate lookback window for the incremental load."""
    return reports.count_late_arriving_trips(
        read_table(spark, data_dir, TRIPS), LOOKBACK_CHOICES
    )


def dim_driver_tenure(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Load the driver dimension, with each driver's tenure bucket at ``as_of``."""
    return _load_dimension(spark, data_dir, dimensions.DRIVER, as_of)


def dim_passenger_cohort(
    spark: SparkSession, data_dir: str, first_load_at: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Load the passenger dimension in two runs; each member has a sign-up month and a stable surrogate key."""
    source = read_database(spark, data_dir, [PASSENGERS])
    warehouse = _create_scratch_warehouse(spark)
    initial_snapshot = _filter_source_as_of(source, first_load_at, PASSENGERS)
    warehouse.load_dimension(
        dimensions.PASSENGER, initial_snapshot[PASSENGERS], first_load_at, run=1
    )
    warehouse.load_dimension(
        dimensions.PASSENGER, source[PASSENGERS], REPORTING_TIME, run=2
    )
    return _read_dimension_members(warehouse, dimensions.PASSENGER)


def dim_location_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the location dimension, with each location's region."""
    return _load_dimension(spark, data_dir, dimensions.LOCATION, REPORTING_TIME)


def dim_payment_promo_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment and promo dimensions with their placeholders, and count each member's trips."""
    trips = read_table(spark, data_dir, TRIPS)

    def load_with_trip_counts(
        name: str, dimension: Dimension, label_column: str, kind_column: str
    ) -> DataFrame:
        natural_key = dimension.source.key
        members = _load_dimension(spark, data_dir, dimension, REPORTING_TIME)
        return (
            reports.with_trip_counts(members, natural_key, trips, F.col(natural_key))
            .withColumn("dimension", F.lit(name))
            .withColumn("member", reports.member_label(dimension))
            .withColumnsRenamed(
                {
                    dimension.spec.key: "member_key",
                    label_column: "label",
                    kind_column: "kind",
                }
            )
        )

    member_dfs = run_concurrently(
        spark,
        lambda: load_with_trip_counts(
            "payment", dimensions.PAYMENT_METHOD, "name", "type"
        ),
        lambda: load_with_trip_counts(
            "promo", dimensions.PROMO_CODE, "code", "discount_type"
        ),
    )
    return union_all(member_dfs).select(
        "dimension",
        "member",
        "member_key",
        "label",
        "kind",
        "discount_value",
        "is_active",
        "trip_count",
    )


def dim_date_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with daily trip counts, including days with no trips."""
    dim_date = build_date_dimension(spark, *RIDE_CALENDAR)
    trips = read_table(spark, data_dir, TRIPS)
    return reports.with_trip_counts(
        dim_date, "date_key", trips, date_key(F.col("requested_at"))
    )


def dim_time_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time dimension with the number of trip requests in each 15-minute interval of the day."""
    trips = read_table(spark, data_dir, TRIPS)
    return reports.with_trip_counts(
        build_time_dimension(spark), "time_key", trips, time_key(F.col("requested_at"))
    )
