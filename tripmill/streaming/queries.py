"""Standard streaming queries that process all available data in a folder of Parquet exports.

Each writes to the shared scratch folder and returns the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.plans import REPORTING_TIME
from tripmill.plans.operational.tables import TRIPS
from tripmill.plans.rides.tables import RIDE_FILE_LINES
from tripmill.plans.warehouse.calendars import RIDE_CALENDAR
from tripmill.plans.warehouse.facts import with_source_ids
from tripmill.plans.warehouse.store import RideWarehouse
from tripmill.plans.warehouse.tables import FACT_TRIPS, SOURCE_TABLES
from tripmill.schema import TableSpec
from tripmill.scratch import new_scratch_path
from tripmill.sources.dataset import export_path, read_database
from tripmill.sources.table import Table
from tripmill.streaming.demand import DAILY_DEMAND, start_demand_stream
from tripmill.streaming.facts import start_fact_stream
from tripmill.streaming.rides import RideStream
from tripmill.streaming.runner import read_stream


def _read_export_stream(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    return read_stream(spark, export_path(data_dir, spec), spec)


def rides_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ride feed into a deduplicated table, keeping the earliest arrival of each ride."""
    ride_stream = RideStream(spark, new_scratch_path(spark, "ride_stream"))
    ride_stream.start(
        _read_export_stream(spark, data_dir, RIDE_FILE_LINES)
    ).awaitTermination()
    return ride_stream.rides()


def fact_trips_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimensions, stream the trips into the fact table, and return the facts with their source IDs."""
    warehouse = RideWarehouse(
        spark, new_scratch_path(spark, "warehouse"), last_day=RIDE_CALENDAR[1]
    )
    warehouse.load_dimensions(
        read_database(spark, data_dir, SOURCE_TABLES), REPORTING_TIME, run=0
    )
    start_fact_stream(
        _read_export_stream(spark, data_dir, TRIPS), warehouse
    ).awaitTermination()
    key_columns = ["source_trip_id", "date_key", "time_key"]
    outcome_columns = ["status", "fare_amount"]
    facts_df = warehouse.read(FACT_TRIPS).select(
        *key_columns, "driver_key", "passenger_key", *outcome_columns
    )
    return with_source_ids(facts_df, warehouse.dimensions()).select(
        *key_columns, "driver_id", "passenger_id", *outcome_columns
    )


def daily_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips into the table of daily counts and fares per pickup location."""
    root = new_scratch_path(spark, "demand")
    start_demand_stream(
        _read_export_stream(spark, data_dir, TRIPS), root
    ).awaitTermination()
    return Table.under(spark, root, DAILY_DEMAND).read()
