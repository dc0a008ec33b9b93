"""Daily demand per pickup location, kept up to date from a stream of trips."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmill.functions.trips import is_cancelled, is_completed, trip_fare
from tripmill.schema import Field, TableSpec
from tripmill.sources.table import Table
from tripmill.streaming import runner

DAILY_DEMAND = TableSpec(
    "daily_demand",
    (
        Field("trip_date", "date"),
        Field("pickup_location_id", "bigint"),
        Field("trip_count", "bigint"),
        Field("cancelled_trips", "bigint"),
        Field("completed_fare", "decimal(24,2)"),
    ),
)


def aggregate_daily_demand(trips_df: DataFrame) -> DataFrame:
    """Aggregate trips, cancellations and completed fares by day and pickup location, in batch or streaming."""
    return trips_df.groupBy(
        F.col("requested_at").cast("date").alias("trip_date"), "pickup_location_id"
    ).agg(
        F.count("*").alias("trip_count"),
        F.count_if(is_cancelled()).alias("cancelled_trips"),
        F.sum(F.when(is_completed(), trip_fare()).otherwise(0)).alias("completed_fare"),
    )


def start_demand_stream(
    trips_df: DataFrame, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the daily demand table under ``root``. A late-arriving trip updates its day, however old.

    The running aggregates are held in streaming state: one row per day and location, regardless of
    trip volume. Each micro-batch upserts only the changed rows, with their cumulative totals, so
    writes are idempotent.
    """
    table = Table.under(trips_df.sparkSession, root, DAILY_DEMAND)
    upsert_batch = partial(table.supersede, keys=["trip_date", "pickup_location_id"])
    return runner.start(
        aggregate_daily_demand(trips_df),
        upsert_batch,
        f"{root}/demand_progress",
        trigger_interval,
        mode="update",
    )
