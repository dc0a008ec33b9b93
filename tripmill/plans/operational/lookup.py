"""A partitioned, clustered copy of the trips for lookups by driver, status or both, in place of indexes."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.trips import trip_fare
from tripmill.plans.operational.tables import TRIP_STATUSES, TRIPS
from tripmill.schema import Field, TableSpec
from tripmill.sources.dataset import read_table
from tripmill.sources.table import Table

CLUSTERED_TRIPS = replace(
    TRIPS.with_fields(Field("status_group", "string")),
    name="clustered_trips",
    partition_by=("status_group",),
)

DRIVER_RANGES = TableSpec(
    "clustered_trip_files",
    (Field("file_name", "string"), Field("low", "bigint"), Field("high", "bigint")),
)

_CLUSTER_KEYS = ("status_group", "driver_id")
_FILE_NAME = "_metadata.file_name"
# Keep files smaller than a typical task's input so even a single driver's trips can be read in parallel.
_FILES_PER_PARTITION = 4


def _status_group(status: Column) -> Column:
    """Map invalid statuses to ``other`` so dirty data cannot inflate the partition count."""
    return F.when(status.isin(*TRIP_STATUSES), status).otherwise("other")


@dataclass(frozen=True)
class ClusteredTrips:
    """Trips partitioned by status and sorted by driver, with the min and max driver ID of each file.

    Status filters prune partitions and driver filters skip files before any task starts. Parquet
    statistics then narrow a driver lookup to a few pages.
    """

    rows: DataFrame
    files: list[Row]

    @classmethod
    def write(cls, trips: DataFrame, root: str) -> ClusteredTrips:
        """Write ``trips`` under ``root``. Using ``trip_id`` as the last range key spreads skewed drivers over files."""
        spark = trips.sparkSession
        grouped = trips.withColumn("status_group", _status_group(F.col("status")))
        num_ranges = _FILES_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        clustered = grouped.repartitionByRange(
            num_ranges, *_CLUSTER_KEYS, "trip_id"
        ).sortWithinPartitions(*_CLUSTER_KEYS)
        written = Table.under(spark, root, CLUSTERED_TRIPS).replace(clustered)
        file_stats = written.groupBy(_FILE_NAME).agg(
            F.min("driver_id").alias("low"), F.max("driver_id").alias("high")
        )
        return cls(
            written,
            Table.under(spark, root, DRIVER_RANGES).replace(file_stats).collect(),
        )

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> ClusteredTrips:
        """Open the copy under ``root``. The collected ranges are one row per file, like Spark's own file index."""
        return cls(
            read_table(spark, root, CLUSTERED_TRIPS),
            Table.under(spark, root, DRIVER_RANGES).read().collect(),
        )

    def find(
        self, driver_id: int | None = None, status: str | None = None
    ) -> DataFrame:
        """Filter trips by driver, status or both. Arguments are treated as literals and never executed as SQL."""
        conditions = []
        if driver_id is not None:
            if not isinstance(driver_id, int) or isinstance(driver_id, bool):
                raise TypeError(f"driver_id must be an integer, got {driver_id!r}")
            conditions.append(
                F.expr(f"driver_id = {driver_id:d} AND {self._in_files_of(driver_id)}")
            )
        if status is not None:
            partition_value = status if status in TRIP_STATUSES else "other"
            conditions += [
                F.col("status_group") == partition_value,
                F.col("status") == status,
            ]
        return self.rows.filter(reduce(and_, conditions, F.lit(True))).drop(
            "status_group"
        )

    @cached_property
    def _unlisted_files(self) -> set[str]:
        """Files with no min/max statistics, e.g. after an interrupted write. They may contain any driver."""
        return {path.rpartition("/")[2] for path in self.rows.inputFiles()} - {
            file.file_name for file in self.files
        }

    def _in_files_of(self, driver_id: int) -> str:
        file_names = {
            name
            for name, min_id, max_id in self.files
            if min_id is not None and min_id <= driver_id <= max_id
        }
        file_names |= self._unlisted_files
        return (
            f"{_FILE_NAME} IN ({', '.join(map(repr, sorted(file_names)))})"
            if file_names
            else "false"
        )


def with_fare_total(trips: DataFrame) -> DataFrame:
    """Select each trip's summary columns and fare, and add the total fare across all input trips."""
    fares = trips.select(
        "trip_id",
        "driver_id",
        "status",
        "requested_at",
        trip_fare().alias("fare_amount"),
    )
    return fares.withColumn(
        "lookup_fare_total", fares.agg(F.sum("fare_amount")).scalar()
    )
