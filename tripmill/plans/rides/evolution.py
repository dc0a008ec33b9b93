"""In-place schema evolution for the rides catalog table, without rewriting data files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.plans.rides.tables import RIDES
from tripmill.schema import Field
from tripmill.sources import catalog

WIDENED_FARE_FIELD = Field("fare_amount", "decimal(12,2)")
REQUESTED_DATE_FIELD = Field("requested_date", "date", nullable=True)


@dataclass(frozen=True)
class RidesCatalogTable:
    """A named rides catalog table that accepts appends both before and after its schema upgrade."""

    spark: SparkSession
    name: str

    def create(self, location: str) -> None:
        """Create the table with the original schema if it does not exist."""
        catalog.create_table(self.spark, self.name, RIDES, location)

    def read(self) -> DataFrame:
        return self.spark.table(catalog.quote_identifier(self.name))

    def upgrade(self) -> None:
        """Widen ``fare_amount`` and add ``requested_date``, which stays null for existing rows.

        The upgrade is idempotent: steps that have already been applied are skipped.
        """
        column_types = dict(self.read().dtypes)
        if column_types[WIDENED_FARE_FIELD.name] != WIDENED_FARE_FIELD.type:
            catalog.widen_column(
                self.spark, self.name, WIDENED_FARE_FIELD.name, WIDENED_FARE_FIELD.type
            )
        if REQUESTED_DATE_FIELD.name not in column_types:
            catalog.add_column(self.spark, self.name, REQUESTED_DATE_FIELD)

    def append(self, rides: DataFrame) -> None:
        """Append rides, populating ``requested_date`` if the table has that column."""
        rides_with_date = rides.withColumn(
            REQUESTED_DATE_FIELD.name, F.col("requested_at").cast("date")
        )
        catalog.append_by_name(self.name, rides_with_date.select(*self.read().columns))
