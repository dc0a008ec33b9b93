"""Trip fact transformations: surrogate and natural key lookups, rejected trips and measures."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions import dates
from tripmill.functions.trips import warehouse_fare, warehouse_minutes
from tripmill.operators.joins import join_null_safe
from tripmill.plans.warehouse.calendars import RIDE_CALENDAR
from tripmill.plans.warehouse.dimensions import (
    DRIVER,
    LOCATION,
    PASSENGER,
    PAYMENT_METHOD,
    PROMO_CODE,
    Dimension,
)
from tripmill.plans.warehouse.tables import FACT_TRIPS

Dimensions = Mapping[Dimension, DataFrame]


class DimensionRole(NamedTuple):
    """A dimension's role in the fact table, mapping a trip's ``<name>_id`` to the fact's ``<name>_key``."""

    name: str
    dimension: Dimension
    optional: bool = False

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def key_column(self) -> str:
        return f"{self.name}_key"

    def lookup(self, dimensions: Dimensions) -> DataFrame:
        """Return each member's natural and surrogate keys, with the columns renamed for this role."""
        members = dimensions[self.dimension].select(
            self.dimension.source.key, self.dimension.spec.key
        )
        return members.toDF(self.id_column, self.key_column)

    def is_resolved(self) -> Column:
        """Check whether the key lookup succeeded. An optional id may be null, but a non-null id must match."""
        has_match = F.col(self.key_column).isNotNull()
        return (
            has_match | F.col(self.id_column).isNull() if self.optional else has_match
        )


# Order matters: only the first failed lookup is reported, and the date is checked before these.
DIMENSION_ROLES = (
    DimensionRole("driver", DRIVER),
    DimensionRole("passenger", PASSENGER),
    DimensionRole("pickup_location", LOCATION),
    DimensionRole("dropoff_location", LOCATION),
    DimensionRole("payment_method", PAYMENT_METHOD, optional=True),
    DimensionRole("promo_code", PROMO_CODE, optional=True),
)


def in_calendar(date_range: tuple[date, date]) -> Column:
    """Check whether a trip's request date is in the date dimension.

    The dimension has no gaps, so a range check replaces a join.
    """
    return F.col("requested_at").cast("date").between(*date_range)


def _with_surrogate_keys(trips: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add each role's surrogate key. A null optional id maps to the dimension's placeholder member, if any."""
    for role in DIMENSION_ROLES:
        lookup = role.lookup(dimensions)
        join_keys = [role.id_column]
        trips = (
            join_null_safe(trips, lookup, join_keys, "left")
            if role.optional
            else trips.join(lookup, join_keys, "left")
        )
    return trips


def _select_fact_columns(trips_with_keys: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive and select the fact table columns, plus ``extra_columns``.

    The trip id serves as the fact key because there is one row per trip and no table references it. Generating
    a surrogate key would add a shuffle of the largest table and make its keys depend on load order.
    """
    requested_at = F.col("requested_at")
    facts = trips_with_keys.withColumns(
        {
            "trip_key": F.col("trip_id"),
            "source_trip_id": F.col("trip_id"),
            "date_key": dates.date_key(requested_at),
            "time_key": dates.time_key(requested_at),
            "year": F.year(requested_at).cast("smallint"),
            "month": F.month(requested_at).cast("smallint"),
            "fare_amount": warehouse_fare(),
            "duration_minutes": warehouse_minutes(),
        }
    )
    return facts.select(
        *(name for name in FACT_TRIPS.columns if name in facts.columns), *extra_columns
    )


def resolve(
    trips: DataFrame,
    dimensions: Dimensions,
    date_range: tuple[date, date] = RIDE_CALENDAR,
) -> DataFrame:
    """Return a fact row for every trip, with the ``reason`` and ``missing_key`` of its first failed lookup, if any."""

    def build_failure(reason: str, missing_key: Column) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"),
            missing_key.cast("bigint").alias("missing_key"),
        )

    first_failure = F.when(
        ~in_calendar(date_range).eqNullSafe(True),
        build_failure("date", dates.date_key(F.col("requested_at"))),
    )
    for role in DIMENSION_ROLES:
        first_failure = first_failure.when(
            ~role.is_resolved(), build_failure(role.name, F.col(role.id_column))
        )
    return _select_fact_columns(
        _with_surrogate_keys(trips, dimensions).withColumn("failure", first_failure),
        "failure.*",
    )


def get_rejected_trips(resolved_trips: DataFrame) -> DataFrame:
    """Return the ``trip_id``, ``reason`` and ``missing_key`` of trips that failed a dimension lookup."""
    return resolved_trips.filter("reason IS NOT NULL").selectExpr(
        "source_trip_id AS trip_id", "reason", "missing_key"
    )


def build_trip_facts(
    trips: DataFrame,
    dimensions: Dimensions,
    date_range: tuple[date, date] = RIDE_CALENDAR,
) -> DataFrame:
    """Build fact rows for trips that pass every dimension lookup, using filters that allow predicate pushdown."""
    trips_with_keys = _with_surrogate_keys(
        trips.filter(in_calendar(date_range)), dimensions
    )
    for role in DIMENSION_ROLES:
        trips_with_keys = trips_with_keys.filter(role.is_resolved())
    return _select_fact_columns(trips_with_keys)


def with_source_ids(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the natural key for each surrogate key in ``facts`` by joining to its dimension."""
    for role in DIMENSION_ROLES:
        if role.key_column in facts.columns:
            facts = facts.join(role.lookup(dimensions), role.key_column, "left")
    return facts
