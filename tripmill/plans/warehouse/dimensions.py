"""The five dimensions sourced from operational tables, and their derived attributes."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.dates import timestamp_ntz_literal, month_label, months_before
from tripmill.operators.reshape import union_all
from tripmill.plans.operational.tables import (
    DRIVERS,
    LOCATIONS,
    PASSENGERS,
    PAYMENT_METHODS,
    PROMO_CODES,
)
from tripmill.plans.warehouse.tables import (
    DIM_DRIVER,
    DIM_LOCATION,
    DIM_PASSENGER,
    DIM_PAYMENT_METHOD,
    DIM_PROMO_CODE,
)
from tripmill.schema import TableSpec
from tripmill.sources.generated import create_literal_df

# Inclusive upper bound of each tenure bucket, in months; longer tenures map to "2+ years".
_TENURE_BUCKETS = {"0-6 months": 6, "6-12 months": 12, "1-2 years": 24}

# States in each of the four US census regions.
US_REGIONS = {
    "Northeast": [
        "Connecticut",
        "Maine",
        "Massachusetts",
        "New Hampshire",
        "New Jersey",
        "New York",
        "Pennsylvania",
        "Rhode Island",
        "Vermont",
    ],
    "Midwest": [
        "Illinois",
        "Indiana",
        "Iowa",
        "Kansas",
        "Michigan",
        "Minnesota",
        "Missouri",
        "Nebraska",
        "North Dakota",
        "Ohio",
        "South Dakota",
        "Wisconsin",
    ],
    "South": [
        "Alabama",
        "Arkansas",
        "Delaware",
        "Florida",
        "Georgia",
        "Kentucky",
        "Louisiana",
        "Maryland",
        "Mississippi",
        "North Carolina",
        "Oklahoma",
        "South Carolina",
        "Tennessee",
        "Texas",
        "Virginia",
        "West Virginia",
    ],
    "West": [
        "Alaska",
        "Arizona",
        "California",
        "Colorado",
        "Hawaii",
        "Idaho",
        "Montana",
        "Nevada",
        "New Mexico",
        "Oregon",
        "Utah",
        "Washington",
        "Wyoming",
    ],
}


def tenure_bucket(joined_at: Column, as_of: datetime) -> Column:
    """Bucket a driver's tenure at ``as_of`` by calendar months; boundary values fall in the lower bucket."""
    as_of_ts = timestamp_ntz_literal(as_of)
    buckets = (
        F.when(joined_at >= months_before(as_of_ts, months), name)
        for name, months in _TENURE_BUCKETS.items()
    )
    return F.coalesce(*buckets, F.lit("2+ years"))


def derive_region(country: Column, state: Column) -> Column:
    """Map a state to its US region if the country is USA or null; default to ``International``."""
    is_usa_or_null = country.isNull() | (country == "USA")
    regions = (
        F.when(is_usa_or_null & state.isin(states), name)
        for name, states in US_REGIONS.items()
    )
    return F.coalesce(*regions, F.lit("International"))


@dataclass(frozen=True)
class Dimension:
    """A dimension table and its operational source table.

    ``derive`` returns the derived attribute columns as of a given time. ``placeholder`` is
    the (label column, label) pair of an optional member that represents a missing value.
    """

    spec: TableSpec
    source: TableSpec
    derive: Callable[[datetime], dict[str, Column]] = lambda _: {}
    placeholder: tuple[str, str] | None = None

    def members(
        self, source_df: DataFrame, as_of: datetime, with_placeholder: bool = False
    ) -> DataFrame:
        """Transform source rows into dimension members, without assigning surrogate keys."""
        derived = source_df.withColumns(self.derive(as_of))
        members = derived.select(
            *(name for name in self.spec.columns if name in derived.columns)
        )
        if not (with_placeholder and self.placeholder):
            return members
        column, label = self.placeholder
        return union_all(
            [
                members,
                create_literal_df(
                    source_df.sparkSession, [{column: label}], f"{column} string"
                ),
            ]
        )


DRIVER = Dimension(
    DIM_DRIVER,
    DRIVERS,
    lambda as_of: {"tenure_bucket": tenure_bucket(F.col("joined_at"), as_of)},
)
PASSENGER = Dimension(
    DIM_PASSENGER,
    PASSENGERS,
    lambda _: {"cohort_month": month_label(F.col("created_at"))},
)
LOCATION = Dimension(
    DIM_LOCATION,
    LOCATIONS,
    lambda _: {"region": derive_region(F.col("country"), F.col("state_province"))},
)
PAYMENT_METHOD = Dimension(
    DIM_PAYMENT_METHOD, PAYMENT_METHODS, placeholder=("name", "Unknown")
)
PROMO_CODE = Dimension(DIM_PROMO_CODE, PROMO_CODES, placeholder=("code", "No Promo"))

DIMENSIONS = (DRIVER, PASSENGER, LOCATION, PAYMENT_METHOD, PROMO_CODE)


def preview_dimensions(
    source: Mapping[TableSpec, DataFrame],
) -> dict[Dimension, DataFrame]:
    """Return the source tables as dimensions for a dry-run load, using natural keys as surrogate keys."""
    return {
        dimension: source[dimension.source].withColumn(
            dimension.spec.key, F.col(dimension.source.key)
        )
        for dimension in DIMENSIONS
    }
