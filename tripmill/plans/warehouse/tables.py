"""Table definitions for the ride warehouse."""

from tripmill.plans.operational.tables import (
    DRIVERS,
    LOCATIONS,
    PASSENGERS,
    PAYMENT_METHODS,
    PROMO_CODES,
    TRIPS,
)
from tripmill.schema import Field, TableSpec

# The number of the load run that inserted the row.
_LOAD_RUN = Field("load_run", "int")

DIM_DATE = TableSpec(
    "dim_date",
    (
        Field("date_key", "int"),
        Field("full_date", "date"),
        Field("year", "smallint"),
        Field("quarter", "smallint"),
        Field("month", "smallint"),
        Field("month_name", "string"),
        Field("week_of_year", "smallint"),
        Field("day_of_week", "smallint"),
        Field("day_name", "string"),
        Field("is_weekend", "boolean"),
    ),
)

DIM_TIME = TableSpec(
    "dim_time",
    (
        Field("time_key", "int"),
        Field("hour", "smallint"),
        Field("minute_bucket", "smallint"),
        Field("time_label", "string"),
        Field("time_of_day", "string"),
        Field("is_rush_hour", "boolean"),
    ),
)

DIM_DRIVER = TableSpec(
    "dim_driver",
    (
        Field("driver_key", "bigint"),
        *DRIVERS.pick("driver_id", "name", "status", "joined_at"),
        Field("tenure_bucket", "string"),
        _LOAD_RUN,
    ),
)

DIM_PASSENGER = TableSpec(
    "dim_passenger",
    (
        Field("passenger_key", "bigint"),
        *PASSENGERS.pick("passenger_id", "name", "status"),
        Field("cohort_month", "string"),
        *PASSENGERS.pick("created_at"),
        _LOAD_RUN,
    ),
)

DIM_LOCATION = TableSpec(
    "dim_location",
    (
        Field("location_key", "bigint"),
        *LOCATIONS.pick("location_id", "city_name", "state_province", "country"),
        Field("region", "string"),
        *LOCATIONS.pick("latitude", "longitude"),
        _LOAD_RUN,
    ),
)

DIM_PAYMENT_METHOD = TableSpec(
    "dim_payment_method",
    (
        Field("payment_method_key", "bigint"),
        Field("payment_method_id", "bigint", nullable=True),
        *PAYMENT_METHODS.pick("name", "type"),
        Field("is_active", "boolean", nullable=True),
        _LOAD_RUN,
    ),
)

DIM_PROMO_CODE = TableSpec(
    "dim_promo_code",
    (
        Field("promo_code_key", "bigint"),
        Field("promo_code_id", "bigint", nullable=True),
        *PROMO_CODES.pick("code"),
        Field("discount_type", "string", nullable=True),
        Field("discount_value", "decimal(8,2)", nullable=True),
        Field("is_active", "boolean", nullable=True),
        _LOAD_RUN,
    ),
)

FACT_TRIPS = TableSpec(
    "fact_trips",
    (
        Field("trip_key", "bigint"),
        Field("source_trip_id", "bigint"),
        Field("date_key", "int"),
        Field("time_key", "int"),
        Field("driver_key", "bigint"),
        Field("passenger_key", "bigint"),
        Field("pickup_location_key", "bigint"),
        Field("dropoff_location_key", "bigint"),
        Field("payment_method_key", "bigint", nullable=True),
        Field("promo_code_key", "bigint", nullable=True),
        *TRIPS.pick("base_fare", "tip_amount", "discount_amount"),
        Field("fare_amount", "decimal(14,2)"),
        *TRIPS.pick("distance_km"),
        Field("duration_minutes", "decimal(12,1)", nullable=True),
        Field("trip_count", "smallint", default="1"),
        *TRIPS.pick(
            "driver_rating",
            "passenger_rating",
            "surge_multiplier",
            "requested_at",
            "status",
        ),
        Field("cancelled_by", "string", nullable=True),
        _LOAD_RUN,
        *DIM_DATE.pick("year", "month"),
    ),
    partition_by=("year", "month"),
)

# Additive measures can be summed over any set of facts; non-additive measures can only be averaged.
# Each measure maps to the name of its aggregate column.
ADDITIVE_MEASURES = {
    "fare_amount": "total_fare",
    "tip_amount": "total_tip",
    "discount_amount": "total_discount",
    "distance_km": "total_distance_km",
    "duration_minutes": "total_minutes",
}
AVERAGED_MEASURES = {
    "driver_rating": "avg_driver_rating",
    "passenger_rating": "avg_passenger_rating",
    "surge_multiplier": "avg_surge",
}

# One row per trip and rejection reason, with the load run that first recorded it.
REJECTED_TRIPS = TableSpec(
    "rejected_trips",
    (
        Field("trip_id", "bigint"),
        Field("reason", "string"),
        Field("missing_key", "bigint", nullable=True),
        _LOAD_RUN,
    ),
)

LOAD_AUDIT = TableSpec(
    "load_audit",
    (
        _LOAD_RUN,
        Field("table_name", "string"),
        *(
            Field(name, "bigint")
            for name in (
                "extracted",
                "inserted",
                "already_present",
                "skipped",
                "rows_after",
            )
        ),
        Field(
            "last_load", "int", nullable=True
        ),  # the table's latest load included in rows_after
        Field("high_water_mark", "timestamp_ntz", nullable=True),
        Field("finished_at", "timestamp", default="current_timestamp()"),
    ),
)

# The operational tables that a load reads.
SOURCE_TABLES = (TRIPS, DRIVERS, PASSENGERS, LOCATIONS, PAYMENT_METHODS, PROMO_CODES)
