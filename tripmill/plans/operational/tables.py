"""Table schemas and constraints for the operational ride database."""

from tripmill.schema import Check, Field, ForeignKey, TableSpec, Unique

# Terminal statuses of a trip request.
TRIP_STATUSES = ("completed", "cancelled", "no_show")

_NOW = "localtimestamp()"


def _allowed_values_check(column: str, *values: str) -> Check:
    return Check(column, f"{column} IN ({', '.join(map(repr, values))})")


def _unique_constraint(column: str) -> Unique:
    return Unique(column, (column,))


_ACCOUNT_FIELDS = (
    Field("name", "string", max_length=100),
    Field("email", "string", nullable=True, max_length=150),
    Field("phone_number", "string", nullable=True, max_length=20),
    Field("status", "string", default="'active'"),
)

LOCATIONS = TableSpec(
    "locations",
    (
        Field("location_id", "bigint"),
        Field("city_name", "string", max_length=100),
        Field("state_province", "string", nullable=True, max_length=100),
        Field("country", "string", nullable=True, max_length=100),
        Field("latitude", "decimal(9,6)", nullable=True),
        Field("longitude", "decimal(9,6)", nullable=True),
    ),
    uniques=(Unique("place", ("city_name", "state_province", "country")),),
)

PAYMENT_METHODS = TableSpec(
    "payment_methods",
    (
        Field("payment_method_id", "bigint"),
        Field("name", "string", max_length=30),
        Field("type", "string", nullable=True),
        Field("is_active", "boolean", default="true"),
    ),
    checks=(_allowed_values_check("type", "card", "cash", "wallet", "voucher"),),
    uniques=(_unique_constraint("name"),),
)

PROMO_CODES = TableSpec(
    "promo_codes",
    (
        Field("promo_code_id", "bigint"),
        Field("code", "string", max_length=30),
        Field("discount_type", "string"),
        Field("discount_value", "decimal(8,2)"),
        Field("valid_from", "timestamp_ntz", nullable=True),
        Field("valid_until", "timestamp_ntz", nullable=True),
        Field("max_uses", "int", nullable=True),
        Field("is_active", "boolean", default="true"),
    ),
    checks=(
        _allowed_values_check("discount_type", "percent", "flat"),
        Check("discount_value", "discount_value > 0"),
        Check("dates", "valid_from < valid_until"),
    ),
    uniques=(_unique_constraint("code"),),
)

DRIVERS = TableSpec(
    "drivers",
    (
        Field("driver_id", "bigint"),
        *_ACCOUNT_FIELDS,
        Field("joined_at", "timestamp_ntz", default=_NOW),
    ),
    checks=(_allowed_values_check("status", "active", "inactive", "suspended"),),
    uniques=(_unique_constraint("email"), _unique_constraint("phone_number")),
)

PASSENGERS = TableSpec(
    "passengers",
    (
        Field("passenger_id", "bigint"),
        *_ACCOUNT_FIELDS,
        Field("created_at", "timestamp_ntz", default=_NOW),
    ),
    checks=(_allowed_values_check("status", "active", "inactive", "banned"),),
    uniques=(_unique_constraint("email"), _unique_constraint("phone_number")),
)

DRIVER_LICENSES = TableSpec(
    "driver_licenses",
    (
        Field("license_id", "bigint"),
        Field("driver_id", "bigint"),
        Field("license_number", "string", max_length=50),
        Field("issued_date", "date", nullable=True),
        Field("expiry_date", "date"),
        Field("is_current", "boolean", default="true"),
    ),
    checks=(Check("dates", "issued_date < expiry_date"),),
    uniques=(
        _unique_constraint("license_number"),
        Unique("one_current_license", ("driver_id",), where="is_current"),
    ),
    foreign_keys=(ForeignKey("driver_id", DRIVERS, "cascade"),),
)

VEHICLES = TableSpec(
    "vehicles",
    (
        Field("vehicle_id", "bigint"),
        Field("plate_number", "string", max_length=20),
        Field("make", "string", nullable=True, max_length=50),
        Field("model", "string", nullable=True, max_length=50),
        Field("year", "smallint", nullable=True),
        Field("color", "string", nullable=True, max_length=30),
        Field("category", "string", nullable=True),
        Field("is_active", "boolean", default="true"),
    ),
    checks=(
        Check("year", "year > 1980"),
        _allowed_values_check("category", "economy", "comfort", "xl", "luxury"),
    ),
    uniques=(_unique_constraint("plate_number"),),
    optional=True,
)

VEHICLE_ASSIGNMENTS = TableSpec(
    "vehicle_assignments",
    (
        Field("assignment_id", "bigint"),
        Field("vehicle_id", "bigint"),
        Field("driver_id", "bigint"),
        Field("assigned_at", "timestamp_ntz", default=_NOW),
        Field("unassigned_at", "timestamp_ntz", nullable=True),
    ),
    checks=(Check("dates", "assigned_at < unassigned_at"),),
    uniques=(
        Unique("one_open_assignment", ("vehicle_id",), where="unassigned_at IS NULL"),
    ),
    foreign_keys=(
        ForeignKey("vehicle_id", VEHICLES, "cascade"),
        ForeignKey("driver_id", DRIVERS, "cascade"),
    ),
)

TRIPS = TableSpec(
    "trips",
    (
        Field("trip_id", "bigint"),
        Field("driver_id", "bigint"),
        Field("passenger_id", "bigint"),
        Field("vehicle_id", "bigint", nullable=True),
        Field("pickup_location_id", "bigint"),
        Field("dropoff_location_id", "bigint"),
        Field("payment_method_id", "bigint", nullable=True),
        Field("promo_code_id", "bigint", nullable=True),
        Field("base_fare", "decimal(10,2)"),
        Field("tip_amount", "decimal(8,2)", default="0.00"),
        Field("discount_amount", "decimal(8,2)", default="0.00"),
        Field("surge_multiplier", "decimal(4,2)", default="1.00"),
        Field("distance_km", "decimal(6,2)"),
        Field("status", "string"),
        Field("requested_at", "timestamp_ntz"),
        Field("completed_at", "timestamp_ntz", nullable=True),
        Field("driver_rating", "decimal(2,1)", nullable=True),
        Field("passenger_rating", "decimal(2,1)", nullable=True),
        Field("recorded_at", "timestamp_ntz", default=_NOW),
    ),
    checks=(
        Check("base_fare", "base_fare >= 0"),
        Check("tip_amount", "tip_amount >= 0"),
        Check("discount_amount", "discount_amount >= 0"),
        Check("surge_multiplier", "surge_multiplier >= 1"),
        Check("distance_km", "distance_km >= 0"),
        _allowed_values_check("status", *TRIP_STATUSES),
        Check("driver_rating", "driver_rating BETWEEN 1.0 AND 5.0"),
        Check("passenger_rating", "passenger_rating BETWEEN 1.0 AND 5.0"),
        Check("end_time", "status != 'completed' OR completed_at IS NOT NULL"),
        Check("discount_cap", "discount_amount <= base_fare"),
    ),
    # Foreign keys are validated in this order: small parent tables first, then those that may need a shuffle.
    foreign_keys=(
        ForeignKey("pickup_location_id", LOCATIONS),
        ForeignKey("dropoff_location_id", LOCATIONS),
        ForeignKey("payment_method_id", PAYMENT_METHODS, "set_null"),
        ForeignKey("promo_code_id", PROMO_CODES),
        ForeignKey("vehicle_id", VEHICLES),
        ForeignKey("driver_id", DRIVERS),
        ForeignKey("passenger_id", PASSENGERS),
    ),
)

TRIP_CANCELLATIONS = TableSpec(
    "trip_cancellations",
    (
        Field("trip_id", "bigint"),
        Field("cancelled_at", "timestamp_ntz", default=_NOW),
        Field("cancelled_by", "string"),
        Field("cancellation_reason", "string", nullable=True, max_length=100),
    ),
    checks=(_allowed_values_check("cancelled_by", "driver", "passenger", "system"),),
    foreign_keys=(ForeignKey("trip_id", TRIPS, "cascade"),),
)

OPERATIONAL_TABLES = (
    LOCATIONS,
    PAYMENT_METHODS,
    PROMO_CODES,
    DRIVERS,
    PASSENGERS,
    VEHICLES,
    DRIVER_LICENSES,
    VEHICLE_ASSIGNMENTS,
    TRIPS,
    TRIP_CANCELLATIONS,
)
