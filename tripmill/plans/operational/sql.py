"""DuckDB reference SQL for the operational queries, run against views named after the tables."""

from tripmill.plans.sql import FARE, DURATION_MICROS, clean_name_sql, divide_half_up_sql

_KEYS = {
    "locations": "location_id",
    "payment_methods": "payment_method_id",
    "promo_codes": "promo_code_id",
    "drivers": "driver_id",
    "passengers": "passenger_id",
    "driver_licenses": "license_id",
    "vehicle_assignments": "assignment_id",
    "trips": "trip_id",
    "trip_cancellations": "trip_id",
}

# (table, rule, violation predicate)
_ROW_VIOLATION_RULES = (
    ("locations", "length:city_name", "length(city_name) > 100"),
    ("locations", "length:state_province", "length(state_province) > 100"),
    ("locations", "length:country", "length(country) > 100"),
    ("payment_methods", "length:name", "length(name) > 30"),
    ("payment_methods", "type", "type NOT IN ('card', 'cash', 'wallet', 'voucher')"),
    ("promo_codes", "length:code", "length(code) > 30"),
    ("promo_codes", "discount_type", "discount_type NOT IN ('percent', 'flat')"),
    ("promo_codes", "discount_value", "discount_value <= 0"),
    ("promo_codes", "dates", "valid_from >= valid_until"),
    ("drivers", "length:name", "length(name) > 100"),
    ("drivers", "length:email", "length(email) > 150"),
    ("drivers", "length:phone_number", "length(phone_number) > 20"),
    ("drivers", "status", "status NOT IN ('active', 'inactive', 'suspended')"),
    ("passengers", "length:name", "length(name) > 100"),
    ("passengers", "length:email", "length(email) > 150"),
    ("passengers", "length:phone_number", "length(phone_number) > 20"),
    ("passengers", "status", "status NOT IN ('active', 'inactive', 'banned')"),
    ("driver_licenses", "length:license_number", "length(license_number) > 50"),
    ("driver_licenses", "dates", "issued_date >= expiry_date"),
    ("vehicle_assignments", "dates", "assigned_at >= unassigned_at"),
    ("trips", "base_fare", "base_fare < 0"),
    ("trips", "tip_amount", "tip_amount < 0"),
    ("trips", "discount_amount", "discount_amount < 0"),
    ("trips", "distance_km", "distance_km < 0"),
    ("trips", "surge_multiplier", "surge_multiplier < 1"),
    ("trips", "status", "status NOT IN ('completed', 'cancelled', 'no_show')"),
    ("trips", "driver_rating", "driver_rating NOT BETWEEN 1 AND 5"),
    ("trips", "passenger_rating", "passenger_rating NOT BETWEEN 1 AND 5"),
    ("trips", "end_time", "status = 'completed' AND completed_at IS NULL"),
    ("trips", "discount_cap", "discount_amount > base_fare"),
    (
        "trip_cancellations",
        "length:cancellation_reason",
        "length(cancellation_reason) > 100",
    ),
    (
        "trip_cancellations",
        "cancelled_by",
        "cancelled_by NOT IN ('driver', 'passenger', 'system')",
    ),
)

# (table, rule, unique columns, predicate selecting the rows the constraint applies to)
_UNIQUE_CONSTRAINTS = (
    ("drivers", "email", "email", "email IS NOT NULL"),
    ("drivers", "phone_number", "phone_number", "phone_number IS NOT NULL"),
    ("passengers", "email", "email", "email IS NOT NULL"),
    ("passengers", "phone_number", "phone_number", "phone_number IS NOT NULL"),
    ("driver_licenses", "license_number", "license_number", "true"),
    ("payment_methods", "name", "name", "true"),
    ("promo_codes", "code", "code", "true"),
    (
        "locations",
        "place",
        "city_name, state_province, country",
        "state_province IS NOT NULL AND country IS NOT NULL",
    ),
)
_CURRENT_RECORD_CONSTRAINTS = (
    ("driver_licenses", "one_current_license", "driver_id", "is_current"),
    (
        "vehicle_assignments",
        "one_open_assignment",
        "vehicle_id",
        "unassigned_at IS NULL",
    ),
)

# (child table, foreign key column, parent table)
_FOREIGN_KEYS = (
    ("trips", "driver_id", "drivers"),
    ("trips", "passenger_id", "passengers"),
    ("trips", "pickup_location_id", "locations"),
    ("trips", "dropoff_location_id", "locations"),
    ("trips", "payment_method_id", "payment_methods"),
    ("trips", "promo_code_id", "promo_codes"),
    ("driver_licenses", "driver_id", "drivers"),
    ("vehicle_assignments", "driver_id", "drivers"),
    ("trip_cancellations", "trip_id", "trips"),
)

_UNION = "\nUNION ALL\n"


def _unique_violations_sql(constraints: tuple[tuple[str, str, str, str], ...]) -> str:
    return _UNION.join(
        f"""SELECT '{table}' AS table_name, '{rule}' AS rule, {_KEYS[table]} AS row_id,
                   min(row_id) OVER (PARTITION BY {columns}) AS first_id,
                   count(*) OVER (PARTITION BY {columns}) AS group_size
            FROM {table} WHERE {predicate} QUALIFY group_size > 1"""
        for table, rule, columns, predicate in constraints
    )


OPERATIONAL_RULE_VIOLATIONS = _UNION.join(
    f"SELECT '{table}' AS table_name, {_KEYS[table]} AS row_id, '{rule}' AS rule FROM {table} WHERE {predicate}"
    for table, rule, predicate in _ROW_VIOLATION_RULES
)

UNIQUE_KEY_VIOLATIONS = _unique_violations_sql(_UNIQUE_CONSTRAINTS)

CURRENT_RECORD_CONFLICTS = _UNION.join(
    f"""SELECT '{rule}' AS rule, {key_column} AS owner_id, count(*) AS row_count,
               min({_KEYS[table]}) AS first_row_id, max({_KEYS[table]}) AS last_row_id
        FROM {table} WHERE {predicate} GROUP BY ALL HAVING row_count > 1"""
    for table, rule, key_column, predicate in _CURRENT_RECORD_CONSTRAINTS
)

FOREIGN_KEY_ORPHANS = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {_KEYS[table]} AS row_id, {column} AS missing_id
        FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {_KEYS[parent]} FROM {parent})"""
    for table, column, parent in _FOREIGN_KEYS
)


def _load_status_cte(table: str) -> str:
    orphan_predicates = [
        f"({column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent}_fates WHERE fate = 'loaded'))"
        for child, column, parent in _FOREIGN_KEYS
        if child == table
    ]
    return f"""{table}_fates AS (
        SELECT {_KEYS[table]} AS id,
               CASE WHEN {_KEYS[table]} IN (SELECT row_id FROM bad WHERE table_name = '{table}') THEN 'bad'
                    WHEN {_KEYS[table]} IN (SELECT row_id FROM later WHERE table_name = '{table}') THEN 'duplicate'
                    WHEN {" OR ".join(orphan_predicates) or "false"} THEN 'orphan'
                    ELSE 'loaded' END AS fate
        FROM {table}
    )"""


def _load_status_counts_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, count(*) AS rows_read, count(*) FILTER (fate = 'bad') AS bad_rows,
                      count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
                      count(*) FILTER (fate = 'orphan') AS orphan_rows, count(*) FILTER (fate = 'loaded') AS rows_loaded
               FROM {table}_fates"""


CHECKED_LOAD_COUNTS = f"""
WITH bad AS ({OPERATIONAL_RULE_VIOLATIONS}),
later AS (SELECT * FROM ({_unique_violations_sql(_UNIQUE_CONSTRAINTS + _CURRENT_RECORD_CONSTRAINTS)}) WHERE row_id > first_id),
{", ".join(map(_load_status_cte, _KEYS))}
{_UNION.join(map(_load_status_counts_sql, _KEYS))}
"""

NAME_PHONE_CONFLICTS = f"""
SELECT {clean_name_sql("name")} AS driver_name, count(*) AS driver_count, count(DISTINCT phone_number) AS phone_count,
       min(phone_number) AS first_phone, max(phone_number) AS last_phone
FROM drivers GROUP BY ALL HAVING phone_count > 1
"""

REPEATED_TRIP_SUBMISSIONS = """
SELECT trip_id, min(trip_id) OVER request AS first_trip_id, count(*) OVER request AS submissions
FROM trips
WINDOW request AS (PARTITION BY passenger_id, driver_id, pickup_location_id, dropoff_location_id, requested_at)
QUALIFY trip_id <> first_trip_id
"""

CANCELLATION_MISMATCHES = """
SELECT trip_id, status, 'no_details' AS problem
FROM trips ANTI JOIN trip_cancellations USING (trip_id) WHERE status = 'cancelled'
UNION ALL
SELECT trip_id, NULL, 'unknown_trip' FROM trip_cancellations ANTI JOIN trips USING (trip_id)
UNION ALL
SELECT trip_id, status, if(status = 'cancelled', 'before_request', 'not_cancelled')
FROM trips JOIN trip_cancellations USING (trip_id) WHERE status <> 'cancelled' OR cancelled_at < requested_at
"""

PROMO_TERMS_VIOLATIONS = """
WITH uses AS (
    SELECT *, row_number() OVER (PARTITION BY promo_code_id ORDER BY requested_at, trip_id) AS use_number
    FROM trips JOIN promo_codes USING (promo_code_id)
)
SELECT trip_id, promo_code_id, use_number, coalesce(requested_at < valid_from, false) AS too_early,
       coalesce(requested_at > valid_until, false) AS too_late, coalesce(use_number > max_uses, false) AS over_limit
FROM uses WHERE too_early OR too_late OR over_limit
"""

PROMO_DISCOUNT_AUDIT = """
SELECT trip_id, promo_code_id, discount_amount,
       CAST(CASE WHEN promo_code_id IS NULL THEN 0
                 WHEN code IS NULL THEN NULL
                 WHEN discount_type = 'percent'
                 THEN least(base_fare, round(CAST(base_fare AS DECIMAL(24,2)) * discount_value * 0.01, 2))
                 ELSE least(base_fare, discount_value) END AS DECIMAL(16,2)) AS expected_discount,
       CAST(discount_amount - expected_discount AS DECIMAL(16,2)) AS difference
FROM trips LEFT JOIN promo_codes USING (promo_code_id)
"""

TRIP_ASSIGNMENT_CHECK = """
SELECT trip_id, count(assignment_id) AS covering_assignments,
       CASE WHEN trip.vehicle_id IS NULL THEN 'no_vehicle'
            WHEN bool_or(held.driver_id = trip.driver_id) THEN 'assigned'
            WHEN covering_assignments > 0 THEN 'other_driver'
            ELSE 'unassigned' END AS verdict
FROM trips AS trip
LEFT JOIN vehicle_assignments AS held
       ON held.vehicle_id = trip.vehicle_id AND assigned_at <= requested_at
      AND requested_at < coalesce(unassigned_at, 'infinity')
GROUP BY trip_id, trip.vehicle_id
"""

TRIP_LICENSE_LOOKUP = """
SELECT trip_id, driver_id, CASE WHEN count(license_id) = 1 THEN min(license_number) END AS license_number,
       CASE count(license_id) WHEN 0 THEN 'none' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS outcome
FROM trips LEFT JOIN (FROM driver_licenses WHERE is_current) USING (driver_id)
GROUP BY trip_id, driver_id
"""

TRIP_DETAILS = f"""
SELECT trips.* EXCLUDE (recorded_at), {FARE} AS fare_amount, {DURATION_MICROS} / 60e6 AS duration_minutes,
       trip_cancellations.* EXCLUDE (trip_id)
FROM trips LEFT JOIN trip_cancellations USING (trip_id)
"""

PROMO_USAGE = """
SELECT *, row_number() OVER (ORDER BY times_used DESC, promo_code_id) AS position
FROM (
    SELECT *, (SELECT count(*) FROM trips WHERE promo_code_id = promo.promo_code_id) AS times_used
    FROM promo_codes AS promo
)
"""

HIGH_CANCELLATION_DRIVERS = f"""
SELECT driver_id, name AS driver_name, count(*) AS total_trips,
       count(*) FILTER (trips.status = 'cancelled') AS cancelled_trips,
       {divide_half_up_sql("100 * cancelled_trips", "total_trips", 5)} AS cancellation_rate
FROM drivers JOIN trips USING (driver_id) GROUP BY driver_id, name HAVING cancellation_rate > 20
"""

ONBOARDING_RESULTS = f"""
WITH bad AS ({OPERATIONAL_RULE_VIOLATIONS}),
units AS (
    SELECT driver_id, count(trip_id) AS trips_offered,
           count(*) FILTER (trip_id IN (SELECT row_id FROM bad WHERE table_name = 'trips')) AS bad_trips
    FROM drivers LEFT JOIN trips USING (driver_id) GROUP BY driver_id
),
verdicts AS (
    SELECT *, bad_trips = 0 AND driver_id NOT IN (SELECT row_id FROM bad WHERE table_name = 'drivers') AS accepted
    FROM units
)
SELECT *, accepted AS driver_stored, if(accepted, trips_offered, 0) AS trips_stored FROM verdicts
"""

DRIVERS_AFTER_SUSPENSION = """
WITH judged AS (
    SELECT *,
           driver_id IN (
               SELECT driver_id FROM driver_licenses WHERE is_current AND expiry_date < DATE '2026-07-01'
           ) AS lapsed
    FROM drivers
)
SELECT * EXCLUDE (lapsed) REPLACE (if(lapsed, 'suspended', status) AS status),
       lapsed AND judged.status <> 'suspended' AS changed
FROM judged
"""

DRIVER_DELETE_EFFECTS = """
WITH tried AS (
    SELECT driver_id, count(trip_id) AS blocking_trips
    FROM drivers LEFT JOIN trips USING (driver_id) WHERE drivers.status = 'inactive' GROUP BY driver_id
)
SELECT 'drivers' AS table_name, driver_id AS row_id, driver_id,
       if(blocking_trips > 0, 'refused', 'deleted') AS action, blocking_trips
FROM tried
UNION ALL
SELECT 'driver_licenses', license_id, driver_id, 'cascaded', 0
FROM driver_licenses JOIN tried USING (driver_id) WHERE blocking_trips = 0
UNION ALL
SELECT 'vehicle_assignments', assignment_id, driver_id, 'cascaded', 0
FROM vehicle_assignments JOIN tried USING (driver_id) WHERE blocking_trips = 0
"""

TRIPS_AFTER_PAYMENT_DELETE = """
SELECT trip_id, if(is_active IS false, NULL, payment_method_id) AS payment_method_id, is_active IS false AS was_cleared
FROM trips LEFT JOIN payment_methods USING (payment_method_id)
"""

MISDATED_TRIP_REMOVALS = """
WITH misdated AS (FROM trips WHERE requested_at < TIMESTAMP '2023-01-01' OR requested_at >= TIMESTAMP '2026-07-02')
SELECT 'trips' AS table_name, trip_id, 'deleted' AS action FROM misdated
UNION ALL
SELECT 'trip_cancellations', trip_id, 'cascaded' FROM trip_cancellations SEMI JOIN misdated USING (trip_id)
"""

TRIP_LOOKUPS = f"""
WITH found AS (
    SELECT 'driver' AS lookup, * FROM trips WHERE driver_id = 3
    UNION ALL SELECT 'status', * FROM trips WHERE status = 'cancelled'
    UNION ALL SELECT 'driver_status', * FROM trips WHERE driver_id = 3 AND status = 'completed'
)
SELECT lookup, trip_id, driver_id, status, requested_at, {FARE} AS fare_amount,
       CAST(sum({FARE}) OVER (PARTITION BY lookup) AS DECIMAL(24,2)) AS lookup_fare_total
FROM found
"""


def _view_totals_sql(snapshot_id: int, trip_filter: str) -> str:
    trips = f"(FROM trips WHERE {trip_filter})"
    total_fare = f"CAST(coalesce(sum({FARE}), 0) AS DECIMAL(24,2))"
    fk_predicates = (
        f"{column} IN (SELECT {_KEYS[parent]} FROM {parent})"
        for _, column, parent in _FOREIGN_KEYS[:4]
    )
    return f"""
        SELECT {snapshot_id} AS reading, 'trip_details' AS view_name, count(*) AS row_count, count(*) AS trip_count,
               {total_fare} AS total_fare
        FROM {trips}
        UNION ALL SELECT {snapshot_id}, 'completed_trips', count(*), count(*), {total_fare}
        FROM {trips} WHERE status = 'completed' AND {" AND ".join(fk_predicates)}
        UNION ALL SELECT {snapshot_id}, 'promo_usage', count(DISTINCT promo_code_id), count(trip_id), NULL
        FROM promo_codes LEFT JOIN {trips} USING (promo_code_id)
        UNION ALL SELECT {snapshot_id}, 'driver_cancellations', count(DISTINCT driver_id), count(trip_id), NULL
        FROM drivers LEFT JOIN (FROM {trips} WHERE status = 'cancelled') USING (driver_id)"""


VIEW_TOTALS_SNAPSHOTS = _UNION.join(
    _view_totals_sql(snapshot_id, trip_filter)
    for snapshot_id, trip_filter in enumerate(
        ["year(recorded_at) < 2026", "true", "year(requested_at) >= 2024"], 1
    )
)

VEHICLE_PERIODS = """
WITH sound AS (
    FROM vehicle_assignments WHERE unassigned_at IS NULL OR unassigned_at > assigned_at
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, assigned_at ORDER BY assignment_id) = 1
),
ended AS (
    SELECT *, least(unassigned_at, lead(assigned_at) OVER (PARTITION BY vehicle_id ORDER BY assigned_at)) AS true_end
    FROM sound
)
SELECT assignment_id, vehicle_id, driver_id, assigned_at, true_end AS unassigned_at,
       true_end IS DISTINCT FROM ended.unassigned_at AS was_cut
FROM ended
"""
