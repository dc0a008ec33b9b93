"""Reference DuckDB SQL for the warehouse queries, run against views named after the tables.

Dimension surrogate keys are omitted because their values are unspecified.
"""

from tripmill.plans.sql import DURATION_MICROS, divide_half_up_sql, divide_half_even_sql
from tripmill.plans.warehouse.dimensions import US_REGIONS

_EXACT_FARE = (
    "CAST(base_fare * surge_multiplier + tip_amount - discount_amount AS DECIMAL(30,4))"
)


def _resolved_trips_sql(
    last_day: str = "2026-12-31",
    drivers: str = "drivers",
    passengers: str = "passengers",
) -> str:
    """Build a subquery of all trips with derived keys, measures and the first lookup ``failure``, if any."""
    return f"""(
    SELECT *, CAST(strftime(requested_at, '%Y%m%d') AS INT) AS date_key,
           CAST(hour(requested_at) * 100 + minute(requested_at) // 15 * 15 AS INT) AS time_key,
           {divide_half_even_sql(f"CAST({_EXACT_FARE} * 10000 AS BIGINT)", 100, 14, 2)} AS fare_amount,
           CASE WHEN status = 'completed' THEN {divide_half_even_sql(DURATION_MICROS, 6_000_000, 12, 1)} END AS duration_minutes,
           CASE WHEN CAST(requested_at AS DATE) NOT BETWEEN DATE '2023-01-01' AND DATE '{last_day}'
                THEN {{reason: 'date', missing_key: CAST(date_key AS BIGINT)}}
                WHEN driver_id NOT IN (SELECT driver_id FROM {drivers})
                THEN {{reason: 'driver', missing_key: driver_id}}
                WHEN passenger_id NOT IN (SELECT passenger_id FROM {passengers})
                THEN {{reason: 'passenger', missing_key: passenger_id}}
                WHEN pickup_location_id NOT IN (SELECT location_id FROM locations)
                THEN {{reason: 'pickup_location', missing_key: pickup_location_id}}
                WHEN dropoff_location_id NOT IN (SELECT location_id FROM locations)
                THEN {{reason: 'dropoff_location', missing_key: dropoff_location_id}}
                WHEN payment_method_id IS NOT NULL
                 AND payment_method_id NOT IN (SELECT payment_method_id FROM payment_methods)
                THEN {{reason: 'payment_method', missing_key: payment_method_id}}
                WHEN promo_code_id IS NOT NULL AND promo_code_id NOT IN (SELECT promo_code_id FROM promo_codes)
                THEN {{reason: 'promo_code', missing_key: promo_code_id}}
           END AS failure
    FROM trips
)"""


RESOLVED_TRIPS = _resolved_trips_sql()

LOADABLE_TRIPS = f"(FROM {RESOLVED_TRIPS} WHERE failure IS NULL)"

TRIP_FACTS = f"""
SELECT trip_id AS source_trip_id, trip_id AS trip_key, date_key,
       driver_id, passenger_id, pickup_location_id, dropoff_location_id, payment_method_id, promo_code_id,
       base_fare, tip_amount, discount_amount, fare_amount, distance_km, duration_minutes,
       CAST(1 AS SMALLINT) AS trip_count, driver_rating, passenger_rating, surge_multiplier, requested_at
FROM {LOADABLE_TRIPS}
"""

REJECTED_TRIPS = f"SELECT trip_id, failure.reason, failure.missing_key FROM {RESOLVED_TRIPS} WHERE failure IS NOT NULL"

_EARLY_DRIVERS = "drivers WHERE joined_at < TIMESTAMP '2026-01-01'"
_EARLY_PASSENGERS = "passengers WHERE created_at < TIMESTAMP '2026-01-01'"

REPLAYED_REJECTS = f"""
WITH early AS {_resolved_trips_sql("2026-07-01", _EARLY_DRIVERS, _EARLY_PASSENGERS)}, late AS {_resolved_trips_sql("2027-01-01")}
SELECT trip_id, early.failure.reason AS first_reason, late.failure.reason AS final_reason,
       fact.date_key, fact.driver_id, fact.passenger_id, fact.fare_amount
FROM early JOIN late USING (trip_id) LEFT JOIN (FROM late WHERE failure IS NULL) AS fact USING (trip_id)
WHERE early.failure IS NOT NULL
"""

PAYMENT_PROMO_REVENUE = f"""
SELECT coalesce(CAST(payment_method_id AS TEXT), 'none') AS payment_member,
       coalesce(CAST(promo_code_id AS TEXT), 'none') AS promo_member,
       coalesce(name, 'Unknown') AS payment_name, coalesce(code, 'No Promo') AS promo_code, count(*) AS trip_count,
       CAST(sum(discount_amount) AS DECIMAL(18,2)) AS total_discount,
       CAST(sum(fare_amount) AS DECIMAL(24,2)) AS total_fare
FROM {LOADABLE_TRIPS} LEFT JOIN payment_methods USING (payment_method_id) LEFT JOIN promo_codes USING (promo_code_id)
GROUP BY ALL
"""

STAR_MEASURE_SUMMARY = f"""
SELECT CAST(year(requested_at) AS SMALLINT) AS year, CAST(quarter(requested_at) AS SMALLINT) AS quarter,
       city_name AS pickup_city, coalesce(name, 'Unknown') AS payment_name, count(*) AS trip_count,
       CAST(sum(fare_amount) AS DECIMAL(24,2)) AS total_fare, CAST(sum(tip_amount) AS DECIMAL(18,2)) AS total_tip,
       CAST(sum(discount_amount) AS DECIMAL(18,2)) AS total_discount,
       CAST(sum(distance_km) AS DECIMAL(16,2)) AS total_distance_km,
       CAST(sum(duration_minutes) AS DECIMAL(22,1)) AS total_minutes,
       avg(driver_rating) AS avg_driver_rating, avg(passenger_rating) AS avg_passenger_rating,
       avg(surge_multiplier) AS avg_surge
FROM {LOADABLE_TRIPS}
JOIN locations ON location_id = pickup_location_id
LEFT JOIN payment_methods USING (payment_method_id)
GROUP BY ALL
"""

LATE_ARRIVING_TRIP_COUNTS = f"""
SELECT strftime(recorded_at, '%Y-%m') AS recorded_month, lookback_days, count(*) AS trip_count,
       count(*) FILTER (requested_at + to_days(lookback_days) < recorded_at) AS late_trips,
       {divide_half_up_sql("100 * late_trips", "trip_count", 5)} AS late_pct
FROM (SELECT *, unnest([1, 3, 7, 14, 30, 60]) AS lookback_days FROM trips) GROUP BY recorded_month, lookback_days
"""

DRIVER_DIMENSION = """
SELECT driver_id, name, status, joined_at,
       CASE WHEN joined_at >= TIMESTAMP '2026-01-01' THEN '0-6 months'
            WHEN joined_at >= TIMESTAMP '2025-07-01' THEN '6-12 months'
            WHEN joined_at >= TIMESTAMP '2024-07-01' THEN '1-2 years'
            ELSE '2+ years' END AS tenure_bucket
FROM drivers
"""

_STATES = " UNION ALL ".join(
    f"SELECT '{name}' AS region, unnest({states}) AS state"
    for name, states in US_REGIONS.items()
)

LOCATION_DIMENSION = f"""
SELECT location_id, city_name, state_province, country,
       coalesce(states.region, 'International') AS region, latitude, longitude
FROM locations LEFT JOIN ({_STATES}) AS states ON state = state_province AND coalesce(country, 'USA') = 'USA'
"""

PAYMENT_AND_PROMO_MEMBERS = """
SELECT 'payment' AS dimension, CAST(payment_method_id AS VARCHAR) AS member, name AS label, type AS kind,
       CAST(NULL AS DECIMAL(8,2)) AS discount_value, is_active,
       (SELECT count(*) FROM trips WHERE payment_method_id = method.payment_method_id) AS trip_count
FROM payment_methods AS method
UNION ALL
SELECT 'payment', 'none', 'Unknown', NULL, NULL, NULL, count(*) FROM trips WHERE payment_method_id IS NULL
UNION ALL
SELECT 'promo', CAST(promo_code_id AS VARCHAR), code, discount_type, discount_value, is_active,
       (SELECT count(*) FROM trips WHERE promo_code_id = promo.promo_code_id)
FROM promo_codes AS promo
UNION ALL
SELECT 'promo', 'none', 'No Promo', NULL, NULL, NULL, count(*) FROM trips WHERE promo_code_id IS NULL
"""

DAILY_TRIPS = """
WITH days AS (SELECT DATE '2023-01-01' + CAST(range AS INT) AS full_date FROM range(1461))
SELECT CAST(strftime(full_date, '%Y%m%d') AS INT) AS date_key, full_date, CAST(year(full_date) AS SMALLINT) AS year,
       CAST(quarter(full_date) AS SMALLINT) AS quarter, CAST(month(full_date) AS SMALLINT) AS month,
       monthname(full_date) AS month_name, CAST(weekofyear(full_date) AS SMALLINT) AS week_of_year,
       CAST(dayofweek(full_date) AS SMALLINT) AS day_of_week, dayname(full_date) AS day_name,
       isodow(full_date) > 5 AS is_weekend, count(trip_id) AS trip_count
FROM days LEFT JOIN trips ON CAST(requested_at AS DATE) = full_date GROUP BY full_date
"""

QUARTER_HOUR_DEMAND = f"""
WITH starts AS (SELECT TIMESTAMP '2000-01-01' + to_minutes(15 * range) AS start FROM range(96)),
quarters AS (
    SELECT CAST(strftime(start, '%H%M') AS INT) AS time_key, CAST(hour(start) AS SMALLINT) AS hour,
           CAST(minute(start) AS SMALLINT) AS minute_bucket, strftime(start, '%H:%M') AS time_label,
           CASE WHEN hour < 6 OR hour > 20 THEN 'Night' WHEN hour < 12 THEN 'Morning'
                WHEN hour < 17 THEN 'Afternoon' ELSE 'Evening' END AS time_of_day,
           hour IN (7, 8, 17, 18, 19) AS is_rush_hour
    FROM starts
)
SELECT quarters.*, count(trip_id) AS trip_count FROM quarters LEFT JOIN {RESOLVED_TRIPS} USING (time_key) GROUP BY ALL
"""

INCREMENTALLY_LOADED_FACTS = f"""
WITH marked AS (
    SELECT *, recorded_at < TIMESTAMP '2026-01-01' AS is_early, max(requested_at) FILTER (is_early) OVER () AS mark
    FROM {LOADABLE_TRIPS}
)
SELECT trip_id AS source_trip_id,
       CASE WHEN is_early THEN 1 WHEN mark IS NULL OR requested_at > mark THEN 2
            WHEN requested_at > mark - INTERVAL 7 DAY THEN 3 END AS load_run,
       requested_at, date_key, fare_amount
FROM marked WHERE load_run IS NOT NULL
"""

LOAD_AUDIT = f"""
WITH offered (table_name, seen_first, loads_first, loads_second) AS (
    SELECT 'dim_driver', joined_at < TIMESTAMP '2026-01-01', true, true FROM drivers
    UNION ALL SELECT 'dim_passenger', created_at < TIMESTAMP '2026-01-01', true, true FROM passengers
    UNION ALL SELECT 'dim_location', true, true, true FROM locations
    UNION ALL SELECT 'dim_payment_method', true, true, true FROM payment_methods
    UNION ALL SELECT 'dim_promo_code', true, true, true FROM promo_codes
    UNION ALL
    SELECT 'fact_trips', recorded_at < TIMESTAMP '2026-01-01',
           failure IS NULL
           AND driver_id IN (SELECT driver_id FROM drivers WHERE joined_at < TIMESTAMP '2026-01-01')
           AND passenger_id IN (SELECT passenger_id FROM passengers WHERE created_at < TIMESTAMP '2026-01-01'),
           failure IS NULL
    FROM {RESOLVED_TRIPS}
),
targets AS (
    SELECT unnest(['dim_driver', 'dim_passenger', 'dim_location', 'dim_payment_method', 'dim_promo_code', 'fact_trips'])
        AS table_name
),
counts AS (
    SELECT table_name, count(*) FILTER (seen_first) AS first_seen, count(seen_first) AS second_seen,
           count(*) FILTER (seen_first AND loads_first) AS first_size, count(*) FILTER (loads_second) AS second_size
    FROM targets LEFT JOIN offered USING (table_name) GROUP BY table_name
)
SELECT 1 AS load_run, table_name, first_seen AS extracted, first_size AS inserted, 0 AS already_present,
       first_seen - first_size AS skipped, first_size AS rows_after
FROM counts
UNION ALL
SELECT 2, table_name, second_seen, second_size - first_size, first_size, second_seen - second_size, second_size
FROM counts
"""

PASSENGER_DIMENSION = """
SELECT passenger_id, name, status, strftime(created_at, '%Y-%m') AS cohort_month, created_at,
       if(created_at < TIMESTAMP '2025-01-01', 1, 2) AS load_run
FROM passengers
"""
