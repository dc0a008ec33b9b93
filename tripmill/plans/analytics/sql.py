"""DuckDB SQL equivalents of the analytics queries, written against views named after the tables."""

from tripmill.plans.sql import FARE, DURATION_MICROS, divide_half_up_sql

_TRIPS_WITH_DRIVERS = f"""(
    SELECT trip_id, driver_id, name AS driver_name, requested_at, {FARE} AS fare_amount, driver_rating, trips.status
    FROM trips JOIN drivers USING (driver_id)
)"""

_HISTORY_COLUMNS = "trip_id, driver_id, driver_name, requested_at, fare_amount"

_HISTORY_WINDOW = "PARTITION BY driver_id ORDER BY requested_at, trip_id"

DRIVER_SCORECARD = f"""
SELECT driver_id, name AS driver_name, count(trip_id) AS total_trips,
       count(*) FILTER (trips.status = 'completed') AS completed_trips,
       count(*) FILTER (trips.status = 'cancelled') AS cancelled_trips,
       {divide_half_up_sql("100 * cancelled_trips", "total_trips", 5)} AS cancellation_rate,
       {divide_half_up_sql("sum(driver_rating)", "count(driver_rating)", 3)} AS avg_rating
FROM drivers LEFT JOIN trips USING (driver_id) GROUP BY driver_id, name
"""

IDLE_DRIVERS = "SELECT driver_id, name AS driver_name FROM drivers ANTI JOIN trips USING (driver_id)"

DRIVER_TOP_TRIP = f"""
SELECT driver_id, driver_name, trip_id, fare_amount
FROM {_TRIPS_WITH_DRIVERS} QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY fare_amount DESC, trip_id) = 1
"""

TOP_EARNER_TRIPS = f"""
WITH completed AS (FROM {_TRIPS_WITH_DRIVERS} WHERE status = 'completed'),
earners AS (
    SELECT driver_id, row_number() OVER (ORDER BY sum(fare_amount) DESC, driver_id) AS driver_position
    FROM completed GROUP BY driver_id QUALIFY driver_position <= 10
)
SELECT trip_id, driver_id, requested_at, fare_amount, driver_name, driver_position
FROM completed JOIN earners USING (driver_id)
"""

DRIVER_FANOUT_TOTALS = f"""
SELECT driver_id,
       (SELECT count(*) FROM trips WHERE driver_id = driver.driver_id) AS trip_count,
       (SELECT CAST(coalesce(sum({FARE}), 0) AS DECIMAL(24,2)) FROM trips WHERE driver_id = driver.driver_id)
           AS total_fare,
       (SELECT count(*) FROM driver_licenses WHERE driver_id = driver.driver_id) AS license_count,
       (SELECT count(*) FROM vehicle_assignments WHERE driver_id = driver.driver_id) AS assignment_count,
       (SELECT count(DISTINCT vehicle_id) FROM vehicle_assignments WHERE driver_id = driver.driver_id) AS vehicle_count
FROM drivers AS driver
"""

DRIVERS_WITH_VALID_LICENSE = """
SELECT drivers.driver_id, name AS driver_name, license_id, license_number, expiry_date
FROM drivers
LEFT JOIN driver_licenses
       ON driver_licenses.driver_id = drivers.driver_id AND is_current AND expiry_date >= DATE '2026-07-01'
"""

DRIVERS_AND_OPEN_ASSIGNMENTS = """
SELECT driver_id, name AS driver_name, assignment_id, vehicle_id,
       CASE WHEN name IS NULL THEN 'assignment_only' WHEN assignment_id IS NULL THEN 'driver_only' ELSE 'both' END
           AS match_kind
FROM drivers FULL JOIN (FROM vehicle_assignments WHERE unassigned_at IS NULL) USING (driver_id)
"""

DRIVER_TRIP_NUMBERS = f"""
SELECT {_HISTORY_COLUMNS}, row_number() OVER ({_HISTORY_WINDOW}) AS trip_number FROM {_TRIPS_WITH_DRIVERS}
ORDER BY driver_id, trip_number
"""

DRIVER_RUNNING_EARNINGS = f"""
SELECT {_HISTORY_COLUMNS},
       CAST(sum(fare_amount) OVER (PARTITION BY driver_id ORDER BY requested_at) AS DECIMAL(24,2)) AS running_total
FROM {_TRIPS_WITH_DRIVERS}
"""

DRIVER_FARE_CHANGES = f"""
SELECT {_HISTORY_COLUMNS}, lag(fare_amount) OVER ({_HISTORY_WINDOW}) AS prev_fare,
       CAST(fare_amount - prev_fare AS DECIMAL(15,2)) AS fare_change, lead(fare_amount) OVER ({_HISTORY_WINDOW}) AS next_fare
FROM {_TRIPS_WITH_DRIVERS}
"""

DRIVER_MOVING_AVERAGE = f"""
SELECT {_HISTORY_COLUMNS}, count(*) OVER span AS span_trips, count(driver_rating) OVER span AS rated_trips,
       avg(fare_amount) OVER span AS moving_avg_fare, avg(driver_rating) OVER span AS moving_avg_rating
FROM {_TRIPS_WITH_DRIVERS} WINDOW span AS ({_HISTORY_WINDOW} ROWS 6 PRECEDING)
"""

TRIP_FARE_RANKS = f"""
SELECT trip_id, driver_name, fare_amount, rank() OVER board AS fare_rank, dense_rank() OVER board AS fare_dense_rank
FROM {_TRIPS_WITH_DRIVERS} WINDOW board AS (ORDER BY fare_amount DESC)
"""

TRIP_FARE_SHARES = f"""
SELECT trip_id, driver_id, driver_name, fare_amount, count(*) OVER driver AS driver_trips,
       CAST(sum(fare_amount) OVER driver AS DECIMAL(24,2)) AS driver_total, avg(fare_amount) OVER driver AS driver_avg,
       100 * CAST(fare_amount AS DOUBLE) / nullif(driver_total, 0) AS pct_of_driver,
       100 * CAST(fare_amount AS DOUBLE) / nullif(sum(fare_amount) OVER (), 0) AS pct_of_all
FROM {_TRIPS_WITH_DRIVERS} WINDOW driver AS (PARTITION BY driver_id)
"""

COMPLETED_TRIP_LOG = f"""
SELECT trip_id, drivers.name AS driver_name, passengers.name AS passenger_name,
       origin.city_name AS pickup_city, destination.city_name AS dropoff_city, {FARE} AS fare_amount, requested_at
FROM trips
JOIN drivers USING (driver_id)
JOIN passengers USING (passenger_id)
JOIN locations AS origin ON origin.location_id = pickup_location_id
JOIN locations AS destination ON destination.location_id = dropoff_location_id
WHERE trips.status = 'completed'
"""

TRIP_TIME_LABELS = f"""
SELECT trip_id, CAST(CAST(requested_at AS DATE) AS TIMESTAMP) AS trip_day,
       CAST(hour(requested_at) AS INT) AS hour_of_day, CAST(dayofweek(requested_at) AS INT) AS day_of_week,
       strftime(requested_at, '%Y-%m-%d') AS ymd, strftime(requested_at, '%b %d, %Y %I:%M %p') AS pretty,
       {divide_half_up_sql(DURATION_MICROS, "60000000", 12, 1)} AS duration_minutes
FROM trips
"""

TRIP_TIME_BUCKETS = f"""
WITH labelled AS (
    SELECT {DURATION_MICROS} AS microseconds,
           strftime(requested_at, '%Y-%m-%d') AS "day",
           strftime(date_trunc('week', requested_at), '%Y-%m-%d') AS "week",
           strftime(requested_at, '%Y-%m-01') AS "month",
           strftime(requested_at, '%H') AS "hour",
           strftime(requested_at, '%w') AS "weekday"
    FROM trips
)
SELECT grain, bucket, count(*) AS trip_count, count(microseconds) AS ended_trips,
       avg(microseconds) / 60e6 AS avg_minutes
FROM (UNPIVOT labelled ON COLUMNS(* EXCLUDE (microseconds)) INTO NAME grain VALUE bucket) GROUP BY ALL
"""

RECENT_TRIP_ACTIVITY = f"""
WITH periods AS (
    SELECT format('last_{{}}_days', days) AS period, TIMESTAMP '2026-07-01' - to_days(days) AS starts_at
    FROM (VALUES (1), (7), (30), (90)) AS lengths (days)
)
SELECT period, starts_at, count(trip_id) AS trip_count, count(*) FILTER (status = 'cancelled') AS cancelled_trips,
       CAST(coalesce(sum({FARE}) FILTER (status = 'completed'), 0) AS DECIMAL(24,2)) AS completed_fare
FROM periods LEFT JOIN trips ON requested_at >= starts_at AND requested_at < TIMESTAMP '2026-07-01' GROUP BY ALL
"""

CANCELLATIONS_BY_CAUSE = f"""
SELECT cancelled_by, coalesce(cancellation_reason, '') AS reason, count(*) AS cancelled_trips,
       100 * count(*) / sum(count(*)) OVER () AS pct_of_all,
       avg(epoch_us(cancelled_at) - epoch_us(requested_at)) / 60e6 AS avg_wait_minutes,
       CAST(sum({FARE}) AS DECIMAL(24,2)) AS lost_fare
FROM trips JOIN trip_cancellations USING (trip_id) WHERE status = 'cancelled' GROUP BY cancelled_by, reason
"""

SERVED_ROUTES = f"""
SELECT pickup_location_id, dropoff_location_id, count(*) AS trip_count, CAST(sum({FARE}) AS DECIMAL(24,2)) AS total_fare
FROM trips WHERE status = 'completed' GROUP BY ALL
"""

ROUTE_MATRIX = f"""
WITH cells AS (
    SELECT location_id AS pickup_location_id, city_name AS pickup_city,
           unnest(
               (SELECT list({{dropoff_location_id: location_id, dropoff_city: city_name}}) FROM locations),
               recursive := true
           )
    FROM locations
)
SELECT pickup_location_id, dropoff_location_id, pickup_city, dropoff_city, count(trip_id) AS trip_count,
       CAST(coalesce(sum({FARE}), 0) AS DECIMAL(24,2)) AS total_fare
FROM cells LEFT JOIN (FROM trips WHERE status = 'completed') USING (pickup_location_id, dropoff_location_id)
GROUP BY ALL
"""

UNUSED_PAYMENT_METHODS = "SELECT payment_method_id, name FROM payment_methods ANTI JOIN trips USING (payment_method_id)"

VEHICLES_NOT_IN_TRIPS = """
SELECT vehicle_id,
       NOT EXISTS (FROM trips WHERE vehicle_id = vehicle.vehicle_id) AS never_seen,
       vehicle_id NOT IN (SELECT vehicle_id FROM trips) AS certainly_unused
FROM (SELECT DISTINCT vehicle_id FROM vehicle_assignments) AS vehicle
"""

PASSENGER_COHORT_ACTIVITY = f"""
WITH members AS (
    SELECT passenger_id, created_at, strftime(created_at, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM passengers
)
SELECT cohort_month, CAST(date_diff('month', created_at, requested_at) AS INT) AS months_since, cohort_size,
       count(DISTINCT passenger_id) AS active_passengers,
       {divide_half_up_sql("100 * active_passengers", "cohort_size", 5)} AS active_pct,
       count(*) AS trip_count, CAST(sum({FARE}) AS DECIMAL(24,2)) AS total_fare
FROM trips JOIN members USING (passenger_id) WHERE status = 'completed'
GROUP BY cohort_month, months_since, cohort_size
"""

PASSENGER_DUPLICATE_ACCOUNTS = """
WITH RECURSIVE contacts AS (
    SELECT passenger_id, 'email ' || nullif(lower(trim(email, ' ')), '') AS contact FROM passengers
    UNION ALL
    SELECT passenger_id, 'phone ' || nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), '') FROM passengers
),
spokes AS (
    SELECT passenger_id AS member, min(passenger_id) OVER (PARTITION BY contact) AS other
    FROM contacts WHERE contact IS NOT NULL
),
links AS (FROM spokes UNION SELECT other, member FROM spokes),
reached (origin, member) AS (
    SELECT passenger_id, passenger_id
    FROM passengers WHERE passenger_id NOT IN (SELECT member FROM spokes WHERE other < member)
    UNION
    SELECT origin, other FROM reached JOIN links USING (member) WHERE other > origin
)
SELECT member AS passenger_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY member
"""
