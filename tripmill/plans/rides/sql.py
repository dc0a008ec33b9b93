"""DuckDB SQL equivalents of the ride queries, run against views named after the tables."""

from tripmill.plans.sql import (
    clean_name_sql,
    collapse_whitespace_sql,
    divide_half_up_sql,
)

RIDE_COLUMNS = (
    "ride_id, driver_name, passenger_name, pickup_city, dropoff_city, fare_amount, ride_distance_km, ride_status, "
    "requested_at, completed_at, rating, payment_method"
)


def _format_money_sql(amount: str) -> str:
    cents = f"CAST(abs({amount}) * 100 AS BIGINT)"
    return f"format('NPR {{}}{{:,}}.{{:02d}}', if({amount} < 0, '-', ''), {cents} // 100, {cents} % 100)"


_CITY_REVENUE = f"""
SELECT pickup_city, count(*) AS total_rides, CAST(sum(fare_amount) AS DECIMAL(20,2)) AS total_revenue,
       {divide_half_up_sql("sum(fare_amount)", "count(*)", 10)} AS avg_fare
FROM rides GROUP BY pickup_city
"""

REVENUE_BY_CITY = f"""
SELECT *,
       pickup_city || repeat(' ', 15 - length(pickup_city)) || format(' | rides: {{:>4}}', total_rides)
       || ' | revenue: ' || {_format_money_sql("total_revenue")} || ' | avg fare: ' || {_format_money_sql("avg_fare")} AS line
FROM ({_CITY_REVENUE})
ORDER BY total_revenue DESC, pickup_city
"""

LOYALTY_DRIVERS = """
SELECT driver_name, count(*) AS completed_rides
FROM rides WHERE ride_status = 'completed' GROUP BY driver_name HAVING completed_rides > 100
ORDER BY completed_rides DESC, driver_name
"""

OUTCOMES_BY_STATUS = f"""
SELECT ride_status, count(*) AS ride_count, {divide_half_up_sql("sum(ride_distance_km)", "count(*)", 10)} AS avg_distance_km
FROM rides GROUP BY ride_status
ORDER BY ride_count DESC, ride_status
"""

RIDE_SUMMARY_REPORT = f"""
SELECT 'revenue' AS section, pickup_city AS label,
       row_number() OVER (ORDER BY total_revenue DESC, pickup_city) AS position,
       total_rides AS ride_count, total_revenue, avg_fare AS average, line
FROM ({REVENUE_BY_CITY})
UNION ALL
SELECT 'loyalty', driver_name, row_number() OVER (ORDER BY completed_rides DESC, driver_name),
       completed_rides, NULL, NULL,
       driver_name || repeat(' ', 25 - length(driver_name)) || format(' | completed rides: {{:>4}}', completed_rides)
FROM ({LOYALTY_DRIVERS})
UNION ALL
SELECT 'outcomes', ride_status, row_number() OVER (ORDER BY ride_count DESC, ride_status),
       ride_count, NULL, avg_distance_km,
       ride_status || repeat(' ', 25 - length(ride_status)) || format(' | rides: {{:>4}}', ride_count)
       || ' | avg distance: ' || {_format_money_sql("avg_distance_km")}[5:] || ' km'
FROM ({OUTCOMES_BY_STATUS})
"""

ROUTE_RIDES = """
SELECT ride_id, driver_name, passenger_name, fare_amount
FROM rides WHERE ride_status = 'completed' AND pickup_city = 'Velmorath' AND dropoff_city = 'Quorinel'
"""

DRIVER_NAME_SEARCH = "SELECT * FROM rides WHERE contains(lower(driver_name), 'zevrin')"

NON_CASH_RIDES = "SELECT ride_id, driver_name, payment_method FROM rides WHERE payment_method IS DISTINCT FROM 'cash'"

TOP_FARES = """
SELECT ride_id, CAST(row_number() OVER (ORDER BY fare_amount DESC, ride_id) AS INT) AS position,
       driver_name, passenger_name, fare_amount
FROM rides QUALIFY position <= 5
ORDER BY position
"""

RIDES_SORTED_PAGE = """
SELECT ride_id,
       row_number() OVER (
           ORDER BY payment_method DESC NULLS FIRST, rating NULLS LAST, fare_amount DESC, ride_id
       ) AS position,
       payment_method, rating, fare_amount
FROM rides QUALIFY position BETWEEN 21 AND 120
ORDER BY position
"""

RIDES_COMPLETED_AFTER = """
SELECT * FROM rides WHERE completed_at >= TIMESTAMP '2024-06-02'
ORDER BY completed_at, ride_id
"""

RIDE_TOTALS = f"""
SELECT count(*) AS total_rides, count(rating) AS rated_rides, count(*) - count(rating) AS unrated_rides,
       count(*) FILTER (payment_method = 'cash') AS cash_rides,
       count(*) FILTER (payment_method <> 'cash') AS other_payment_rides,
       count(*) - count(payment_method) AS no_payment_rides,
       CAST(sum(fare_amount) AS DECIMAL(20,2)) AS total_fare,
       {divide_half_up_sql("sum(fare_amount)", "count(*)", 10)} AS avg_fare,
       min(ride_distance_km) AS min_distance_km, max(ride_distance_km) AS max_distance_km
FROM rides
"""

DRIVER_STATUS_COUNTS = """
SELECT driver_name, ride_status, count(*) AS total_count, CAST(sum(fare_amount) AS DECIMAL(20,2)) AS total_fare
FROM rides GROUP BY ALL
ORDER BY total_count DESC, driver_name, ride_status
"""

RATING_DISTRIBUTION = """
SELECT rating, count(*) AS total_count, CAST(sum(fare_amount) AS DECIMAL(20,2)) AS total_fare
FROM rides GROUP BY ALL
ORDER BY total_count DESC, rating NULLS FIRST
"""

FARE_RANGE_BY_DISTANCE = """
SELECT ride_distance_km, count(*) AS ride_count, min(fare_amount) AS min_fare, max(fare_amount) AS max_fare
FROM rides GROUP BY ALL
ORDER BY ride_distance_km
"""

ABOVE_AVERAGE_RIDES = """
SELECT ride_id, driver_name, fare_amount FROM rides QUALIFY fare_amount * count(*) OVER () > sum(fare_amount) OVER ()
"""

DRIVER_MAX_FARE_RIDES = """
SELECT ride_id, driver_name, fare_amount
FROM rides QUALIFY fare_amount = max(fare_amount) OVER (PARTITION BY driver_name)
"""

CITY_SET_COMPARISON = """
WITH pickups AS (SELECT pickup_city AS city FROM rides),
dropoffs AS (SELECT dropoff_city AS city FROM rides),
sets AS (
    SELECT 'either' AS set_name, city FROM (FROM pickups UNION FROM dropoffs)
    UNION ALL SELECT 'both', city FROM (FROM pickups INTERSECT FROM dropoffs)
    UNION ALL SELECT 'pickup_only', city FROM (FROM pickups EXCEPT FROM dropoffs)
    UNION ALL SELECT 'dropoff_only', city FROM (FROM dropoffs EXCEPT FROM pickups)
),
counts AS (SELECT city, count(*) AS mentions FROM (FROM pickups UNION ALL FROM dropoffs) GROUP BY city)
SELECT set_name, city, mentions FROM sets JOIN counts USING (city)
"""

CLEAN_DRIVER_NAMES = f"""
SELECT {clean_name_sql("driver_name")} AS clean_driver_name, count(DISTINCT driver_name) AS spellings, count(*) AS ride_count
FROM rides GROUP BY ALL
ORDER BY clean_driver_name
"""

UNNORMALIZED_DRIVER_NAMES = rf"""
SELECT driver_name, {clean_name_sql("driver_name")} AS clean_driver_name,
       driver_name <> trim(driver_name, ' ') AS outer_space,
       contains(driver_name, '  ') AS doubled_space,
       regexp_matches(driver_name, '[\t\n\x0B\f\r]') AS other_white_space,
       {collapse_whitespace_sql("driver_name")} <> clean_driver_name AS wrong_case,
       ride_count
FROM (SELECT driver_name, count(*) AS ride_count FROM rides GROUP BY ALL)
WHERE driver_name <> clean_driver_name
"""

NAME_CLEANING_PROFILE = f"""
WITH names AS (UNPIVOT (SELECT driver_name, passenger_name FROM rides) ON * INTO NAME column_name VALUE original),
results AS (
    UNPIVOT (
        SELECT column_name, original, original AS raw, trim(original, ' ') AS "trim",
               replace(original, '  ', ' ') AS "replace", lower("replace") AS "lower",
               lower({collapse_whitespace_sql("original")}) AS collapse
        FROM names
    ) ON raw, "trim", "replace", "lower", collapse INTO NAME method VALUE result
),
layout AS (
    SELECT column_name, unnest(['raw', 'trim', 'replace', 'lower', 'collapse']) AS method
    FROM (VALUES ('driver_name'), ('passenger_name')) AS wanted (column_name)
)
SELECT column_name, method, count(DISTINCT result) AS distinct_names,
       count(*) FILTER (result <> original) AS changed_rides
FROM layout LEFT JOIN results USING (column_name, method) GROUP BY ALL
"""

PAYMENT_METHODS_USED = """
SELECT lower(payment_method) AS payment_method, count(*) AS ride_count
FROM rides WHERE payment_method IS NOT NULL GROUP BY 1
ORDER BY 1
"""

NORMALIZED_TRIPS = f"""
SELECT ride_id, {clean_name_sql("driver_name")} AS driver_name, {clean_name_sql("passenger_name")} AS passenger_name,
       pickup_city, dropoff_city, payment_method, fare_amount, ride_distance_km AS distance_km,
       ride_status AS status, requested_at, completed_at, rating
FROM rides WHERE fare_amount > 0
"""

NORMALIZED_ENTITIES = f"""
WITH mentions AS (
    SELECT 'driver' AS entity, {clean_name_sql("driver_name")} AS name, ride_id FROM rides
    UNION SELECT 'passenger', {clean_name_sql("passenger_name")}, ride_id FROM rides
    UNION SELECT 'location', pickup_city, ride_id FROM rides
    UNION SELECT 'location', dropoff_city, ride_id FROM rides
    UNION SELECT 'payment_method', payment_method, ride_id FROM rides WHERE payment_method IS NOT NULL
)
SELECT entity, name, count(*) AS ride_count FROM mentions GROUP BY entity, name
"""

PAYMENT_RULE_VIOLATIONS = """
SELECT ride_id, payment_method, count(*) OVER (PARTITION BY payment_method) AS rides_with_value
FROM rides WHERE payment_method NOT IN ('cash', 'esewa', 'khalti', 'card', 'wallet')
"""

RIDES_WITH_PHONE = """
SELECT *,
       CASE WHEN contains(driver_name, 'Halorv Tovquel')
            THEN if(requested_at >= TIMESTAMP '2025-01-01', '+999-000-0002', '+999-000-0001') END AS phone_number
FROM rides
"""

EVOLVED_RIDES = """
SELECT * REPLACE (CAST(fare_amount AS DECIMAL(12,2)) AS fare_amount),
       CASE WHEN requested_at >= TIMESTAMP '2025-01-01' THEN CAST(requested_at AS DATE) END AS requested_date
FROM rides
"""

RIDES_NOT_POORLY_RATED = "SELECT * FROM rides WHERE rating IS NULL OR rating >= 2"

ALL_RIDES = "SELECT * FROM rides"

_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def _cast_field_sql(index: int, data_type: str, pattern: str = _DECIMAL_PATTERN) -> str:
    return f"CASE WHEN regexp_full_match(field[{index}], '{pattern}') THEN try_cast(field[{index}] AS {data_type}) END"


def _cast_timestamp_sql(index: int) -> str:
    return f"CASE WHEN field[{index}] NOT LIKE '0000%' THEN {_cast_field_sql(index, 'TIMESTAMP', _TIMESTAMP_PATTERN)} END"


def _field_rule_sql(
    index: int,
    column: str,
    length: int | None = None,
    check: str = "true",
    required: bool = True,
) -> str:
    too_long = f"length(field[{index}]) > {length}" if length else "false"
    rule = f"""CASE WHEN field[{index}] IS NULL THEN if({required}, 'not_null', NULL) WHEN {column} IS NULL THEN 'type'
                    WHEN {too_long} THEN 'length' WHEN NOT ({check}) THEN 'check' END"""
    return f"{{column_name: '{column}', rule: {rule}}}"


# Shared CTEs: `checked_lines` holds every parsed data line with its validation errors in `problems`;
# `daily_lines` filters it to the daily files, and `valid_lines` to the daily lines that pass validation.
FEED_CTES = rf"""
split_lines AS (
    SELECT *,
           regexp_full_match(line, '("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*)){{11}}') AS well_shaped,
           [nullif(if(text LIKE '"%', replace(text[2:-2], '""', '"'), text), '')
            FOR text IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^,"]*)', 1)] AS field
    FROM ride_file_lines
    WHERE line <> '{RIDE_COLUMNS.replace(" ", "")}' AND trim(line, ' ') <> ''
),
typed_lines AS MATERIALIZED (
    SELECT *, {_cast_field_sql(1, "BIGINT", "-?[0-9]+")} AS ride_id,
           field[2] AS driver_name, field[3] AS passenger_name, field[4] AS pickup_city, field[5] AS dropoff_city,
           {_cast_field_sql(6, "DECIMAL(10,2)")} AS fare_amount, {_cast_field_sql(7, "DECIMAL(6,2)")} AS ride_distance_km,
           field[8] AS ride_status, {_cast_timestamp_sql(9)} AS requested_at, {_cast_timestamp_sql(10)} AS completed_at,
           {_cast_field_sql(11, "DECIMAL(2,1)")} AS rating, field[12] AS payment_method
    FROM split_lines
),
checked_lines AS MATERIALIZED (
    SELECT line_id, file_name, arrived_at, {RIDE_COLUMNS},
           CASE WHEN NOT well_shaped THEN [{{column_name: '*', rule: 'shape'}}] ELSE [problem FOR problem IN [
               {_field_rule_sql(1, "ride_id")},
               {_field_rule_sql(2, "driver_name", length=100)},
               {_field_rule_sql(3, "passenger_name", length=100)},
               {_field_rule_sql(4, "pickup_city", length=100)},
               {_field_rule_sql(5, "dropoff_city", length=100)},
               {_field_rule_sql(6, "fare_amount", check="fare_amount >= 0")},
               {_field_rule_sql(7, "ride_distance_km", check="ride_distance_km >= 0")},
               {_field_rule_sql(8, "ride_status", length=50, check="ride_status IN ('completed', 'cancelled', 'no_show')")},
               {_field_rule_sql(9, "requested_at")},
               {_field_rule_sql(10, "completed_at", required=False)},
               {_field_rule_sql(11, "rating", check="rating BETWEEN 1 AND 5", required=False)},
               {_field_rule_sql(12, "payment_method", length=50, required=False)}
           ] IF problem.rule IS NOT NULL] END AS problems
    FROM typed_lines
),
daily_files AS (
    SELECT file_name, max(arrived_at) AS complete_at
    FROM ride_file_lines WHERE regexp_full_match(file_name, 'rides_[0-9]{{8}}\.csv') GROUP BY file_name
),
daily_lines AS (SELECT * FROM checked_lines SEMI JOIN daily_files USING (file_name)),
valid_lines AS (SELECT * EXCLUDE (problems) FROM daily_lines WHERE len(problems) = 0)
"""

RIDE_LINE_VIOLATIONS = f"""
WITH {FEED_CTES}
SELECT line_id, unnest(problems, recursive := true), file_name FROM checked_lines
"""

RIDE_KEY_CONFLICTS = f"""
WITH {FEED_CTES},
pool AS (SELECT *, NULL AS file_name FROM rides UNION ALL SELECT {RIDE_COLUMNS}, file_name FROM valid_lines)
SELECT ride_id, count(*) AS copies, count(DISTINCT ({RIDE_COLUMNS})) AS versions,
       count(DISTINCT file_name) AS file_count, bool_or(file_name IS NULL) AS in_table
FROM pool GROUP BY ride_id HAVING copies > 1
"""

RIDES_WITH_MERGED_RATINGS = f"""
WITH {FEED_CTES},
known AS (
    SELECT *, true AS is_original FROM rides
    UNION ALL
    SELECT {RIDE_COLUMNS}, false FROM valid_lines ANTI JOIN rides USING (ride_id)
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY arrived_at, line_id) = 1
),
ratings AS (
    SELECT ride_id, last(rating ORDER BY arrived_at, line_id) AS latest
    FROM valid_lines WHERE rating IS NOT NULL GROUP BY ride_id
)
SELECT known.* EXCLUDE (is_original) REPLACE (coalesce(latest, known.rating) AS rating),
       CASE WHEN NOT is_original THEN 'inserted'
            WHEN coalesce(latest, known.rating) IS DISTINCT FROM known.rating THEN 'updated'
            ELSE 'unchanged' END AS action
FROM known LEFT JOIN ratings USING (ride_id)
"""
