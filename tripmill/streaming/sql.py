"""Expected contents of the streaming output tables, as DuckDB SQL over views named after the source tables."""

from tripmill.plans.rides.sql import FEED_CTES, RIDE_COLUMNS
from tripmill.plans.sql import FARE
from tripmill.plans.warehouse.sql import LOADABLE_TRIPS

FIRST_ARRIVED_RIDES = f"""
WITH {FEED_CTES}
SELECT {RIDE_COLUMNS}, file_name AS source_file
FROM valid_lines QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY arrived_at, line_id) = 1
"""

STREAMED_FACTS = f"""
SELECT trip_id AS source_trip_id, date_key, time_key, driver_id, passenger_id, status, fare_amount
FROM {LOADABLE_TRIPS}
"""

DAILY_DEMAND = f"""
SELECT CAST(requested_at AS DATE) AS trip_date, pickup_location_id, count(*) AS trip_count,
       count(*) FILTER (status = 'cancelled') AS cancelled_trips,
       CAST(coalesce(sum({FARE}) FILTER (status = 'completed'), 0) AS DECIMAL(24,2)) AS completed_fare
FROM trips GROUP BY ALL
"""
