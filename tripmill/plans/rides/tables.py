"""Schemas for the denormalised rides table, its source feed, and the quarantine and load audit tables."""

from tripmill.schema import Check, Field, TableSpec

RIDES = TableSpec(
    "rides",
    (
        Field("ride_id", "bigint"),
        Field("driver_name", "string", max_length=100),
        Field("passenger_name", "string", max_length=100),
        Field("pickup_city", "string", max_length=100),
        Field("dropoff_city", "string", max_length=100),
        Field("fare_amount", "decimal(10,2)"),
        Field("ride_distance_km", "decimal(6,2)"),
        # The default fails validation until the table's check constraint is changed to allow it.
        Field("ride_status", "string", max_length=50, default="'pending'"),
        Field("requested_at", "timestamp_ntz"),
        Field("completed_at", "timestamp_ntz", nullable=True),
        Field("rating", "decimal(2,1)", nullable=True),
        Field("payment_method", "string", nullable=True, max_length=50),
    ),
    checks=(
        Check("fare_amount", "fare_amount >= 0"),
        Check("ride_distance_km", "ride_distance_km >= 0"),
        Check("ride_status", "ride_status IN ('completed', 'cancelled', 'no_show')"),
        Check("rating", "rating BETWEEN 1.0 AND 5.0"),
    ),
)

# Rides with their source file, which is null for rides that predate the feed.
SOURCED_RIDES = RIDES.with_fields(Field("source_file", "string", nullable=True))

# Rides with the action applied by the latest merge.
MERGED_RIDES = RIDES.with_fields(Field("action", "string", nullable=True))

# Raw feed lines, for producers that publish the feed as a table rather than as files.
RIDE_FILE_LINES = TableSpec(
    "ride_file_lines",
    (
        Field("line_id", "bigint"),
        Field("file_name", "string"),
        Field("arrived_at", "timestamp_ntz"),
        Field("line", "string"),
    ),
)

QUARANTINED_LINES = TableSpec(
    "quarantined_lines",
    (Field("file_name", "string"), Field("line", "string"), Field("reason", "string")),
)

QUARANTINED_FEED_LINES = RIDE_FILE_LINES.with_fields(Field("reason", "string")).renamed(
    "quarantined_feed_lines"
)

FILE_LEDGER = TableSpec(
    "file_ledger",
    (
        Field("filename", "string"),
        Field("batch_date", "date", nullable=True),
        Field("status", "string"),
        Field("data_lines", "bigint"),
        Field("invalid_lines", "bigint"),
        Field("row_count", "bigint"),
        Field("reason", "string", nullable=True),
        Field("processed_at", "timestamp", default="current_timestamp()"),
    ),
)
