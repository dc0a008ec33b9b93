"""Tests for JDBC reads and writes. They use an embedded database, so no server is required."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    cancellation,
    collect_column,
    create_df,
    get_query_plan,
    ride,
    collect_rows,
    trip,
)
from tripmill.functions.dates import timestamp_ntz_literal
from tripmill.plans.operational.tables import TRIP_CANCELLATIONS, TRIPS
from tripmill.plans.rides.tables import RIDES
from tripmill.sources.database import SETTINGS_PREFIX, Database, private_database


@pytest.fixture
def database(spark):
    with private_database(spark) as embedded_db:
        yield embedded_db


@pytest.fixture(params=["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def any_machine_zone(request, spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone(request.param))
    yield
    timezone_class.setDefault(original_timezone)


def rides(spark, *ids):
    return create_df(spark, RIDES, [ride(ride_id) for ride_id in ids])


def test_load_overwrites_unless_append_is_set(spark, database):
    assert database.load(rides(spark, 1, 2), RIDES) == 2
    assert database.load(rides(spark, 3), RIDES) == 1
    assert database.load(rides(spark, 4), RIDES, append=True) == 2
    assert collect_column(database.read(RIDES), "ride_id") == [3, 4]


def test_load_preserves_existing_rows_on_constraint_violation(spark, database):
    database.load(rides(spark, 1), RIDES)
    database.execute(
        'ALTER TABLE rides ADD CONSTRAINT small_ids CHECK ("ride_id" < 10)'
    )
    with pytest.raises(Exception, match="SMALL_IDS"):
        database.load(rides(spark, 2, 20), RIDES)
    assert collect_column(database.read(RIDES), "ride_id") == [1]


def test_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    original_insert = Database.insert
    pending_retries = [rides(spark, 1)]

    def insert_with_simulated_retry(self, df, table, *options):
        original_insert(self, df, table, *options)
        if pending_retries and not df.isEmpty():
            original_insert(self, pending_retries.pop(), table, *options)

    monkeypatch.setattr(Database, "insert", insert_with_simulated_retry)
    assert database.load(rides(spark, 1, 2), RIDES) == 2
    assert not pending_retries


def test_read_pushes_down_filter_and_balances_partitions(spark, database):
    old_rides = [ride(i, requested_at="2020-01-01 00:00:00") for i in range(100)]
    database.load(
        create_df(spark, RIDES, old_rides + [ride(2**40 + i) for i in range(400)]),
        RIDES,
    )
    recent_df = database.read(
        RIDES, where=F.col("requested_at") > timestamp_ntz_literal(datetime(2026, 1, 1))
    )
    assert "*GreaterThan(requested_at," in get_query_plan(recent_df)
    partition_sizes = collect_column(
        recent_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert (
        sum(partition_sizes) == 400
        and max(partition_sizes) < 2 * 400 / database.connections
    )


def test_from_settings_reads_config_and_repr_hides_password(spark, configure):
    assert Database.from_settings(spark, "archive") is None
    # The URL and credentials are dummy values; no connection is opened.
    settings = {
        "url": "jdbc:none:archive",
        "user": "loader",
        "password": "not-a-secret",
        "connections": "3",
    }
    configure(
        {f"{SETTINGS_PREFIX}.archive.{name}": value for name, value in settings.items()}
    )
    database = Database.from_settings(spark, "archive")
    assert (database.url, database.properties["user"], database.connections) == (
        "jdbc:none:archive",
        "loader",
        3,
    )
    assert "not-a-secret" not in repr(database)
