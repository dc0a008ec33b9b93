"""Tests for streaming queries across multiple micro-batches and restarts."""

import os
from datetime import datetime
from itertools import count

import pytest

from tests import builders as build
from tests.builders import (
    collect_column,
    feed_line,
    create_df,
    create_dfs,
    ride_line,
    collect_rows,
    trip,
)
from tripmill.operators.rulebook import RuleRegistry
from tripmill.plans.adhoc import run_sql
from tripmill.plans.operational.tables import DRIVERS, LOCATIONS, PASSENGERS, TRIPS
from tripmill.plans.rides.queries import PAYMENT_RULE, ride_totals
from tripmill.plans.rides.tables import RIDE_FILE_LINES, SOURCED_RIDES
from tripmill.plans.warehouse.dimensions import DRIVER
from tripmill.plans.warehouse.store import RideWarehouse
from tripmill.plans.warehouse.tables import (
    DIM_DATE,
    FACT_TRIPS,
    REJECTED_TRIPS,
    SOURCE_TABLES,
)
from tripmill.sources.table import Table
from tripmill.streaming import runner
from tripmill.streaming.demand import (
    DAILY_DEMAND,
    aggregate_daily_demand,
    start_demand_stream,
)
from tripmill.streaming.facts import start_fact_stream
from tripmill.streaming.rides import RideStream

NOW = datetime(2026, 7, 1)


@pytest.fixture
def publish(spark, tmp_path):
    """Return a function that appends a file to the source folder and returns a stream over that folder.

    Each file's modification time is set one year earlier than the previous file's.
    """
    folder = tmp_path / "incoming"
    years = count(2020, -1)

    def publish_file(spec, *rows):
        existing_files = set(folder.glob("*.parquet"))
        create_df(spark, spec, rows).write.mode("append").parquet(str(folder))
        (new_file,) = set(folder.glob("*.parquet")) - existing_files
        mtime = datetime(next(years), 1, 1).timestamp()
        os.utime(new_file, (mtime, mtime))
        return runner.read_stream(spark, str(folder), spec, files_per_batch=1)

    return publish_file


def test_ride_stream_keeps_earliest_record_regardless_of_read_order(
    spark, root, publish
):
    ride_stream = RideStream(spark, root)
    for day in (3, 2, 4, 1):
        lines_df = publish(
            RIDE_FILE_LINES, feed_line(day, ride_line(1, fare_amount=day), day)
        )
        ride_stream.start(lines_df).awaitTermination()
    expected = [(1, 1, "rides_20260701.csv")]
    assert (
        collect_rows(ride_stream.rides(), "ride_id", "fare_amount", "source_file")
        == expected
    )
    assert (
        collect_rows(
            run_sql(spark, root, "SELECT ride_id, fare_amount, source_file FROM rides")
        )
        == expected
    )
    assert collect_column(ride_totals(spark, root), "total_rides") == [1]

    ride_stream.compact()
    assert (
        collect_rows(ride_stream.table.read(), "ride_id", "fare_amount", "source_file")
        == expected
    )


@pytest.mark.parametrize("table_name", ["rides", "quarantined_feed_lines"])
def test_ride_stream_batch_replay_is_idempotent(
    spark, root, publish, stopping_before, table_name
):
    ride_stream = RideStream(spark, root)
    lines_df = publish(
        RIDE_FILE_LINES,
        feed_line(1, ride_line(1)),
        feed_line(2, ride_line(2, rating=0)),
    )
    with stopping_before(table_name):
        ride_stream.start(lines_df).awaitTermination()
    ride_stream.start(lines_df).awaitTermination()
    assert collect_column(ride_stream.rides(), "ride_id") == [1]
    assert collect_rows(ride_stream.quarantine.read(), "line_id", "reason") == [
        (2, "rating:check")
    ]


def test_ride_stream_enforces_registered_rule_and_preserves_batch_loaded_ride(
    spark, root, publish
):
    rides_table = Table.under(spark, root, SOURCED_RIDES)
    ride_stream = RideStream(spark, root)
    rides_table.append(create_df(spark, SOURCED_RIDES, [build.ride(1)]))
    RuleRegistry(rides_table).alter(PAYMENT_RULE)
    lines = [
        ride_line(1, fare_amount=5),
        ride_line(2, payment_method="paypal"),
        ride_line(3),
    ]
    ride_stream.start(
        publish(RIDE_FILE_LINES, *(feed_line(*line) for line in enumerate(lines)))
    ).awaitTermination()
    assert collect_rows(rides_table.read(), "ride_id", "fare_amount") == [
        (1, 100),
        (3, 100),
    ]
    assert collect_column(ride_stream.quarantine.read(), "reason") == [
        "payment_method:check"
    ]


def test_fact_stream_accepts_trips_up_to_batch_date(spark, root, publish):
    warehouse = RideWarehouse(spark, root)
    source_rows = {
        DRIVERS: [build.driver(1)],
        PASSENGERS: [build.passenger(1)],
        LOCATIONS: [build.location(1)],
    }
    warehouse.load_dimensions(
        create_dfs(spark, dict.fromkeys(SOURCE_TABLES, []) | source_rows), NOW, run=0
    )
    trips_df = publish(
        TRIPS,
        trip(1, requested_at="2027-01-07 09:00:00"),
        trip(2, requested_at="2027-01-08 09:00:00"),
    )
    start_fact_stream(
        trips_df, warehouse, now=lambda: datetime(2027, 1, 7)
    ).awaitTermination()
    assert collect_column(
        warehouse.read(FACT_TRIPS).join(warehouse.read(DIM_DATE), "date_key"),
        "source_trip_id",
    ) == [1]
    assert collect_rows(warehouse.read(REJECTED_TRIPS), "trip_id", "reason") == [
        (2, "date")
    ]


def test_fact_stream_deduplicates_replayed_and_resent_trips(
    spark, root, publish, stopping_before
):
    warehouse = RideWarehouse(spark, root)
    source_rows = {
        DRIVERS: [build.driver(1)],
        PASSENGERS: [build.passenger(1)],
        LOCATIONS: [build.location(1)],
    }
    warehouse.load_dimensions(
        create_dfs(spark, dict.fromkeys(SOURCE_TABLES, []) | source_rows), NOW, run=0
    )
    trips_df = publish(TRIPS, trip(1), trip(1), trip(2, driver_id=2))
    with stopping_before("rejected_trips"):
        start_fact_stream(trips_df, warehouse).awaitTermination()
    start_fact_stream(trips_df, warehouse).awaitTermination()

    warehouse.load_dimension(
        DRIVER, create_df(spark, DRIVERS, [build.driver(2)]), NOW, run=0
    )
    start_fact_stream(
        publish(TRIPS, trip(1), trip(3, driver_id=2)), warehouse
    ).awaitTermination()
    assert collect_column(warehouse.read(FACT_TRIPS), "source_trip_id") == [1, 3]
    assert collect_rows(warehouse.read(REJECTED_TRIPS), "trip_id", "reason") == [
        (2, "driver")
    ]


def test_demand_stream_merges_late_trips_without_double_counting_replays(
    spark, root, publish, monkeypatch
):
    original_supersede = Table.supersede

    def upsert_then_fail(table, df, keys):
        original_supersede(table, df, keys)
        raise RuntimeError("crash made up for the test")

    initial_trips = [trip(1), trip(2, requested_at="2026-06-30 12:00:00")]
    late_trips = [
        trip(3, status="cancelled"),
        trip(4),
        trip(5, requested_at="2001-01-01 00:00:00"),
    ]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crash made up"
    ):
        patch.setattr(Table, "supersede", upsert_then_fail)
        start_demand_stream(publish(TRIPS, *initial_trips), root).awaitTermination()
    start_demand_stream(publish(TRIPS, *late_trips), root).awaitTermination()

    demand_table = Table.under(spark, root, DAILY_DEMAND)
    assert collect_rows(demand_table.read()) == collect_rows(
        aggregate_daily_demand(create_df(spark, TRIPS, initial_trips + late_trips))
    )
    assert [
        day.year
        for day in collect_column(
            demand_table.scan(demand_table.loads()[-1:]), "trip_date"
        )
    ] == [2001, 2025]


def test_micro_batches_run_with_aqe_enabled_for_skew_handling(root, publish):
    aqe_settings = []

    def record_aqe_setting(batch_df):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    runner.start(publish(TRIPS, trip(1)), record_aqe_setting, root).awaitTermination()
    assert aqe_settings == ["true"]
