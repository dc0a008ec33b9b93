from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests import builders as build
from tests.builders import (
    collect_column,
    evaluate,
    create_df,
    create_dfs,
    collect_rows,
    trip,
)
from tripmill.plans.operational import tables as operational
from tripmill.plans.warehouse import dimensions
from tripmill.plans.warehouse.calendars import (
    build_date_dimension,
    build_time_dimension,
)
from tripmill.plans.warehouse.store import LoadCheckpoint, RideWarehouse
from tripmill.plans.warehouse.tables import (
    DIM_DATE,
    DIM_DRIVER,
    DIM_PROMO_CODE,
    FACT_TRIPS,
    LOAD_AUDIT,
    REJECTED_TRIPS,
)

NOW = datetime(2026, 8, 31)
COUNT_COLUMNS = (
    "load_run",
    "extracted",
    "inserted",
    "already_present",
    "skipped",
    "rows_after",
)


@pytest.fixture
def warehouse(spark, root):
    return RideWarehouse(spark, root)


def source(spark, trips, driver_ids=(1,)):
    rows_by_table = {
        operational.TRIPS: trips,
        operational.DRIVERS: [build.driver(driver_id) for driver_id in driver_ids],
        operational.PASSENGERS: [build.passenger(1)],
        operational.LOCATIONS: [build.location(1)],
        operational.PAYMENT_METHODS: [build.payment_method(1)],
        operational.PROMO_CODES: [],
    }
    return create_dfs(spark, rows_by_table)


def test_rerun_preserves_surrogate_keys_and_loads_trip_with_late_arriving_driver(
    spark, warehouse
):
    trips = [trip(1), trip(2, driver_id=0), trip(3, driver_id=0, promo_code_id=9)]
    warehouse.refresh(source(spark, trips), NOW)
    assert collect_rows(warehouse.open_rejects()) == [
        (2, "driver", 0, 1),
        (3, "driver", 0, 1),
    ]
    initial_rows = {
        spec: set(collect_rows(warehouse.read(spec)))
        for spec in (DIM_DRIVER, FACT_TRIPS)
    }

    warehouse.refresh(source(spark, trips, driver_ids=(0, 1)), NOW)
    warehouse.compact()
    assert all(
        rows < set(collect_rows(warehouse.read(spec)))
        for spec, rows in initial_rows.items()
    )
    assert collect_rows(warehouse.open_rejects()) == [(3, "promo_code", 9, 2)]
    audit_df = warehouse.read(LOAD_AUDIT).filter("table_name = 'fact_trips'")
    assert collect_rows(audit_df, *COUNT_COLUMNS) == [
        (1, 3, 1, 0, 2, 1),
        (2, 3, 1, 1, 1, 2),
    ]


@pytest.mark.parametrize("table_name", ["dim_passenger", "fact_trips", "load_audit"])
def test_interrupted_run_preserves_watermark_and_completes_on_retry(
    spark, warehouse, stopping_before, table_name
):
    source_dfs = source(spark, [trip(1), trip(2, requested_at="2027-01-01 00:00:00")])
    with stopping_before(table_name):
        warehouse.refresh(source_dfs, NOW)
    assert warehouse.progress() == LoadCheckpoint(0, None)

    assert warehouse.refresh(source_dfs, NOW) == 1
    assert warehouse.progress() == LoadCheckpoint(1, datetime(2025, 3, 4, 8))
    assert [
        warehouse.read(spec).count()
        for spec in (DIM_DRIVER, FACT_TRIPS, REJECTED_TRIPS)
    ] == [1, 1, 1]


def test_trips_at_or_before_watermark_require_lookback(spark, warehouse):
    warehouse.refresh(source(spark, [trip(1)]), NOW)
    late_trips = [
        trip(2),
        trip(3, requested_at="2025-03-03 08:00:01"),
        trip(4, requested_at="2025-03-03 08:00:00"),
    ]
    source_dfs = source(spark, [trip(1), *late_trips])

    warehouse.refresh(source_dfs, NOW, after=warehouse.progress().extract_start())
    assert len(warehouse.table(FACT_TRIPS).folders()) == 1

    warehouse.refresh(
        source_dfs, NOW, after=warehouse.progress().extract_start(timedelta(days=1))
    )
    assert collect_rows(warehouse.read(FACT_TRIPS), "source_trip_id", "load_run") == [
        (1, 1),
        (2, 3),
        (3, 3),
    ]
    assert warehouse.progress() == LoadCheckpoint(3, datetime(2025, 3, 4, 8))


def test_date_dimension_extends_to_load_date_and_replay_preserves_watermark(
    spark, warehouse
):
    request_times = {
        1: "2027-01-07 23:00:00",
        2: "2027-01-08 00:00:00",
        3: "2027-01-09 00:00:00",
    }
    trips = [
        trip(trip_id, requested_at=requested_at)
        for trip_id, requested_at in request_times.items()
    ]
    warehouse.refresh(source(spark, trips), datetime(2027, 1, 7))
    assert collect_rows(warehouse.open_rejects(), "trip_id", "reason") == [
        (2, "date"),
        (3, "date"),
    ]

    for _ in range(2):
        warehouse.replay_rejects(source(spark, [*trips, trip(4)]), datetime(2027, 1, 8))
    assert collect_rows(warehouse.read(FACT_TRIPS), "source_trip_id", "load_run") == [
        (1, 1),
        (2, 2),
    ]
    assert collect_column(warehouse.open_rejects(), "trip_id") == [3]
    assert collect_column(warehouse.read(DIM_DATE), "date_key")[-2:] == [
        20270107,
        20270108,
    ]
    assert warehouse.progress() == LoadCheckpoint(3, datetime(2027, 1, 7, 23))


def test_placeholder_dimension_member_is_inserted_once(spark, root):
    warehouse = RideWarehouse(spark, root, placeholders=True)
    promo_codes_df = create_df(spark, operational.PROMO_CODES, [build.promo_code(1)])
    for load_run in (1, 2):
        warehouse.load_dimension(dimensions.PROMO_CODE, promo_codes_df, NOW, load_run)
    assert collect_rows(warehouse.read(DIM_PROMO_CODE), "promo_code_id", "code") == [
        (None, "No Promo"),
        (1, "CODE1"),
    ]


def test_tenure_boundary_falls_in_lower_bucket(spark):
    expected_buckets = {
        "2030-01-01 00:00:00": "0-6 months",
        "2026-02-28 00:00:00": "0-6 months",
        "2026-02-27 23:59:59": "6-12 months",
        "2024-08-31 00:00:00": "1-2 years",
        "2024-08-30 23:59:59": "2+ years",
    }
    assert (
        evaluate(
            spark,
            partial(dimensions.tenure_bucket, as_of=NOW),
            expected_buckets,
            "timestamp_ntz",
        )
        == expected_buckets
    )


def test_derives_region_from_country_and_state(spark):
    assert [len(set(states)) for states in dimensions.US_REGIONS.values()] == [
        9,
        12,
        16,
        13,
    ]
    cases = [
        (None, "Texas", "South"),
        ("Mexico", "Texas", "International"),
        ("USA", "Guam", "International"),
    ]
    locations_df = create_df(spark, "country string, state string", cases)
    assert (
        collect_rows(
            locations_df,
            "*",
            dimensions.derive_region(F.col("country"), F.col("state")),
        )
        == cases
    )


def test_january_first_can_fall_in_last_iso_week_of_previous_year(spark):
    day = date(2023, 1, 1)
    assert collect_rows(build_date_dimension(spark, day, day)) == [
        (20230101, day, 2023, 1, 1, "January", 52, 0, "Sunday", True)
    ]


def test_rush_hour_end_is_exclusive(spark):
    rush_hour_keys = collect_column(
        build_time_dimension(spark).filter("is_rush_hour"), "time_key"
    )
    assert {845, 1945} <= set(rush_hour_keys) and not {645, 900, 2000} & set(
        rush_hour_keys
    )
