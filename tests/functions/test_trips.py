from decimal import Decimal

from tests.builders import create_df, collect_rows, trip
from tripmill.functions.trips import (
    trip_fare,
    trip_minutes,
    warehouse_fare,
    warehouse_minutes,
)
from tripmill.plans.operational.tables import TRIPS


def test_trip_fare_rounds_half_up_and_warehouse_fare_rounds_half_even(spark):
    trips = create_df(
        spark, TRIPS, [trip(1, base_fare="8.10", surge_multiplier="1.25")]
    )
    assert collect_rows(trips, trip_fare(), warehouse_fare()) == [
        (Decimal("10.13"), Decimal("10.12"))
    ]


def test_warehouse_fare_treats_null_components_as_zero(spark):
    trips = create_df(
        spark,
        TRIPS,
        [trip(1, tip_amount=None), trip(2, surge_multiplier=None, tip_amount="2.00")],
    )
    assert collect_rows(trips, "trip_id", warehouse_fare()) == [
        (1, Decimal("10.00")),
        (2, Decimal("2.00")),
    ]


def test_warehouse_minutes_is_null_for_incomplete_trips(spark):
    trips = [
        trip(1, completed_at="2025-03-04 08:00:15"),
        trip(2, status="cancelled"),
        trip(3, completed_at=None),
    ]
    assert collect_rows(
        create_df(spark, TRIPS, trips), "trip_id", trip_minutes(), warehouse_minutes()
    ) == [
        (1, 0.25, Decimal("0.2")),
        (2, 30.0, None),
        (3, None, None),
    ]


def test_trip_minutes_ignores_dst_transition(spark):
    trips = create_df(
        spark,
        TRIPS,
        [
            trip(
                1,
                requested_at="2024-03-10 01:30:00",
                completed_at="2024-03-10 03:30:00",
            )
        ],
    )
    assert collect_rows(trips, trip_minutes()) == [(120.0,)]
