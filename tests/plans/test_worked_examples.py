"""Test the standard queries on small trip datasets against hand-calculated results."""

from decimal import Decimal

import pytest

from tests import builders as build
from tests.builders import collect_rows
from tripmill.plans.analytics import queries as analytics
from tripmill.plans.operational import queries as operational
from tripmill.plans.operational import tables
from tripmill.plans.operational.views import COMPLETED_TRIPS


def dataset(spark, output_dir, trips, cancellations=()):
    rows_by_table = {
        tables.TRIPS: trips,
        tables.TRIP_CANCELLATIONS: cancellations,
        tables.DRIVERS: [build.driver(1), build.driver(2), build.driver(3)],
        tables.PASSENGERS: [build.passenger(1)],
        tables.LOCATIONS: [build.location(1), build.location(2)],
        tables.PROMO_CODES: [build.promo_code(1), build.promo_code(2)],
    }
    return build.write_dataset(spark, output_dir, rows_by_table)


@pytest.fixture(scope="module")
def five_fares(spark, tmp_path_factory):
    """Write a dataset where driver 1 earns 450, 320 and 320 over three days, and driver 2 earns 500 and 275."""
    earnings = [
        (1, 1, "450"),
        (1, 2, "320"),
        (1, 3, "320"),
        (2, 1, "500"),
        (2, 2, "275"),
    ]
    trips = [
        build.trip(
            trip_id,
            driver_id=driver_id,
            requested_at=f"2025-03-0{day} 08:00:00",
            base_fare=fare,
        )
        for trip_id, (driver_id, day, fare) in enumerate(earnings, 1)
    ]
    return dataset(spark, tmp_path_factory.mktemp("fares"), trips)


@pytest.fixture(scope="module")
def mixed_outcomes(spark, tmp_path_factory):
    """Write a dataset with a mix of trip statuses.

    Driver 1 completes two of three trips, driver 2 has two cancellations and a no-show, and driver 3 has no trips.
    """
    fare_adjustments = {
        "surge_multiplier": "1.25",
        "tip_amount": "2.00",
        "discount_amount": "1.00",
        "promo_code_id": 2,
    }
    cancelled_fields = {"status": "cancelled", "completed_at": None}
    trips = [
        build.trip(
            1,
            base_fare="10.10",
            driver_rating="4.0",
            dropoff_location_id=2,
            **fare_adjustments,
        ),
        build.trip(2, driver_rating="4.5"),
        build.trip(3, promo_code_id=2, **cancelled_fields),
        build.trip(4, driver_id=2, **cancelled_fields),
        build.trip(5, driver_id=2, base_fare="7.00", **cancelled_fields),
        build.trip(6, driver_id=2, status="no_show", completed_at=None),
    ]
    cancellations = [
        build.cancellation(3, cancelled_by="driver", cancellation_reason="Flat tyre"),
        build.cancellation(4),
        build.cancellation(
            5, cancellation_reason="", cancelled_at="2025-03-04 08:02:00"
        ),
    ]
    return dataset(spark, tmp_path_factory.mktemp("outcomes"), trips, cancellations)


@pytest.mark.parametrize(
    ("query", "column", "by_trip"),
    [
        (analytics.driver_trip_numbers, "trip_number", [1, 2, 3, 1, 2]),
        (analytics.trip_fare_ranks, "fare_rank", [2, 3, 3, 1, 5]),
        (analytics.trip_fare_ranks, "fare_dense_rank", [2, 3, 3, 1, 4]),
        (
            analytics.driver_running_earnings,
            "running_total",
            [450, 770, 1090, 500, 775],
        ),
        (analytics.driver_fare_changes, "prev_fare", [None, 450, 320, None, 500]),
        (analytics.driver_fare_changes, "fare_change", [None, -130, 0, None, -225]),
    ],
)
def test_window_function_results(spark, five_fares, query, column, by_trip):
    assert collect_rows(query(spark, five_fares), "trip_id", column) == list(
        enumerate(by_trip, 1)
    )


def test_highest_fare_trip_per_driver(spark, five_fares):
    assert collect_rows(
        analytics.driver_top_trip(spark, five_fares), "trip_id", "fare_amount"
    ) == [(1, 450), (4, 500)]


def test_driver_scorecard_metrics(spark, mixed_outcomes):
    columns = (
        "driver_id",
        "total_trips",
        "completed_trips",
        "cancelled_trips",
        "cancellation_rate",
        "avg_rating",
    )
    assert collect_rows(
        analytics.driver_scorecard(spark, mixed_outcomes), *columns
    ) == [
        (1, 3, 2, 1, Decimal("33.33"), Decimal("4.25")),
        (2, 3, 0, 2, Decimal("66.67"), None),
        (3, 0, 0, 0, None, None),
    ]


def test_operational_views(spark, mixed_outcomes):
    details_df = operational.trip_detail_view(spark, mixed_outcomes).filter(
        "trip_id IN (1, 3)"
    )
    assert collect_rows(
        details_df, "trip_id", "fare_amount", "duration_minutes", "cancelled_by"
    ) == [
        (1, Decimal("13.63"), 30, None),
        (3, 10, None, "driver"),
    ]
    usage_df = operational.promo_usage_view(spark, mixed_outcomes)
    assert collect_rows(usage_df, "position", "code", "times_used") == [
        (1, "CODE2", 2),
        (2, "CODE1", 0),
    ]
    flagged_drivers_df = operational.high_cancellation_drivers(
        spark, mixed_outcomes, percent=50
    )
    assert collect_rows(flagged_drivers_df) == [(2, "Driver 2", 3, 2, Decimal("66.67"))]


def test_completed_trip_log_matches_view_and_expected_rows(spark, mixed_outcomes):
    COMPLETED_TRIPS.create_temporary(spark, mixed_outcomes)
    log_df = analytics.completed_trip_log(spark, mixed_outcomes)
    view_df = spark.table(COMPLETED_TRIPS.name)
    assert (view_df.dtypes, collect_rows(view_df)) == (
        log_df.dtypes,
        collect_rows(log_df),
    )
    assert collect_rows(log_df.drop("requested_at")) == [
        (1, "Driver 1", "Passenger 1", "City 1", "City 2", Decimal("13.63")),
        (2, "Driver 1", "Passenger 1", "City 1", "City 1", 10),
    ]


def test_cancellation_breakdown_by_initiator_and_reason(spark, mixed_outcomes):
    assert collect_rows(analytics.cancellation_breakdown(spark, mixed_outcomes)) == [
        ("driver", "Flat tyre", 1, 100 / 3, 5, 10),
        ("passenger", "", 2, 200 / 3, 3.5, 17),
    ]
