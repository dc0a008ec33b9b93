"""Tests for CSV line parsing. The malformed lines are synthetic test data."""

from datetime import datetime
from decimal import Decimal

from tests.builders import RIDES_HEADER, create_df, ride_line, collect_rows
from tripmill.plans.rides.tables import RIDES
from tripmill.schema import Check
from tripmill.sources.csv_lines import parse_lines

EXPECTED_ERRORS = {
    ride_line(1): None,
    ride_line(1, completed_at=None, rating='""', payment_method=None): None,
    ride_line(1, fare_amount="-0.004", rating="5.04"): None,
    ride_line(1, fare_amount="-0.005", rating="5.05"): "fare_amount:check,rating:check",
    ride_line(1, fare_amount="99999999.995"): "fare_amount:type",
    ride_line(
        1, fare_amount=" 5", ride_distance_km="1e3"
    ): "fare_amount:type,ride_distance_km:type",
    ride_line(2**63): "ride_id:type",
    ride_line(1, driver_name='""'): "driver_name:not_null",
    ride_line(1, ride_status="x" * 51): "ride_status:length",
    ride_line(1, requested_at="2026-02-30 10:00:00"): "requested_at:type",
    ride_line(1, requested_at="2026-07-01T10:00:00"): "requested_at:type",
    ride_line(1, driver_name="Doe, J"): "*:shape",
    ride_line(1, driver_name='"open'): "*:shape",
    ride_line(1, driver_name='mid"dle'): "*:shape",
    "\t": "*:shape",
}


def parse(spark, *lines, spec=RIDES):
    return parse_lines(
        create_df(spark, "line string", [(line,) for line in lines]), spec
    )


def test_reports_expected_errors_for_each_line(spark):
    assert (
        dict(collect_rows(parse(spark, *EXPECTED_ERRORS), "line", "problems"))
        == EXPECTED_ERRORS
    )


def test_skips_headers_and_blank_lines(spark):
    assert parse(spark, RIDES_HEADER, "", "   ").count() == 0


def test_values_are_unquoted_and_cast_but_not_trimmed(spark):
    line = ride_line(
        '"7"',
        driver_name='" Doe, ""JJ"" "',
        fare_amount="1.005",
        completed_at="2024-03-10 02:30:00.25",
        rating=None,
    )
    assert collect_rows(
        parse(spark, line),
        "ride_id",
        "driver_name",
        "fare_amount",
        "completed_at",
        "rating",
    ) == [
        (
            7,
            ' Doe, "JJ" ',
            Decimal("1.01"),
            datetime(2024, 3, 10, 2, 30, 0, 250_000),
            None,
        )
    ]


def test_multi_column_check_is_reported_by_constraint_name(spark):
    spec = RIDES.with_checks(Check("end_after_start", "completed_at > requested_at"))
    parsed_df = parse(
        spark, ride_line(1, completed_at="2020-01-01 00:00:00"), spec=spec
    )
    assert collect_rows(parsed_df, "problems") == [("end_after_start:check",)]


def test_large_quoted_field_is_validated_in_full(spark):
    line = ride_line(1, driver_name='"' + 'a""' * 200_000 + '"')
    assert collect_rows(parse(spark, line), "problems") == [("driver_name:length",)]
