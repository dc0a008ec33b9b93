import pytest

from tests.builders import assignment, driver, create_df, licence, ride, collect_rows
from tripmill.operators.constraints import (
    find_orphans,
    find_rejections,
    find_rule_violations,
    unique_violations,
)
from tripmill.plans.operational.tables import (
    DRIVER_LICENSES,
    DRIVERS,
    VEHICLE_ASSIGNMENTS,
    VEHICLES,
)
from tripmill.plans.rides.tables import RIDES


def test_reports_all_violated_rules_and_null_passes_check_constraints(spark):
    rides = [
        ride(1, rating=None, driver_name="é" * 100),
        ride(2, fare_amount="-100", rating="9.9"),
        ride(3, driver_name=None, pickup_city="x" * 101),
    ]
    assert collect_rows(
        find_rule_violations(create_df(spark, RIDES, rides), RIDES)
    ) == [
        (2, "fare_amount"),
        (2, "rating"),
        (3, "length:pickup_city"),
        (3, "not_null:driver_name"),
    ]


def test_unique_constraint_ignores_nulls_but_not_empty_strings(spark):
    drivers = create_df(
        spark, DRIVERS, [driver(1), driver(2), driver(3, email=""), driver(4, email="")]
    )
    assert collect_rows(unique_violations(drivers, DRIVERS, DRIVERS.uniques[0])) == [
        ("email", 3, 3, 2),
        ("email", 4, 3, 2),
    ]


def test_subset_uniqueness_is_checked_against_all_rows(spark):
    emails = {1: "a", 2: "b", 3: "b", 4: None, 5: "a", 6: None, 7: "c"}
    drivers = create_df(
        spark, DRIVERS, [driver(id, email=email) for id, email in emails.items()]
    )
    violations_df = unique_violations(
        drivers, DRIVERS, DRIVERS.uniques[0], among=drivers.filter("driver_id > 4")
    )
    assert collect_rows(violations_df) == [("email", 5, 1, 2)]


def test_foreign_keys_to_optional_table_are_checked_only_if_provided(spark):
    assignments = create_df(
        spark, VEHICLE_ASSIGNMENTS, [assignment(1, 7, 1), assignment(2, 8, 9)]
    )
    drivers = {DRIVERS: create_df(spark, DRIVERS, [driver(1)])}
    vehicles = {VEHICLES: create_df(spark, VEHICLES, [{"vehicle_id": 7}])}
    assert collect_rows(find_orphans(assignments, VEHICLE_ASSIGNMENTS, drivers)) == [
        ("driver_id", 2, 9)
    ]
    assert collect_rows(
        find_orphans(assignments, VEHICLE_ASSIGNMENTS, drivers | vehicles)
    ) == [
        ("driver_id", 2, 9),
        ("vehicle_id", 2, 8),
    ]
    with pytest.raises(ValueError, match="cannot be checked without drivers"):
        find_orphans(assignments, VEHICLE_ASSIGNMENTS, vehicles)


def test_rejection_reports_first_violation_type_per_row(spark):
    licences = [
        licence(1, driver_id=9, issued_date="2031-01-01"),
        licence(2, driver_id=9),
        licence(3, driver_id=8),
        licence(4, driver_id=1),
        licence(5, driver_id=1, is_current=False),
        licence(6, driver_id=1, is_current=False),
        licence(6, driver_id=1, is_current=False, license_number="other"),
    ]
    parents = {DRIVERS: create_df(spark, DRIVERS, [driver(1)])}
    assert collect_rows(
        find_rejections(
            create_df(spark, DRIVER_LICENSES, licences), DRIVER_LICENSES, parents
        )
    ) == [
        (1, "bad", "dates"),
        (2, "duplicate", "one_current_license"),
        (3, "orphan", "driver_id"),
        (6, "duplicate", "license_id"),
    ]
