import pytest
from pyspark.sql import functions as F

from tests.builders import (
    collect_column,
    driver,
    create_df,
    licence,
    location,
    get_query_plan,
    ride,
    collect_rows,
    trip,
)
from tripmill import scratch
from tripmill.operators.constraints import ConstraintViolation
from tripmill.operators.gates import (
    BatchRejected,
    GeneratedIds,
    insert_all_or_nothing,
    insert_parents_with_children,
    drop_invalid_rows,
)
from tripmill.operators.rulebook import Default, Nullability, RuleRegistry
from tripmill.plans.operational.tables import DRIVER_LICENSES, DRIVERS, LOCATIONS, TRIPS
from tripmill.plans.rides.queries import PAYMENT_RULE
from tripmill.plans.rides.tables import RIDES
from tripmill.sources.table import Table


@pytest.fixture
def drivers(spark, root):
    """Create a drivers table seeded with driver 5, whose status violates a constraint."""
    table = Table.under(spark, root, DRIVERS)
    table.append(
        create_df(
            spark, DRIVERS, [driver(5, email="five@example.test", status="unheard of")]
        )
    )
    return table


@pytest.fixture
def licences(spark, root):
    return Table.under(spark, root, DRIVER_LICENSES)


@pytest.fixture
def staged(monkeypatch):
    """Record the columns and query plan of every DataFrame staged during the test."""
    calls, original_stage_at = [], scratch._stage_at

    def record_and_stage(df, path):
        calls.append((df.columns, get_query_plan(df)))
        return original_stage_at(df, path)

    monkeypatch.setattr(scratch, "_stage_at", record_and_stage)
    return calls


def test_valid_batch_can_reference_new_and_existing_rows(spark, drivers, licences):
    new_licences = create_df(
        spark, DRIVER_LICENSES, [licence(1, driver_id=1), licence(2, driver_id=5)]
    )
    new_drivers = create_df(
        spark, "driver_id bigint, name string", [(1, "Only A Name")]
    )
    insert_all_or_nothing({licences: new_licences, drivers: new_drivers})
    assert collect_rows(drivers.read(), "driver_id", "status") == [
        (1, "active"),
        (5, "unheard of"),
    ]
    assert licences.read().count() == 2


@pytest.mark.parametrize(
    ("new_driver", "new_licence", "rule"),
    [
        (driver(1), licence(1, 1, issued_date="2031-01-01"), "dates"),
        (driver(1), licence(1, 1, license_number=None), "not_null:license_number"),
        (driver(1), licence(1, 9), "foreign_key:driver_id"),
        (driver(5), licence(1, 5), "unique:driver_id"),
        (driver(1, email="five@example.test"), licence(1, 1), "unique:email"),
    ],
)
def test_single_invalid_row_rejects_entire_batch(
    spark, drivers, licences, new_driver, new_licence, rule
):
    batch = {
        drivers: create_df(spark, DRIVERS, [new_driver]),
        licences: create_df(spark, DRIVER_LICENSES, [new_licence]),
    }
    with pytest.raises(ConstraintViolation, match=f"breaks {rule}"):
        insert_all_or_nothing(batch)
    assert drivers.read().count() == 1
    assert not licences.exists()


def create_new_drivers(spark, drivers, licences, status_by_name):
    """Build a batch of drivers without IDs and one licence each, linked by using the name as `driver_ref`."""
    driver_rows = [(name, name, status) for name, status in status_by_name.items()]
    licence_rows = [
        (i, name, f"L-{name}", "2030-01-01") for i, name in enumerate(status_by_name)
    ]
    return {
        drivers: create_df(
            spark, "driver_ref string, name string, status string", driver_rows
        ),
        licences: create_df(
            spark,
            "license_id int, driver_ref string, license_number string, expiry_date date",
            licence_rows,
        ),
    }


def test_retry_completes_interrupted_batch_with_same_generated_ids(
    spark, drivers, licences, stopping_before
):
    batch = create_new_drivers(
        spark, drivers, licences, {"Ada": "active", "Bo": "active"}
    )
    with stopping_before("driver_licenses"):
        insert_all_or_nothing(batch)
    rows_before_retry = collect_rows(drivers.read())
    ids = insert_all_or_nothing(batch)

    assert (
        collect_rows(drivers.read()) == rows_before_retry
        and len(drivers.folders()) == 2
    )
    joined_df = (
        licences.read()
        .join(drivers.read(), "driver_id")
        .filter(F.col("driver_id") == ids.of(F.col("name")))
    )
    assert collect_rows(joined_df, "name", "license_number") == [
        ("Ada", "L-Ada"),
        ("Bo", "L-Bo"),
    ]


def test_reported_invalid_rows_can_be_dropped_with_their_children(
    spark, drivers, licences
):
    batch = create_new_drivers(
        spark, drivers, licences, {"Ada": "active", "Bo": "unheard of"}
    )
    with pytest.raises(BatchRejected) as exc_info:
        insert_all_or_nothing(batch)
    assert collect_rows(exc_info.value.offenders.drop("row_id")) == [
        ("drivers", "Bo", "rule", "status")
    ]
    valid_batch = drop_invalid_rows(batch, exc_info.value.offenders)
    assert [collect_column(df, "driver_ref") for df in valid_batch.values()] == [
        ["Ada"],
        ["Ada"],
    ]


def test_rows_with_new_keys_are_staged_once_without_anti_join(spark, drivers, staged):
    insert_all_or_nothing({drivers: create_df(spark, DRIVERS, [driver(1), driver(9)])})
    assert collect_column(drivers.read(), "driver_id") == [1, 5, 9]
    assert sum("name" in columns for columns, _ in staged) == 1
    assert not any("LeftAnti" in plan for _, plan in staged)


def test_reports_invalid_rows_with_new_keys_without_extra_scans(spark, drivers, staged):
    # The email addresses are synthetic.
    drivers.append(create_df(spark, DRIVERS, [driver(6, email="five@example.test")]))
    rows = [driver(1, email="five@example.test"), driver(2, name=None), driver(9)]
    with pytest.raises(BatchRejected) as exc_info:
        insert_all_or_nothing({drivers: create_df(spark, DRIVERS, rows)})
    assert collect_rows(exc_info.value.offenders) == [
        (1, "drivers", None, "duplicate", "unique:email"),
        (2, "drivers", None, "rule", "not_null:name"),
    ]
    # One scan for the row-level rules, plus two per unique constraint: the batch and the duplicate values.
    (plan,) = (plan for columns, plan in staged if "offence" in columns)
    assert plan.count(") Scan parquet") == 1 + 2 * len(DRIVERS.uniques)


def test_duplicate_key_rows_are_rejected_unless_identical_to_existing_row(
    spark, drivers
):
    drivers.append(
        create_df(spark, DRIVERS, [driver(1), driver(2), driver(4), driver(4)])
    )
    replayed = [driver(1), driver(1), driver(2)]
    changed = [driver(2, name="Other")]
    duplicates = [driver(3), driver(3), driver(6), driver(6, name=None)]
    with pytest.raises(BatchRejected) as exc_info:
        insert_all_or_nothing(
            {
                drivers: create_df(
                    spark, DRIVERS, [*replayed, *changed, *duplicates, driver(7)]
                )
            }
        )
    assert collect_rows(exc_info.value.offenders, "row_id", "rule") == [
        (2, "unique:driver_id"),
        (3, "unique:driver_id"),
        (3, "unique:driver_id"),
        (6, "not_null:name"),
        (6, "not_null:name"),
    ]
    insert_all_or_nothing({drivers: create_df(spark, DRIVERS, [*replayed, driver(7)])})
    assert collect_column(drivers.read(), "driver_id") == [1, 2, 4, 4, 5, 7]


def test_rows_with_null_key_and_no_ref_get_content_based_ids(spark, drivers):
    df = create_df(
        spark, DRIVERS, [driver(None, name="Ada"), driver(None, name="Bo"), driver(1)]
    )
    for _ in range(2):
        ids = insert_all_or_nothing({drivers: df})
        assert ids == GeneratedIds.of_batch([df])
        assert collect_rows(drivers.read().filter("driver_id != 5")) == collect_rows(
            ids.fill(DRIVERS, df)
        )


def test_empty_batch_writes_nothing(spark, drivers, licences):
    insert_all_or_nothing(
        {
            drivers: create_df(spark, DRIVERS, []),
            licences: create_df(spark, DRIVER_LICENSES, []),
        }
    )
    assert len(drivers.folders()) == 1 and not licences.exists()


def test_cast_failure_in_unvalidated_column_leaves_all_tables_unchanged(
    spark, root, drivers
):
    locations = Table.under(spark, root, LOCATIONS)
    malformed_df = create_df(spark, LOCATIONS, [location(1)]).withColumn(
        "latitude", F.concat("city_name", F.lit("?"))
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        insert_all_or_nothing(
            {drivers: create_df(spark, DRIVERS, [driver(1)]), locations: malformed_df}
        )
    assert len(drivers.folders()) == 1 and not locations.exists()


def test_defaults_are_materialized_before_validation(spark, drivers, staged):
    insert_all_or_nothing(
        {drivers: create_df(spark, DRIVERS, [driver(1)]).drop("joined_at")}
    )
    assert any("joined_at" in columns for columns, _ in staged)


def test_set_not_null_requires_no_existing_nulls_and_omitted_column_uses_default(
    spark, root
):
    rides = Table.under(spark, root, RIDES)
    rides.append(create_df(spark, RIDES, [ride(1, rating=None)]))
    with pytest.raises(
        ConstraintViolation, match="1 stored rides break not_null:rating"
    ):
        RuleRegistry(rides).alter(Default("rating", "3"), Nullability("rating", False))
    assert RuleRegistry(rides).rules() == []

    RuleRegistry(rides).alter(
        Default("payment_method", "'card'"), Nullability("payment_method", False)
    )
    null_payment_df = create_df(spark, RIDES, [ride(2, payment_method=None)])
    with pytest.raises(ConstraintViolation, match="not_null:payment_method"):
        insert_all_or_nothing({rides: null_payment_df})
    insert_all_or_nothing({rides: null_payment_df.drop("payment_method")})
    assert collect_rows(rides.read(), "ride_id", "payment_method") == [
        (1, "cash"),
        (2, "card"),
    ]


def test_rule_is_not_added_if_existing_row_violates_it(spark, root):
    rides = Table.under(spark, root, RIDES)
    rides.append(
        create_df(
            spark, RIDES, [ride(1, payment_method="Cash"), ride(2, payment_method=None)]
        )
    )
    assert not RuleRegistry(rides).adopt(PAYMENT_RULE)
    assert collect_column(RuleRegistry(rides).blockers(PAYMENT_RULE), "ride_id") == [1]
    assert RuleRegistry(rides).rules() == []


def test_added_rule_is_enforced_on_subsequent_inserts(spark, root):
    rides = Table.under(spark, root, RIDES)
    rides.append(create_df(spark, RIDES, [ride(1)]))
    assert RuleRegistry(rides).adopt(PAYMENT_RULE)
    with pytest.raises(ConstraintViolation, match="breaks payment_method"):
        insert_all_or_nothing(
            {
                rides: create_df(
                    spark, RIDES, [ride(2), ride(3, payment_method="barter")]
                )
            }
        )
    assert rides.read().count() == 1


def test_retry_completes_insert_interrupted_between_parents_and_children(
    spark, root, stopping_before
):
    driver_table = Table.under(spark, root, DRIVERS)
    trip_table = Table.under(spark, root, TRIPS)
    drivers = create_df(
        spark,
        DRIVERS,
        [driver(1), driver(2), driver(3), driver(4, status="unheard of")],
    )
    trips = [
        trip(1),
        trip(2, driver_id=2),
        trip(3, driver_id=2, driver_rating="9.9"),
        trip(4, driver_id=4),
    ]
    insert_args = (driver_table, drivers, trip_table, create_df(spark, TRIPS, trips))

    with stopping_before("trips"):
        insert_parents_with_children(*insert_args)
    result_df = insert_parents_with_children(*insert_args)

    assert collect_rows(result_df) == [
        (1, 1, 0, True),
        (2, 2, 1, False),
        (3, 0, 0, True),
        (4, 1, 0, False),
    ]
    assert collect_column(driver_table.read(), "driver_id") == [1, 3]
    assert collect_column(trip_table.read(), "trip_id") == [1]
