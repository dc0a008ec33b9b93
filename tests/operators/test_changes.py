import pytest
from pyspark.sql import functions as F

from tests.builders import (
    collect_column,
    driver,
    create_df,
    licence,
    ride,
    collect_rows,
)
from tripmill.operators.changes import (
    Update,
    delete_where,
    create_snapshot,
    update_matching,
    update_rows,
    upsert,
)
from tripmill.operators.constraints import ConstraintViolation
from tripmill.operators.ordering import paginate
from tripmill.operators.rulebook import RuleRegistry
from tripmill.plans.operational.tables import DRIVER_LICENSES, DRIVERS
from tripmill.plans.rides.tables import RIDES
from tripmill.schema import Check, Field, TableSpec

PAIRS = TableSpec(
    "pairs",
    (
        Field("id", "int"),
        Field("a", "int", nullable=True),
        Field("b", "int", nullable=True),
    ),
)
ROWS = [(1, 10, 11), (2, 20, 21), (3, None, 31)]


@pytest.fixture
def table(spark):
    return create_snapshot(create_df(spark, PAIRS, ROWS), PAIRS)


def test_update_uses_original_values_and_skips_null_conditions(table):
    assert update_rows(
        table, Update(F.col("a") < 15, {"a": F.col("b"), "b": F.col("a")})
    ) == [1]
    assert collect_rows(table.read()) == [(1, 11, 10), (2, 20, 21), (3, None, 31)]


def test_updates_are_applied_sequentially(table):
    first = Update(F.col("a") == 10, {"a": F.lit(20)})
    second = Update(F.col("a") == 20, {"b": F.lit(0)})
    assert update_rows(table, first, second) == [1, 2]
    assert collect_rows(table.read()) == [(1, 20, 0), (2, 20, 0), (3, None, 31)]


def test_duplicate_and_unmatched_keys_cause_no_extra_updates(spark, table):
    assert (
        update_matching(
            table,
            create_df(spark, "id int", [(2,), (2,), (9,), (None,)]),
            {"a": F.lit(0)},
        )
        == 1
    )
    assert collect_rows(table.read()) == [(1, 10, 11), (2, 0, 21), (3, None, 31)]


def test_backfills_new_column_for_one_page(table):
    extended_table = create_snapshot(
        table.read(), PAIRS.with_fields(Field("type_id", "int", nullable=True))
    )
    update_matching(
        extended_table,
        paginate(extended_table.read(), ["id"], size=1, offset=1).select("id"),
        {"type_id": F.lit(7)},
    )
    assert collect_rows(extended_table.read(), "id", "type_id") == [
        (1, None),
        (2, 7),
        (3, None),
    ]
    assert collect_rows(table.read()) == ROWS


def test_delete_keeps_rows_where_condition_is_null(table):
    assert delete_where(table, F.col("a") < 15) == 1
    assert collect_rows(table.read()) == ROWS[1:]


def test_skips_write_when_no_rows_match(table):
    folders = table.folders()
    assert delete_where(table, F.col("a") < 0) == 0
    assert update_rows(table, Update(F.col("a") < 0, {"a": F.lit(0)})) == [0]
    assert table.folders() == folders


def test_upsert_replaces_all_rows_with_matching_key(spark, table):
    upsert(
        table,
        create_df(spark, PAIRS, [(4, None, 41), (5, None, 51), (6, 60, 61)]),
        ["a"],
    )
    assert collect_rows(table.read(), "id") == [(1,), (2,), (4,), (5,), (6,)]


@pytest.fixture(scope="module")
def rides(spark):
    table = create_snapshot(create_df(spark, RIDES, [ride(1), ride(2), ride(3)]), RIDES)
    RuleRegistry(table).alter(Check("cash_only", "payment_method = 'cash'"))
    return table


@pytest.mark.parametrize(
    ("column", "value", "rule"),
    [
        ("rating", 9.9, "rating"),
        ("rating", 10, "type:rating"),
        ("driver_name", None, "not_null:driver_name"),
        ("pickup_city", "x" * 101, "length:pickup_city"),
        ("ride_id", 1, "unique:ride_id"),
        ("payment_method", "barter", "cash_only"),
    ],
)
def test_invalid_update_reports_violated_constraint_and_leaves_table_unchanged(
    rides, column, value, rule
):
    folders = rides.folders()
    with pytest.raises(
        ConstraintViolation, match=f"2 updated rows of rides would break {rule}$"
    ):
        update_rows(rides, Update(F.col("ride_id") > 1, {column: F.lit(value)}))
    assert rides.folders() == folders


def test_existing_violation_in_other_column_blocks_update_unless_allowed(spark):
    table = create_snapshot(create_df(spark, RIDES, [ride(1, fare_amount="-1")]), RIDES)
    rating_update = Update(F.lit(True), {"rating": F.lit(3)})
    with pytest.raises(ConstraintViolation, match="fare_amount"):
        update_rows(table, rating_update)
    assert update_rows(table, rating_update, keep_old_faults=True) == [1]


def test_update_enforces_foreign_key_constraint(spark, root):
    create_snapshot(
        create_df(spark, DRIVERS, [driver(1), driver(2)]), DRIVERS, f"{root}/drivers"
    )
    licences = create_snapshot(
        create_df(spark, DRIVER_LICENSES, [licence(1, 1)]),
        DRIVER_LICENSES,
        f"{root}/driver_licenses",
    )
    with pytest.raises(ConstraintViolation, match="foreign_key:driver_id"):
        update_rows(licences, Update(F.lit(True), {"driver_id": F.lit(9)}))
    update_rows(licences, Update(F.lit(True), {"driver_id": F.lit(2)}))
    assert collect_column(licences.read(), "driver_id") == [2]
