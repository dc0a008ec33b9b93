import pytest
from pyspark.sql import functions as F

from tests.builders import (
    collect_column,
    driver,
    create_df,
    create_dfs,
    licence,
    payment_method,
    collect_rows,
    trip,
)
from tripmill.operators.referential import delete_parents
from tripmill.plans.operational.tables import (
    DRIVER_LICENSES,
    DRIVERS,
    PAYMENT_METHODS,
    TRIPS,
)
from tripmill.schema import Field, ForeignKey, TableSpec


def test_restricted_delete_keeps_children_and_unrestricted_delete_cascades(spark, root):
    database = {
        DRIVERS: [driver(1), driver(2), driver(3)],
        TRIPS: [trip(1), trip(2)],
        DRIVER_LICENSES: [
            licence(10, 1),
            licence(20, 2),
            licence(30, 3),
            licence(90, 9),
        ],
    }
    deletion = delete_parents(
        create_dfs(spark, database), DRIVERS, F.col("driver_id") < 3
    )
    assert collect_rows(deletion.effects) == [
        ("driver_licenses", 20, 2, "cascaded", 0),
        ("drivers", 1, 1, "refused", 2),
        ("drivers", 2, 2, "deleted", 0),
    ]
    stored_dfs = deletion.store(root)
    assert {spec: collect_column(df, spec.key) for spec, df in stored_dfs.items()} == {
        DRIVERS: [1, 3],
        DRIVER_LICENSES: [10, 30, 90],
    }


def test_on_delete_set_null_changes_only_foreign_key_column(spark, root):
    database = {
        PAYMENT_METHODS: [payment_method(1), payment_method(2, is_active=False)],
        TRIPS: [trip(id, payment_method_id=id) for id in (1, 2, 3)],
    }
    stored_dfs = delete_parents(
        create_dfs(spark, database), PAYMENT_METHODS, ~F.col("is_active")
    ).store(root)
    expected = [trip(1, payment_method_id=1), trip(2), trip(3, payment_method_id=3)]
    assert collect_rows(stored_dfs[TRIPS]) == collect_rows(
        create_df(spark, TRIPS, expected)
    )


def test_rejects_cascade_that_would_orphan_grandchildren(spark):
    renewals = TableSpec(
        "renewals",
        (Field("license_id", "bigint"),),
        foreign_keys=(ForeignKey("license_id", DRIVER_LICENSES),),
    )
    with pytest.raises(ValueError, match="children of its own"):
        delete_parents(
            create_dfs(spark, {DRIVERS: [], DRIVER_LICENSES: [], renewals: []}),
            DRIVERS,
            F.lit(True),
        )
