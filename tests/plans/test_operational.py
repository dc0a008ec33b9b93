"""Tests for the validated load, registered views and clustered trip lookups."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import builders as build
from tests.builders import (
    collect_column,
    create_df,
    create_dfs,
    get_query_plan,
    collect_rows,
)
from tripmill.operators.changes import delete_where
from tripmill.operators.constraints import ConstraintViolation
from tripmill.plans.operational import tables
from tripmill.plans.operational.handovers import VehicleHistory
from tripmill.plans.operational.load import (
    validate_and_load,
    register_in_catalog,
    quarantine_spec,
)
from tripmill.plans.operational.lookup import ClusteredTrips
from tripmill.plans.operational.views import PROMO_USAGE
from tripmill.sources import catalog
from tripmill.sources.dataset import export_path, read_table
from tripmill.sources.table import Table


@pytest.fixture
def source(spark):
    """Return source tables in which driver 2 and vehicle 2 violate a constraint.

    Each is referenced by a trip, and the driver's trip has a cancellation.
    """
    vehicles = [
        {
            "vehicle_id": vehicle_id,
            "plate_number": f"P{vehicle_id}",
            "year": 1982 - vehicle_id,
            "is_active": True,
        }
        for vehicle_id in (1, 2)
    ]
    rows_by_table = {
        tables.LOCATIONS: [build.location(1)],
        tables.PROMO_CODES: [build.promo_code(1)],
        tables.DRIVERS: [build.driver(1), build.driver(2, status="Active")],
        tables.PASSENGERS: [build.passenger(1), build.passenger(None)],
        tables.VEHICLES: vehicles,
        tables.TRIPS: [
            build.trip(1, vehicle_id=1),
            build.trip(2, driver_id=2),
            build.trip(3, vehicle_id=2),
        ],
        tables.TRIP_CANCELLATIONS: [build.cancellation(2)],
    }
    return create_dfs(
        spark, dict.fromkeys(tables.OPERATIONAL_TABLES, []) | rows_by_table
    )


def test_rejections_cascade_through_foreign_keys_and_load_is_idempotent(
    spark, source, root
):
    reports = [
        collect_rows(validate_and_load(spark, source, root, database="operations"))
        for _ in range(2)
    ]
    assert reports[0] == reports[1]
    assert ("trips", 3, 0, 0, 2, 1) in reports[0]

    def collect_quarantined(spec):
        return collect_rows(
            read_table(spark, root, quarantine_spec(spec)), spec.key, "kind", "reason"
        )

    assert collect_quarantined(tables.DRIVERS) == [(2, "bad", "status")]
    assert collect_quarantined(tables.PASSENGERS) == [
        (None, "bad", "not_null:passenger_id")
    ]
    assert collect_quarantined(tables.TRIPS) == [
        (2, "orphan", "driver_id"),
        (3, "orphan", "vehicle_id"),
    ]
    assert collect_quarantined(tables.TRIP_CANCELLATIONS) == [(2, "orphan", "trip_id")]

    assert collect_rows(
        spark.table("operations.trip_details"), "trip_id", "fare_amount"
    ) == [(1, 10)]
    assert collect_column(spark.table("operations.promo_usage"), "times_used") == [0]
    catalog.append_by_name(
        "operations.trips",
        create_df(spark, tables.TRIPS, [build.trip(4, promo_code_id=1)]),
    )
    assert collect_column(spark.table("operations.promo_usage"), "times_used") == [1]


def create_promo_trips_df(spark, *trip_ids):
    return create_df(
        spark,
        tables.TRIPS,
        [build.trip(trip_id, promo_code_id=1) for trip_id in trip_ids],
    )


def test_temporary_and_catalog_views_reflect_table_writes(spark, root):
    trips_table = Table.under(spark, root, tables.TRIPS)
    trips_table.append(create_promo_trips_df(spark, 1))
    Table.under(spark, root, tables.PROMO_CODES).append(
        create_df(spark, tables.PROMO_CODES, [build.promo_code(1)])
    )
    PROMO_USAGE.create_temporary(spark, root)
    register_in_catalog(spark, "followers", root, PROMO_USAGE.tables)

    def get_usage_counts():
        return [
            spark.table(view).first().times_used
            for view in ("promo_usage", "followers.promo_usage")
        ]

    assert get_usage_counts() == [1, 1]
    Table.under(spark, f"file:{root}/", tables.TRIPS).append(
        create_promo_trips_df(spark, 2, 3)
    )
    assert get_usage_counts() == [3, 3]
    delete_where(trips_table, F.col("trip_id") == 1)
    assert get_usage_counts() == [2, 2]


def test_view_over_exports_picks_up_new_files(spark, tmp_path):
    data_dir = build.write_dataset(
        spark, tmp_path, {tables.PROMO_CODES: [build.promo_code(1)], tables.TRIPS: []}
    )
    PROMO_USAGE.create_temporary(spark, data_dir)
    assert collect_column(spark.table("promo_usage"), "times_used") == [0]
    create_promo_trips_df(spark, 1).write.mode("append").parquet(
        export_path(data_dir, tables.TRIPS)
    )
    assert collect_column(spark.table("promo_usage"), "times_used") == [1]


def test_vehicle_history_handles_out_of_order_assignments_and_retries(
    spark, root, stopping_before
):
    def create_assignment(assignment_id, start_month, end_month=None, vehicle_id=7):
        start, end = (
            month and f"2025-0{month}-01 00:00:00" for month in (start_month, end_month)
        )
        return build.assignment(
            assignment_id, vehicle_id, 1, assigned_at=start, unassigned_at=end
        )

    history = VehicleHistory(spark, root)
    history.apply(
        create_df(
            spark,
            tables.VEHICLE_ASSIGNMENTS,
            [
                create_assignment(5, 3, 4),
                create_assignment(6, 6),
                create_assignment(9, 1, vehicle_id=8),
            ],
        )
    )
    late_df = create_df(
        spark,
        tables.VEHICLE_ASSIGNMENTS,
        [
            create_assignment(1, 1, 2),
            create_assignment(2, 3, 3),
            create_assignment(3, 3),
            create_assignment(7, 8, 9),
        ],
    )
    with stopping_before("set_aside_assignments"):
        history.apply(late_df)
    for _ in range(2):
        history.apply(late_df)

    periods = collect_rows(
        history.periods(), "assignment_id", F.month("unassigned_at"), "was_cut"
    )
    assert periods == [
        (1, 2, False),
        (3, 6, True),
        (6, 8, True),
        (7, 9, False),
        (9, None, False),
    ]
    assert collect_rows(history.set_aside.read(), "assignment_id", "reason") == [
        (2, "reversed"),
        (5, "same_start"),
    ]
    assert len(history.table.folders()) == 2


def test_strict_load_writes_nothing_when_only_last_table_is_invalid(
    spark, source, root
):
    for spec in source.keys() - {tables.TRIP_CANCELLATIONS}:
        source[spec] = source[spec].filter(f"{spec.key} = 1")
    with pytest.raises(ConstraintViolation, match="trip_cancellations row 2 is orphan"):
        validate_and_load(spark, source, root, strict=True)
    assert not Path(root).exists()


@pytest.mark.usefixtures("many_partitions")
def test_clustering_enables_partition_pruning_and_data_skipping(
    spark, sample_data, root
):
    trips_df = read_table(spark, sample_data, tables.TRIPS)
    ClusteredTrips.write(trips_df, root)
    clustered = ClusteredTrips.open(spark, root)

    result_df = clustered.find(driver_id=3, status="completed")
    assert collect_rows(result_df) == collect_rows(
        trips_df.filter("driver_id = 3 AND status = 'completed'")
    )
    assert "PartitionFilters: [isnotnull(status_group" in get_query_plan(
        result_df
    ) and "EqualTo(driver_id,3)" in get_query_plan(result_df)
    file_stats = collect_rows(
        clustered.rows.groupBy(F.input_file_name()).agg(
            F.min("driver_id"), F.max("driver_id")
        )
    )
    assert 2 * sum(min_id <= 100 <= max_id for _, min_id, max_id in file_stats) < len(
        file_stats
    )


def test_lookup_prunes_files_by_driver_id_range(spark, sample_data, root):
    trips_df = read_table(spark, sample_data, tables.TRIPS)
    clustered = ClusteredTrips.write(trips_df, root)
    expected = collect_rows(trips_df.filter("driver_id = 3"))
    assert (
        collect_rows(ClusteredTrips(clustered.rows, files=[]).find(driver_id=3))
        == expected
    )

    pruned_files = {
        file_name
        for file_name, min_id, max_id in clustered.files
        if not min_id <= 3 <= max_id
    }
    for path in (
        path for path in Path(root).rglob("*.parquet") if path.name in pruned_files
    ):
        path.write_text("corrupted for the test")
    assert pruned_files and collect_rows(clustered.find(driver_id=3)) == expected


def test_lookup_prevents_sql_injection(spark, root):
    clustered = ClusteredTrips.write(
        create_df(spark, tables.TRIPS, [build.trip(1), build.trip(2, status="it's")]),
        root,
    )
    assert collect_column(clustered.find(status="it's"), "trip_id") == [2]
    assert clustered.find(status="x' OR '1'='1").count() == 0
    for invalid_id in ("1 OR 1=1", 1.0, True):
        with pytest.raises(TypeError):
            clustered.find(driver_id=invalid_id)
