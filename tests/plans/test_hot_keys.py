"""Check that adaptive query execution (AQE) splits skewed partitions when neither join side can be broadcast.

Skew join optimization depends on the shape of the query plan, so a seemingly harmless change can disable it.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import builders as build
from tests.builders import get_query_plan
from tripmill.operators.joins import with_group_aggregates
from tripmill.plans.analytics import drivers, histories
from tripmill.plans.analytics.trips import build_completed_trip_log
from tripmill.plans.operational import audits, integrity
from tripmill.plans.operational import tables as t
from tripmill.plans.warehouse.dimensions import preview_dimensions
from tripmill.plans.warehouse.facts import build_trip_facts

JOINS = {
    "trip log": lambda db: build_completed_trip_log(
        db[t.TRIPS], db[t.DRIVERS], db[t.PASSENGERS], db[t.LOCATIONS]
    ),
    "fare shares": lambda db: histories.compute_fare_shares(db[t.TRIPS], db[t.DRIVERS]),
    "running earnings": lambda db: histories.compute_running_earnings(
        db[t.TRIPS], db[t.DRIVERS]
    ),
    "licence lookup": lambda db: audits.join_current_license(
        db[t.TRIPS], db[t.DRIVER_LICENSES]
    ),
    "left join": lambda db: drivers.with_valid_licenses(
        db[t.DRIVERS], db[t.DRIVER_LICENSES], date(2026, 7, 1)
    ),
    "full join": lambda db: drivers.with_open_assignments(
        db[t.DRIVERS], db[t.VEHICLE_ASSIGNMENTS]
    ),
    "group figures": lambda db: with_group_aggregates(
        db[t.TRIPS], ["driver_id"], {"trips": F.count("*")}
    ),
    "orphans": integrity.missing_parents,
    "facts": lambda db: build_trip_facts(db[t.TRIPS], preview_dimensions(db)),
}


@pytest.fixture
def database(spark, configure):
    """Return skewed tables where driver 3 has a third of the child rows, and scale Spark's size thresholds to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )

    def create_table_df(spec, template_row):
        columns = {
            field.name: F.lit(template_row.get(field.name)).cast(field.type)
            for field in spec.fields
        }
        if "driver_id" in columns:
            columns["driver_id"] = F.expr("if(pmod(id, 3) = 0, 3, id)")
        return (
            spark.range(12_000, numPartitions=4)
            .withColumns(columns | {spec.key: F.col("id")})
            .drop("id")
        )

    template_rows = {
        t.TRIPS: build.trip(1),
        t.DRIVERS: build.driver(1),
        t.PASSENGERS: build.passenger(1),
        t.LOCATIONS: build.location(1),
        t.PAYMENT_METHODS: build.payment_method(1),
        t.PROMO_CODES: build.promo_code(1),
        t.DRIVER_LICENSES: build.licence(1, 1),
        t.VEHICLE_ASSIGNMENTS: build.assignment(1, 1, 1),
    }
    return {
        spec: create_table_df(spec, template_row)
        for spec, template_row in template_rows.items()
    }


@pytest.mark.parametrize("join", JOINS.values(), ids=JOINS)
def test_all_driver_id_joins_use_skew_optimization(database, join):
    result_df = join(database)
    result_df.collect()
    join_nodes = [
        node
        for node in get_query_plan(result_df).split("\n\n")
        if ") SortMergeJoin" in node and "[codegen id" in node
    ]
    driver_joins = [
        node
        for node in join_nodes
        if "driver_id" in node.partition("Left keys")[2].splitlines()[0]
    ]
    assert driver_joins and all("skew=true" in node for node in driver_joins)
