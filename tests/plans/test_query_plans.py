"""Check the standard queries' plans for predicate pushdown, column pruning and unnecessary scans or shuffled data."""

import re

import pytest

from tests.builders import get_query_plan
from tripmill.plans.analytics import queries as analytics
from tripmill.plans.movies import queries as movies
from tripmill.plans.operational import queries as operational
from tripmill.plans.rides import queries as rides
from tripmill.plans.warehouse import queries as warehouse


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (rides.route_rides, "EqualTo(pickup_city,Velmorath)"),
        (
            rides.rides_completed_after,
            "GreaterThanOrEqual(completed_at,2024-06-02T00:00)",
        ),
        (analytics.completed_trip_log, "EqualTo(status,completed)"),
        (analytics.recent_trip_activity, "GreaterThanOrEqual(requested_at,"),
        (
            warehouse.star_measure_summary,
            "GreaterThanOrEqual(requested_at,2023-01-01T00:00)",
        ),
        (movies.rating_by_decade, "EqualTo(request_kind,title)"),
    ],
)
def test_filters_are_pushed_down(spark, sample_data, query, condition):
    assert any(
        condition in line
        for line in re.findall(
            "PushedFilters: .*", get_query_plan(query(spark, sample_data))
        )
    )


@pytest.mark.parametrize(
    ("query", "schema"),
    [
        (rides.revenue_by_city, "pickup_city:string,fare_amount:decimal(10,2)"),
        (analytics.idle_drivers, "driver_id:bigint"),
        (operational.high_cancellation_drivers, "driver_id:bigint,status:string"),
        (warehouse.dim_time_demand, "requested_at:timestamp_ntz"),
    ],
)
def test_scans_prune_unused_columns(spark, sample_data, query, schema):
    assert f"ReadSchema: struct<{schema}>" in get_query_plan(query(spark, sample_data))


@pytest.mark.parametrize(
    "query",
    [
        analytics.trip_time_buckets,
        analytics.approx_active_people,
        operational.foreign_key_orphans,
        warehouse.star_measure_summary,
    ],
)
def test_trips_are_scanned_once(spark, sample_data, query):
    scan_schemas = re.findall(
        r"/trips\.parquet\]\n(?:.+\n)?ReadSchema: (.*)",
        get_query_plan(query(spark, sample_data)),
    )
    assert (
        len([schema for schema in scan_schemas if schema != "struct<trip_id:bigint>"])
        == 1
    )


def test_response_body_is_parsed_once_and_unused_text_is_not_shuffled(
    spark, awkward_data
):
    plan = get_query_plan(movies.director_box_office(spark, awkward_data))
    assert plan.count("from_json(") == 1
    shuffle_inputs = " ".join(re.findall(r"\) Exchange\n(.*)", plan))
    assert "director_name" in shuffle_inputs and not re.search(
        "body|answer|plot", shuffle_inputs
    )
