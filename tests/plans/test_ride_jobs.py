"""Tests for merges, schema evolution, normalization and reporting on the denormalized rides table."""

import logging
from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    collect_column,
    feed_line,
    create_df,
    ride,
    ride_line,
    collect_rows,
)
from tripmill.operators.rulebook import RuleRegistry
from tripmill.plans.rides.evolution import WIDENED_FARE_FIELD, RidesCatalogTable
from tripmill.plans.rides.feed import merge_ratings
from tripmill.plans.rides.queries import PAYMENT_RULE
from tripmill.plans.rides.summary import publish_report
from tripmill.plans.rides.tables import RIDE_FILE_LINES, RIDES, SOURCED_RIDES
from tripmill.sources.table import Table


def test_merge_updates_only_ratings_and_is_idempotent(spark, root):
    table = Table.under(spark, root, SOURCED_RIDES)
    table.append(
        create_df(spark, SOURCED_RIDES, [ride(1, rating=None, source_file="old.csv")])
    )
    lines = [
        feed_line(1, ride_line(1, rating=4, fare_amount=1), day=2),
        feed_line(2, ride_line(1, rating=None), day=3),
        feed_line(3, ride_line(1, rating=2), day=1),
        feed_line(4, ride_line(2, rating=None, fare_amount=7), day=1),
        feed_line(5, ride_line(2, rating=5, fare_amount=8), day=2),
    ]
    for _ in range(2):
        merge_ratings(table, create_df(spark, RIDE_FILE_LINES, lines))
        assert collect_rows(
            table.read(), "ride_id", "rating", "fare_amount", "source_file"
        ) == [
            (1, 4, 100, "old.csv"),
            (2, 5, 7, "rides_20260701.csv"),
        ]


def test_merge_skips_lines_that_violate_registered_constraint(spark, root):
    table = Table.under(spark, root, RIDES)
    RuleRegistry(table).adopt(PAYMENT_RULE)
    lines = [
        feed_line(1, ride_line(1)),
        feed_line(2, ride_line(2, payment_method="barter")),
    ]
    assert collect_column(
        merge_ratings(table, create_df(spark, RIDE_FILE_LINES, lines)), "ride_id"
    ) == [1]


def test_schema_upgrade_is_idempotent_and_widens_fare_column(spark, root):
    table = RidesCatalogTable(spark, "upgraded_rides")
    table.create(root)
    table.append(create_df(spark, RIDES, [ride(1)]))
    table.upgrade()
    table.upgrade()
    table.append(
        create_df(
            spark,
            RIDES.with_fields(WIDENED_FARE_FIELD),
            [ride(2, fare_amount="5000000000")],
        )
    )
    assert collect_rows(table.read(), "fare_amount", "requested_date") == [
        (100, None),
        (5_000_000_000, date(2026, 7, 1)),
    ]


def test_report_is_written_as_text_and_logs_row_counts(spark, root, caplog):
    rides = [
        ride(1),
        ride(2, fare_amount="1200.01"),
        ride(3, pickup_city="Eastport", ride_status="no_show"),
    ]
    with caplog.at_level(logging.INFO, "tripmill"):
        publish_report(create_df(spark, RIDES, rides), root, loyalty_threshold=1)
    report_text = "".join(
        part_file.read_text()
        for part_file in sorted(Path(root).glob("ride_report/*/part-*"))
    )
    assert report_text.splitlines() == [
        "== Revenue by pickup city ==",
        "Northport       | rides:    2 | revenue: NPR 1,300.01 | avg fare: NPR 650.01",
        "Eastport        | rides:    1 | revenue: NPR 100.00 | avg fare: NPR 100.00",
        "== Drivers due a loyalty bonus ==",
        "Asha Vel                  | completed rides:    2",
        "== Outcomes by status ==",
        "completed                 | rides:    2 | avg distance: 5.00 km",
        "no_show                   | rides:    1 | avg distance: 5.00 km",
    ]
    assert "Revenue by pickup city: 2 rows" in caplog.text


def test_report_failure_is_logged_and_reraised(spark, root, caplog):
    with pytest.raises(Exception, match="fare_amount"):
        publish_report(create_df(spark, RIDES, []).drop("fare_amount"), root)
    assert "the ride report failed" in caplog.text
