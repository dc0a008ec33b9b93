"""Tests for ingesting CSV files from an on-disk drop folder. The corrupt lines are synthetic."""

from datetime import date

import pytest

from tests.builders import (
    RIDES_HEADER,
    collect_column,
    create_df,
    ride,
    ride_line,
    collect_rows,
)
from tripmill.operators.constraints import ConstraintViolation
from tripmill.operators.rulebook import RuleRegistry
from tripmill.plans.rides.ingest import DailyIngest, reload_rides
from tripmill.plans.rides.tables import RIDES
from tripmill.schema import Check
from tripmill.scratch import stage
from tripmill.sources.drop_folder import DropFolder

LEDGER_COLUMNS = ("filename", "status", "data_lines", "invalid_lines", "row_count")


@pytest.fixture
def folder(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    return DropFolder(spark, str(tmp_path / "drop"))


@pytest.fixture
def deliver(tmp_path, folder):
    def write_csv(day, *lines, suffix=""):
        file_name = f"rides_202607{day:02d}.csv{suffix}"
        (tmp_path / "drop" / file_name).write_text(
            "\n".join([RIDES_HEADER, *lines]) + "\n"
        )
        return file_name

    return write_csv


@pytest.fixture
def ingest(spark, root):
    """Return a daily ingest job whose rides table is seeded with ride 100."""
    job = DailyIngest.under(spark, root)
    job.rides.append(create_df(spark, RIDES, [ride(100)]))
    return job


def test_reload_overwrites_table_and_loads_or_quarantines_every_line(
    ingest, folder, deliver, root
):
    second_file = deliver(
        2, ride_line(1, payment_method="later file"), ride_line(2), "half a line"
    )
    first_file = deliver(
        1,
        ride_line(1, fare_amount=-1),
        ride_line(1),
        ride_line(1, payment_method="later line"),
    )
    deliver(3, ride_line(3), suffix=".tmp")

    assert reload_rides(folder, root) == (2, 4)
    assert collect_rows(
        ingest.rides.read(), "ride_id", "payment_method", "source_file"
    ) == [
        (1, "cash", first_file),
        (2, "cash", second_file),
    ]
    assert collect_rows(ingest.quarantine.read(), "file_name", "reason") == [
        (first_file, "fare_amount:check"),
        (first_file, "ride_id:repeated"),
        (second_file, "*:shape"),
        (second_file, "ride_id:repeated"),
    ]


def test_duplicates_are_quarantined_verbatim_without_staging_canonical_line_text(
    ingest, folder, deliver, root, monkeypatch
):
    canonical_line = (
        "1,Ann,Bob,Here,There,5.50,2.00,cancelled,2026-03-08 02:30:00,,,cash"
    )
    noncanonical_lines = [
        canonical_line.replace("Ann", '"Ann"'),
        canonical_line.replace("5.50", "05.5"),
        canonical_line.replace(":00,", ":00.000,"),
    ]
    staged_lines = []

    def spy_stage(df):
        staged_df = stage(df)
        if "line" in staged_df.columns:
            staged_lines.extend(collect_column(staged_df.dropna(subset="line"), "line"))
        return staged_df

    monkeypatch.setattr("tripmill.plans.rides.ingest.stage", spy_stage)
    deliver(1, canonical_line, canonical_line, *noncanonical_lines)
    assert reload_rides(folder, root) == (1, 4)
    assert sorted(collect_column(ingest.quarantine.read(), "line")) == sorted(
        [canonical_line, *noncanonical_lines]
    )
    assert sorted(staged_lines) == sorted(noncanonical_lines)


def test_daily_ingest_resumes_from_reload_ledger(ingest, folder, deliver, root):
    mixed_file = deliver(1, ride_line(1), ride_line(2), ride_line(2), "half a line")
    header_only_file = deliver(2)
    reload_rides(folder, root)
    new_file = deliver(3, ride_line(3))
    assert ingest.run(folder) == [new_file]
    assert collect_rows(ingest.ledger.read(), *LEDGER_COLUMNS) == [
        (mixed_file, "loaded", 4, 1, 2),
        (header_only_file, "loaded", 0, 0, 0),
        (new_file, "loaded", 1, 0, 1),
    ]


def test_strict_reload_with_invalid_line_preserves_existing_data(
    ingest, folder, deliver, root
):
    file_name = deliver(1, ride_line(1), ride_line(2, rating=9))
    with pytest.raises(
        ConstraintViolation, match=f"{file_name} has a bad line: rating:check"
    ):
        reload_rides(folder, root, strict=True)
    assert collect_column(ingest.rides.read(), "ride_id") == [100]


def test_each_file_is_ingested_once_and_atomically(ingest, folder, deliver, tmp_path):
    valid_file = deliver(
        2,
        ride_line(1),
        ride_line(1, payment_method="resent"),
        ride_line(100, payment_method="resent"),
    )
    invalid_file = deliver(3, ride_line(2), ride_line(3, fare_amount="much"))
    header_only_file = deliver(4)
    (tmp_path / "drop" / "rides_20260799.csv").touch()
    ingest.run(folder)
    late_file = deliver(1, ride_line(1, payment_method="resent"), ride_line(2))

    assert ingest.run(folder) == [late_file]
    assert ingest.run(folder) == []
    assert collect_rows(
        ingest.rides.read(), "ride_id", "payment_method", "source_file"
    ) == [
        (1, "cash", valid_file),
        (2, "cash", late_file),
        (100, "cash", None),
    ]
    assert collect_rows(
        ingest.ledger.read(), *LEDGER_COLUMNS, "batch_date", "reason"
    ) == [
        (late_file, "loaded", 2, 0, 1, date(2026, 7, 1), None),
        (valid_file, "loaded", 3, 0, 1, date(2026, 7, 2), None),
        (invalid_file, "rejected", 2, 1, 0, date(2026, 7, 3), "fare_amount:type"),
        (header_only_file, "loaded", 0, 0, 0, date(2026, 7, 4), None),
        ("rides_20260799.csv", "loaded", 0, 0, 0, None, None),
    ]


@pytest.mark.parametrize("table_name", ["rides", "quarantined_lines", "file_ledger"])
def test_retry_completes_interrupted_run(
    spark, ingest, folder, deliver, root, stopping_before, table_name
):
    valid_file = deliver(1, ride_line(1), ride_line(2))
    invalid_file = deliver(2, "half a line")
    with stopping_before(table_name):
        ingest.run(folder)
    assert not ingest.ledger.exists()

    DailyIngest.under(spark, root).run(folder)
    assert collect_column(ingest.rides.read(), "ride_id") == [1, 2, 100]
    assert collect_column(ingest.quarantine.read(), "line") == ["half a line"]
    assert collect_rows(ingest.ledger.read(), *LEDGER_COLUMNS) == [
        (valid_file, "loaded", 2, 0, 2),
        (invalid_file, "rejected", 1, 1, 0),
    ]


def test_rejected_file_loads_after_constraint_is_relaxed(ingest, folder, deliver):
    file_name = deliver(1, ride_line(1, ride_status="pending"))
    ingest.run(folder)
    assert RuleRegistry(ingest.rides).adopt(
        Check("ride_status", "ride_status IN ('completed', 'pending')")
    )

    assert ingest.forget_rejected(file_name)
    ingest.run(folder)
    assert collect_rows(ingest.ledger.read(), *LEDGER_COLUMNS) == [
        (file_name, "loaded", 1, 0, 1)
    ]
    assert ingest.quarantine.read().count() == 0
    assert not ingest.forget_rejected(file_name)
