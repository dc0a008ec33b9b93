import pytest

from tests.builders import driver, create_df, get_query_plan, trip, write_dataset
from tripmill.plans.operational.tables import DRIVERS, PASSENGERS, TRIPS, VEHICLES
from tripmill.plans.rides.tables import RIDE_FILE_LINES
from tripmill.sources.dataset import (
    discover_tables,
    read_database,
    read_for_parsing,
    read_table,
)
from tripmill.sources.table import Table


@pytest.fixture
def dataset(spark, tmp_path):
    Table.under(spark, str(tmp_path), TRIPS).append(
        create_df(spark, TRIPS, [trip(1), trip(2)])
    )
    return write_dataset(spark, tmp_path, {DRIVERS: [driver(1)]})


def test_read_database_supports_exports_and_stored_tables(spark, dataset):
    database = read_database(spark, dataset, [DRIVERS, TRIPS, VEHICLES])
    assert {spec: df.count() for spec, df in database.items()} == {DRIVERS: 1, TRIPS: 2}


def test_read_table_raises_on_missing_table(spark, dataset):
    with pytest.raises(FileNotFoundError, match="passengers"):
        read_table(spark, dataset, PASSENGERS)


def test_discover_tables_skips_non_parquet_paths(spark, dataset, tmp_path):
    (tmp_path / "notes").write_text("not a table")
    Table.under(spark, dataset, PASSENGERS, format="json").append(
        create_df(spark, PASSENGERS, [])
    )
    tables = discover_tables(spark, dataset)
    assert {name: df.columns for name, df in tables.items()} == {
        "drivers": DRIVERS.columns,
        "trips": TRIPS.columns,
    }


def test_read_for_parsing_repartitions_only_single_file_input(
    spark, dataset, sample_data
):
    assert "Exchange" in get_query_plan(
        read_for_parsing(spark, sample_data, RIDE_FILE_LINES)
    )
    assert "Exchange" not in get_query_plan(read_for_parsing(spark, dataset, DRIVERS))
