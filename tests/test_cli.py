"""End-to-end CLI tests. Commands are chained as in a scheduled pipeline: each job's output is the next job's input."""

import pytest

from tests.builders import (
    RIDES_HEADER,
    collect_column,
    driver,
    feed_line,
    ride_line,
    collect_rows,
    trip,
    write_dataset,
)
from tripmill import cli
from tripmill.operators.constraints import ConstraintViolation
from tripmill.plans.movies import queries as movie_queries
from tripmill.plans.operational.tables import DRIVERS, TRIP_CANCELLATIONS, TRIPS
from tripmill.plans.rides.tables import RIDE_FILE_LINES, RIDES
from tripmill.plans.warehouse import queries as warehouse_queries
from tripmill.plans.warehouse.tables import FACT_TRIPS, SOURCE_TABLES
from tripmill.sources.database import SETTINGS_PREFIX, private_database
from tripmill.sources.dataset import read_table


@pytest.fixture
def run(spark):
    return lambda *args: cli.run(
        spark, cli.build_parser().parse_args(list(map(str, args)))
    )


@pytest.fixture
def ask(spark, run, tmp_path_factory):
    """Return a function that runs a CLI command and reads its output as a DataFrame."""

    def run_and_read_output(*args):
        output_path = tmp_path_factory.mktemp("output") / "rows"
        run(*args, "--output", output_path)
        return spark.read.parquet(str(output_path))

    return run_and_read_output


def test_pipeline_from_csv_to_normalized_tables_and_database(
    spark, run, ask, tmp_path, root, configure, capsys
):
    drop_folder = tmp_path / "drop"
    drop_folder.mkdir()
    (drop_folder / "rides_20260701.csv").write_text(
        f"{RIDES_HEADER}\n{ride_line(1, rating=None)}\n"
    )
    run("reload-rides", drop_folder, root, "--strict")
    with pytest.raises(ValueError, match="1 stored rides break"):
        run("adopt-ride-rule", root, "cheap", "fare_amount < 10")
    (drop_folder / "rides_20260702.csv").write_text(
        f"{RIDES_HEADER}\n{ride_line(2, driver_name='ASHA vel')}\n"
    )
    run("ingest-rides", drop_folder, root)
    feed_path = write_dataset(
        spark,
        tmp_path / "feed",
        {RIDE_FILE_LINES: [feed_line(1, ride_line(1, rating=3.5))]},
    )
    run("merge-ratings", feed_path, root)
    run("alter-ride-column", root, "rating", "--nulls", "forbid")
    with pytest.raises(ConstraintViolation, match="not_null:rating"):
        run("update-rides", root, "ride_id = 2", "rating=NULL")
    run("list-obsolete", root)
    assert capsys.readouterr().out.count("/rides/load=") == 2

    rides_by_name_sql = "SELECT clean_name(driver_name) AS name, count(*) AS rides FROM rides GROUP BY name"
    assert collect_rows(ask("sql", rides_by_name_sql, root)) == [("Asha Vel", 2)]

    run("normalize-rides", root, tmp_path / "normal")
    statement = "SELECT name, avg(rating) AS rating FROM trips JOIN drivers USING (driver_id) GROUP BY name"
    assert collect_rows(ask("sql", statement, tmp_path / "normal")) == [("Asha Vel", 4)]

    run("report-rides", root, tmp_path / "reports")
    assert "revenue: NPR 200.00" in capsys.readouterr().out

    with private_database(spark) as database:
        configure({f"{SETTINGS_PREFIX}.target.url": database.url})
        run("export-rides", root)
        assert collect_column(database.read(RIDES), "ride_id") == [1, 2]


def test_pipeline_from_source_database_to_star_schema(
    spark, run, ask, awkward_data, root, configure
):
    with pytest.raises(ValueError, match="source.url"):
        run("refresh-warehouse", root)
    with private_database(spark) as database:
        for spec in (*SOURCE_TABLES, TRIP_CANCELLATIONS):
            database.insert(read_table(spark, awkward_data, spec), spec.name)
        configure({f"{SETTINGS_PREFIX}.source.url": database.url})
        run(
            "refresh-warehouse",
            root,
            "--incremental",
            "--as-of",
            "2026-12-31",
            "--placeholders",
        )

    summary_df, rejected_df = (
        ask("report-warehouse", root, report) for report in ("quarters", "rejects")
    )
    assert collect_rows(summary_df) == collect_rows(
        warehouse_queries.star_measure_summary(spark, awkward_data)
    )
    assert collect_rows(rejected_df.drop("load_run")) == collect_rows(
        warehouse_queries.rejected_trips(spark, awkward_data)
    )

    run(
        "refresh-warehouse",
        root,
        "--dataset",
        awkward_data,
        "--incremental",
        "--last-year",
        2027,
    )
    new_facts_df = read_table(spark, root, FACT_TRIPS).filter("load_run = 2")
    assert set(collect_column(new_facts_df, "year")) == {
        2027
    } and None not in collect_column(new_facts_df, "promo_code_key")
    assert "passenger" in collect_column(new_facts_df, "cancelled_by")
    assert (
        ask("sql", "SELECT * FROM fact_trips WHERE year = 2027", root).count()
        == new_facts_df.count()
    )


def test_operational_tables_accept_only_valid_batches(
    spark, run, ask, sample_data, tmp_path, root
):
    run("load-operational", sample_data, root, "--catalog", "checked")
    assert ask("query", "foreign_key_orphans", root).count() == 0

    existing_trip = read_table(spark, root, TRIPS).first()
    foreign_keys = {
        name: existing_trip[name]
        for name in ("passenger_id", "pickup_location_id", "dropoff_location_id")
    }
    valid_trip = trip(-1, driver_id=-1, **foreign_keys)
    invalid_trip = trip(-2, driver_id=-1, base_fare="-250", **foreign_keys)
    batch = {DRIVERS: [driver(-1)], TRIPS: [valid_trip]}
    with pytest.raises(ConstraintViolation, match="trips row -2"):
        run(
            "insert-operational",
            write_dataset(
                spark, tmp_path / "spoilt", batch | {TRIPS: [valid_trip, invalid_trip]}
            ),
            root,
        )
    run("insert-operational", write_dataset(spark, tmp_path / "sound", batch), root)
    assert collect_column(
        spark.table("checked.completed_trips").filter("trip_id = -1"), "driver_name"
    ) == ["Driver -1"]

    run("cluster-trips", root, root)
    assert collect_column(
        ask("find-trips", root, "--driver", -1, "--status", "completed"), "trip_id"
    ) == [-1]


def test_pipeline_from_response_log_to_movie_reports(
    spark, run, ask, awkward_data, tmp_path, root
):
    run("land-movies", awkward_data, tmp_path / "raw")
    run("refresh-movies", tmp_path / "raw", root, "--as-of", "2026-07-01")
    reference_queries = {
        "genres": movie_queries.best_movie_per_genre,
        "decades": movie_queries.rating_by_decade,
        "directors": movie_queries.director_box_office,
    }
    for report, query in reference_queries.items():
        assert collect_rows(ask("report-movies", root, report)) == collect_rows(
            query(spark, awkward_data)
        )


def test_streams_can_share_target_directory(spark, run, ask, awkward_data, root):
    trips_path, lines_path = (
        f"{awkward_data}/{spec.name}.parquet" for spec in (TRIPS, RIDE_FILE_LINES)
    )
    run("stream-rides", lines_path, root)
    run("stream-demand", trips_path, root, "--files-per-batch", 1)
    statement = """
        SELECT (SELECT sum(trip_count) FROM daily_demand) AS trips,
               (SELECT count(*) = count(DISTINCT ride_id) FROM rides) AS rides_are_unique
    """
    expected = [(read_table(spark, awkward_data, TRIPS).count(), True)]
    assert collect_rows(ask("sql", statement, root)) == expected
    for store in ("ride-stream", "demand"):
        run("compact", store, root)
    assert collect_rows(ask("sql", statement, root)) == expected


def test_commands_raise_on_uninitialized_target(run, awkward_data, root):
    with pytest.raises(ValueError, match="load the dimensions"):
        run("stream-facts", f"{awkward_data}/trips.parquet", root)
    for command in (
        ("report-warehouse", root, "quarters"),
        ("report-movies", root, "genres"),
        ("find-trips", root),
    ):
        with pytest.raises(FileNotFoundError):
            run(*command)


def test_sql_binds_parameters_as_literals_and_resolves_saved_views(ask, awkward_data):
    statement = "SELECT driver_id FROM driver_cancellations WHERE driver_id = :id"
    assert collect_rows(ask("sql", statement, awkward_data, "--param", "id=3")) == [
        (3,)
    ]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        ask("sql", statement, awkward_data, "--param", "id=1 OR 1=1")


def test_standard_query_accepts_typed_parameters(ask, awkward_data):
    page_df = ask(
        "query",
        "rides_sorted_page",
        awkward_data,
        "--param",
        "size=2",
        "--param",
        "offset=7",
    )
    assert collect_column(page_df, "position") == [8, 9]
    recent_df = ask(
        "query", "rides_completed_after", awkward_data, "--param", "day=2026-12-31"
    )
    assert {
        completed_at.year for completed_at in collect_column(recent_df, "completed_at")
    } == {2027}
    with pytest.raises(ValueError, match="top_fares has no parameter size"):
        ask("query", "top_fares", awkward_data, "--param", "size=2")


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "top_fares [count]\n    The most expensive rides." in capsys.readouterr().out
