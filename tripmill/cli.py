"""Command-line interface with one subcommand per job, for manual and scheduled runs."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators.changes import Update, update_rows
from tripmill.operators.gates import BatchRejected, insert_all_or_nothing
from tripmill.operators.rulebook import Default, Nullability, RuleRegistry
from tripmill.plans.adhoc import run_sql
from tripmill.plans.movies import reports as movie_reports
from tripmill.plans.movies.landing import MovieLanding
from tripmill.plans.movies.tables import MOVIE_RESPONSES, SEARCH_HITS
from tripmill.plans.movies.warehouse import MovieWarehouse
from tripmill.plans.operational.extract import extract_tables, with_cancelling_side
from tripmill.plans.operational.handovers import VehicleHistory
from tripmill.plans.operational.load import validate_and_load
from tripmill.plans.operational.lookup import ClusteredTrips
from tripmill.plans.operational.tables import (
    OPERATIONAL_TABLES,
    TRIP_CANCELLATIONS,
    TRIPS,
    VEHICLE_ASSIGNMENTS,
)
from tripmill.plans.rides.feed import merge_ratings
from tripmill.plans.rides.ingest import DailyIngest, reload_rides
from tripmill.plans.rides.normalize import NormalizedRides
from tripmill.plans.rides.summary import publish_report, render_report_text
from tripmill.plans.rides.tables import RIDE_FILE_LINES, RIDES, SOURCED_RIDES
from tripmill.plans.warehouse.reports import build_quarterly_summary
from tripmill.plans.warehouse.store import RideWarehouse
from tripmill.plans.warehouse.tables import FACT_TRIPS, SOURCE_TABLES
from tripmill.schema import Check, TableSpec
from tripmill.scratch import scratch_scope
from tripmill.session import build_session
from tripmill.sources.database import SETTINGS_PREFIX, Database
from tripmill.sources.dataset import (
    discover_tables,
    read_database,
    read_for_parsing,
    read_table,
)
from tripmill.sources.drop_folder import DropFolder
from tripmill.sources.filesystem import exists, list_names
from tripmill.sources.table import Table, list_obsolete_folders
from tripmill.standard import describe_queries, run_query, discover_queries
from tripmill.streaming.demand import DAILY_DEMAND, start_demand_stream
from tripmill.streaming.facts import start_fact_stream
from tripmill.streaming.rides import RideStream
from tripmill.streaming.runner import read_stream

logger = logging.getLogger(__name__)

Job = Callable[[SparkSession, Namespace], None]
Argument = tuple[str, dict[str, Any]]


class _Command(NamedTuple):
    name: str
    job: Job
    arguments: Sequence[Argument]
    epilog: str | None


_COMMANDS: list[_Command] = []


def _argument(name: str, help: str, **options: Any) -> Argument:
    return name, {"help": help, **options}


def _command(
    name: str, *arguments: Argument, epilog: str | None = None
) -> Callable[[Job], Job]:
    """Register a job as a subcommand. Its docstring becomes the help text."""

    def register(job: Job) -> Job:
        _COMMANDS.append(_Command(name, job, arguments, epilog))
        return job

    return register


def _parse_name_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_DATASET = _argument("dataset", "folder of Parquet exports or stored tables")
_TARGET = _argument("target", "folder under which the job keeps its tables")
_DROP_FOLDER = _argument("drop_folder", "folder in which the daily CSV files arrive")
_RAW_FOLDER = _argument("raw_folder", "folder of the landed JSON")
_STRICT = _argument(
    "--strict", "write nothing if any row is refused", action="store_true"
)
_AS_OF = _argument("--as-of", "the time to treat as now", type=datetime.fromisoformat)
_LAST_YEAR = _argument(
    "--last-year",
    "end the calendar with this year, not on the day of the load",
    type=int,
)
_SOURCE_DATASET = _argument(
    "--dataset", "read this folder instead of the source database"
)
_PARAMETER = _argument(
    "--param",
    "set a parameter",
    action="append",
    type=_parse_name_value,
    default=[],
    metavar="NAME=VALUE",
)
_OUTPUT_ARGS = (
    _argument("--output", "write the whole result to this new Parquet folder"),
    _argument(
        "--show",
        "rows to print without --output (%(default)s)",
        type=int,
        default=20,
        metavar="ROWS",
    ),
)
_STREAM_ARGS = (
    _argument("stream_folder", "folder in which Parquet files keep arriving"),
    _TARGET,
    _argument("--interval", 'keep running with this trigger, such as "1 minute"'),
    _argument("--files-per-batch", "take at most this many files at a time", type=int),
)


def _get_database(spark: SparkSession, name: str) -> Database:
    if database := Database.from_settings(spark, name):
        return database
    raise ValueError(f"set {SETTINGS_PREFIX}.{name}.url")


def _require_existing_target(spark: SparkSession, args: Namespace) -> str:
    """Return the target path, raising if it is missing so a mistyped path is not treated as empty."""
    if not exists(spark, args.target):
        raise FileNotFoundError(args.target)
    return args.target


def _create_warehouse(
    spark: SparkSession, args: Namespace, placeholders: bool = False
) -> RideWarehouse:
    return RideWarehouse(
        spark,
        args.target,
        date(args.last_year, 12, 31) if args.last_year else None,
        placeholders,
    )


def _read_warehouse_source(
    spark: SparkSession, args: Namespace, after: datetime | None
) -> dict[TableSpec, DataFrame]:
    if not args.dataset:
        return extract_tables(_get_database(spark, "source"), SOURCE_TABLES, after)
    source = read_database(spark, args.dataset, SOURCE_TABLES)
    return source | {
        TRIPS: with_cancelling_side(
            source[TRIPS], read_table(spark, args.dataset, TRIP_CANCELLATIONS)
        )
    }


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


@_command("reload-rides", _DROP_FOLDER, _TARGET, _STRICT)
def _reload_rides(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the rides table with the contents of all daily CSV files."""
    reload_rides(DropFolder(spark, args.drop_folder), args.target, args.strict)


@_command(
    "ingest-rides",
    _DROP_FOLDER,
    _TARGET,
    _argument("--retry", "a rejected file to try again", metavar="NAME"),
)
def _ingest_rides(spark: SparkSession, args: Namespace) -> None:
    """Append the daily CSV files not yet recorded in the ingestion ledger."""
    ingest = DailyIngest.under(spark, args.target)
    if args.retry and not ingest.forget_rejected(args.retry):
        logger.warning("%s is not a rejected file", args.retry)
    ingest.run(DropFolder(spark, args.drop_folder))


@_command("merge-ratings", _DATASET, _TARGET)
def _merge_ratings(spark: SparkSession, args: Namespace) -> None:
    """Merge new rides and late-arriving ratings from a table of feed lines into the rides table."""
    lines_df = read_for_parsing(spark, args.dataset, RIDE_FILE_LINES)
    merge_ratings(Table.under(spark, args.target, SOURCED_RIDES), lines_df)


@_command(
    "adopt-ride-rule",
    _TARGET,
    _argument("name", "the rule's name"),
    _argument("condition", "its SQL condition"),
)
def _adopt_ride_rule(spark: SparkSession, args: Namespace) -> None:
    """Add a check constraint for future loads of the rides table, unless existing rows violate it."""
    RuleRegistry(Table.under(spark, args.target, SOURCED_RIDES)).alter(
        Check(args.name, args.condition)
    )


@_command(
    "alter-ride-column",
    _TARGET,
    _argument(
        "column", "the column to change", choices=RIDES.columns, metavar="column"
    ),
    _argument("--nulls", "whether it may be null", choices=("allow", "forbid")),
    _argument("--default", "its SQL expression where a batch omits it"),
)
def _alter_ride_column(spark: SparkSession, args: Namespace) -> None:
    """Change the nullability or default of a rides column, unless existing rows conflict with the change."""
    nullability = (
        [Nullability(args.column, args.nulls == "allow")] if args.nulls else []
    )
    default = [Default(args.column, args.default)] if args.default else []
    RuleRegistry(Table.under(spark, args.target, SOURCED_RIDES)).alter(
        *nullability, *default
    )


@_command(
    "update-rides",
    _TARGET,
    _argument("condition", "SQL condition for the rides to change"),
    _argument(
        "values",
        "a column and its new SQL expression",
        nargs="+",
        type=_parse_name_value,
        metavar="NAME=VALUE",
    ),
)
def _update_rides(spark: SparkSession, args: Namespace) -> None:
    """Update matching rides, rejecting the whole update if any row would violate a constraint."""
    update = Update(
        F.expr(args.condition), {name: F.expr(value) for name, value in args.values}
    )
    update_rows(
        Table.under(spark, _require_existing_target(spark, args), SOURCED_RIDES), update
    )


@_command("normalize-rides", _DATASET, _TARGET)
def _normalize_rides(spark: SparkSession, args: Namespace) -> None:
    """Normalize the flat rides table into entity tables and a trips table."""
    NormalizedRides(spark, args.target).migrate(read_table(spark, args.dataset, RIDES))


@_command("report-rides", _DATASET, _TARGET, *_OUTPUT_ARGS)
def _report_rides(spark: SparkSession, args: Namespace) -> None:
    """Write the three-section ride report as text."""
    _write_or_show(
        render_report_text(
            publish_report(read_table(spark, args.dataset, RIDES), args.target)
        ),
        args,
    )


@_command(
    "export-rides",
    _DATASET,
    _argument("--append", "keep the table's present rows", action="store_true"),
)
def _export_rides(spark: SparkSession, args: Namespace) -> None:
    """Bulk load the rides into the target database."""
    _get_database(spark, "target").load(
        read_table(spark, args.dataset, RIDES), RIDES, args.append
    )


@_command(
    "load-operational",
    _DATASET,
    _TARGET,
    _STRICT,
    _argument("--catalog", "catalog database to declare them in"),
)
def _load_operational(spark: SparkSession, args: Namespace) -> None:
    """Load the operational tables, enforcing all their constraints."""
    validate_and_load(
        spark,
        read_database(spark, args.dataset, OPERATIONAL_TABLES),
        args.target,
        args.catalog,
        args.strict,
    )


@_command("insert-operational", _DATASET, _TARGET, *_OUTPUT_ARGS)
def _insert_operational(spark: SparkSession, args: Namespace) -> None:
    """Append the dataset's operational tables as an all-or-nothing batch, listing violations if it is rejected."""
    tables = [Table.under(spark, args.target, spec) for spec in OPERATIONAL_TABLES]
    source_tables = discover_tables(spark, args.dataset)
    batch = {
        table: source_tables[table.spec.name]
        for table in tables
        if table.spec.name in source_tables
    }
    try:
        insert_all_or_nothing(
            batch,
            parents=[
                table for table in tables if not table.spec.optional or table.exists()
            ],
        )
    except BatchRejected as exc:
        _write_or_show(exc.offenders, args)
        raise


@_command("apply-handovers", _DATASET, _TARGET)
def _apply_handovers(spark: SparkSession, args: Namespace) -> None:
    """Add vehicle assignments to the history table, closing out each previous assignment."""
    VehicleHistory(spark, args.target).apply(
        read_table(spark, args.dataset, VEHICLE_ASSIGNMENTS)
    )


@_command("cluster-trips", _DATASET, _TARGET)
def _cluster_trips(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the trips table clustered for lookups by driver and status."""
    ClusteredTrips.write(read_table(spark, args.dataset, TRIPS), args.target)


@_command(
    "find-trips",
    _TARGET,
    _argument("--driver", "only this driver's trips", type=int, metavar="ID"),
    _argument("--status", "only trips with this status"),
    *_OUTPUT_ARGS,
)
def _find_trips(spark: SparkSession, args: Namespace) -> None:
    """Look trips up in the copy that cluster-trips made."""
    _write_or_show(
        ClusteredTrips.open(spark, args.target).find(args.driver, args.status), args
    )


@_command(
    "refresh-warehouse",
    _TARGET,
    _SOURCE_DATASET,
    _argument(
        "--placeholders",
        "add the 'Unknown' and 'No Promo' members for null ids",
        action="store_true",
    ),
    _argument(
        "--incremental",
        "take only trips after the high-water mark",
        action="store_true",
    ),
    _argument(
        "--lookback-days", "start this long before the mark", type=int, default=0
    ),
    _AS_OF,
    _LAST_YEAR,
)
def _refresh_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load the ride star schema from the source database or from a dataset."""
    warehouse = _create_warehouse(spark, args, args.placeholders)
    after = (
        warehouse.progress().extract_start(timedelta(days=args.lookback_days))
        if args.incremental
        else None
    )
    warehouse.refresh(
        _read_warehouse_source(spark, args, after), args.as_of or datetime.now(), after
    )


@_command("replay-rejects", _TARGET, _SOURCE_DATASET, _AS_OF, _LAST_YEAR)
def _replay_rejects(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dimensions and retry the trips rejected by earlier warehouse loads."""
    _require_existing_target(spark, args)
    _create_warehouse(spark, args).replay_rejects(
        _read_warehouse_source(spark, args, after=None), args.as_of or datetime.now()
    )


@_command(
    "report-warehouse",
    _TARGET,
    _argument("report", "which report", choices=("quarters", "rejects")),
    *_OUTPUT_ARGS,
)
def _report_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Summarize the fact table by quarter, city and payment method, or list unresolved rejects."""
    warehouse = RideWarehouse(spark, _require_existing_target(spark, args))
    if args.report == "quarters":
        _write_or_show(
            build_quarterly_summary(warehouse.read(FACT_TRIPS), warehouse.dimensions()),
            args,
        )
    else:
        _write_or_show(warehouse.open_rejects(), args)


@_command("land-movies", _DATASET, _RAW_FOLDER)
def _land_movies(spark: SparkSession, args: Namespace) -> None:
    """Write movies and search results from the response log to the landing zone as raw JSON."""
    landing = MovieLanding(spark, args.raw_folder)
    responses_df = read_for_parsing(spark, args.dataset, MOVIE_RESPONSES)
    landing.land_titles(responses_df)
    landing.land_searches(responses_df)


@_command("refresh-movies", _RAW_FOLDER, _TARGET, _AS_OF)
def _refresh_movies(spark: SparkSession, args: Namespace) -> None:
    """Load the movie star schema from the raw JSON."""
    as_of_date = (args.as_of or datetime.now()).date()
    MovieWarehouse(spark, args.target).refresh(
        MovieLanding(spark, args.raw_folder), as_of_date
    )


@_command(
    "report-movies",
    _TARGET,
    _argument("report", "which report", choices=("genres", "decades", "directors")),
    *_OUTPUT_ARGS,
)
def _report_movies(spark: SparkSession, args: Namespace) -> None:
    """Show the top movie per genre, ratings per decade, or box office revenue per director."""
    warehouse = MovieWarehouse(spark, _require_existing_target(spark, args))
    if args.report == "genres":
        _write_or_show(
            movie_reports.get_top_movie_per_genre(
                warehouse.movies().join(warehouse.genres(), "movie_key")
            ),
            args,
        )
    elif args.report == "decades":
        _write_or_show(
            movie_reports.aggregate_ratings_by_decade(warehouse.movies()), args
        )
    else:
        _write_or_show(
            movie_reports.rank_directors_by_box_office(warehouse.movies()), args
        )


@_command("stream-rides", *_STREAM_ARGS)
def _stream_rides(spark: SparkSession, args: Namespace) -> None:
    """Stream feed lines into a deduplicated rides table."""
    lines_df = read_stream(
        spark, args.stream_folder, RIDE_FILE_LINES, args.files_per_batch
    )
    RideStream(spark, args.target).start(lines_df, args.interval).awaitTermination()


@_command("stream-facts", *_STREAM_ARGS, _LAST_YEAR)
def _stream_facts(spark: SparkSession, args: Namespace) -> None:
    """Stream trips into the fact table of a loaded warehouse."""
    trips_df = read_stream(spark, args.stream_folder, TRIPS, args.files_per_batch)
    start_fact_stream(
        trips_df, _create_warehouse(spark, args), args.interval
    ).awaitTermination()


@_command("stream-demand", *_STREAM_ARGS)
def _stream_demand(spark: SparkSession, args: Namespace) -> None:
    """Stream trips into the daily demand table."""
    trips_df = read_stream(spark, args.stream_folder, TRIPS, args.files_per_batch)
    start_demand_stream(trips_df, args.target, args.interval).awaitTermination()


_COMPACTABLE = {
    "warehouse": RideWarehouse,
    "ride-stream": RideStream,
    "demand": lambda spark, root: Table.under(spark, root, DAILY_DEMAND),
    "handovers": lambda spark, root: VehicleHistory(spark, root).table,
    "searches": lambda spark, root: MovieLanding(spark, root).table(SEARCH_HITS),
}


@_command(
    "compact",
    _argument("store", "what the target holds", choices=list(_COMPACTABLE)),
    _TARGET,
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small loads from a stopped stream or repeated runs into one per table."""
    _COMPACTABLE[args.store](spark, _require_existing_target(spark, args)).compact()


@_command("list-obsolete", _TARGET)
def _list_obsolete(spark: SparkSession, args: Namespace) -> None:
    """List folders left by overwrites and failed writes, which are safe to delete while no job is running."""
    for name in list_names(spark, args.target):
        for folder in list_obsolete_folders(spark, f"{args.target}/{name}"):
            print(folder)


@_command(
    "query",
    _argument(
        "name",
        "one of the queries below",
        choices=sorted(discover_queries()),
        metavar="name",
    ),
    _DATASET,
    _PARAMETER,
    *_OUTPUT_ARGS,
    epilog=describe_queries(),
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a standard query."""
    _write_or_show(run_query(spark, args.dataset, args.name, dict(args.param)), args)


@_command(
    "sql",
    _argument("statement", "a query, with :NAME for each parameter"),
    _DATASET,
    _PARAMETER,
    *_OUTPUT_ARGS,
)
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement over the tables of a dataset."""
    _write_or_show(run_sql(spark, args.dataset, args.statement, dict(args.param)), args)


def build_parser() -> ArgumentParser:
    """Build the argument parser. The parsed namespace contains the ``job`` to run and its arguments."""
    parser = ArgumentParser(prog="tripmill", description=__doc__)
    parser.add_argument("--log-file", help="also append the log to this local file")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job, arguments, epilog in _COMMANDS:
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            epilog=epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for argument, options in arguments:
            subparser.add_argument(argument, **options)
    return parser


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command and clean up its scratch data. Exceptions are logged and re-raised."""
    try:
        with scratch_scope(spark):
            args.job(spark, args)
    except Exception as exc:
        logger.error("failed: %s", exc)
        raise


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, set up logging, and run the job in its own Spark session."""
    args = build_parser().parse_args(argv)
    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(args.log_file)] if args.log_file else []),
    ]
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", handlers=handlers
    )
    logging.getLogger("tripmill").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args)
