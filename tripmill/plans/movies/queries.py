"""Standard movie loads and reports over the response log in a dataset directory.

Each load writes to the shared scratch directory and returns the stored data.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators.joins import with_child_aggregates
from tripmill.operators.reshape import union_all
from tripmill.plans import REPORTING_TIME
from tripmill.plans.movies import parsing, reports, responses, tables
from tripmill.plans.movies.landing import MovieLanding
from tripmill.plans.movies.warehouse import (
    MovieWarehouse,
    extract_dimension_members,
    build_release_calendar,
)
from tripmill.schema import TableSpec
from tripmill.scratch import new_scratch_path, stage
from tripmill.sources.dataset import read_for_parsing


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, tables.MOVIE_RESPONSES)


def _read_movies(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    return parsing.parse_movie_responses(_read_responses(spark, data_dir), as_of.date())


def _create_landing(spark: SparkSession) -> MovieLanding:
    return MovieLanding(spark, new_scratch_path(spark, "raw"))


def _create_warehouse(spark: SparkSession) -> MovieWarehouse:
    return MovieWarehouse(spark, new_scratch_path(spark, "movies"))


def movie_response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as a success, API error, malformed body or network error."""
    return responses.classify_responses(_read_responses(spark, data_dir))


def movie_pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested titles that have not been found yet."""
    return responses.find_pending_requests(_read_responses(spark, data_dir))


def movie_field_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Count movies with parsed, unknown and unparseable values for each date and numeric field."""
    return parsing.compute_field_coverage(
        _read_responses(spark, data_dir), as_of.date()
    )


def movie_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each movie's raw JSON and return it with its manifest entry count."""
    landing = _create_landing(spark)
    landing.land_titles(_read_responses(spark, data_dir))
    landed, manifest = (
        landing.table(spec).read() for spec in (tables.PAYLOADS, tables.MANIFEST)
    )
    return with_child_aggregates(
        landed.drop("shard"), manifest, "imdb_id", {"manifest_entries": F.count("*")}
    )


def movie_search_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and store the pages of each keyword search, and return the hits."""
    landing = _create_landing(spark)
    landing.land_searches(_read_responses(spark, data_dir))
    return landing.table(tables.SEARCH_HITS).read()


def movie_warehouse_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Land the movies, load the star schema from the raw layer, and return the denormalized movies."""
    landing = _create_landing(spark)
    warehouse = _create_warehouse(spark)
    landing.land_titles(_read_responses(spark, data_dir))
    warehouse.refresh(landing, as_of.date())
    return warehouse.movies()


def movie_lookup_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the director, country, language, certificate and genre dimensions, and count movies per member."""
    columns = (
        "director_name",
        "country_name",
        "language_name",
        "certificate",
        "genres",
    )
    movies = stage(_read_movies(spark, data_dir).select(*columns))
    warehouse = _create_warehouse(spark)
    warehouse.load_dimensions(movies, tables.NAME_DIMENSIONS)

    def count_movies_per_member(dimension: TableSpec) -> DataFrame:
        members = warehouse.read(dimension).toDF("member_key", "name")
        references = extract_dimension_members(dimension, movies).toDF("name")
        member_counts = with_child_aggregates(
            members, references, "name", {"movie_count": F.count("*")}
        )
        return member_counts.select(
            F.lit(dimension.name.removeprefix("dim_")).alias("dimension"), "*"
        )

    return union_all(map(count_movies_per_member, tables.NAME_DIMENSIONS))


def movie_genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie and genre dimensions and their bridge table, and return the bridge joined to both."""
    movies = stage(
        _read_movies(spark, data_dir).select(
            "imdb_id", "title", "certificate", "plot", "poster_url", "genres"
        )
    )
    warehouse = _create_warehouse(spark)
    warehouse.load_dimensions(movies, [tables.DIM_MOVIE, tables.DIM_GENRE])
    warehouse.load_bridge(movies)
    bridge = warehouse.genres().join(warehouse.read(tables.DIM_MOVIE), "movie_key")
    return bridge.select("imdb_id", "genre_name", "movie_key", "genre_key")


def movie_release_calendar(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the release calendar through ``as_of``, with the number of movies released on each day."""
    calendar = build_release_calendar(spark, as_of.date())
    releases = _read_movies(spark, data_dir, as_of).withColumnRenamed(
        "release_date", "full_date"
    )
    daily_counts = with_child_aggregates(
        calendar, releases, "full_date", {"movie_count": F.count("*")}
    )
    return daily_counts.select(*calendar.columns, "movie_count")


def best_movie_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-rated movie in each genre."""
    return reports.get_top_movie_per_genre(
        parsing.explode_genres(_read_movies(spark, data_dir))
    )


def rating_by_decade(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the movie count and average rating per release decade."""
    return reports.aggregate_ratings_by_decade(_read_movies(spark, data_dir, as_of))


def director_box_office(
    spark: SparkSession, data_dir: str, min_movies: int = 2
) -> DataFrame:
    """Rank directors with at least ``min_movies`` movies by average box office revenue."""
    return reports.rank_directors_by_box_office(
        _read_movies(spark, data_dir), min_movies
    )
