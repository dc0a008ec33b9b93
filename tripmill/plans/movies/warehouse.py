"""The movie star schema, with a bridge table for genres.

A movie is considered loaded once it has a fact row, and facts are written after the rows they reference.
Readers join from the fact table, so they never see a partially loaded movie, and an interrupted load
is safe to rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.concurrency import map_concurrently, run_concurrently
from tripmill.functions.dates import date_key, decade
from tripmill.operators.joins import anti_join
from tripmill.operators.keys import (
    ensure_rows_exist,
    insert_if_absent,
    insert_dimension_members,
)
from tripmill.plans.movies.landing import MovieLanding
from tripmill.plans.movies.parsing import (
    MIN_RELEASE_DATE,
    explode_genres,
    parse_movie_payloads,
)
from tripmill.plans.movies.tables import (
    BRIDGE_MOVIE_GENRE,
    DIM_GENRE,
    DIM_MOVIE,
    DIM_RELEASE_DATE,
    FACT_MOVIE,
    LOADED_LANDINGS,
    MOVIE_MEASURES,
    NAME_DIMENSIONS,
    PAYLOADS,
    SINGLE_VALUED_DIMENSIONS,
)
from tripmill.plans.warehouse.calendars import build_date_dimension
from tripmill.schema import TableSpec
from tripmill.scratch import scratch_scope, stage
from tripmill.sources.generated import create_literal_df
from tripmill.sources.table import Table

logger = logging.getLogger(__name__)


def build_release_calendar(spark: SparkSession, today: date) -> DataFrame:
    """Build the release date dimension, with one row per day from ``MIN_RELEASE_DATE`` through ``today``."""
    calendar = build_date_dimension(spark, MIN_RELEASE_DATE, today).withColumn(
        "decade", decade(F.col("full_date"))
    )
    return DIM_RELEASE_DATE.conform(calendar)


def extract_dimension_members(dimension: TableSpec, movies: DataFrame) -> DataFrame:
    """Extract one member row per movie (per movie-genre pair for ``DIM_GENRE``), dropping null natural keys."""
    natural_key, *attributes = dimension.columns[1:]
    df = explode_genres(movies) if dimension is DIM_GENRE else movies
    if dimension is DIM_MOVIE:
        df = df.withColumnRenamed("certificate", "rated")
    return df.select(natural_key, *attributes).dropna(subset=[natural_key])


@dataclass(frozen=True)
class MovieWarehouse:
    """The movie star schema under ``root``."""

    spark: SparkSession
    root: str

    def table(self, spec: TableSpec) -> Table:
        return Table.under(self.spark, self.root, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def refresh(self, landing: MovieLanding, today: date) -> int:
        """Incrementally load landed movies that have no fact row yet and return the number inserted.

        Each raw-layer load is marked as processed once its movies are loaded, and is never read again.
        """
        processed_folders = {row.folder for row in self.read(LOADED_LANDINGS).collect()}
        pending_loads = [
            load
            for load in landing.table(PAYLOADS).loads()
            if load.folder not in processed_folders
        ]
        existing = self.read(DIM_MOVIE).join(
            self.read(FACT_MOVIE), "movie_key", "left_semi"
        )
        new_movies = anti_join(
            parse_movie_payloads(landing.payloads(pending_loads, existing), today),
            existing,
            ["imdb_id"],
        )
        with scratch_scope(self.spark):
            movies, _ = run_concurrently(
                self.spark,
                lambda: stage(new_movies),
                lambda: ensure_rows_exist(
                    self.table(DIM_RELEASE_DATE),
                    build_release_calendar(self.spark, today),
                ),
            )
            if count := movies.count():
                self.load_dimensions(movies, [DIM_MOVIE, *NAME_DIMENSIONS])
                self.load_bridge(movies)
                self._load_facts(movies)
        if pending_loads:
            folders = [{"folder": load.folder} for load in pending_loads]
            self.table(LOADED_LANDINGS).append(
                create_literal_df(self.spark, folders, LOADED_LANDINGS.ddl)
            )
        logger.info("%s: %d inserted", FACT_MOVIE.name, count)
        return count

    def load_dimensions(
        self, movies: DataFrame, dimensions: Collection[TableSpec]
    ) -> None:
        """Insert missing dimension members from ``movies``, which must have one row per IMDb ID."""

        def load_dimension(dimension: TableSpec) -> None:
            members = extract_dimension_members(dimension, movies)
            if dimension is not DIM_MOVIE:
                members = members.distinct()
            insert_dimension_members(
                self.table(dimension), members, dimension.columns[1]
            )

        map_concurrently(self.spark, dimensions, load_dimension)

    def load_bridge(self, movies: DataFrame) -> None:
        """Insert missing movie-genre pairs into the bridge table. Both dimensions must be loaded first."""
        movie_genres = explode_genres(
            self._with_movie_key(movies.select("imdb_id", "genres"))
        )
        pairs = movie_genres.join(self.read(DIM_GENRE), "genre_name")
        insert_if_absent(
            self.table(BRIDGE_MOVIE_GENRE), pairs, BRIDGE_MOVIE_GENRE.columns
        )

    def movies(self) -> DataFrame:
        """Return each loaded movie with its dimension attributes and measures."""
        calendar = (
            self.read(DIM_RELEASE_DATE)
            .select("date_key", "full_date")
            .toDF("release_date_key", "release_date")
        )
        movies = self.read(FACT_MOVIE).join(calendar, "release_date_key", "left")
        for dimension in SINGLE_VALUED_DIMENSIONS:
            movies = movies.join(self.read(dimension), dimension.key, "left")
        return movies.join(self.read(DIM_MOVIE), "movie_key").select(
            "imdb_id",
            "movie_key",
            "title",
            "plot",
            "poster_url",
            "certificate",
            "director_name",
            "country_name",
            "language_name",
            "release_date",
            *(measure.name for measure in MOVIE_MEASURES),
        )

    def genres(self) -> DataFrame:
        """Return the bridge table with genre names; join it to movies on ``movie_key``."""
        return self.read(BRIDGE_MOVIE_GENRE).join(self.read(DIM_GENRE), "genre_key")

    def _with_movie_key(self, movies: DataFrame) -> DataFrame:
        return movies.join(
            self.read(DIM_MOVIE).select("imdb_id", "movie_key"), "imdb_id"
        )

    def _load_facts(self, movies: DataFrame) -> None:
        for dimension in SINGLE_VALUED_DIMENSIONS:
            movies = movies.join(self.read(dimension), dimension.columns[1], "left")
        facts = movies.withColumn("release_date_key", date_key(F.col("release_date")))
        self.table(FACT_MOVIE).append(self._with_movie_key(facts))
