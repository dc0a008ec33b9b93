"""Reports on typed movie records, read from the warehouse or parsed directly from the response log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.dates import decade
from tripmill.functions.numbers import rounded_mean
from tripmill.operators.ordering import first_per_key


def get_top_movie_per_genre(movie_genres: DataFrame) -> DataFrame:
    """Return the highest-rated movie per genre. Null ratings sort last, and the lowest ``imdb_id`` breaks ties."""
    candidates = movie_genres.select("genre_name", "imdb_id", "title", "imdb_rating")
    return first_per_key(
        candidates, ["genre_name"], [F.desc_nulls_last("imdb_rating"), "imdb_id"]
    )


def aggregate_ratings_by_decade(movies: DataFrame) -> DataFrame:
    """Return the movie count and average rating per release decade, oldest first."""
    decade_stats = movies.groupBy(decade(F.col("release_date")).alias("decade")).agg(
        F.count("*").alias("movie_count"),
        rounded_mean("imdb_rating", precision=4).alias("avg_imdb_rating"),
    )
    return decade_stats.dropna(subset=["decade"]).orderBy("decade")


def rank_directors_by_box_office(movies: DataFrame, min_movies: int = 2) -> DataFrame:
    """Rank directors by average box office revenue, requiring ``min_movies`` so a single hit does not qualify.

    Movies with unknown revenue count toward the minimum but are excluded from the average.
    """
    avg_box_office = rounded_mean("box_office_usd", precision=14)
    return (
        movies.dropna(subset=["director_name"])
        .groupBy("director_name")
        .agg(
            F.count("*").alias("movies_loaded"),
            avg_box_office.alias("avg_box_office_usd"),
        )
        .filter(F.col("movies_loaded") >= min_movies)
        .orderBy(F.desc_nulls_last("avg_box_office_usd"), "director_name")
    )
