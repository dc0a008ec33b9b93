"""Parse the movie API's string-valued responses into typed movie records.

Missing, unknown, malformed or overflowing values become null without dropping the row.
Parsing happens before deduplication, so only the columns that a caller uses are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.documents import parse_json_array
from tripmill.functions.numbers import whole_number
from tripmill.functions.text import entries, first_entry, null_if_in
from tripmill.operators.ordering import first_per_key
from tripmill.plans.movies.responses import (
    FETCH_ORDER,
    get_earliest_successful,
    filter_by_request_kind,
    with_parsed_response,
)

# Start of the release calendar. Earlier dates are treated as invalid.
MIN_RELEASE_DATE = date(1900, 1, 1)

# Placeholders the API returns for unknown values.
_NULL_MARKERS = ("", "N/A")

# Title response fields used by the warehouse.
_JSON_FIELDS = (
    "Title",
    "Rated",
    "Released",
    "Runtime",
    "Genre",
    "Director",
    "Plot",
    "Language",
    "Country",
    "Poster",
    "Ratings",
    "Metascore",
    "imdbRating",
    "imdbVotes",
    "BoxOffice",
)


class _FieldParser(NamedTuple):
    """The raw string column for a date or numeric field, paired with its parse function."""

    text: Column
    read: Callable[[Column], Column]


def _null_if_unknown(text: Column) -> Column:
    return null_if_in(text, *_NULL_MARKERS)


def release_date(text: Column, today: date) -> Column:
    """Parse a date such as ``07 Mar 1994``, returning null if invalid or outside the release calendar."""
    parsed_date = F.when(
        text.rlike(r"\A\d\d [A-Z][a-z]{2} \d{4}\z"), F.try_to_date(text, "dd MMM yyyy")
    )
    return F.when(parsed_date.between(MIN_RELEASE_DATE, today), parsed_date)


def score_out_of_ten(text: Column) -> Column:
    """Parse a rating such as ``7.4`` into a decimal."""
    return F.when(text.rlike(r"\A\d{1,2}\.\d\z"), text.try_cast("decimal(3,1)"))


def extract_rating(ratings: Column, source: str) -> Column:
    """Return the value of the first rating from ``source`` in a JSON array of ratings."""
    source_ratings = F.filter(
        parse_json_array(ratings, ["Source", "Value"]),
        lambda rating: rating["Source"] == source,
    )
    return F.get(source_ratings, 0)["Value"]


def _build_field_parsers(today: date) -> dict[str, _FieldParser]:
    response = F.col("answer")
    parse_int = partial(whole_number, data_type="int")
    return {
        "release_date": _FieldParser(
            response["Released"], partial(release_date, today=today)
        ),
        "runtime_minutes": _FieldParser(
            response["Runtime"], partial(parse_int, suffix=" min")
        ),
        "imdb_rating": _FieldParser(response["imdbRating"], score_out_of_ten),
        "imdb_votes": _FieldParser(
            response["imdbVotes"], partial(whole_number, data_type="bigint")
        ),
        "metascore": _FieldParser(response["Metascore"], parse_int),
        "rotten_tomatoes_pct": _FieldParser(
            extract_rating(response["Ratings"], "Rotten Tomatoes"),
            partial(parse_int, suffix="%"),
        ),
        "box_office_usd": _FieldParser(
            response["BoxOffice"],
            partial(whole_number, data_type="decimal(14,2)", prefix="$"),
        ),
    }


def _movie_columns(today: date) -> list[Column]:
    response = F.col("answer")
    return [
        F.col("imdb_id"),
        _null_if_unknown(response["Title"]).alias("title"),
        _null_if_unknown(response["Plot"]).alias("plot"),
        _null_if_unknown(response["Poster"]).alias("poster_url"),
        _null_if_unknown(response["Rated"]).alias("certificate"),
        _null_if_unknown(first_entry(response["Director"])).alias("director_name"),
        _null_if_unknown(first_entry(response["Country"])).alias("country_name"),
        _null_if_unknown(first_entry(response["Language"])).alias("language_name"),
        *(
            parse(text).alias(name)
            for name, (text, parse) in _build_field_parsers(today).items()
        ),
        F.array_except(entries(response["Genre"]), F.lit(list(_NULL_MARKERS))).alias(
            "genres"
        ),
    ]


def parse_movie_responses(responses: DataFrame, today: date) -> DataFrame:
    """Return one typed row per movie, parsed from its earliest successful response."""
    parsed = with_parsed_response(
        filter_by_request_kind(responses, "title"), "body", _JSON_FIELDS
    )
    return get_earliest_successful(
        parsed.select(*_movie_columns(today), *FETCH_ORDER), "imdb_id"
    ).drop(*FETCH_ORDER)


def parse_movie_payloads(payloads: DataFrame, today: date) -> DataFrame:
    """Parse raw ``payload`` strings and deduplicate by movie, keeping the row with the lowest ``precedence``."""
    parsed = with_parsed_response(payloads, "payload", _JSON_FIELDS).filter(
        F.col("imdb_id").isNotNull()
    )
    movies = parsed.select(*_movie_columns(today), "precedence")
    return first_per_key(movies, ["imdb_id"], ["precedence"]).drop("precedence")


def explode_genres(movies: DataFrame) -> DataFrame:
    """Explode ``genres`` into one row per movie and ``genre_name``."""
    return movies.withColumn("genre_name", F.explode("genres")).drop("genres")


def compute_field_coverage(responses: DataFrame, today: date) -> DataFrame:
    """Count movies with parsed, unknown and unparseable values for each date and numeric field.

    Unknown and unparseable values both load as null, so a rise in ``unreadable_movies`` is the only
    sign of an upstream format change.
    """
    parsers = _build_field_parsers(today)
    parse_flags = (
        F.when(_null_if_unknown(text).isNotNull(), parse(text).isNotNull()).alias(name)
        for name, (text, parse) in parsers.items()
    )
    parsed = with_parsed_response(
        filter_by_request_kind(responses, "title"), "body", _JSON_FIELDS
    )
    movies = get_earliest_successful(
        parsed.select("imdb_id", *FETCH_ORDER, *parse_flags), "imdb_id"
    )
    is_parsed = F.col("is_read")
    return (
        movies.unpivot([], list(parsers), "field", "is_read")
        .groupBy("field")
        .agg(
            F.count_if(is_parsed).alias("read_movies"),
            F.count_if(is_parsed.isNull()).alias("unknown_movies"),
            F.count_if(~is_parsed).alias("unreadable_movies"),
        )
    )
