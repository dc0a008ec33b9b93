"""Parse and classify the raw API response log. Malformed response bodies never fail a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.documents import parse_json_object
from tripmill.operators.ordering import first_per_key
from tripmill.operators.reshape import compute_once

FETCH_ORDER = ("fetched_at", "response_id")


def with_parsed_response(
    df: DataFrame, json_column: str, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse ``json_column`` once, adding an ``answer`` struct plus ``outcome``, ``error`` and ``imdb_id`` columns.

    The outcome is ``ok`` or ``refused`` based on the ``Response`` flag, ``no_answer`` for a null body,
    and otherwise ``malformed``. ``error`` is set only for ``refused`` responses, and ``imdb_id`` only
    for ``ok`` responses with a well-formed ID.
    """
    parsed = compute_once(
        df,
        answer=parse_json_object(
            F.col(json_column), ["Response", "Error", "imdbID", *extra_fields]
        ),
    )
    success_flag = F.col("answer.Response")
    raw_id = F.col("answer.imdbID")
    outcome = (
        F.when(success_flag == "True", "ok")
        .when(success_flag == "False", "refused")
        .when(F.col(json_column).isNull(), "no_answer")
        .otherwise("malformed")
    )
    imdb_id = F.when((success_flag == "True") & raw_id.rlike(r"\Att\d+\z"), raw_id)
    error = F.when(success_flag == "False", F.col("answer.Error"))
    return parsed.withColumns({"outcome": outcome, "error": error, "imdb_id": imdb_id})


def request_key() -> Column:
    """Build the key for a title request: ``title|year``, or ``title|`` if the year is null."""
    return F.concat(
        "request_text",
        F.lit("|"),
        F.coalesce(F.col("request_year").cast("string"), F.lit("")),
    )


def filter_by_request_kind(responses: DataFrame, kind: str) -> DataFrame:
    return responses.filter(F.col("request_kind") == kind)


def get_earliest_successful(responses: DataFrame, key: str) -> DataFrame:
    """Return the earliest response with a non-null ``imdb_id`` for each ``key``."""
    return first_per_key(
        responses.filter(F.col("imdb_id").isNotNull()), [key], FETCH_ORDER
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return deduplicated responses with their outcome and, where present, API error message or IMDb ID."""
    parsed = with_parsed_response(responses, "body")
    return parsed.select(
        "response_id", "request_kind", "outcome", "error", "imdb_id"
    ).distinct()


def find_pending_requests(responses: DataFrame) -> DataFrame:
    """Return title requests that need a retry because no attempt has returned a movie."""
    parsed = with_parsed_response(filter_by_request_kind(responses, "title"), "body")
    attempts = parsed.select(
        "request_text", "request_year", *FETCH_ORDER, "imdb_id"
    ).distinct()
    request_stats = attempts.groupBy("request_text", "request_year").agg(
        F.count("imdb_id").alias("successes"),
        F.count("*").alias("attempts"),
        F.max("fetched_at").alias("last_tried_at"),
    )
    return request_stats.filter(F.col("successes") == 0).select(
        request_key().alias("request_key"),
        F.col("request_text").alias("title"),
        F.col("request_year").alias("year"),
        "attempts",
        "last_tried_at",
    )
