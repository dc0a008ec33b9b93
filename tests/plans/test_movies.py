"""Tests for movie landing and warehouse loads. All API responses, including malformed ones, are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from tests.builders import (
    collect_column,
    create_df,
    movie_body,
    get_query_plan,
    response,
    collect_rows,
    search_body,
)
from tripmill.plans.movies import tables
from tripmill.plans.movies.landing import MovieLanding
from tripmill.plans.movies.parsing import parse_movie_responses
from tripmill.plans.movies.warehouse import MovieWarehouse

TODAY = date(2026, 7, 1)


@pytest.fixture
def landing(spark, tmp_path):
    return MovieLanding(spark, str(tmp_path / "raw"))


def create_responses_df(spark, *responses):
    return create_df(spark, tables.MOVIE_RESPONSES, responses)


def test_parses_strings_into_typed_measures(spark):
    body = movie_body(
        "tt1",
        Runtime="148 min",
        imdbVotes="2,345,678",
        BoxOffice="$28,341,469",
        Metascore="N/A",
    )
    movies_df = parse_movie_responses(
        create_responses_df(spark, response(1, "one", body)), TODAY
    )
    measure_columns = [field.name for field in tables.MOVIE_MEASURES]
    assert collect_rows(
        movies_df, "director_name", "genres", "release_date", *measure_columns
    ) == [
        (
            "Ila Morn",
            ["Drama", "Comedy"],
            date(1994, 3, 7),
            148,
            Decimal("7.4"),
            2345678,
            None,
            64,
            28341469,
        )
    ]


def test_rerun_skips_completed_requests_and_keeps_first_payload(spark, landing, caplog):
    raw_payload = "\t" + json.dumps(
        json.loads(movie_body("tt1", Title="Zoë \\ 😀")), indent=2, ensure_ascii=False
    )
    first_batch = [
        response(1, "one", raw_payload, request_year=1994),
        response(2, "two", None),
    ]
    landing.land_titles(create_responses_df(spark, *first_batch))
    assert "1 title answers passed over as no_answer" in caplog.text
    assert collect_column(
        landing.pending(create_responses_df(spark, *first_batch)), "request_key"
    ) == ["two|"]

    second_batch = [
        response(3, "two", movie_body("tt2")),
        response(4, "ONE", movie_body("tt1", imdbVotes="99")),
    ]
    landing.land_titles(create_responses_df(spark, *first_batch, *second_batch))
    assert collect_rows(landing.table(tables.MANIFEST).read()) == [
        ("ONE|", "tt1"),
        ("one|1994", "tt1"),
        ("two|", "tt2"),
    ]
    assert collect_column(landing.find("tt1"), "payload") == [raw_payload]
    assert "PartitionFilters: [isnotnull(shard" in get_query_plan(landing.find("tt1"))


def test_failed_responses_are_recorded_once_with_error_message(spark, landing):
    error_response = response(1, "typo", '{"Response": "False", "Error": "Not found"}')
    responses_df = create_responses_df(
        spark,
        error_response,
        error_response,
        response(2, "cut", '{"Resp'),
        response(3, "heat", search_body([], 0), 1),
    )
    for _ in range(2):
        landing.land_titles(responses_df)
    landing.land_searches(responses_df)
    assert collect_rows(landing.table(tables.FAILED_RESPONSES).read()) == [
        (1, "title", "typo", "refused", "Not found"),
        (2, "title", "cut", "malformed", None),
        (3, "search", "heat", "empty", None),
    ]


def test_retry_after_failure_before_manifest_write_creates_no_duplicates(
    spark, landing, stopping_before
):
    responses_df = create_responses_df(spark, response(1, "one", movie_body("tt1")))
    with stopping_before("manifest"):
        landing.land_titles(responses_df)
    landing.land_titles(responses_df)
    assert [
        landing.table(spec).read().count()
        for spec in (tables.PAYLOADS, tables.MANIFEST)
    ] == [1, 1]


def test_search_is_complete_once_missing_page_is_fetched(spark, landing):
    def create_page_response(page_number, *imdb_ids):
        return response(
            page_number, "heat", search_body(imdb_ids, total=4), page=page_number
        )

    def collect_hits():
        return collect_rows(
            landing.table(tables.SEARCH_HITS).read(),
            "keyword",
            "position",
            "imdb_id",
            "is_complete",
        )

    unknown_total_response = response(
        9, "cold", search_body(["tt9"], total="N/A"), page=1
    )
    landing.land_searches(
        create_responses_df(
            spark,
            create_page_response(1, "tt1", "tt2"),
            create_page_response(3, "tt4"),
            unknown_total_response,
        )
    )
    assert collect_hits() == [
        ("cold", 1, "tt9", None),
        ("heat", 1, "tt1", False),
        ("heat", 2, "tt2", False),
    ]

    landing.land_searches(
        create_responses_df(
            spark,
            create_page_response(2, "tt3"),
            create_page_response(3, "tt4"),
            create_page_response(4, "tt5"),
        )
    )
    assert collect_hits() == [
        ("cold", 1, "tt9", None),
        *(("heat", position, f"tt{position}", True) for position in (1, 2, 3, 4)),
    ]


def test_interrupted_load_exposes_no_partial_movies_and_later_loads_are_incremental(
    spark, landing, root, tmp_path, stopping_before
):
    warehouse = MovieWarehouse(spark, root)
    landing.land_titles(
        create_responses_df(spark, response(1, "one", movie_body("tt1")))
    )
    with stopping_before("fact_movie"):
        warehouse.refresh(landing, TODAY)
    assert warehouse.movies().count() == 0
    assert warehouse.refresh(landing, TODAY) == 1
    initial_rows = collect_rows(warehouse.movies())
    # Corrupt the already loaded payload so that any attempt to re-read it fails.
    (payload_path,) = (tmp_path / "raw" / "payloads").rglob("*.json")
    payload_path.write_text("not JSON")

    manual_files = {
        "tt0.json": json.dumps(
            json.loads(movie_body("tt0", Genre="Drama, Noir")), indent=2
        ),
        "tt1.json": movie_body("tt1", Title="Changed"),
        "search_heat.json": movie_body("tt9"),
    }
    for file_name, payload in manual_files.items():
        (tmp_path / "raw" / file_name).write_text(payload)
    assert warehouse.refresh(landing, TODAY) == 1
    assert warehouse.refresh(landing, TODAY) == 0
    assert collect_rows(warehouse.movies().filter("imdb_id != 'tt0'")) == initial_rows
    assert collect_column(warehouse.genres(), "genre_name") == [
        "Comedy",
        "Drama",
        "Drama",
        "Noir",
    ]
    assert warehouse.read(tables.DIM_GENRE).count() == 3
