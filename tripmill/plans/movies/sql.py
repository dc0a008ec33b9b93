"""DuckDB reference SQL for the movie queries, run against views named after the tables.

Surrogate keys are omitted because their values are unspecified.
"""

from tripmill.plans.sql import divide_half_up_sql


def _null_if_unknown(expr: str) -> str:
    return f"nullif(nullif({expr}, ''), 'N/A')"


def _json_field(name: str) -> str:
    return _null_if_unknown(f"(answer ->> '{name}')")


def _first_list_item(name: str) -> str:
    return _null_if_unknown(f"trim(split_part(answer ->> '{name}', ',', 1), ' ')")


def _parse_integer(expr: str, pattern: str, data_type: str) -> str:
    return f"try_cast(nullif(regexp_extract(replace({expr}, ',', ''), '^{pattern}$', 1), '') AS {data_type})"


_ROTTEN_TOMATOES_RATING = """[rating ->> 'Value' FOR rating IN json_extract(answer, '$.Ratings[*]')
                IF (rating ->> 'Source') = 'Rotten Tomatoes'][1]"""

_RESPONSES_CTE = """
parsed AS MATERIALIZED (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS answer FROM movie_responses
),
answers AS MATERIALIZED (
    SELECT *, answer ->> 'Response' AS flag,
           CASE WHEN flag = 'True' AND regexp_full_match(answer ->> 'imdbID', 'tt[0-9]+')
                THEN answer ->> 'imdbID' END AS imdb_id
    FROM parsed
),
good_titles AS (FROM answers WHERE request_kind = 'title' AND imdb_id IS NOT NULL),
first_answers AS (
    FROM good_titles QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY fetched_at, response_id) = 1
)
"""

_MOVIES_CTE = rf"""
{_RESPONSES_CTE},
movies AS MATERIALIZED (
    SELECT imdb_id, {_json_field("Title")} AS title, {_json_field("Plot")} AS plot, {_json_field("Poster")} AS poster_url,
           {_json_field("Rated")} AS certificate, {_first_list_item("Director")} AS director_name,
           {_first_list_item("Country")} AS country_name, {_first_list_item("Language")} AS language_name,
           CAST(try_strptime(answer ->> 'Released', '%d %b %Y') AS DATE) AS released,
           CASE WHEN strftime(released, '%d %b %Y') = (answer ->> 'Released')
                 AND released BETWEEN DATE '1900-01-01' AND DATE '2026-07-01' THEN released END AS release_date,
           {_parse_integer("answer ->> 'Runtime'", "([0-9]+) min", "INT")} AS runtime_minutes,
           CASE WHEN regexp_full_match(answer ->> 'imdbRating', '[0-9][0-9]?\.[0-9]')
                THEN try_cast(answer ->> 'imdbRating' AS DECIMAL(3,1)) END AS imdb_rating,
           {_parse_integer("answer ->> 'imdbVotes'", "([0-9]+)", "BIGINT")} AS imdb_votes,
           {_parse_integer("answer ->> 'Metascore'", "([0-9]+)", "INT")} AS metascore,
           {_parse_integer(_ROTTEN_TOMATOES_RATING, "([0-9]+)%", "INT")} AS rotten_tomatoes_pct,
           {_parse_integer("answer ->> 'BoxOffice'", "[$]([0-9]+)", "DECIMAL(14,2)")} AS box_office_usd,
           string_split(answer ->> 'Genre', ',') AS genres
    FROM first_answers
),
movie_genres AS (
    SELECT DISTINCT imdb_id, trim(genre, ' ') AS genre_name
    FROM (SELECT imdb_id, unnest(genres) AS genre FROM movies) WHERE genre_name NOT IN ('', 'N/A')
)
"""

RESPONSE_TRIAGE = f"""
WITH {_RESPONSES_CTE}
SELECT response_id, request_kind,
       CASE WHEN body IS NULL THEN 'no_answer' WHEN flag = 'True' THEN 'ok' WHEN flag = 'False' THEN 'refused'
            ELSE 'malformed' END AS outcome,
       CASE WHEN flag = 'False' THEN answer ->> 'Error' END AS error, imdb_id
FROM answers
"""

PENDING_REQUESTS = f"""
WITH {_RESPONSES_CTE}
SELECT concat(request_text, '|', request_year) AS request_key, request_text AS title, request_year AS year,
       count(DISTINCT response_id) AS attempts, max(fetched_at) AS last_tried_at
FROM answers WHERE request_kind = 'title' GROUP BY request_text, request_year HAVING count(imdb_id) = 0
"""

LANDED_MOVIES = f"""
WITH {_RESPONSES_CTE},
manifest AS (
    SELECT first(imdb_id ORDER BY fetched_at, response_id) AS imdb_id
    FROM good_titles GROUP BY request_text, request_year
)
SELECT imdb_id, response_id, body AS payload,
       (SELECT count(*) FROM manifest WHERE manifest.imdb_id = first_answers.imdb_id) AS manifest_entries
FROM first_answers
"""

SEARCH_HITS = f"""
WITH RECURSIVE {_RESPONSES_CTE},
pages AS MATERIALIZED (
    SELECT request_text AS keyword, page_number, json_extract(answer, '$.Search[*]') AS hits,
           CASE WHEN regexp_full_match(answer ->> 'totalResults', '[0-9]+')
                THEN try_cast(answer ->> 'totalResults' AS BIGINT) END AS announced
    FROM answers WHERE request_kind = 'search' AND flag = 'True' AND len(hits) > 0
    QUALIFY row_number() OVER (PARTITION BY request_text, page_number ORDER BY fetched_at, response_id) = 1
),
collected (keyword, page_number, hits, total_results, hits_before) AS (
    SELECT keyword, page_number, hits, announced, CAST(0 AS BIGINT) FROM pages WHERE page_number = 1
    UNION ALL
    SELECT pages.keyword, pages.page_number, pages.hits, total_results, hits_before + len(collected.hits)
    FROM collected JOIN pages ON pages.keyword = collected.keyword AND pages.page_number = collected.page_number + 1
    WHERE total_results IS NULL OR hits_before + len(collected.hits) < total_results
)
SELECT keyword, CAST(hits_before + place AS INT) AS position, page_number, hit ->> 'imdbID' AS imdb_id,
       hit ->> 'Title' AS title, hit ->> 'Year' AS year, hit ->> 'Type' AS type, hit ->> 'Poster' AS poster,
       total_results, count(*) OVER (PARTITION BY keyword) >= total_results AS is_complete
FROM (SELECT *, unnest(hits) AS hit, generate_subscripts(hits, 1) AS place FROM collected)
"""

TYPED_MOVIES = f"WITH {_MOVIES_CTE} SELECT * EXCLUDE (released, genres) FROM movies"

LOOKUP_DIMENSION_MEMBERS = f"""
WITH {_MOVIES_CTE},
given AS (
    SELECT 'director' AS dimension, director_name AS name FROM movies
    UNION ALL SELECT 'country', country_name FROM movies
    UNION ALL SELECT 'language', language_name FROM movies
    UNION ALL SELECT 'certificate', certificate FROM movies
    UNION ALL SELECT 'genre', genre_name FROM movie_genres
)
SELECT dimension, name, count(*) AS movie_count
FROM given WHERE name IS NOT NULL GROUP BY dimension, name
"""

GENRE_BRIDGE = f"WITH {_MOVIES_CTE} SELECT imdb_id, genre_name FROM movie_genres"

_RAW_FIELD_EXPRS = {
    "release_date": _json_field("Released"),
    "runtime_minutes": _json_field("Runtime"),
    "imdb_rating": _json_field("imdbRating"),
    "imdb_votes": _json_field("imdbVotes"),
    "metascore": _json_field("Metascore"),
    "rotten_tomatoes_pct": _null_if_unknown(_ROTTEN_TOMATOES_RATING),
    "box_office_usd": _json_field("BoxOffice"),
}

FIELD_COVERAGE = f"WITH {_MOVIES_CTE}" + " UNION ALL ".join(
    f"""SELECT '{field}' AS field, count({field}) AS read_movies, count(*) - count({raw_expr}) AS unknown_movies,
               count({raw_expr}) - count({field}) AS unreadable_movies
        FROM movies JOIN first_answers USING (imdb_id) HAVING count(*) > 0"""
    for field, raw_expr in _RAW_FIELD_EXPRS.items()
)

RELEASES_PER_DAY = f"""
WITH {_MOVIES_CTE},
days AS (SELECT CAST(range AS DATE) AS full_date FROM range(DATE '1900-01-01', DATE '2026-07-02', INTERVAL 1 DAY))
SELECT CAST(strftime(full_date, '%Y%m%d') AS INT) AS date_key, full_date, CAST(year(full_date) AS SMALLINT) AS year,
       CAST(year(full_date) // 10 * 10 AS SMALLINT) AS decade, CAST(month(full_date) AS SMALLINT) AS month,
       monthname(full_date) AS month_name, count(imdb_id) AS movie_count
FROM days LEFT JOIN movies ON release_date = full_date GROUP BY full_date
"""

BEST_MOVIE_PER_GENRE = f"""
WITH {_MOVIES_CTE}
SELECT genre_name, imdb_id, title, imdb_rating FROM movie_genres JOIN movies USING (imdb_id)
QUALIFY row_number() OVER (PARTITION BY genre_name ORDER BY imdb_rating DESC NULLS LAST, imdb_id) = 1
"""

RATING_BY_DECADE = f"""
WITH {_MOVIES_CTE}
SELECT CAST(year(release_date) // 10 * 10 AS SMALLINT) AS decade, count(*) AS movie_count,
       {divide_half_up_sql("sum(imdb_rating)", "count(imdb_rating)", 4)} AS avg_imdb_rating
FROM movies WHERE release_date IS NOT NULL GROUP BY 1
ORDER BY 1
"""

DIRECTOR_BOX_OFFICE = f"""
WITH {_MOVIES_CTE}
SELECT director_name, count(*) AS movies_loaded,
       {divide_half_up_sql("sum(box_office_usd)", "count(box_office_usd)", 14)} AS avg_box_office_usd
FROM movies WHERE director_name IS NOT NULL GROUP BY director_name HAVING movies_loaded >= 2
ORDER BY avg_box_office_usd DESC NULLS LAST, director_name
"""
