"""Table schemas for the movie API response log, the raw layer and the movie warehouse."""

from tripmill.schema import Field, TableSpec

MOVIE_RESPONSES = TableSpec(
    "movie_responses",
    (
        Field("response_id", "bigint"),
        Field("request_kind", "string"),
        Field("request_text", "string"),
        Field("request_year", "int", nullable=True),
        Field("page_number", "int", nullable=True),
        Field("fetched_at", "timestamp_ntz"),
        Field("body", "string", nullable=True),
    ),
)

PAYLOADS = TableSpec(
    "payloads",
    (
        Field("imdb_id", "string"),
        Field("response_id", "bigint"),
        Field("payload", "string"),
        Field("shard", "int"),
    ),
    partition_by=("shard",),
)

MANIFEST = TableSpec(
    "manifest", (Field("request_key", "string"), Field("imdb_id", "string"))
)

# Responses rejected during landing, with the API error message if there was one.
FAILED_RESPONSES = TableSpec(
    "failed_answers",
    (
        *MOVIE_RESPONSES.pick("response_id", "request_kind", "request_text"),
        Field("outcome", "string"),
        Field("error", "string", nullable=True),
    ),
)

# Successful search responses, stored so that pages fetched in different runs can be merged.
SEARCH_PAGES = TableSpec(
    "search_pages",
    (
        *MOVIE_RESPONSES.pick(
            "response_id", "request_text", "page_number", "fetched_at"
        ),
        Field("announced", "bigint", nullable=True),
        Field(
            "hits",
            "array<struct<imdbID:string,Title:string,Year:string,Type:string,Poster:string>>",
        ),
    ),
)

SEARCH_HITS = TableSpec(
    "search_hits",
    (
        Field("keyword", "string"),
        Field("position", "int"),
        Field("page_number", "int"),
        *(
            Field(name, "string", nullable=True)
            for name in ("imdb_id", "title", "year", "type", "poster")
        ),
        Field("total_results", "bigint", nullable=True),
        Field("is_complete", "boolean", nullable=True),
    ),
)

DIM_MOVIE = TableSpec(
    "dim_movie",
    (
        Field("movie_key", "bigint"),
        Field("imdb_id", "string"),
        *(
            Field(name, "string", nullable=True)
            for name in ("title", "rated", "plot", "poster_url")
        ),
    ),
)


def _name_dimension_spec(entity: str, name_column: str) -> TableSpec:
    return TableSpec(
        f"dim_{entity}",
        (Field(f"{entity}_key", "bigint"), Field(name_column, "string")),
    )


# Lookup dimensions with a surrogate key and a unique name. A movie references at most one member of each.
SINGLE_VALUED_DIMENSIONS = (
    _name_dimension_spec("director", "director_name"),
    _name_dimension_spec("country", "country_name"),
    _name_dimension_spec("language", "language_name"),
    _name_dimension_spec("certificate", "certificate"),
)

DIM_GENRE = _name_dimension_spec("genre", "genre_name")

NAME_DIMENSIONS = (*SINGLE_VALUED_DIMENSIONS, DIM_GENRE)

BRIDGE_MOVIE_GENRE = TableSpec(
    "bridge_movie_genre", (Field("movie_key", "bigint"), Field("genre_key", "bigint"))
)

DIM_RELEASE_DATE = TableSpec(
    "dim_release_date",
    (
        Field("date_key", "int"),
        Field("full_date", "date"),
        Field("year", "smallint"),
        Field("decade", "smallint"),
        Field("month", "smallint"),
        Field("month_name", "string"),
    ),
)

MOVIE_MEASURES = (
    Field("runtime_minutes", "int", nullable=True),
    Field("imdb_rating", "decimal(3,1)", nullable=True),
    Field("imdb_votes", "bigint", nullable=True),
    Field("metascore", "int", nullable=True),
    Field("rotten_tomatoes_pct", "int", nullable=True),
    Field("box_office_usd", "decimal(14,2)", nullable=True),
)

FACT_MOVIE = TableSpec(
    "fact_movie",
    (
        Field("movie_key", "bigint"),
        *(
            Field(dimension.key, "bigint", nullable=True)
            for dimension in SINGLE_VALUED_DIMENSIONS
        ),
        Field("release_date_key", "int", nullable=True),
        *MOVIE_MEASURES,
    ),
)

# Tracks the raw-layer load directories that have been fully loaded into the warehouse.
LOADED_LANDINGS = TableSpec("loaded_landings", (Field("folder", "string"),))
