"""Parse and merge paginated keyword search results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.documents import parse_json_array
from tripmill.operators.joins import with_group_aggregates
from tripmill.operators.ordering import first_per_key
from tripmill.operators.reshape import compute_once
from tripmill.operators.windows import with_running_totals
from tripmill.plans.movies.responses import (
    FETCH_ORDER,
    filter_by_request_kind,
    with_parsed_response,
)
from tripmill.scratch import stage

# Maps the JSON fields of a search hit to output column names.
_HIT_COLUMNS = {
    "imdbID": "imdb_id",
    "Title": "title",
    "Year": "year",
    "Type": "type",
    "Poster": "poster",
}


def parse_search_pages(responses: DataFrame) -> DataFrame:
    """Parse each search response into its ``hits`` and reported result count (``announced``).

    A successful response with no hits gets the outcome ``empty``.
    """
    parsed = with_parsed_response(
        filter_by_request_kind(responses, "search"), "body", ["Search", "totalResults"]
    )
    total = F.col("answer.totalResults")
    has_hits = F.coalesce(F.array_size("hits"), F.lit(0)) > 0
    return compute_once(
        parsed, hits=parse_json_array(F.col("answer.Search"), list(_HIT_COLUMNS))
    ).select(
        "request_kind",
        "request_text",
        "page_number",
        *FETCH_ORDER,
        F.when((F.col("outcome") == "ok") & ~has_hits, "empty")
        .otherwise(F.col("outcome"))
        .alias("outcome"),
        "error",
        F.when(total.rlike(r"\A\d+\z"), total.try_cast("bigint")).alias("announced"),
        "hits",
    )


def collect_hits(pages: DataFrame) -> DataFrame:
    """Return one row per keyword and hit, with its position and whether the results reach the reported total.

    ``pages`` must contain successful responses and is deduplicated to the earliest one per page. Pages are
    included from page 1 until the first gap, or until their hits reach the total reported on page 1.
    """
    page = F.col("page_number")
    page_size = F.array_size("hits")
    valid_pages = pages.filter(page >= 1).withColumnRenamed("request_text", "keyword")
    deduplicated = first_per_key(valid_pages, ["keyword", "page_number"], FETCH_ORDER)
    staged = stage(deduplicated.select("keyword", "page_number", "announced", "hits"))
    sum_exprs = {
        "pages_so_far": F.lit(1),
        "hits_so_far": page_size,
        "total_results": F.when(page == 1, F.col("announced")),
    }
    running_totals = with_running_totals(
        staged, ["keyword"], ["page_number"], sum_exprs
    )

    total = F.col("total_results")
    page_offset = F.col("hits_so_far") - page_size
    is_within_total = (page == 1) | total.isNull() | (page_offset < total)
    included_pages = running_totals.filter(
        (page == F.col("pages_so_far")) & is_within_total
    )
    flagged_pages = with_group_aggregates(
        included_pages,
        ["keyword"],
        {"is_complete": F.max("hits_so_far") >= F.max(total)},
    )
    return flagged_pages.select("*", F.posexplode("hits").alias("index", "hit")).select(
        "keyword",
        (page_offset + F.col("index") + 1).cast("int").alias("position"),
        "page_number",
        *(F.col("hit")[field].alias(column) for field, column in _HIT_COLUMNS.items()),
        "total_results",
        "is_complete",
    )
