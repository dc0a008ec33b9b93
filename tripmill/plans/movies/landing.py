"""Raw landing layer: unmodified movie JSON, the completed-request manifest, search results and failed responses."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.concurrency import run_concurrently
from tripmill.operators.joins import anti_join
from tripmill.operators.keys import find_new_rows, insert_if_absent
from tripmill.plans.movies.responses import (
    get_earliest_successful,
    filter_by_request_kind,
    request_key,
    with_parsed_response,
)
from tripmill.plans.movies.search import collect_hits, parse_search_pages
from tripmill.plans.movies.tables import (
    FAILED_RESPONSES,
    MANIFEST,
    PAYLOADS,
    SEARCH_HITS,
    SEARCH_PAGES,
)
from tripmill.schema import TableSpec
from tripmill.scratch import scratch_scope, stage
from tripmill.sources.documents import read_documents
from tripmill.sources.table import Load, Table

logger = logging.getLogger(__name__)

# Payloads are hash-partitioned by IMDb ID. Changing the shard count changes the storage layout.
_NUM_SHARDS = 16


def _shard(imdb_id: Column) -> Column:
    return F.pmod(F.xxhash64(imdb_id), F.lit(_NUM_SHARDS)).cast("int")


@dataclass(frozen=True)
class MovieLanding:
    """JSON Lines tables under ``root``. Each file holds many payloads to avoid the small files problem."""

    spark: SparkSession
    root: str

    def table(self, spec: TableSpec) -> Table:
        return Table.under(self.spark, self.root, spec, format="json")

    def pending(self, requests: DataFrame) -> DataFrame:
        """Return requests not yet in the manifest. Requires ``request_text`` and ``request_year`` columns."""
        completed_keys = self.table(MANIFEST).read().select("request_key")
        return requests.withColumn("request_key", request_key()).join(
            completed_keys, "request_key", "left_anti"
        )

    def land_titles(self, responses: DataFrame) -> None:
        """Land the earliest successful response for each new movie and append to the manifest.

        The manifest is written last, so a request is only marked complete once its movie is stored.
        """
        with scratch_scope(self.spark):
            parsed = with_parsed_response(
                self.pending(filter_by_request_kind(responses, "title")), "body"
            )
            payload = F.when(F.col("imdb_id").isNotNull(), F.col("body")).alias(
                "payload"
            )
            staged = stage(
                parsed.select(
                    *FAILED_RESPONSES.columns,
                    "request_key",
                    "fetched_at",
                    "imdb_id",
                    payload,
                )
            )
            run_concurrently(
                self.spark,
                lambda: self._add_movies(staged),
                lambda: self._add_failures(staged),
            )
            self.table(MANIFEST).append(get_earliest_successful(staged, "request_key"))

    def land_searches(self, responses: DataFrame) -> None:
        """Store new successful search pages and rebuild their keywords' hits using pages from all runs."""
        with scratch_scope(self.spark):
            pages = stage(parse_search_pages(responses))
            run_concurrently(
                self.spark,
                lambda: self._add_pages(pages),
                lambda: self._add_failures(pages),
            )

    def find(self, imdb_id: str) -> DataFrame:
        """Look up a landed movie by ID, using partition pruning to read only its shard."""
        target_id = F.lit(imdb_id)
        return (
            self.table(PAYLOADS)
            .read()
            .filter(
                (F.col("shard") == _shard(target_id)) & (F.col("imdb_id") == target_id)
            )
        )

    def payloads(self, loads: Sequence[Load], existing_movies: DataFrame) -> DataFrame:
        """Return each ``payload`` from ``loads`` and from ``tt*.json`` files added manually under ``root``.

        ``precedence`` sorts landed payloads before manual files. Landed movies whose ``imdb_id`` is in
        ``existing_movies`` are excluded before parsing.
        """
        landed = (
            self.table(PAYLOADS)
            .scan(loads)
            .join(existing_movies, "imdb_id", "left_anti")
        )
        manual_payloads = read_documents(self.spark, self.root, "tt*.json").select(
            "text", "file_name"
        )
        return landed.select("payload", F.lit("").alias("precedence")).union(
            manual_payloads
        )

    def _add_pages(self, pages: DataFrame) -> None:
        """Rebuild the hits for keywords with new pages, then append those pages.

        Pages are written last, so a retry after an interruption still sees them as new and rebuilds their hits.
        """
        pages_table = Table.under(self.spark, self.root, SEARCH_PAGES)
        valid_pages = SEARCH_PAGES.conform(pages.filter(F.col("outcome") == "ok"))
        new_pages = stage(
            find_new_rows(
                pages_table, valid_pages, ["response_id"], first_by=["fetched_at"]
            )
        )
        if new_pages.isEmpty():
            return
        existing_pages = pages_table.read().join(
            new_pages.select("request_text").distinct(), "request_text", "left_semi"
        )
        self.table(SEARCH_HITS).supersede(
            collect_hits(existing_pages.unionByName(new_pages)), ["keyword"]
        )
        pages_table.append(new_pages)

    def _add_movies(self, responses: DataFrame) -> None:
        payloads = self.table(PAYLOADS)
        new_movies = anti_join(
            get_earliest_successful(responses, "imdb_id"), payloads.read(), ["imdb_id"]
        )
        payloads.append(
            new_movies.withColumn("shard", _shard(F.col("imdb_id"))).hint(
                "rebalance", "shard"
            )
        )

    def _add_failures(self, responses: DataFrame) -> None:
        """Insert failed responses, deduplicated by ``response_id``, and log counts of new failures."""
        failed = responses.filter(F.col("outcome") != "ok")
        inserted = insert_if_absent(
            self.table(FAILED_RESPONSES),
            failed,
            ["response_id"],
            first_by=["fetched_at"],
        )
        for kind, outcome, count in sorted(
            inserted.groupBy("request_kind", "outcome").count().collect()
        ):
            logger.warning("%d %s answers passed over as %s", count, kind, outcome)
