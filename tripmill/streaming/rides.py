"""Streaming ingestion of the ride feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmill.concurrency import run_concurrently
from tripmill.operators.keys import insert_if_absent, read_in_key_range
from tripmill.operators.ordering import first_per_key
from tripmill.operators.rulebook import RuleRegistry
from tripmill.plans.rides.feed import arrival_order, parse_daily_lines
from tripmill.plans.rides.tables import (
    QUARANTINED_FEED_LINES,
    RIDE_FILE_LINES,
    RIDES,
    SOURCED_RIDES,
)
from tripmill.scratch import scratch_scope, stage
from tripmill.sources.table import Table, rebalance_for_write
from tripmill.streaming import runner

# The rides table, with lineage columns that identify each ride's source line.
STREAMED_RIDES = SOURCED_RIDES.with_fields(
    *RIDE_FILE_LINES.pick("arrived_at", "line_id")
)


@dataclass(frozen=True)
class RideStream:
    """Deduplicates the feed into the ``rides`` table, keeping the earliest arrival of each ride.

    Lines may be processed out of order. A line that arrived before the stored one supersedes it, so
    the table is corrected without being rewritten. A ride stored by a batch load is never replaced.
    """

    spark: SparkSession
    root: str

    @property
    def quarantine(self) -> Table:
        """The table of invalid lines and their rejection reasons."""
        return Table.under(self.spark, self.root, QUARANTINED_FEED_LINES)

    @property
    def table(self) -> Table:
        return Table.under(self.spark, self.root, STREAMED_RIDES)

    def start(
        self, lines_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume ingesting a stream of feed lines."""
        return runner.start(
            lines_df, self.apply_batch, f"{self.root}/ride_progress", trigger_interval
        )

    def rides(self) -> DataFrame:
        """Return one row per ride, with its source file."""
        return self.table.read().select(*SOURCED_RIDES.columns)

    def compact(self) -> None:
        """Compact each table into a single load. The stream must not be running."""
        run_concurrently(self.spark, self.table.compact, self.quarantine.compact)

    def apply_batch(self, lines_df: DataFrame) -> None:
        """Upsert new rides and earlier arrivals of existing rides, and quarantine invalid lines.

        Lines are validated against the table's rules in effect when the batch is processed.
        """
        is_invalid = F.col("problems").isNotNull()
        effective_spec = RuleRegistry(self.table).amended(RIDES)
        with scratch_scope(self.spark):
            parsed_df = stage(
                parse_daily_lines(lines_df, effective_spec).withColumn(
                    "line", F.when(is_invalid, F.col("line"))
                )
            )
            valid_df = parsed_df.filter(~is_invalid)
            invalid_df = parsed_df.filter(is_invalid)
            run_concurrently(
                self.spark,
                lambda: self._store(valid_df),
                lambda: self._set_aside(invalid_df),
            )

    def _store(self, valid_df: DataFrame) -> None:
        rides_df = valid_df.withColumnRenamed("file_name", "source_file")
        deduplicated_df = first_per_key(
            rides_df, ["ride_id"], ["arrived_at", "line_id"]
        )
        if not self.table.exists():
            self.table.append(deduplicated_df)
            return
        existing_df = read_in_key_range(self.table, valid_df, "ride_id").select(
            "ride_id", arrival_order().alias("holder")
        )
        is_new = F.col("holder").isNull()
        upserts_df = stage(
            deduplicated_df.join(existing_df, "ride_id", "left").filter(
                is_new | (arrival_order() < F.col("holder"))
            )
        )
        self.table.append(upserts_df.filter(is_new))
        if not (updates_df := upserts_df.filter(~is_new)).isEmpty():
            self.table.supersede(rebalance_for_write(updates_df), ["ride_id"])

    def _set_aside(self, invalid_df: DataFrame) -> None:
        if not invalid_df.isEmpty():
            quarantine_df = invalid_df.select(
                *RIDE_FILE_LINES.columns, F.col("problems").alias("reason")
            )
            insert_if_absent(
                self.quarantine, quarantine_df, ["line_id"], first_by=["arrived_at"]
            )
