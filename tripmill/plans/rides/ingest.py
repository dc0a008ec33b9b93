"""Full and incremental loads of the rides table from a drop folder of daily CSV files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.concurrency import run_concurrently
from tripmill.operators.changes import delete_where
from tripmill.operators.constraints import ConstraintViolation
from tripmill.operators.joins import with_child_aggregates
from tripmill.operators.keys import insert_if_absent
from tripmill.operators.rulebook import RuleRegistry
from tripmill.plans.rides.feed import DAILY_FILE_PATTERN, batch_date
from tripmill.plans.rides.tables import (
    FILE_LEDGER,
    QUARANTINED_LINES,
    RIDES,
    SOURCED_RIDES,
)
from tripmill.scratch import scratch_scope, stage
from tripmill.sources.csv_lines import parse_lines, format_unquoted_line
from tripmill.sources.drop_folder import DropFolder
from tripmill.sources.generated import create_literal_df
from tripmill.sources.table import Table, rebalance_for_write

logger = logging.getLogger(__name__)

# Deduplication order: only the first line for each ride id is loaded.
_LINE_ORDER = ("source_file", "position")


class ReloadCounts(NamedTuple):
    loaded: int
    quarantined: int


def _read_validated_lines(
    source: DropFolder, file_names: Sequence[str], target: Table
) -> DataFrame:
    """Parse the files' data lines and validate them against the target's declared and adopted constraints."""
    lines = parse_lines(
        source.read_lines(file_names), RuleRegistry(target).amended(RIDES)
    )
    return lines.withColumn("source_file", F.col("file_name"))


def reload_rides(source: DropFolder, root: str, strict: bool = False) -> ReloadCounts:
    """Overwrite the rides table under ``root`` with the contents of all daily files.

    The quarantine table is overwritten with invalid lines and lines that duplicate an earlier ride id.
    With ``strict``, any such line raises ``ConstraintViolation`` instead. Existing rides are preserved if
    reading, validating or writing the new ones fails. The ledger is overwritten last and marks every file
    as loaded, with its loaded row count, so that incremental runs resume from the reload.
    """
    target = DailyIngest.under(source.spark, root)
    file_names = source.names(DAILY_FILE_PATTERN)
    with scratch_scope(source.spark):
        lines = _with_reject_reason(
            _stage_compact_lines(
                _read_validated_lines(source, file_names, target.rides)
            )
        )
        is_accepted = F.col("reason").isNull()
        if strict and (rejected_line := lines.filter(~is_accepted).first()):
            raise ConstraintViolation(
                f"{rejected_line.file_name} has a bad line: {rejected_line.reason}"
            )
        # Safe to collect: the ledger statistics have only one row per daily file.
        file_stats, _ = run_concurrently(
            source.spark,
            lambda: _compute_file_stats(
                file_names, lines, F.count_if(is_accepted).alias("row_count")
            ).collect(),
            lambda: target.quarantine.replace(
                rebalance_for_write(lines.filter(~is_accepted))
            ),
        )
        target.rides.replace(lines.filter(is_accepted))
    entries = [row.asDict() | {"status": "loaded"} for row in file_stats]
    target.ledger.replace(
        create_literal_df(
            source.spark, entries, FILE_LEDGER.without_fields("processed_at").ddl
        )
    )
    loaded_count = sum(row.row_count for row in file_stats)
    counts = ReloadCounts(
        loaded_count, sum(row.data_lines for row in file_stats) - loaded_count
    )
    logger.info("rides reloaded: %d loaded, %d quarantined", *counts)
    return counts


def _stage_compact_lines(lines: DataFrame) -> DataFrame:
    """Stage parsed lines, omitting raw text that the parsed values reproduce exactly and rebuilding it on read."""
    raw_line = F.col("line")
    reconstructed_line = format_unquoted_line(RIDES)
    return stage(
        lines.withColumn("line", F.when(raw_line != reconstructed_line, raw_line))
    ).withColumn("line", F.coalesce(raw_line, reconstructed_line))


def _compute_file_stats(
    file_names: Sequence[str], lines: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Compute the ledger statistics for each file, including files with no data lines."""
    line_stats = lines.groupBy(F.col("file_name").alias("filename")).agg(
        F.count("*").alias("data_lines"),
        F.count("problems").alias("invalid_lines"),
        F.min("problems").alias("reason"),
        *extra_aggregates,
    )
    files = create_literal_df(
        lines.sparkSession,
        [{"filename": name} for name in file_names],
        "filename string",
    )
    return (
        files.join(line_stats, "filename", "left")
        .fillna(0)
        .withColumn("batch_date", batch_date(F.col("filename")))
    )


def _with_reject_reason(lines: DataFrame) -> DataFrame:
    """Add a ``reason`` to invalid and duplicate lines. Only ids and line positions are shuffled to find duplicates."""
    line_position = F.struct(*_LINE_ORDER)
    duplicate_keys = (
        lines.filter(F.col("problems").isNull())
        .groupBy("ride_id")
        .agg(F.min(line_position).alias("first_place"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    reason = F.coalesce(
        "problems", F.when(line_position > F.col("first_place"), "ride_id:repeated")
    )
    return lines.join(stage(duplicate_keys), "ride_id", "left").withColumn(
        "reason", reason
    )


@dataclass(frozen=True)
class DailyIngest:
    """Incremental load that processes each daily file once, accepting or rejecting it as a whole.

    Files are tracked by name, so late-arriving files are still loaded. The ledger is written last
    and all earlier writes are idempotent, so an interrupted run can safely be retried.
    """

    rides: Table
    quarantine: Table
    ledger: Table

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> DailyIngest:
        """Create a job with its rides, quarantine and ledger tables under ``root``."""
        return cls(
            *(
                Table.under(spark, root, spec)
                for spec in (SOURCED_RIDES, QUARANTINED_LINES, FILE_LEDGER)
            )
        )

    def pending_files(self, source: DropFolder) -> list[str]:
        """Return the sorted names of daily files not yet in the ledger, which has one row per file."""
        processed_files = {
            entry.filename for entry in self.ledger.read().select("filename").collect()
        }
        return [
            name
            for name in source.names(DAILY_FILE_PATTERN)
            if name not in processed_files
        ]

    def run(self, source: DropFolder) -> list[str]:
        """Load or reject every pending file and return their names.

        The files are processed in a single batch, with the same result as processing them in name order.
        """
        file_names = self.pending_files(source)
        if not file_names:
            logger.info("no new files in %s", source.path)
            return file_names
        with scratch_scope(source.spark):
            raw_line_if_invalid = F.when(F.col("problems").isNotNull(), F.col("line"))
            lines = stage(
                _read_validated_lines(source, file_names, self.rides).withColumn(
                    "line", raw_line_if_invalid
                )
            )
            status = F.when(F.col("invalid_lines") > 0, "rejected").otherwise("loaded")
            file_stats = stage(
                _compute_file_stats(file_names, lines).withColumn("status", status)
            )
            run_concurrently(
                source.spark,
                lambda: self._store_rides(lines, file_stats),
                lambda: self._set_aside(lines),
            )
            self._record(file_names, file_stats)
        return file_names

    def reconcile(self) -> DataFrame:
        """Return each loaded file's ledger row count alongside its row count and total fare in the rides table."""
        loaded_files = (
            self.ledger.read()
            .filter("status = 'loaded'")
            .selectExpr("filename", "row_count AS ledger_rows")
        )
        stored_rides = self.rides.read().withColumnRenamed("source_file", "filename")
        aggregates = {"stored_rows": F.count("*"), "stored_fare": F.sum("fare_amount")}
        return with_child_aggregates(loaded_files, stored_rides, "filename", aggregates)

    def forget_rejected(self, file_name: str) -> bool:
        """Reset a rejected file so the next run retries its corrected version; return whether it had been rejected."""
        is_rejected = (F.col("filename") == file_name) & (F.col("status") == "rejected")
        if self.ledger.read().filter(is_rejected).isEmpty():
            return False
        delete_where(self.quarantine, F.col("file_name") == file_name)
        delete_where(self.ledger, is_rejected)
        return True

    def _store_rides(self, lines: DataFrame, file_stats: DataFrame) -> None:
        valid_files = file_stats.filter(F.col("status") == "loaded").select(
            F.col("filename").alias("source_file")
        )
        insert_if_absent(
            self.rides,
            lines.join(valid_files, "source_file", "left_semi"),
            ["ride_id"],
            _LINE_ORDER,
        )

    def _set_aside(self, lines: DataFrame) -> None:
        invalid_lines = lines.filter(F.col("problems").isNotNull()).withColumnRenamed(
            "problems", "reason"
        )
        quarantined_files = self.quarantine.read().select("file_name").distinct()
        self.quarantine.append(
            rebalance_for_write(
                invalid_lines.join(quarantined_files, "file_name", "left_anti")
            )
        )

    def _record(self, file_names: Sequence[str], file_stats: DataFrame) -> None:
        # Count from the table rather than this batch to include rows written by an interrupted run.
        loaded_rides = (
            self.rides.read()
            .select(F.col("source_file").alias("filename"))
            .filter(F.col("filename").isin(*file_names))
        )
        stats_with_counts = with_child_aggregates(
            file_stats, loaded_rides, "filename", {"row_count": F.count("*")}
        )
        entries = self.ledger.append(stats_with_counts)
        for entry in sorted(entries.collect()):
            if entry.status == "loaded":
                logger.info("%s: %d rides added", entry.filename, entry.row_count)
            else:
                logger.warning(
                    "%s rejected: %d invalid lines (%s)",
                    entry.filename,
                    entry.invalid_lines,
                    entry.reason,
                )
