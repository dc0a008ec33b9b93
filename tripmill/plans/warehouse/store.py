"""Storage and load logic for the ride warehouse.

Loads are idempotent: writes insert only missing rows, dimensions load before facts, and the audit rows
that hold the high-water mark are written last. To recover from an interrupted run, rerun it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.concurrency import map_concurrently, run_concurrently
from tripmill.functions.dates import timestamp_ntz_literal
from tripmill.operators.counts import row_counts
from tripmill.operators.keys import (
    find_new_rows,
    ensure_rows_exist,
    insert_dimension_members,
)
from tripmill.operators.ordering import first_per_key
from tripmill.plans.operational.tables import TRIPS
from tripmill.plans.warehouse import facts
from tripmill.plans.warehouse.calendars import (
    FIRST_RIDE_DAY,
    build_date_dimension,
    build_time_dimension,
)
from tripmill.plans.warehouse.dimensions import DIMENSIONS, Dimension
from tripmill.plans.warehouse.tables import (
    DIM_DATE,
    DIM_TIME,
    FACT_TRIPS,
    LOAD_AUDIT,
    REJECTED_TRIPS,
)
from tripmill.schema import TableSpec
from tripmill.scratch import scratch_scope, stage
from tripmill.sources.generated import create_literal_df, create_empty_df
from tripmill.sources.table import Table, rebalance_for_write

logger = logging.getLogger(__name__)


class LoadCheckpoint(NamedTuple):
    """A completed run's number (0 before the first run) and high-water mark (the latest request time loaded)."""

    run: int
    mark: datetime | None

    def extract_start(self, lookback: timedelta = timedelta()) -> datetime | None:
        """Return the start time of an incremental extract. Late-arriving trips outside ``lookback`` are missed."""
        return self.mark - lookback if self.mark else None


class TableLoadResult(NamedTuple):
    """The result of loading one table: extracted rows, newly inserted rows and the number of rejected rows."""

    extracted: DataFrame
    inserted: DataFrame
    skipped: int = 0


@dataclass(frozen=True)
class RideWarehouse:
    """The star schema stored under ``root``.

    The date dimension extends to each load's as-of date, unless ``last_day`` sets a fixed end date. With
    ``placeholders``, the payment and promo dimensions get a placeholder member for missing values, and
    facts loaded afterwards reference it instead of having a null foreign key.
    """

    spark: SparkSession
    root: str
    last_day: date | None = None
    placeholders: bool = False

    def table(self, spec: TableSpec) -> Table:
        return Table.under(self.spark, self.root, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def dimensions(self) -> dict[Dimension, DataFrame]:
        return {dimension: self.read(dimension.spec) for dimension in DIMENSIONS}

    def calendar(self, as_of: datetime) -> tuple[date, date]:
        """Return the inclusive range of trip dates accepted by a load at ``as_of``."""
        return FIRST_RIDE_DAY, self.last_day or as_of.date()

    def progress(self) -> LoadCheckpoint:
        """Read the checkpoint of the latest completed run from the audit table."""
        audit_table = self.table(LOAD_AUDIT)
        if not audit_table.exists():
            return LoadCheckpoint(0, None)
        return LoadCheckpoint(
            *audit_table.read().agg(F.max("load_run"), F.max("high_water_mark")).first()
        )

    def open_rejects(self) -> DataFrame:
        """Return rejected trips that are still not loaded, each with its most recently recorded reason."""
        loaded_ids = self.read(FACT_TRIPS).select(
            F.col("source_trip_id").alias("trip_id")
        )
        pending_rejects = self.read(REJECTED_TRIPS).join(
            loaded_ids, "trip_id", "left_anti"
        )
        return first_per_key(
            pending_rejects, ["trip_id"], [F.desc("load_run"), "reason"]
        )

    def refresh(
        self,
        source: Mapping[TableSpec, DataFrame],
        as_of: datetime,
        after: datetime | None = None,
    ) -> int:
        """Load all dimensions, then trips requested strictly later than ``after`` (all trips if it is None).

        Returns the run number, which identifies this run's row counts in the audit table.
        """
        checkpoint = self.progress()
        run = checkpoint.run + 1
        trips = (
            source[TRIPS].filter(F.col("requested_at") > timestamp_ntz_literal(after))
            if after
            else source[TRIPS]
        )
        results = self.load_dimensions(source, as_of, run)
        results[FACT_TRIPS] = self.load_facts(trips, as_of, run)
        self._close_run(run, results, lambda: self._latest_request(checkpoint.mark))
        return run

    def replay_rejects(
        self, source: Mapping[TableSpec, DataFrame], as_of: datetime
    ) -> int:
        """Refresh the calendar and dimensions, then retry only the open rejects, regardless of age.

        The high-water mark is unchanged because no other trips are processed. Returns the run number.
        """
        checkpoint = self.progress()
        run = checkpoint.run + 1
        results = self.load_dimensions(source, as_of, run)
        with scratch_scope(self.spark):
            trips_to_retry = stage(
                source[TRIPS].join(stage(self.open_rejects()), "trip_id", "left_semi")
            )
            results[FACT_TRIPS] = self.load_facts(trips_to_retry, as_of, run)
            self._close_run(run, results, lambda: checkpoint.mark)
        return run

    def load_dimensions(
        self, source: Mapping[TableSpec, DataFrame], as_of: datetime, run: int
    ) -> dict[TableSpec, TableLoadResult]:
        """Populate the date and time dimensions and insert new members into the other five."""

        def load(dimension: Dimension) -> TableLoadResult:
            return self.load_dimension(dimension, source[dimension.source], as_of, run)

        results, _, _ = run_concurrently(
            self.spark,
            lambda: map_concurrently(self.spark, DIMENSIONS, load),
            lambda: self.extend_calendar(as_of),
            lambda: ensure_rows_exist(
                self.table(DIM_TIME), build_time_dimension(self.spark)
            ),
        )
        return {dimension.spec: result for dimension, result in results.items()}

    def extend_calendar(self, as_of: datetime) -> None:
        """Insert any dates missing from the date dimension for a load at ``as_of``."""
        ensure_rows_exist(
            self.table(DIM_DATE),
            build_date_dimension(self.spark, *self.calendar(as_of)),
        )

    def load_dimension(
        self, dimension: Dimension, df: DataFrame, as_of: datetime, run: int
    ) -> TableLoadResult:
        """Insert new members into one dimension. Existing members are never updated."""
        members = dimension.members(df, as_of, self.placeholders).withColumn(
            "load_run", F.lit(run)
        )
        return TableLoadResult(
            members,
            insert_dimension_members(
                self.table(dimension.spec), members, dimension.source.key
            ),
        )

    def load_facts(
        self, trips: DataFrame, as_of: datetime, run: int
    ) -> TableLoadResult:
        """Append facts for trips that are not yet loaded and record rejects. ``trips`` must be unique by id.

        A rejected trip is retried whenever it reappears in the input. Empty input writes nothing.
        """
        if trips.isEmpty():
            return TableLoadResult(trips, create_empty_df(self.spark, FACT_TRIPS.ddl))
        with scratch_scope(self.spark):
            resolved = stage(
                facts.resolve(trips, self.dimensions(), self.calendar(as_of))
            )
            inserted, rejected_count = run_concurrently(
                self.spark,
                lambda: self._append_facts(resolved, run),
                lambda: self._record_rejects(resolved, run),
            )
        return TableLoadResult(trips, inserted, rejected_count)

    def compact(self) -> None:
        """Compact each table's loads into one. Useful after many small runs or streaming micro-batches."""
        specs = [
            FACT_TRIPS,
            REJECTED_TRIPS,
            LOAD_AUDIT,
            *(dimension.spec for dimension in DIMENSIONS),
        ]
        map_concurrently(self.spark, specs, lambda spec: self.table(spec).compact())

    def _append_facts(self, resolved: DataFrame, run: int) -> DataFrame:
        table = self.table(FACT_TRIPS)
        new_facts = find_new_rows(
            table, resolved.filter("reason IS NULL"), ["source_trip_id"]
        )
        # Rebalancing coalesces a small month partition into one file and splits a large one across tasks.
        return table.append(
            new_facts.withColumn("load_run", F.lit(run)).hint(
                "rebalance", *FACT_TRIPS.partition_by
            )
        )

    def _record_rejects(self, resolved: DataFrame, run: int) -> int:
        rejected = facts.get_rejected_trips(resolved).withColumn("load_run", F.lit(run))
        if rejected_count := rejected.count():
            table = self.table(REJECTED_TRIPS)
            table.append(
                rebalance_for_write(
                    find_new_rows(table, rejected, ["trip_id", "reason"])
                )
            )
        return rejected_count

    def _latest_request(self, previous_mark: datetime | None) -> datetime | None:
        # Query the table rather than this run's inserts to include facts written by an interrupted run.
        fact_trips = self.read(FACT_TRIPS)
        if previous_mark:
            fact_trips = fact_trips.filter(
                (F.col("year") >= previous_mark.year)
                & (F.col("requested_at") > timestamp_ntz_literal(previous_mark))
            )
        return fact_trips.agg(F.max("requested_at")).first()[0] or previous_mark

    def _sizes(
        self, specs: Collection[TableSpec]
    ) -> dict[TableSpec, dict[str, int | None]]:
        """Return each table's ``rows_after`` and ``last_load``, scanning only loads since its last audit entry."""
        audit_table = self.table(LOAD_AUDIT)
        audited_sizes = {}
        if audit_table.exists():
            latest_size = F.max_by(F.struct("last_load", "rows_after"), "load_run")
            audited_sizes = dict(
                audit_table.read().groupBy("table_name").agg(latest_size).collect()
            )
        sizes, unaudited_rows = {}, {}
        for spec in specs:
            loads = {load.number: load for load in self.table(spec).loads()}
            last_audited_load, row_count = audited_sizes.get(spec.name, (0, 0))
            if (
                last_audited_load not in loads
            ):  # never audited, or compacted since the last audit
                last_audited_load = row_count = 0
            sizes[spec] = {
                "rows_after": row_count,
                "last_load": max(loads, default=None),
            }
            unaudited_rows[spec] = self.table(spec).scan(
                [load for load in loads.values() if load.number > last_audited_load]
            )
        for spec, row_count in row_counts(unaudited_rows).items():
            sizes[spec]["rows_after"] += row_count
        return sizes

    def _close_run(
        self,
        run: int,
        results: Mapping[TableSpec, TableLoadResult],
        get_high_water_mark: Callable[[], datetime | None],
    ) -> None:
        extracted_counts, inserted_counts, sizes, high_water_mark = run_concurrently(
            self.spark,
            lambda: row_counts(
                {spec: result.extracted for spec, result in results.items()}
            ),
            lambda: row_counts(
                {spec: result.inserted for spec, result in results.items()}
            ),
            lambda: self._sizes(results),
            get_high_water_mark,
        )
        entries = [
            {
                "load_run": run,
                "table_name": spec.name,
                "extracted": extracted_counts[spec],
                "inserted": inserted_counts[spec],
                "already_present": extracted_counts[spec]
                - inserted_counts[spec]
                - result.skipped,
                "skipped": result.skipped,
                **sizes[spec],
                "high_water_mark": high_water_mark,
            }
            for spec, result in results.items()
        ]
        self.table(LOAD_AUDIT).append(
            create_literal_df(
                self.spark, entries, LOAD_AUDIT.without_fields("finished_at").ddl
            )
        )
        for entry in entries:
            logger.info(
                "%(table_name)s: %(extracted)d extracted, %(inserted)d inserted, %(skipped)d skipped",
                entry,
            )
