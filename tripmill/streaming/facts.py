"""Load the ride warehouse's fact table from a stream of trips."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmill.operators.ordering import first_per_key
from tripmill.plans.warehouse.dimensions import DIMENSIONS
from tripmill.plans.warehouse.store import RideWarehouse
from tripmill.streaming import runner

logger = logging.getLogger(__name__)


def _deduplicate_trips(batch_df: DataFrame) -> DataFrame:
    """Deduplicate a batch by ``trip_id``. Most batches have no duplicates, so check just the IDs first."""
    if batch_df.groupBy("trip_id").count().filter("count > 1").isEmpty():
        return batch_df
    return first_per_key(batch_df, ["trip_id"], batch_df.columns)


def start_fact_stream(
    trips_df: DataFrame,
    warehouse: RideWarehouse,
    trigger_interval: str | None = None,
    now: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Append one fact or reject record per trip, even if the trip is redelivered.

    Each micro-batch looks up its keys in the current dimension tables, so dimensions can be loaded
    while the stream runs, and extends the calendar to its processing date. Facts are tagged with the
    run number of the latest completed batch load.
    """
    if not all(warehouse.table(dimension.spec).exists() for dimension in DIMENSIONS):
        raise ValueError(
            f"load the dimensions under {warehouse.root} first, or every trip would be skipped"
        )

    def load_batch(batch_df: DataFrame) -> None:
        as_of = now()
        warehouse.extend_calendar(as_of)
        result = warehouse.load_facts(
            _deduplicate_trips(batch_df), as_of, warehouse.progress().run
        )
        logger.info(
            "fact_trips: %d inserted, %d skipped",
            result.inserted.count(),
            result.skipped,
        )

    return runner.start(
        trips_df, load_batch, f"{warehouse.root}/fact_progress", trigger_interval
    )
