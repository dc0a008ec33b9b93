"""Point-in-time matching of events to validity periods, without joining every event to every period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.windows import with_running_totals
from tripmill.scratch import stage

# Histories of up to this many periods use an array scan. Longer ones use a sweep line.
MAX_SHORT_HISTORY_PERIODS = 64


def with_covering_counts(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Count the subject's periods that contain each event (``covering``), and those with the same holder (``own``).

    ``events`` have a unique ``event_id``, a ``subject``, a ``holder`` and a ``time``. ``periods``
    assign a ``subject`` to a ``holder`` from ``start`` (inclusive) to ``end`` (exclusive), and are
    open-ended if ``end`` is null. Reversed periods cover nothing, and null matches nothing.
    """
    periods = periods.dropna(subset=["subject", "start"]).filter(
        "end IS NULL OR start < end"
    )
    hot_subjects = stage(
        periods.groupBy("subject")
        .count()
        .filter(F.col("count") > MAX_SHORT_HISTORY_PERIODS)
        .select("subject")
    )
    if hot_subjects.isEmpty():
        return _count_by_array_scan(events, periods)
    short_events, short_periods = (
        df.join(hot_subjects, "subject", "left_anti") for df in (events, periods)
    )
    long_events, long_periods = (
        stage(df.join(hot_subjects, "subject", "left_semi")) for df in (events, periods)
    )
    sweep_counts = stage(
        _count_by_sweep_line(long_events, long_periods, ["subject"], "covering")
    )
    sweep_counts = _count_by_sweep_line(
        sweep_counts, long_periods, ["subject", "holder"], "own"
    )
    return _count_by_array_scan(short_events, short_periods).unionByName(sweep_counts)


def _count_by_array_scan(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Count covering periods by scanning an array of the subject's periods, at most ``MAX_SHORT_HISTORY_PERIODS`` long."""
    histories = periods.groupBy("subject").agg(
        F.collect_list(F.struct("holder", "start", "end")).alias("_history")
    )

    def covers_event(period: Column) -> Column:
        return (period["start"] <= F.col("time")) & (
            period["end"].isNull() | (F.col("time") < period["end"])
        )

    def count_periods(period_array: Column) -> Column:
        return F.zeroifnull(F.array_size(period_array)).cast("bigint")

    joined = events.join(stage(histories), "subject", "left").withColumn(
        "_history", F.filter("_history", covers_event)
    )
    own_periods = F.filter(
        "_history", lambda period: period["holder"] == F.col("holder")
    )
    return joined.withColumns(
        {
            "covering": count_periods(F.col("_history")),
            "own": count_periods(own_periods),
        }
    ).drop("_history")


def _count_by_sweep_line(
    events: DataFrame, periods: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Count covering periods as a running total at the event's time: +1 at each period start and -1 at each end."""
    starts = periods.select(
        *keys, F.col("start").alias("time"), F.lit(1).alias("_step")
    )
    ends = periods.select(*keys, F.col("end").alias("time"), F.lit(-1).alias("_step"))
    deltas = (
        starts.union(ends)
        .dropna()
        .groupBy(*keys, "time")
        .agg(F.sum("_step").alias("_step"))
    )
    timeline = events.withColumn("_step", F.lit(0)).unionByName(
        stage(deltas), allowMissingColumns=True
    )
    counted = with_running_totals(
        timeline,
        keys,
        ["time"],
        {output_column: F.col("_step")},
        split_ties_by="event_id",
    )
    return counted.filter(F.col("event_id").isNotNull()).drop("_step")
