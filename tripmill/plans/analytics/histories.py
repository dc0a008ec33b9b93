"""Window analytics that compare each trip with the same driver's other trips, or with all trips.

Every result has one row per trip that has a matching driver, regardless of trip status. Where
possible, driver names are joined last to keep rows narrow during sorts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tripmill.functions.numbers import ratio
from tripmill.functions.trips import trip_fare
from tripmill.operators.windows import (
    with_bounded_window,
    with_ranks,
    with_row_number,
    with_running_totals,
)
from tripmill.plans.analytics.drivers import select_driver_names
from tripmill.scratch import stage

_DRIVER_KEYS = ["driver_id"]
_REQUEST_ORDER = ["requested_at", "trip_id"]


def _select_fares(trips: DataFrame, *extra_cols: str) -> DataFrame:
    return trips.select(
        "trip_id", "driver_id", trip_fare().alias("fare_amount"), *extra_cols
    )


def _with_driver_names(
    history: DataFrame, drivers: DataFrame, *metric_cols: Column | str
) -> DataFrame:
    joined = history.join(select_driver_names(drivers), "driver_id")
    return joined.select(
        "trip_id",
        "driver_id",
        "driver_name",
        "requested_at",
        "fare_amount",
        *metric_cols,
    )


def number_trips(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Number each driver's trips from 1 in request order, and sort the result by driver and trip number."""
    # Join driver names first, since a join after the sort might not preserve row order.
    history = _with_driver_names(_select_fares(trips, "requested_at"), drivers)
    return with_row_number(
        history, _DRIVER_KEYS, _REQUEST_ORDER, "trip_number", sort=True
    )


def compute_running_earnings(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Compute each driver's running fare total by request time. Trips with the same timestamp share a total."""
    fares = _select_fares(trips, "requested_at")
    sum_exprs = {"running_total": F.col("fare_amount")}
    running_totals = with_running_totals(
        fares, _DRIVER_KEYS, ["requested_at"], sum_exprs, split_ties_by="trip_id"
    )
    return _with_driver_names(running_totals, drivers, "running_total")


def compute_fare_changes(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return each fare with the driver's previous and next fares and the change from the previous one."""

    def build_lag_lead_exprs(window: WindowSpec) -> dict[str, Column]:
        return {
            "prev_fare": F.lag("fare_amount").over(window),
            "next_fare": F.lead("fare_amount").over(window),
        }

    adjacent_fares = with_bounded_window(
        _select_fares(trips, "requested_at"),
        _DRIVER_KEYS,
        _REQUEST_ORDER,
        build_lag_lead_exprs,
        before=1,
        after=1,
    )
    fare_change = (F.col("fare_amount") - F.col("prev_fare")).alias("fare_change")
    return _with_driver_names(
        adjacent_fares, drivers, "prev_fare", fare_change, "next_fare"
    )


def compute_moving_averages(
    trips: DataFrame, drivers: DataFrame, span: int
) -> DataFrame:
    """Compute the average fare and rating over each driver's last ``span`` trips, including the current one."""
    if span < 1:
        raise ValueError("span must be at least 1")

    def build_rolling_aggs(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - span, 0)
        return {
            "span_trips": F.count("*").over(rolling_window),
            "rated_trips": F.count("driver_rating").over(rolling_window),
            "fares": F.sum("fare_amount").over(rolling_window),
            "ratings": F.sum("driver_rating").over(rolling_window),
        }

    fares_with_ratings = _select_fares(trips, "requested_at", "driver_rating")
    return _with_driver_names(
        with_bounded_window(
            fares_with_ratings,
            _DRIVER_KEYS,
            _REQUEST_ORDER,
            build_rolling_aggs,
            before=span - 1,
        ),
        drivers,
        "span_trips",
        "rated_trips",
        ratio(F.col("fares"), F.col("span_trips")).alias("moving_avg_fare"),
        ratio(F.col("ratings"), F.col("rated_trips")).alias("moving_avg_rating"),
    )


def rank_fares(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Compute each trip's global rank and dense rank by fare, highest first."""
    ranked = with_ranks(
        _select_fares(trips).join(select_driver_names(drivers), "driver_id"),
        "fare_amount",
        "fare_rank",
        "fare_dense_rank",
    )
    return ranked.select(
        "trip_id", "driver_name", "fare_amount", "fare_rank", "fare_dense_rank"
    )


def compute_fare_shares(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return each fare with its driver's aggregates and its percentage of the driver and overall totals."""
    fares = _select_fares(trips)
    per_driver = fares.groupBy("driver_id").agg(
        F.count("*").alias("driver_trips"), F.sum("fare_amount").alias("driver_total")
    )
    totals = stage(select_driver_names(drivers).join(per_driver, "driver_id"))
    pct_numerator = F.col("fare_amount").cast("double") * 100
    return fares.join(totals, "driver_id").select(
        "trip_id",
        "driver_id",
        "driver_name",
        "fare_amount",
        "driver_trips",
        "driver_total",
        ratio(F.col("driver_total"), F.col("driver_trips")).alias("driver_avg"),
        ratio(pct_numerator, F.col("driver_total")).alias("pct_of_driver"),
        ratio(pct_numerator, totals.agg(F.sum("driver_total")).scalar()).alias(
            "pct_of_all"
        ),
    )
