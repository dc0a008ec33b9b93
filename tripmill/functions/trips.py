"""Metrics derived from the columns of the operational trips table.

Reports round half away from zero, as on a receipt. The warehouse rounds half to even to avoid bias
when summing many fact rows. The two results can differ by one in the last decimal place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defined as SQL strings so that saved views can reuse them.
FARE_SQL = "CAST(round(base_fare * surge_multiplier + (tip_amount - discount_amount), 2) AS DECIMAL(14,2))"
SECONDS_SQL = "CAST(completed_at - requested_at AS DECIMAL(18,6))"
MINUTES_SQL = f"CAST({SECONDS_SQL} AS DOUBLE) / 60"


def is_completed() -> Column:
    return F.col("status") == "completed"


def is_cancelled() -> Column:
    return F.col("status") == "cancelled"


def trip_fare() -> Column:
    """Return the passenger fare: base fare times surge, plus tip, minus discount, rounded half away from zero."""
    return F.expr(FARE_SQL)


def warehouse_fare() -> Column:
    """Return the warehouse fare, treating null components as 0 and rounding half to even."""
    base, surge, tip, discount = map(
        F.zeroifnull, ("base_fare", "surge_multiplier", "tip_amount", "discount_amount")
    )
    return F.bround(base * surge + (tip - discount), 2).cast("decimal(14,2)")


def trip_seconds() -> Column:
    """Return exact seconds from request to completion for any status, or null if ``completed_at`` is null."""
    return F.expr(SECONDS_SQL)


def trip_minutes() -> Column:
    """Return unrounded minutes from request to completion for any status, or null if ``completed_at`` is null."""
    return F.expr(MINUTES_SQL)


def warehouse_minutes() -> Column:
    """Return the warehouse duration in minutes for completed trips only, rounded half to even to one decimal."""
    return F.when(is_completed(), F.bround(trip_seconds() / 60, 1)).cast(
        "decimal(12,1)"
    )
