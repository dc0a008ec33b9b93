"""The date and time dimensions, which are generated rather than extracted."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions import dates
from tripmill.sources.generated import date_series

# Trips outside the calendar range are assumed to have invalid timestamps. A warehouse's calendar normally
# extends to each load date; the standard queries use this fixed range so that their results are reproducible.
FIRST_RIDE_DAY = date(2023, 1, 1)
RIDE_CALENDAR = (FIRST_RIDE_DAY, date(2026, 12, 31))

# Inclusive hour range for each time-of-day bucket; all other hours map to "Night".
_PARTS_OF_DAY = {"Morning": (6, 11), "Afternoon": (12, 16), "Evening": (17, 20)}


def build_date_dimension(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build one row per day, with its date key, calendar attributes, ISO week and English month and day names."""
    day = F.col("full_date")
    weekday = dates.day_of_week(day)
    return date_series(spark, start_date, end_date, "full_date").select(
        dates.date_key(day).alias("date_key"),
        day,
        F.year(day).cast("smallint").alias("year"),
        F.quarter(day).cast("smallint").alias("quarter"),
        F.month(day).cast("smallint").alias("month"),
        dates.date_label(day, "MMMM").alias("month_name"),
        F.weekofyear(day).cast("smallint").alias("week_of_year"),
        weekday.cast("smallint").alias("day_of_week"),
        dates.date_label(day, "EEEE").alias("day_name"),
        weekday.isin(0, 6).alias("is_weekend"),
    )


def build_time_dimension(spark: SparkSession) -> DataFrame:
    """The 96 quarter hours of a day, keyed HHMM."""
    hour = F.floor(F.col("id") / 4)
    minute = F.col("id") % 4 * 15
    time_of_day_cases = (
        F.when(hour.between(*hour_range), name)
        for name, hour_range in _PARTS_OF_DAY.items()
    )
    return spark.range(24 * 4, numPartitions=1).select(
        (hour * 100 + minute).cast("int").alias("time_key"),
        hour.cast("smallint").alias("hour"),
        minute.cast("smallint").alias("minute_bucket"),
        F.concat_ws(
            ":", dates.pad_two_digits(hour), dates.pad_two_digits(minute)
        ).alias("time_label"),
        F.coalesce(*time_of_day_cases, F.lit("Night")).alias("time_of_day"),
        dates.is_rush_hour(hour).alias("is_rush_hour"),
    )
