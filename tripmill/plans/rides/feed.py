"""Parse, validate and upsert the daily CSV feed of rides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.rulebook import RuleRegistry
from tripmill.plans.rides.tables import RIDES
from tripmill.schema import TableSpec
from tripmill.scratch import stage
from tripmill.sources.csv_lines import explode_problems, parse_lines
from tripmill.sources.table import Table

DAILY_FILE_PATTERN = r"rides_([0-9]{8})\.csv"


def batch_date(file_name: Column) -> Column:
    """Parse the batch date from a daily file name, returning null if it is not a valid date."""
    batch_date = F.try_to_date(
        F.regexp_extract(file_name, DAILY_FILE_PATTERN, 1), "yyyyMMdd"
    )
    return F.when(F.year(batch_date) > 0, batch_date)


def arrival_order() -> Column:
    """Return a sort key that orders feed lines by arrival time, then line id."""
    return F.struct("arrived_at", "line_id")


def parse_daily_lines(lines: DataFrame, spec: TableSpec = RIDES) -> DataFrame:
    """Parse the daily files' data lines into typed rows with a ``problems`` column, ignoring other files."""
    daily_lines = lines.filter(F.col("file_name").rlike(rf"\A{DAILY_FILE_PATTERN}\z"))
    return parse_lines(daily_lines, spec)


def parse_valid_rides(lines: DataFrame, spec: TableSpec = RIDES) -> DataFrame:
    """Return the valid rides from the daily files, including duplicates."""
    return (
        parse_daily_lines(lines, spec)
        .filter(F.col("problems").isNull())
        .drop("line", "problems")
    )


def find_line_violations(lines: DataFrame) -> DataFrame:
    """Return one row per violation of the rides schema, checking all lines regardless of file name."""
    return explode_problems(parse_lines(lines, RIDES)).select(
        "line_id", "column_name", "rule", "file_name"
    )


def find_key_conflicts(rides: DataFrame, lines: DataFrame) -> DataFrame:
    """Find ride ids that occur more than once across the table and the feed.

    A ``versions`` count of 1 means harmless exact duplicates; more means conflicting values. Valid lines
    start with the ride id, so duplicates are detected from the first field and only those lines are fully parsed.
    """
    first_field = F.btrim(F.substring_index("line", ",", 1), F.lit('"'))
    lines = lines.withColumn(
        "leading_id",
        F.when(first_field.rlike(r"\A-?\d+\z"), first_field.try_cast("bigint")),
    )
    all_ids = lines.select("leading_id").dropna().union(rides.select("ride_id"))
    candidate_ids = stage(
        all_ids.groupBy("leading_id").count().filter("count > 1").select("leading_id")
    )

    existing_rides = rides.join(candidate_ids.toDF("ride_id"), "ride_id", "left_semi")
    incoming_rides = parse_valid_rides(
        lines.join(candidate_ids, "leading_id", "left_semi")
    )
    combined_rides = existing_rides.unionByName(
        incoming_rides, allowMissingColumns=True
    )
    version_counts = combined_rides.groupBy(*RIDES.columns, "file_name").count()
    key_stats = version_counts.groupBy("ride_id").agg(
        F.sum("count").alias("copies"),
        F.count_distinct(F.struct(*RIDES.columns)).alias("versions"),
        F.count_distinct("file_name").alias("file_count"),
        F.bool_or(F.col("file_name").isNull()).alias("in_table"),
    )
    return key_stats.filter(F.col("copies") > 1)


def merge_ratings(table: Table, lines: DataFrame) -> DataFrame:
    """Upsert the feed into a stored rides table and return the result.

    A new ride is inserted from its earliest valid line. After that, only its rating is updated, using
    the latest non-null value. If the table spec has an ``action`` column, it records each ride's merge
    action. The feed is deduplicated to one row per ride before it is joined to the table.
    """
    value_struct = F.struct(
        *(name for name in table.spec.columns if name not in ("ride_id", "action"))
    )
    incoming_rides = (
        parse_valid_rides(lines, RuleRegistry(table).amended(RIDES))
        .withColumnRenamed("file_name", "source_file")
        .groupBy("ride_id")
        .agg(
            F.min_by(value_struct, arrival_order()).alias("first"),
            F.max_by(
                "rating", F.when(F.col("rating").isNotNull(), arrival_order())
            ).alias("last_rating"),
        )
    )
    existing_rides = table.read().select("ride_id", value_struct.alias("stored"))
    rating = F.coalesce("last_rating", "stored.rating")
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(rating.eqNullSafe(F.col("stored.rating")), "unchanged")
        .otherwise("updated")
    )
    merged_rides = existing_rides.join(incoming_rides, "ride_id", "full").select(
        "ride_id",
        F.coalesce("stored", "first").withField("rating", rating).alias("ride"),
        action.alias("action"),
    )
    return table.replace(merged_rides.select("ride_id", "ride.*", "action"))
