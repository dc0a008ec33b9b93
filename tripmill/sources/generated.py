"""DataFrames generated from literals and series, without reading from storage."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as seed values or a log entry.

    The rows are embedded in the query plan, so no Python worker is started to read them.
    """
    json_literal = F.lit(json.dumps(list(rows), default=str))
    parsed_rows = F.from_json(
        json_literal, f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed_rows))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    return spark.sql(
        f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) WHERE false"
    )


def date_series(
    spark: SparkSession, start_date: date, end_date: date, column_name: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    num_days = max((end_date - start_date).days + 1, 0)
    start = F.lit(start_date.isoformat()).cast("date")
    return spark.range(num_days, numPartitions=1).select(
        F.date_add(start, F.col("id").cast("int")).alias(column_name)
    )
