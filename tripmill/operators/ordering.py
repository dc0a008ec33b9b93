"""Top-N selection, row numbering and pagination, without moving a whole table or group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.operators.windows import with_row_number
from tripmill.scratch import stage

# Limits up to this size are applied within each task, before any shuffle. It is the default
# of spark.sql.optimizer.windowGroupLimitThreshold. Larger limits use a distributed sort.
SMALL_ROW_LIMIT = 1_000

# As documented, monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_BITS = 33


def asc_nulls_last(column: Column | str) -> Column:
    """Sort ascending, treating null as larger than any value; Spark's default is the opposite."""
    return F.asc_nulls_last(column)


def desc_nulls_first(column: Column | str) -> Column:
    """Sort descending, treating null as larger than any value."""
    return F.desc_nulls_first(column)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the first row, or the first ``limit`` rows, for each key in the given order.

    Spark plans this window with a partial ``WindowGroupLimit`` before the shuffle, so each task
    shuffles at most ``limit`` rows per key, and no task receives all the rows of a hot key.
    """
    if limit <= SMALL_ROW_LIMIT:
        numbered = df.withColumn(
            "_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        numbered = with_row_number(df, keys, order_by, "_place")
    return numbered.filter(F.col("_place") <= limit).drop("_place")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a global row number in the given order, starting at 1 and without gaps.

    The table is sorted across the cluster and staged with each row's index within its partition. Only
    the partition row counts are collected, to compute the offsets that turn those indexes into one sequence.
    """
    indexed = stage(
        df.orderBy(*order_by).withColumn(output_column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_column, _ROW_BITS).cast("int")
    row_index = F.col(output_column).bitwiseAND((1 << _ROW_BITS) - 1)

    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset_array = F.expr(f"array({', '.join(map(str, offsets))})")
    return indexed.withColumn(output_column, offset_array[partition_id] + row_index)


def paginate(
    df: DataFrame, order_by: Sequence[Column | str], size: int, offset: int = 0
) -> DataFrame:
    """Skip ``offset`` rows and return the next ``size``, with their ``position`` in the global order.

    End ``order_by`` with a unique column so that successive pages neither overlap nor miss a row.
    """
    if size < 0 or offset < 0:
        raise ValueError("size and offset must not be negative")
    end = offset + size
    if end <= SMALL_ROW_LIMIT:
        top_rows = df.orderBy(*order_by).limit(end)
        numbered = top_rows.withColumn(
            "position", F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        )
    else:
        numbered = number_rows(df, order_by, "position")
    return numbered.filter(F.col("position").between(offset + 1, end)).orderBy(
        "position"
    )
