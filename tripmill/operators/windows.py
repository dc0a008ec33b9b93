"""Skew-tolerant ordered window functions.

Spark sorts each window group in a single task. This module first detects the hot groups that are too
large for that and range-partitions them into consecutive slices. The window runs per slice, and what a
slice needs from its neighbours (a running offset or a few boundary rows) is computed separately and added.
Results match those of a plain window, and a table with no hot groups uses the plain window directly.

With ``p`` shuffle partitions there are at most ``2p`` hot groups and ``3p`` slices, regardless of data
size. That bounds everything collected or broadcast in this module.

The input is read more than once, so stage it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmill.operators.joins import join_null_safe
from tripmill.scratch import stage

# Groups with fewer rows than this setting are never sliced, since sorting them directly is faster.
MIN_HOT_ROWS_SETTING = "spark.tripmill.window.minHotRows"
_DEFAULT_MIN_HOT_ROWS = "20000"

_SLICE = "_slice"
_UNSLICED = -1


class _Sliced(NamedTuple):
    """All ``rows``, the skew-safe window partition columns (``groups``), and the ``hot`` rows if any were sliced."""

    rows: DataFrame
    groups: list[str]
    hot: DataFrame | None


def _hot_group_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for rows in groups larger than half an average shuffle partition, or None if there are none."""
    if not keys:
        return F.lit(True)
    conf = df.sparkSession.conf
    max_hot_groups = 2 * int(conf.get("spark.sql.shuffle.partitions"))
    min_rows = int(conf.get(MIN_HOT_ROWS_SETTING, _DEFAULT_MIN_HOT_ROWS))

    # A hash collision only slices two groups together; the windows still partition by the actual keys.
    group_hash = F.xxhash64(*keys)
    sizes = df.groupBy(group_hash.alias("group")).count()
    # Small groups are combined under a null key. The rollup's grand total also has a null key and is the largest.
    rolled_up = sizes.rollup(F.when(F.col("count") >= min_rows, F.col("group"))).agg(
        F.sum("count").alias("size")
    )
    largest = rolled_up.orderBy(F.desc("size")).take(max_hot_groups + 2)
    hot_groups = [
        hashed
        for hashed, size in largest
        if hashed is not None and size * max_hot_groups > largest[0].size
    ]
    return group_hash.isin(hot_groups) if hot_groups else None


def _slice_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> _Sliced:
    is_hot = _hot_group_predicate(df, keys)
    if is_hot is None:
        return _Sliced(df, list(keys), None)
    # Range boundaries vary between executions, so stage the slices to keep them stable.
    hot_df = stage(
        df.filter(is_hot)
        .repartitionByRange(*keys, *order_by)
        .withColumn(_SLICE, F.spark_partition_id())
    )
    unsliced_df = df.filter(~is_hot).withColumn(_SLICE, F.lit(_UNSLICED))
    return _Sliced(unsliced_df.unionByName(hot_df), [*keys, _SLICE], hot_df)


def _add_slice_offsets(
    df: DataFrame,
    hot_df: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, Column],
    slice_order: Column,
) -> DataFrame:
    """Offset each named column by the sum of its amount over the group's preceding slices in ``slice_order``."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(slice_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_columns = {name: f"_carried_{name}" for name in amounts}
    sums = (
        F.sum(F.sum(amount)).over(preceding).alias(offset_columns[name])
        for name, amount in amounts.items()
    )
    slice_offsets = hot_df.groupBy(*keys, _SLICE).agg(*sums)
    joined = join_null_safe(df, F.broadcast(slice_offsets), [*keys, _SLICE], "left")

    # Ignore null operands, as SUM does.
    dtypes = dict(df.dtypes)
    for name, offset_column in offset_columns.items():
        joined = joined.withColumn(
            name,
            F.coalesce(F.col(name) + F.col(offset_column), name, offset_column).cast(
                dtypes[name]
            ),
        )
    return joined.drop(*offset_columns.values())


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
    sort: bool = False,
) -> DataFrame:
    """Number each group's rows from 1, as a bigint since a group may exceed two billion rows.

    With ``sort``, the result is ordered by group and row number. The window then runs on range
    partitions, so a single shuffle and sort serve both the window and the output order.
    """
    sliced = _slice_hot_groups(df, keys, order_by)
    numbered = sliced.rows.repartitionByRange(*sliced.groups) if sort else sliced.rows
    window = Window.partitionBy(*sliced.groups).orderBy(*order_by)
    numbered = numbered.withColumn(
        output_column, F.row_number().over(window).cast("bigint")
    )
    if sliced.hot is not None:
        numbered = _add_slice_offsets(
            numbered, sliced.hot, keys, {output_column: F.lit(1)}, F.asc(_SLICE)
        )
    return (numbered.orderBy(*sliced.groups, *order_by) if sort else numbered).drop(
        _SLICE
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    split_ties_by: str | None = None,
) -> DataFrame:
    """Add a running total of each amount within each group. Tied rows share a total.

    Tied rows normally stay in one slice. If very many rows may tie, pass a unique column as
    ``split_ties_by`` to split them across slices; ``order_by`` must then be plain column names.
    """
    sliced = _slice_hot_groups(
        df, keys, [*order_by, split_ties_by] if split_ties_by else order_by
    )
    window = Window.partitionBy(*sliced.groups).orderBy(*order_by)
    totals = sliced.rows.withColumns(
        {name: F.sum(amount).over(window) for name, amount in amounts.items()}
    )
    if sliced.hot is None:
        return totals

    totals = _add_slice_offsets(totals, sliced.hot, keys, amounts, F.asc(_SLICE))
    if split_ties_by:
        # Totals at the end of a slice must also include tied rows in later slices.
        tie_keys = [*keys, *order_by]
        slice_ends = sliced.hot.groupBy(*sliced.groups).agg(
            F.max(F.struct(*order_by)).alias("_end")
        )
        boundary_rows = join_null_safe(
            sliced.hot,
            F.broadcast(slice_ends.select(*keys, "_end.*")),
            tie_keys,
            "left_semi",
        )
        totals = _add_slice_offsets(
            totals, boundary_rows, tie_keys, amounts, F.desc(_SLICE)
        )
    return totals.drop(_SLICE)


def _replicate_boundary_rows(
    hot_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    overlap: int,
    sort_direction: Callable[[str], Column],
) -> DataFrame:
    """Copy the ``overlap`` rows at one end of each slice to the slices whose window frames need them.

    The targets are the adjacent slice, plus further slices if those in between have too few rows.
    """
    window = Window.partitionBy(*keys).orderBy(sort_direction(_SLICE))
    size = F.count("*")
    spans = hot_df.groupBy(*keys, _SLICE).agg(
        size.alias("_size"), F.sum(size).over(window).alias("_end")
    )
    neighbours = F.collect_list(F.struct(_SLICE, "_end")).over(
        window.rowsBetween(-overlap, -1)
    )
    targets = F.filter(
        "_nearby",
        lambda neighbour: F.col("_end") - F.col("_size") - neighbour["_end"] < overlap,
    )
    slice_mapping = spans.withColumn("_nearby", neighbours).select(
        *keys, _SLICE, F.explode(targets[_SLICE]).alias("_to")
    )

    row_number = F.row_number().over(
        Window.partitionBy(*keys, _SLICE).orderBy(*map(sort_direction, order_by))
    )
    boundary_rows = hot_df.withColumn("_place", row_number).filter(
        F.col("_place") <= overlap
    )
    replicas = join_null_safe(
        boundary_rows, F.broadcast(slice_mapping), [*keys, _SLICE]
    )
    return replicas.withColumn(_SLICE, F.col("_to")).drop("_place", "_to")


def with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that use at most ``before`` preceding rows and ``after`` following rows.

    ``build_columns`` receives the ordered window and returns the new columns by name: lags, leads and
    moving aggregates. ``order_by`` is ascending and must be unique within a group.
    """
    sliced = _slice_hot_groups(df, keys, order_by)
    window = Window.partitionBy(*sliced.groups).orderBy(*order_by)
    if sliced.hot is None:
        return df.withColumns(build_columns(window))

    padded = sliced.rows.withColumn("_lent", F.lit(False))
    for overlap, sort_direction in ((before, F.desc), (after, F.asc)):
        if overlap:
            replicas = _replicate_boundary_rows(
                sliced.hot, keys, order_by, overlap, sort_direction
            )
            padded = padded.unionByName(replicas.withColumn("_lent", F.lit(True)))
    return (
        padded.withColumns(build_columns(window))
        .filter(~F.col("_lent"))
        .drop(_SLICE, "_lent")
    )


def with_ranks(
    df: DataFrame, value_column: str, rank_column: str, dense_rank_column: str
) -> DataFrame:
    """Add a global rank and dense rank by ``value_column``, descending with nulls last.

    Only the distinct values are sorted; their ranks are then joined back to the rows.
    """
    counts = df.groupBy(value_column).agg(F.count("*").alias("_tied"))
    totals = with_running_totals(
        counts,
        [],
        [F.desc(value_column)],
        {rank_column: F.col("_tied"), dense_rank_column: F.lit(1)},
    )
    ranks = totals.withColumn(
        rank_column, F.col(rank_column) - F.col("_tied") + 1
    ).drop("_tied")
    return join_null_safe(df, stage(ranks), [value_column])
