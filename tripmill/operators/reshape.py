"""Helpers that reshape rows without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a column's expression into every downstream filter that uses it, which would parse
    the same text repeatedly. A generator acts as an optimization barrier.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def explode_labelled_values(
    values: Mapping[str, Column], label_column: str, value_column: str
) -> Column:
    """Return a generator that unpivots ``values`` into one (``label_column``, ``value_column``) row per entry."""
    pairs = (
        F.struct(F.lit(name).alias(label_column), column.alias(value_column))
        for name, column in values.items()
    )
    return F.inline(F.array(*pairs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
