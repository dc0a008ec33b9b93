"""Idempotent inserts and stable surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.operators.joins import anti_join
from tripmill.operators.ordering import first_per_key
from tripmill.sources.table import Table

# The surrogate key of the unknown member, which represents null. Real members have positive keys.
PLACEHOLDER_KEY = 0

# New members are numbered in this many independent hash buckets, so up to that many tasks can run in parallel.
_KEY_BUCKETS = 65_536


def read_in_key_range(table: Table, df: DataFrame, key: str) -> DataFrame:
    """Read the existing rows whose ``key`` lies between its minimum and maximum in ``df``.

    Ids mostly increase over time, so Parquet statistics let a new batch skip most of a large table.
    """
    existing = table.read()
    if not table.exists():
        return existing
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    return existing.filter(F.col(key).between(min_key, max_key))


def find_new_rows(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    first_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the rows whose keys are not in the table yet.

    ``df`` must be unique by ``keys``, unless ``first_by`` gives a sort order to deduplicate by.
    As with a unique constraint, a row with a null in a nullable key never conflicts.
    """
    existing = read_in_key_range(table, df, keys[0])
    if not first_by:
        return df.join(existing, list(keys), "left_anti")
    nullable_keys = [field.name for field in table.spec.pick(*keys) if field.nullable]
    has_null_key = F.expr(
        " OR ".join(f"`{name}` IS NULL" for name in nullable_keys) or "false"
    )
    deduplicated = first_per_key(df.filter(~has_null_key), keys, first_by)
    return anti_join(deduplicated, existing, keys).unionByName(df.filter(has_null_key))


def insert_if_absent(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    first_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Append the rows from ``find_new_rows`` and return them as stored. The first write of a key wins."""
    return table.append(find_new_rows(table, df, keys, first_by))


def ensure_rows_exist(table: Table, df: DataFrame) -> None:
    """Ensure that a table contains generated rows, such as a calendar; write nothing if it already does."""
    missing = df.join(table.read(), table.spec.key, "left_anti")
    if not table.exists() or not missing.isEmpty():
        table.append(missing)


def insert_dimension_members(
    table: Table, df: DataFrame, natural_key: str
) -> DataFrame:
    """Insert the rows with a new natural key, assigning each a surrogate key, and return them as stored.

    The surrogate key is the table's first column, and every new key is greater than all existing ones.
    Nothing is written if every member already exists.
    """
    max_key = None
    if table.exists():
        existing = table.read()
        min_key, max_key = existing.agg(
            F.min(table.spec.key), F.max(table.spec.key)
        ).first()
        df = df.join(existing, natural_key, "left_anti")
        if min_key == PLACEHOLDER_KEY:
            df = df.dropna(subset=[natural_key])
        if df.isEmpty():
            return existing.limit(0)
    return table.append(
        _with_surrogate_keys(df, natural_key, table.spec.key, max_key or 0)
    )


def _with_surrogate_keys(
    df: DataFrame, natural_key: str, surrogate_key: str, max_key: int
) -> DataFrame:
    """Deduplicate by natural key and assign unique keys above ``max_key``, or ``PLACEHOLDER_KEY`` for a null.

    Rows are bucketed by a hash of the natural key, and bucket ``i`` of ``n`` assigns ``i``,
    ``i + n``, ``i + 2n`` and so on. This takes one shuffle and no coordination, and the keys are
    independent of partitioning and retries. Like those of a database sequence, they have gaps.
    """
    member = F.col(natural_key)
    bucket = F.pmod(F.xxhash64(member), F.lit(_KEY_BUCKETS))
    attributes = [column for column in df.columns if column != natural_key]
    bucket_window = Window.partitionBy(bucket).orderBy(member, *attributes)
    key_offset = (
        (F.row_number().over(bucket_window).cast("bigint") - 1) * _KEY_BUCKETS
        + bucket
        + 1
    )
    keyed = df.withColumns(
        {
            surrogate_key: F.when(member.isNull(), PLACEHOLDER_KEY).otherwise(
                key_offset + max_key
            ),
            "_is_repeat": F.lag(member).over(bucket_window) == member,
        }
    )
    return keyed.filter("_is_repeat IS NOT TRUE").drop("_is_repeat")
