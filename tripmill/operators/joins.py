"""Skew-tolerant joins that preserve standard join semantics.

None of them forces a broadcast. Spark broadcasts a side whose measured size is under its threshold;
above that, each join is structured so that adaptive query execution can split a hot key across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.scratch import stage


class AmbiguousLookup(ValueError):
    """Raised when a scalar lookup matches more than one row."""


def _aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on same-named columns with null-safe equality, so null matches null as in grouping."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti join a ``left`` side that has just been deduplicated by key.

    Catalyst would push a ``left_anti`` join below the deduplication, shuffling every duplicate of a
    hot key to one task. It does not push down an outer join.
    """
    right_keys = right.select(*keys, F.lit(True).alias("_matched"))
    return (
        left.join(right_keys, list(keys), "left")
        .filter(F.col("_matched").isNull())
        .drop("_matched")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add each group's aggregates to its rows, as an unbounded window would.

    Unlike with a window, no task has to hold a whole group.
    """
    return join_null_safe(df, stage(_aggregate(df, keys, aggregates)), keys)


def with_child_aggregates(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    totals: Mapping[str, Column],
    nullable_aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add child aggregates to every parent. With no children, ``totals`` are 0 and ``nullable_aggregates`` are null.

    Children are aggregated before the join, so a parent with many children causes no skew, and
    aggregates from several child tables are never inflated by join fan-out.
    """
    per_parent = _aggregate(children, [key], {**totals, **(nullable_aggregates or {})})
    return parents.join(per_parent, key, "left").fillna(0, subset=list(totals))


def without_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Return the parents that no child references. Null child keys have no effect."""
    return parents.join(children.select(key).distinct(), key, "left_anti")


def join_parents_to_children(
    parents: DataFrame, children: DataFrame, key: str, keep_orphans: bool = False
) -> DataFrame:
    """Left outer join parents to their children, or full outer join them with ``keep_orphans``.

    Spark cannot split a hot key on the right side of a left join or in a full join, so the matched
    rows and the childless parents are computed separately.
    """
    matched = parents.join(children, key, "right" if keep_orphans else "inner")
    return matched.unionByName(
        without_children(parents, children, key), allowMissingColumns=True
    )


def scalar_lookup(
    df: DataFrame, lookup: DataFrame, key: str, value_column: str, strict: bool = False
) -> DataFrame:
    """Add ``value_column`` from ``lookup`` for each row's key, along with the number of ``matches``.

    The value is null unless there is exactly one match, and rows are never duplicated. With
    ``strict``, raise ``AmbiguousLookup`` if any row has more than one match.
    """
    matches = F.count("*")
    per_key = stage(
        _aggregate(
            lookup,
            [key],
            {
                "matches": matches,
                value_column: F.when(matches == 1, F.max(value_column)),
            },
        )
    )
    if strict:
        ambiguous = per_key.filter(F.col("matches") > 1).join(
            df.select(key).distinct(), key, "left_semi"
        )
        if example := ambiguous.first():
            raise AmbiguousLookup(
                f"{key} {example[key]} has {example['matches']} values of {value_column}"
            )
    return df.join(per_key, key, "left").fillna(0, subset=["matches"])


def with_absence_flags(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Flag parents whose key is absent from ``children``, with both ``NOT EXISTS`` and ``NOT IN`` semantics.

    ``not_exists`` is true unless some child has the key. ``not_in`` follows three-valued logic: a
    null on either side might be any key, which turns true into null. Spark's own ``NOT IN``
    broadcasts all the children regardless of size; this joins their distinct keys instead.
    """
    child_keys = children.select(key)
    is_null = F.col(key).isNull()
    is_unknown = child_keys.filter(is_null).exists() | (is_null & child_keys.exists())
    is_absent = F.col("_seen").isNull()
    joined = parents.join(
        child_keys.distinct().withColumn("_seen", F.lit(True)), key, "left"
    )
    flags = {
        "not_exists": is_absent,
        "not_in": F.when(~is_absent, False).when(~is_unknown, True),
    }
    return joined.withColumns(flags).drop("_seen")
