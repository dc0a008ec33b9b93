"""Updates, deletes and upserts on stored tables.

Files cannot be modified in place, so each change rewrites the table. Changes are atomic, and an update
or delete that matches no rows writes nothing. Updates enforce the table's constraints.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.constraints import (
    ConstraintViolation,
    violated_rule_names,
    find_duplicate_values,
)
from tripmill.operators.joins import join_null_safe
from tripmill.operators.rulebook import RuleRegistry
from tripmill.schema import TableSpec, Unique
from tripmill.scratch import new_scratch_path, scratch_scope, stage
from tripmill.sources.table import Table

logger = logging.getLogger(__name__)


class Update(NamedTuple):
    """A condition and the values to assign to matching rows. Both are evaluated against the pre-update row."""

    condition: Column
    values: Mapping[str, Column]

    def apply(self, df: DataFrame) -> DataFrame:
        assignments = {
            name: F.when(self.condition, value).otherwise(F.col(name))
            for name, value in self.values.items()
        }
        return df.withColumns(assignments)


def create_snapshot(df: DataFrame, spec: TableSpec, path: str | None = None) -> Table:
    """Write an independent copy of ``df`` that can be modified without affecting its source.

    If ``path`` is omitted, the snapshot is written to the shared scratch directory.
    """
    spark = df.sparkSession
    snapshot = Table(spark, path or new_scratch_path(spark, spec.name), spec)
    snapshot.replace(df)
    return snapshot


def update_rows(
    table: Table, *updates: Update, keep_old_faults: bool = False
) -> list[int]:
    """Apply updates sequentially in a single rewrite and return the number of rows each matched.

    If a matched row would violate a declared or adopted constraint on any column, nothing is written and
    ``ConstraintViolation`` is raised with the constraint name. Foreign keys are checked against tables in the
    same directory. For tables written without validation, ``keep_old_faults`` allows pre-existing violations.
    """
    with scratch_scope(table.spark):
        return _apply_updates(table, table.read(), updates, keep_old_faults)


def update_matching(
    table: Table,
    keys: DataFrame,
    values: Mapping[str, Column],
    keep_old_faults: bool = False,
) -> int:
    """Update the rows that match ``keys`` on all of its columns and return the matched row count.

    Duplicate keys update their row only once, and unmatched keys are ignored. Constraints are
    enforced as in ``update_rows``.
    """
    with scratch_scope(table.spark):
        distinct_keys_df = stage(keys.distinct()).withColumn("_chosen", F.lit(True))
        flagged_df = table.read().join(distinct_keys_df, keys.columns, "left")
        (n_matched,) = _apply_updates(
            table, flagged_df, [Update(F.col("_chosen"), values)], keep_old_faults
        )
    return n_matched


def _apply_updates(
    table: Table, df: DataFrame, updates: Sequence[Update], keep_old_faults: bool
) -> list[int]:
    spec = RuleRegistry(table).amended()
    match_cols = [f"_matched_{index}" for index in range(len(updates))]
    updated_cols = {name for update in updates for name in update.values}
    df = df.withColumn(
        "_excused", violated_rule_names(spec) if keep_old_faults else F.lit("")
    )
    for match_col, update in zip(match_cols, updates):
        df = update.apply(df.withColumn(match_col, update.condition))

    checked_df = _with_violations(
        table,
        spec,
        df,
        updated_cols,
        updated_cols if keep_old_faults else set(spec.columns),
    )
    violation = F.when(F.expr(" OR ".join(match_cols)), F.array_min("_faults"))
    *counts, n_invalid, example = checked_df.agg(
        *map(F.count_if, match_cols), F.count(violation), F.min(violation)
    ).first()
    if n_invalid:
        raise ConstraintViolation(
            f"{n_invalid} updated rows of {spec.name} would break {example}", n_invalid
        )
    if any(counts):
        table.replace(df)
    for count in counts:
        logger.info("%s: %d rows updated", spec.name, count)
    return counts


def _with_violations(
    table: Table,
    spec: TableSpec,
    df: DataFrame,
    updated_cols: set[str],
    check_cols: set[str],
) -> DataFrame:
    """Add a ``_faults`` column listing each row's violations, excluding those in ``_excused``.

    Cross-row checks require a shuffle, so they are limited to constraints on ``check_cols``.
    """
    casts = {
        field.name: F.col(field.name).try_cast(field.type)
        for field in spec.pick(*updated_cols)
    }
    cast_errors = (
        F.when(F.col(name).isNotNull() & value.isNull(), f"type:{name}")
        for name, value in casts.items()
    )
    df = checked_df = df.withColumn(
        "_misfits", F.concat_ws(",", *cast_errors)
    ).withColumns(casts)
    violations = [F.col("_misfits"), violated_rule_names(spec)]
    for unique in (Unique(spec.key, (spec.key,)), *spec.uniques):
        if unique.where or check_cols.intersection(unique.columns):
            label = f"unique:{unique.name}"
            duplicates_df = stage(
                find_duplicate_values(df, spec, unique).select(*unique.columns)
            ).withColumn(label, F.lit(label))
            checked_df = checked_df.join(duplicates_df, list(unique.columns), "left")
            violations.append(F.when(F.expr(unique.where or "true"), F.col(label)))
    for fk in spec.foreign_keys:
        parent = Table.under(table.spark, table.path.rpartition("/")[0], fk.parent)
        label = f"foreign_key:{fk.column}"
        if fk.column in check_cols and parent.exists():
            parent_keys_df = parent.read().select(
                F.col(fk.parent.key).alias(fk.column), F.lit(True).alias(label)
            )
            checked_df = checked_df.join(parent_keys_df, fk.column, "left")
            violations.append(
                F.when(F.col(fk.column).isNotNull() & F.col(label).isNull(), label)
            )
    allowed_violations = F.array_append(F.split("_excused", ","), "")
    return checked_df.withColumn(
        "_faults",
        F.array_except(F.split(F.concat_ws(",", *violations), ","), allowed_violations),
    )


def delete_where(table: Table, condition: Column) -> int:
    """Delete the rows where ``condition`` is true and return their count. Rows where it is null are kept."""
    df = table.read()
    n_deleted = df.filter(condition).count()
    if n_deleted:
        table.replace(df.filter(~condition.eqNullSafe(True)))
    logger.info("%s: %d rows deleted", table.spec.name, n_deleted)
    return n_deleted


def upsert(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Upsert ``df`` into the table, replacing existing rows that match on ``keys`` and keeping the rest."""
    with scratch_scope(table.spark):
        if table.exists():
            incoming_keys_df = stage(df.select(*keys).distinct())
            df = join_null_safe(
                table.read(), incoming_keys_df, keys, "left_anti"
            ).unionByName(df)
        table.replace(df)
