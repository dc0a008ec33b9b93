"""Validate rows against their table's declared constraints.

Each check returns the violating rows, identified by ``row_id``, the value of the table's primary key.
Checks read only the columns they validate and never shuffle full rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.concurrency import map_concurrently
from tripmill.operators.ordering import first_per_key
from tripmill.operators.reshape import explode_labelled_values, union_all
from tripmill.schema import TableSpec, Unique
from tripmill.scratch import stage
from tripmill.sources.generated import create_empty_df

# Rejection categories, in order of precedence.
REJECTION_KINDS = ("bad", "duplicate", "orphan")


class ConstraintViolation(ValueError):
    """A constraint was violated and nothing was written. ``rows`` is the number of violating rows, if known."""

    def __init__(self, message: str, rows: int | None = None) -> None:
        super().__init__(message)
        self.rows = rows


def _row_id(spec: TableSpec) -> Column:
    return F.col(spec.key).alias("row_id")


def violated_rule_names(spec: TableSpec) -> Column:
    """Return the comma-separated names of violated row-level rules, or an empty string for a valid row.

    The rules are the table's checks, ``not_null:<column>`` and ``length:<column>``.
    """
    predicates = {check.name: f"NOT ({check.condition})" for check in spec.checks}
    for field in spec.fields:
        if not field.nullable:
            predicates[f"not_null:{field.name}"] = f"`{field.name}` IS NULL"
        if field.max_length is not None:
            predicates[f"length:{field.name}"] = (
                f"length(`{field.name}`) > {field.max_length}"
            )
    return F.concat_ws(
        ",",
        *(F.when(F.expr(predicate), name) for name, predicate in predicates.items()),
    )


def find_rule_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``row_id`` and ``rule`` for every row-level rule violation, using a single scan."""
    violations = violated_rule_names(spec)
    return rows.filter(violations != "").select(
        _row_id(spec), F.explode(F.split(violations, ",")).alias("rule")
    )


def _select_constrained_rows(
    rows: DataFrame, spec: TableSpec, unique: Unique
) -> DataFrame:
    filtered_df = rows.filter(unique.where) if unique.where else rows
    return filtered_df.dropna(subset=list(unique.columns)).select(
        _row_id(spec), *unique.columns
    )


def find_duplicate_values(
    rows: DataFrame, spec: TableSpec, unique: Unique
) -> DataFrame:
    """Return each duplicated value of a unique key, with ``group_size``, ``first_id`` and ``last_id``."""
    return (
        _select_constrained_rows(rows, spec, unique)
        .groupBy(*unique.columns)
        .agg(
            F.count("*").alias("group_size"),
            F.min("row_id").alias("first_id"),
            F.max("row_id").alias("last_id"),
        )
        .filter(F.col("group_size") > 1)
    )


def unique_violations(
    rows: DataFrame, spec: TableSpec, unique: Unique, among: DataFrame | None = None
) -> DataFrame:
    """Return ``rule``, ``row_id``, ``first_id`` and ``group_size`` for every row that violates a unique constraint.

    ``among`` limits the output to a subset of ``rows``. The other rows still count as duplicates and are read only once.
    """
    candidates_df = _select_constrained_rows(
        rows if among is None else among, spec, unique
    )
    duplicates_df = candidates_df.join(
        stage(find_duplicate_values(rows, spec, unique)), list(unique.columns)
    )
    return duplicates_df.select(
        F.lit(unique.name).alias("rule"), "row_id", "first_id", "group_size"
    )


def find_orphans(
    rows: DataFrame, spec: TableSpec, parents: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Return ``column_name``, ``row_id`` and ``missing_id`` for every non-null foreign key with no parent row.

    All foreign keys are checked in one scan. Each is set to null once matched to its parent, so it adds
    almost nothing to later shuffles.
    """
    foreign_keys = spec.foreign_keys_into(parents)
    if not foreign_keys:
        return create_empty_df(
            rows.sparkSession,
            f"column_name string, row_id {spec.fields[0].type}, missing_id bigint",
        )
    fk_cols = {fk.column: F.col(fk.column) for fk in foreign_keys}
    unmatched_df = rows.select(_row_id(spec), *fk_cols)
    for fk in foreign_keys:
        parent_keys_df = parents[fk.parent].select(
            F.col(fk.parent.key).alias(fk.column), F.lit(True).alias("_known")
        )
        missing_id = F.when(F.col("_known").isNull(), fk_cols[fk.column])
        unmatched_df = (
            unmatched_df.join(parent_keys_df, fk.column, "left")
            .withColumn(fk.column, missing_id)
            .drop("_known")
        )
    return (
        unmatched_df.dropna(how="all", subset=list(fk_cols))
        .select("row_id", explode_labelled_values(fk_cols, "column_name", "missing_id"))
        .dropna(subset=["missing_id"])
        .select("column_name", "row_id", "missing_id")
    )


def find_rejections(
    rows: DataFrame, spec: TableSpec, parents: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Return one ``row_id``, ``kind`` and ``reason`` for each primary key whose row must be rejected.

    ``kind`` is the first that applies: ``bad`` if the row violates a row-level rule, ``duplicate``
    if a row with a lower primary key has the same unique key value, ``orphan`` if a foreign key has no
    match in ``parents``. Rows that share a primary key have no tie-breaker, so all of them are rejected.
    """

    def to_rejections(violations_df: DataFrame, kind: str, reason: Column) -> DataFrame:
        return violations_df.select(
            "row_id", F.lit(kind).alias("kind"), reason.alias("reason")
        )

    duplicate_keys_df = rows.groupBy(_row_id(spec)).count().filter("count > 1")
    duplicates_by_rule = map_concurrently(
        rows.sparkSession, spec.uniques, partial(unique_violations, rows, spec)
    )
    rejection_dfs = [
        to_rejections(find_rule_violations(rows, spec), "bad", F.col("rule")),
        to_rejections(duplicate_keys_df, "duplicate", F.lit(spec.key)),
        *(
            to_rejections(df.filter("row_id > first_id"), "duplicate", F.col("rule"))
            for df in duplicates_by_rule.values()
        ),
        to_rejections(
            find_orphans(rows, spec, parents), "orphan", F.col("column_name")
        ),
    ]
    precedence = F.array_position(F.lit(list(REJECTION_KINDS)), F.col("kind"))
    return first_per_key(union_all(rejection_dfs), ["row_id"], [precedence, "reason"])
