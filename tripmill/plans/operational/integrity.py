"""Read-only reports of constraint violations across a set of tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.concurrency import map_concurrently
from tripmill.operators import constraints
from tripmill.operators.reshape import union_all
from tripmill.schema import TableSpec, Unique


def _with_table_name(violations: DataFrame, spec: TableSpec) -> DataFrame:
    return violations.select(F.lit(spec.name).alias("table_name"), "*")


def find_all_rule_violations(database: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return one row per violation of a range, allowed-value, cross-column, length or not-null rule."""
    return union_all(
        _with_table_name(constraints.find_rule_violations(df, spec), spec)
        for spec, df in database.items()
    )


def find_unique_violations(database: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return all rows that violate a table-wide unique constraint."""

    def check_constraint(constraint: tuple[TableSpec, Unique]) -> DataFrame:
        spec, unique = constraint
        return _with_table_name(
            constraints.unique_violations(database[spec], spec, unique), spec
        )

    spark = next(iter(database.values())).sparkSession
    unique_constraints = [
        (spec, unique)
        for spec in database
        for unique in spec.uniques
        if not unique.where
    ]
    return union_all(
        map_concurrently(spark, unique_constraints, check_constraint).values()
    )


def find_conflicting_current_rows(database: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return keys that violate a partial unique constraint by having multiple current or open rows."""
    return union_all(
        constraints.find_duplicate_values(df, spec, unique)
        .toDF("owner_id", "row_count", "first_row_id", "last_row_id")
        .select(F.lit(unique.name).alias("rule"), "*")
        for spec, df in database.items()
        for unique in spec.uniques
        if unique.where
    )


def missing_parents(database: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return foreign key values with no matching parent row."""
    children = [spec for spec in database if spec.foreign_keys]
    return union_all(
        _with_table_name(constraints.find_orphans(database[spec], spec, database), spec)
        for spec in children
    )
