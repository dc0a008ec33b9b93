"""Deletes that preserve referential integrity by applying each foreign key's ``on_delete`` action."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.concurrency import map_concurrently
from tripmill.operators.changes import Update
from tripmill.operators.joins import with_child_aggregates
from tripmill.operators.reshape import union_all
from tripmill.schema import TableSpec, group_by_dependency_level
from tripmill.scratch import stage
from tripmill.sources.table import Table


@dataclass(frozen=True)
class DeletePlan:
    """The effects of a delete, computed before anything is written.

    ``effects`` has ``table_name``, ``row_id``, ``parent_id``, ``action`` and ``blocking_rows`` for
    each affected row. A parent is ``deleted`` or ``refused``; a child is ``cascaded`` or has its
    foreign key ``cleared``. ``tables`` has the new content of each table that can change.
    """

    effects: DataFrame
    tables: dict[TableSpec, DataFrame]

    def store(self, root: str) -> dict[TableSpec, DataFrame]:
        """Overwrite the changed tables under ``root`` and return them as stored.

        Children are written first, so a partial failure leaves no orphans and retrying the delete completes it.
        """
        spark = self.effects.sparkSession
        stored = {}
        for level in reversed(group_by_dependency_level(self.tables)):
            stored |= map_concurrently(
                spark,
                level,
                lambda spec: Table.under(spark, root, spec).replace(self.tables[spec]),
            )
        return stored


def delete_parents(
    database: Mapping[TableSpec, DataFrame], parent: TableSpec, condition: Column
) -> DeletePlan:
    """Plan the deletion of the ``parent`` rows that match ``condition``, treating each row independently.

    A row with a ``restrict`` child is not deleted and keeps all its children. Any other row is deleted
    along with its ``cascade`` children, and its ``set_null`` children have their foreign key set to null.
    ``database`` must contain every table that references ``parent``. Cascades are limited to one level.
    """
    references = [
        (child, fk)
        for child in database
        for fk in child.foreign_keys
        if fk.parent == parent
    ]
    tables_with_children = {fk.parent for spec in database for fk in spec.foreign_keys}
    for child, fk in references:
        if fk.on_delete == "cascade" and child in tables_with_children:
            raise ValueError(
                f"{child.name} has children of its own; delete from it first"
            )

    candidates = (
        database[parent].filter(condition).select(F.col(parent.key).alias("parent_id"))
    )
    blocking_keys = [
        database[child].select(fk.column)
        for child, fk in references
        if fk.on_delete == "restrict"
    ]
    blocking_counts = stage(_with_blocking_rows(candidates, blocking_keys))
    is_deletable = F.col("blocking_rows") == 0
    to_delete = blocking_counts.filter(is_deletable)

    effects = [
        _build_effects(
            blocking_counts,
            parent,
            "parent_id",
            F.when(is_deletable, "deleted").otherwise("refused"),
        )
    ]
    tables = {
        parent: database[parent].join(
            to_delete, F.col(parent.key) == F.col("parent_id"), "left_anti"
        )
    }
    for child, fk in references:
        children = tables.get(child, database[child])
        join_condition = F.col(fk.column) == F.col("parent_id")
        if fk.on_delete == "cascade":
            effects.append(
                _build_effects(
                    children.join(to_delete, join_condition),
                    child,
                    child.key,
                    F.lit("cascaded"),
                )
            )
            tables[child] = children.join(to_delete, join_condition, "left_anti")
        elif fk.on_delete == "set_null":
            effects.append(
                _build_effects(
                    children.join(to_delete, join_condition),
                    child,
                    child.key,
                    F.lit("cleared"),
                )
            )
            set_null = Update(F.col("parent_id").isNotNull(), {fk.column: F.lit(None)})
            tables[child] = set_null.apply(
                children.join(to_delete, join_condition, "left")
            ).drop(*to_delete.columns)
    return DeletePlan(union_all(effects), tables)


def _with_blocking_rows(
    candidates: DataFrame, blocking_keys: list[DataFrame]
) -> DataFrame:
    if not blocking_keys:
        return candidates.withColumn("blocking_rows", F.lit(0).cast("bigint"))
    referenced_ids = union_all(ids.toDF("parent_id") for ids in blocking_keys)
    return with_child_aggregates(
        candidates, referenced_ids, "parent_id", {"blocking_rows": F.count("*")}
    )


def _build_effects(
    df: DataFrame, spec: TableSpec, id_column: str, action: Column
) -> DataFrame:
    return df.select(
        F.lit(spec.name).alias("table_name"),
        F.col(id_column).alias("row_id"),
        "parent_id",
        action.alias("action"),
        "blocking_rows",
    )
