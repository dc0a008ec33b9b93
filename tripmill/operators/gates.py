"""Validated, all-or-nothing writes.

File storage has no transactions. These operators keep invalid data from causing a partial write by
validating everything before the first write.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.concurrency import map_concurrently
from tripmill.operators import constraints
from tripmill.operators.joins import join_null_safe, with_child_aggregates
from tripmill.operators.keys import find_new_rows, read_in_key_range
from tripmill.operators.ordering import first_per_key
from tripmill.operators.reshape import union_all
from tripmill.operators.rulebook import RuleRegistry
from tripmill.schema import Field, TableSpec, Unique, sort_topologically
from tripmill.scratch import new_scratch_path, scratch_scope, stage
from tripmill.sources.table import Table

# The kinds of violation an incoming row can have, in order of precedence.
VIOLATION_KINDS = ("rule", "duplicate", "orphan")

# Staged with the batch so that computing a row's id doesn't require reading all its other columns.
_ID_SEED = "_id_seed"


class BatchRejected(constraints.ConstraintViolation):
    """Raised when a batch fails validation.

    ``offenders`` has each invalid row's ``table_name``, ``row_id``, ``ref``, first ``offence`` and its ``rule``.
    """

    def __init__(self, violations: DataFrame) -> None:
        first = violations.orderBy("table_name", "row_id").first()
        count = violations.count()
        example = (
            f"{first.table_name} row {first.ref or first.row_id} breaks {first.rule}"
        )
        super().__init__(f"{example}; offending rows: {count}", count)
        self.offenders = violations


def ref_column(id_column: str) -> str:
    """Return the name of the column that labels rows with no id yet, e.g. ``driver_ref`` for ``driver_id``."""
    return f"{id_column.removesuffix('_id')}_ref"


def insert_all_or_nothing(
    batch: Mapping[Table, DataFrame], parents: Sequence[Table] = ()
) -> GeneratedIds:
    """Append rows to several tables, or raise ``BatchRejected`` and append to none.

    Rows are validated against declared and adopted rules and, together with the existing rows, against
    key and unique constraints. A foreign key may reference a row in the batch, or an existing row in
    one of the batch's tables or in ``parents``.

    Missing ids are generated. A child references a parent with no id by giving the parent's label in
    the column named by ``ref_column``. The return value maps each label to its generated id.

    Parents are written first, so a failure between writes leaves no orphans. Rows that already exist
    with identical values are skipped, so retrying the batch completes it.
    """
    if not batch:
        return GeneratedIds(0)
    tables_by_spec = {table.spec: table for table in batch}
    tables = [tables_by_spec[spec] for spec in sort_topologically(tables_by_spec)]
    spark = tables[0].spark
    report_path = new_scratch_path(tables[0].spark, "offenders")
    with scratch_scope(spark):
        # Staging guarantees that the rows written are exactly the rows that were validated.
        seeded = {
            table: df.withColumn(_ID_SEED, _id_seed(table.spec, df))
            for table, df in batch.items()
        }
        staged = map_concurrently(spark, tables, lambda table: stage(seeded[table]))
        ids = GeneratedIds.of_batch([df.drop(_ID_SEED) for df in staged.values()])
        specs = {table: RuleRegistry(table).amended() for table in tables}
        pending = map_concurrently(
            spark,
            tables,
            lambda table: _prepare_insert(table, specs[table], staged[table], ids),
        )

        parent_dfs = {table.spec: table.read() for table in parents}
        parent_dfs |= {
            table.spec: table.read().unionByName(pending[table].rows.drop("_ref"))
            for table in tables
        }
        results = map_concurrently(
            spark,
            tables,
            lambda table: _find_violations(
                table, specs[table], pending[table], parent_dfs
            ),
        )
        if not (violations := stage(union_all(results.values()))).isEmpty():
            violations.write.parquet(report_path)
            raise BatchRejected(spark.read.parquet(report_path))
        for table in tables:
            if not pending[table].rows.isEmpty():
                table.append(pending[table].rows)
    return ids


def drop_invalid_rows(
    batch: Mapping[Table, DataFrame], violations: DataFrame
) -> dict[Table, DataFrame]:
    """Return a rejected batch without its invalid rows or the rows that reference them, matched by id or label."""
    filtered_batch = {}
    for table, df in batch.items():
        references = [
            (table.spec.key, table.spec),
            *((fk.column, fk.parent) for fk in table.spec.foreign_keys),
        ]
        for column, target in (
            reference
            for reference in references
            if reference[1] in {other.spec for other in batch}
        ):
            target_violations = violations.filter(F.col("table_name") == target.name)
            for name, report_column in (
                (column, "row_id"),
                (ref_column(column), "ref"),
            ):
                if name in df.columns:
                    df = df.join(
                        target_violations.select(F.col(report_column).alias(name)),
                        name,
                        "left_anti",
                    )
        filtered_batch[table] = df
    return filtered_batch


@dataclass(frozen=True)
class GeneratedIds:
    """Deterministic ids for one batch: 63-bit hashes of its fingerprint and each row's label, or content if unlabelled.

    No counter or coordination is needed, and the same batch always gets the same ids.
    In the rare event of a collision, the primary key check rejects the batch.
    """

    fingerprint: int

    @classmethod
    def of_batch(cls, dfs: Sequence[DataFrame]) -> GeneratedIds:
        hashes = union_all(
            df.select(F.xxhash64(_row_to_json(df)).alias("hash")) for df in dfs
        )
        return cls(hashes.agg(F.bit_xor("hash")).first()[0] or 0)

    def of(self, label: Column) -> Column:
        """Return the id for a label, or null if the label is null."""
        hashed = F.xxhash64(
            F.lit(self.fingerprint).cast("bigint"), label.cast("string")
        )
        return F.when(label.isNotNull(), F.shiftrightunsigned(hashed, 1))

    def fill(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Fill in the missing primary keys of ``df`` and resolve its foreign key labels to ids."""
        fk_columns = (
            fk.column for fk in spec.foreign_keys if ref_column(fk.column) in df.columns
        )
        labels = {column: F.col(ref_column(column)) for column in fk_columns}
        labels[spec.key] = (
            F.col(_ID_SEED) if _ID_SEED in df.columns else _id_seed(spec, df)
        )
        filled = {
            column: F.coalesce(_column_or_null(df, column), self.of(label))
            for column, label in labels.items()
        }
        return df.withColumns(filled)


def _column_or_null(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None)


def _id_seed(spec: TableSpec, df: DataFrame) -> Column:
    """Return the hash input for a row's id: its label, falling back to its content. Null if the row has an id."""
    label = _column_or_null(df, ref_column(spec.key)).cast("string")
    return F.when(
        _column_or_null(df, spec.key).isNull(), F.coalesce(label, _row_to_json(df))
    )


def _row_to_json(df: DataFrame) -> Column:
    return F.to_json(
        F.struct(*sorted(df.columns)),
        {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )


class _PendingInsert(NamedTuple):
    """A table's new ``rows`` and its primary key violations, which are checked across all incoming rows.

    ``keys_are_new`` is true if there are no violations: no incoming key already exists or is duplicated.
    """

    rows: DataFrame
    key_clashes: DataFrame
    keys_are_new: bool
    has_labels: bool


def _prepare_insert(
    table: Table, spec: TableSpec, incoming: DataFrame, ids: GeneratedIds
) -> _PendingInsert:
    """Fill in ids and defaults, keep each label as ``_ref``, and drop rows that already exist with identical values.

    The primary key is checked first, since only a row with a conflicting key can have been written before.
    """
    df = ids.fill(spec, incoming)
    incoming_columns = [name for name in spec.columns if name in df.columns]
    label_column = ref_column(spec.key)
    labelled = spec.with_fields(Field("_ref", "string", nullable=True)).conform(
        df.withColumnRenamed(label_column, "_ref")
    )
    existing = read_in_key_range(table, labelled, spec.key)
    primary_key = Unique(spec.key, (spec.key,))
    key_conflicts = constraints.unique_violations(
        existing.unionByName(labelled.drop("_ref")), spec, primary_key
    )
    if keys_are_new := key_conflicts.isEmpty():
        # Catalyst prunes DataFrames known to be empty, which avoids shuffling full rows.
        existing = existing.limit(0)
        key_conflicts = key_conflicts.limit(0)
    new_rows = join_null_safe(
        labelled, existing.select(*incoming_columns), incoming_columns, "left_anti"
    )

    # Defaults may be non-deterministic and casts may fail, so materialize both before writing anything.
    matches_schema = {(field.name, field.type) for field in spec.fields} <= set(
        incoming.dtypes
    )
    if not (keys_are_new and matches_schema):
        new_rows = stage(new_rows)
    return _PendingInsert(
        new_rows,
        key_conflicts,
        keys_are_new,
        has_labels=label_column in incoming.columns,
    )


def _find_violations(
    table: Table,
    spec: TableSpec,
    pending: _PendingInsert,
    parents: Mapping[TableSpec, DataFrame],
) -> DataFrame:
    """Return each new row's highest-precedence violation. Violations among existing rows alone are ignored."""
    df = pending.rows.drop("_ref")

    def tag_violations(violations: DataFrame, kind: str, rule_expr: str) -> DataFrame:
        return violations.selectExpr(
            "row_id", f"'{kind}' AS offence", f"{rule_expr} AS rule"
        )

    def find_duplicates(constraint: Unique) -> DataFrame:
        # Violations are reported by primary key, so those of existing rows matter only if a key is shared.
        candidates = df if pending.keys_are_new else None
        return constraints.unique_violations(
            table.read().unionByName(df), spec, constraint, candidates
        )

    duplicate_dfs = [
        pending.key_clashes,
        *map_concurrently(table.spark, spec.uniques, find_duplicates).values(),
    ]
    violation_dfs = [
        tag_violations(constraints.find_rule_violations(df, spec), "rule", "rule"),
        tag_violations(union_all(duplicate_dfs), "duplicate", "'unique:' || rule"),
        tag_violations(
            constraints.find_orphans(df, spec, parents),
            "orphan",
            "'foreign_key:' || column_name",
        ),
    ]
    precedence = F.array_position(F.lit(list(VIOLATION_KINDS)), F.col("offence"))
    first_violations = first_per_key(
        union_all(violation_dfs), ["row_id"], [precedence, "rule"]
    )
    if pending.keys_are_new and not pending.has_labels:
        # Each violation belongs to exactly one new row, and there is no label to look up.
        labelled = first_violations.withColumn("ref", F.lit(None).cast("string"))
    else:
        labelled = pending.rows.selectExpr(f"{spec.key} AS row_id", "_ref AS ref").join(
            first_violations, "row_id"
        )
    return labelled.select(
        "row_id", F.lit(spec.name).alias("table_name"), "ref", "offence", "rule"
    )


def insert_parents_with_children(
    parent_table: Table, parents: DataFrame, child_table: Table, children: DataFrame
) -> DataFrame:
    """Insert each parent with all its children, or skip them all if any of those rows violates a rule.

    The join key has the same name in both tables; children of unknown parents are ignored.
    Returns, per parent, the key, ``children_offered``, ``bad_children`` and ``accepted``. Both writes
    skip existing rows, so a retry after a failure completes every accepted parent and its children.
    """
    key = parent_table.spec.key
    parent_is_invalid, child_is_invalid = (
        constraints.violated_rule_names(RuleRegistry(table).amended()) != ""
        for table in (parent_table, child_table)
    )
    aggregates = {
        "children_offered": F.count("*"),
        "bad_children": F.count_if(child_is_invalid),
    }
    parent_stats = with_child_aggregates(
        parents.select(key, parent_is_invalid.alias("is_bad")),
        children,
        key,
        aggregates,
    )
    results = stage(
        parent_stats.select(
            key,
            *aggregates,
            F.expr("NOT is_bad AND bad_children = 0").alias("accepted"),
        )
    )

    accepted_keys = results.filter("accepted").select(key)
    for table, df in ((parent_table, parents), (child_table, children)):
        new_rows = find_new_rows(table, df, [table.spec.key])
        table.append(new_rows.join(accepted_keys, key, "left_semi"))
    return results
