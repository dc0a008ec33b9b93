"""Table specs: columns, defaults and constraints.

Parquet does not enforce constraints, so each table is defined once and the same spec is used to
read files, cast CSV fields, create catalog tables and run data quality checks.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    """A column definition. ``type`` is a Spark SQL type and ``default`` is a Spark SQL expression."""

    name: str
    type: str
    nullable: bool = False
    max_length: int | None = None
    default: str | None = None


@dataclass(frozen=True)
class Check:
    """A row-level CHECK constraint. It is violated only when its SQL condition is false; null passes.

    A single-column constraint is named after its column.
    """

    name: str
    condition: str


@dataclass(frozen=True)
class Unique:
    """A unique constraint on ``columns``, optionally limited to rows that satisfy ``where``.

    Rows with a null in any of the columns are exempt.
    """

    name: str
    columns: tuple[str, ...]
    where: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: ``column`` must be null or match a primary key in ``parent``."""

    column: str
    parent: TableSpec
    on_delete: Literal["restrict", "cascade", "set_null"] = "restrict"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and partition columns.

    An ``optional`` table may be missing from a dataset, in which case foreign keys to it are not checked.
    """

    name: str
    fields: tuple[Field, ...]
    checks: tuple[Check, ...] = ()
    uniques: tuple[Unique, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: tuple[str, ...] = ()
    optional: bool = False

    def __repr__(self) -> str:
        return f"<table {self.name}>"

    @property
    def key(self) -> str:
        """The primary key, which by convention is the first column."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for ``spark.read.schema``."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def foreign_keys_into(self, tables: Collection[TableSpec]) -> list[ForeignKey]:
        """Return the foreign keys that reference ``tables``, which must include every non-optional parent."""
        for fk in self.foreign_keys:
            if fk.parent not in tables and not fk.parent.optional:
                raise ValueError(
                    f"{self.name}.{fk.column} cannot be checked without {fk.parent.name}"
                )
        return [fk for fk in self.foreign_keys if fk.parent in tables]

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields for reuse in another table spec."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)

    def renamed(self, name: str) -> TableSpec:
        return replace(self, name=name)

    def with_fields(self, *fields: Field) -> TableSpec:
        """Return a copy with ``fields`` appended, or replaced in position where the name already exists."""
        merged = {field.name: field for field in (*self.fields, *fields)}
        return replace(self, fields=tuple(merged.values()))

    def without_fields(self, *names: str) -> TableSpec:
        return replace(
            self,
            fields=tuple(field for field in self.fields if field.name not in names),
        )

    def with_checks(self, *checks: Check) -> TableSpec:
        """Return a copy with ``checks`` added, replacing any existing check with the same name."""
        merged = {check.name: check for check in (*self.checks, *checks)}
        return replace(self, checks=tuple(merged.values()))

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast and reorder ``df`` to this schema, matching columns by name and dropping extra columns.

        A missing column gets its default, or null if it is nullable and has none. Existing nulls are preserved.
        """
        dtypes = dict(df.dtypes)

        def build_select_expr(field: Field) -> str:
            quoted_name = f"`{field.name}`"
            # A redundant alias doubles the constraints that Catalyst infers from a filter on the column.
            if dtypes.get(field.name) == field.type:
                return quoted_name
            if field.name in dtypes:
                return f"CAST({quoted_name} AS {field.type}) AS {quoted_name}"
            if field.default is None and not field.nullable:
                raise ValueError(
                    f"{self.name}.{field.name} is required and has no default"
                )
            return f"CAST({field.default or 'NULL'} AS {field.type}) AS {quoted_name}"

        return df.selectExpr(*map(build_select_expr, self.fields))


def group_by_dependency_level(specs: Collection[TableSpec]) -> list[list[TableSpec]]:
    """Group tables so that every parent is in an earlier group than its children."""

    def get_depth(spec: TableSpec) -> int:
        return max((get_depth(fk.parent) + 1 for fk in spec.foreign_keys), default=0)

    return [
        [spec for spec in specs if get_depth(spec) == level]
        for level in sorted(set(map(get_depth, specs)))
    ]


def sort_topologically(specs: Collection[TableSpec]) -> list[TableSpec]:
    """Sort tables in dependency order, so parents can be created and loaded before their children."""
    return [spec for level in group_by_dependency_level(specs) for spec in level]
