"""``ALTER TABLE``-style changes to an existing table's constraints and defaults."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.constraints import ConstraintViolation, violated_rule_names
from tripmill.schema import Check, Field, TableSpec
from tripmill.sources.generated import create_literal_df
from tripmill.sources.table import Table

logger = logging.getLogger(__name__)

# Each row sets exactly one of condition, nullable and default.
ADOPTED_RULES = TableSpec(
    "adopted_rules",
    (
        Field("name", "string"),
        Field("condition", "string", nullable=True),
        Field("nullable", "boolean", nullable=True),
        Field("default", "string", nullable=True),
    ),
)


@dataclass(frozen=True)
class Nullability:
    """Allows or forbids nulls in the named column."""

    name: str
    nullable: bool


@dataclass(frozen=True)
class Default:
    """The default SQL expression for the named column, used when a batch omits it."""

    name: str
    default: str


Amendment = Check | Nullability | Default
_AMENDMENT_TYPES = {"condition": Check, "nullable": Nullability, "default": Default}


@dataclass(frozen=True)
class RuleRegistry:
    """A table's amendments, stored in its directory and enforced by validated inserts, updates, loads and streams.

    An adopted rule overrides a declared rule of the same name, so a rule can also be relaxed.
    """

    table: Table

    def rules(self) -> list[Amendment]:
        """Return the active amendments."""
        rows = self._store.read().collect() if self._store.exists() else []
        return [
            kind(row.name, row[name])
            for row in rows
            for name, kind in _AMENDMENT_TYPES.items()
            if row[name] is not None
        ]

    def amended(self, spec: TableSpec | None = None) -> TableSpec:
        """Return the table's spec, or a ``spec`` of some of its columns, with the active amendments applied."""
        return _apply_amendments(spec or self.table.spec, self.rules())

    def blockers(self, *proposed: Amendment) -> DataFrame:
        """Return the existing rows that violate any proposed constraint, with the violated names in ``broken``."""
        unconstrained = tuple(
            Field(field.name, field.type, nullable=True)
            for field in self.table.spec.fields
        )
        violated_rules = violated_rule_names(
            _apply_amendments(TableSpec(self.table.spec.name, unconstrained), proposed)
        )
        return (
            self.table.read()
            .filter(violated_rules != "")
            .withColumn("broken", violated_rules)
        )

    def alter(self, *proposed: Amendment) -> None:
        """Adopt all the amendments, or raise ``ConstraintViolation`` if an existing row violates one.

        Existing rows are never modified.
        """
        for amendment in proposed:
            if not amendment.name.isidentifier():
                raise ValueError(
                    f"a rule is named with letters, digits and underscores, not {amendment.name!r}"
                )
            if (
                not isinstance(amendment, Check)
                and amendment.name not in self.table.spec.columns
            ):
                raise ValueError(
                    f"{self.table.spec.name} has no column {amendment.name}"
                )
        count, violated_rules = (
            self.blockers(*proposed).agg(F.count("*"), F.min("broken")).first()
        )
        if count:
            raise ConstraintViolation(
                f"{count} stored {self.table.spec.name} break {violated_rules}", count
            )
        active_rules = {
            (type(amendment), amendment.name): asdict(amendment)
            for amendment in (*self.rules(), *proposed)
        }
        self._store.replace(
            create_literal_df(
                self.table.spark, list(active_rules.values()), ADOPTED_RULES.ddl
            )
        )
        logger.info("%s: adopted %s", self.table.spec.name, proposed)

    def adopt(self, rule: Check) -> bool:
        """Adopt a rule unless an existing row violates it, and return whether it was adopted."""
        try:
            self.alter(rule)
        except ConstraintViolation as error:
            logger.warning("rule refused: %s", error)
            return False
        return True

    @property
    def _store(self) -> Table:
        return Table.under(self.table.spark, self.table.path, ADOPTED_RULES)


def _apply_amendments(spec: TableSpec, amendments: Iterable[Amendment]) -> TableSpec:
    for amendment in amendments:
        if isinstance(amendment, Check):
            spec = spec.with_checks(amendment)
        elif amendment.name in spec.columns:
            spec = spec.with_fields(
                replace(*spec.pick(amendment.name), **asdict(amendment))
            )
    return spec
