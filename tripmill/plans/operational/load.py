"""Load a set of related tables, enforcing all declared constraints."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.concurrency import map_concurrently, run_concurrently
from tripmill.operators.constraints import (
    REJECTION_KINDS,
    ConstraintViolation,
    find_rejections,
)
from tripmill.operators.reshape import union_all
from tripmill.plans.operational.views import VIEWS
from tripmill.schema import (
    Field,
    TableSpec,
    group_by_dependency_level,
    sort_topologically,
)
from tripmill.scratch import scratch_scope, stage
from tripmill.sources import catalog
from tripmill.sources.generated import create_literal_df
from tripmill.sources.table import Table, rebalance_for_write

logger = logging.getLogger(__name__)

# Maps each load report column to the row status it counts.
_REPORT_METRICS = {
    "rows_read": "read",
    **{f"{kind}_rows": kind for kind in REJECTION_KINDS},
    "rows_loaded": "loaded",
}

LOAD_REPORT = TableSpec(
    "load_report",
    (
        Field("table_name", "string"),
        *(Field(name, "bigint") for name in _REPORT_METRICS),
    ),
)


class _ValidationResult(NamedTuple):
    """A table's input, split into accepted and rejected rows."""

    accepted: DataFrame
    refused: DataFrame


def quarantine_spec(spec: TableSpec) -> TableSpec:
    """Return the quarantine table spec for ``spec``, adding the rejection ``kind`` and ``reason`` columns."""
    return spec.with_fields(Field("kind", "string"), Field("reason", "string")).renamed(
        f"refused_{spec.name}"
    )


def validate_and_load(
    spark: SparkSession,
    source: Mapping[TableSpec, DataFrame],
    root: str,
    database: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the tables under ``root`` with the rows of ``source`` that satisfy their constraints.

    Rejected rows are quarantined per table, and their child rows become orphans. All tables are
    validated before any is written; with ``strict``, any rejection raises ``ConstraintViolation``
    and nothing is written. If ``database`` is given, the tables and their views are also registered
    in that catalog database, where they reflect subsequent writes. Returns the stored report of
    read, rejected and loaded row counts.
    """
    validated: dict[TableSpec, _ValidationResult] = {}
    written: dict[TableSpec, _ValidationResult] = {}

    def validate_table(spec: TableSpec) -> _ValidationResult:
        parents = {parent: result.accepted for parent, result in validated.items()}
        return _validate_rows(spec, spec.conform(source[spec]), parents, strict)

    def write_table(spec: TableSpec) -> _ValidationResult:
        accepted, rejected = run_concurrently(
            spark,
            lambda: Table.under(spark, root, spec).replace(validated[spec].accepted),
            lambda: Table.under(spark, root, quarantine_spec(spec)).replace(
                rebalance_for_write(validated[spec].refused)
            ),
        )
        return _ValidationResult(accepted, rejected)

    with scratch_scope(spark):
        for level in group_by_dependency_level(source):
            validated |= map_concurrently(spark, level, validate_table)
        for level in group_by_dependency_level(source):
            written |= map_concurrently(spark, level, write_table)
    if database:
        register_in_catalog(spark, database, root, source)

    report = Table.under(spark, root, LOAD_REPORT).replace(
        _build_load_report(spark, source, written)
    )
    for row in sorted(report.collect()):
        logger.info(
            "%s: %d rows read, %d bad, %d duplicate, %d orphaned, %d loaded", *row
        )
    return report


def _validate_rows(
    spec: TableSpec, df: DataFrame, parents: Mapping[TableSpec, DataFrame], strict: bool
) -> _ValidationResult:
    rejected_keys = stage(find_rejections(df, spec, parents))
    if strict and (rejection := rejected_keys.first()):
        raise ConstraintViolation(
            f"{spec.name} row {rejection.row_id} is {rejection.kind}: {rejection.reason}"
        )
    # Null keys never match in a join, so split them out with a filter that can be pushed down to the scan.
    key = F.col(spec.key)
    null_key_rows = df.filter(key.isNull()).withColumns(
        {"kind": F.lit("bad"), "reason": F.lit(f"not_null:{spec.key}")}
    )
    rejected_keys = rejected_keys.withColumnRenamed("row_id", spec.key)
    accepted = df.filter(key.isNotNull()).join(rejected_keys, spec.key, "left_anti")
    return _ValidationResult(
        accepted, df.join(rejected_keys, spec.key).unionByName(null_key_rows)
    )


def _build_load_report(
    spark: SparkSession,
    source: Mapping[TableSpec, DataFrame],
    written: Mapping[TableSpec, _ValidationResult],
) -> DataFrame:
    """Build the load report from the row counts of the source and the written tables."""
    tagged_dfs = []
    for spec, (loaded, rejected) in written.items():
        for df, status_expr in (
            (source[spec], "'read'"),
            (rejected, "kind"),
            (loaded, "'loaded'"),
        ):
            tagged_dfs.append(
                df.selectExpr(f"'{spec.name}' AS table_name", f"{status_expr} AS fate")
            )
    metrics = (
        F.count_if(F.col("fate") == status).alias(name)
        for name, status in _REPORT_METRICS.items()
    )
    tables = create_literal_df(
        spark, [{"table_name": spec.name} for spec in written], "table_name string"
    )
    return tables.join(
        union_all(tagged_dfs).groupBy("table_name").agg(*metrics), "table_name", "left"
    ).fillna(0)


def register_in_catalog(
    spark: SparkSession, database: str, root: str, specs: Collection[TableSpec]
) -> None:
    """Drop the catalog views and tables, dependents first, then recreate them over the data under ``root``."""
    views = [view for view in VIEWS if all(spec in specs for spec in view.tables)]
    catalog.create_database(spark, database, root)
    for view in views:
        catalog.drop_view(spark, f"{database}.{view.name}")
    for spec in reversed(sort_topologically(specs)):
        catalog.drop_table(spark, f"{database}.{spec.name}")
    for spec in sort_topologically(specs):
        Table.under(spark, root, spec).publish(f"{database}.{spec.name}")
    for view in views:
        view.save(spark, database)
