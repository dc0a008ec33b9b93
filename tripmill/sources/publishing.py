"""Catalog tables and temporary views that stay in sync with a stored table.

Each points to the table's current load folders and is refreshed on every write. Catalog table names are
recorded as marker files in the table's folder, so any later job on the same catalog also refreshes them.
Temporary views do not outlive their process, so they are tracked only in memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession

from tripmill.schema import TableSpec
from tripmill.sources import catalog
from tripmill.sources.filesystem import (
    exists,
    list_names,
    get_filesystem_and_path,
    qualify_path,
)

_PUBLISHED_MARKER = "_published_as"

# Temporary view name for each session, keyed by application ID and table path.
_registered_views: dict[tuple[str, str], dict[SparkSession, str]] = {}


def publish(
    spark: SparkSession, name: str, spec: TableSpec, path: str, folders: Sequence[str]
) -> None:
    """Create a catalog table over the table at ``path``."""
    filesystem, marker_path = get_filesystem_and_path(
        spark, f"{path}/{_PUBLISHED_MARKER}/{name}"
    )
    filesystem.create(marker_path).close()
    catalog.create_table(spark, name, spec, _build_folder_glob(folders))


def register_temp_view(
    spark: SparkSession, spec: TableSpec, path: str, folders: Sequence[str]
) -> str:
    """Create or replace the session's temporary view of the table at ``path``, and return its name."""
    name = _registered_views.setdefault(_registry_key(spark, path), {}).setdefault(
        spark, f"{spec.name}_{uuid4().hex[:8]}"
    )
    _replace_temp_view(spark, name, folders)
    return name


def is_published(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/{_PUBLISHED_MARKER}") or (
        bool(_registered_views) and _registry_key(spark, path) in _registered_views
    )


def refresh_published_names(
    spark: SparkSession, path: str, folders: Sequence[str]
) -> None:
    """Point a table's views and catalog entries at its current folders, skipping dropped or reassigned entries."""
    for session, name in _registered_views.get(_registry_key(spark, path), {}).items():
        _replace_temp_view(session, name, folders)
    marker_folder = f"{path}/{_PUBLISHED_MARKER}"
    for name in (
        list_names(spark, marker_folder) if exists(spark, marker_folder) else ()
    ):
        location = catalog.get_table_location(spark, name)
        if location and qualify_path(
            spark, location.rpartition("/")[0]
        ) == qualify_path(spark, path):
            catalog.set_location(spark, name, _build_folder_glob(folders))


def _registry_key(spark: SparkSession, path: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, qualify_path(spark, path)


def _build_folder_glob(folders: Sequence[str]) -> str:
    """Return a single path or glob pattern matching ``folders``, which must share a parent."""
    parents, _, names = zip(*(folder.rpartition("/") for folder in folders))
    return folders[0] if len(folders) == 1 else f"{parents[0]}/{{{','.join(names)}}}"


def _replace_temp_view(spark: SparkSession, name: str, folders: Sequence[str]) -> None:
    catalog.create_view(
        spark,
        name,
        f"SELECT * FROM {catalog.parquet_source_sql(_build_folder_glob(folders))}",
        temporary=True,
    )
