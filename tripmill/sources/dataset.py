"""Readers for a dataset folder, where each table is a ``<table>.parquet`` export or a stored table.

Supporting both layouts lets one job's target be the next job's source.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.schema import TableSpec
from tripmill.sources.catalog import parquet_source_sql
from tripmill.sources.filesystem import exists, has_glob_match, is_file, list_names
from tripmill.sources.table import Table, list_current_loads, scan_loads


def export_path(folder: str, spec: TableSpec) -> str:
    return f"{folder}/{spec.name}.parquet"


def has_table(spark: SparkSession, folder: str, spec: TableSpec) -> bool:
    return (
        exists(spark, export_path(folder, spec))
        or Table.under(spark, folder, spec).exists()
    )


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    if exists(spark, parquet_path := export_path(folder, spec)):
        return spark.read.schema(spec.ddl).parquet(parquet_path)
    if (table := Table.under(spark, folder, spec)).exists():
        return table.read()
    raise FileNotFoundError(f"no table {spec.name} in {folder}")


def live_source_sql(spark: SparkSession, folder: str, spec: TableSpec) -> str:
    """Return a SQL table reference that, unlike a DataFrame snapshot, reads current data on every query."""
    if exists(spark, parquet_path := export_path(folder, spec)):
        return parquet_source_sql(parquet_path)
    if (table := Table.under(spark, folder, spec)).exists():
        return table.temporary_view()
    raise FileNotFoundError(f"no table {spec.name} in {folder}")


def read_for_parsing(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a table of raw text, rebalancing it if needed to parallelize parsing.

    A single-file export may have so few row groups that only a few tasks would do all the parsing.
    Parsing costs far more than a shuffle, so such exports are rebalanced first. Other inputs keep
    their existing partitioning.
    """
    df = read_table(spark, folder, spec)
    if not is_file(spark, export_path(folder, spec)):
        return df
    num_nonempty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return (
        df
        if 2 * num_nonempty_partitions > spark.sparkContext.defaultParallelism
        else df.hint("rebalance", spec.key)
    )


def read_tables(spark: SparkSession, folder: str, *specs: TableSpec) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, folder, spec) for spec in specs]


def read_database(
    spark: SparkSession, folder: str, specs: Iterable[TableSpec]
) -> dict[TableSpec, DataFrame]:
    """Read a set of related tables, skipping optional tables that are missing from the folder."""
    specs_to_read = (
        spec for spec in specs if not spec.optional or has_table(spark, folder, spec)
    )
    return {spec: read_table(spark, folder, spec) for spec in specs_to_read}


def discover_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read every Parquet table in a dataset folder, declared or not, inferring each schema from its files."""
    tables = {}
    for entry in list_names(spark, folder):
        name = entry.removesuffix(".parquet")
        path = f"{folder}/{entry}"
        if not name.isidentifier():
            continue
        if name != entry:
            tables[name] = spark.read.parquet(path)
            continue
        loads = list_current_loads(spark, path)
        if any(
            has_glob_match(spark, f"{load.folder}/{{*,*/*,*/*/*}}.parquet")
            for load in loads
        ):
            tables[name] = scan_loads(spark.read.format("parquet"), path, loads)
    return tables
