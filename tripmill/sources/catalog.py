"""Manage catalog tables and views that expose Parquet directories to SQL.

The tables are external: dropping or redefining one changes only catalog metadata, not the data files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from tripmill.schema import Field, TableSpec

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote each part of a dot-separated SQL identifier."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def parquet_source_sql(path: str) -> str:
    """Return a SQL table reference for the Parquet files at a path or glob. Files are listed on every read."""
    return f"parquet.`{path.replace('`', '``')}`"


def _column_definition(field: Field) -> str:
    return f"{quote_identifier(field.name)} {field.type}" + (
        f" DEFAULT {field.default}" if field.default else ""
    )


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION :location",
        {"location": location},
    )


def create_table(
    spark: SparkSession, name: str, spec: TableSpec, location: str
) -> None:
    """Create an external table with the columns and defaults in ``spec``, if it does not already exist."""
    columns = ", ".join(map(_column_definition, spec.fields))
    statement = f"CREATE TABLE IF NOT EXISTS {quote_identifier(name)} ({columns}) USING parquet LOCATION :location"
    spark.sql(statement, {"location": location})


def get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return a table's storage location, or None if the table does not exist."""
    if not spark.catalog.tableExists(quote_identifier(name)):
        return None
    return _describe_table(spark, name).get("Location")


def set_location(spark: SparkSession, name: str, location: str) -> None:
    """Change a table's storage location. Dependent views also read from the new location."""
    spark.sql(
        f"ALTER TABLE {quote_identifier(name)} SET LOCATION :location",
        {"location": location},
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists. Raises for a managed table, since dropping it would delete its data."""
    if spark.catalog.tableExists(quote_identifier(name)):
        if spark.catalog.getTable(quote_identifier(name)).tableType != "EXTERNAL":
            raise ValueError(f"{name} is not an external table")
        spark.sql(f"DROP TABLE {quote_identifier(name)}")


def create_view(
    spark: SparkSession, name: str, query: str, temporary: bool = False
) -> None:
    """Create or replace a view. The view stores the query text and re-executes it on every read."""
    spark.sql(
        f"CREATE OR REPLACE {'TEMPORARY VIEW' if temporary else 'VIEW'} {quote_identifier(name)} AS {query}"
    )


def drop_view(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP VIEW IF EXISTS {quote_identifier(name)}")


def append_by_name(name: str, df: DataFrame) -> None:
    """Append ``df`` by column name. Missing columns get their default or null; explicit nulls are preserved."""
    df.sparkSession.sql(
        f"INSERT INTO {quote_identifier(name)} BY NAME SELECT * FROM {{rows}}", rows=df
    )


def add_column(spark: SparkSession, name: str, field: Field) -> None:
    """Add a column without rewriting data files. Existing rows return its default, or null if it has none."""
    spark.sql(
        f"ALTER TABLE {quote_identifier(name)} ADD COLUMN {_column_definition(field)}"
    )


def set_default(spark: SparkSession, name: str, column: str, default: str) -> None:
    """Set the default SQL expression used by future inserts that omit ``column``."""
    spark.sql(
        f"ALTER TABLE {quote_identifier(name)} ALTER COLUMN {quote_identifier(column)} SET DEFAULT {default}"
    )


def widen_column(spark: SparkSession, name: str, column: str, data_type: str) -> None:
    """Widen an integer or decimal column to a type that can represent every value of its current type.

    Spark's Parquet reader upcasts values on read, so no files are rewritten. The catalog cannot
    alter a column's type, so the table is dropped and recreated at the same location.
    """
    schema = spark.table(quote_identifier(name)).schema
    old_type = schema[column].dataType
    new_type = DataType.fromDDL(data_type)
    if not _can_widen(new_type, old_type):
        raise ValueError(
            f"{new_type.simpleString()} cannot hold every {old_type.simpleString()} of {name}.{column}"
        )
    details = _describe_table(spark, name)
    if "# Partition Information" in details or "Num Buckets" in details:
        raise ValueError(
            f"{name} is partitioned or bucketed, and declaring it again would lose that"
        )
    new_fields = [
        (
            StructField(column, new_type, True, field.metadata)
            if field.name == column
            else field
        )
        for field in schema
    ]
    drop_table(spark, name)
    spark.catalog.createTable(
        quote_identifier(name), details["Location"], "parquet", StructType(new_fields)
    )


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {quote_identifier(name)}").collect()
    }


def _can_widen(target: DataType, source: DataType) -> bool:
    if isinstance(target, DecimalType) and isinstance(source, DecimalType):
        return (
            target.scale >= source.scale
            and target.precision - target.scale >= source.precision - source.scale
        )
    type_names = target.simpleString(), source.simpleString()
    return set(type_names) <= set(_INTEGER_TYPES) and _INTEGER_TYPES.index(
        type_names[0]
    ) >= _INTEGER_TYPES.index(type_names[1])
