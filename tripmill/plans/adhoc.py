"""Ad hoc Spark SQL over a dataset directory, for cases the standard queries don't cover."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.sql_functions import register_sql_functions
from tripmill.plans.operational.views import VIEWS
from tripmill.sources.dataset import discover_tables


def register_dataset(spark: SparkSession, dataset_dir: str) -> None:
    """Register each table of a dataset as a temporary view, along with the saved views those tables support."""
    tables = discover_tables(spark, dataset_dir)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    for view in VIEWS:
        if view.suits({name: df.columns for name, df in tables.items()}):
            view.create_temporary(spark, dataset_dir)


def run_sql(
    spark: SparkSession,
    dataset_dir: str,
    statement: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL statement over a dataset. Each ``:name`` parameter is bound, never interpolated into the SQL text."""
    register_dataset(spark, dataset_dir)
    register_sql_functions(spark)
    return spark.sql(statement, dict(parameters or {}))
