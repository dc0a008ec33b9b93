"""Helpers for validating Spark results against reference SQL queries run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


class QueryResult(NamedTuple):
    result: DataFrame
    rows: pa.Table


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[Query, Future[QueryResult]]]:
    """Prefetch the ``query`` result for each selected test in the module.

    Queries run in a thread pool because they spend most of their time waiting on small Spark jobs.
    """

    def run_query(query: Query) -> QueryResult:
        df = query(spark, data_dir)
        return QueryResult(df, df.toArrow())

    cases = (
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    )
    queries = dict.fromkeys(
        test.callspec.params["query"]
        for test in cases
        if "query" in test.callspec.params
    )
    pool = ThreadPoolExecutor(6)
    try:
        yield {query: pool.submit(run_query, query) for query in queries}
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB with each ``<table>.parquet`` in ``data_dir`` registered as view ``<table>``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(actual: pa.Table, statement: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the statement's result.

    Row order is checked only if the statement's last line starts with ``ORDER BY``.
    """
    expected = run_sql(statement, data_dir)
    assert _column_types(actual) == _column_types(expected)
    is_sorted = statement.strip().splitlines()[-1].startswith("ORDER BY")
    actual_rows = _to_rows(actual, is_sorted)
    expected_rows = _to_rows(expected, is_sorted)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_surrogate_keys(table: pa.Table, keys: Mapping[str, list[str]]) -> None:
    """Assert that each surrogate key is non-null and maps one-to-one to its natural key.

    The last column listed for each key is the natural key; any preceding columns identify the row's source table.
    """
    for surrogate_key, (*scope, natural_key) in keys.items():
        groupings = ([surrogate_key], [natural_key], [surrogate_key, natural_key])
        assert (
            len(
                {
                    table.group_by(scope + columns).aggregate([]).num_rows
                    for columns in groupings
                }
            )
            == 1
        )
        assert table[surrogate_key].null_count == 0


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_rows(table: pa.Table, keep_order: bool) -> list[tuple]:
    if not keep_order:
        non_float_columns = [
            field.name for field in table.schema if not pa.types.is_floating(field.type)
        ]
        table = table.sort_by([(name, "ascending") for name in non_float_columns])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected
