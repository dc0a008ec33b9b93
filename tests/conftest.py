"""Shared SparkSession and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.builders import write_dataset
from tripmill.operators.windows import MIN_HOT_ROWS_SETTING
from tripmill.session import build_local_session
from tripmill.sources.table import Table

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so test with one that observes DST.
        "spark.sql.session.timeZone": "America/New_York",
        # Lower the skew threshold so hot groups are split even in small test tables.
        MIN_HOT_ROWS_SETTING: "20",
        "spark.sql.shuffle.partitions": "4",
        # Thousands of tiny jobs run faster without checksum files and long plan descriptions.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "4g",
    }
    with build_local_session(8, settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to a realistic dataset containing dirty data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset with boundary values, ties, hot keys and malformed text, and return its path."""
    return write_dataset(
        spark, tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset of empty tables and return its path."""
    return write_dataset(
        spark,
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(generate_edge_case_tables(), []),
    )


@pytest.fixture
def root(tmp_path) -> str:
    """Return a temporary root path for the test's tables."""
    return str(tmp_path / "tables")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings, and restore the original values on teardown."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing and increase shuffle partitions to simulate a large table."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "12",
        }
    )


@pytest.fixture
def stopping_before(monkeypatch: pytest.MonkeyPatch):
    """Return a context manager that injects and expects a failure just before an append to the given table."""

    @contextmanager
    def inject_failure(table_name: str) -> Iterator[None]:
        original_append = Table.append

        def append_or_fail(table, rows):
            if table.spec.name == table_name:
                raise RuntimeError("crash made up for the test")
            return original_append(table, rows)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="crash made up for the test"
        ):
            patch.setattr(Table, "append", append_or_fail)
            yield

    return inject_failure
