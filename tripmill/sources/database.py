"""Reading from and bulk loading into a relational database over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.schema import TableSpec
from tripmill.session import runs_in_one_process

logger = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.tripmill.database"

BATCH_ROWS = 10_000

_UPLOAD_ATTEMPTS = 3

# SQLSTATE that Derby reports after successfully dropping a database.
_DERBY_DROPPED = "08006"


@dataclass(frozen=True)
class Database:
    """A JDBC database with a limit on concurrent connections.

    Table names are interpolated into SQL and must come from configuration, never from data.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(
        cls, spark: SparkSession, name: str, url: str | None = None
    ) -> Database | None:
        """Return the database configured by ``spark.tripmill.database.<name>.*``, or None if it has no URL.

        The settings are ``url``, ``user``, ``password``, ``driver`` and ``connections``.
        """

        def get_setting(key: str) -> str | None:
            return spark.conf.get(f"{SETTINGS_PREFIX}.{name}.{key}", None)

        if not (url := url or get_setting("url")):
            return None
        properties = {
            key: value
            for key in ("user", "password", "driver")
            if (value := get_setting(key))
        }
        return cls(
            spark, url, properties, int(get_setting("connections") or cls.connections)
        )

    def read(self, spec: TableSpec, where: Column | None = None) -> DataFrame:
        """Read a table over parallel connections, pushing ``where`` down to the database.

        IDs have gaps and recent rows cluster at the high end, so equal-width ranges would skew the
        work to one connection. A first pass over only the filtered keys computes quantiles to use as
        balanced partition boundaries.
        """
        condition = F.lit(True) if where is None else where
        key = f'"{spec.key}"'
        min_key, max_key = self._first_row(
            f"SELECT MIN({key}) AS low_key, MAX({key}) AS high_key FROM {spec.name}"
        )
        reader = self.spark.read
        keys_df = reader.jdbc(
            self.url,
            spec.name,
            spec.key,
            min_key or 0,
            max_key or 0,
            self.connections,
            None,
            self._options,
        )
        probabilities = [
            index / self.connections for index in range(1, self.connections)
        ]
        quantiles = (
            keys_df.filter(condition).approxQuantile(
                spec.key, probabilities, 0.1 / self.connections
            )
            if probabilities
            else []
        )
        bounds = sorted(set(map(int, quantiles)))
        predicates = [
            f"{key} >= {start} AND {key} < {end}" for start, end in pairwise(bounds)
        ]
        predicates += (
            [f"{key} < {bounds[0]} OR {key} IS NULL", f"{key} >= {bounds[-1]}"]
            if bounds
            else ["1 = 1"]
        )
        df = self.spark.read.jdbc(
            self.url, spec.name, predicates=predicates, properties=self._options
        )
        return spec.conform(df.filter(condition))

    def count(self, table: str) -> int:
        return int(self._first_row(f"SELECT COUNT(*) AS row_count FROM {table}")[0])

    def insert(self, df: DataFrame, table: str, batch_size: int = BATCH_ROWS) -> None:
        """Insert directly into a table, creating it if absent. Each connection commits independently."""
        options = {
            **self._options,
            "batchsize": str(batch_size),
            "isolationLevel": "READ_COMMITTED",
        }
        df.repartition(self.connections).write.jdbc(
            self.url, table, mode="append", properties=options
        )

    def load(
        self,
        df: DataFrame,
        spec: TableSpec,
        append: bool = False,
        batch_size: int = BATCH_ROWS,
    ) -> int:
        """Overwrite a table with ``df``, or append to it, and return the table's final row count.

        The table is created if it is absent. Executors insert batches into a staging table. A single
        transaction then truncates the target (unless appending) and copies the rows in, so a failure
        leaves its contents unchanged.
        """
        df = spec.conform(df)
        self.insert(df.limit(0), spec.name, batch_size)
        columns = ", ".join(f'"{name}"' for name in spec.columns)
        with self._uploaded(df, batch_size) as staging_table:
            truncate_statements = [] if append else [f"TRUNCATE TABLE {spec.name}"]
            self.execute(
                *truncate_statements,
                f"INSERT INTO {spec.name} ({columns}) SELECT {columns} FROM {staging_table}",
            )
        row_count = self.count(spec.name)
        logger.info("%s: %d rows in the database", spec.name, row_count)
        return row_count

    def execute(self, *statements: str) -> None:
        """Run statements as one transaction; on failure roll back and raise."""
        jvm = self.spark._jvm
        properties = getattr(jvm, "java.util.Properties")()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            getattr(jvm, "java.sql.DriverManager").getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    @contextmanager
    def _uploaded(self, df: DataFrame, batch_size: int) -> Iterator[str]:
        """Yield the name of a staging table that contains each row of ``df`` exactly once.

        If an executor is lost just after a task commits, the retried task inserts duplicate rows.
        A row count check detects this and restarts the upload with a new staging table.
        """
        expected_count = df.count()
        for _ in range(_UPLOAD_ATTEMPTS):
            staging_table = f"upload_{uuid4().hex}"
            self.insert(df.limit(0), staging_table, batch_size)
            try:
                self.insert(df, staging_table, batch_size)
                if (uploaded_count := self.count(staging_table)) == expected_count:
                    yield staging_table
                    return
                logger.warning(
                    "uploaded %d rows instead of %d", uploaded_count, expected_count
                )
            finally:
                self.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"could not upload exactly {expected_count} rows in {_UPLOAD_ATTEMPTS} attempts"
        )

    @property
    def _options(self) -> dict[str, str]:
        return {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.properties}

    def _first_row(self, query: str) -> tuple:
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, query=query, **self._options)
            .load()
            .first()
        )


@contextmanager
def private_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty, embedded in-memory Derby database for trying out a job. It opens no port.

    Executors in other processes cannot access it, and it is dropped when the context exits.
    """
    if not runs_in_one_process(spark):
        raise RuntimeError(
            f"executors cannot see a private database; set {SETTINGS_PREFIX}.<name>.url"
        )
    # Derby would otherwise write a log file into the working directory.
    system = getattr(spark._jvm, "java.lang.System")
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:tripmill_{uuid4().hex}"
    Database(spark, f"{url};create=true").execute()
    try:
        yield Database(spark, url)
    finally:
        try:
            Database(spark, f"{url};drop=true").execute()
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DROPPED:
                raise
