"""File-based tables, stored as a folder with one subfolder per load.

Every write goes to a new subfolder, which is committed only once Spark writes its ``_SUCCESS``
marker. All writes are therefore atomic, a table can be rewritten from its own rows, and no
file is ever overwritten or removed. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tripmill.schema import TableSpec
from tripmill.sources import publishing
from tripmill.sources.filesystem import glob
from tripmill.sources.generated import create_empty_df


class Load(NamedTuple):
    """A committed write. If it has ``keys``, its rows supersede earlier rows with the same key values."""

    number: int
    mode: str
    keys: tuple[str, ...]
    folder: str


def _parse_load_folder(folder: str) -> Load:
    load_number, mode_and_keys, _attempt_id = folder.rpartition("/load=")[2].split("-")
    mode, *keys = mode_and_keys.split(".")
    return Load(int(load_number), mode, tuple(keys), folder)


def list_current_loads(spark: SparkSession, path: str) -> list[Load]:
    """List the loads in a table's current snapshot: the latest ``replace`` load and all later ones."""
    loads = sorted(
        _parse_load_folder(marker.removesuffix("/_SUCCESS"))
        for marker in glob(spark, f"{path}/load=*/_SUCCESS")
    )
    last_replace_number = max(
        (load.number for load in loads if load.mode == "replace"), default=0
    )
    return [load for load in loads if load.number >= last_replace_number]


def list_obsolete_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders of replaced loads and failed writes, which can be deleted once no job is using the table."""
    return sorted(
        set(glob(spark, f"{path}/load=*"))
        - {load.folder for load in list_current_loads(spark, path)}
    )


def scan_loads(reader: DataFrameReader, path: str, loads: Sequence[Load]) -> DataFrame:
    """Read the given loads of the table at ``path``, excluding rows superseded by a later load in ``loads``."""
    reader = reader.option("basePath", path)
    load_number = F.substring_index("load", "-", 1).cast("int")
    df = reader.load([load.folder for load in loads])
    columns = [name for name in df.columns if name != "load"]
    for keys in sorted({load.keys for load in loads[1:] if load.keys}):
        upserts_df = reader.load(
            [load.folder for load in loads[1:] if load.keys == keys]
        )
        latest_loads_df = upserts_df.groupBy(
            *(F.col(key).alias(f"_{key}") for key in keys)
        ).agg(F.max(load_number).alias("_latest"))
        key_conditions = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
        df = df.join(
            latest_loads_df,
            [*key_conditions, load_number < F.col("_latest")],
            "left_anti",
        )
    return df.select(columns)


def rebalance_for_write(rows: DataFrame) -> DataFrame:
    """Rebalance the output of a heavily filtered scan into well-sized partitions for writing.

    Without this small shuffle, every scan task would write its own small file.
    """
    return rows.hint("rebalance")


@dataclass(frozen=True)
class Table:
    """The table declared by ``spec`` and stored at ``path``. Before its first load it reads as empty."""

    spark: SparkSession
    path: str
    spec: TableSpec
    format: str = "parquet"

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, spec: TableSpec, format: str = "parquet"
    ) -> Table:
        """Return the table stored at ``<root>/<spec.name>``."""
        return cls(spark, f"{root}/{spec.name}", spec, format)

    def loads(self) -> list[Load]:
        """List the loads in the current snapshot, oldest first."""
        return list_current_loads(self.spark, self.path)

    def folders(self) -> list[str]:
        return [load.folder for load in self.loads()]

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return bool(self.folders())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        return self.scan(self.loads())

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows``, matching columns by name, and return them as stored."""
        return self._write(rows, "append")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored. A failure leaves the old data intact."""
        return self._write(rows, "replace")

    def supersede(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert ``rows`` by ``keys`` and return them as stored.

        This is merge-on-read: only these rows are written, and readers exclude the superseded rows
        with an anti join until the table is compacted.
        """
        return self._write(rows, ".".join(["supersede", *keys]))

    def compact(self) -> None:
        """Compact multiple loads into a single load with well-sized files."""
        if len(self.folders()) > 1:
            self.replace(self.read().hint("rebalance", *self.spec.partition_by))

    def publish(self, name: str) -> None:
        """Register this table in the catalog. All later writes refresh the catalog entry."""
        publishing.publish(
            self.spark, name, self.spec, self.path, self._plain_folders()
        )

    def temporary_view(self) -> str:
        """Register a session-scoped view and return its name. Later writes from this process refresh it."""
        return publishing.register_temp_view(
            self.spark, self.spec, self.path, self._plain_folders()
        )

    def scan(self, loads: Sequence[Load]) -> DataFrame:
        """Read the rows of the given loads."""
        if not loads:
            return create_empty_df(self.spark, self.spec.ddl)
        reader = (
            self.spark.read.format(self.format)
            .schema(self.spec.ddl)
            .option("mode", "FAILFAST")
        )
        if self.spec.partition_by or any(load.keys for load in loads[1:]):
            return scan_loads(reader, self.path, loads).select(*self.spec.columns)
        return reader.load([load.folder for load in loads])

    def _plain_folders(self) -> list[str]:
        """Return the current load folders, or raise if SQL cannot read the table directly from their files."""
        loads = self.loads()
        if (
            not loads
            or self.format != "parquet"
            or self.spec.partition_by
            or any(load.keys for load in loads)
        ):
            raise ValueError(
                f"{self.spec.name} must be loaded, unpartitioned Parquet without superseded rows"
            )
        return [load.folder for load in loads]

    def _write(self, rows: DataFrame, mode_and_keys: str) -> DataFrame:
        is_published = publishing.is_published(self.spark, self.path)
        load_number = max((load.number for load in self.loads()), default=0) + 1
        load = _parse_load_folder(
            f"{self.path}/load={load_number:06d}-{mode_and_keys}-{uuid4().hex[:8]}"
        )
        if is_published and load.keys:
            raise ValueError(
                f"SQL readers of {self.spec.name} would still see the superseded rows"
            )
        writer = (
            self.spec.conform(rows)
            .write.format(self.format)
            .partitionBy(*self.spec.partition_by)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            load.folder
        )
        if is_published:
            publishing.refresh_published_names(
                self.spark, self.path, self._plain_folders()
            )
        return self.scan([load])
