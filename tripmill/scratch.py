"""Stage intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tripmill.session import runs_on_one_machine
from tripmill.sources.filesystem import get_filesystem_and_path

Stager = Callable[[DataFrame], DataFrame]

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, which a cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that unset; it then gets a temporary folder, which
    goes when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not runs_on_one_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tripmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    parent_dir = (
        _scope_folder.get()
        or f"{get_shared_folder(spark)}/tripmill-{spark.sparkContext.applicationId}"
    )
    return f"{parent_dir}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a scratch directory for the ``with`` block and delete it on exit.

    Jobs that write their results to tables use this so that repeated runs and long-running streams
    don't fill the shared directory. A DataFrame staged inside the block must not be used after it exits.
    """
    scratch_dir = new_scratch_path(spark, "job")
    filesystem, path = get_filesystem_and_path(spark, scratch_dir)
    filesystem.mkdirs(path)
    token = _scope_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        filesystem.delete(path, True)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory and read them back.

    This truncates the lineage, and the result survives executor loss. Spark also gets accurate size
    statistics, so a join broadcasts the result only if it is small and can otherwise split skewed
    partitions, which is not possible when one side comes directly from an aggregation.
    """
    return _stage_at(rows, new_scratch_path(rows.sparkSession, "stage"))


@contextmanager
def rolling_stage(spark: SparkSession) -> Iterator[Stager]:
    """Yield a function like :func:`stage` for successive snapshots of one table, retaining only the latest.

    Each call writes its snapshot, then deletes the previous one. The last snapshot is deleted when the
    block exits. DataFrames staged in any other way are unaffected.
    """
    snapshot_dirs: list[str] = []

    def prune_snapshots(num_to_keep: int) -> None:
        while len(snapshot_dirs) > num_to_keep:
            filesystem, path = get_filesystem_and_path(spark, snapshot_dirs.pop(0))
            filesystem.delete(path, True)

    def stage_snapshot(rows: DataFrame) -> DataFrame:
        snapshot_dirs.append(new_scratch_path(spark, "state"))
        staged = _stage_at(rows, snapshot_dirs[-1])
        prune_snapshots(1)
        return staged

    try:
        yield stage_snapshot
    finally:
        prune_snapshots(0)


def _stage_at(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
