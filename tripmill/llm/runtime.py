"""Helpers for running vectorized operator code on executors and staging results in the shared folder."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tripmill.llm.arrays import chunk_slices
from tripmill.scratch import Stager, get_shared_folder, stage
from tripmill.sources.filesystem import get_filesystem_and_path

# Vectorized code needs roughly 30 times the size of its input text in memory.
SLICE_BYTES = 2 << 20
_ROW_BYTES = 16

_PACKAGE = Path(__file__).resolve().parents[1]
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on all executors, including those that join later."""
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        # If the package is not a directory, it was imported from an archive that spark-submit already distributes.
        if app_id not in _shipped_app_ids and _PACKAGE.is_dir():
            archive = f"{get_shared_folder(spark)}/tripmill-{app_id}.zip"
            filesystem, path = get_filesystem_and_path(spark, archive)
            with closing(filesystem.create(path)) as stream:
                stream.write(_zip_package())
            spark.sparkContext.addPyFile(archive)
            _shipped_app_ids.add(app_id)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    return buffer.getvalue()


def stage_and_free_shuffles(df: DataFrame, stager: Stager = stage) -> DataFrame:
    """Stage ``df`` and have Spark clean up its upstream shuffle files, which are no longer needed.

    A multi-step job then only needs enough disk space for its largest step, not for all steps combined.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_SETTING) == "true":
        return stager(df)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return stager(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of about ``max_bytes``. Texts are never split, so an oversized text ends its slice."""
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, max_bytes
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df``, producing zero or more output batches per input."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch)

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of rows, bounded by the size of their ``text`` column."""
    return map_batches(
        df,
        lambda batch: (func(batch[chunk]) for chunk in slice_texts(batch["text"])),
        schema,
    )
