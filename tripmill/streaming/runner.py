"""Helpers for reading Parquet files as a stream and running ``foreachBatch`` queries against stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmill.schema import TableSpec
from tripmill.sources.filesystem import is_file

# By default Spark ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a streaming DataFrame."""
    reader = spark.readStream.schema(spec.ddl).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        # The file source requires a folder or a glob, so wrap the file name in braces to make it a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return reader.parquet(path)


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], object],
    checkpoint_path: str,
    trigger_interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch of ``stream_df`` to ``batch_handler``, resuming from ``checkpoint_path``.

    With a ``trigger_interval`` such as ``"1 minute"`` the query runs until stopped. Without one it
    processes all available data and terminates, which suits scheduled jobs.
    """

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_handler(batch_df)

    writer = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(handle_batch)
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
