"""Reader for folders that contain one document per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read the ``file_name`` and full ``text`` of each file under ``folder`` whose name matches a glob pattern."""
    files_df = spark.read.text(
        folder, wholetext=True, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select("_metadata.file_name", F.col("value").alias("text"))
