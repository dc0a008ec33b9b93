"""Reader for a landing folder where an upstream system delivers text files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.sources.filesystem import list_names
from tripmill.sources.generated import create_empty_df

_LINES_SCHEMA = "file_name string, position struct<part: string, block: bigint, row: bigint>, line string"


@dataclass(frozen=True)
class DropFolder:
    """A landing folder where each delivery is a single file or a subfolder of part files ordered by name.

    Deliveries must appear atomically: the sender writes under a temporary name and then renames.
    Without a ``line_separator``, LF, CRLF and CR all end a line.
    """

    spark: SparkSession
    path: str
    line_separator: str | None = None

    def names(self, pattern: str) -> list[str]:
        """Return the sorted delivery names that fully match a regular expression, including empty deliveries."""
        return [
            name
            for name in list_names(self.spark, self.path)
            if re.fullmatch(pattern, name)
        ]

    def read_lines(self, names: Sequence[str]) -> DataFrame:
        """Read the named deliveries as one row per line, with ``file_name``, ``position`` and ``line``.

        Sorting by ``position`` restores a delivery's original line order. It is computed without a
        shuffle and stays correct when a large file is split across tasks.
        """
        if not names:
            return create_empty_df(self.spark, _LINES_SCHEMA)
        lines_df = self.spark.read.text(
            [f"{self.path}/{name}" for name in names], lineSep=self.line_separator
        )
        part_name = F.col("_metadata.file_name")
        parent_name = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        position = F.struct(
            part_name.alias("part"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        )
        return lines_df.select(
            F.when(part_name.isin(*names), part_name)
            .otherwise(parent_name)
            .alias("file_name"),
            position.alias("position"),
            F.col("value").alias("line"),
        )
