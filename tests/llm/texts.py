"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.corpus import WORD_PATTERN

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "\x00",
    "no\u00a0break \u2003wide",
    "Ünï ΟΔΟΣ 東京 😀 e\u0301",
    "y" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bucket count copies digest end keys kind line positions rate rated row score size spans start token weight words"
).split()


def generate_text(
    seed: int,
    n_words: int,
    syllables: str = "ka lo mi nu pe ra si to vu we ba de fi go hu",
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def create_docs_from_rows(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def create_docs_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_docs_from_rows(spark, enumerate(texts))


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_by_id(rows: DataFrame, *columns: str) -> dict:
    """Collect `columns` into a dict keyed by the DataFrame's first column, which must be unique.

    Values are tuples, or scalars if only one column is requested.
    """
    collected = rows.select(rows.columns[0], *columns).collect()
    values_by_id = {
        row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in collected
    }
    assert len(values_by_id) == len(collected)
    return values_by_id


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
