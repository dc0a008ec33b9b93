"""Corpus table readers, and the ID and tokenization rules shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.llm.runtime import stage_and_free_shuffles
from tripmill.operators.components import connected_components
from tripmill.scratch import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SAMPLE_HASH_RANGE = 1 << 40
_OVERSAMPLE_MARGIN = 50


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table without enforcing a schema."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 25% holdout split, which must not be used for training."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep one row per key, for operators whose results reference rows by key.

    Rows with a null key cannot be referenced and are dropped. Among duplicates, the row with the greatest
    ``order_col`` is kept. If there are no duplicates, only the keys are shuffled.
    """
    keyed_df = df.filter(F.col(key_col).isNotNull())
    if keyed_df.groupBy(key_col).count().filter("count > 1").isEmpty():
        return keyed_df
    row = F.struct("*")
    return stage_and_free_shuffles(
        keyed_df.groupBy(key_col)
        .agg(F.max_by(row, F.struct(order_col, F.to_json(row))).alias("row"))
        .select("row.*")
    )


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by ``doc_id``."""
    return deduplicate_by_key(docs.select(F.col("doc_id").cast("long"), "text"))


def bounded_sample(
    df: DataFrame, group_col: str, max_rows: int, *id_cols: str
) -> DataFrame:
    """Sample up to ``max_rows`` rows per group by lowest hash of ``id_cols``, adding their rank as ``place``.

    Rows are prefiltered with a hash cutoff derived from the group size, so each group's task ranks
    about twice ``max_rows`` rows regardless of the number of other tasks.
    """
    sample_hash = F.pmod(F.xxhash64(*id_cols), _SAMPLE_HASH_RANGE)
    hash_cutoff = F.greatest(
        F.min(sample_hash),
        (2 * max_rows + _OVERSAMPLE_MARGIN) / F.count("*") * _SAMPLE_HASH_RANGE,
    ).alias("highest")
    candidates = df.join(
        stage(df.groupBy(group_col).agg(hash_cutoff)), group_col
    ).filter(sample_hash <= F.col("highest"))
    rank = (
        F.row_number()
        .over(Window.partitionBy(group_col).orderBy(sample_hash, *id_cols))
        .alias("place")
    )
    return candidates.select(*df.columns, rank).filter(F.col("place") <= max_rows)


def exclude_doc_ids(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded_docs``, preserving column order."""
    excluded_ids = stage_and_free_shuffles(excluded_docs.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def lowest_reachable(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``(a, b)`` edges with its component's minimum node as ``component_id``."""
    components = stage(connected_components(edges))
    min_nodes = stage(
        components.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    return components.join(min_nodes, "component").select("node", "component_id")
