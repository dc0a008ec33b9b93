"""From raw documents to packed token ids: filter, de-duplicate, decontaminate, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the dataset directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns, regardless
of column name. Every stage processes text without truncation, treats null text as empty, ignores
nulls in unused columns, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tripmill.llm.corpus import is_held_out, read_corpus_table
from tripmill.llm.decontamination import drop_contaminated
from tripmill.llm.mixing import mix_sources
from tripmill.llm.near_dedup import drop_near_duplicates
from tripmill.llm.quality import fit_quality_model, filter_by_quality
from tripmill.llm.queries import SOURCE_WEIGHTS, build_token_index
from tripmill.llm.runtime import stage_and_free_shuffles
from tripmill.scratch import scratch_scope
from tripmill.session import build_session

TOKEN_STORE_PATH_KEY = "spark.tripmill.tokens.path"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality model.

    Identical texts get the same prediction. If there are no labels, all rows are kept.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return filter_by_quality(docs, fit_quality_model(docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID.

    Documents with no words are kept. Rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, keeping one row per remaining non-null ID."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its weight. Copies keep the original ID."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, to a token store and return an index of their locations.

    The store path comes from the ``TOKEN_STORE_PATH_KEY`` session config, falling back to the shared directory.
    """
    return build_token_index(docs, spark.conf.get(TOKEN_STORE_PATH_KEY, None))


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents`` table, materializing each stage's output as Parquet."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        df = stage_and_free_shuffles(apply_stage(spark, df, sf_dir))
    return df


def main() -> None:
    """Run the pipeline, write a token store that survives scratch cleanup, and show document and token counts."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("dataset", help="folder of the documents, labels and benchmark")
    parser.add_argument("store", help="new folder for the packed token ids")
    args = parser.parse_args()
    with build_session(
        settings={TOKEN_STORE_PATH_KEY: args.store}
    ) as spark, scratch_scope(spark):
        run(spark, args.dataset).selectExpr(
            "count(*) AS documents", "sum(n_tokens) AS tokens"
        ).show()


if __name__ == "__main__":
    main()
