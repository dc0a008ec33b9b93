"""Queries that run each corpus operator on a full dataset directory and return one row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.corpus import is_held_out, read_corpus_table
from tripmill.llm.credentials import KINDS, find_secrets
from tripmill.llm.decontamination import find_leaks
from tripmill.llm.embedding_dedup import near_duplicate_vectors
from tripmill.llm.language import fit_language_model, predicted_language
from tripmill.llm.licenses import find_licenses
from tripmill.llm.mixing import (
    cyclic_weights,
    document_sizes,
    resample_at_rates,
    source_rates,
    with_best_seeds,
)
from tripmill.llm.near_dedup import find_near_duplicate_groups
from tripmill.llm.quality import MIN_QUALITY_SCORE, fit_quality_model, quality_score
from tripmill.llm.substring_dedup import remove_repeated_spans
from tripmill.llm.token_store import read_tokens, write_tokens
from tripmill.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SOURCE_WEIGHTS = cyclic_weights((5, 2, 1))


def build_token_index(
    docs: DataFrame, store_path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to a new token store at ``store_path`` (default: in the shared folder) and read back its index."""
    spark = docs.sparkSession
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    store_path = store_path or new_scratch_path(spark, "tokens")
    write_tokens(docs, store_path, os.path.join(resolved_dir, TOKENIZER_FILE), END_ID)
    return read_tokens(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset, count and checksum of each document's token ids in the packed stream."""
    return build_token_index(_read_documents(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and connected component."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeated passages, and hash the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    cleaned = remove_repeated_spans(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 25% holdout set."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        quality_score(spark, model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    docs = _read_documents(spark, data_dir)
    prediction = predicted_language(
        spark, fit_language_model(docs.filter(~is_held_out()))
    )
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("guess")
    )
    return scored.select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, if any, and all of its detected licenses."""
    docs = _read_documents(spark, data_dir)
    matches_by_doc = find_licenses(docs).groupBy("doc_id")
    best_license = F.min_by("license", F.struct(-F.col("dice"), "license")).alias(
        "license"
    )
    all_licenses = F.array_join(F.sort_array(F.collect_list("license")), ",").alias(
        "licenses"
    )
    return _left_join_to_doc_ids(
        docs,
        matches_by_doc.agg(best_license, F.max("dice").alias("dice"), all_licenses),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets and linked credential parts, with a digest of the standalone findings."""
    docs = _read_documents(spark, data_dir)
    finding = F.struct(
        "start",
        F.array_position(F.lit(list(KINDS)), F.col("kind")),
        "kind",
        "end",
        "weak",
    )
    findings_by_doc = (
        find_secrets(docs)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    )
    findings = F.coalesce("findings", F.array())

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter(findings, lambda x: x["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ","
        )

    return _left_join_to_doc_ids(docs, findings_by_doc).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        F.sha2(format_spans(F.filter(findings, lambda x: ~x["weak"])), 256).alias(
            "base_sha256"
        ),
        format_spans(findings).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the weighted mix, with its source's size and target."""
    sizes = document_sizes(_read_documents(spark, data_dir))
    rates = with_best_seeds(source_rates(sizes, SOURCE_WEIGHTS), sizes)
    all_docs = sizes.withColumn("copies", F.lit(0))
    sampled_docs = resample_at_rates(sizes, rates).withColumn("copies", F.lit(1))
    copy_counts = (
        all_docs.union(sampled_docs)
        .groupBy(*sizes.columns)
        .agg(F.sum("copies").alias("copies"))
    )
    targets = rates.withColumnRenamed("source", "rated")
    return copy_counts.join(targets, F.col("source").eqNullSafe(F.col("rated"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, matched item count and maximum item coverage."""
    docs = _read_documents(spark, data_dir)
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark")).groupBy(
        "doc_id"
    )
    leak_stats = _left_join_to_doc_ids(
        docs,
        leaks.agg(F.count("*").alias("n_items"), F.max("coverage").alias("coverage")),
    )
    contaminated = F.col("n_items").isNotNull().alias("contaminated")
    return leak_stats.select("doc_id", contaminated, "n_items", "coverage").fillna(
        0, ["n_items", "coverage"]
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _left_join_to_doc_ids(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return one row per document id, with nulls for documents that have no findings."""
    return docs.select("doc_id").distinct().join(findings, "doc_id", "left")
