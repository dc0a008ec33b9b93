"""Text quality classification using an additive model over document-level features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.additive_model import AdditiveModel, fit_additive_model
from tripmill.llm.arrays import (
    from_lists,
    parent_indices,
    concat_ranges,
    run_starts,
    to_lists,
)
from tripmill.llm.corpus import bounded_sample, select_texts_by_id
from tripmill.llm.runtime import map_texts, ship_package, slice_texts
from tripmill.llm.words import Words
from tripmill.scratch import stage

MIN_QUALITY_SCORE = 0.7
MAX_TRAINING_ROWS = 30_000

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_IS_LETTER = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])
# Lexical diversity falls with length even in good prose, so it is measured in chunks of this many words.
_CHUNK_WORDS = 100

# All but the first two features are ratios of the text's bytes or words.
FEATURES = (
    "words",
    "word_length",
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "odd_beginnings",
    "odd_endings",
    "echoed_words",
    "distinct_words",
    "commonest_word",
    "distinct_trigrams",
    "commonest_trigram",
)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Train a model on documents with a ``quality`` of 0 or 1 in ``labels``, using only text features.

    Samples at most ``max_rows`` documents by id hash, so reruns are deterministic. Null labels are
    ignored and conflicting labels resolve to 0. Rows with the same id are deduplicated by taking the
    maximum text. With no training data, every text scores 0.5.
    """
    texts = select_texts_by_id(docs)
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(texts, "doc_id", "left_semi").withColumn(
        "all", F.lit(True)
    )
    sampled_labels = stage(
        bounded_sample(stage(matched_labels), "all", max_rows, "doc_id").select(
            "doc_id", "label"
        )
    )

    def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = to_lists(
            extract_text_features(batch["text"]).ravel(),
            np.arange(len(batch) + 1) * len(FEATURES),
        )
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "label": batch["label"], "features": features}
        )

    examples = texts.join(F.broadcast(sampled_labels), "doc_id")
    sample = (
        map_texts(
            examples, featurize_batch, "doc_id long, label int, features array<double>"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = from_lists(sample["features"].combine_chunks())[0].reshape(
        -1, len(FEATURES)
    )
    return fit_additive_model(feature_matrix, sample["label"].to_numpy())


def quality_score(
    spark: SparkSession, model: AdditiveModel, text: Column | str = "text"
) -> Column:
    """Return a column with the probability, from 0 to 1, that a text is high quality.

    The score depends only on the full text, so identical texts score the same. Null is scored as an empty string.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    model.probability(extract_text_features(texts[chunk]))
                    for chunk in slice_texts(texts)
                ]
            )
        )

    ship_package(spark)
    return score(text)


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows that score at least ``min_score``, with all columns. Rows are scored independently, even duplicates.

    A model fitted without training data keeps every row.
    """
    return (
        docs.filter(quality_score(docs.sparkSession, model) >= min_score)
        if model.terms
        else docs
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Ratios with a zero denominator are 0."""
    words = Words(texts)
    lengths = words.ends - words.starts
    text_idx = parent_indices(words.counts)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, len(texts)) / np.maximum(words.counts, 1)

    repeats_previous = np.zeros(len(lengths), bool)
    repeats_previous[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        text_idx[1:] == text_idx[:-1]
    )
    trigram_counts = np.maximum(words.counts - 2, 0)
    return np.column_stack(
        [
            words.counts,
            average_over_words(lengths),
            _byte_class_ratios(words),
            average_over_words(lengths <= 3),
            average_over_words(lengths > 20),
            average_over_words(~_IS_LETTER[words.data[words.starts]]),
            average_over_words(~_IS_LETTER[words.data[words.ends - 1]]),
            average_over_words(repeats_previous),
            *_diversity_ratios(words.hashes, words.counts, _CHUNK_WORDS),
            *_diversity_ratios(
                words.run_hashes(concat_ranges(words.offsets[:-1], trigram_counts), 3),
                trigram_counts,
                stretch=len(lengths) + 1,
            ),
        ]
    )


def _byte_class_ratios(words: Words) -> np.ndarray:
    class_ids = np.frombuffer(words.data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    positions = np.flatnonzero(class_ids != 0)
    text_idx = parent_indices(np.diff(np.searchsorted(positions, words.text_starts)))
    counts = np.bincount(
        text_idx * len(_BYTE_CLASSES) + class_ids[positions] - 1,
        minlength=len(words.counts) * len(_BYTE_CLASSES),
    )
    return (
        counts.reshape(-1, len(_BYTE_CLASSES))
        / np.maximum(np.diff(words.text_starts) - 1, 1)[:, None]
    )


def _diversity_ratios(
    hashes: np.ndarray, counts: np.ndarray, stretch: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text ratios of distinct hashes and repeats of the most frequent hash, within chunks of ``stretch``."""
    chunk_counts = -(-counts // stretch)
    text_idx = parent_indices(chunk_counts)
    hash_bits = 64 - int(chunk_counts.sum()).bit_length() - 1
    chunk_sizes = np.minimum(
        counts[text_idx] - concat_ranges(0, chunk_counts) * stretch, stretch
    )
    keys = np.sort(
        parent_indices(chunk_sizes).view(np.uint64) << hash_bits
        | hashes >> (64 - hash_bits)
    )
    starts = run_starts(keys)
    chunk_idx = (keys[starts] >> hash_bits).view(np.int64)
    max_repeats = np.zeros(len(text_idx), np.int64)
    np.maximum.at(max_repeats, chunk_idx, np.diff(starts, append=len(keys)) - 1)
    total = np.maximum(counts, 1)
    return (
        np.bincount(text_idx[chunk_idx], minlength=len(counts)) / total,
        np.bincount(text_idx, max_repeats, len(counts)) / total,
    )
