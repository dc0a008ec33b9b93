"""Exact substring deduplication using fixed-size blocks as anchors.

Each document is split into blocks of half the window size, so every window contains a complete block.

1. Index the blocks and probe the index with the block-sized word n-gram at every position. A block that
   matches at any position other than its own is an anchor. Most text has no anchors and is filtered out here.
2. Extend each anchor left and right, one word at a time, to all windows that contain it. A window is a
   duplicate if another anchor extends to the same words. Every occurrence of a duplicate window contains
   an anchor in its own document, so none is missed and no pairwise comparison is needed.
3. Merge overlapping or adjacent duplicate windows into maximal spans.

Probes use a short hash, since a false positive only costs an extension. Extended windows are compared on
96 bits in addition to those that select their bucket, and bucket size is bounded, so the false positive
probability per window is about 2**-75 regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.arrays import (
    from_lists,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from tripmill.llm.corpus import select_texts_by_id
from tripmill.llm.key_exchange import (
    PACKET_SCHEMA,
    LOCATION_DTYPE,
    bucket_count,
    pack_keys,
    find_duplicate_positions,
)
from tripmill.llm.runtime import map_texts, stage_and_free_shuffles
from tripmill.llm.words import Words

WINDOW_WORDS = 35
_TYPICAL_BYTES_PER_WORD = 6


def find_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return the maximal word spans ``[start, end)`` covered by duplicate windows for each ``doc_id``.

    Input rows are handled as in :func:`remove_repeated_spans`.
    """
    texts_df = select_texts_by_id(docs)
    return stage_and_free_shuffles(_find_spans(texts_df, texts_df, window)).select(
        "doc_id", F.inline("spans")
    )


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs elsewhere, including in the same text.

    Returns ``doc_id``, the remaining ``text`` with its original whitespace, ``n_words`` and ``n_removed``.
    All occurrences are removed, so no tie-breaking is needed. Texts shorter than a window and null texts
    are unchanged. Rows with a null id are dropped, and rows with the same id are deduplicated by keeping
    the maximum text. Other columns are ignored, and empty input produces empty output.
    """
    texts_df = select_texts_by_id(docs)
    # The texts are joined to their anchors and then their spans. Within one plan, both joins reuse the same shuffle.
    partitioned_df = texts_df.repartition("doc_id")
    with_spans_df = partitioned_df.join(
        _find_spans(texts_df, partitioned_df, window), "doc_id", "left"
    )
    return map_texts(
        with_spans_df,
        _remove_spans,
        "doc_id long, text string, n_words long, n_removed long",
    )


def _find_spans(texts_df: DataFrame, join_df: DataFrame, window: int) -> DataFrame:
    """Return ``spans`` per ``doc_id``, probing ``texts_df`` as partitioned and joining the anchors to ``join_df``."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    block = (window + 1) // 2
    text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = bucket_count(texts_df.sparkSession, text_bytes // _TYPICAL_BYTES_PER_WORD)

    def find_duplicates(
        df: DataFrame, pack_fn: Callable[..., pa.RecordBatch], lanes: int
    ) -> DataFrame:
        # Sort so that a retried task builds the same batches and therefore resolves the same keys locally.
        packets = map_texts(
            df.sortWithinPartitions("doc_id"),
            partial(pack_fn, block=block, buckets=buckets),
            PACKET_SCHEMA,
        )
        return find_duplicate_positions(packets, lanes, buckets)

    anchors_df = stage_and_free_shuffles(
        find_duplicates(texts_df, _probe_blocks, lanes=2)
    )
    windows_df = find_duplicates(
        join_df.join(anchors_df, "doc_id"),
        partial(_extend_anchors, window=window),
        lanes=4,
    )
    return windows_df.select(
        "doc_id", _merge_windows(F.col("positions"), window).alias("spans")
    )


def _probe_blocks(batch: pa.RecordBatch, block: int, buckets: int) -> pa.RecordBatch:
    """Hash and pack every n-gram of ``block`` words, marking the block-aligned ones for duplicate lookup."""
    words = Words(batch["text"])
    ngram_counts = np.maximum(words.counts - block + 1, 0)
    block_counts = words.counts // block
    keys = (
        words.run_hashes(concat_ranges(words.offsets[:-1], ngram_counts), block)
        .view(np.uint32)
        .reshape(-1, 2)
    )
    doc_idx = parent_indices(block_counts)
    positions = concat_ranges(0, block_counts) * block
    return pack_keys(
        keys,
        counts_to_offsets(ngram_counts)[doc_idx] + positions,
        _places(batch, doc_idx, positions),
        buckets,
    )


def _extend_anchors(
    batch: pa.RecordBatch, block: int, window: int, buckets: int
) -> pa.RecordBatch:
    """Hash and pack the windows whose first complete block is an anchor."""
    words = Words(batch["text"])
    anchors, anchors_per_doc = from_lists(batch["positions"])
    doc_idx = parent_indices(anchors_per_doc)
    min_starts = np.maximum(anchors - block + 1, 0)
    max_starts = np.minimum(anchors, words.counts[doc_idx] - window)
    window_counts = np.maximum(max_starts - min_starts + 1, 0)
    doc_idx, positions = np.repeat(doc_idx, window_counts), concat_ranges(
        min_starts, window_counts
    )
    hash_halves = [
        words.run_hashes(words.offsets[doc_idx] + positions, window, seed)
        for seed in (2, 3)
    ]
    keys = np.column_stack(hash_halves).view(np.uint32)
    return pack_keys(
        keys, np.arange(len(keys)), _places(batch, doc_idx, positions), buckets
    )


def _places(
    batch: pa.RecordBatch, doc_idx: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    locations = np.empty(len(doc_idx), LOCATION_DTYPE)
    locations["doc_id"], locations["position"] = (
        batch["doc_id"].to_numpy()[doc_idx],
        positions,
    )
    return locations


def _merge_windows(starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into spans. ``starts`` must be in ascending order."""
    first_starts = F.filter(
        starts,
        lambda start, i: F.coalesce(start - F.get(starts, i - 1) > window, F.lit(True)),
    )
    last_starts = F.filter(
        starts,
        lambda start, i: F.coalesce(F.get(starts, i + 1) - start > window, F.lit(True)),
    )
    return F.zip_with(
        first_starts,
        last_starts,
        lambda first, last: F.struct(
            first.alias("start"), (last + window).alias("end")
        ),
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(batch["text"])
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    n_removed = np.zeros(len(batch), np.int64)
    for doc_idx, spans in enumerate(batch["spans"].to_pylist()):
        if not spans:
            continue
        span_starts = words.offsets[doc_idx] + np.array(
            [span["start"] for span in spans]
        )
        span_ends = words.offsets[doc_idx] + np.array([span["end"] for span in spans])
        keep_starts = [words.text_starts[doc_idx], *words.ends[span_ends - 1]]
        keep_ends = [*words.starts[span_starts], words.text_starts[doc_idx + 1] - 1]
        texts[doc_idx] = b"".join(
            words.data[start:end] for start, end in zip(keep_starts, keep_ends)
        )
        n_removed[doc_idx] = (span_ends - span_starts).sum()
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pa.array(texts, pa.string()),
            "n_words": words.counts,
            "n_removed": n_removed,
        }
    )
