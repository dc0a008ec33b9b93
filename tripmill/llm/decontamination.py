"""Detect and drop documents that contain benchmark text, including partial and approximate matches.

Long benchmark items are split into overlapping chunks, which are indexed in blocks of bounded size.
Each block's index is broadcast and matched in one pass over the corpus, so documents are not shuffled.
Its matches are staged and the index is released before the next is built, so only one is held at a time.
"""

from __future__ import annotations

import re
from functools import partial, reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.corpus import deduplicate_by_key, select_texts_by_id, exclude_doc_ids
from tripmill.llm.qgram_index import MatchRule, QGramIndex
from tripmill.llm.runtime import map_texts
from tripmill.operators.windows import with_running_totals
from tripmill.scratch import stage

BLOCK_CHARACTERS = 1_000_000
# On a diagonal much longer than this, random hits alone would reach the q-gram filter's threshold.
_CHUNK_SYMBOLS = 1000
_LETTERS_AND_DIGITS = re.compile(r"[^\W_]+")
# An item is identified by its ID and text hash; "windows" is the total window count across its chunks.
_ITEM_COLUMNS = ["item_id", "digest", "windows"]
_ITEM_SCHEMA = "item_id long, digest long, windows long"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return one row per document (``doc_id``) and benchmark item (``item_id``) that match under ``rule``.

    ``coverage`` is the fraction of the item's windows that match and ``edits`` is their lowest edit distance.
    Matches lie between code point offsets ``start`` and ``end``, accurate to within their edit distance. Each
    chunk of a long item has its own windows, and a block exceeds ``block_characters`` by at most one chunk.

    Null and empty texts never match, on either side. Different items with the same text are reported
    separately, duplicate items once, and items without an ID under a null ``item_id``. Documents with a null
    ID are dropped, and duplicate document IDs keep the greatest text. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    texts = select_texts_by_id(docs)
    chunks = _build_chunk_blocks(benchmark, rule, block_characters)
    block_ids = [row.block for row in chunks.select("block").distinct().collect()] or [
        0
    ]
    block_matches = (
        _search_chunks(texts, chunks.filter(F.col("block") == block_id).toArrow(), rule)
        for block_id in block_ids
    )
    grouped_matches = reduce(DataFrame.union, block_matches).groupBy(
        "doc_id", *_ITEM_COLUMNS
    )
    return grouped_matches.agg(
        F.min("edits").alias("edits"),
        (F.sum("occurring") / F.col("windows")).alias("coverage"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    ).drop("digest", "windows")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Deduplicate documents by ID and drop those flagged by :func:`find_leaks`, preserving all columns."""
    unique_docs = deduplicate_by_key(docs)
    return exclude_doc_ids(unique_docs, find_leaks(unique_docs, benchmark, rule))


def _build_chunk_blocks(
    benchmark: DataFrame, rule: MatchRule, block_characters: int
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("long"), F.xxhash64("text").alias("digest"), "text"
    ).distinct()
    chunked_items = map_texts(
        items, partial(_chunk_items, rule=rule), f"{_ITEM_SCHEMA}, pieces array<string>"
    )
    chunks = stage(
        chunked_items.select(
            *_ITEM_COLUMNS, F.posexplode("pieces").alias("number", "text")
        )
    )
    with_offsets = with_running_totals(
        chunks, [], ["digest", "item_id", "number"], {"so_far": F.length("text")}
    )
    return stage(
        with_offsets.select(
            *_ITEM_COLUMNS,
            "text",
            F.floor(F.col("so_far") / block_characters).alias("block"),
        )
    )


def _chunk_items(items: pa.RecordBatch, rule: MatchRule) -> pa.RecordBatch:
    texts = items["text"].fill_null("").cast(pa.large_binary()).to_pylist()
    item_chunks = [_chunk_text(text.decode(errors="replace"), rule) for text in texts]
    window_counts = pa.array(
        [
            sum(rule.window_count(len(chunk)) for chunk in chunks)
            for chunks in item_chunks
        ],
        pa.int64(),
    )
    chunks = pa.array(item_chunks, pa.list_(pa.string()))
    return (
        items.drop_columns("text")
        .append_column("windows", window_counts)
        .append_column("pieces", chunks)
    )


def _chunk_text(text: str, rule: MatchRule) -> list[str]:
    """Normalize the text and split it into chunks of roughly equal length.

    Chunks overlap so that any span of ``window + stride`` characters, which must contain a window, fits in one chunk.
    """
    normalized = " ".join(_LETTERS_AND_DIGITS.findall(text))
    overlap = rule.window + rule.stride
    if len(normalized) < rule.shortest:
        return []
    chunk_count = -(-len(normalized) // max(_CHUNK_SYMBOLS, 4 * overlap))
    boundaries = (len(normalized) * i // chunk_count for i in range(chunk_count + 1))
    return [
        normalized[start : end + overlap].strip() for start, end in pairwise(boundaries)
    ]


def _search_chunks(texts: DataFrame, chunks: pa.Table, rule: MatchRule) -> DataFrame:
    items = {name: chunks[name].combine_chunks() for name in _ITEM_COLUMNS}
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (QGramIndex(chunks["text"].combine_chunks(), rule), items)
    )

    def search_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        index, item_columns = broadcast_index.value
        aggregations = [
            ("edits", "min"),
            ("window", "count_distinct"),
            ("start", "min"),
            ("end", "max"),
        ]
        matches = (
            index.search(batch["text"])
            .group_by(["text", "item"], use_threads=False)
            .aggregate(aggregations)
        )
        text_indices, chunk_indices, edits, matched_windows, start, end = (
            column.to_numpy() for column in matches.columns
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_indices),
                **{
                    name: values.take(chunk_indices)
                    for name, values in item_columns.items()
                },
                "edits": edits,
                "occurring": matched_windows,
                "start": start,
                "end": end,
            }
        )

    schema = (
        f"doc_id long, {_ITEM_SCHEMA}, edits long, occurring long, start long, end long"
    )
    try:
        return stage(map_texts(texts, search_batch, schema))
    finally:
        broadcast_index.destroy()
