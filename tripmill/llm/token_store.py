"""Store a corpus as a single stream of token ids, packed with Simple-8b.

Documents are ordered by ascending ``doc_id``, each terminated by an end id. The stream is split into shards,
one per task and file, and each shard into segments of whole documents. A store is a directory with two tables:

``segments``
    One row per segment: its ``shard``, the ``offset`` of its first id in that shard, its ``doc_ids`` with
    their range and ``lengths``, and the Simple-8b ``words``, ``block_offsets`` and ``escapes``. Words and
    escapes are little-endian 64-bit integers.
``shards``
    One row per shard: its ``shard_start`` offset in the stream. Written last, it marks the store as complete.

Parquet is used only as an uncompressed container. It lets Spark commit the files on any file system, so a
failed or duplicate task attempt leaves no partial shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.llm import simple8b
from tripmill.llm.arrays import chunk_slices, counts_to_offsets, to_blobs
from tripmill.llm.runtime import map_batches, ship_package, slice_texts
from tripmill.llm.tokenizing import load_tokenizer

IDS_PER_SEGMENT = 200_000
_SEGMENT_SCHEMA = (
    "shard long, offset long, n_ids long, first_doc_id long, last_doc_id long, doc_ids array<long>, "
    "lengths array<long>, words binary, block_offsets array<int>, escapes binary"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenize each text in full and write the store to ``path``, which must not already contain one.

    A null or empty text produces only the end id. Rows with duplicate ids are all written consecutively,
    ordered by text, and null ids sort first. Empty input produces an empty store. Columns other than
    ``doc_id`` and ``text`` are ignored. Only the driver needs access to ``tokenizer_file``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition_bc = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition_bc.value)
        shard = TaskContext.get().partitionId()
        offset = 0
        for chunk in (
            batch[text_slice]
            for batch in batches
            for text_slice in slice_texts(batch["text"])
        ):
            ids, lengths = tokenizer.encode(chunk["text"])
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            lengths = lengths + 1
            doc_offsets = counts_to_offsets(lengths)
            for doc_slice in chunk_slices(lengths, IDS_PER_SEGMENT):
                segment_ids = ids[
                    doc_offsets[doc_slice.start] : doc_offsets[doc_slice.stop]
                ]
                yield _pack_segment(
                    shard,
                    offset,
                    chunk["doc_id"][doc_slice],
                    lengths[doc_slice],
                    segment_ids,
                )
                offset += len(segment_ids)

    partitioned_df = docs.select(
        F.col("doc_id").cast("long"), "text"
    ).repartitionByRange("doc_id")
    segments_df = partitioned_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_shard, _SEGMENT_SCHEMA
    )
    segments_df.write.option("parquet.enable.dictionary", "false").parquet(
        f"{path}/segments", compression="none"
    )

    # The unpartitioned window only processes one row per file.
    shard_sizes_df = (
        _read_segments(spark, path).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    )
    shard_start = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    shard_sizes_df.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def read_tokens(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read a store's documents as ``doc_id``, ``start`` (offset in the stream), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, including the end id. If ``doc_id_range`` is given,
    only documents in that inclusive range are returned, and only their blocks are decoded.
    """
    segments_df = _read_segments(spark, path)
    if doc_id_range:
        segments_df = segments_df.filter(
            (F.col("last_doc_id") >= doc_id_range[0])
            & (F.col("first_doc_id") <= doc_id_range[1])
        )
    shards_df = spark.read.schema("shard long, shard_start long").parquet(
        f"{path}/shards"
    )
    # Safe to broadcast: at 16 bytes per file, this is smaller than the file listing itself.
    joined_df = segments_df.join(F.broadcast(shards_df), "shard")
    return map_batches(
        joined_df, lambda batch: _unpack_segments(batch, doc_id_range), _DOCUMENT_SCHEMA
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")


def _pack_segment(
    shard: int, offset: int, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    packed = simple8b.encode(ids)
    non_null_doc_ids = doc_ids.drop_null().to_pylist() or [None]
    return pa.record_batch(
        {
            "shard": [shard],
            "offset": [offset],
            "n_ids": [len(ids)],
            "first_doc_id": pa.array(non_null_doc_ids[:1], pa.int64()),
            "last_doc_id": pa.array(non_null_doc_ids[-1:], pa.int64()),
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "lengths": [lengths.astype(np.int64)],
            "words": [packed.words.tobytes()],
            "block_offsets": [packed.block_offsets],
            "escapes": [packed.escapes.tobytes()],
        }
    )


def _unpack_segments(
    batch: pa.RecordBatch, doc_id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    for segment in batch.to_struct_array():
        doc_ids = segment["doc_ids"].values
        start, end = 0, len(doc_ids)
        if doc_id_range:
            non_null_doc_ids = doc_ids.drop_null().to_numpy()
            start = doc_ids.null_count + int(
                np.searchsorted(non_null_doc_ids, doc_id_range[0], "left")
            )
            end = doc_ids.null_count + int(
                np.searchsorted(non_null_doc_ids, doc_id_range[1], "right")
            )
        if start >= end:
            continue
        doc_offsets = counts_to_offsets(segment["lengths"].values.to_numpy())[
            start : end + 1
        ]
        packed = simple8b.Packed(
            np.frombuffer(segment["words"].as_py(), "<u8"),
            segment["block_offsets"].values.to_numpy(),
            np.frombuffer(segment["escapes"].as_py(), "<u8"),
        )
        ids = simple8b.decode(packed, doc_offsets[0], doc_offsets[-1]).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:end],
                "start": segment["shard_start"].as_py()
                + segment["offset"].as_py()
                + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": to_blobs(ids, doc_offsets - doc_offsets[0]),
            }
        )
