"""Find the locations of duplicate keys in a corpus that has one key per word.

One Spark row per key would be several times the size of the text. Tasks therefore partition their keys into
buckets and shuffle each bucket's keys as one packed value; results are shuffled back the same way. A key
duplicated within a batch is resolved locally and sent once, so frequent keys do not cause skew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tripmill.llm.arrays import (
    from_blobs,
    counts_to_offsets,
    run_starts,
    mix64,
    to_blobs,
    to_lists,
)

PACKET_SCHEMA = "bucket long, kind long, keys binary, places binary"
LOCATION_DTYPE = np.dtype([("doc_id", "<i8"), ("position", "<i4")])
# Packet kinds: query keys with their locations, keys recorded only as present, and known duplicate locations.
_ASKING, _OCCURRING, _REPEATED = range(3)
_KEYS_PER_BUCKET = 1_400_000


def bucket_count(spark: SparkSession, keys: int) -> int:
    """Choose enough buckets to keep the cluster busy and fit each in one task, given an estimated total of ``keys``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), keys // _KEYS_PER_BUCKET
    )


def pack_keys(
    keys: np.ndarray, query_indices: np.ndarray, locations: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack a batch of ``keys`` into packets. ``query_indices`` selects the keys to check, found at ``locations``.

    Each key is a row of 32-bit lanes. The first lane determines the bucket and is not sent.
    """
    codes, counts = _factorize_and_count(keys)
    is_duplicate = counts[codes[query_indices]] > 1
    unresolved_indices = query_indices[~is_duplicate]
    index_by_code = np.empty(len(counts), np.int64)
    index_by_code[codes] = np.arange(len(keys))
    presence_indices = np.delete(index_by_code, codes[unresolved_indices])
    return pa.concat_batches(
        [
            _build_packets(
                _ASKING,
                keys[unresolved_indices, 0] % buckets,
                keys[unresolved_indices, 1:],
                locations[~is_duplicate],
            ),
            _build_packets(
                _OCCURRING,
                keys[presence_indices, 0] % buckets,
                keys[presence_indices, 1:],
                None,
            ),
            _pack_by_document(locations[is_duplicate], buckets),
        ]
    )


def find_duplicate_positions(packets: DataFrame, lanes: int, buckets: int) -> DataFrame:
    """Return the sorted ``positions`` of duplicate keys per ``doc_id``. ``lanes`` is the key width in 32-bit lanes."""

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        def unpack_column(kind: int, column: str, dtype: np.dtype) -> np.ndarray:
            return from_blobs(
                bucket[column].filter(pc.equal(bucket["kind"], kind)), dtype
            )

        key_dtype = np.dtype(("<u4", (lanes - 1,)))
        query_keys = unpack_column(_ASKING, "keys", key_dtype)
        codes, counts = _factorize_and_count(
            np.concatenate([query_keys, unpack_column(_OCCURRING, "keys", key_dtype)])
        )
        duplicate_locations = unpack_column(_ASKING, "places", LOCATION_DTYPE)[
            counts[codes[: len(query_keys)]] > 1
        ]
        return pa.table(
            _pack_by_document(
                np.concatenate(
                    [
                        duplicate_locations,
                        unpack_column(_REPEATED, "places", LOCATION_DTYPE),
                    ]
                ),
                buckets,
            )
        )

    duplicate_packets = packets.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, PACKET_SCHEMA
    )
    return duplicate_packets.groupBy("bucket").applyInArrow(
        _list_positions, "doc_id long, positions array<int>"
    )


def _pack_by_document(locations: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pack known duplicate locations into packets, hash-partitioned by ``doc_id``."""
    return _build_packets(
        _REPEATED,
        mix64(locations["doc_id"].astype(np.uint64)) % buckets,
        None,
        locations,
    )


def _list_positions(bucket: pa.Table) -> pa.Table:
    locations = from_blobs(bucket["places"], LOCATION_DTYPE)
    doc_ids, doc_indices, counts = np.unique(
        locations["doc_id"], return_inverse=True, return_counts=True
    )
    positions = np.sort(doc_indices << 32 | locations["position"]).astype(np.int32)
    return pa.table(
        {"doc_id": doc_ids, "positions": to_lists(positions, counts_to_offsets(counts))}
    )


def _factorize_and_count(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the rows of ``keys``, returning each row's code and each code's count."""
    row_type = pa.binary(keys.shape[1] * keys.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(keys), [None, pa.py_buffer(np.ascontiguousarray(keys))]
    )
    codes = rows.dictionary_encode().indices.to_numpy()
    return codes, np.bincount(codes)


def _build_packets(
    kind: int,
    buckets: np.ndarray,
    keys: np.ndarray | None,
    locations: np.ndarray | None,
) -> pa.RecordBatch:
    # A stable sort keeps each document's locations together, which improves shuffle compression.
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_starts = run_starts(buckets[order])

    def pack_by_bucket(values: np.ndarray | None) -> pa.Array:
        if values is None:
            return pa.nulls(len(bucket_starts), pa.binary())
        return to_blobs(
            values.take(order, axis=0), np.append(bucket_starts, len(order))
        )

    return pa.record_batch(
        {
            "bucket": buckets[order[bucket_starts]].astype(np.int64),
            "kind": np.full(len(bucket_starts), kind),
            "keys": pack_by_bucket(keys),
            "places": pack_by_bucket(locations),
        }
    )
