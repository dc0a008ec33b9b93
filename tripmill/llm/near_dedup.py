"""Near-duplicate document detection using an inverted-index join on MinHash signature coordinates.

Documents are indexed by each coordinate-value pair (token) of their signature. Two documents that collide on
at least ``threshold`` coordinates are a candidate pair, and are linked if their full shingle sets confirm the match.

1. Filter out documents that share too few tokens with the rest of the corpus, and deduplicate those with
   identical shingle sets.
2. Prefix filter: with tokens sorted by ascending frequency, a document's last ``threshold - 1`` posting lists can
   be skipped, as they alone cannot make it a candidate. These are the long lists caused by boilerplate.
3. Compare each document with its leader, the member of its posting lists with the highest ``typicality``. This
   connects a near-duplicate group of any size with one comparison per document.
4. Merge the posting lists that still span multiple groups, skipping pairs that are already connected. Lists with
   the same leader form one candidate block (``family``), so a document is shuffled once for all of them, and
   large blocks are split into tiles. No task holds a long list, and no pair is lost or shuffled out of its task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.arrays import from_lists, counts_to_offsets, mix64, to_lists
from tripmill.llm.corpus import (
    lowest_reachable,
    deduplicate_by_key,
    select_texts_by_id,
    exclude_doc_ids,
)
from tripmill.llm.key_exchange import (
    PACKET_SCHEMA,
    LOCATION_DTYPE,
    bucket_count,
    pack_keys,
    find_duplicate_positions,
)
from tripmill.llm.list_merging import merge_lists
from tripmill.llm.minhash import (
    COORDINATES,
    is_similar,
    match_threshold,
    shingle_sets,
    signatures,
)
from tripmill.llm.runtime import map_batches, map_texts, stage_and_free_shuffles

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
MISS_PROBABILITY = 1e-6
# Number of shingles and signature coordinates on each side of a tile.
TILE_SIDE = 1 << 18


def find_near_duplicate_groups(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    width: int = SHINGLE_WORDS,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least ``percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept`` (true for the
    document with that id). Pairs below the threshold are never linked, and a pair exactly at it is missed with
    probability at most ``miss_probability``. A text that is null or has no words forms a singleton group.

    Rows with a null id are dropped, and rows with the same id are deduplicated by taking the maximum
    text. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_texts_by_id(docs)
    threshold = match_threshold(percent / 100, miss_probability)
    sketch_schema = "doc_id long, n_shingles long, digest binary, signature array<long>"
    sketches = stage_and_free_shuffles(
        map_texts(texts, partial(_compute_signatures, width=width), sketch_schema)
    )
    candidates = stage_and_free_shuffles(_select_candidates(sketches, threshold))
    profiles = stage_and_free_shuffles(
        _with_shingles(_build_prefixes(candidates, threshold), texts, width)
    )

    leader_edges = stage_and_free_shuffles(
        _link_to_leaders(profiles, threshold, percent)
    )
    merge = partial(merge_lists, threshold=threshold, percent=percent)
    cross_group_edges = map_batches(
        _tiles(_build_candidate_blocks(profiles, leader_edges), profiles),
        merge,
        "a long, b long",
    )
    components = lowest_reachable(leader_edges.union(cross_group_edges)).toDF(
        "doc_id", "lowest"
    )

    component_id = F.coalesce("lowest", "doc_id")
    by_digest = stage_and_free_shuffles(
        candidates.join(components, "doc_id", "left").select(
            "digest", component_id.alias("lowest")
        )
    )
    return sketches.join(by_digest, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, preserving all columns regardless of name."""
    unique_docs = deduplicate_by_key(docs)
    return exclude_doc_ids(
        unique_docs,
        find_near_duplicate_groups(unique_docs, percent, width).filter("NOT kept"),
    )


def _compute_signatures(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    sets = shingle_sets(batch["text"], width)
    sizes = np.array([len(shingles) for shingles in sets])
    tokens = signatures([shingles for shingles in sets if len(shingles)])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "signature": to_lists(
                tokens.ravel(), counts_to_offsets((sizes > 0) * COORDINATES)
            ),
        }
    )


def _select_candidates(sketches: DataFrame, threshold: int) -> DataFrame:
    """Select documents sharing at least ``threshold`` tokens with the rest, keeping the minimum id per shingle set."""
    num_buckets = bucket_count(sketches.sparkSession, sketches.count() * COORDINATES)

    def emit_postings(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens, counts = from_lists(batch["signature"])
        locations = np.zeros(len(tokens), LOCATION_DTYPE)
        locations["doc_id"] = np.repeat(batch["doc_id"].to_numpy(), counts)
        keys = mix64(tokens.view(np.uint64)).view(np.uint32).reshape(-1, 2)
        yield pack_keys(keys, np.arange(len(keys)), locations, num_buckets)

    postings = map_batches(
        sketches.select("doc_id", "signature"), emit_postings, PACKET_SCHEMA
    )
    shared_positions = find_duplicate_positions(postings, lanes=2, buckets=num_buckets)
    candidates = sketches.join(
        shared_positions.filter(F.size("positions") >= threshold), "doc_id", "left_semi"
    )
    by_digest = candidates.groupBy("digest", "n_shingles")
    return by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")
    )


def _build_prefixes(candidates: DataFrame, threshold: int) -> DataFrame:
    """Compute each candidate's ``prefix`` of shared tokens and its ``typicality`` (total posting list length)."""
    postings = candidates.select("doc_id", F.explode("signature").alias("token"))
    token_counts = stage_and_free_shuffles(
        postings.groupBy("token").count().filter("count > 1")
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))[
        "token"
    ].alias("tokens")
    doc_tokens = (
        postings.join(token_counts, "token")
        .groupBy("doc_id")
        .agg(sorted_tokens, F.sum("count").alias("typicality"))
    )
    prefix = F.slice("tokens", 1, F.size("tokens") - threshold + 1).alias("prefix")
    prefixes = doc_tokens.filter(F.size("tokens") >= threshold).select(
        "doc_id", "typicality", prefix
    )
    return prefixes.join(candidates.drop("digest"), "doc_id")


def _with_shingles(prefixes: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    def add_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["text"], width)
        shingles = to_lists(
            np.concatenate(sets).view(np.int64), counts_to_offsets(list(map(len, sets)))
        )
        return batch.drop_columns("text").append_column("shingles", shingles)

    profile_schema = f"{prefixes.schema.toNullable().toDDL()}, shingles array<long>"
    return map_texts(prefixes.join(texts, "doc_id"), add_shingles, profile_schema)


def _leader_agg() -> Column:
    """Build an aggregate that selects the ``typicality`` and ``doc_id`` of a list's highest-typicality member."""
    return F.max(F.struct("typicality", "doc_id")).alias("leader")


def _link_to_leaders(profiles: DataFrame, threshold: int, percent: int) -> DataFrame:
    """Link each document ``a`` to its lists' top leader ``b`` if they meet the collision and similarity thresholds."""

    def select_join_side(side: str) -> DataFrame:
        return profiles.select("doc_id", "signature", "shingles").toDF(
            side, f"signature_{side}", f"shingles_{side}"
        )

    postings = profiles.select(
        "doc_id", "typicality", F.explode("prefix").alias("token")
    )
    with_leaders = postings.join(
        stage_and_free_shuffles(postings.groupBy("token").agg(_leader_agg())), "token"
    )
    pairs = (
        with_leaders.groupBy("doc_id")
        .agg(F.max("leader")["doc_id"])
        .toDF("a", "b")
        .filter("a != b")
    )
    collisions = F.size(F.array_intersect("signature_a", "signature_b"))
    intersection_size = F.size(F.array_intersect("shingles_a", "shingles_b")).cast(
        "long"
    )
    is_match = is_similar(
        intersection_size,
        F.size("shingles_a").cast("long") + F.size("shingles_b"),
        percent,
    )
    return (
        pairs.join(select_join_side("a"), "a")
        .join(select_join_side("b"), "b")
        .filter((collisions >= threshold) & is_match)
        .select("a", "b")
    )


def _build_candidate_blocks(profiles: DataFrame, leader_edges: DataFrame) -> DataFrame:
    """Return one row per block (``family``) and member, with its ``tokens``, current ``group`` and tile ``weight``."""
    postings = profiles.join(
        leader_edges.toDF("doc_id", "group"), "doc_id", "left"
    ).select(
        "doc_id",
        "typicality",
        F.coalesce("group", "doc_id").alias("group"),
        (F.col("n_shingles") + COORDINATES).alias("weight"),
        F.explode("prefix").alias("token"),
    )
    token_stats = postings.groupBy("token").agg(
        _leader_agg(), (F.min("group") != F.max("group")).alias("apart")
    )
    block_postings = postings.join(
        stage_and_free_shuffles(
            token_stats.filter("apart").selectExpr("token", "leader.doc_id AS family")
        ),
        "token",
    )
    return stage_and_free_shuffles(
        block_postings.groupBy("family", "doc_id", "group", "weight").agg(
            F.collect_list("token").alias("tokens")
        )
    )


def _tiles(families: DataFrame, profiles: DataFrame) -> DataFrame:
    """Partition each block into tiles of ``probes`` by ``members``. Documents in its largest group need not probe."""

    def count_splits(weight: Column, doc_count: Column) -> Column:
        """Size one grid axis, capped at ``doc_count``: documents are indivisible, so more splits only replicate long ones."""
        return F.least(F.ceil(weight / TILE_SIDE), doc_count)

    group_stats = families.groupBy("family", "group").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("documents")
    )
    largest_group = F.max(F.struct("weight", "group", "documents"))
    weight = F.sum("weight")
    doc_count = F.sum("documents")
    grids = group_stats.groupBy("family").agg(
        largest_group["group"].alias("main_group"),
        count_splits(
            weight - largest_group["weight"], doc_count - largest_group["documents"]
        ).alias("rows"),
        count_splits(weight, doc_count).alias("columns"),
    )

    def assign_tiles(is_probe: bool) -> Column:
        """Assign a probe to every tile in its row, or a member to every tile in its column."""
        hash_axis, replication_axis = (
            ("rows", "columns") if is_probe else ("columns", "rows")
        )
        bucket = F.pmod(F.xxhash64("doc_id"), F.col(hash_axis))

        def build_tile(index: Column) -> Column:
            row, column = (bucket, index) if is_probe else (index, bucket)
            return F.struct(
                (row * F.col("columns") + column).alias("tile"),
                F.lit(is_probe).alias("probes"),
            )

        return F.transform(
            F.sequence(F.lit(0), F.col(replication_axis) - 1), build_tile
        )

    probe_tiles = F.when(
        F.col("group") != F.col("main_group"), assign_tiles(is_probe=True)
    ).otherwise(F.array())
    entry = F.struct("doc_id", "group", "tokens", "signature", "shingles").alias(
        "entry"
    )
    tile_assignments = (
        families.join(stage_and_free_shuffles(grids), "family")
        .join(profiles, "doc_id")
        .select(
            "family",
            "main_group",
            entry,
            F.inline(F.concat(probe_tiles, assign_tiles(is_probe=False))),
        )
    )
    return tile_assignments.groupBy("family", "tile", "main_group").agg(
        F.collect_list(F.when(F.col("probes"), F.col("entry"))).alias("probes"),
        F.collect_list(F.when(~F.col("probes"), F.col("entry"))).alias("members"),
    )
