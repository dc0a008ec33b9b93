import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_from_texts,
    brute_force_components,
    generate_text,
    create_docs_from_rows,
    with_clashing_columns,
    extract_words,
)
from tripmill.llm import near_dedup
from tripmill.llm.minhash import COORDINATES, match_threshold, shingle_sets, signatures
from tripmill.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups


def shingles(text):
    words = [word.encode().lower() for word in extract_words(text)]
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(texts):
    """Return (shingle count, component ID, kept flag) by document ID, using all-pairs Jaccard similarity."""
    shingles_by_id = {doc_id: shingles(text) for doc_id, text in texts.items()}
    candidate_pairs = (
        (a, b)
        for a, b in combinations(shingles_by_id, 2)
        if not shingles_by_id[a].isdisjoint(shingles_by_id[b])
    )
    component_ids = brute_force_components(
        shingles_by_id,
        (
            (a, b)
            for a, b in candidate_pairs
            if 4 * len(shingles_by_id[a] & shingles_by_id[b])
            >= 3 * len(shingles_by_id[a] | shingles_by_id[b])
        ),
    )
    return {
        doc_id: (
            len(shingles_by_id[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles_by_id
    }


def mutate_words(text, num_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


def test_groups_match_brute_force_for_duplicates_chains_and_near_threshold_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr("tripmill.llm.near_dedup.TILE_SIDE", 3000)
    rng = random.Random(1)
    long_text = generate_text(1, 50_000)
    chain_words = generate_text(2, 600).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\nwords",
        "Ünï",
        "ünï",
        long_text,
        mutate_words(long_text, 500, rng),
    ]
    texts += [generate_text(3, 80)] * 40 + [
        mutate_words(generate_text(3, 80), rng.randint(1, 4), rng) for _ in range(150)
    ]
    texts += [mutate_words(generate_text(4, 120), 2, rng) for _ in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 12)]
    texts += [
        f"{generate_text(5, 60)} {generate_text(seed, rng.randint(5, 40))}"
        for seed in range(100, 180)
    ]
    for seed in range(200, 230):
        words = generate_text(seed, 45).split()
        texts += [" ".join(words[:34]), " ".join(words[: 44 + seed % 2])]
    rng.shuffle(texts)

    groups_df = find_near_duplicate_groups(
        with_clashing_columns(create_docs_from_texts(spark, texts))
    )
    assert collect_by_id(
        groups_df, "n_shingles", "component_id", "kept"
    ) == brute_force_groups(dict(enumerate(texts)))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 50)
    rows = [
        (7, text),
        (-(2**40), f"{text} more"),
        (3, None),
        (3, None),
        (4, ""),
        (5, "a"),
        (5, "b"),
        (None, "c"),
    ]
    docs_df = with_clashing_columns(create_docs_from_rows(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_id(deduplicated_df, "text") == {
        -(2**40): f"{text} more",
        3: None,
        4: "",
        5: "b",
    }


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_docs_from_texts(spark, [])).collect() == []


def test_minhash_collisions_are_binomial_at_jaccard_similarity():
    word_lists = [generate_text(seed, 404).split() for seed in range(400)]
    full_signatures, prefix_signatures = (
        signatures(
            shingle_sets(pa.array([" ".join(words[:n]) for words in word_lists]), 5)
        )
        for n in (404, 304)
    )
    collisions = np.count_nonzero(full_signatures == prefix_signatures, axis=1)
    assert collisions.mean() == pytest.approx(0.75 * COORDINATES, abs=1)
    assert collisions.std() == pytest.approx(
        (COORDINATES * 0.75 * 0.25) ** 0.5, rel=0.15
    )
    assert collisions.min() > match_threshold(0.75, 1e-6) > COORDINATES / 2


def test_oversized_documents_are_not_replicated_to_tiles_without_candidates(
    spark, monkeypatch
):
    shared_prefix = generate_text(1, 4000)
    tile_row_counts = []
    original_tiles = near_dedup._tiles
    texts = [f"{shared_prefix} {generate_text(seed, 800)}" for seed in (2, 3)]

    def tiles_spy(clusters_df, profiles_df):
        tile_row_counts.append(original_tiles(clusters_df, profiles_df).count())
        return original_tiles(clusters_df, profiles_df)

    monkeypatch.setattr(near_dedup, "TILE_SIDE", 200)
    monkeypatch.setattr(near_dedup, "_tiles", tiles_spy)
    assert collect_by_id(
        find_near_duplicate_groups(create_docs_from_texts(spark, texts)), "kept"
    ) == {0: True, 1: True}
    assert 1 <= tile_row_counts[0] <= 2
