import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark import Broadcast, SparkContext

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_from_texts,
    generate_text,
    create_docs_from_rows,
    with_clashing_columns,
)
from tripmill.llm.decontamination import drop_contaminated, find_leaks
from tripmill.llm.qgram_index import MatchRule, QGramIndex

BENCHMARK_TEXT = generate_text(1, 40)


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance from the pattern to any substring of the text, using the full DP table."""
    code_points = np.array([ord(char) for char in text])
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in pattern:
        costs = np.concatenate(
            [
                costs[:1] + 1,
                np.minimum(costs[1:] + 1, costs[:-1] + (code_points != ord(char))),
            ]
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def brute_force_matching_windows(texts, items, rule):
    texts, items = (
        [" ".join(re.findall(r"\w+", raw_text.lower())) for raw_text in raw_texts]
        for raw_texts in (texts, items)
    )
    matches = {}
    for item_idx, item in enumerate(items):
        length = min(len(item), rule.window)
        starts = [*range(0, len(item) - length, rule.stride), len(item) - length]
        for window_idx, start in enumerate(starts if length >= rule.shortest else []):
            for text_idx, text in enumerate(texts):
                if (
                    edits := min_substring_edit_distance(
                        item[start : start + length], text
                    )
                ) <= rule.budget(length):
                    matches[text_idx, item_idx, window_idx] = edits
    return matches


def add_typos(text, num_edits, rng):
    """Return the text with synthetic typos: insertions, deletions, or a mix that includes substitutions."""
    chars = list(text)
    edit_ops = rng.choice([[(0, "z")], [(1, "")], [(0, "z"), (1, ""), (1, "z")]])
    for _ in range(num_edits):
        pos, (num_deleted, inserted) = rng.randrange(len(chars)), rng.choice(edit_ops)
        chars[pos : pos + num_deleted] = inserted
    return "".join(chars)


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(40, 7, 12, 8), MatchRule(edit_percent=0)]
)
def test_qgram_search_matches_brute_force_alignment(rule, monkeypatch):
    monkeypatch.setattr("tripmill.llm.qgram_index._HITS_AT_ONCE", 150)
    rng = random.Random(rule.window)
    items = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([3, 6, 14, 25], 500)
    ]
    quotes = (
        add_typos(item, rng.randint(0, len(item) // 7), rng) for item in items * 14
    )
    texts = [
        f"{generate_text(seed, seed % 9)} {quote} {generate_text(-seed, seed % 4)}"
        for seed, quote in enumerate(quotes)
    ]
    matches = QGramIndex(pa.array(items), rule).search(pa.array(texts))
    best_matches = (
        matches.group_by(["text", "item", "window"])
        .aggregate([("edits", "min")])
        .to_pylist()
    )
    expected = brute_force_matching_windows(texts, items, rule)
    assert (
        expected
        and {
            (row["text"], row["item"], row["window"]): row["edits_min"]
            for row in best_matches
        }
        == expected
    )


def test_single_window_quotes_with_typos_match_brute_force_at_every_offset():
    rng = random.Random(0)
    item = generate_text(7, 20)
    quotes = []
    windows = [item[start : start + 78] for start in range(len(item) - 77)]
    for window in (window for window in windows if window == window.strip()):
        # Inject synthetic typos.
        typo_positions = rng.sample(range(78), rng.choice([4, 5, 7, 8]))
        quotes.append(
            "".join(
                "z" if pos in typo_positions else char
                for pos, char in enumerate(window)
            )
        )
    min_edits = [
        min(min_substring_edit_distance(window, quote) for window in windows)
        for quote in quotes
    ]
    expected = {
        text_idx: edits for text_idx, edits in enumerate(min_edits) if edits <= 7
    }
    matches = QGramIndex(pa.array([item]), MatchRule()).search(pa.array(quotes))
    best_matches = matches.group_by("text").aggregate([("edits", "min")]).to_pylist()
    assert (
        0 < len(expected) < len(quotes)
        and {row["text"]: row["edits_min"] for row in best_matches} == expected
    )


def test_finds_windows_across_chunk_boundaries_of_long_item(spark):
    item = generate_text(8, 400)
    windows = [
        window
        for start in range(len(item) - 77)
        if len(window := item[start : start + 78].strip()) == 78
    ]
    # Seven synthetic typos per quote use up the edit budget, so a misaligned window cannot match.
    quotes = [re.sub(r"(.{10}).", r"\1z", window) for window in windows]
    leaks_df = find_leaks(
        create_docs_from_texts(spark, quotes), create_benchmark_df(spark, [(1, item)])
    )
    assert collect_by_id(leaks_df, "edits") == dict.fromkeys(range(len(quotes)), 7)


def test_finds_quotes_regardless_of_formatting_and_ignores_clean_texts(spark):
    words = BENCHMARK_TEXT.split()
    contaminated_texts = [
        f"😀 {BENCHMARK_TEXT} end",
        ",\n ".join(words).upper(),
        " ".join(words[10:28]),
        f"{generate_text(2, 400_000)} {BENCHMARK_TEXT}",
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words[:8]),
        " ".join(words[8:16]),
        " ".join(reversed(words)),
    ]
    docs_df = with_clashing_columns(
        create_docs_from_texts(spark, contaminated_texts + clean_texts)
    )
    leaks = collect_by_id(
        find_leaks(docs_df, create_benchmark_df(spark, [(7, BENCHMARK_TEXT)])),
        "item_id",
        "edits",
        "coverage",
        "start",
        "end",
    )
    assert sorted(leaks) == [0, 1, 2, 3]
    assert leaks[0] == (7, 0, 1.0, 2, 2 + len(BENCHMARK_TEXT)) and 0 < leaks[2][2] < 0.5


def test_multi_block_benchmark_reports_each_item_once(spark):
    items = [
        *enumerate(generate_text(seed, 20) for seed in range(10, 16)),
        (None, BENCHMARK_TEXT),
        (20, BENCHMARK_TEXT),
        (20, BENCHMARK_TEXT),
    ]
    edge_case_items = [
        (30 + i, text) for i, text in enumerate([None, "", "?", "ka lo"])
    ]
    docs_df = create_docs_from_texts(
        spark, [" ".join(text for _, text in items) + " ka lo ?"]
    )
    leaks_df = find_leaks(
        docs_df,
        with_clashing_columns(create_benchmark_df(spark, items + edge_case_items)),
        block_characters=500,
    )
    assert [row.item_id for row in leaks_df.orderBy("item_id").collect()] == [
        None,
        0,
        1,
        2,
        3,
        4,
        5,
        20,
    ]


def test_finds_quotes_from_any_offset_in_long_item(spark):
    item = generate_text(3, 800)
    quotes = [item[start : start + 95] for start in range(0, len(item) - 95, 7)]
    leaks_df = find_leaks(
        create_docs_from_texts(spark, [item, *quotes, generate_text(4, 800)]),
        create_benchmark_df(spark, [(1, item)]),
    )
    actual = collect_by_id(leaks_df, "edits", "coverage", "start", "end")
    assert actual[0] == (0, 1.0, 0, len(item))
    assert {doc_id: edits for doc_id, (edits, *_) in actual.items()} == dict.fromkeys(
        range(len(quotes) + 1), 0
    )


def test_oversized_item_is_split_across_blocks(spark, monkeypatch):
    item, block_sizes = generate_text(5, 20_000), []

    def index_spy(chunks, rule):
        block_sizes.append(sum(map(len, chunks.to_pylist())))
        return QGramIndex(chunks, rule)

    monkeypatch.setattr("tripmill.llm.decontamination.QGramIndex", index_spy)
    docs_df = create_docs_from_texts(spark, [item, generate_text(6, 20_000)])
    assert collect_by_id(
        find_leaks(
            docs_df, create_benchmark_df(spark, [(1, item)]), block_characters=50_000
        ),
        "coverage",
    ) == {0: 1.0}
    assert len(block_sizes) == 3 and max(block_sizes) < 51_100


def test_each_block_is_destroyed_before_next_broadcast(spark, monkeypatch):
    events = []
    broadcast = SparkContext.broadcast
    destroy = Broadcast.destroy
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: events.append("sent") or broadcast(*args),
    )
    monkeypatch.setattr(
        Broadcast, "destroy", lambda *args: events.append("released") or destroy(*args)
    )
    items = [generate_text(seed, 60) for seed in range(20, 23)]
    leaks_df = find_leaks(
        create_docs_from_texts(spark, items),
        create_benchmark_df(spark, enumerate(items)),
        block_characters=100,
    )
    assert events == ["sent", "released"] * 3
    assert collect_by_id(leaks_df, "item_id") == {0: 0, 1: 1, 2: 2}


def test_drops_contaminated_documents_and_preserves_columns(spark):
    rows = [
        (1, BENCHMARK_TEXT),
        (1, BENCHMARK_TEXT),
        (2, "fine"),
        (2, "fine"),
        (3, None),
        (None, BENCHMARK_TEXT),
    ]
    docs_df = with_clashing_columns(create_docs_from_rows(spark, rows))
    clean_df = drop_contaminated(
        docs_df, create_benchmark_df(spark, [(1, BENCHMARK_TEXT)])
    )
    assert clean_df.columns == docs_df.columns and collect_by_id(clean_df, "text") == {
        2: "fine",
        3: None,
    }


def test_empty_documents_or_benchmark_returns_no_leaks(spark):
    assert (
        find_leaks(
            create_docs_from_texts(spark, []),
            create_benchmark_df(spark, [(1, BENCHMARK_TEXT)]),
        ).collect()
        == []
    )
    assert (
        find_leaks(
            create_docs_from_texts(spark, [BENCHMARK_TEXT, None]),
            create_benchmark_df(spark, []),
        ).collect()
        == []
    )
