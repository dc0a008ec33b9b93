import random
from collections import Counter

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    with_clashing_columns,
)
from tripmill.llm.mixing import cyclic_weights, mix_sources, named_weights, source_rates


def sizes(spark, rows):
    return spark.createDataFrame(rows, "source string, size long")


def create_corpus_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark, many_partitions):
    rows = [
        (source, 100) for source in (None, "😀", "\uffff", "b", "a9", "a10", "Z", "")
    ]
    targets = collect_by_id(
        source_rates(sizes(spark, rows), cyclic_weights((5, 2, 1))), "target"
    )
    weights = {"": 5, "Z": 2, "a10": 1, "a9": 5, "b": 2, "\uffff": 1, "😀": 5, None: 2}
    assert targets == pytest.approx(
        {source: 800 * weight / 23 for source, weight in weights.items()}
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    rows = [("a", 10), ("b", 100), ("c", 890), ("d", 0), ("e", None)]
    rates_df = source_rates(
        sizes(spark, rows), named_weights({"a": 5, "b": 2, "c": 1}, default=4)
    )
    assert collect_by_id(rates_df, "target") == pytest.approx(
        {"a": 30, "b": 300, "c": 670, "d": 0, "e": 0}
    )


def test_unreachable_share_caps_every_weighted_source_at_max_rate(spark):
    rates_df = source_rates(
        sizes(spark, [("a", 10), ("b", 30), (None, 5)]),
        named_weights({"a": 1, "b": 1}),
        share=9,
    )
    assert collect_by_id(rates_df, "rate") == {"a": 3, "b": 3, None: 0}


def test_copy_counts_are_floor_or_ceil_of_rate_and_deterministic(spark):
    docs_df = create_corpus_df(
        spark,
        [
            (doc_id, "one two", "small" if doc_id < 1000 else "hot")
            for doc_id in range(5000)
        ],
    )
    weighting = named_weights({"small": 1, "hot": 1})
    copy_counts = Counter(
        row.doc_id for row in mix_sources(docs_df, weighting).collect()
    )
    small_counts = [copy_counts[doc_id] for doc_id in range(1000)]
    hot_counts = [copy_counts[doc_id] for doc_id in range(1000, 5000)]
    assert (set(small_counts), set(hot_counts)) == ({2, 3}, {0, 1})
    assert (sum(small_counts), sum(hot_counts)) == pytest.approx((2500, 2500), rel=0.04)
    assert (
        Counter(
            row.doc_id
            for row in mix_sources(docs_df.repartition(5), weighting).collect()
        )
        == copy_counts
    )
    assert (
        Counter(
            row.doc_id for row in mix_sources(docs_df, weighting, seeds=[-1]).collect()
        )
        != copy_counts
    )


def test_small_sources_with_skewed_document_lengths_approximate_targets(spark):
    rng = random.Random(0)
    lengths = [1 + int(rng.lognormvariate(4, 1)) for _ in range(50)] * 12
    docs_df = create_corpus_df(
        spark,
        [
            (doc_id, "word " * length, f"s{doc_id // 50}")
            for doc_id, length in enumerate(lengths)
        ],
    )
    words_by_source = Counter()
    for row in mix_sources(docs_df, cyclic_weights([1]), share=0.4).collect():
        words_by_source[row.source] += lengths[row.doc_id]
    assert list(words_by_source.values()) == pytest.approx(
        [0.4 * sum(lengths) / 12] * 12, rel=0.03
    )


def test_sampling_probability_is_independent_of_document_length(spark):
    lengths = [1, 10, 100] * 4000
    docs_df = create_corpus_df(
        spark,
        [
            (doc_id, "word " * length, f"s{doc_id // 60}")
            for doc_id, length in enumerate(lengths)
        ],
    )
    counts_by_length = Counter(
        lengths[row.doc_id]
        for row in mix_sources(docs_df, cyclic_weights([1]), share=0.3).collect()
    )
    assert counts_by_length == pytest.approx({1: 1200, 10: 1200, 100: 1200}, rel=0.08)


def test_preserves_edge_case_rows_and_all_columns(spark):
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)])
    ]
    docs_df = with_clashing_columns(
        create_corpus_df(spark, [*rows, rows[3], (None, "nameless", None)])
    )
    mixed_df = mix_sources(docs_df, cyclic_weights([1]), share=2)
    assert mixed_df.columns == docs_df.columns
    assert Counter(mixed_df.collect()) == Counter(2 * docs_df.collect())


def test_empty_or_whitespace_only_input_returns_no_rows(spark):
    assert mix_sources(create_corpus_df(spark, []), cyclic_weights([1])).collect() == []
    assert (
        mix_sources(
            create_corpus_df(spark, [(1, " ", "a")]), named_weights({}, default=1)
        ).collect()
        == []
    )
