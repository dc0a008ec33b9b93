import random
import re
from collections import Counter

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_from_texts,
    generate_text,
    create_docs_from_rows,
    with_clashing_columns,
    extract_words,
)
from tripmill.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from tripmill.scratch import stage


def brute_force_substring_dedup(texts, window):
    """Return the words of each text that are not covered by a repeated n-gram of length `window`."""
    tokenized = [extract_words(text) for text in texts]
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    deduplicated = []
    for words, ngrams in zip(tokenized, doc_ngrams):
        covered = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        deduplicated.append([word for i, word in enumerate(words) if i not in covered])
    return deduplicated


def assert_equals_brute_force(docs, texts, window):
    actual = collect_by_id(
        remove_repeated_spans(docs, window), "text", "n_words", "n_removed"
    )
    assert len(actual) == len(texts)
    for doc_id, expected in enumerate(brute_force_substring_dedup(texts, window)):
        text, n_words, n_removed = actual[doc_id]
        assert (extract_words(text), n_words, n_words - n_removed) == (
            expected,
            len(extract_words(texts[doc_id])),
            len(expected),
        )


@pytest.mark.parametrize("window", [1, 2, 7, 8])
def test_matches_brute_force_on_random_text_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(40)] + [
        "once only"
    ]
    assert_equals_brute_force(create_docs_from_texts(spark, texts), texts, window)


def test_removes_duplicates_at_any_offset_only_if_at_least_window_length(
    spark, many_partitions
):
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 36,
        "do " * 35,
        f"{generate_text(1, 60_000)} {generate_text(2, 50)}",
        generate_text(2, 50),
    ]
    for offset in range(19):
        for length in (34, 35, 60):
            passage = generate_text(100 * length + offset, length)
            texts += [
                f"{generate_text(offset + length, offset)} <{offset} {passage} >",
                f"[ {passage} ] {generate_text(-offset, 3)}",
            ]
    assert_equals_brute_force(
        with_clashing_columns(create_docs_from_texts(spark, texts)), texts, 35
    )


def test_removes_frequent_passage_from_all_documents(spark):
    texts = [
        f"{generate_text(seed, seed % 40)} {generate_text(999, 55)}\n{generate_text(seed + 300, 20)}"
        for seed in range(300)
    ]
    assert_equals_brute_force(create_docs_from_texts(spark, texts), texts, 35)


def test_reuses_text_shuffle_for_anchors_and_spans(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [
        f"{generate_text(seed, 30)} {generate_text(999, 40)}" for seed in range(20)
    ]
    deduplicated_df = remove_repeated_spans(stage(create_docs_from_texts(spark, texts)))
    assert [
        extract_words(row.text) for row in sorted(deduplicated_df.collect())
    ] == brute_force_substring_dedup(texts, 35)
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange \[doc_id#\w+, text#\w+\]", plan)


def test_spans_are_maximal_and_surrounding_whitespace_is_preserved(spark):
    docs = create_docs_from_texts(
        spark, ["one\ta b c d\ntwo  three a b c", "a b c", "b  c d", None]
    )
    assert sorted(map(tuple, find_repeated_spans(docs, 3).collect())) == [
        (0, 1, 5),
        (0, 7, 10),
        (1, 0, 3),
        (2, 0, 3),
    ]
    assert collect_by_id(remove_repeated_spans(docs, 3), "text") == {
        0: "one\t\ntwo  three ",
        1: "",
        2: "",
        3: None,
    }


def test_duplicate_rows_are_not_treated_as_repeated_spans(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "d e f"), (2, "g h i j")]
    assert collect_by_id(
        remove_repeated_spans(create_docs_from_rows(spark, rows), 3), "text"
    ) == {1: "a b c", 2: "g h i j"}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_docs_from_texts(spark, [])).collect() == []
