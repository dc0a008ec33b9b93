import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_from_texts,
    generate_text,
    create_docs_from_rows,
    with_clashing_columns,
)
from tripmill.llm.additive_model import fit_additive_model
from tripmill.llm.quality import (
    FEATURES,
    fit_quality_model,
    filter_by_quality,
    quality_score,
    extract_text_features,
)


def labelled_text(number):
    """Return (text, label): deliberately corrupted text labeled 0 for multiples of three, otherwise prose labeled 1."""
    rng = random.Random(number)
    words = generate_text(number, rng.randint(30, 200)).split()
    if number % 3:
        return " ".join(words) + ".", 1
    return (
        rng.choice(
            [
                "### ".join(words),
                " ".join(words).upper(),
                " ".join(words[:2] * len(words)),
            ]
        ),
        0,
    )


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    texts, quality_labels = zip(*map(labelled_text, range(300)))
    labels_df = labels(
        spark, [*enumerate(quality_labels), (1, 1), (2, None), (None, 1), (999, 0)]
    )
    return fit_quality_model(
        *map(with_clashing_columns, (create_docs_from_texts(spark, texts), labels_df)),
        max_rows=200,
    )


def test_classifies_unseen_texts_correctly(spark, model):
    texts, quality_labels = zip(*map(labelled_text, range(1000, 1300)))
    accepted_docs = collect_by_id(
        filter_by_quality(create_docs_from_texts(spark, texts), model), "text"
    )
    assert set(accepted_docs) == {
        doc_id for doc_id, label in enumerate(quality_labels) if label
    }


def test_edge_case_rows_are_scored_from_text_only(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 500_000)]),
        (3, "x"),
        (None, "x"),
    ]
    scored_rows = (
        create_docs_from_rows(spark, rows)
        .select("text", quality_score(spark, model))
        .collect()
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert len({(text or "", score) for text, score in scored_rows}) == len(
        {text or "" for _, text in rows}
    )


def test_filter_preserves_columns_and_duplicate_rows(spark, model):
    docs_df = with_clashing_columns(
        create_docs_from_rows(spark, [(1, labelled_text(1)[0])] * 2)
    )
    assert filter_by_quality(docs_df, model).collect() == docs_df.collect()
    assert filter_by_quality(create_docs_from_texts(spark, []), model).collect() == []


def test_model_without_labels_scores_one_half_and_keeps_all_rows(spark):
    docs_df = create_docs_from_texts(spark, ["a", None])
    untrained_model = fit_quality_model(docs_df, labels(spark, []))
    assert [
        score
        for (score,) in docs_df.select(quality_score(spark, untrained_model)).collect()
    ] == [0.5, 0.5]
    assert filter_by_quality(docs_df, untrained_model).count() == 2


def test_features_are_normalized_per_text():
    _, features, null_features = extract_text_features(
        pa.array(["Go", "Go go go!\n#1 go go", None])
    )
    assert not null_features.any()
    per_byte = dict.fromkeys(
        ["capitals", "digits", "exclamations", "symbols", "line_breaks"], 1 / 18
    )
    per_word = {
        "odd_beginnings": 1 / 6,
        "odd_endings": 2 / 6,
        "echoed_words": 1 / 6,
        "commonest_word": 2 / 6,
    }
    other_features = {
        "words": 6,
        "word_length": 13 / 6,
        "short_words": 1,
        "distinct_words": 4 / 6,
        "distinct_trigrams": 1,
    }
    actual = {
        name: value for name, value in zip(FEATURES, features, strict=True) if value
    }
    assert actual == pytest.approx(per_byte | per_word | other_features)


def test_distinct_word_ratio_is_independent_of_text_length():
    short_ratio, long_ratio = extract_text_features(
        pa.array([generate_text(1, 1000), generate_text(2, 100_000)])
    )[:, FEATURES.index("distinct_words")]
    assert long_ratio == pytest.approx(short_ratio, abs=0.05)


def test_pairwise_interaction_learns_xor_that_main_effects_cannot():
    features = np.random.default_rng(0).random((4000, 4))
    targets = (features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)
    main_effects_model, interaction_model = (
        fit_additive_model(features[:3000], targets[:3000].astype(int), pairs=num_pairs)
        for num_pairs in (0, 1)
    )
    assert interaction_model.terms[-1].features == (1, 3)
    assert (
        np.mean(
            (main_effects_model.probability(features[3000:]) > 0.5) == targets[3000:]
        )
        < 0.6
    )
    assert (
        np.mean(
            (interaction_model.probability(features[3000:]) > 0.5) == targets[3000:]
        )
        > 0.95
    )


def test_fits_single_row_with_single_class():
    assert (
        fit_additive_model(np.zeros((1, 3)), np.ones(1, int)).probability(
            np.ones((1, 3))
        )
        > 0.7
    )
