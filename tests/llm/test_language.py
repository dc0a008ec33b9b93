from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import create_docs_from_texts, generate_text, with_clashing_columns
from tripmill.llm.arrays import counts_to_offsets
from tripmill.llm.language import LanguageModel, fit_language_model, predicted_language
from tripmill.llm.suffix_automaton import Lanes, PhraseParser

# Invented languages. The first two have the same letters and differ only in their order.
SYLLABLES = {
    "aa": "ka lo mi nu pe",
    "bb": "ko li mu ne pa",
    "cc": "да ре ми со лю",
    "dd": "山 川 田 木 水",
}


def create_corpus_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def collect_predictions(spark, model, texts):
    return [
        tuple(guess)
        for (guess,) in create_docs_from_texts(spark, texts)
        .select(predicted_language(spark, model))
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa"] * 200 + ["bb"] * 3 + ["cc"] * 20 + ["dd"] * 20
    rows = [
        (seed, generate_text(seed, 60, SYLLABLES[lang]), lang)
        for seed, lang in enumerate(languages)
    ]
    rows += [
        rows[0],
        (None, "kalo", "aa"),
        (900, None, "ee"),
        (901, "12 34", "ee"),
        (902, "kalo mi", None),
    ]
    return fit_language_model(
        with_clashing_columns(create_corpus_df(spark, rows)), per_language=100
    )


def test_unseen_texts_are_identified_however_unequal_the_samples(spark, model):
    languages = list(SYLLABLES) * 25
    texts = [
        generate_text(1000 + seed, 12, SYLLABLES[lang]).upper()
        for seed, lang in enumerate(languages)
    ]
    assert model.languages == list(SYLLABLES)
    guesses, scores = zip(*collect_predictions(spark, model, texts))
    assert list(guesses) == languages and all(0.5 < score <= 1 for score in scores)


def test_the_whole_of_a_long_text_counts(spark, model):
    text = f"{generate_text(1, 100_000, SYLLABLES['aa'])} {generate_text(2, 300_000, SYLLABLES['bb'])}"
    assert collect_predictions(spark, model, [text, text]) == [("bb", 1.0)] * 2


def test_a_language_is_learnt_from_beyond_the_openings_of_its_texts(spark):
    opening = generate_text(0, 500, SYLLABLES["cc"])
    rows = [
        (seed, f"{opening} {generate_text(seed, 500, SYLLABLES[lang])}", lang)
        for seed, lang in enumerate(["aa", "bb"])
    ]
    learnt = fit_language_model(create_corpus_df(spark, rows), characters=2000)
    guesses = learnt.predict(
        pa.array([generate_text(9, 100, SYLLABLES[lang]) for lang in ("aa", "bb")])
    )
    assert guesses.field("lang").to_pylist() == ["aa", "bb"]


def test_more_languages_leave_each_its_whole_sample(spark):
    rows = [
        (seed, generate_text(seed, 500, SYLLABLES[lang]), lang)
        for seed, lang in enumerate(SYLLABLES)
    ]
    with patch("tripmill.llm.language.LanguageModel", dict):
        samples = fit_language_model(create_corpus_df(spark, rows), characters=1000)
    assert {lang: len(sample) for lang, sample in samples.items()} == dict.fromkeys(
        SYLLABLES, 1000
    )


def test_texts_without_a_letter_are_undetermined(spark, model):
    *letterless, foreign = collect_predictions(
        spark, model, [None, "", " \n", "12 + 3 😀 ½", "ὦ"]
    )
    assert letterless == [("und", 0.0)] * 4 and foreign[0] in SYLLABLES
    assert collect_predictions(spark, model, []) == []


def test_nothing_is_identified_when_nothing_was_learnt(spark):
    assert collect_predictions(
        spark, fit_language_model(create_corpus_df(spark, [])), ["words"]
    ) == [("und", 0.0)]


def test_a_tie_goes_to_the_first_name():
    twins = LanguageModel({"zz": "same words", "yy": "same words"})
    assert twins.predict(pa.array(["words"])).to_pylist() == [
        {"lang": "yy", "score": 0.5}
    ]


def brute_force_phrase_count(known, text):
    phrases, phrase = 1, ""
    for letter in text:
        phrases, phrase = (
            (phrases, phrase + letter)
            if phrase + letter in known
            else (phrases + 1, letter)
        )
    return phrases


def count_parsed_phrases(known, texts):
    lanes = Lanes(
        np.frombuffer("".join(texts).encode(), np.uint8),
        counts_to_offsets(list(map(len, texts))),
    )
    return (
        PhraseParser(np.frombuffer(known.encode(), np.uint8), 128)
        .count_phrases(lanes)
        .tolist()
    )


@given(st.text("abc", min_size=3, max_size=60), st.integers(2, 70), st.data())
@settings(deadline=None, database=None)
def test_phrases_equal_those_of_a_plain_greedy_search_whatever_the_lanes(
    known, lane, data
):
    texts = data.draw(st.lists(st.text(sorted(set(known)), max_size=60), max_size=4))
    with patch.multiple("tripmill.llm.suffix_automaton", _LANE=lane, _RUN_UP=2):
        assert count_parsed_phrases(known, texts) == [
            brute_force_phrase_count(known, text) for text in texts
        ]


def test_long_phrases_and_parses_that_never_fall_into_step_are_counted_exactly():
    known = generate_text(1, 1000) + " zzzzzzz"
    texts = [known, "z" * 50_000, generate_text(2, 3000), "", "kalo " * 5000]
    assert count_parsed_phrases(known, texts) == [
        brute_force_phrase_count(known, text) for text in texts
    ]
