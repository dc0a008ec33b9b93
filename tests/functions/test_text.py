from functools import partial

from tests.builders import evaluate
from tripmill.functions import text

CLEAN_NAME_CASES = {
    "\to'NEIL  mary-jane ": "O'Neil Mary-Jane",
    " d'ORV mev-éla": "D'Orv Mev-Éla",
    "Already Clean": "Already Clean",
    "McDonald": "Mcdonald",
    "ана\r\nПЕТРОВА": "Ана Петрова",
    "3RD street": "3rd Street",
    "no break ": "No Break ",
    "李  明": "李 明",
    " \t ": "",
    None: None,
}


def test_clean_name_normalizes_unicode_names(spark):
    assert evaluate(spark, text.clean_name, CLEAN_NAME_CASES) == CLEAN_NAME_CASES


def test_clean_name_is_idempotent_with_special_casing(spark):
    cleaned = list(
        evaluate(
            spark,
            text.clean_name,
            [*CLEAN_NAME_CASES, "ßeta STRAßE", "İZMİR", "ΩΣ", "ﬁn"],
        ).values()
    )
    assert evaluate(spark, text.clean_name, cleaned) == {name: name for name in cleaned}


def test_clean_name_ignores_input_case(spark):
    assert set(
        evaluate(spark, text.clean_name, ["ΩΣ ΟΔΟΣ", "ως οδος", "Ως Οδος"]).values()
    ) == {"Ως Οδος"}


def test_clean_name_handles_long_input_without_truncation(spark):
    expected = " ".join(["Word"] * 20_000)
    assert set(
        evaluate(spark, text.clean_name, [expected, expected[:-4] + "wORD"]).values()
    ) == {expected}


def test_contains_ignoring_case_treats_wildcards_as_literals(spark):
    cases = {"a 100%_X": True, "a 1000 x": False, "": False}
    assert (
        evaluate(spark, partial(text.contains_ignoring_case, term="100%_x"), cases)
        == cases
    )


def test_padding_does_not_truncate(spark):
    assert evaluate(spark, partial(text.pad_right, width=4), ["é", "longer"]) == {
        "é": "é   ",
        "longer": "longer",
    }
    assert evaluate(spark, partial(text.pad_left, width=4), [7, 123456], "int") == {
        7: "   7",
        123456: "123456",
    }


def test_money_label_preserves_precision(spark):
    cases = {
        "0.5": "NPR 0.50",
        "-1250": "NPR -1,250.00",
        "123456789012345678.91": "NPR 123,456,789,012,345,678.91",
    }
    assert (
        evaluate(
            spark, partial(text.money_label, currency="NPR"), cases, "decimal(20,2)"
        )
        == cases
    )


def test_list_entries_are_trimmed(spark):
    assert evaluate(spark, text.entries, [" a ,b,, c"]) == {
        " a ,b,, c": ["a", "b", "", "c"]
    }
    assert evaluate(spark, text.first_entry, [" a ,b", ",b"]) == {
        " a ,b": "a",
        ",b": "",
    }
