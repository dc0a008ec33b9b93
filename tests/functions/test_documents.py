from tests.builders import evaluate
from tripmill.functions.documents import parse_json_object, parse_json_array


def test_parse_json_object_requires_single_well_formed_object(spark):
    # The malformed JSON strings are synthetic test data.
    cases = {
        ' {\n "a": "x\\u00e9" }\n': "xé",
        '{"a": [1,2], "b": 3}': "[1,2]",
        '{"a": "x"': None,
        '{"a": "x"} and more': None,
        '{"a": "x"},{"a": "y"}': None,
        '{"a": "x"},{"_end_of_text": "1"}]': None,
        '[{"a": "x"}]': None,
        "{'a': 'x'}": None,
        '{"a": "x", "b": NaN}': None,
        "": None,
        None: None,
    }
    assert (
        evaluate(spark, lambda text: parse_json_object(text, ["a"])["a"], cases)
        == cases
    )


def test_parse_json_array_keeps_invalid_elements_as_nulls(spark):
    cases = {
        f'[{{"a": "x"}}, {invalid}, {{"a": "y"}}]': ["x", None, "y"]
        for invalid in ("{}", "5", "null", '""', "[{}]")
    }
    cases |= {"[]": [], '{"a": "x"}': None, "N/A": None}
    assert (
        evaluate(spark, lambda text: parse_json_array(text, ["a"])["a"], cases) == cases
    )
