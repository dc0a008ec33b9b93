from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.builders import evaluate
from tests.functions.test_text import CLEAN_NAME_CASES
from tripmill.functions import dates, text
from tripmill.functions.sql_functions import register_sql_functions

NAMES = [*CLEAN_NAME_CASES, "ßeta STRAßE", "İZMİR"]


@pytest.fixture(scope="module", autouse=True)
def registered(spark):
    register_sql_functions(spark)


@pytest.mark.parametrize(
    ("function", "inputs", "data_type"),
    [
        (text.title_case, NAMES, "string"),
        (text.clean_name, NAMES, "string"),
        (
            dates.day_of_week,
            ["2024-03-09 23:59:59", "2024-03-10 02:30:00", None],
            "timestamp_ntz",
        ),
    ],
)
def test_sql_functions_match_column_functions(spark, function, inputs, data_type):
    sql_function = partial(F.call_function, function.__name__)
    assert evaluate(spark, sql_function, inputs, data_type) == evaluate(
        spark, function, inputs, data_type
    )


def test_seconds_between_is_exact_across_dst_transition(spark):
    duration_df = spark.sql(
        "SELECT seconds_between(TIMESTAMP_NTZ '2024-03-10 01:30', TIMESTAMP_NTZ '2024-03-10 03:30:00.5')"
    )
    assert duration_df.first()[0] == Decimal("7200.5")
