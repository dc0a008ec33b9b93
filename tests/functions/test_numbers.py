from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.builders import evaluate, create_df
from tripmill.functions import numbers


@pytest.mark.parametrize(
    ("total", "count", "expected"),
    [
        ("0.05", 2, Decimal("0.03")),
        ("-0.05", 2, Decimal("-0.03")),
        ("2.00", 3, Decimal("0.67")),
        ("4999999999.99", 10**12, Decimal("0.00")),
        ("1.00", 0, None),
    ],
)
def test_rounded_ratio_is_exact_near_rounding_boundaries(spark, total, count, expected):
    df = create_df(spark, "total decimal(20,2), count bigint", [(total, count)])
    assert (
        df.select(numbers.rounded_ratio(F.col("total"), F.col("count"), 10)).first()[0]
        == expected
    )


def test_whole_number_validates_format_and_range(spark):
    cases = {
        "$28,341,469": 28341469,
        "$0": 0,
        "$": None,
        "28": None,
        "$-1": None,
        "$1.5": None,
        "$1\n": None,
    }
    cases["$2147483648"] = None
    assert (
        evaluate(
            spark, partial(numbers.whole_number, data_type="int", prefix="$"), cases
        )
        == cases
    )
