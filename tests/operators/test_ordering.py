import pytest
from pyspark.sql import functions as F

from tests.builders import collect_column, create_df, get_query_plan, collect_rows
from tripmill.operators.ordering import (
    SMALL_ROW_LIMIT,
    asc_nulls_last,
    desc_nulls_first,
    first_per_key,
    number_rows,
    paginate,
)


def test_null_sorts_as_the_largest_value(spark):
    df = create_df(spark, "value int", [(2,), (None,), (1,)])
    assert [row.value for row in df.orderBy(asc_nulls_last("value")).collect()] == [
        1,
        2,
        None,
    ]
    assert [row.value for row in df.orderBy(desc_nulls_first("value")).collect()] == [
        None,
        2,
        1,
    ]


@pytest.mark.parametrize("count", [1, 3, SMALL_ROW_LIMIT + 1])
def test_returns_top_n_rows_per_key(spark, count):
    df = spark.range(3_000).selectExpr("id", "id DIV 1500 AS key")
    top_n_df = first_per_key(df, ["key"], [F.desc("id")], count)
    assert collect_column(top_n_df, "id") == [
        *range(1_500 - count, 1_500),
        *range(3_000 - count, 3_000),
    ]


def test_per_key_limit_is_applied_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id DIV 50 AS key")
    assert "row_number(), 1, Partial" in get_query_plan(
        first_per_key(df, ["key"], ["id"])
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("size", [0, 5, 1_000])
def test_row_numbers_are_consecutive_across_partitions(spark, size):
    numbered_df = number_rows(spark.range(size), [F.desc("id")], "number")
    assert collect_rows(numbered_df) == [(id, size - id) for id in range(size)]


@pytest.mark.usefixtures("many_partitions")
def test_pagination_has_no_overlaps_or_gaps_at_small_and_large_offsets(spark):
    df = spark.range(1_500).selectExpr("id", "pmod(id, 3) AS tied")
    pages = [
        paginate(df, ["tied", "id"], size=600, offset=offset).collect()
        for offset in (0, 600, 1_200)
    ]
    expected = sorted(range(1_500), key=lambda id: (id % 3, id))
    assert [(row.position, row.id) for page in pages for row in page] == list(
        enumerate(expected, start=1)
    )


def test_paginate_rejects_negative_offset(spark):
    with pytest.raises(ValueError):
        paginate(spark.range(1), ["id"], size=1, offset=-1)
