"""Compare the skew-aware window operators with Spark's built-in windows, which process each group in one task."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import create_df, get_query_plan, collect_rows
from tripmill.operators import windows

SCHEMA = "id int, key string, time int, amount bigint"
ORDER = ["time", "id"]

# Each value is (total row count, minimum row count for a hot key).
SKEW_SCENARIOS = {
    "hot keys": (600, 20),
    "slices of a row or two": (24, 1),
    "no hot key": (100, 999),
}

pytestmark = pytest.mark.usefixtures("many_partitions")


def reference_window(*order_by):
    return Window.partitionBy("key").orderBy(*order_by)


@pytest.fixture(params=SKEW_SCENARIOS)
def events(request, spark, configure):
    """Generate skewed events where null is one of the hot keys and about half the rows have the same time."""
    row_count, min_hot_rows = SKEW_SCENARIOS[request.param]
    configure({windows.MIN_HOT_ROWS_SETTING: str(min_hot_rows)})
    rng = Random(row_count)
    keys = ["hot"] * 50 + [None] * 30 + [f"cold {i}" for i in range(40)]
    times = [50] * 100 + list(range(100))
    rows = [
        (id, rng.choice(keys), rng.choice(times), rng.choice([None, -3, 1, 20]))
        for id in range(row_count)
    ]
    return create_df(spark, SCHEMA, rows)


def test_row_numbers_match_builtin_window(events):
    numbered_df = windows.with_row_number(events, ["key"], ORDER, "number")
    assert collect_rows(numbered_df) == collect_rows(
        events, "*", F.row_number().over(reference_window(*ORDER))
    )


def test_sorted_row_numbers_use_single_range_shuffle(events):
    numbered_df = windows.with_row_number(events, ["key"], ORDER, "number", sort=True)
    assert get_query_plan(numbered_df).count("rangepartitioning(") == 1
    expected_df = events.withColumn(
        "number", F.row_number().over(reference_window(*ORDER))
    ).orderBy("key", "number")
    assert numbered_df.collect() == expected_df.collect()


@pytest.mark.parametrize("split_ties_by", [None, "id"])
def test_tied_rows_share_a_running_total(events, split_ties_by):
    totals_df = windows.with_running_totals(
        events, ["key"], ["time"], {"total": F.col("amount")}, split_ties_by
    )
    assert collect_rows(totals_df) == collect_rows(
        events, "*", F.sum("amount").over(reference_window("time"))
    )


def test_bounded_window_spans_slice_boundaries(events):
    def build_window_columns(window):
        return {
            "previous": F.lag("amount").over(window),
            "after_next": F.lead("amount", 2).over(window),
            "recent": F.sum("id").over(window.rowsBetween(-6, 0)),
        }

    result_df = windows.with_bounded_window(
        events, ["key"], ORDER, build_window_columns, before=6, after=2
    )
    assert collect_rows(result_df) == collect_rows(
        events.withColumns(build_window_columns(reference_window(*ORDER)))
    )


def test_computes_rank_and_dense_rank(spark):
    fares = create_df(
        spark, "id int, fare int", enumerate([450, 320, 320, 500, 275, None])
    )
    assert collect_rows(
        windows.with_ranks(fares, "fare", "rank", "dense"), "id", "rank", "dense"
    ) == [
        (0, 2, 2),
        (1, 3, 3),
        (2, 3, 3),
        (3, 1, 1),
        (4, 5, 4),
        (5, 6, 5),
    ]


def test_hot_key_is_split_across_partitions_even_if_all_rows_tie(spark):
    df = spark.range(12_000).selectExpr("id", "'hot' AS key", "id * 0 AS time")
    totals_df = windows.with_running_totals(
        df, ["key"], ["time"], {"total": F.lit(1)}, split_ties_by="id"
    )
    partition_counts = collect_rows(
        totals_df.groupBy(F.spark_partition_id(), "total").count()
    )
    assert {total for _, total, _ in partition_counts} == {12_000}
    assert max(row_count for _, _, row_count in partition_counts) < 6_000


def test_input_without_hot_keys_is_shuffled_once(spark):
    df = spark.range(1_000).selectExpr("id", "id DIV 2 AS key")
    assert (
        get_query_plan(windows.with_row_number(df, ["key"], ["id"], "number")).count(
            ") Exchange"
        )
        == 1
    )
