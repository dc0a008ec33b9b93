from threading import Barrier

import pytest

from tripmill.concurrency import map_concurrently, run_concurrently


def test_each_action_inherits_isolated_copy_of_local_properties(spark):
    sc = spark.sparkContext
    write_barrier = Barrier(2, timeout=60)

    def append_to_label(suffix):
        sc.setLocalProperty("label", sc.getLocalProperty("label") + suffix)
        write_barrier.wait()
        return sc.getLocalProperty("label")

    sc.setLocalProperty("label", "job ")
    assert map_concurrently(spark, ["a", "b"], append_to_label) == {
        "a": "job a",
        "b": "job b",
    }
    assert sc.getLocalProperty("label") == "job "


def test_exception_propagates_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
