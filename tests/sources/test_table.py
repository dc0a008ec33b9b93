from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, collect_rows
from tripmill.schema import Field, TableSpec
from tripmill.sources.dataset import discover_tables
from tripmill.sources.table import Table, rebalance_for_write, list_obsolete_folders

ITEMS = TableSpec(
    "items",
    (
        Field("id", "int"),
        Field("kind", "string", default="'plain'"),
        Field("note", "string", nullable=True),
    ),
)


@pytest.fixture(params=[(), ("kind",)], ids=["flat", "partitioned"])
def table(request, spark, root):
    return Table.under(spark, root, replace(ITEMS, partition_by=request.param))


def items(spark, *ids):
    return create_df(spark, "id int", [(item_id,) for item_id in ids])


def test_appends_accumulate_until_table_is_replaced(spark, table):
    assert not table.exists() and table.read().count() == 0
    for ids in ([1], [], [2]):
        table.append(items(spark, *ids))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", F.col("id") * 10))
    assert collect_rows(table.read()) == [(10, "plain", None), (20, "plain", None)]
    assert collect_rows(snapshot_df, "id") == [(1,), (2,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(items(spark, 1))
    failing_df = spark.range(8, numPartitions=8).select(
        F.expr("if(id = 7, raise_error('lost'), id)").alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert collect_rows(table.read(), "id") == [(1,)]


def test_read_ignores_uncommitted_load(spark, table):
    table.append(items(spark, 1))
    table.replace(items(spark, 2))
    Path(table.folders()[0].removeprefix("file:"), "_SUCCESS").unlink()
    table.append(items(spark, 3))
    assert collect_rows(table.read(), "id") == [(1,), (3,)]


def test_compaction_preserves_rows(spark, table):
    for item_id in range(3):
        table.append(items(spark, item_id))
    table.compact()
    assert collect_rows(table.read(), "id") == [(0,), (1,), (2,)]
    assert len(table.read().inputFiles()) == 1


def test_supersede_writes_only_upserted_rows_and_replaces_only_earlier_matches(
    spark, root, table
):
    table.append(items(spark, 1, 1, 2, None))
    for note in ("first", "second"):
        assert (
            table.supersede(
                items(spark, 1, None).withColumn("note", F.lit(note)), ["id"]
            ).count()
            == 2
        )
    table.append(items(spark, 1))
    expected = [(None, "second"), (1, None), (1, "second"), (2, None)]
    assert collect_rows(table.read(), "id", "note") == expected
    assert collect_rows(discover_tables(spark, root)["items"], "id", "note") == expected

    folders = table.folders()
    assert list_obsolete_folders(spark, table.path) == []
    table.compact()
    assert collect_rows(table.read(), "id", "note") == expected
    assert list_obsolete_folders(spark, table.path) == folders


def test_rebalance_for_write_coalesces_small_partitions_into_one_file(spark, table):
    assert (
        len(
            table.append(
                rebalance_for_write(spark.range(8, numPartitions=8))
            ).inputFiles()
        )
        == 1
    )


def test_default_applies_to_missing_columns_but_not_nulls(spark):
    assert collect_rows(
        ITEMS.conform(create_df(spark, "kind string, id bigint", [(None, 1)]))
    ) == [(1, None, None)]
    with pytest.raises(ValueError, match="items.id is required"):
        ITEMS.conform(create_df(spark, "kind string", []))
