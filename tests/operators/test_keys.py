from tests.builders import collect_column, create_df, get_query_plan, collect_rows
from tripmill.operators.keys import (
    PLACEHOLDER_KEY,
    find_new_rows,
    ensure_rows_exist,
    insert_if_absent,
    insert_dimension_members,
)
from tripmill.schema import Field, TableSpec
from tripmill.sources.table import Table

NOTES = TableSpec(
    "notes", (Field("id", "bigint", nullable=True), Field("text", "string"))
)
MEMBERS = TableSpec("members", (Field("key", "bigint"), *NOTES.fields))


def members(spark, start, end):
    return spark.range(start, end).selectExpr("id", "'member' AS text")


def test_first_write_wins_and_null_keys_never_conflict(spark, root):
    table = Table.under(spark, root, NOTES)
    table.append(create_df(spark, NOTES, [(1, "stored"), (None, "stored")]))
    incoming_df = create_df(
        spark,
        NOTES,
        [(1, "again"), (2, "second"), (2, "first"), (None, "x"), (None, "y")],
    )
    assert collect_rows(
        insert_if_absent(table, incoming_df, ["id"], first_by=["text"])
    ) == [(None, "x"), (None, "y"), (2, "first")]
    assert table.read().count() == 5


def test_batch_id_range_is_pushed_down_to_table_scan(spark, root):
    table = Table.under(spark, root, NOTES)
    table.append(members(spark, 0, 100))
    assert "GreaterThanOrEqual(id,90), LessThanOrEqual(id,109)" in get_query_plan(
        find_new_rows(table, members(spark, 90, 110), ["id"])
    )


def test_deduplicates_before_shuffle_even_without_broadcast_join(
    spark, root, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = Table.under(spark, root, NOTES)
    table.append(members(spark, 0, 10))
    incoming_df = spark.range(100).selectExpr("id DIV 50 AS id", "string(id) AS text")
    assert "row_number(), 1, Partial" in get_query_plan(
        find_new_rows(table, incoming_df, ["id"], first_by=["text"])
    )


def test_surrogate_keys_are_stable_and_increase_across_batches(spark, root):
    table = Table.under(spark, root, MEMBERS)
    first_keys = dict(
        collect_rows(
            insert_dimension_members(table, members(spark, 500, 2_000), "id"),
            "id",
            "key",
        )
    )
    second_keys = dict(
        collect_rows(
            insert_dimension_members(table, members(spark, 0, 3_000), "id"), "id", "key"
        )
    )
    stored_keys = dict(collect_rows(table.read(), "id", "key"))
    assert stored_keys == first_keys | second_keys
    assert len(set(stored_keys.values())) == table.read().count() == 3_000
    assert 0 < min(first_keys.values()) and max(first_keys.values()) < min(
        second_keys.values()
    )


def test_surrogate_keys_do_not_depend_on_partitioning(spark, root, configure):
    baseline_df = insert_dimension_members(
        Table(spark, f"{root}/one", MEMBERS), members(spark, 0, 2_000), "id"
    )
    configure(
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"}
    )
    repartitioned_df = insert_dimension_members(
        Table(spark, f"{root}/other", MEMBERS),
        members(spark, 0, 2_000).repartition(5),
        "id",
    )
    assert collect_rows(baseline_df) == collect_rows(repartitioned_df)


def test_dimension_members_and_placeholder_are_inserted_once(spark, root):
    table = Table.under(spark, root, MEMBERS)
    incoming_df = create_df(spark, NOTES, [(1, "b"), (1, "a"), (None, "Unknown")])
    insert_dimension_members(table, incoming_df, "id")
    assert insert_dimension_members(table, incoming_df, "id").count() == 0
    assert len(table.folders()) == 1
    assert collect_rows(table.read(), "id", "text") == [(None, "Unknown"), (1, "a")]
    assert collect_column(table.read().filter("id IS NULL"), "key") == [PLACEHOLDER_KEY]


def test_ensure_rows_exist_writes_only_when_rows_are_missing(spark, root):
    table = Table.under(spark, root, NOTES)
    for end in (3, 5, 5):
        ensure_rows_exist(table, members(spark, 0, end))
    assert collect_column(table.read(), "id") == [0, 1, 2, 3, 4]
    assert len(table.folders()) == 2
