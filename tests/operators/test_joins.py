import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, collect_rows
from tripmill.operators import joins


@pytest.fixture
def types(spark):
    return create_df(
        spark,
        "type_id int, type_name string",
        [(1, "Bike"), (2, "Car"), (3, "Electric")],
    )


@pytest.fixture
def owners(spark):
    return create_df(
        spark, "owner string, type_id int", [("a", 1), ("b", 1), ("c", 2), ("d", None)]
    )


@pytest.mark.parametrize(
    ("keep_orphans", "how", "size"), [(False, "left", 4), (True, "full", 5)]
)
def test_outer_joins_match_builtin_joins(types, owners, keep_orphans, how, size):
    joined_rows = collect_rows(
        joins.join_parents_to_children(types, owners, "type_id", keep_orphans)
    )
    assert joined_rows == collect_rows(types.join(owners, "type_id", how))
    assert len(joined_rows) == size


def test_anti_join_ignores_null_child_keys(types, owners):
    assert collect_rows(joins.without_children(types, owners, "type_id")) == [
        (3, "Electric")
    ]


def test_unmatched_parents_get_zero_totals_and_null_for_other_aggregates(types, owners):
    aggregated_df = joins.with_child_aggregates(
        types, owners, "type_id", {"owners": F.count("*")}, {"last": F.max("owner")}
    )
    assert collect_rows(aggregated_df) == [
        (1, "Bike", 2, "b"),
        (2, "Car", 1, "c"),
        (3, "Electric", 0, None),
    ]


def test_group_aggregates_treat_null_key_as_a_group(owners):
    aggregated_df = joins.with_group_aggregates(
        owners, ["type_id"], {"size": F.count("*")}
    )
    assert collect_rows(aggregated_df) == [
        ("a", 1, 2),
        ("b", 1, 2),
        ("c", 2, 1),
        ("d", None, 1),
    ]


def test_scalar_lookup_returns_null_for_multiple_matches(types, owners):
    result_df = joins.scalar_lookup(types, owners, "type_id", "owner")
    assert collect_rows(result_df, "type_id", "matches", "owner") == [
        (1, 2, None),
        (2, 1, "c"),
        (3, 0, None),
    ]


def test_strict_lookup_raises_only_if_requested_key_is_ambiguous(types, owners):
    assert (
        joins.scalar_lookup(
            types.filter("type_id > 1"), owners, "type_id", "owner", strict=True
        ).count()
        == 2
    )
    with pytest.raises(joins.AmbiguousLookup, match="type_id 1 has 2 values"):
        joins.scalar_lookup(types, owners, "type_id", "owner", strict=True)


@pytest.mark.parametrize("other_keys", [[], [1], [1, None]])
def test_absence_flags_follow_sql_null_semantics(spark, other_keys):
    left_df, right_df = (
        create_df(spark, "key int", [(key,) for key in keys])
        for keys in ([None, 1, 2], other_keys)
    )
    in_list = ", ".join("NULL" if key is None else str(key) for key in other_keys)
    not_in = f"key NOT IN ({in_list})" if other_keys else "true"
    expected_df = left_df.selectExpr("key", f"({not_in}) IS NOT FALSE", not_in)
    assert collect_rows(
        joins.with_absence_flags(left_df, right_df, "key")
    ) == collect_rows(expected_df)
