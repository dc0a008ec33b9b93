from decimal import Decimal
from pathlib import Path

import pytest

from tests.builders import create_df, collect_rows
from tripmill.schema import Field, TableSpec
from tripmill.sources import catalog

FARES = TableSpec(
    "fares",
    (
        Field("id", "int"),
        Field("amount", "decimal(4,2)", nullable=True, default="1.00"),
    ),
)


@pytest.fixture
def fares(spark, root):
    catalog.create_table(spark, "fares", FARES, root)
    catalog.append_by_name(
        "fares",
        create_df(spark, "amount decimal(4,2), id int", [("99.99", 1), (None, 2)]),
    )
    yield "fares"
    catalog.drop_table(spark, "fares")


def test_omitted_column_uses_default_at_write_time(spark, fares):
    catalog.append_by_name(fares, create_df(spark, "id int", [(3,)]))
    catalog.set_default(spark, fares, "amount", "2.00")
    catalog.append_by_name(fares, create_df(spark, "id int", [(4,)]))
    assert collect_rows(spark.table(fares)) == [
        (1, Decimal("99.99")),
        (2, None),
        (3, 1),
        (4, 2),
    ]


def test_schema_evolution_does_not_rewrite_files(spark, fares):
    old_files = set(spark.table(fares).inputFiles())
    catalog.widen_column(spark, fares, "amount", "decimal(20,3)")
    catalog.widen_column(spark, fares, "id", "bigint")
    catalog.add_column(spark, fares, Field("note", "string", nullable=True))
    catalog.append_by_name(
        fares, create_df(spark, "id bigint, note string", [(2**40, "new")])
    )
    assert collect_rows(spark.table(fares)) == [
        (1, Decimal("99.99"), None),
        (2, None, None),
        (2**40, 1, "new"),
    ]
    assert old_files < set(spark.table(fares).inputFiles())


@pytest.mark.parametrize(
    ("column", "data_type"),
    [("amount", "decimal(4,3)"), ("id", "smallint"), ("id", "string")],
)
def test_widen_column_rejects_lossy_type_change(spark, fares, column, data_type):
    with pytest.raises(ValueError, match="cannot hold"):
        catalog.widen_column(spark, fares, column, data_type)


def test_drop_table_preserves_data_files(spark, fares, root):
    catalog.drop_table(spark, fares)
    assert not spark.catalog.tableExists(fares)
    assert list(Path(root).glob("*.parquet"))


def test_drop_table_rejects_managed_table(spark):
    spark.range(1).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.drop_table(spark, "managed")
