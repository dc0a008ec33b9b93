from collections import Counter

from tests.llm.texts import create_docs_from_rows
from tripmill.llm import __main__ as command_line
from tripmill.llm.corpus import bounded_sample


def test_bounded_sample_caps_each_group_and_is_independent_of_partitioning(spark):
    input_df = spark.range(30_003).selectExpr("id", "if(id < 3, 'rare', 'hot') AS kind")
    sample, repartitioned_sample = (
        sorted(bounded_sample(df, "kind", 20, "id").collect())
        for df in (input_df, input_df.repartition(7))
    )
    assert sample == repartitioned_sample and Counter(row.kind for row in sample) == {
        "rare": 3,
        "hot": 20,
    }


def test_cli_output_persists_after_scratch_cleanup(spark, tmp_path):
    create_docs_from_rows(
        spark, [(1, "All rights reserved."), (2, None)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    arguments = ["document_licenses", str(tmp_path), f"{tmp_path}/result"]
    command_line.run(spark, command_line.build_parser().parse_args(arguments))
    assert dict(
        spark.read.parquet(f"{tmp_path}/result").select("doc_id", "dice").collect()
    ) == {1: 1.0, 2: None}
