from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tripmill.concurrency import run_concurrently
from tripmill.scratch import rolling_stage, scratch_scope, get_shared_folder, stage


def staged_file(spark) -> Path:
    return Path(urlparse(stage(spark.range(1)).inputFiles()[0]).path)


def test_stage_uses_configured_checkpoint_dir(spark):
    assert staged_file(spark).is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))


def test_scratch_scope_deletes_only_files_staged_in_scope(spark):
    existing_file = staged_file(spark)
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(spark, lambda: staged_file(spark))
        assert scoped_file.exists()
    assert existing_file.exists() and not scoped_file.exists()


def test_rolling_stage_keeps_only_latest_state_and_preserves_unrelated_files(spark):
    with rolling_stage(spark) as replace:
        first_df = replace(spark.range(3))
        unrelated_file = staged_file(spark)
        second_df = replace(first_df.selectExpr("id + 1 AS id"))
        files = [
            Path(urlparse(df.inputFiles()[0]).path) for df in (first_df, second_df)
        ]
        assert [file.exists() for file in files] == [False, True]
        assert sorted(row.id for row in second_df.collect()) == [1, 2, 3]
    assert unrelated_file.exists() and not files[1].exists()
