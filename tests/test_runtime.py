"""Tests for lineage truncation and resilience to task failures."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from covey.runtime import frees_stages, materialize, get_shared_folder, stage


def test_materialize_uses_configured_checkpoint_dir_and_is_idempotent(spark):
    checkpointed_df = materialize(spark.range(3))
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )
    assert materialize(checkpointed_df) is checkpointed_df


def test_operator_cleans_up_only_its_own_staged_tables(spark):
    caller_df = stage(spark.range(3))
    staged_files = []

    @frees_stages
    def double_ids(df):
        staged_df = stage(df.selectExpr("2 * id AS id"))
        staged_files.extend(staged_df.inputFiles())
        return staged_df

    assert (
        sorted(row.id for row in double_ids(caller_df).collect()) == [0, 2, 4]
        and caller_df.count() == 3
    )
    assert staged_files and not any(
        Path(urlparse(uri).path).exists() for uri in staged_files
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
