"""Tests for Spark session configuration and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from terrace.session import (
    cached,
    configure,
    cut_lineage,
    new_scratch_path,
    get_shared_folder,
)


def make_session_without_checkpoint_dir(master: str):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    context.setCheckpointDir = lambda path: setattr(context, "chosen", path)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_configure_preserves_user_settings(spark, set_conf):
    set_conf("spark.sql.files.openCostInBytes", "8m")
    assert configure(spark).conf.get("spark.sql.files.openCostInBytes") == "8m"


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark).startswith(checkpoint_dir) and new_scratch_path(
        spark
    ) != new_scratch_path(spark)
    checkpointed_df = cut_lineage(spark.range(3))
    assert checkpointed_df.count() == 3 and checkpointed_df.inputFiles()
    assert all(f"{checkpoint_dir}/" in file for file in checkpointed_df.inputFiles())


def test_falls_back_to_temp_dir_only_in_local_mode(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = make_session_without_checkpoint_dir("local[2]")
    assert get_shared_folder(local_session) == local_session.sparkContext.chosen
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_without_checkpoint_dir("yarn"))


def test_nested_cache_unpersists_only_when_outermost_context_exits(spark):
    df = spark.range(3)
    with cached(df):
        with cached(df.select("id")):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
