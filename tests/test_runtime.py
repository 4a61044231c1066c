"""Tests for scratch storage, safe table overwrites and session config isolation."""

from types import SimpleNamespace

import pytest

from paysieve.files import ARCHIVE_FOLDER, exists
from paysieve.runtime import (
    run_concurrently,
    pin,
    scratch_folder,
    scratch_scope,
    clone_session,
    settings,
)
from paysieve.sources.tables import write_table


def test_pin_writes_to_checkpoint_dir(spark):
    files = pin(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "output")


def test_overwritten_table_is_archived(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "numbers")
    assert write_table(spark.range(5), str(tmp_path), "numbers").count() == 5
    (archived_path,) = tmp_path.glob(f"{ARCHIVE_FOLDER}/*/numbers.parquet")
    assert spark.read.parquet(str(archived_path)).count() == 3


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="made to fail"):
        write_table(
            spark.range(5).filter("assert_true(id < 4, 'made to fail') IS NULL"),
            str(tmp_path),
            "numbers",
        )
    assert spark.read.parquet(str(tmp_path / "numbers.parquet")).count() == 3


def test_concurrent_step_failure_propagates_and_settings_are_restored(spark):
    with pytest.raises(ZeroDivisionError), settings(
        spark, {"spark.sql.caseSensitive": True}
    ):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = pin(spark.range(3))
    with scratch_scope(spark):
        files = run_concurrently(spark, lambda: pin(spark.range(3)))[0].inputFiles()
    assert files and not any(exists(spark, file) for file in files)
    assert outer_df.count() == 3


def test_cloned_session_inherits_settings_and_isolates_overrides(spark):
    spark.builder.config("spark.executor.memory", "3g").getOrCreate()
    cloned_session = clone_session(spark, {"spark.sql.caseSensitive": True})
    assert cloned_session.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )
    assert [
        session.conf.get("spark.sql.caseSensitive")
        for session in (cloned_session, spark)
    ] == ["true", "false"]
