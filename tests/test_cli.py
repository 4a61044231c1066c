"""Tests for the command-line interface."""

import pytest

from paysieve import cli


def test_every_job_supports_help(capsys):
    for args in ([], *([name] for name in cli.jobs())):
        with pytest.raises(SystemExit) as exc_info:
            cli.main([*args, "--help"])
        assert exc_info.value.code == 0
    assert "--landing-dir" in capsys.readouterr().out


def test_job_accepts_options_and_saves_result(spark, sample_dir, tmp_path):
    cli.main(
        [
            "earliest_transactions",
            "--data-dir",
            sample_dir,
            "--count",
            "3",
            "--save",
            str(tmp_path / "first"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "first")).count() == 3


def test_prints_result_without_save_option(spark, sample_dir, capsys):
    cli.main(["class_distribution", "--data-dir", sample_dir])
    assert "class_share" in capsys.readouterr().out
