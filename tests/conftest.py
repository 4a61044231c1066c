"""Shared fixtures for the Spark session and test data directories."""

import shutil
from pathlib import Path

import pytest

from paysieve.operators.skew import HOT_KEY_ROWS_SETTING
from paysieve.runtime import local_session, settings
from tests import samples
from tests.support import data_folder, write_tables


@pytest.fixture(scope="session")
def spark():
    """Provide a session in a time zone with daylight saving time, to expose time zone dependent results."""
    session = local_session(cores=4, memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-input code paths by disabling automatic broadcasts and lowering the hot key threshold."""
    monkeypatch.setattr("paysieve.runtime.SMALL_INPUT_BYTES_PER_CORE", 0)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 8,
        HOT_KEY_ROWS_SETTING: 0,
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return data_folder("sf0.001")


def with_sample_models(data_dir: Path) -> Path:
    for filename in ("saved_models.parquet", "model_nodes.parquet"):
        shutil.copyfile(Path(data_folder("sf0.001"), filename), data_dir / filename)
    return data_dir


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        spark,
        with_sample_models(tmp_path_factory.mktemp("awkward")),
        **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    empty_tables = dict.fromkeys(samples.make_edge_case_tables(), ())
    return write_tables(
        spark, with_sample_models(tmp_path_factory.mktemp("empty")), **empty_tables
    )
