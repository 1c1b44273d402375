"""Shared fixtures for the Spark session and test datasets."""

import os
from contextlib import suppress
from pathlib import Path

import pytest

from playfactor.session import open_session
from playfactor.settings import DEFAULTS
from tests.helpers import TIGHT_LIMITS, DataFolder, session_conf
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return open_session("playfactor tests", conf)


def _get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample():
    """Realistic sample tables with about 12,000 ratings."""
    return _get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    """Sample tables with ten times as many users as ``sample``."""
    return _get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Small edge-case tables with ties, hot keys, duplicates, nulls and unusual names."""
    return DataFolder.create(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Empty input tables."""
    return DataFolder.create(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_data(tmp_path_factory):
    """Return a factory that builds a data folder from lists of rows; omitted data tables are empty."""
    return lambda **tables: DataFolder.create(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def tight_limits(spark):
    with session_conf(spark, TIGHT_LIMITS):
        yield


@pytest.fixture
def odd_at_tight_limits(odd, tight_limits):
    return odd


@pytest.fixture(params=["sample", "odd", "odd_at_tight_limits", "empty"])
def any_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample", "odd_at_tight_limits"])
def filled_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def settings(output):
    """Default settings with a per-test output folder."""
    return DEFAULTS.changed(locations={"output": str(output)})


@pytest.fixture
def shuffled_bytes(spark):
    """Return a helper that calls a function and reports the size of the shuffle files it wrote."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        entries = (
            entry for root in disk_manager.localDirsString() for entry in os.walk(root)
        )
        return {
            Path(dirpath, name)
            for dirpath, _, names in entries
            for name in names
            if "shuffle" in name
        }

    def measure_shuffle_bytes(func, *args):
        existing_files, n_bytes = list_shuffle_files(), 0
        func(*args)
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                n_bytes += file.stat().st_size
        return n_bytes

    return measure_shuffle_bytes
