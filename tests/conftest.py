import os
from pathlib import Path

import pytest

from showledger.session import get_session
from tests import awkward
from tests.support import title, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "showledger tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            # Apia is far from UTC and skipped 30 December 2011. Results must not depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Apia",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


class DataFolders(dict):
    def __missing__(self, name):
        pytest.skip(f"The {name} tables need TEST_DATA_DIR.")


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, Path]:
    """Return data folders by name: three generated datasets and, if available, a realistic one."""
    base_dir = tmp_path_factory.mktemp("data")
    sparse_title = title(
        duration=None, country=None, director=None, cast_members=None, description=None
    )
    data_folders = DataFolders(
        awkward=awkward.write(base_dir / "awkward"),
        single=write_data_folder(base_dir / "single", titles=[sparse_title]),
        empty=write_data_folder(base_dir / "empty"),
    )
    if "TEST_DATA_DIR" in os.environ:
        data_folders["realistic"] = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    return data_folders


@pytest.fixture(params=["realistic", "awkward", "single", "empty"])
def folder(request, folders) -> Path:
    return folders[request.param]


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
