import os
from pathlib import Path

import pytest

from scoreloom import build_session
from tests.seasons import make_edge_case_season, write_season


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Tests run many short jobs on small data, so favor small pages and fast JIT compilation.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC with daylight saving to verify results are time zone independent.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def season_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_season_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_season(tmp_path_factory.mktemp("awkward"), **make_edge_case_season())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_season(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["season_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    """Parametrize a test over a realistic season, an edge-case season and empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small shuffles use all partitions, like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
