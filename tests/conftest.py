import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.messy import fill_with_dirty_data
from tests.support import LeagueFolder
from touchline.session import build_session

settings.register_profile(
    "spark",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        help="the data set in TEST_DATA_DIR on which to compare results, such as sf0.1",
    )
    parser.addoption(
        "--seed", type=int, default=1, help="the seed of the made-up messy league"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny Spark jobs, so minimize per-job startup overhead.
            "spark.default.parallelism": "2",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def sample(request, data_root):
    """Return the --sample dataset path. Defaults to the medium dataset, or its variant with extra nulls if available."""
    default_dataset = "odd" if (data_root / "odd").is_dir() else "sf0.01"
    return str(data_root / (request.config.getoption("sample") or default_dataset))


@pytest.fixture(scope="session")
def messy(request, tmp_path_factory):
    return fill_with_dirty_data(
        LeagueFolder(tmp_path_factory.mktemp("messy") / "league"),
        request.config.getoption("seed"),
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return LeagueFolder(tmp_path_factory.mktemp("empty") / "league").path


@pytest.fixture
def league(tmp_path):
    """Return an empty league directory for the test to populate."""
    return LeagueFolder(tmp_path / "league")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
