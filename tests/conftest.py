import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kioskflow.session import build_session
from tests.messy_tables import generate_messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "kioskflow tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset with daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def everything_hot(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the hot key threshold so joins salt any ID that appears in a few rows."""
    monkeypatch.setattr("kioskflow.operators.hot_keys.HOT_ID_ROWS", 5)
    monkeypatch.setattr("kioskflow.operators.hot_keys.HOT_ID_SAMPLE", 1.0)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run a test against both realistic sample tables and edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
