import os
from pathlib import Path

import pytest

from tallyspark import Tables, build_session
from tallyspark.sinks.folder import Folder
from tallyspark.sources.schemas import SCHEMAS
from tests.hostile import generate_adversarial_tables
from tests.made_up import append_to_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries a failed task once, to mimic retries on a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the sample data folder, which has one subfolder per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def out(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session")
def make_tables(spark, tmp_path_factory):
    """Return a factory that writes input tables to a new folder. Unspecified tables are empty."""

    def create_tables(**rows_by_table: list[dict]) -> Tables:
        folder = tmp_path_factory.mktemp("tables")
        append_to_tables(folder, **{name: [] for name in SCHEMAS} | rows_by_table)
        return Tables(spark, str(folder))

    return create_tables


@pytest.fixture(scope="session")
def hostile(make_tables) -> Tables:
    return make_tables(**generate_adversarial_tables(seed=1))


@pytest.fixture(scope="session")
def sample(spark, data_root) -> Tables:
    return Tables(spark, str(data_root / "sf0.01"))
