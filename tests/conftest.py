import os
from pathlib import Path

import pytest

from fleetlens.session import build_session
from tests import fleets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny plans once each, so the optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with a large, fractional UTC offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("fleetlens-tests", "local[*]", spark_conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample fleets",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_fleet(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_fleet(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_fleet(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def damaged_fleet(small_fleet, tmp_path_factory) -> str:
    return fleets.write_corrupted_fleet(
        small_fleet, tmp_path_factory.mktemp("damaged"), seed=7
    )


@pytest.fixture(scope="session")
def empty_fleet(tiny_fleet, tmp_path_factory) -> str:
    return fleets.empty(tiny_fleet, tmp_path_factory.mktemp("empty"))
