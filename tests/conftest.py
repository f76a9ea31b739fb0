"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from deedbook import limits
from deedbook.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "deedbook tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Fail on implicit cross joins, including in jobs that run while a plan is being built.
            "spark.sql.crossJoin.enabled": "false",
            # Results must not depend on the time zone, so test with one far from UTC.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tight_limits(configure):
    """Lower the row limits so that small inputs exercise the code paths for very large ones."""
    configure(limits.MAX_TASK_ROWS, 25)
    configure(limits.MAX_BROADCAST_ROWS, 2)


@pytest.fixture(params=["within limits", "beyond limits"])
def any_size(request):
    """Run a test once with the default limits and once with :func:`tight_limits`."""
    if request.param == "beyond limits":
        request.getfixturevalue("tight_limits")
