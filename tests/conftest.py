import os
from contextlib import suppress
from pathlib import Path

import pytest

from hopgraph.plans.sizes import HOT_KEY_SETTING
from hopgraph.session import build_session

pytest.register_assert_rewrite("tests.duck")

LARGE_DATA_CONF = {"spark.sql.autoBroadcastJoinThreshold": "100", HOT_KEY_SETTING: "3"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.local.dir": str(tmp_path_factory.mktemp("local")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the time zone, so use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.crossJoin.enabled": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


def sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    overridden_keys = []

    def set_option(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_option
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure):
    """Force the large-data code paths (shuffle joins and hot-key splitting) on small inputs."""
    for key, value in LARGE_DATA_CONF.items():
        configure(key, value)


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    """Run a test on both the broadcast and shuffle code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def shuffle_bytes(spark, configure):
    """Disable broadcast joins and return a function measuring the test's shuffle bytes on disk."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    local_dir = Path(spark.conf.get("spark.local.dir"))
    pattern = "*/*/shuffle_*.data"
    existing_files = set(local_dir.glob(pattern))

    def get_shuffle_bytes():
        total = 0
        for path in set(local_dir.glob(pattern)) - existing_files:
            with suppress(FileNotFoundError):
                total += path.stat().st_size
        return total

    return get_shuffle_bytes
