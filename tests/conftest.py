import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from orderlake.session import SESSION_OPTIONS
from orderlake.settings import Settings
from tests.support.shops import make_edge_case_tables, write_dataset

# On tables this small, full JIT optimisation costs more time than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(options):
        original_conf = {name: spark.conf.get(name) for name in options}
        for name, value in options.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def large_data_plans(configured):
    """Disable the broadcast threshold so that small inputs use the query plans meant for large data."""
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def sample_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def shop(request, configured):
    """Yield each dataset directory. The edge-case dataset runs without auto-broadcast, in a time zone far from UTC."""
    options = {}
    if request.param == "awkward":
        options = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        }
    with configured(options):
        yield request.getfixturevalue(f"{request.param}_shop")


@pytest.fixture
def settings(tmp_path):
    """Return settings for a lake with the default layout under the test's temporary directory."""
    return Settings.under(str(tmp_path), retry_delay_seconds=0.0)
