import os

import pytest

from shopstrata.session import build_session
from shopstrata.sources.layers import Workspace
from tests import awkward_shop
from tests.scale import treated_as_huge

# Tests run many tiny jobs that finish before the optimizing JIT compiler would pay off.
_QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving to expose any dependence on the session time zone.
    session = build_session(
        "shopstrata-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _QUICK_START_JVM,
            "spark.sql.codegen.cache.maxEntries": "5000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return awkward_shop.write(
        tmp_path_factory.mktemp("odd"), awkward_shop.generate_datasets()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return awkward_shop.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def layers(spark):
    return Workspace.create(spark).layers


@pytest.fixture
def as_if_huge(spark):
    with treated_as_huge(spark):
        yield
