import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from mailtally.operators.lookups import BROADCAST_THRESHOLD_KEY
from mailtally.session import session_builder, session_settings
from tests.awkward import generate_edge_case_tables
from tests.factories import write_export


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with DST, so that any time zone dependence shows in the results."""
    session = (
        session_builder("mailtally-tests")
        .master("local[*]")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.driver.memory", "3g")
        # The tests run thousands of tiny jobs that finish before the optimizing JIT compiler pays off.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Treat every table as too large to broadcast."""
    with session_settings(
        spark,
        {BROADCAST_THRESHOLD_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request) -> None:
    """Run a test once per join strategy: broadcast and shuffle."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcasts")


@pytest.fixture(scope="session")
def sample_exports() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample exports sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_export(sample_exports) -> str:
    return os.path.join(sample_exports, "sf0.01")


@pytest.fixture(scope="session")
def large_export(sample_exports) -> str:
    return os.path.join(sample_exports, "sf0.1")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))
