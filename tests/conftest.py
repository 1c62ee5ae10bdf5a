import os
from pathlib import Path

import pytest

from shortlist import settings
from shortlist.session import build_session
from tests import odd_tables
from tests.brute_force import BruteForceReference
from tests.support import session_settings

# Test inputs are tiny, so tune the session for query startup time rather than throughput.
FAST_STARTUP_CONF = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="comma-separated folders under TEST_DATA_DIR; 'built' is the tests' own odd tables",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        default = getattr(metafunc.module, "DEFAULT_TABLES", "built")
        dataset_names = (metafunc.config.getoption("tables") or default).split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shortlist-tests",
        "local[4]",
        {
            **FAST_STARTUP_CONF,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so use one with an unusual offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_all_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def learnable_dir():
    """Return the path of a dataset with enough users to measure model quality."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def data_dir(request, odd_dir):
    if request.param == "built":
        return odd_dir
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture(scope="session")
def expected(data_dir):
    return BruteForceReference(data_dir)


@pytest.fixture(scope="session")
def odd_expected(odd_dir):
    return BruteForceReference(odd_dir)


@pytest.fixture
def tight_limits(spark):
    """Lower the size limits so the edge-case tables exercise every large-data code path."""
    limits = {
        settings.BROADCAST_BYTES_KEY: str(
            8 * (odd_tables.N_FACTORS + 1) * odd_tables.N_CLUSTERED_VECTORS
        ),
        settings.BLOCK_ROWS_KEY: "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, limits):
        yield


@pytest.fixture
def many_tasks(spark):
    """Expose skew with more shuffle partitions, no AQE coalescing and no auto-broadcast joins."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, shuffle_conf):
        yield
