import os

import pytest

# Tests run many tiny jobs and small matrix products, where the overhead of an optimising JIT and thread pools outweighs
# the benefit. These variables must be set before NumPy and the JVM start.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
os.environ.setdefault(
    "SPARK_SUBMIT_OPTS",
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
)
os.environ.setdefault("SPARK_DRIVER_MEMORY", "3g")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR on which whole queries run",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from tallyloom.session import get_session

    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with daylight saving exposes unintended conversions from wall-clock time.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Use four cores and retry a failed task once.
    session = get_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )
