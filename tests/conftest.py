import os

import pytest

from kickstand.operators.lookup import BROADCAST_LIMIT_CONF
from kickstand.plans.streams import stream_ingest_status
from kickstand.session import local_session
from tests import made_up
from tests.settings import overridden
from tests.side_by_side import ConcurrentQueryRunner

# The tests run thousands of tiny jobs, so JVM startup time matters more than peak throughput.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a time zone with a half-hour offset and DST, which must not affect results."""
    session = local_session(
        8,
        {
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def side_by_side(spark, no_data):
    # PySpark initializes its foreachBatch callbacks on first use, which is not thread-safe.
    stream_ingest_status(spark, no_data)
    return ConcurrentQueryRunner(spark)


@pytest.fixture(scope="session")
def tiny_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return made_up.write_dataset(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def one_day(tmp_path_factory):
    """A dataset of the edge-case rows that arrived on the first date."""
    midnight = made_up.at(made_up.START_EPOCH_SECONDS + 86_400)
    tables = {
        name: [
            row
            for row in rows
            if row.get("received_at", row.get("fetched_at")) < midnight
        ]
        for name, rows in made_up.generate_edge_case_tables().items()
    }
    return made_up.write_dataset(tmp_path_factory.mktemp("day"), tables)


@pytest.fixture(scope="session")
def no_data(tmp_path_factory):
    return made_up.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def no_broadcast(spark):
    """Treat every lookup table as too large to broadcast."""
    with overridden(spark, {BROADCAST_LIMIT_CONF: "0"}):
        yield
