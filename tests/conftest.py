import os
import sys
import time

# Collected timestamps are shown in the process zone; pin it to UTC.
os.environ["TZ"] = "UTC"
time.tzset()

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from logvista.session import build_session

    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def messages(spark, values, source="core", topic="t"):
    """Broker messages built in the test, one per value."""
    import datetime as dt

    rows = [(topic, 0, i, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), source, v)
            for i, v in enumerate(values)]
    from logvista import schemas
    return spark.createDataFrame(rows, schemas.BROKER_MESSAGE)
