import os

import pytest

from aerolake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = build_session("local[4]", shuffle_partitions=8, conf={
        "spark.aerolake.warehouse.dir": str(warehouse),
        "spark.sql.shuffle.partitions": "8",
    })
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd catalogs."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def small_root(data_dir):
    return os.path.join(data_dir, "sf0.001")
