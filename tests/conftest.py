import os
import tempfile

import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tests

# Test encoders are defined in this package; send their code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[tests.__name__])


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


def build_session() -> SparkSession:
    """A local session for tests, with its own scratch, checkpoint and warehouse folders."""
    scratch = tempfile.mkdtemp(prefix="librarium-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("librarium-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    return session


@pytest.fixture(scope="session")
def spark():
    session = build_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Folders of the small test tables, by scale name."""
    root = data_root()
    return {name: os.path.join(root, name) for name in ("sf0.001", "sf0.01", "odd")}


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
