import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(sf: str = "0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="recruitflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("recruitflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return data_dir("0.01")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="recruitflow-run-")
