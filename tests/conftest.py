import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables; the parent folder comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tvlens-tests-")
    session = (SparkSession.builder.master("local[4]").appName("tvlens-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.local.dir", os.path.join(scratch, "local"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tvlens-case-")
