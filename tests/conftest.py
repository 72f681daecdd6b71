import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]").appName("planktide-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="planktide-ck-"))
    yield s


@pytest.fixture()
def table_dir(spark):
    """A fresh folder for written tables, named to the session for the test's duration."""
    d = tempfile.mkdtemp(prefix="planktide-tables-")
    spark.conf.set("planktide.tables.dir", d)
    yield d
    spark.conf.unset("planktide.tables.dir")


def data_root(sf: str) -> str:
    """Folder of one scale of the test tables, below the folder named by TEST_DATA_DIR."""
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(base, sf)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path
