import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("odflows-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               # A zone far from UTC: results must not depend on the session time zone.
               .config("spark.sql.session.timeZone", "America/Los_Angeles")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="odflows-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="odflows-out-")


def _key(t):
    return tuple((v is not None, str(v)) for v in t)


def srt(items):
    """Sort tuples that may hold None."""
    return sorted(items, key=_key)


def rows(df, *cols):
    """Rows as sorted tuples, for order-free comparison."""
    cols = cols or df.columns
    return srt(tuple(r[c] for c in cols) for r in df.collect())
