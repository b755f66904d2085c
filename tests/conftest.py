import os
import tempfile

import pytest
from pyspark import SparkContext
from pyspark.conf import SparkConf
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    SparkContext._ensure_initialized()
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("quotaline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if not SparkConf().contains("spark.checkpoint.dir"):
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
