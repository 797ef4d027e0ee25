import os

import pytest
from pyspark.sql import SparkSession

from slicestat.config import configure


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = str(tmp_path_factory.mktemp("checkpoints"))
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    configure(session)
    yield session


@pytest.fixture(scope="session")
def tables():
    """Folder of the smallest landed tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
