import os
from pathlib import Path

import pytest

from jobledger.session import build_session
from jobledger.sources.scratch import Scratch


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "jobledger-tests",
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.jobledger.buckets": "4",
            # Skip checksum and _SUCCESS files so the many small writes spawn far fewer processes.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            # Use a zone far from UTC to catch code that depends on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "tables")


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def configured(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def configure(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield configure
    for key, value in original_settings.items():
        spark.conf.set(key, value)
