from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("bookmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bookmart-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture()
def warehouse(spark):
    from bookmart.session import new_workspace
    from bookmart.sources.store import Warehouse

    return Warehouse(spark, new_workspace(spark, "test"))


def lines_frame(spark, files: dict[str, str], stage: str = "test_stage"):
    """staged_lines rows for {file_name: file text}; every line is followed by a line feed."""
    import datetime as dt

    rows = []
    for i, (name, text) in enumerate(files.items()):
        assert text.endswith("\n")
        for n, line in enumerate(text[:-1].split("\n"), start=1):
            rows.append((name, n, line, stage, dt.datetime(2024, 7, 1 + i)))
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, stage string, modified_at timestamp")
