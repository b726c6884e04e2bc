"""Shared fixtures, including one Spark session that writes only to pytest's temporary folders."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from landfall.queries.tables import create_lake
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(folder / "shared"))
        .config("spark.sql.warehouse.dir", str(folder / "warehouse"))
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sf0.01", "awkward"])
def data_dir(request):
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    return str(Path(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture
def lake(spark):
    return create_lake(spark)
