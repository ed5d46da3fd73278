"""Fixtures shared by all tests."""

import os
import uuid
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from streamguard.sources.denylists import FolderDenylist, JdbcDenylist
from streamguard.streaming.runtime import StreamOptions

pytest.register_assert_rewrite("tests.support", "tests.queries.expectations")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    # The inputs are tiny, so the JVM's optimising compiler would cost more time than it saves.
    java_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={temp_dir}"
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", java_options)
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample archives `sf0.001`, `sf0.01` and `sf0.1`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample archives",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def options(tmp_path):
    """Return stream options with a zero trigger interval, so new files are processed immediately."""
    return StreamOptions(str(tmp_path / "checkpoint"), trigger=timedelta(0))


@pytest.fixture
def database():
    """Return the JDBC URL of a new in-memory Derby database embedded in Spark's JVM. No server is required."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(params=["folder", "database"])
def denylist(request, spark, tmp_path, database):
    """Return a Parquet- or JDBC-backed denylist containing the name `ann`."""
    entries = spark.range(1, 2).selectExpr("id AS black_id", "'ann' AS black_name")
    if request.param == "folder":
        entries.write.parquet(path := str(tmp_path / "denylist"))
        return FolderDenylist(spark, path)
    entries.write.option("createTableColumnTypes", "black_name VARCHAR(50)").jdbc(
        database, "denied"
    )
    return JdbcDenylist(spark, {"url": database, "dbtable": "denied"})
