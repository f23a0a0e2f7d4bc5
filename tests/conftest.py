from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from forgelens.plans.cycle import Warehouse
from forgelens.sources.store import Store
from tests.awkward import write_data_folder
from tests.support import LARGE_DATA_SETTINGS

# The tests run thousands of tiny jobs, so planning and compilation dominate the runtime. The C1
# JIT compiler suits this, but its default code cache fills up quickly, which disables compilation.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xms3g"
)
SMALL_JOB_SETTINGS = {
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "50",
    "spark.ui.retainedStages": "50",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving time to expose UTC assumptions."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("forgelens-tests")
        .config(map=SMALL_JOB_SETTINGS)
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.forgelens.buckets", "3")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_spark(spark: SparkSession) -> SparkSession:
    """Create a session that forces small tables through the code paths for large, skewed data."""
    session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["small", "as_if_large"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(
        "spark" if request.param == "small" else "large_spark"
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), empty=True)
