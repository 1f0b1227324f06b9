import os
from pathlib import Path

import pytest

from nightmart.clock import RUN_TIME_VARIABLE
from nightmart.session import build_session
from tests.tables import (
    SAMPLE_RUN_TIME,
    generate_edge_case_rows,
    create_source,
    write_tables,
)

# On tiny tables the JVM would spend more time on JIT compilation than on running the code.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session", autouse=True)
def scheduled_at_sample_time():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(RUN_TIME_VARIABLE, SAMPLE_RUN_TIME.isoformat())
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession in a time zone with daylight saving, to expose unintended timestamp shifts."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={temp_dir}",
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_sample() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def sample() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    """A small source dataset of edge cases: nulls, duplicates, ties, hot keys, extreme values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    """A source dataset whose tables are all empty."""
    return create_source(tmp_path_factory.mktemp("empty"))
