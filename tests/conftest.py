import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bestiary.paths import SharedPath
from bestiary.schemas import DECLARED_TABLES
from bestiary.session import HOT_KEY_ROWS_SETTING, build_session
from tests.builders import add_file
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session that retries failed tasks. Its time zone isn't UTC, since jobs must not assume UTC."""
    temp_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        f"-Dderby.stream.error.file={temp_dir / 'derby.log'}",
    ]
    session = build_session(
        "local[*, 2]",
        {
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.driver.memory": "6g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """Provide a session that exercises large-table code paths on small inputs.

    Automatic broadcast joins and partition coalescing are disabled, and the hot key threshold is five rows.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(HOT_KEY_ROWS_SETTING, "5")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in DECLARED_TABLES:
        add_file(folder, table, [])
    return str(folder)


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    """Provide a folder for a test's input tables."""
    return tmp_path / "in box"


@pytest.fixture
def target(spark: SparkSession, tmp_path: Path) -> SharedPath:
    """Provide a folder for job output."""
    return SharedPath(spark, str(tmp_path / "out put"))
