"""Spark session and data export fixtures shared by all tests."""

import os
from collections.abc import Callable
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.shop import SHOP_TABLES
from tests.support.tables import write_export

JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m "
    "-Dderby.stream.error.method=java.io.OutputStream.nullOutputStream"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def scattered(spark: SparkSession) -> SparkSession:
    """Return a non-UTC session with partition coalescing disabled, so small data still spans several partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_folder: Path) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes `SHOP_TABLES` to a new export, with optional table overrides."""
    export_ids = count()
    return lambda **overrides: write_export(
        tmp_path / f"export{next(export_ids)}", **(SHOP_TABLES | overrides)
    )


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")
