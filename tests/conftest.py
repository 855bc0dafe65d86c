"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stakeline import Study, build_session
from tests import small_country
from tests.made_up import write_registers

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample registers at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def country_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the synthetic ``small_country`` registers and return their directory."""
    return write_registers(tmp_path_factory.mktemp("country"), **small_country.TABLES)


@pytest.fixture(scope="session")
def country(spark: SparkSession, country_dir: str) -> Study:
    """Open a study on the synthetic ``small_country`` registers."""
    return Study.open(spark, country_dir)
