"""Shared fixtures: a Spark session, source datasets and an empty warehouse."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests import awkward_chain
from tests.small_chain import SmallChain
from tests.support import changed_settings, write_extracts
from tillstar.jobs.warehouse import Warehouse
from tillstar.session import open_session


@pytest.fixture(scope="session")
def spark():
    session = open_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset with daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic sample extracts."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Directory of sample extracts large enough for reliable model evaluation."""
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small extracts covering a wide range of data quality issues."""
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), awkward_chain.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty extracts."""
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def chain(spark, tmp_path):
    return SmallChain(spark, tmp_path / "source")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "staging"), str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture(scope="module")
def few_rows(spark):
    """Tune Spark for tiny inputs, where AQE replanning and codegen dominate the runtime."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.shuffle.partitions": "2",
    }
    with changed_settings(spark, overrides):
        yield
