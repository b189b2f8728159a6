import pytest

from chartloom.runtime.session import build_session
from tests import odd_rows
from tests.support import data_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("chartloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the directory of the shared test tables at a small scale factor."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """Write a few edge-case rows for every table and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request) -> str:
    """Parametrize a test over both ``tables`` and ``odd_tables``."""
    return request.getfixturevalue(request.param)
