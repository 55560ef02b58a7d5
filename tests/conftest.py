import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from hazegraph.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.inputs import arrow_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session with a time zone far from UTC to expose time zone dependencies."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("hazegraph tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[list, str], DataFrame]:
    """Return a factory that builds a DataFrame from tuples or dictionaries and a schema."""
    return lambda rows, schema: spark.createDataFrame(arrow_table(rows, schema))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
