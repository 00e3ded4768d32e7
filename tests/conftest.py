import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from seriesflow.schemas import TABLE_SCHEMAS
from seriesflow.session import create_local_session
from seriesflow.sources.tables import read_table, table_path
from tests import made_up
from tests.support import LARGE_DATA_CONF, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = create_local_session()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, at a scale factor where stations have over 720 readings."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def scattered_dir(spark, awkward_dir, tmp_path_factory) -> str:
    """Repartition each edge-case table into three files, distributing rows and duplicates arbitrarily."""
    folder = tmp_path_factory.mktemp("scattered")
    for name in TABLE_SCHEMAS:
        read_table(spark, awkward_dir, name).repartition(3).write.parquet(
            table_path(folder, name)
        )
    return str(folder)
