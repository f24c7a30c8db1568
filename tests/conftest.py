import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from indexledger.registry import discover_queries
from indexledger.session import build_session
from indexledger.sources.published_table import PublishedTable
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # The tests repeatedly run hundreds of query plans on very small inputs.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.buffer.pageSize": "1m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the data directory with realistic sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with small tables of edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def answer(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Return a helper that writes the given rows as tables and runs a named query on them."""

    def run(
        name: str, snapshot_rows: list[dict] | None = None, **tables: list[dict]
    ) -> DataFrame:
        data_dir = write_tables(tmp_path, snapshot_rows=snapshot_rows or [], **tables)
        return discover_queries()[name](spark, data_dir)

    return run


@pytest.fixture
def table_name() -> str:
    return f"refined_{uuid.uuid4().hex}"


@pytest.fixture
def table(spark: SparkSession, table_name: str, tmp_path: Path) -> PublishedTable:
    """Return a date-partitioned refined table that has not been created yet."""
    return PublishedTable(spark, table_name, str(tmp_path / "refined"))
