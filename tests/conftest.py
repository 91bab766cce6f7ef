import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from celltally.storage.database import Database
from celltally.storage.jdbc_database import JdbcDatabase
from celltally.storage.parquet_database import ParquetDatabase
from celltally.storage.warehouse import Warehouse
from tests.support.odd_snapshot import write_edge_case_snapshot
from tests.support.session import shared_session
from tests.support.streams import FileStreamSource


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    return shared_session()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample snapshots sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    snapshot_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_snapshot(snapshot_dir)
    return str(snapshot_dir)


@pytest.fixture
def derby_url() -> str:
    """Return the JDBC URL of a new in-memory database in the Spark session's JVM.

    Derby ships with Spark and needs no server.
    """
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(params=["parquet", "jdbc"])
def database(request, spark: SparkSession, tmp_path: Path, derby_url: str) -> Database:
    if request.param == "jdbc":
        return JdbcDatabase(spark, derby_url, connections=2)
    return ParquetDatabase(spark, str(tmp_path / "tables"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path, database: Database) -> Warehouse:
    tmp_warehouse = Warehouse.at(spark, str(tmp_path / "root"), database)
    tmp_warehouse.create_tables()
    return tmp_warehouse


@pytest.fixture
def topic(tmp_path: Path) -> FileStreamSource:
    return FileStreamSource(tmp_path / "topic")


@pytest.fixture
def folder(tmp_path: Path) -> str:
    return str(tmp_path / "job")
