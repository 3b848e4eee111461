"""Shared fixtures.

Set TEST_DATA_DIR to the directory containing the sample tables. TEST_SCALES is an optional
comma-separated list of its subdirectories to use. It defaults to ``sf0.01``, plus ``odd`` if present.
"""

import os
from pathlib import Path

import duckdb
import pytest

from lakeprep.session import get_session
from lakeprep.sources.datasets import SCHEMAS
from lakeprep.sources.folders import Folder
from lakeprep.tables.warehouse import Warehouse
from tests.helpers import create_df, write_files


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        root = Path(os.environ["TEST_DATA_DIR"])
        default_scales = "sf0.01,odd" if (root / "odd").is_dir() else "sf0.01"
        scales = os.environ.get("TEST_SCALES", default_scales).split(",")
        metafunc.parametrize(
            "data_dir", [str(root / scale) for scale in scales], ids=scales
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving to expose time zone dependencies."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Denver",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = get_session("lakeprep-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_tasks(spark):
    """Disable auto broadcast joins and partition coalescing so small inputs behave like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def duck(data_dir):
    """Provide a function that runs DuckDB SQL over the sample tables and returns an Arrow table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    yield lambda sql: connection.sql(sql).to_arrow_table()
    connection.close()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house [1]"))


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that writes ``{relative_path: content}`` to a landing folder and returns the folder."""
    root = tmp_path / "landing area [1]"
    root.mkdir()

    def add_files(files, **options):
        write_files(root, files)
        return Folder(spark, str(root), **options)

    return add_files


@pytest.fixture
def datasets(spark, tmp_path):
    """Provide a function that writes small source tables, passed as ``name=rows``, and returns their directory."""

    def write_tables(**tables):
        for name, rows in tables.items():
            create_df(spark, rows, SCHEMAS[name]).write.parquet(
                str(tmp_path / f"data/{name}.parquet")
            )
        return str(tmp_path / "data")

    return write_tables
