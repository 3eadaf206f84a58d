import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from mensario.session import get_session
from tests.support.odd_tables import TINY_CHUNKS, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return get_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # With inputs this small, the JVM's optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )


@pytest.fixture
def configure(spark):
    """Set session options for one test."""
    previous_options = []

    def set_option(name, value):
        previous_options.append((name, spark.conf.get(name, None)))
        spark.conf.set(name, value)

    yield set_option
    for name, value in reversed(previous_options):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def saved_frames(monkeypatch):
    """Capture every DataFrame written as Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        written_dfs.append(writer._df)
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_dfs


@pytest.fixture
def tiny_chunks(configure):
    for option in TINY_CHUNKS.items():
        configure(*option)


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample", "odd"])
def tables_folder(request):
    """Parametrize over the sample tables and, with tiny chunk sizes, the edge-case tables."""
    if request.param == "odd":
        request.getfixturevalue("tiny_chunks")
    return request.getfixturevalue(f"{request.param}_tables")
