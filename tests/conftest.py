"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from backhaul.session import build_session
from tests.tables import (
    to_arrow_table,
    make_edge_case_tables,
    append_input_tables,
    split_at_random,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Jobs must not rely on the recommended settings; this time zone also has a DST gap.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory with one year of realistic sample data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(sample_dir) -> str:
    """Return the directory with ten times as much data as ``sample_dir``."""
    return str(Path(sample_dir).with_name("sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small edge-case tables (nulls, ties, duplicates, unusual text) as two files each."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for batch in split_at_random(make_edge_case_tables(seed=1), parts=2):
        append_input_tables(data_dir, batch)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return append_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def table(spark):
    """Return a factory that builds the DataFrame for an input table from tuples."""

    def build(name, rows):
        arrow_table = to_arrow_table(name, rows)
        schema = from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
        return spark.createDataFrame(arrow_table, schema)

    return build


@pytest.fixture
def out(tmp_path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")
