"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from graphweft.plans.scratch import release_scratch
from graphweft.session import local_session
from tests import odd_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "3g",
        # Fail any query that contains an accidental Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
        # Use a large, non-whole-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = local_session(cores=4, settings=spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    release_scratch(session)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest sample tables with edge-case rows appended and return their directory."""
    output_dir = tmp_path_factory.mktemp("tables")
    for name, make_rows in odd_rows.TABLES.items():
        sample = pq.read_table(samples / "sf0.001" / f"{name}.parquet")
        edge_case_rows = [
            dict(zip(sample.column_names, row, strict=True)) for row in make_rows()
        ]
        combined = pa.concat_tables(
            [sample, pa.Table.from_pylist(edge_case_rows, sample.schema)]
        )
        pq.write_table(combined, output_dir / f"{name}.parquet")
    return str(output_dir)
