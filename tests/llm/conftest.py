"""Fixtures for the sample corpus, extended with edge-case rows."""

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from graphweft.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.corpus import (
    CLASHING_NAMES,
    edge_case_documents,
    edge_case_pages,
    edge_case_turns,
)


@pytest.fixture(scope="session")
def corpus_dir(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    edge_case_labels = [
        (None, 1, 1),
        (10**12, None, None),
        (-5, 1, 0),
        (-5, 1, 0),
        (10**15, 0, 1),
    ]
    tables = {
        "documents": edge_case_documents(),
        "pages": edge_case_pages(),
        "labels": edge_case_labels,
        "conversations": edge_case_turns(),
    }
    for name, edge_case_rows in tables.items():
        sample = pq.read_table(samples / "sf0.01" / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(sample.column_names, row)) for row in edge_case_rows],
            sample.schema,
        )
        (output_dir / f"{name}.parquet").mkdir()
        for part_index, part in enumerate((sample, edge_cases)):
            pq.write_table(
                part, output_dir / f"{name}.parquet" / f"part-{part_index}.parquet"
            )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        pq.write_table(
            pq.read_table(samples / "sf0.001" / f"{name}.parquet")[:0],
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def documents(corpus_dir: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def pages(corpus_dir: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()


@pytest.fixture(scope="session")
def cluttered(spark: SparkSession, corpus_dir: str) -> Callable[[str], DataFrame]:
    """Return a corpus table reader that adds columns whose names collide with the operators' own columns."""
    extra_columns = {name: lit(name) for name in CLASHING_NAMES}
    return lambda name: read_corpus_table(spark, corpus_dir, name).withColumns(
        extra_columns
    )
