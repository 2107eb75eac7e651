"""Tests for reading corpus tables."""

import pyarrow.parquet as pq

from graphweft.llm.tables import read_corpus_table
from tests.support import rows


def test_single_row_group_is_repartitioned_to_default_parallelism(spark, samples):
    docs = read_corpus_table(spark, str(samples / "sf0.1"), "documents")
    doc_ids, partition_ids = zip(
        *rows(docs.selectExpr("doc_id", "spark_partition_id()"))
    )
    assert sorted(doc_ids) == sorted(
        pq.read_table(samples / "sf0.1" / "documents.parquet")["doc_id"].to_pylist()
    )
    assert len(set(partition_ids)) == spark.sparkContext.defaultParallelism


def test_multi_file_table_is_not_shuffled(spark, corpus_dir, capsys):
    read_corpus_table(spark, corpus_dir, "documents").explain()
    assert "Exchange" not in capsys.readouterr().out
