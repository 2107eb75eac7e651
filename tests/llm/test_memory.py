"""Tests for releasing memory between jobs."""

from graphweft.llm import memory
from graphweft.plans.scratch import materialize


def test_release_preserves_referenced_dataframes(spark):
    materialized_df = materialize(spark.range(5))
    memory.release_unused_memory(spark)
    assert materialized_df.count() == 5


def test_runs_jvm_diagnostic_command(spark):
    assert "JDK" in memory._run_diagnostic_command(spark, "vmVersion")
