"""Pipeline that turns raw documents into training tokens: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the
last preserve the input schema, including extra columns, and never modify the text. Null text is treated
as empty, null ids and sources are treated as ordinary values, and empty input yields empty output.
Documents are processed whole regardless of length, so each must fit in a single task.

    spark-submit --py-files graphweft.zip corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from graphweft.llm import mixing, queries, simhash, toxicity
from graphweft.llm.memory import release_unused_memory
from graphweft.llm.tables import read_corpus_table
from graphweft.plans.scratch import release_scratch, new_scratch_path, temporary_tables
from graphweft.session import get_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_release(stage: Stage) -> Stage:
    """Wrap a stage so that it first frees the driver memory left over from hundreds of earlier query plans."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_unused_memory(spark)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_memory_release
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in `sf_dir`.

    Rows are scored independently, so duplicates are all kept or all dropped. A score of exactly 0.5 is dropped.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_with_holdout(spark, sf_dir))


@_with_memory_release
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return queries.run_streaming_dedup(docs).survivors()


@_with_memory_release
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the row with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


@_with_memory_release
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents, preserving their ids, so that each source meets its target.

    Duplicate rows count separately. When two sources have equal quotients, the block goes to the earlier one.
    """
    return mixing.apply_mix(docs, queries.plan_training_mix(docs))


@_with_memory_release
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids) for every row, including duplicates."""
    return queries.tokenize_with_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result as Parquet to the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with temporary_tables(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn documents into training tokens.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    spark = get_session("corpus-pipeline")
    try:
        run(spark, args.tables).write.parquet(args.output)
    finally:
        release_scratch(spark)


if __name__ == "__main__":
    main()
