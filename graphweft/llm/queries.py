"""Queries that run each operator with its production settings on the corpus tables in a directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from graphweft.functions.sql_text import ascii_lower, quoted
from graphweft.llm import (
    bpe,
    exact_dedup,
    html_extraction,
    mixing,
    quality,
    simhash,
    toxicity,
    warc,
)
from graphweft.llm.line_dedup import drop_common_lines
from graphweft.llm.substring_dedup import remove_duplicate_substrings
from graphweft.llm.subword_model import SubwordModel
from graphweft.llm.tables import read_corpus_table
from graphweft.llm.url_filter import filter_urls
from graphweft.plans.scratch import new_scratch_path

# Each rule is a (verdict, host, path) tuple.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
_HOLDOUT_CONDITION = "coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, true)"


def archived_pages(
    spark: SparkSession, data_dir: str, archive_path: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated WARC files, read them back, and return each record's metadata."""
    path = archive_path or new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), path, min_bytes=0)
    records = warc.resolve_revisits(warc.read_records(spark, path))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 35
) -> DataFrame:
    """Return each document's count of words in duplicate substrings and a digest of the remaining text."""
    cleaned = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), window
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL; unmatched pages are allowed."""
    rules_df = spark.sql(f"VALUES {', '.join(f'({quoted(*rule)})' for rule in rules)}")
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"),
        rules_df.toDF("verdict", "host", "path"),
    )


def train_toxicity_with_holdout(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Train the toxicity model on the labelled documents, holding out a fifth of the ids for testing."""
    labels = read_corpus_table(spark, data_dir, "labels").where(
        f"NOT {_HOLDOUT_CONDITION}"
    )
    return toxicity.train_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those in the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs, train_toxicity_with_holdout(spark, data_dir)
    ).selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {toxicity.THRESHOLD}) AS predicted",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing site boilerplate."""
    return html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Return each document's quality metrics, failure bitmask, and base and standard policy results."""
    metrics = quality.build_quality_metrics(
        read_corpus_table(spark, data_dir, "documents"), ledger_path
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.apply_policy(metrics, quality.STANDARD_POLICY).selectExpr(
        "doc_id",
        *metric_columns,
        f"NOT {quality.BASE_POLICY.keeps()} AS base_failed",
        "kept",
        "failure_bits",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and rule, count the documents and words removed by that rule alone."""
    return quality.compute_rule_ablations(
        quality.build_quality_metrics(read_corpus_table(spark, data_dir, "documents"))
    )


def tokenize_with_digests(
    docs: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    encoded = bpe.encode_documents(
        docs, bpe.load_vocabulary(vocabulary_path), round_trip=True
    )
    digests = [
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    ]
    return encoded.selectExpr("doc_id", "n_tokens", *digests, "token_ids")


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count and both digests."""
    return tokenize_with_digests(
        read_corpus_table(spark, data_dir, "documents"), vocabulary_path
    ).drop("token_ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def run_streaming_dedup(docs: DataFrame) -> exact_dedup.ExactDeduplicator:
    """Stream documents through a new deduplicator in three batches, each checked against earlier batches."""
    return exact_dedup.deduplicate(docs, n_batches=3)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the id kept from its group of exact duplicates, ignoring whitespace."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    dedup_results = run_streaming_dedup(docs).verdicts()
    return dedup_results.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        f"{ascii_lower('hex(digest)')} AS text_sha256",
    )


def plan_training_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling 3, 1, 2 and at most two epochs."""
    return mixing.plan_mix(docs, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix samples from each document, with its source's size and target."""
    plan = plan_training_mix(read_corpus_table(spark, data_dir, "documents"))
    return plan.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_shard"
    )


def common_lines(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Return each document's count of lines found in ten or more documents and a digest of the remaining lines."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cleaned = drop_common_lines(docs, min_docs=10, min_chars=1, path=index_path)
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )
