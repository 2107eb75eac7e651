"""Toxicity scoring with a subword classifier trained on a bounded sample and applied to every text."""

import io
import warnings
from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64
from pyspark.sql.types import StructType

from graphweft.llm.subword_model import SubwordModel, SubwordSettings, fit
from graphweft.llm.words import split_batches
from graphweft.plans.frames import union_all
from graphweft.plans.scratch import materialize, temporary_tables

THRESHOLD = 0.5
_TEXT_EXPR = "make_valid_utf8(coalesce(text, '')) AS text"


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 24 << 20,
    settings: SubwordSettings = SubwordSettings(),
) -> SubwordModel:
    """Train the classifier on the documents labelled 0 or 1 by the (doc_id, toxic) rows in `labels`.

    The seeded sample has at most `max_rows` distinct, untruncated texts, at most half that number per
    label, and at most `max_bytes` in total; a text is skipped only if it exceeds the remaining budget.
    Other label values, including null, and labels with no matching document are ignored. A document with
    both labels counts for each. If the sample lacks a class, warns and returns a model that rejects nothing.
    """
    shuffle_key = xxhash64("doc_id", lit(settings.seed))
    distinct_labels = (
        labels.where("doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
    )
    sampled_labels = union_all(
        *(
            distinct_labels.where(f"toxic = {label}")
            .orderBy(shuffle_key, "doc_id")
            .limit(max_rows // 2)
            for label in (0, 1)
        )
    )
    with temporary_tables(docs.sparkSession):
        labelled = docs.selectExpr("doc_id", _TEXT_EXPR).join(
            broadcast(sampled_labels), "doc_id"
        )
        with_sizes = labelled.selectExpr(
            "text",
            "toxic",
            "octet_length(text) AS size",
            "xxhash64(text, toxic) AS lot",
        )
        candidates = materialize(with_sizes.distinct())
        labels_by_hash, remaining_bytes = {}, max_bytes
        for row_hash, size, label in (
            candidates.select("lot", "size", "toxic")
            .orderBy("lot")
            .limit(max_rows)
            .collect()
        ):
            if size <= remaining_bytes:
                labels_by_hash[row_hash], remaining_bytes = (
                    label,
                    remaining_bytes - size,
                )
        if set(labels_by_hash.values()) != {0, 1}:
            warnings.warn(
                "The sample lacks toxic or clean texts, so the model will reject nothing.",
                stacklevel=2,
            )
            return fit(pa.array([], pa.string()), np.zeros(0, np.int64), settings)
        sample = candidates.where(
            f"lot IN ({', '.join(f'{row_hash}L' for row_hash in labels_by_hash)})"
        ).repartition(1)
        parameter_rows = sample.mapInArrow(
            partial(_fit_sample, settings), "parameter BINARY"
        ).collect()
    return SubwordModel(
        settings, *(np.load(io.BytesIO(serialized)) for (serialized,) in parameter_rows)
    )


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return (doc_id, score) per row, where `score` is the toxicity probability based only on its text.

    A null or empty text gets the same score as a text with no known subwords. Each text is scored in
    full, regardless of length, and must fit in a single task's memory.
    """
    return _with_scores(docs.selectExpr("doc_id", _TEXT_EXPR), model)


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below `threshold`, preserving all columns. Does not shuffle."""
    scored = _with_scores(docs.selectExpr("struct(*) AS document", _TEXT_EXPR), model)
    return scored.where(col("score") < threshold).select("document.*")


def _fit_sample(
    settings: SubwordSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on the single-partition sample and yield the model's serialized arrays in field order."""
    rows = sorted(
        (row for batch in batches for row in batch.to_pylist()), key=itemgetter("lot")
    )
    texts, labels = ([row[name] for row in rows] for name in ("text", "toxic"))
    model = fit(pa.array(texts, pa.string()), np.array(labels, np.int64), settings)
    for values in (model.buckets, model.embeddings, model.weights, model.bias):
        np.save(buffer := io.BytesIO(), values)
        yield pa.record_batch({"parameter": [buffer.getvalue()]})


def _with_scores(df: DataFrame, model: SubwordModel) -> DataFrame:
    schema = StructType(list(df.drop("text").schema)).add("score", "double")
    return df.mapInArrow(partial(_score_batches, model), schema)


def _score_batches(
    model: SubwordModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    margins = model.bucket_margins()
    for batch in split_batches(batches, "text"):
        scores = pa.array(model.probabilities(batch["text"], margins))
        yield batch.drop_columns("text").append_column("score", scores)
