"""Tests for the subword toxicity classifier. The insults and their misspellings are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from graphweft.llm import queries, subword_model, toxicity
from graphweft.llm.subword_model import SubwordBags, SubwordModel, SubwordSettings, fit
from graphweft.llm.tables import read_corpus_table
from graphweft.llm.words import mix64
from tests.llm import brute_force
from tests.llm.corpus import TEXTS_SCHEMA, random_text
from tests.support import assert_rows, rows, table


def test_holdout_recall_and_precision(spark, samples):
    labels = dict(
        rows(
            pq.read_table(
                samples / "sf0.1" / "labels.parquet", columns=["doc_id", "toxic"]
            )
        )
    )
    scored = rows(queries.toxicity_scores(spark, str(samples / "sf0.1")))
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(pair) for pair in ((1, 1), (1, 0), (0, 1))
    )
    assert true_positives / (true_positives + false_negatives) > 0.9
    assert true_positives / (true_positives + false_positives) > 0.95


def test_holdout_labels_do_not_leak_and_edge_case_rows_are_scored(
    spark, corpus_dir, documents, tmp_path
):
    def is_held_out(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 == 0

    labels = pq.read_table(f"{corpus_dir}/labels.parquet")
    flipped = [
        row | {"toxic": int(not row["toxic"])} if is_held_out(row["doc_id"]) else row
        for row in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped, labels.schema), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")

    scored = queries.toxicity_scores(spark, corpus_dir).toArrow()
    assert_rows(queries.toxicity_scores(spark, str(tmp_path)), rows(scored))
    assert_rows(
        scored.select([0, 1]),
        [(doc["doc_id"], is_held_out(doc["doc_id"])) for doc in documents],
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in rows(scored)
    )


def test_filter_matches_scores_and_preserves_columns(spark, corpus_dir, cluttered):
    docs = cluttered("documents")
    model = queries.train_toxicity_with_holdout(spark, corpus_dir)
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    expected = [
        (doc_id, "score")
        for doc_id, score in rows(toxicity.score_toxicity(docs, model))
        if score < 0.5
    ]
    assert_rows(filtered_df.select("doc_id", "score"), expected)


def test_training_sample_respects_row_and_byte_limits(spark, corpus_dir, monkeypatch):
    def fake_fit(texts, labels, settings):
        sizes = [len(text.encode()) for text in texts.to_pylist()]
        return SubwordModel(settings, np.array(sizes), labels, np.zeros(0), np.zeros(0))

    monkeypatch.setattr(toxicity, "fit", fake_fit)
    docs, labels = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    _, sizes, sampled_labels, *_ = vars(
        toxicity.train_toxicity_model(docs, labels, max_rows=40, max_bytes=30_000)
    ).values()
    assert len(sizes) <= 40 and set(sampled_labels) == {0, 1}
    assert sum(sizes) <= 30_000


def test_trains_on_very_long_texts_and_warns_on_missing_class(spark):
    texts = [
        *(f"{random_text(n, 20)} numbskull " * 26_000 for n in range(2)),
        *(random_text(n, 200) for n in range(4)),
    ]
    assert len(texts[0]) > 3 << 20
    docs = table(spark, TEXTS_SCHEMA, enumerate(texts))
    labels = docs.selectExpr("doc_id", "INT(doc_id < 2) AS toxic")
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels))
    assert_rows(scores.selectExpr("doc_id", "INT(score >= 0.5)"), rows(labels))
    with pytest.warns(UserWarning, match="reject nothing"):
        toxicity.train_toxicity_model(docs, labels.where("toxic = 0"))


def test_scores_match_softmax_of_mean_ngram_embeddings(spark, corpus_dir, documents):
    model = queries.train_toxicity_with_holdout(spark, corpus_dir)
    embeddings = dict(zip(model.buckets.tolist(), model.embeddings))

    def compute_expected_score(text):
        padded = [f" {word} " for word in brute_force.words(text.lower())]
        total = 0 * model.weights[:, 0]
        n_grams = 0
        for size in model.settings.ngram_sizes:
            grams = [
                list(map(ord, word[pos : pos + size]))
                for word in padded
                for pos in range(len(word) - size + 1)
            ]
            hashes = np.zeros(len(grams), np.uint64)
            for code_points in np.array(grams, np.uint64).reshape(-1, size).T:
                hashes = mix64(hashes + code_points)
            total = total + sum(
                embeddings.get(gram_hash % model.settings.n_buckets, 0)
                for gram_hash in hashes.tolist()
            )
            n_grams += len(grams)
        logits = total / max(n_grams, 1) @ model.weights + model.bias
        return np.exp(logits[1] - np.logaddexp(*logits))

    texts = ["", "a", "Größe 😀", *(doc["text"] for doc in documents[:100])]
    actual = dict(
        rows(
            toxicity.score_toxicity(table(spark, TEXTS_SCHEMA, enumerate(texts)), model)
        )
    )
    assert max(actual.values()) > 0.5
    assert actual == pytest.approx(
        dict(enumerate(map(compute_expected_score, texts))), rel=1e-4
    )


def test_model_generalizes_to_unseen_misspellings():
    rng = random.Random(0)
    labels = np.arange(300) % 2
    insults = ["numbskull", "blockhead", "dunderpate"]
    texts = [
        " ".join([random_text(n, 60), *rng.choices(insults, k=2 * label)])
        for n, label in enumerate(labels)
    ]
    model = fit(pa.array(texts), labels, SubwordSettings())
    suffixes = ["", "weather report", "numbskul BLOCKHEADS!", "dunderpat3 nummbskull"]
    scores = model.probabilities(
        pa.array([f"{random_text(999, 40)} {suffix}" for suffix in suffixes]),
        model.bucket_margins(),
    )
    assert list(scores >= 0.5) == [False, False, True, True]


def test_subword_bags_count_character_ngrams_per_word():
    settings = SubwordSettings(ngram_sizes=(3, 4))
    bags = SubwordBags(
        pa.array(["Größe a größe", "", "😀", "x" * 99_999, "ab"]), settings
    )
    assert list(bags.totals(np.ones(settings.n_buckets))) == [
        2 * (5 + 4) + 1,
        0,
        1,
        99_999 + 99_998,
        3,
    ]
    assert list(bags.sizes) == [19, 1, 1, 199_997, 3]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = [rng.normal(size=shape) for shape in ((5, 3), (3, 2), (2,))]
    features = rng.random((4, 5))
    labels = np.array([0, 1, 1, 0])

    def compute_loss():
        logits = features @ parameters[0] @ parameters[1] + parameters[2]
        return np.mean(
            np.logaddexp.reduce(logits, axis=1) - logits[np.arange(4), labels]
        )

    gradients = subword_model._compute_gradients(
        *parameters, *np.nonzero(features), features.ravel(), labels
    )
    for values, gradient in zip(parameters, gradients):
        for index in np.ndindex(values.shape):
            baseline_loss = compute_loss()
            values[index] += 1e-7
            assert abs((compute_loss() - baseline_loss) / 1e-7 - gradient[index]) < 1e-4


def test_degenerate_training_data_predicts_non_toxic():
    for texts, labels in ((["one", "two"], [1, 1]), (["", " ", ""], [0, 1, 0])):
        model = fit(pa.array(texts), np.array(labels), SubwordSettings())
        assert model.probabilities(pa.array(["one"]), model.bucket_margins()) < 0.5
