"""A text classifier that averages subword embeddings and feeds them to a linear softmax layer.

See Joulin et al., "Bag of tricks for efficient text classification" (2017). Each word is a bag of
character n-grams, so an out-of-vocabulary spelling still shares most of its vectors with one seen
in training. The embeddings and softmax layer are trained jointly by gradient descent.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from graphweft.llm.words import (
    WordArray,
    enumerate_groups,
    counts_to_offsets,
    find_run_starts,
    mix64,
    split_batches,
)

_N_CLASSES = 2
# Number of characters split into n-grams per chunk, which bounds memory usage on long texts.
_CHUNK_SIZE = 1 << 15
# Adam decay rates for the gradient's first and second moments (beta1, beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class SubwordSettings:
    """Model and training hyperparameters.

    A subword gets an embedding only if it is at least `min_ratio` times as frequent in class 1 as in
    class 0, with a G statistic of at least `min_evidence`; counts are capped at `max_uses` per text. Other
    subwords stay zero, so a word seen by chance in a few texts can't dominate predictions on short ones.
    The top `max_subwords` by G statistic are kept; if too few reach `min_evidence`, the top `min_subwords`.
    """

    ngram_sizes: tuple[int, ...] = (3, 4, 5, 6)
    n_buckets: int = 1 << 22
    dimensions: int = 16
    min_ratio: float = 3.0
    min_evidence: float = 20.0
    max_uses: int = 3
    min_subwords: int = 64
    max_subwords: int = 50_000
    n_steps: int = 200
    learning_rate: float = 0.3
    seed: int = 0


class SubwordBags:
    """Bags of character n-grams for a batch of texts, computed once per distinct word."""

    def __init__(self, texts: pa.Array, settings: SubwordSettings):
        words = WordArray(pc.utf8_lower(texts))
        vocab, self.word = words.vocabulary()
        self.n_texts = len(texts)
        self.n_distinct = len(vocab)
        self.text = np.repeat(np.arange(len(texts)), words.counts)
        self._settings = settings
        # Surrounding spaces act as word boundary markers.
        vocab_bytes = b" " + b"".join(vocab.to_numpy(zero_copy_only=False))
        self._letters = np.frombuffer(vocab_bytes.decode().encode("utf-32-le"), "<u4")
        lengths = np.diff(np.flatnonzero(self._letters == ord(" "))) + 1
        n_subwords = sum(
            np.maximum(lengths - size + 1, 0) for size in settings.ngram_sizes
        )
        self.sizes = np.maximum(self._by_text(n_subwords), 1)

    def totals(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum `bucket_values` over the subwords of each text."""
        per_word = np.zeros(self.n_distinct)
        for word_id, bucket in self._subwords():
            sums = np.bincount(word_id - word_id[0], bucket_values[bucket])
            per_word[word_id[0] : word_id[-1] + 1] += sums
        return self._by_text(per_word)

    def counts(
        self, bucket_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse (text index, bucket, count) entries for the buckets selected by `bucket_mask`."""
        word_keys = [
            (word_id * len(bucket_mask) + bucket)[bucket_mask[bucket]]
            for word_id, bucket in self._subwords()
        ]
        word_id, bucket = np.divmod(
            np.sort(np.concatenate([np.zeros(0, np.int64), *word_keys])),
            len(bucket_mask),
        )
        per_word = np.bincount(word_id, minlength=self.n_distinct)
        token, position = enumerate_groups(per_word[self.word])
        entries = np.sort(
            self.text[token] * len(bucket_mask)
            + bucket[counts_to_offsets(per_word)[self.word][token] + position]
        )
        starts = find_run_starts(entries)
        return *np.divmod(entries[starts], len(bucket_mask)), np.diff(
            starts, append=len(entries)
        )

    def _by_text(self, per_word: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, per_word[self.word], self.n_texts)

    def _subwords(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield non-empty chunks of (word id, bucket) entries, each sorted by word id."""
        sizes, word_offset = self._settings.ngram_sizes, 0
        for start in range(0, len(self._letters), _CHUNK_SIZE):
            chars = self._letters[start : start + _CHUNK_SIZE + max(sizes) - 1].astype(
                np.uint64
            )
            word_ids = word_offset + np.cumsum(chars == ord(" ")) - 1
            word_offset = word_ids[:_CHUNK_SIZE][-1] + 1
            hashes = mix64(chars)
            for size in range(2, max(sizes) + 1):
                hashes = mix64(hashes[:-1] + chars[size - 1 :])
                valid_idx = np.flatnonzero(
                    (word_ids[: len(hashes)] == word_ids[size - 2 : -1])[:_CHUNK_SIZE]
                )
                if size in sizes and len(valid_idx):
                    yield word_ids[valid_idx], (
                        hashes[valid_idx] % self._settings.n_buckets
                    ).astype(np.int64)


@dataclass(frozen=True)
class SubwordModel:
    """The `embeddings` of the subwords in `buckets`, and the softmax layer applied to their mean."""

    settings: SubwordSettings
    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def bucket_margins(self) -> np.ndarray:
        """Return each bucket's contribution to the logit margin (class 1 minus class 0)."""
        margins = np.zeros(self.settings.n_buckets, np.float32)
        margins[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return margins

    def probabilities(self, texts: pa.Array, margins: np.ndarray) -> np.ndarray:
        """Return each text's probability of class 1, given the model's `bucket_margins`.

        The layer is linear, so applying it before averaging gives the same logits with less work.
        """
        bags = SubwordBags(texts, self.settings)
        margin = bags.totals(margins) / bags.sizes + self.bias[1] - self.bias[0]
        return np.exp(-np.logaddexp(0, -margin))


def fit(texts: pa.Array, labels: np.ndarray, settings: SubwordSettings) -> SubwordModel:
    """Train a binary classifier on texts labelled 0 or 1.

    If either class is missing, training is skipped and the returned model always predicts class 0.
    """
    rng = np.random.default_rng(settings.seed)
    weights = rng.normal(0, 1, (settings.dimensions, _N_CLASSES))
    if len(set(labels)) < _N_CLASSES:
        empty_embeddings = np.zeros((0, settings.dimensions))
        return SubwordModel(
            settings,
            np.zeros(0, np.int64),
            empty_embeddings,
            weights,
            np.array([1.0, -1.0]),
        )

    chunks = [
        batch["text"]
        for batch in split_batches([pa.record_batch({"text": texts})], "text")
    ]
    buckets, log_ratios = _select_discriminative_buckets(chunks, labels, settings)
    text_idx, embedding_idx, term_freq = _build_bag_entries(chunks, buckets, settings)
    # Subword term frequencies are tiny. Scale the features to compensate, weighting them so that
    # the embeddings of the most discriminative subwords are learned fastest.
    scales = log_ratios**2
    scales *= len(texts) / max(term_freq @ scales[embedding_idx], 1e-9) / 10
    term_freq *= scales[embedding_idx]
    parameters = [
        np.zeros((len(buckets), settings.dimensions)),
        weights,
        np.zeros(_N_CLASSES),
    ]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, settings.n_steps + 1):
        gradients = _compute_gradients(
            *parameters, text_idx, embedding_idx, term_freq, labels
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            # A single step size per layer lets subwords with strong evidence grow faster than the rest.
            second_moment += (1 - _SQUARE_DECAY) * (
                np.max(gradient**2, initial=0) - second_moment
            )
            denom = np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-12
            param -= (
                settings.learning_rate * first_moment / (1 - _MEAN_DECAY**step) / denom
            )
    embeddings, weights, bias = parameters
    return SubwordModel(settings, buckets, embeddings * scales[:, None], weights, bias)


def _compute_gradients(
    embeddings: np.ndarray,
    weights: np.ndarray,
    bias: np.ndarray,
    text_idx: np.ndarray,
    embedding_idx: np.ndarray,
    term_freq: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean cross-entropy gradients for sparse (`text_idx`, `embedding_idx`, `term_freq`) features."""
    projected = (embeddings @ weights).T
    logits = (
        np.stack(
            [
                np.bincount(text_idx, term_freq * scores[embedding_idx], len(labels))
                for scores in projected
            ],
            1,
        )
        + bias
    )
    grad_logits = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
    grad_logits[np.arange(len(labels)), labels] -= 1
    grad_logits /= len(labels)
    grad_projected = np.stack(
        [
            np.bincount(embedding_idx, term_freq * grad[text_idx], len(embeddings))
            for grad in grad_logits.T
        ],
        1,
    )
    return (
        grad_projected @ weights.T,
        embeddings.T @ grad_projected,
        grad_logits.sum(axis=0),
    )


def _select_discriminative_buckets(
    chunks: list[pa.Array], labels: np.ndarray, settings: SubwordSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets that are overrepresented in class 1, and their log frequency ratios."""
    all_buckets = np.ones(settings.n_buckets, bool)
    class_counts = np.zeros((_N_CLASSES, settings.n_buckets), np.int32)
    for chunk, offset in zip(
        chunks, counts_to_offsets([len(chunk) for chunk in chunks])
    ):
        text_idx, bucket, count = SubwordBags(chunk, settings).counts(all_buckets)
        capped_count = np.minimum(count, settings.max_uses).astype(np.int32)
        np.add.at(
            class_counts.reshape(-1),
            labels[text_idx + offset] * settings.n_buckets + bucket,
            capped_count,
        )
    priors = (class_counts.sum(axis=1) + 1) / (class_counts.sum() + _N_CLASSES)
    candidates = np.flatnonzero(class_counts[1])
    candidates = candidates[
        class_counts[1, candidates] / priors[1]
        >= settings.min_ratio * class_counts[0, candidates] / priors[0]
    ]
    observed = class_counts[:, candidates]
    expected = np.outer(priors, observed.sum(axis=0))
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    n_selected = np.clip(
        (g_statistic >= settings.min_evidence).sum(),
        settings.min_subwords,
        settings.max_subwords,
    )
    selected = np.sort(candidates[np.argsort(-g_statistic, kind="stable")[:n_selected]])
    rates = class_counts[:, selected] / priors[:, None] + 1
    return selected, np.log(rates[1] / rates[0])


def _build_bag_entries(
    chunks: list[pa.Array], buckets: np.ndarray, settings: SubwordSettings
) -> tuple[np.ndarray, ...]:
    """Return the bags as sparse (text index, index into `buckets`, term frequency) entries."""
    bucket_mask = np.zeros(settings.n_buckets, bool)
    bucket_mask[buckets] = True
    entries = []
    for chunk, offset in zip(
        chunks, counts_to_offsets([len(chunk) for chunk in chunks])
    ):
        bags = SubwordBags(chunk, settings)
        text_idx, bucket, count = bags.counts(bucket_mask)
        entries.append(
            (
                text_idx + offset,
                np.searchsorted(buckets, bucket),
                count / bags.sizes[text_idx],
            )
        )
    return tuple(np.concatenate(column) for column in zip(*entries))
