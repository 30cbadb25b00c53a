"""A fastText-style quality classifier using embeddings of hashed words and character n-grams.

Each document is represented by the mean of its feature embeddings, which a softmax layer maps to
class probabilities (Joulin et al., 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.batches import (
    CHUNK_BYTES,
    decode_utf8,
    range_sums,
    iter_text_chunks,
    apply_text_udf,
)
from hydrolake.llm.hashing import Characters, mix64
from hydrolake.llm.labels import binary_labels, join_labels
from hydrolake.sources.storage import materialized

_BUCKET_BITS = 20
_GRAM_LENGTHS = (2, 3, 4)
# Each character n-gram length, word unigrams and word bigrams are weighted equally in the mean.
_FEATURE_KINDS = len(_GRAM_LENGTHS) + 2
_CLASSES = 2
_MIN_EPOCHS = 3
_MIN_STEPS = 6_000

# Sparse bag of features for one text: its distinct hash buckets and their weights in the mean.
_Bag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, plus the weights and biases of the softmax layer."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null is scored as empty text."""
        # Mean pooling and the output layer are both linear, so tasks need one scalar per bucket.
        margins = (
            self.vectors @ (self.output[:, 1] - self.output[:, 0]) / _FEATURE_KINDS
        )
        bias = float(self.bias[1] - self.bias[0])

        def predict_proba(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), bias)
            for buckets, starts, stops in _extract_features(decode_utf8(texts)):
                sums = range_sums(margins.take(buckets), starts, stops)
                logits += sums / np.maximum(stops - starts, 1)
            return pa.array(np.exp(-np.logaddexp(0, -logits)))

        return apply_text_udf(predict_proba, "double", text)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_bytes: int = 32 * 2**20,
    dimensions: int = 8,
    learning_rate: float = 0.2,
    seed: int = 42,
) -> QualityModel:
    """Fit the classifier to `labels` (`doc_id`, `label`) by stochastic gradient descent.

    Trains on a seeded sample of untruncated labelled texts, limited to `max_documents` documents
    and `max_bytes` in total. Labels other than 0 and 1 are ignored, and rows are deduplicated.
    If there are no labels, every text scores 0.5.
    """
    sample = _sample_training_data(
        documents, binary_labels(labels), max_documents, max_bytes, seed
    )
    chunks = iter_text_chunks(sample.to_batches(), CHUNK_BYTES)
    bags = [
        bag
        for chunk in chunks
        for bag in _iter_feature_bags(decode_utf8(chunk["text"]))
    ]
    return _fit_sgd(bags, sample["label"].to_numpy(), dimensions, learning_rate, seed)


def _sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
    seed: int,
) -> pa.Table:
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    matched_labels = labels.join(documents.select("doc_id"), "doc_id", "semi")
    sampled_labels = F.broadcast(
        matched_labels.orderBy(sample_key).limit(max_documents)
    )
    texts = join_labels(documents, sampled_labels).filter(F.length("text") <= max_bytes)
    deduplicated = texts.groupBy(sample_key.alias("draw"), "label").agg(
        F.min("text").alias("text")
    )
    with materialized(deduplicated) as sample:
        sizes = (
            sample.select("draw", F.length("text").alias("bytes"))
            .toArrow()
            .sort_by("draw")
        )
        selected_keys = sizes["draw"].to_numpy()[
            np.cumsum(sizes["bytes"].to_numpy()) <= max_bytes
        ]
        in_budget = (
            F.col("draw") <= int(selected_keys[-1])
            if len(selected_keys)
            else F.lit(False)
        )
        return sample.filter(in_budget).toArrow().sort_by("draw")


def _extract_features(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the hash buckets and per-text start and stop offsets for each feature kind."""
    characters = Characters.of(texts)
    for buckets in characters.gram_buckets(_GRAM_LENGTHS, _BUCKET_BITS):
        yield buckets, characters.starts, characters.stops
    words = characters.words()
    hashes = characters.word_hashes(words)
    starts = words.offsets[:-1]
    stops = words.offsets[1:]
    yield _hashes_to_buckets(hashes), starts, stops
    # Bigrams hash the difference of their word hashes, so repeated-word bigrams share an embedding.
    yield _hashes_to_buckets(mix64(hashes - np.roll(hashes, 1))), np.minimum(
        starts + 1, stops
    ), stops


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BUCKET_BITS)).astype(np.uint32)


def _iter_feature_bags(texts: Sequence[str]) -> Iterator[_Bag]:
    features = list(_extract_features(texts))
    for i in range(len(texts)):
        buckets_by_kind = [
            buckets[starts[i] : stops[i]] for buckets, starts, stops in features
        ]
        sizes = np.array([len(buckets) for buckets in buckets_by_kind])
        weights = np.repeat(1 / (_FEATURE_KINDS * np.maximum(sizes, 1)), sizes)
        unique_buckets, inverse = np.unique(
            np.concatenate(buckets_by_kind), return_inverse=True
        )
        yield unique_buckets, np.bincount(inverse, weights).astype(np.float32)


def _fit_sgd(
    bags: Sequence[_Bag],
    labels: np.ndarray,
    dimensions: int,
    learning_rate: float,
    seed: int,
) -> QualityModel:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**_BUCKET_BITS, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, _CLASSES)).astype(np.float32)
    bias = np.zeros(_CLASSES, np.float32)
    if not bags:
        return QualityModel(embeddings, output, bias)

    epochs = max(_MIN_EPOCHS, _MIN_STEPS // len(bags))
    example_order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example_idx in enumerate(example_order):
        buckets, weights = bags[example_idx]
        bag_vectors = embeddings.take(buckets, axis=0)
        pooled = weights @ bag_vectors
        logits = pooled @ output + bias
        grad = np.exp(logits - np.logaddexp.reduce(logits))
        grad[labels[example_idx]] -= 1
        grad *= learning_rate * (1 - step / len(example_order))
        # Scale the update so the change in the pooled embedding is independent of feature count.
        embeddings[buckets] = bag_vectors - np.outer(
            weights / (weights @ weights), output @ grad
        )
        output -= np.outer(pooled, grad)
        bias -= grad
    return QualityModel(embeddings, output, bias)
