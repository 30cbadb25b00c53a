"""Two interpolated Kneser-Ney bigram models, one per class, that back off to shared counts.

With highly imbalanced corpora, sampling noise on every token masks the few informative ones. The
vocabulary is therefore limited to tokens whose usage differs significantly between classes. All
others, especially rare ones, map to one shared token, within which both models agree.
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
    offsets_to_parent_indices,
    run_offsets,
    split_ranges,
    iter_text_chunks,
)
from hydrolake.llm.hashing import Characters, WordSpans
from hydrolake.sources.storage import materialized

DISCOUNT = 0.75
# Longer words are split into tokens of this many letters so that inflected forms share a stem.
TOKEN_LETTERS = 5
SHARED_TOKEN = 0

# Minimum relative frequency in a class for a token or bigram to be counted separately. This caps
# the model at two million tokens and two million bigrams, regardless of corpus size.
_MIN_SHARE = 1e-6
# G-test critical value for a false positive rate of one token in ten thousand.
_MIN_EVIDENCE = 15.0
_MIN_RATE_RATIO = 4.0
_CLASSES = (0, 1)
_TOKEN_BITS = 31
_TOKEN_MASK = 2**_TOKEN_BITS - 1


def token_pairs(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct bigrams as packed integers, along with their text indices.

    Repeated phrases count once per text. A text's first token has the shared token as its context.
    """
    characters = Characters.letters_of(texts)
    words = characters.words()
    starts, stops, word_offsets = split_ranges(words.starts, words.stops, TOKEN_LETTERS)
    offsets = word_offsets[words.offsets]
    hashes = characters.word_hashes(WordSpans(starts, stops, offsets))
    tokens = (hashes >> (64 - _TOKEN_BITS)).astype(np.int64)
    tokens[
        word_offsets[:-1]
    ] ^= 1  # Distinguish word-initial tokens from mid-word tokens.
    contexts = np.roll(tokens, 1)
    contexts[offsets[offsets < len(tokens)]] = SHARED_TOKEN
    pairs = contexts << _TOKEN_BITS | tokens
    for start, stop in zip(offsets[:-1], offsets[1:]):
        pairs[start:stop].sort()
    text_idx = offsets_to_parent_indices(offsets)
    unique_idx = run_offsets(text_idx, pairs)[:-1]
    return pairs[unique_idx], text_idx[unique_idx]


@dataclass(frozen=True)
class ClassModels:
    """Raw counts for both models. Each count array has one row per class.

    `tokens` and `pairs` are sorted, and the shared token comes first. `continuations` counts the
    distinct tokens that precede a token, and `context_totals` the bigrams that begin with it.
    """

    tokens: np.ndarray
    continuations: np.ndarray
    context_totals: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray

    def smoothed(self) -> "SmoothedModels":
        """Apply absolute discounting and redistribute the mass to the next lower order."""
        pooled = self.continuations.sum(axis=0) + 1.0
        discounted = np.maximum(self.continuations - DISCOUNT, 0)
        totals = self.continuations.sum(axis=1, keepdims=True) + 1.0
        backoff_mass = totals - discounted.sum(axis=1, keepdims=True)
        unigrams = (discounted + backoff_mass * pooled / pooled.sum()) / totals

        contexts = np.searchsorted(self.tokens, self.pairs >> _TOKEN_BITS)
        direct = np.maximum(self.pair_counts - DISCOUNT, 0) / (
            self.context_totals[:, contexts] + 1
        )
        backoffs = 1 - np.array(
            [np.bincount(contexts, row, len(self.tokens)) for row in direct]
        )
        return SmoothedModels(self.tokens, unigrams, backoffs, self.pairs, direct)


@dataclass(frozen=True)
class SmoothedModels:
    """P(token | context) = direct[pair] + backoffs[context] * unigrams[token], for each class."""

    tokens: np.ndarray
    unigrams: np.ndarray
    backoffs: np.ndarray
    pairs: np.ndarray
    direct: np.ndarray

    def probabilities(self, pairs: np.ndarray) -> np.ndarray:
        """Return P(token | context) for each class and each bigram from `token_pairs`."""
        contexts, tokens = (
            np.maximum(_find_indices(self.tokens, token_ids), 0)
            for token_ids in (pairs >> _TOKEN_BITS, pairs & _TOKEN_MASK)
        )
        probs = self.backoffs.take(contexts, axis=1) * self.unigrams.take(
            tokens, axis=1
        )
        pair_idx = _find_indices(
            self.pairs, self.tokens[contexts] << _TOKEN_BITS | self.tokens[tokens]
        )
        if len(self.pairs):
            probs += self.direct.take(pair_idx, axis=1) * (pair_idx >= 0)
        return probs


def count_class_models(texts: DataFrame) -> ClassModels:
    """Aggregate the counts for both models from the UTF-8 `text` and `label` columns."""
    batch_counts = texts.select("text", "label").mapInArrow(
        _count_pairs, "pair long, n0 int, n1 int"
    )
    with materialized(
        batch_counts.groupBy("pair").agg(*_class_sums("n"))
    ) as pair_counts:
        pairs = pair_counts.select(
            F.shiftright("pair", _TOKEN_BITS).alias("context"),
            F.col("pair").bitwiseAND(_TOKEN_MASK).alias("token"),
            *(f"n{label}" for label in _CLASSES),
            *(
                F.least(f"n{label}", F.lit(1)).alias(f"types{label}")
                for label in _CLASSES
            ),
        )
        totals = pairs.agg(*_class_sums("n"), *_class_sums("types")).toArrow()
        pair_totals, type_totals = (
            _class_counts(totals, prefix)[:, 0] for prefix in ("n", "types")
        )
        token_counts = pairs.groupBy("token").agg(
            *_class_sums("n"), *_class_sums("types")
        )
        vocabulary = (
            token_counts.filter(_is_discriminative(pair_totals, type_totals))
            .toArrow()
            .sort_by("token")
        )
        merged = _restrict_to_vocabulary(
            pairs, vocabulary.select(["token"]), pair_totals
        )

    tokens = np.append(SHARED_TOKEN, vocabulary["token"].to_numpy())
    continuations = _class_counts(vocabulary, "types")
    is_total = merged["token"].is_null()
    contexts = merged.filter(is_total)
    frequent_pairs = merged.drop_null()
    context_totals = np.zeros((len(_CLASSES), len(tokens)))
    context_totals[:, np.searchsorted(tokens, contexts["context"])] = _class_counts(
        contexts, "n"
    )
    return ClassModels(
        tokens,
        np.column_stack([type_totals - continuations.sum(axis=1), continuations]),
        context_totals,
        frequent_pairs["context"].to_numpy() << _TOKEN_BITS
        | frequent_pairs["token"].to_numpy(),
        _class_counts(frequent_pairs, "n"),
    )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labelled_pairs = [np.zeros(0, np.int64)]
        for chunk in iter_text_chunks([batch], CHUNK_BYTES):
            pairs, text_idx = token_pairs(decode_utf8(chunk["text"]))
            labelled_pairs.append(pairs << 1 | chunk["label"].to_numpy()[text_idx])
        sorted_pairs = np.sort(np.concatenate(labelled_pairs))
        offsets = run_offsets(sorted_pairs >> 1)
        n1 = np.add.reduceat(sorted_pairs & 1, offsets[:-1]).astype(np.int32)
        n0 = np.diff(offsets).astype(np.int32) - n1
        yield pa.record_batch(
            {"pair": sorted_pairs[offsets[:-1]] >> 1, "n0": n0, "n1": n1}
        )


def _restrict_to_vocabulary(
    pairs: DataFrame, vocabulary: pa.Table, pair_totals: np.ndarray
) -> pa.Table:
    """Collect frequent bigrams over the vocabulary. Rows with a null token hold context totals."""
    vocab_df = F.broadcast(pairs.sparkSession.createDataFrame(vocabulary).toDF("known"))
    for column in ("context", "token"):
        pairs = pairs.join(vocab_df, F.col(column) == F.col("known"), "left")
        pairs = pairs.withColumn(column, F.coalesce("known", F.lit(SHARED_TOKEN))).drop(
            "known"
        )
    merged = pairs.groupBy("context", "token").agg(*_class_sums("n"))
    with_totals = merged.groupingSets(
        [["context", "token"], ["context"]], "context", "token"
    )
    filtered = with_totals.agg(*_class_sums("n")).filter(
        F.isnull("token") | _is_frequent(pair_totals)
    )
    return filtered.toArrow().sort_by(
        [("context", "ascending"), ("token", "ascending")]
    )


def _is_frequent(pair_totals: np.ndarray) -> Column:
    return F.greatest(*_class_rates("n", pair_totals)) >= _MIN_SHARE


def _is_discriminative(pair_totals: np.ndarray, type_totals: np.ndarray) -> Column:
    """Return whether a token is frequent and its usage differs significantly between classes.

    Distinct context counts are also tested so that duplicate documents do not count as evidence.
    """
    rates = _class_rates("types", type_totals)
    return (
        (F.col("token") != SHARED_TOKEN)
        & _is_frequent(pair_totals)
        & (
            F.least(_g_statistic("n", pair_totals), _g_statistic("types", type_totals))
            >= _MIN_EVIDENCE
        )
        & (F.greatest(*rates) >= _MIN_RATE_RATIO * F.least(*rates))
    )


def _g_statistic(prefix: str, totals: np.ndarray) -> Column:
    """Compute the G statistic for the null hypothesis that both classes have the same rate."""
    pooled_rate = (F.col(f"{prefix}0") + F.col(f"{prefix}1")) / max(
        float(totals.sum()), 1.0
    )
    terms = (
        F.col(f"{prefix}{label}") * F.log(rate / pooled_rate)
        for label, rate in enumerate(_class_rates(prefix, totals))
    )
    return 2 * sum(map(F.zeroifnull, terms))


def _class_rates(prefix: str, totals: np.ndarray) -> list[Column]:
    return [
        F.col(f"{prefix}{label}") / max(float(totals[label]), 1.0) for label in _CLASSES
    ]


def _class_sums(prefix: str) -> list[Column]:
    return [
        F.zeroifnull(F.sum(f"{prefix}{label}")).alias(f"{prefix}{label}")
        for label in _CLASSES
    ]


def _class_counts(table: pa.Table, prefix: str) -> np.ndarray:
    return np.array([table[f"{prefix}{label}"].to_numpy() for label in _CLASSES], float)


def _find_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is missing."""
    if len(sorted_values) == 0:
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)
