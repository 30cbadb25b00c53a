"""Language identification that models each document as a mixture of languages.

Each word is assumed to come from one language and is scored by that language's character n-gram
model. Expectation-maximisation (EM) estimates the proportions, and a language is included only if
its log-likelihood gain exceeds a complexity penalty (based on Lui, Lau and Baldwin, 2014).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.batches import (
    CHUNK_BYTES,
    decode_utf8,
    lengths_to_offsets,
    expand_ranges,
    iter_text_chunks,
    apply_text_udf,
    to_utf8,
)
from hydrolake.llm.hashing import Characters

UNDETERMINED = "und"
# With one table of 2^17 buckets per language, this limits the model size to 128 MB.
MAX_LANGUAGES = 256

_BUCKET_BITS = 17
_NO_GRAM = 2**_BUCKET_BITS
_GRAM_LENGTHS = (2, 4)
_SMOOTHING = 0.01
# Overlapping n-grams are not independent, so their log-likelihoods are divided by this factor.
_OVERLAP = 2.0
# Floor on a word's relative likelihood, so a proper noun or loanword cannot rule out a language.
_MIN_LIKELIHOOD = 1e-3
_EM_STEPS = 8
# Penalty per additional language, in nats: coefficients of the log word count and the word count.
_PENALTY = 2.0
_PENALTY_PER_WORD = 0.02
_PREDICTION_SCHEMA = "lang string, score double, mixture map<string, double>"


@dataclass(frozen=True)
class LanguageModel:
    """Alphabetically sorted languages, with one row of n-gram log-likelihoods per language."""

    languages: Sequence[str]
    log_likelihoods: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the full text's primary `lang`, `score` and language `mixture`.

        The score is the primary language's proportion of the words or, for monolingual text, its
        posterior probability. Ties are broken alphabetically. The result is `und` with score 0 if
        the text is null or contains no letters, or if the model is empty.
        """
        return apply_text_udf(
            partial(_predict_languages, self), _PREDICTION_SCHEMA, text
        )


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train an n-gram model on each `text` with a non-null `lang`. Rows are not deduplicated."""
    texts = documents.filter(F.col("lang").isNotNull()).select("lang", to_utf8("text"))
    language_rows = texts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    languages = sorted(row.lang for row in language_rows)

    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, languages), "cell long, n long"
    )
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), _NO_GRAM), np.float32)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()

    has_letters = counts.any(axis=1)
    frequencies = counts[has_letters] / counts[has_letters].sum(axis=1, keepdims=True)
    log_likelihoods = (
        np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING / _NO_GRAM) / _OVERLAP
    )
    trained_languages = [
        lang for lang, is_trained in zip(languages, has_letters) if is_trained
    ]
    return LanguageModel(trained_languages, np.pad(log_likelihoods, [(0, 0), (0, 1)]))


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, scoring at least `min_score` in one of `languages`.

    Defaults to all of the model's languages. Texts without letters, including null and empty
    ones, are dropped.
    """
    prediction = model.identify("text")
    allowed = list(model.languages if languages is None else languages)
    return documents.filter(
        prediction["lang"].isin(allowed) & (prediction["score"] >= min_score)
    )


def _word_ngram_buckets(characters: Characters) -> list[np.ndarray]:
    """Return hash buckets for n-grams starting in or just before a word, `_NO_GRAM` elsewhere."""
    in_word = characters.points > ord(" ")
    is_word_ngram = in_word[:-1] | in_word[1:]
    return [
        np.where(is_word_ngram[: len(buckets)], buckets.astype(np.intp), _NO_GRAM)
        for buckets in characters.gram_buckets(_GRAM_LENGTHS, _BUCKET_BITS)
    ]


def _count_ngrams(
    languages: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), _NO_GRAM), np.int64)
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            language_counts = counts[languages.index(language.as_py())]
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            for chunk in iter_text_chunks([language_batch], CHUNK_BYTES):
                ngrams = np.concatenate(
                    _word_ngram_buckets(
                        Characters.letters_of(decode_utf8(chunk["text"]))
                    )
                )
                language_counts += np.bincount(ngrams, minlength=_NO_GRAM + 1)[
                    :_NO_GRAM
                ]
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    characters = Characters.letters_of(decode_utf8(texts))
    words = characters.words()
    labels = pa.array([UNDETERMINED, *model.languages])
    proportions = np.zeros((len(texts), len(labels)))
    scores = np.zeros(len(texts))
    if len(words.starts) and model.languages:
        ngrams = _word_ngram_buckets(characters)
        log_probs = np.array(
            [
                np.add.reduceat(
                    sum(row.take(buckets) for buckets in ngrams), words.starts - 1
                )
                for row in model.log_likelihoods
            ]
        )
        likelihoods = np.exp(
            np.maximum(
                log_probs - log_probs.max(axis=0), np.log(_MIN_LIKELIHOOD).item()
            )
        )
        has_words = np.diff(words.offsets) > 0
        mixtures, scores[has_words] = infer_mixtures(
            likelihoods, np.unique(words.offsets)
        )
        proportions[has_words, 1:] = mixtures.T

    rows, columns = np.nonzero(proportions)
    map_offsets = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32())
    mixture = pa.MapArray.from_arrays(
        map_offsets, labels.take(columns), proportions[rows, columns]
    )
    fields = [
        labels.take(proportions.argmax(axis=1)),
        pa.array(np.minimum(scores, 1)),
        mixture,
    ]
    return pa.StructArray.from_arrays(fields, ["lang", "score", "mixture"])


def infer_mixtures(
    likelihoods: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate mixture proportions, shaped (languages, texts), and a score for each text.

    Every text must have at least one word. `likelihoods` has one row per language and one column
    per word. Languages are added in descending order of their proportion in the full mixture,
    whose likelihood is the upper bound used to stop once no larger set can offset its penalty.
    """
    word_counts = np.diff(offsets)
    penalty = _PENALTY * np.log1p(word_counts) + _PENALTY_PER_WORD * word_counts
    monolingual_loglik = np.add.reduceat(
        np.log(likelihoods), offsets[:-1], axis=1
    ).astype(float)
    best_loglik = monolingual_loglik.max(axis=0)
    proportions = np.eye(len(likelihoods))[:, monolingual_loglik.argmax(axis=0)]
    scores = 1 / np.exp(monolingual_loglik - best_loglik).sum(axis=0)

    full_mixture, upper_bound = _run_em(likelihoods, offsets, np.ones_like(proportions))
    ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    for num_extra in range(1, len(likelihoods)):
        active = np.flatnonzero(upper_bound - num_extra * penalty > best_loglik)
        if len(active) == 0:
            break
        active_likelihoods = likelihoods.take(
            expand_ranges(offsets[active], word_counts[active]), axis=1
        )
        initial = (full_mixture * (ranks <= num_extra))[:, active]
        fitted, loglik = _run_em(
            active_likelihoods, lengths_to_offsets(word_counts[active]), initial
        )
        penalised_loglik = loglik - num_extra * penalty[active]
        improved = penalised_loglik > best_loglik[active]
        best_loglik[active[improved]] = penalised_loglik[improved]
        proportions[:, active[improved]] = fitted[:, improved]
        scores[active[improved]] = fitted[:, improved].max(axis=0)
    return proportions, scores


def _run_em(
    likelihoods: np.ndarray, offsets: np.ndarray, proportions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorised EM over all texts and return their proportions and log-likelihoods."""
    word_counts = np.diff(offsets)

    def weight_likelihoods() -> np.ndarray:
        return (
            np.repeat(proportions.astype(likelihoods.dtype), word_counts, axis=1)
            * likelihoods
        )

    for _ in range(_EM_STEPS):
        responsibilities = weight_likelihoods()
        responsibilities /= responsibilities.sum(axis=0)
        proportions = (
            np.add.reduceat(responsibilities, offsets[:-1], axis=1) / word_counts
        )
    return proportions, np.add.reduceat(
        np.log(weight_likelihoods().sum(axis=0)), offsets[:-1]
    )
