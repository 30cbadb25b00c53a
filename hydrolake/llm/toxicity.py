"""Score toxicity by the log-likelihood ratio between toxic and non-toxic language models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.batches import decode_utf8, apply_text_udf
from hydrolake.llm.kneser_ney import SmoothedModels, count_class_models, token_pairs
from hydrolake.llm.labels import binary_labels, join_labels
from hydrolake.operators.joins import broadcast_if_small

# Added to every token count so that a single word cannot dominate the score of a very short text.
_EXTRA_LENGTH = 20
# Log ratios beyond this many nats per token are log-compressed so outliers do not skew the fit.
_LINEAR_GAP = 0.02
_CALIBRATION_STEPS = 100
_CALIBRATION_RIDGE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Two language models and the logistic calibration of their log-likelihood ratio."""

    models: SmoothedModels
    slope: float
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null is scored as empty text."""
        return 1 / (
            1 + F.exp(-self.intercept - self.slope * _likelihood_gap(self.models, text))
        )


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train and calibrate the models on the documents in `labels` (`doc_id`, `label`; 1 = toxic).

    Labels other than 0 and 1 are ignored, and documents are not deduplicated. With no labels,
    every text scores 0.5. With labels from only one class, every text is assigned that class.
    """
    labeled = join_labels(documents, broadcast_if_small(binary_labels(labels)))
    models = count_class_models(labeled).smoothed()
    scores = labeled.select(
        "label", F.round(_likelihood_gap(models, "text"), 2).alias("gap")
    )
    bins = scores.groupBy("gap", "label").count().toArrow()
    bins = bins.sort_by([("gap", "ascending"), ("label", "ascending")])
    return ToxicityModel(
        models, *_fit_logistic(*(column.to_numpy() for column in bins.columns))
    )


def log_likelihoods(models: SmoothedModels, text: Column | str) -> Column:
    """Return the text's `ordinary` and `toxic` log-likelihoods, in nats per token."""

    def score_batch(texts: pa.Array) -> pa.Array:
        bigrams, text_indices = token_pairs(decode_utf8(texts))
        lengths = np.bincount(text_indices, minlength=len(texts)) + _EXTRA_LENGTH
        log_probs = np.log(models.probabilities(bigrams))
        means = [
            np.bincount(text_indices, row, len(texts)) / lengths for row in log_probs
        ]
        return pa.StructArray.from_arrays(means, ["ordinary", "toxic"])

    return apply_text_udf(score_batch, "ordinary double, toxic double", text)


def _likelihood_gap(models: SmoothedModels, text: Column | str) -> Column:
    likelihoods = log_likelihoods(models, text)
    return F.asinh((likelihoods["toxic"] - likelihoods["ordinary"]) / _LINEAR_GAP)


def _fit_logistic(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept with damped Newton steps.

    The ridge penalty keeps them finite when the classes are perfectly separable.
    """
    design = np.column_stack([scores, np.ones(len(scores))])
    weights = np.zeros(2)
    for _ in range(_CALIBRATION_STEPS):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (counts * (probs - labels)) + _CALIBRATION_RIDGE * weights
        hessian = (design.T * counts * probs * (1 - probs)) @ design
        step = np.linalg.solve(hessian + _CALIBRATION_RIDGE * np.eye(2), gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return float(weights[0]), float(weights[1])
