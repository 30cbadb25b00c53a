"""Online k-means: update the model incrementally from new readings instead of retraining."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hydrolake.functions.numbers import finite
from hydrolake.risk.model import MAX_CENTROIDS, RiskModel
from hydrolake.risk.scaling import Scaling
from hydrolake.risk.scoring import with_nearest_centroid
from hydrolake.schema import (
    DATE,
    DOUBLE,
    LONG,
    READING_COLUMNS,
    RISK_MODEL_SCHEMA,
    build_schema,
)

MODEL_HISTORY_SCHEMA = StructType(
    [
        *build_schema(model_version=LONG, learned_through=DATE, weight=DOUBLE),
        *RISK_MODEL_SCHEMA,
    ]
)


@dataclass(frozen=True)
class AdaptationSettings:
    """Settings that control how quickly a model adapts to new readings.

    prior_events: initial weight of the deployed model, as a number of events.
    half_life_days: number of days for the weight of past events to decay by half.
    outlier_stds: readings are clipped to this many standard deviations from the mean, so that
        a single outlier cannot inflate the scaling and mask later anomalies.
    """

    prior_events: float = 1000
    half_life_days: float = 7
    outlier_stds: float = 10


@dataclass(frozen=True)
class _Moments:
    """Event count and per-reading count, mean and variance for a group of events."""

    events: int
    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def shares_beside(self, prior_weight: float) -> np.ndarray:
        """Return this group's weight fraction per reading when pooled with `prior_weight` events."""
        return self.counts / np.maximum(self.counts + prior_weight, 1)


# Moments of one day's events, keyed by nearest centroid id. The None key holds the grand total.
_DaySummary = dict[int | None, _Moments]


@dataclass(frozen=True)
class AdaptiveModel:
    """A model version with the weight (effective event count) of each centroid."""

    version: int
    learned_through: date | None
    weights: tuple[float, ...]
    model: RiskModel

    @classmethod
    def starting_from(
        cls, deployed: RiskModel, settings: AdaptationSettings
    ) -> "AdaptiveModel":
        """Create version 0 from the unchanged deployed model."""
        num_centroids = len(deployed.centroids)
        return cls(
            0, None, (settings.prior_events / num_centroids,) * num_centroids, deployed
        )

    @classmethod
    def latest_in(cls, history_df: DataFrame) -> "AdaptiveModel | None":
        """Load the latest version from a table of `as_rows` output, or None if it is empty."""
        rows = history_df.orderBy(F.desc("model_version"), "centroid_id").take(
            MAX_CENTROIDS
        )
        if not rows:
            return None
        version = rows[0].model_version
        learned_through = rows[0].learned_through
        rows = [row for row in rows if row.model_version == version]
        weights = tuple(row.weight for row in rows)
        return cls(version, learned_through, weights, RiskModel.from_rows(rows))

    def as_rows(self) -> Iterator[tuple]:
        """Yield one row per centroid, matching `MODEL_HISTORY_SCHEMA`."""
        for weight, centroid in zip(self.weights, self.model.centroids):
            yield (self.version, self.learned_through, weight, *centroid.as_row())

    def follow(
        self, events_df: DataFrame, date_col: str, settings: AdaptationSettings
    ) -> dict[date, "AdaptiveModel"]:
        """Return an updated model version for each day that has events, in date order.

        Each day's events are assigned to the previous day's centroids, so the result does not
        depend on how days are batched. Each day runs one aggregation that collects a few rows.
        """
        versions, latest = {}, self
        for (day,) in sorted(events_df.select(date_col).distinct().collect()):
            moments = latest._summarize(
                events_df.filter(F.col(date_col) == day), settings
            )
            versions[day] = latest = latest._absorb(moments, day, settings)
        return versions

    def _absorb(
        self, moments: _DaySummary, day: date, settings: AdaptationSettings
    ) -> "AdaptiveModel":
        """Update each centroid from its cluster's mean, and the scaling from all of the day's events.

        The step size depends on the new event count relative to the decayed prior weight.
        """
        learned_through = max(day, self.learned_through or day)
        elapsed_days = (learned_through - (self.learned_through or day)).days
        weights = np.array(self.weights) * 0.5 ** (
            elapsed_days / settings.half_life_days
        )
        scaling = _update_scaling(self._scaling, weights.sum(), moments[None])

        centers = self.model.centers
        for index, centroid_id in enumerate(self.model.ids):
            if stats := moments.get(centroid_id):
                centers[index] += stats.shares_beside(weights[index]) * (
                    stats.means - centers[index]
                )
                weights[index] += stats.events
        model = RiskModel.from_centers(centers, scaling, self.model.ids)
        return AdaptiveModel(
            self.version + 1, learned_through, tuple(weights.tolist()), model
        )

    @property
    def _scaling(self) -> Scaling:
        return self.model.centroids[0].scaling

    def _summarize(
        self, events_df: DataFrame, settings: AdaptationSettings
    ) -> _DaySummary:
        reading_exprs = []
        for reading, mean, std in zip(
            READING_COLUMNS, self._scaling.means, self._scaling.stds
        ):
            value = finite(reading)
            max_deviation = abs(std) * settings.outlier_stds
            low = mean - max_deviation
            high = mean + max_deviation
            clipped = F.when(value < low, low).when(value > high, high).otherwise(value)
            reading_exprs.append((clipped if max_deviation else value).alias(reading))
        moment_exprs = (
            F.array(*map(agg_func, READING_COLUMNS))
            for agg_func in (F.count, F.avg, F.var_pop)
        )
        moments_df = (
            with_nearest_centroid(events_df, self.model)
            .select("nearest.centroid_id", *reading_exprs)
            .rollup("centroid_id")
            .agg(F.count("*"), *moment_exprs)
        )
        summary = {}
        for centroid_id, count, *stats in moments_df.collect():
            finite_stats = np.nan_to_num(np.array(stats, float), posinf=0, neginf=0)
            summary[centroid_id] = _Moments(count, *finite_stats)
        return summary


def _update_scaling(
    scaling: Scaling, prior_weight: float, moments: _Moments
) -> Scaling:
    """Pool the new moments with the existing scaling, weighted as `prior_weight` events."""
    alpha = moments.shares_beside(prior_weight)
    mean_deltas = moments.means - scaling.means
    within_variances = (1 - alpha) * np.square(scaling.stds) + alpha * moments.variances
    stds = np.hypot(
        np.sqrt(within_variances), np.sqrt(alpha * (1 - alpha)) * mean_deltas
    )
    return Scaling(
        tuple((scaling.means + alpha * mean_deltas).tolist()), tuple(stds.tolist())
    )
