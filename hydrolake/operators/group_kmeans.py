"""Fit one k-means model per group, using the same algorithm as `kmeans`.

Centers are kept in a DataFrame and joined to the points, so there is no limit on the number or
size of groups: a task receives a group's grid summary, never all of its points.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.operators import cluster_sums, seeding
from hydrolake.operators.joins import Lookup, null_safe_join
from hydrolake.operators.kmeans import MAX_ITERATIONS, MAX_SUMMARIES, TOLERANCE
from hydrolake.sources.storage import cached, materialized

# Pickle the seeding module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(seeding)

# Takes the points and the current per-group state, and returns the updated state.
Step = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class GroupKMeans:
    """Fits k clusters on `features` for each value of the string column `key`."""

    key: str
    features: list[str]
    k: int

    @contextmanager
    def fitted(self, points: DataFrame) -> Iterator[DataFrame]:
        """Yield a DataFrame of key, `centers`, `sizes` and `cost`, valid in the `with` block."""
        initial_seeds = self._seed(
            cluster_sums.coarse_grid_summary(points, [self.key], self.features)
        )
        is_coarse = F.col("is_coarse")
        not_converged = F.col("gain") > TOLERANCE * F.col("cost") + seeding.NOISE_FLOOR
        with self._repeated(
            self._reseed, is_coarse, MAX_SUMMARIES, points, initial_seeds
        ) as seeds:
            initial_models = self._assign(points, seeds)
            with self._repeated(
                self._move, not_converged, MAX_ITERATIONS, points, initial_models
            ) as models:
                yield models.select(self.key, "centers", "sizes", "cost")

    @contextmanager
    def _repeated(
        self,
        step: Step,
        is_active: Column,
        max_passes: int,
        points: DataFrame,
        groups: DataFrame,
    ) -> Iterator[DataFrame]:
        """Iterate `step` on the active groups, materializing each result to truncate the lineage.

        Usually only a few small groups are active, so their points are filtered and cached once
        to avoid a full scan on every pass.
        """
        with ExitStack() as stack:
            groups, active_points = stack.enter_context(materialized(groups)), None
            for _ in range(max_passes - 1):
                active = groups.where(is_active)
                if active.isEmpty():
                    break
                if active_points is None:
                    active_points = stack.enter_context(
                        cached(self._join(points, active, "semi"))
                    )
                updated = groups.where(~is_active).unionByName(
                    step(active_points, active)
                )
                groups = stack.enter_context(materialized(updated))
            yield groups

    def _seed(self, summary: DataFrame) -> DataFrame:
        """Choose initial centers, returning one row per group with the `Seeds` fields."""
        features, k = self.features, self.k

        def seed_group(group_key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
            centers, radii, is_coarse = seeding.choose_seeds(cells, features, k)
            return pd.DataFrame(
                [(*group_key, centers.tolist(), radii.tolist(), is_coarse)]
            )

        fields = "centers array<array<double>>, radii array<double>, is_coarse boolean"
        return summary.groupBy(self.key).applyInPandas(
            seed_group, f"{self.key} string, {fields}"
        )

    def _reseed(self, points: DataFrame, seeds: DataFrame) -> DataFrame:
        joined = self._join(points, seeds, "inner")
        return self._seed(
            cluster_sums.refined_grid_summary(joined, [self.key], self.features, self.k)
        )

    def _assign(self, points: DataFrame, models: DataFrame) -> DataFrame:
        """Assign points to centers and return the `Clustering` fields and `gain` for each model."""
        joined = self._join(points, models, "inner")
        totals = cluster_sums.cluster_totals(joined, self.key, self.features, self.k)
        centers = models.select(
            self.key, F.posexplode("centers").alias("cluster", "center")
        )
        mean = [f"mean[{index}]" for index in range(len(self.features))]
        squared_shift = F.expr(cluster_sums.squared_distance_sql(mean, "center"))
        clusters = F.sort_array(
            F.collect_list(F.struct("cluster", "center", "size", "mean"))
        )
        return (
            null_safe_join(centers, totals, [self.key, "cluster"], "left")
            .withColumns(
                {"size": F.zeroifnull("size"), "mean": F.coalesce("mean", "center")}
            )
            .groupBy(self.key)
            .agg(
                clusters["center"].alias("centers"),
                clusters["size"].alias("sizes"),
                clusters["mean"].alias("means"),
                F.try_divide(F.sum("squares"), F.sum("size")).alias("cost"),
                F.try_divide(F.sum(F.col("size") * squared_shift), F.sum("size")).alias(
                    "gain"
                ),
            )
        )

    def _move(self, points: DataFrame, models: DataFrame) -> DataFrame:
        return self._assign(points, models.selectExpr(self.key, "means AS centers"))

    def _join(self, points: DataFrame, groups: DataFrame, how: str) -> DataFrame:
        return Lookup.of(groups, self.key).join(points, how)
