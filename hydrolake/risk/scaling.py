"""Standardisation of the five readings, so that no feature dominates because of its scale."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hydrolake.functions.numbers import double_sql, finite_sql
from hydrolake.schema import MEAN_COLUMNS, READING_COLUMNS, STD_COLUMNS


def scaling_aggregates() -> list[Column]:
    """Build `mean_` and sample `std_` aggregates of each reading's finite values; 0 if undefined.

    Constant readings are detected by comparing min and max, because floating-point error could
    otherwise give them a nonzero standard deviation.
    """
    means, stds = [], []
    for reading, mean_col, std_col in zip(READING_COLUMNS, MEAN_COLUMNS, STD_COLUMNS):
        value_sql = finite_sql(reading)
        varies_sql = f"min({value_sql}) < max({value_sql})"
        mean_sql = finite_sql(f"avg({value_sql})")
        std_sql = finite_sql(f"stddev_samp({value_sql})")
        means.append(
            F.expr(
                f"coalesce(if({varies_sql}, {mean_sql}, min({value_sql})), 0D) AS {mean_col}"
            )
        )
        stds.append(
            F.expr(f"coalesce(if({varies_sql}, {std_sql}, NULL), 0D) AS {std_col}")
        )
    return means + stds


def z_scores(
    means: Sequence[str] = MEAN_COLUMNS, stds: Sequence[str] = STD_COLUMNS
) -> list[Column]:
    """Build `z_` columns from mean and std SQL expressions; 0 for a missing value or zero std."""
    return [
        F.expr(
            f"coalesce(try_divide({finite_sql(reading)} - {mean}, {std}), 0D) AS z_{reading}"
        )
        for reading, mean, std in zip(READING_COLUMNS, means, stds)
    ]


@dataclass(frozen=True)
class Scaling:
    """Mean and standard deviation of each reading, in `READING_COLUMNS` order."""

    means: tuple[float, ...]
    stds: tuple[float, ...]

    @classmethod
    def fit(cls, readings_df: DataFrame) -> "Scaling":
        """Compute the means and standard deviations in one pass over all rows."""
        return cls.from_row(readings_df.agg(*scaling_aggregates()).first())

    @classmethod
    def from_row(cls, row: Row) -> "Scaling":
        """Build the scaling from a row's `mean_` and `std_` columns."""
        means = tuple(row[name] for name in MEAN_COLUMNS)
        return cls(means, tuple(row[name] for name in STD_COLUMNS))

    def z_scores(self) -> list[Column]:
        """Build the `z_` columns using this scaling."""
        return z_scores([*map(double_sql, self.means)], [*map(double_sql, self.stds)])

    def standardize(self, centers: np.ndarray) -> np.ndarray:
        """Convert centres from the readings' original units to z-scores."""
        stds = np.array(self.stds)
        return np.divide(
            centers - self.means, stds, out=np.zeros(centers.shape), where=stds != 0
        )

    def restore(self, centers: np.ndarray) -> np.ndarray:
        """Convert centres from z-scores back to the readings' original units."""
        return centers * self.stds + self.means
