"""Aggregations used by k-means.

Input rows hold the features and `centers`, an array of up to k points. Passing centers as data
rather than literals lets them vary by row and lets all iterations share one compiled plan.
Expressions are SQL strings, since building them with the Column API takes longer than a small pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.functions.numbers import double_sql
from hydrolake.operators.seeding import Seeds

# Ten bins per feature, in radii from a center: narrow nearby, and wide further out to isolate
# outliers. Five features give at most 100,000 cells per center, regardless of the point count.
_GRID_EDGES = (-16, -4, -1.5, -0.7, 0, 0.7, 1.5, 4, 16)


def cluster_totals(
    points: DataFrame, key: str, features: Sequence[str], k: int
) -> DataFrame:
    """Compute `size`, `mean` and `squares` (squared distance sum) per `key` and nearest cluster."""
    means = ", ".join(f"avg({name})" for name in features)
    return (
        points.selectExpr(
            key, *features, f"{nearest_center_sql(features, k)} AS nearest"
        )
        .groupBy(key, "nearest.cluster")
        .agg(
            F.expr("count(*) AS size"),
            F.expr(f"array({means}) AS mean"),
            F.expr("sum(nearest.square) AS squares"),
        )
    )


def coarse_grid_summary(
    points: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute `weight`, `variance` and feature means per `keys` and non-empty grid `cell`.

    Expects standardized points, so it uses a single grid at the origin and needs no `centers`.
    """
    return _aggregate_grid_cells(points, keys, features, grid="0", offsets=features)


def refined_grid_summary(
    points: DataFrame, keys: Sequence[str], features: Sequence[str], k: int
) -> DataFrame:
    """Summarize like `coarse_grid_summary`, with a grid per center scaled by its `radii` entry."""
    offsets = {
        f"offset_{name}": F.expr(f"({name} - centers[grid][{index}]) / radii[grid]")
        for index, name in enumerate(features)
    }
    assigned = points.withColumn(
        "grid", F.expr(nearest_center_sql(features, k))["cluster"]
    )
    return _aggregate_grid_cells(
        assigned.withColumns(offsets), keys, features, "grid", list(offsets)
    )


def with_seeds(points: DataFrame, seeds: Seeds) -> DataFrame:
    """Add the seeds' `centers` and `radii` as literal columns."""
    return points.selectExpr(
        "*",
        f"{_array_sql(seeds.centers)} AS centers",
        f"{_array_sql(seeds.radii)} AS radii",
    )


def with_models(points: DataFrame, models: Sequence[Sequence]) -> DataFrame:
    """Replicate the points for each of a few models, adding its `model` index and `centers`."""
    return points.selectExpr(
        "*", f"posexplode({_array_sql(models)}) AS (model, centers)"
    )


def nearest_center_sql(features: Sequence[str], k: int) -> str:
    """Build SQL for the nearest center's squared distance (`square`) and index (`cluster`).

    Ties resolve to the lowest index in `centers`.
    """
    distances = (
        squared_distance_sql(features, f"get(centers, {index})") for index in range(k)
    )
    candidates = (
        f"struct(coalesce({distance}, double('inf')) AS square, {index} AS cluster)"
        for index, distance in enumerate(distances)
    )
    return f"array_min(array({', '.join(candidates)}))"


def squared_distance_sql(coordinates: Sequence[str], center: str) -> str:
    """Build SQL for the squared Euclidean distance from `coordinates` to the array `center`."""
    differences = (
        f"({value} - {center}[{index}])" for index, value in enumerate(coordinates)
    )
    return " + ".join(f"{difference} * {difference}" for difference in differences)


def _aggregate_grid_cells(
    points: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    grid: str,
    offsets: Sequence[str],
) -> DataFrame:
    # Encode the cell id as the grid index followed by one bin digit per feature.
    cell_id = f"bigint({grid})"
    for offset in offsets:
        bin_index = " + ".join(f"int({offset} > {edge}D)" for edge in _GRID_EDGES)
        cell_id = f"({cell_id}) * {len(_GRID_EDGES) + 1} + ({bin_index})"
    return points.groupBy(*keys, F.expr(cell_id).alias("cell")).agg(
        F.count("*").alias("weight"),
        F.expr(" + ".join(f"var_pop({name})" for name in features)).alias("variance"),
        *(F.avg(name).alias(name) for name in features),
    )


def _array_sql(values: Sequence | float) -> str:
    if isinstance(values, float):
        return double_sql(values)
    return f"array({', '.join(map(_array_sql, values))})"
