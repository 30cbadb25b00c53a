"""Exact top-k maximum inner product search, pruned by norms and Cauchy-Schwarz bounds.

Candidates are scanned in descending norm order, in the basis of their singular vectors. The
leading coordinates give a partial inner product, and the residual norms bound the remainder
(Teflioudi et al., 2015; Li et al., 2017). Only unpruned pairs get an exact integer score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.batches import group_count, run_offsets
from hydrolake.operators.ranking import top_n_per_group

# Below this squared norm, inner products cannot overflow 64 bits.
MAX_SQUARED_LENGTH = 2.0**62

# Partial inner products use the leading coordinates that hold this fraction of the squared norms.
_LEADING_ENERGY = 0.8
# Widen bounds by this fraction of the maximum possible score to absorb floating-point error.
_ROUNDING_MARGIN = 1e-9
_QUERIES_PER_PASS = 512
_MAX_CANDIDATES_PER_STEP = 1024
_COMPONENTS_PER_CHECK = 2**20
_NO_SCORE = -(2**63) + 1


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component to floor(scale * x). Null and non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_components: int = 2**22
) -> DataFrame:
    """Return each query's top `k` matches, excluding itself: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs have `vec_id` and an integer `vector`. They are hash-partitioned into blocks of
    about `block_components` values, and every query block is cogrouped with every candidate block.

    Ties go to the smaller `vec_id`, and vectors with fewer dimensions are zero-padded. Rows with a
    null id, vector or component are dropped, as are vectors whose squared norm reaches
    `MAX_SQUARED_LENGTH`. For duplicate ids, the lexicographically smallest vector is kept.
    """
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    (query_count, query_dims), (candidate_count, candidate_dims) = (
        df.agg(F.count("*"), F.zeroifnull(F.max(F.size("vector")))).first()
        for df in (queries, candidates)
    )
    dimensions = max(query_dims, candidate_dims, 1)
    rotation = _Rotation.of(candidates, dimensions)
    num_blocks = max(math.ceil(query_count * dimensions / block_components), 1)
    num_shards = group_count(
        candidates.sparkSession, candidate_count * dimensions, block_components
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_top_k(rotation.prepare(block), rotation.prepare(shard), k)

    shard_top_k = (
        _replicate_to_blocks(queries, "block", num_blocks, "shard", num_shards)
        .groupBy("block", "shard")
        .cogroup(
            _replicate_to_blocks(
                candidates, "shard", num_shards, "block", num_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    top_k = top_n_per_group(
        shard_top_k, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed.filter(
        F.col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_LENGTH)
    )


def _replicate_to_blocks(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each row into a block and replicate it once per block of the other input."""
    return vectors.select(
        "vec_id",
        "vector",
        F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int").alias(block_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), dimensions), np.int64)
    matrix[np.arange(dimensions) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


@dataclass(frozen=True)
class _Block:
    """Vectors sorted by descending norm. A summary is the leading coordinates and residual norm."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    summaries: np.ndarray

    def __getitem__(self, rows: slice | np.ndarray) -> "_Block":
        return _Block(
            self.ids[rows], self.vectors[rows], self.lengths[rows], self.summaries[rows]
        )


@dataclass(frozen=True)
class _Rotation:
    """The right singular vectors of the candidate matrix and the number of leading coordinates."""

    basis: np.ndarray
    leading: int

    @classmethod
    def of(cls, candidates: DataFrame, dimensions: int) -> "_Rotation":
        def compute_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((dimensions, dimensions))
            for batch in batches:
                matrix = _to_matrix(batch["vector"], dimensions).astype(float)
                gram += matrix.T @ matrix
            yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

        partials = candidates.select("vector").mapInArrow(
            compute_gram, "cell long, value double"
        )
        cells = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        gram = np.zeros((dimensions, dimensions))
        gram.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
        basis, energies, _ = np.linalg.svd(gram, hermitian=True)
        num_leading = (
            np.searchsorted(np.cumsum(energies), _LEADING_ENERGY * energies.sum()) + 1
        )
        return cls(basis, int(num_leading))

    def prepare(self, rows: pa.Table) -> _Block:
        ids = rows["vec_id"].to_numpy()
        vectors = _to_matrix(rows["vector"], len(self.basis))
        if len(np.unique(ids)) < len(ids):
            order = np.lexsort((*vectors.T[::-1], ids))
            unique_idx = order[run_offsets(ids[order])[:-1]]
            ids = ids[unique_idx]
            vectors = vectors[unique_idx]
        rotated = vectors @ self.basis
        residual_norms = np.linalg.norm(rotated[:, self.leading :], axis=1)
        summaries = np.column_stack([rotated[:, : self.leading], residual_norms])
        norms = np.linalg.norm(vectors, axis=1)
        return _Block(ids, vectors, norms, summaries)[np.lexsort((ids, -norms))]


def _search_top_k(queries: _Block, candidates: _Block, k: int) -> pa.Table:
    scores = np.full((len(queries.ids), k), _NO_SCORE)
    ids = np.zeros_like(scores)
    for start in range(0, len(queries.ids), _QUERIES_PER_PASS):
        rows = slice(start, start + _QUERIES_PER_PASS)
        _scan_candidates(queries[rows], candidates, scores[rows], ids[rows])
    has_score = scores > _NO_SCORE
    query_ids = np.repeat(queries.ids, has_score.sum(axis=1))
    return pa.table(
        {"query_id": query_ids, "vec_id": ids[has_score], "score": scores[has_score]}
    )


def _scan_candidates(
    queries: _Block, candidates: _Block, scores: np.ndarray, ids: np.ndarray
) -> None:
    """Update `scores` and `ids` in place with each query's top-k matches, highest score first."""
    start, batch_size = 0, 4 * scores.shape[1]
    while start < len(candidates.ids):
        batch = candidates[start : start + batch_size]
        norm_bounds = queries.lengths * batch.lengths[0]
        thresholds = scores[:, -1] - _ROUNDING_MARGIN * norm_bounds
        active_rows = np.flatnonzero(norm_bounds >= thresholds)
        if len(active_rows) == 0:
            return
        pair_bounds = queries.summaries[active_rows] @ batch.summaries.T
        active_idx, columns = np.nonzero(pair_bounds >= thresholds[active_rows, None])
        rows = active_rows[active_idx]
        new_ids = batch.ids[columns]
        new_scores = _exact_scores(queries.vectors, rows, batch.vectors, columns)
        is_better = new_scores + (new_ids < ids[rows, -1]) > scores[rows, -1]
        is_better &= new_ids != queries.ids[rows]
        _update_top_k(
            scores, ids, rows[is_better], new_scores[is_better], new_ids[is_better]
        )
        start = start + batch_size
        batch_size = min(2 * batch_size, _MAX_CANDIDATES_PER_STEP)


def _exact_scores(
    queries: np.ndarray, rows: np.ndarray, candidates: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    batch_size = max(_COMPONENTS_PER_CHECK // queries.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        pairs = slice(start, start + batch_size)
        scores[pairs] = np.einsum(
            "ij,ij->i", queries[rows[pairs]], candidates[columns[pairs]]
        )
    return scores


def _update_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    query_count, k = scores.shape
    all_rows = np.append(np.repeat(np.arange(query_count), k), rows)
    all_scores = np.append(scores, new_scores)
    all_ids = np.append(ids, new_ids)
    order = np.lexsort((all_ids, -all_scores, all_rows))
    top_k_idx = order[run_offsets(all_rows[order])[:-1, None] + np.arange(k)]
    scores[:], ids[:] = all_scores[top_k_idx], all_ids[top_k_idx]
