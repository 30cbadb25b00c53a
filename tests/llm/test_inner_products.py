"""Test the pruned top-k inner product search against brute-force scoring of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from hydrolake.llm import inner_products, queries
from hydrolake.llm.inner_products import quantize, top_inner_products
from hydrolake.llm.inner_products_duckdb import HIGHEST_INNER_PRODUCTS
from tests.compare import assert_rows_equal, assert_tables_equal, run_duckdb
from tests.llm.texts import make_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, vector_rows, k):
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector) for vec_id, vector in vector_rows if vec_id != query_id
        ]
        top_k = sorted(
            (-sum(map(int.__mul__, query, vector)), i) for i, vector in candidates
        )[:k]
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        )


def make_skewed_vectors(count):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, 12)) * np.geomspace(100, 1, 12)
    return (vectors * rng.lognormal(0, 1, (count, 1))).astype(int)


def test_sample_embeddings_match_duckdb(spark, sample_snapshot):
    expected = run_duckdb(HIGHEST_INNER_PRODUCTS, sample_snapshot)
    assert_tables_equal(
        queries.highest_inner_products(spark, sample_snapshot), expected
    )


@pytest.mark.parametrize(
    "matrix",
    [
        make_skewed_vectors(3000),
        np.random.default_rng(2).integers(-1, 2, (3000, 3)),
        np.random.default_rng(3).integers(-2, 3, (3000, 4)) + 10**9,
    ],
    ids=["uneven lengths", "ties and copies", "scores beyond double precision"],
)
def test_multiple_query_blocks_match_brute_force(spark, matrix):
    rows = list(enumerate(matrix.tolist()))
    vectors = make_df(spark, rows, VECTOR_SCHEMA)
    for components_per_block in (200 * matrix.shape[1] // 4, 2**22):
        actual = top_inner_products(
            vectors.filter("vec_id % 30 = 0"), vectors, 3, components_per_block
        )
        assert_rows_equal(actual, brute_force_top_k(rows[::30], rows, 3))


def test_prunes_most_pairs_before_exact_scoring(spark, monkeypatch):
    matrix = make_skewed_vectors(5000)
    scored_counts = []
    rotation = inner_products._Rotation.of(
        make_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA), 12
    )
    block = rotation.prepare(
        pa.table({"vec_id": range(5000), "vector": matrix.tolist()})
    )
    original_exact_scores = inner_products._exact_scores

    def exact_scores_spy(query_vectors, rows, *candidates):
        scored_counts.append(len(rows))
        return original_exact_scores(query_vectors, rows, *candidates)

    monkeypatch.setattr(inner_products, "_exact_scores", exact_scores_spy)
    assert inner_products._search_top_k(block[::50], block, 5).num_rows == 500
    assert sum(scored_counts) < 0.02 * 100 * 5000


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 0.5]),
        (1, [-0.001]),
        (2, []),
        (3, [0.5, 2.0, 9.0]),
        (3, [0.75]),
        (2, []),
    ]
    rows += [(4, None), (5, [None, 1.0]), (6, [float("nan")]), (7, [float("inf"), 1.0])]
    rows += [(8, [1e30]), (9, [1e12]), (None, [1.0])]
    embeddings = make_df(spark, rows, "vec_id long, embedding array<float>")
    vectors = embeddings.selectExpr("*", "1 AS block", "2 AS score", "3 AS rank")
    vectors = vectors.withColumn("vector", quantize("embedding", 4))
    valid_rows = [(0, [4, 2]), (1, [-1]), (2, []), (3, [2, 8, 36])]
    assert_rows_equal(
        top_inner_products(vectors, vectors, 5),
        brute_force_top_k(valid_rows, valid_rows, 5),
    )


def test_handles_empty_queries_or_candidates(spark):
    vectors = make_df(spark, [(1, [1]), (2, [2])], VECTOR_SCHEMA)
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    assert top_inner_products(vectors, empty_df, 2).count() == 0
    assert top_inner_products(empty_df, vectors, 2).count() == 0
