"""Test token budgets against hand-computed values and sampling against each leaf's seeded order."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hydrolake.llm import queries
from hydrolake.llm.mixing import (
    MixtureLevel,
    MixtureRecipe,
    allocate_leaf_budgets,
    sample_mixture,
    word_count,
)
from hydrolake.operators import joins
from tests.llm.texts import make_df

AVAILABLE_SIZES = {
    "web/en/a": 1000,
    "web/en/b": 10,
    "web/de/c": 500,
    "book/en/d": 50,
    "book/de/e": 300,
}
SIZED_DOCUMENT_SCHEMA = (
    "doc_id long, domain string, lang string, source string, size int"
)


def levels(**domain_weights):
    return [
        MixtureLevel(F.col("domain"), domain_weights),
        MixtureLevel(F.col("lang"), {"en": 3}),
        MixtureLevel(F.col("source")),
    ]


def make_sized_documents(spark):
    rng = random.Random(1)
    paths = rng.choices(list(AVAILABLE_SIZES), list(AVAILABLE_SIZES.values()), k=600)
    rows = [(i, *path.split("/"), rng.randint(1, 40)) for i, path in enumerate(paths)]
    return make_df(spark, rows, SIZED_DOCUMENT_SCHEMA)


@pytest.mark.parametrize(
    ("total", "weights", "expected"),
    [
        pytest.param(32, {}, [6, 6, 4, 12, 4], id="plain weights"),
        pytest.param(
            80, {}, [20, 10, 10, 30, 10], id="a source makes up for its sibling"
        ),
        pytest.param(
            400, {}, [140, 10, 50, 50, 150], id="a language makes up for its sibling"
        ),
        pytest.param(1150, {}, [590, 10, 200, 50, 300], id="only then another domain"),
        pytest.param(9999, {}, [1000, 10, 500, 50, 300], id="everything runs out"),
        pytest.param(9999, {"web": 0}, [0, 0, 0, 50, 300], id="weight zero"),
        pytest.param(
            100, {"web": 2}, [40, 10, 17, 25, 8], id="rounding keeps the total"
        ),
    ],
)
def test_allocates_leaf_budgets(spark, total, weights, expected):
    rows = [(path.split("/"), tokens // 2) for path, tokens in AVAILABLE_SIZES.items()]
    leaves = make_df(spark, rows, "path array<string>, tokens long")
    budgets = allocate_leaf_budgets(
        leaves, MixtureRecipe(levels(**weights), total, max_epochs=2)
    ).collect()
    actual = {"/".join(row.path): row.budget for row in budgets}
    assert [actual.get(path, 0) for path in AVAILABLE_SIZES] == expected


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_samples_each_leaf_in_epoch_and_shuffle_order(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    documents = make_sized_documents(spark)
    recipe = MixtureRecipe(levels(), 9001, max_epochs=3)
    all_rows = sample_mixture(
        documents, MixtureRecipe(levels(), 10**9, max_epochs=3), F.col("size")
    ).collect()
    assert Counter(row.doc_id for row in all_rows) == dict.fromkeys(range(600), 3)

    leaves = documents.groupBy(F.array("domain", "lang", "source").alias("path"))
    budgets = allocate_leaf_budgets(
        leaves.agg(F.sum("size").alias("tokens")), recipe
    ).collect()
    remaining_budget = {row.path[2]: row.budget for row in budgets}
    expected = []
    order_by_epoch = defaultdict(list)
    for row in sorted(all_rows, key=lambda row: (row.epoch, row.shuffle_key)):
        order_by_epoch[row.epoch].append(row.doc_id)
        if tokens_taken := min(row.size, remaining_budget[row.source]):
            remaining_budget[row.source] -= tokens_taken
            expected.append((row.doc_id, row.epoch, tokens_taken))
    assert (
        order_by_epoch[0] != order_by_epoch[1]
        and sum(row[2] for row in expected) == 9001
    )
    sampled = sample_mixture(documents.repartition(5), recipe, F.col("size")).collect()
    assert sorted(
        (row.doc_id, row.epoch, row.tokens_taken) for row in sampled
    ) == sorted(expected)


def test_different_seeds_sample_different_documents(spark):
    recipes = (MixtureRecipe(levels(), 2000, seed=seed) for seed in (1, 2))
    mixtures = (
        sample_mixture(make_sized_documents(spark), recipe, F.col("size"))
        for recipe in recipes
    )
    first_ids, second_ids = (
        {row.doc_id for row in mixture.collect()} for mixture in mixtures
    )
    assert len(first_ids & second_ids) < 0.7 * len(first_ids)


def test_sample_corpus_mixture_follows_recipe(spark, sample_snapshot, sample_texts):
    sampled = queries.source_mixture(spark, sample_snapshot).collect()
    total_tokens = int(0.8 * sum(len(text.split()) for text in sample_texts.values()))
    assert sum(row.tokens_taken for row in sampled) == total_tokens
    web_tokens = sum(row.tokens_taken for row in sampled if row.domain == "web")
    assert web_tokens / total_tokens == pytest.approx(0.45, abs=0.01)
    assert max(Counter(row.doc_id for row in sampled).values()) == 2


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    recipe = MixtureRecipe(
        [MixtureLevel(F.col("lang")), MixtureLevel(F.col("source"))], max_epochs=1
    )
    sampled = sample_mixture(odd, recipe, word_count("text")).collect()
    non_blank_rows = [row for row in odd.collect() if (row.text or "").strip()]
    assert Counter((row.doc_id, row.text, row["a.b"]) for row in sampled) == Counter(
        (row.doc_id, row.text, "extra") for row in non_blank_rows
    )
    assert all(row.epoch == 0 and row.tokens_taken == row.n_tokens for row in sampled)
    assert sample_mixture(empty, recipe, word_count("text")).count() == 0


def test_duplicate_rows_split_remaining_budget(spark):
    documents = make_df(spark, [(1, "web", "en", "a", 10)] * 3, SIZED_DOCUMENT_SCHEMA)
    sampled = sample_mixture(
        documents, MixtureRecipe(levels(), 14), F.col("size")
    ).collect()
    assert [row.tokens_taken for row in sampled] == [4, 4, 4]


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        levels(web=-1)
