"""Test spaced-seed decontamination against a brute-force sliding-window comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from hydrolake.llm import decontamination, queries
from hydrolake.llm.corpus import read_table
from hydrolake.llm.decontamination import SpacedSeeds, decontaminate, find_overlaps
from hydrolake.operators import joins
from tests.compare import assert_rows_equal
from tests.llm.texts import make_documents, make_df, generate_text

BENCHMARK_SCHEMA = "item_id long, text string"
# Broadcast thresholds in bytes, both too low for the full index of even a few benchmark items.
SEEDS_FIT, BLOOM_FILTER_FITS = 10_000, 1_000


def max_window_matches(text, item, window):
    matches = np.equal.outer(np.array(text.split(), str), np.array(item.split(), str))
    diagonals = (
        matches.diagonal(offset) for offset in range(1 - len(matches), matches.shape[1])
    )
    return int(
        max(np.convolve(diagonal, np.ones(window)).max() for diagonal in diagonals)
    )


def perturbed_excerpt(rng, item):
    words = item.split()[rng.randint(0, 10) :][: rng.randint(8, 18)]
    for position in rng.sample(range(len(words)), rng.randint(0, 4)):
        words[position] = "other"
    prefix, suffix = (
        generate_text(rng.random(), rng.randint(0, 3), "south") for _ in range(2)
    )
    return " ".join([prefix, *words, suffix])


@pytest.mark.parametrize(
    ("seeds", "broadcast_bytes"),
    [
        (SpacedSeeds(), 2**20),
        (SpacedSeeds(), SEEDS_FIT),
        (SpacedSeeds(), BLOOM_FILTER_FITS),
        (SpacedSeeds(), 0),
        (SpacedSeeds(14, 3), 2**20),
        (SpacedSeeds(8, 0), 2**20),
    ],
)
def test_overlaps_match_brute_force(spark, monkeypatch, seeds, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    items = [generate_text(i, 24) for i in range(3)]
    texts = [perturbed_excerpt(rng, rng.choice(items)) for _ in range(500)]
    match_counts = [
        (doc_id, item_id, max_window_matches(text, item, seeds.window))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = [
        row for row in match_counts if row[2] >= seeds.window - seeds.max_substitutions
    ]
    assert 100 < len(expected) < 400
    benchmark = make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    actual = find_overlaps(make_documents(spark, texts), benchmark, seeds)
    assert_rows_equal(actual.select("doc_id", "item_id", "agreeing_words"), expected)


def test_tolerates_two_substitutions_at_any_position(spark):
    words = generate_text(1, 13).split()
    texts = [
        padding
        + " ".join("other" if i in positions else word for i, word in enumerate(words))
        for positions in combinations(range(13), 2)
        for padding in ("", "mi ")
    ]
    benchmark = make_df(spark, [(1, " ".join(words))], BENCHMARK_SCHEMA)
    assert find_overlaps(make_documents(spark, texts), benchmark).count() == len(texts)


def test_short_items_require_full_exact_match(spark):
    items = {length: generate_text(length, length).split() for length in (7, 8, 10)}
    verbatim = [f"mi la {' '.join(words)} zo" for words in items.values()]
    altered = [" ".join([*words[:-1], "other"]) for words in items.values()]
    benchmark = make_df(
        spark, [(i, " ".join(words)) for i, words in items.items()], BENCHMARK_SCHEMA
    )
    actual = find_overlaps(make_documents(spark, verbatim + altered), benchmark)
    assert_rows_equal(
        actual.select("doc_id", "item_id", "agreeing_words"), [(1, 8, 8), (2, 10, 10)]
    )


def test_finds_sample_corpus_overlaps_without_python_udfs(
    spark, sample_snapshot, sample_texts
):
    items = dict(read_table(spark, sample_snapshot, "benchmark").collect())
    overlaps = queries.benchmark_overlaps(spark, sample_snapshot)
    actual = {(row.doc_id, row.item_id) for row in overlaps.collect()}
    exact_matches = {
        (d, i) for d, text in sample_texts.items() for i in items if items[i] in text
    }
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) < 0.05 * len(sample_texts)
    )
    plan = overlaps._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("broadcast_bytes", [SEEDS_FIT, BLOOM_FILTER_FITS])
def test_large_benchmark_shuffles_only_candidate_matches(
    spark, monkeypatch, broadcast_bytes
):
    join_input_counts = []

    def salted_join_spy(left, right, keys, how):
        join_input_counts.append((left.count(), right.count()))
        return joins.salted_join(left, right, keys, how)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(decontamination, "salted_join", salted_join_spy)
    item = generate_text(1, 30)
    clean_rows = [(i, generate_text(i, 100, "south")) for i in range(200)]
    documents = make_df(
        spark, [*clean_rows, *[(None, item)] * 100], "doc_id long, text string"
    )
    actual = find_overlaps(documents, make_df(spark, [(1, item)], BENCHMARK_SCHEMA))
    assert_rows_equal(actual.select("doc_id", "item_id"), [(None, 1)])
    (probe_count, _), (_, text_count) = join_input_counts
    assert probe_count < 1000 and text_count == 1


@pytest.mark.parametrize("broadcast_bytes", [2**20, SEEDS_FIT])
def test_handles_edge_case_rows(spark, monkeypatch, odd, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    uppercase_item = ", ".join(generate_text(5, 60).upper().split()[40:])
    long_text_suffix = " ".join(generate_text(9, 30_000).split()[-11:])
    items = [
        (1, uppercase_item),
        (1, uppercase_item),
        (None, generate_text(8, 30)),
        (2, None),
        (3, ""),
        (4, "12 34"),
    ]
    benchmark = make_df(spark, [*items, (5, long_text_suffix)], BENCHMARK_SCHEMA)
    benchmark = benchmark.selectExpr("*", "0 AS doc_id", "0 AS seed")
    actual = find_overlaps(odd, benchmark).select("doc_id", "item_id")
    assert_rows_equal(actual, [(5, 1), (-7, 1), (None, None), (2**62, 5)])
    decontaminated = decontaminate(odd, benchmark)
    assert decontaminated.collect() == [
        row for row in odd.collect() if row.doc_id in (1, 2, 3, 4, 6)
    ]


def test_handles_empty_benchmark_or_corpus(spark, odd, empty):
    assert (
        decontaminate(odd, make_df(spark, [], BENCHMARK_SCHEMA)).count() == odd.count()
    )
    assert (
        decontaminate(
            empty, make_df(spark, [(1, generate_text(1, 20))], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )


def test_window_requires_at_least_two_matching_words():
    with pytest.raises(ValueError):
        SpacedSeeds(window=5, max_substitutions=4)
