"""Test language identification and mixture proportions on held-out and mixed-language texts."""

import numpy as np
import pytest

from hydrolake.llm import queries
from hydrolake.llm.corpus import read_table
from hydrolake.llm.language_id import (
    infer_mixtures,
    filter_by_language,
    train_language_model,
)
from tests.llm.texts import SYLLABLES, make_documents, make_df, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(i, 200, language), language)
        for language in SYLLABLES
        for i in range(5)
    ]
    return train_language_model(make_df(spark, rows, "text string, lang string"))


def identify_languages(model, documents):
    return [row[0] for row in documents.select(model.identify("text")).collect()]


def make_mixed_language_text(**word_counts):
    return " ".join(
        generate_text(77, count, language) for language, count in word_counts.items()
    )


def test_held_out_accuracy(spark, sample_snapshot):
    labels = dict(
        read_table(spark, sample_snapshot, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = queries.language_predictions(spark, sample_snapshot).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_recovers_mixture_languages_and_proportions(spark, model):
    texts = [
        make_mixed_language_text(north=300),
        make_mixed_language_text(north=90, south=210),
        make_mixed_language_text(north=50, south=100, east=350),
        make_mixed_language_text(south=400, east=1),
        make_mixed_language_text(north=20_000, east=30_000),
    ]
    predictions = identify_languages(model, make_documents(spark, texts))
    assert [row.lang for row in predictions] == [
        "north",
        "south",
        "east",
        "south",
        "east",
    ]
    assert [row.mixture for row in predictions] == [
        {"north": 1},
        pytest.approx({"north": 0.3, "south": 0.7}, abs=0.01),
        pytest.approx({"north": 0.1, "south": 0.2, "east": 0.7}, abs=0.01),
        {"south": 1},
        pytest.approx({"north": 0.4, "east": 0.6}, abs=0.01),
    ]


def test_proportions_match_grid_search():
    rng = np.random.default_rng(1)
    likelihoods = rng.uniform(0.01, 0.2, (2, 400))
    likelihoods[(rng.random(400) < 0.35).astype(int), np.arange(400)] = 1
    grid = np.linspace(0, 1, 1001)
    log_likelihoods = np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(
        axis=1
    )
    proportions, _ = infer_mixtures(likelihoods, np.array([0, 400]))
    assert proportions[0, 0] == pytest.approx(grid[log_likelihoods.argmax()], abs=0.002)


def test_filter_drops_excluded_languages_and_evenly_mixed_texts(spark, model):
    texts = [
        make_mixed_language_text(north=50),
        make_mixed_language_text(east=50),
        make_mixed_language_text(north=40, south=40, east=40),
        "1 + 1",
        None,
    ]
    documents = make_documents(spark, texts)
    assert [row.doc_id for row in filter_by_language(documents, model).collect()] == [
        0,
        1,
    ]
    assert [
        row.doc_id for row in filter_by_language(documents, model, ["east"]).collect()
    ] == [1]


def test_handles_edge_case_rows(odd):
    model = train_language_model(odd)
    predictions = identify_languages(model, odd)
    assert [row.lang for row in predictions] == [
        *("und", "und", "und", "und", "north", "north"),
        *("south", "south", "north", "und", "north", "north"),
    ]
    assert all(
        row.score == 0 if row.lang == "und" else 0.9 < row.score <= 1
        for row in predictions
    )
    expected = [
        row
        for row, prediction in zip(odd.collect(), predictions)
        if prediction.lang != "und"
    ]
    assert filter_by_language(odd, model).collect() == expected


def test_model_trained_on_empty_corpus_predicts_undetermined(odd, empty, model):
    empty_model = train_language_model(empty)
    assert {row.lang for row in identify_languages(empty_model, odd)} == {"und"}
    assert (
        filter_by_language(odd, empty_model).count()
        == filter_by_language(empty, model).count()
        == 0
    )
