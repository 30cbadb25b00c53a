"""Shared corpus fixtures for the text operator tests."""

import pytest

from hydrolake.llm.corpus import read_table
from tests.llm.texts import DOCUMENT_SCHEMA, make_df, make_edge_case_documents


@pytest.fixture
def odd(spark):
    """A corpus of edge-case documents."""
    return make_edge_case_documents(spark)


@pytest.fixture
def empty(spark):
    """An empty corpus."""
    return make_df(spark, [], DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def sample_texts(spark, sample_snapshot):
    """The sample corpus texts, keyed by document id."""
    return dict(
        read_table(spark, sample_snapshot, "documents")
        .select("doc_id", "text")
        .collect()
    )
