"""Test BWT merging against a naive suffix sort and span removal against a full substring index."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hydrolake.llm import bwt, queries
from hydrolake.llm.repeated_spans import remove_repeated_spans
from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_ROWS, make_documents, generate_text


def reference_remove_spans(rows, min_length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - min_length + 1):
            first_doc_ids.setdefault(text[start : start + min_length], doc_id)
    for doc_id, text in texts:
        is_removed = np.zeros(len(text), bool)
        for start in range(0 if doc_id is None else len(text) - min_length + 1):
            if first_doc_ids[text[start : start + min_length]] < doc_id:
                is_removed[start : start + min_length] = True
        bounds = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        spans = [
            {"start": start, "end": end}
            for start, end in zip(bounds[::2], bounds[1::2])
        ]
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~is_removed
        ].tobytes()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab\0", min_size=1, max_size=70), min_size=1, max_size=4),
    st.integers(1, 60),
)
def test_merge_sorts_suffixes_and_computes_lcp_array(texts, depth):
    shards = [
        bwt.transform_shard(np.frombuffer(text.encode(), np.uint8), depth)
        for text in texts
    ]
    merged = bwt.merge_shards(shards, depth)
    prefixes = [
        (text * (depth + 1))[i : i + depth] for text in texts for i in range(len(text))
    ]
    ordered = [prefixes[position] for position in merged.positions]
    assert ordered == sorted(prefixes) and sorted(merged.positions) == list(
        range(len(prefixes))
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(["", *ordered], ordered)
    ]
    assert merged.common_prefixes.tolist() == expected_lcp
    assert len(merged.intervals(depth)) - 1 == len(set(prefixes))


def test_sample_corpus_matches_reference(spark, sample_snapshot, sample_texts):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_remove_spans(
            sample_texts.items(), 50
        )
    ]
    assert_rows_equal(queries.repeated_span_removal(spark, sample_snapshot), expected)


def test_span_removal_boundary_cases(spark):
    line = "".join(random.Random(1).choices("abcdefgh", k=200))
    texts = [line[:60], line[60:120], line[30:90], f"[{line[:49]}]", f"<{line[:50]}>"]
    texts += [
        line[130:190] * 2,
        "é" * 30,
        "xÉ" + "é" * 25 + "è",
        line[:55] + line[60:115],
    ]
    actual = remove_repeated_spans(make_documents(spark, texts))
    assert_rows_equal(actual, reference_remove_spans(enumerate(texts), 50))
    kept_bytes = [row.kept for row in sorted(actual.collect())]
    assert kept_bytes[2:6] == [
        texts[2].encode(),
        texts[3].encode(),
        b"<>",
        texts[5].encode(),
    ]


@pytest.mark.parametrize(("length", "home_capacity"), [(5, 4096), (12, 6), (50, 3)])
def test_handles_frequent_substrings_requiring_multiple_passes(
    spark, length, home_capacity
):
    rng = random.Random(length)
    parts = [generate_text(i, rng.randint(1, 14)) for i in range(12)] + [
        "ab" * 40,
        "a" * 300,
        "x",
        "é",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 7))) for _ in range(200)]
    texts += [generate_text(99, 40)] * 100
    rng.shuffle(texts)
    actual = remove_repeated_spans(make_documents(spark, texts), length, home_capacity)
    assert_rows_equal(actual, reference_remove_spans(enumerate(texts), length))


def test_removes_very_long_duplicate_spans(spark):
    long_text = generate_text(1, 25_000)
    texts = [
        long_text,
        "-" * 100_000,
        long_text[:70_000] + "!" + long_text[70_000:],
        "-" * 90_000,
    ]
    assert_rows_equal(
        remove_repeated_spans(make_documents(spark, texts)),
        reference_remove_spans(enumerate(texts), 50),
    )


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    assert_rows_equal(
        remove_repeated_spans(odd), reference_remove_spans(EDGE_CASE_ROWS, 50)
    )
    assert remove_repeated_spans(empty).count() == 0
