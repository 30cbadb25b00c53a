"""Test SimHash fingerprints, edges and duplicate groups against brute-force pairwise comparison."""

import random
import re
from pathlib import Path

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from hydrolake.llm import queries
from hydrolake.llm.components import connected_components
from hydrolake.llm.pigeonring import Ring, hamming_components
from hydrolake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from hydrolake.operators import skew
from hydrolake.sources.storage import get_checkpoint_dir
from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_ROWS, make_documents, make_df, generate_text


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_component_labels(ids, fingerprints, max_distance):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels, previous = np.array(ids), None
    while not np.array_equal(labels, previous):
        labels, previous = np.where(adjacency, labels, labels.max()).min(axis=1), labels
    return labels.tolist()


def test_sample_corpus_matches_reference(spark, sample_snapshot, sample_texts):
    ids = list(sample_texts)
    fingerprints = [reference_simhash(text) for text in sample_texts.values()]
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        reference_component_labels(ids, fingerprints, 4),
    )
    assert_rows_equal(queries.simhash_groups(spark, sample_snapshot), expected)


@settings(deadline=None, max_examples=300)
@given(st.sets(st.integers(0, 63), max_size=8), st.integers(0, 6), st.integers(1, 4))
def test_pigeonring_matches_exactly_the_pairs_within_distance(
    flipped_bits, max_distance, key_length
):
    ring = Ring(max_distance)
    difference = sum(1 << bit for bit in flipped_bits)
    is_match = any(
        difference & mask == 0
        and len(ring.linked(np.array([difference], np.uint64), start))
        for start in range(ring.segments)
        for mask in ring.key_masks(start, min(key_length, ring.segments))
    )
    assert is_match == (len(flipped_bits) <= max_distance)


def test_key_length_grows_with_corpus_size():
    assert [Ring(4).key_length(10**power) for power in (3, 7, 9, 11)] == [1, 2, 3, 4]


@pytest.mark.parametrize(("key_length", "tile_rows"), [(1, 2048), (1, 25), (3, 25)])
def test_groups_chained_and_densely_clustered_fingerprints(
    spark, key_length, tile_rows
):
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(100)]
    for _ in range(900):
        parent = values[0] if rng.random() < 0.3 else rng.choice(values)
        values.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        )
    nodes = sorted(set(map(signed, values)))
    fingerprints = make_df(spark, zip(nodes), "fingerprint long")
    roots = zip(nodes, reference_component_labels(nodes, nodes, 4))
    actual = hamming_components(fingerprints, 4, key_length, tile_rows)
    assert_rows_equal(actual, [(node, root) for node, root in roots if node != root])


def test_connected_components_handles_long_paths(spark):
    shuffled = random.Random(1).sample(range(300, 600), 300)
    edges = [
        *zip(range(299), range(1, 300)),
        *zip(shuffled, shuffled[1:]),
        (700, 700),
        (1, None),
    ]
    actual = connected_components(make_df(spark, edges, "one long, other long"))
    assert_rows_equal(
        actual, [(node, node // 300 * 300) for node in range(600) if node % 300]
    )


def test_keeps_one_document_per_duplicate_group(spark):
    original = generate_text(1, 3000)
    texts = [
        original + " ka",
        generate_text(2, 50),
        original.replace("tor", "TOR"),
        original,
    ]
    texts += ["a b", "A\nb"]
    deduplicated = drop_near_duplicates(make_documents(spark, texts))
    assert_rows_equal(deduplicated, [(doc_id, texts[doc_id]) for doc_id in (0, 1, 4)])


def test_large_duplicate_groups_match_reference_when_salted(spark, monkeypatch):
    monkeypatch.setattr(skew, "BUSY_KEY_ROWS", 3)
    near_duplicates = [
        f"{generate_text(1, 300)} {generate_text(i, 6)}" for i in range(100)
    ]
    texts = [
        *(generate_text(i, 30) for i in range(100)),
        *near_duplicates,
        *[generate_text(2, 40)] * 100,
    ]
    ids = range(len(texts))
    fingerprints = [reference_simhash(text) for text in texts]
    expected = zip(
        ids, map(signed, fingerprints), reference_component_labels(ids, fingerprints, 4)
    )
    assert_rows_equal(near_duplicate_groups(make_documents(spark, texts)), expected)


def test_cleans_up_fingerprint_checkpoint(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    assert drop_near_duplicates(make_documents(spark, ["a b", "A b", "c"])).count() == 2
    prefixes = {
        path.name.rsplit("-", 1)[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    }
    assert prefixes == {"hydrolake-components", "hydrolake-near-duplicates"}


def test_handles_edge_case_rows(odd):
    null_sentinel = 2**63 - 1
    ids = [row[0] for row in EDGE_CASE_ROWS]
    fingerprints = [reference_simhash(row[1]) for row in EDGE_CASE_ROWS]
    groups = reference_component_labels(
        [null_sentinel if i is None else i for i in ids], fingerprints, 4
    )
    groups = [None if group == null_sentinel else group for group in groups]
    assert_rows_equal(
        near_duplicate_groups(odd), zip(ids, map(signed, fingerprints), groups)
    )
    expected = {row for row, group in zip(odd.collect(), groups) if row.doc_id == group}
    assert_rows_equal(drop_near_duplicates(odd), expected)


def test_handles_empty_input(empty):
    assert (
        near_duplicate_groups(empty).count() == drop_near_duplicates(empty).count() == 0
    )
