"""Test secret scanning against Python regexes and a naive Shannon entropy calculation.

All credentials in this file are fake.
"""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hydrolake.llm import queries
from hydrolake.llm.secret_scan import (
    CHARACTER_CLASSES,
    max_window_entropy,
    redact_secrets,
    find_secret_spans,
)
from tests.compare import assert_rows_equal
from tests.llm.texts import make_documents, generate_text

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
RANDOM_KEY = "q7Zp2LxV9mKd4RtB8wYc3NfH6sJg"


def reference_base_findings(doc_id, text):
    matches_by_kind = {
        "assign": [
            match
            for match in SECRET_ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= 8
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 16
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32
        ],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    serialized = ",".join(
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    )
    return (
        doc_id,
        *map(len, matches_by_kind.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def find_secrets(spark, texts, **options):
    spans_df = make_documents(spark, texts).select(
        "text", find_secret_spans(F.col("text"), **options)
    )
    return [
        [(s.kind, text[s.start : s.end]) for s in spans]
        for text, spans in spans_df.collect()
    ]


def assert_base_findings(findings, texts):
    assert_rows_equal(
        findings.drop("spans", "n_entropy"),
        [reference_base_findings(*row) for row in texts],
    )
    for row in findings.collect():
        base_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("entropy:")
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256


def test_scans_sample_corpus_without_python_udfs_or_shuffles(
    spark, sample_snapshot, sample_texts
):
    findings = queries.secret_findings(spark, sample_snapshot)
    assert_base_findings(findings, sample_texts.items())
    plan = findings._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_handles_adjacent_overlapping_and_too_short_matches(spark, tmp_path):
    parts = [
        "token",
        "API_key",
        "PassWd",
        "ſecret",
        "toKen",
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "😀",
    ]
    parts += [
        "token=",
        "secret:",
        "AKIA",
        "Q7Z2X9",
        "0123abcd0123abcd",
        "beef0",
        "\n",
        "é",
        ".",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(1500)]
    texts += [
        "AKIA" + "B" * 11,
        "AKIA" + "B" * 12,
        "a" * 31,
        "a" * 32,
        "token=secret:12345678",
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_base_findings(
        queries.secret_findings(spark, str(tmp_path)), enumerate(texts)
    )


@pytest.mark.parametrize("characters", CHARACTER_CLASSES)
def test_incremental_max_window_entropy_matches_reference(spark, characters):
    rng, width = random.Random(1), characters.window
    alphabets = (
        rng.sample(characters.alphabet, rng.randint(1, 22)) for _ in range(100)
    )
    texts = [
        "".join(rng.choices(alphabet, k=width + rng.randint(0, 60)))
        for alphabet in alphabets
    ]
    max_entropies = [
        max(entropy(t[i : i + width]) for i in range(len(t) - width + 1)) for t in texts
    ]
    actual = make_documents(spark, texts).select(
        "doc_id", max_window_entropy(F.col("text"), characters)
    )
    assert_rows_equal(actual, enumerate(max_entropies), tolerance=1e-6)


def test_detects_high_entropy_strings_without_pattern_match(spark):
    padded = "x" * 100 + RANDOM_KEY + "x" * 100
    texts = [
        f"😀 see {RANDOM_KEY}.",
        "key.9F3A07C1E85B2D6490AF71",
        padded,
        "ab" * 12 + "1",
    ]
    assert find_secrets(spark, texts) == [
        [("entropy", RANDOM_KEY)],
        [("entropy", "9F3A07C1E85B2D6490AF71")],
        [("entropy", padded)],
        [],
    ]


def test_allow_list_suppresses_only_entropy_findings(spark):
    false_positives = [
        "QuickBrownFoxJumpsOverLazyDog",
        "docs/quick-brown/fox_jumps/lazy-view",
        "31415926535897932384620710",
        f"EXAMPLE{RANDOM_KEY}",
        "abcdefghijklmnopqrstuvwxyz012345",
    ]
    assert all(find_secrets(spark, false_positives, allow_list=[]))
    assert not any(find_secrets(spark, false_positives))
    assert find_secrets(spark, ["token=example1"]) == [[("assign", "token=example1")]]


def test_redacts_overlapping_spans_once(spark):
    digest = hashlib.sha1(b"made up").hexdigest()
    texts = [
        f'é token = "{digest}" and {RANDOM_KEY}',
        f"{RANDOM_KEY} 😀 b",
        "plain",
        "",
        None,
    ]
    expected = ['é [REDACTED]" and [REDACTED]', "[REDACTED] 😀 b", "plain", "", None]
    assert_rows_equal(redact_secrets(make_documents(spark, texts)), enumerate(expected))


def test_redacts_thousands_of_secrets_in_one_document(spark):
    lines = [generate_text(i, 5) for i in range(5000)]
    text = "".join(f"{line} password={i:08d}\n" for i, line in enumerate(lines))
    expected = "".join(f"{line} [REDACTED]\n" for line in lines)
    assert redact_secrets(make_documents(spark, [text])).first().text == expected


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    assert redact_secrets(odd).collect() == odd.collect()
    assert redact_secrets(empty).count() == 0
