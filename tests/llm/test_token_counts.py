"""Test token counts against running SentencePiece directly on each full document."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece

from hydrolake.llm import queries
from hydrolake.llm.token_counts import PieceModel, count_tokens
from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def expected_token_counts(model_file, rows):
    processor = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    return [
        (doc_id, len(text.encode()), len(processor.encode(text)))
        for doc_id, text in texts
    ]


def test_sample_corpus_matches_reference(
    spark, sample_snapshot, sample_texts, model_file
):
    counts = expected_token_counts(model_file, sample_texts.items())
    expected = [(*row, row[2] > 4096) for row in counts]
    assert_rows_equal(queries.token_counts(spark, sample_snapshot), expected)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 500, 2**20])
def test_handles_irregular_whitespace_across_broadcast_thresholds(
    spark, model_file, max_broadcast_bytes
):
    parts = [
        " ",
        " ",
        " " * 17,
        "\n",
        "\r",
        "\t",
        "▁",
        "the",
        "ing",
        ";",
        "<s>",
        "</s>",
        "😀",
        "7",
    ]
    parts += ["\x00", " ", "<0x0A>", "中", "é", "�"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(1500)]
    model = PieceModel.load(model_file)
    counts = count_tokens(make_documents(spark, texts), model, max_broadcast_bytes)
    assert_rows_equal(counts, expected_token_counts(model_file, enumerate(texts)))


def test_handles_edge_case_rows(odd, model_file):
    counts = count_tokens(odd, PieceModel.load(model_file), max_broadcast_bytes=1000)
    assert_rows_equal(counts, expected_token_counts(model_file, EDGE_CASE_ROWS))


def test_handles_empty_input_and_null_or_empty_text(spark, empty, model_file):
    model = PieceModel.load(model_file)
    assert_rows_equal(count_tokens(empty, model), [])
    assert_rows_equal(
        count_tokens(make_documents(spark, [None, ""]), model), [(0, 0, 0), (1, 0, 0)]
    )


def test_rejects_model_that_collapses_whitespace(model_file, tmp_path):
    # Appending these bytes to a serialized model enables its remove_extra_whitespaces option.
    patched_model_file = tmp_path / "collapsing.model"
    patched_model_file.write_bytes(model_file.read_bytes() + b"\x1a\x02\x20\x01")
    with pytest.raises(ValueError, match="normalisation"):
        PieceModel.load(patched_model_file)
