"""Test the corpus pipeline on a synthetic corpus with a targeted case for each stage."""

import pytest

import corpus_pipeline
from tests.llm.texts import DOCUMENT_SCHEMA, make_df, generate_text

BENCHMARK_TEXT = generate_text(1000, 30)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = make_df(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def run_stages(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        yield docs


def test_each_stage_affects_only_its_target_documents(spark, folder):
    texts = {i: generate_text(i, 1500 if i == 0 else 60) for i in range(40)}
    texts |= {
        50: "404 - 500",
        51: texts[1],
        52: texts[0] + " ka",
        53: f"{generate_text(53, 60)} {BENCHMARK_TEXT}",
    }
    # This is a fake password, used only for testing.
    texts[54] = f"{generate_text(54, 60)} password=hunter2hunter2"
    rows = [(i, text, "north", f"src{i % 20}", len(text)) for i, text in texts.items()]
    docs = make_df(spark, rows, DOCUMENT_SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")

    *stage_outputs, mixture = run_stages(spark, docs, folder)
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    dropped_ids = [
        set(texts) - {row.doc_id for row in df.collect()} for df in stage_outputs
    ]
    assert dropped_ids == [{50}, {50, 51, 52}, {50, 51, 52, 53}, {50, 51, 52, 53}]
    cleaned = {row.doc_id: row for row in stage_outputs[-1].collect()}
    assert [i for i, row in cleaned.items() if row.text != texts[i]] == [54]
    assert cleaned[54].text.endswith(" [REDACTED]") and cleaned[54].n_chars == len(
        cleaned[54].text
    )

    sampled = sorted(mixture.collect())
    total_words = sum(len(row.text.split()) for row in cleaned.values())
    assert sum(row.tokens_taken for row in sampled) == int(0.8 * total_words)
    assert all(row.text == cleaned[row.doc_id].text for row in sampled)
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sampled


def test_preserves_schema_for_edge_case_rows(spark, odd, folder):
    *stage_outputs, mixture = run_stages(spark, odd, folder)
    assert all(df.dtypes == odd.dtypes for df in stage_outputs)
    assert mixture.count() > 0


def test_handles_empty_input(spark, empty, folder):
    empty.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
