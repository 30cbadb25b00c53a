"""Queries that run each operator on its full input table in a corpus directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.llm import corpus
from hydrolake.llm.corpus import read_table
from hydrolake.llm.decontamination import find_overlaps
from hydrolake.llm.inner_products import quantize, top_inner_products
from hydrolake.llm.labels import in_fold
from hydrolake.llm.language_id import train_language_model
from hydrolake.llm.mixing import sample_mixture, word_count
from hydrolake.llm.quality import train_quality_model
from hydrolake.llm.repeated_spans import remove_repeated_spans
from hydrolake.llm.secret_scan import ENTROPY_KIND, RULES, find_secret_spans
from hydrolake.llm.simhash import near_duplicate_groups
from hydrolake.llm.token_counts import PieceModel, count_tokens
from hydrolake.llm.toxicity import train_toxicity_model

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 25% from training."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    model = train_quality_model(
        documents, _read_training_labels(spark, sf_dir, "quality", held_out)
    )
    return _classify_documents(documents, held_out, model.score("text"), threshold=0.7)


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    model = PieceModel.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    counts = count_tokens(read_table(spark, sf_dir, "documents"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 20% from training."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(0, 5)
    model = train_toxicity_model(
        documents, _read_training_labels(spark, sf_dir, "toxic", held_out)
    )
    return _classify_documents(documents, held_out, model.score("text"), threshold=0.5)


def highest_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 50th embedding, return the top 5 other embeddings by quantised inner product."""
    vector = quantize("embedding", scale=256).alias("vector")
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's main language and language count, holding out 25% from training."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = train_language_model(documents.filter(~held_out)).identify("text")
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.size("found.mixture").alias("n_languages"),
    )


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents containing a benchmark passage, paired with the matching benchmark item."""
    documents = read_table(spark, sf_dir, "documents")
    return find_overlaps(documents, read_table(spark, sf_dir, "benchmark"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    documents = read_table(spark, sf_dir, "documents")
    groups = near_duplicate_groups(
        documents, corpus.SHINGLE_WORDS, corpus.MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its rule matches, and all spans."""
    documents = read_table(spark, sf_dir, "documents")
    scanned = documents.select(
        "doc_id", find_secret_spans(F.col("text")).alias("found")
    )
    rule_matches = F.filter("found", lambda span: span["kind"] != ENTROPY_KIND)
    return scanned.select(
        "doc_id",
        *(_count_spans_of_kind(rule.kind) for rule in RULES),
        F.sha2(_format_spans(rule_matches), 256).alias("base_sha256"),
        _format_spans(F.col("found")).alias("spans"),
        _count_spans_of_kind(ENTROPY_KIND),
    )


def repeated_span_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated spans of 50+ bytes and return per-document stats and an output digest."""
    cleaned = remove_repeated_spans(
        read_table(spark, sf_dir, "documents"), min_length=50
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample the training mixture and return the document, epoch and word count of each draw."""
    documents = read_table(spark, sf_dir, "documents")
    sampled = sample_mixture(documents, corpus.training_recipe(), word_count("text"))
    return sampled.select(
        "doc_id",
        corpus.domain().alias("domain"),
        *("lang", "source", "epoch", "shuffle_key", "n_tokens", "tokens_taken"),
    )


def _read_training_labels(
    spark: SparkSession, sf_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _classify_documents(
    documents: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _count_spans_of_kind(kind: str) -> Column:
    spans = F.filter("found", lambda span: span["kind"] == kind)
    return F.size(spans).cast("long").alias(f"n_{kind}")


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    return F.array_join(F.transform(spans, format_span), ",")
