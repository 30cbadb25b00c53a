"""Build a training mixture from a raw corpus in five stages.

Each stage reads the full output of the previous one. All but the last keep the `documents` schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.llm import corpus
from hydrolake.llm.decontamination import decontaminate
from hydrolake.llm.language_id import filter_by_language, train_language_model
from hydrolake.llm.mixing import sample_mixture, word_count
from hydrolake.llm.secret_scan import redact_secrets
from hydrolake.llm.simhash import drop_near_duplicates
from hydrolake.session import session_builder
from hydrolake.sources.storage import ScratchFolder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on `lang` and keep documents mainly in a known language.

    Null texts and texts with no letters are dropped. Rows with a null `lang` are classified like
    any other, but if every `lang` is null the result is empty.
    """
    return filter_by_language(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, including identical rows, keeping each group's lowest id."""
    return drop_near_duplicates(docs, corpus.SHINGLE_WORDS, corpus.MAX_BIT_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontaminate(docs, corpus.read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`. No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, one row per document and epoch, dropping texts with no words."""
    return sample_mixture(docs, corpus.training_recipe(), word_count("text"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each as Parquet."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        scratch_dir = ScratchFolder(spark, name)
        docs = scratch_dir.store(stage(spark, docs, sf_dir))
        if previous_dir:
            previous_dir.discard()
        previous_dir = scratch_dir
    return docs


def main() -> None:
    """Run the pipeline from the command line or through `spark-submit`."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--corpus", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the training mixture"
    )
    args = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
