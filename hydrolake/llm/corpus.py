"""Parquet table access and preprocessing settings for a corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.llm.mixing import MixtureLevel, MixtureRecipe
from hydrolake.sources.storage import join_path

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

# Sources by domain. Unlisted sources default to "web".
DOMAIN_SOURCES = {
    "books": ("src10", "src11", "src12", "src13"),
    "news": ("src14", "src15", "src16", "src17"),
    "science": ("src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.2, "news": 0.15, "science": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `embeddings`."""
    return spark.read.parquet(join_path(corpus_dir, f"{table}.parquet"))


def domain() -> Column:
    """Map a document's `source` to its domain."""
    cases = (
        F.when(F.col("source").isin(*sources), name)
        for name, sources in DOMAIN_SOURCES.items()
    )
    return F.coalesce(*cases, F.lit("web"))


def training_recipe() -> MixtureRecipe:
    """Build a recipe with a token budget of 80% of the corpus and at most 2 epochs per document."""
    levels = [
        MixtureLevel(domain(), DOMAIN_WEIGHTS),
        MixtureLevel(F.col("lang"), LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel(F.col("source")),
    ]
    return MixtureRecipe(levels, corpus_share=0.8, max_epochs=2)
