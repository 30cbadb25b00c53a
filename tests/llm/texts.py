"""Helpers for building small test corpora. All prose is generated from random syllables."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hydrolake.sources.frames import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "north": ("ka", "tor", "sk", "ul", "bjø", "rn", "vik", "hal", "ström", "gud"),
    "south": ("mi", "la", "zo", "pe", "ña", "qui", "do", "ce", "lle", "ía"),
    "east": ("жи", "ва", "но", "ст", "ро", "ки", "мы", "де", "лу", "ча"),
}
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "label",
        "score",
        "version",
        "words",
        "position",
        "seed",
        "item_id",
        "fingerprint",
    ),
    *("member", "row", "path", "tokens", "epoch", "start", "found", "removed", "a.b"),
)


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate deterministic text with `num_words` words in the given synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return create_small_df(spark, rows, StructType.fromDDL(schema))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at zero."""
    return make_df(spark, enumerate(texts), "doc_id long, text string")


EDGE_CASE_ROWS = [
    (1, None, "north", "a", None),
    (2, "", None, "a", 0),
    (3, " \t\n", "north", None, 3),
    (4, "12 34 !?", "south", "b", 8),
    (5, generate_text(5, 60), "north", "a", None),
    (5, generate_text(5, 60), "north", "a", None),
    (6, generate_text(6, 40, "south"), "south", "b", 1),
    (6, generate_text(7, 50, "south"), "south", "b", 1),
    (None, generate_text(8, 30), "north", "a", 1),
    (None, None, None, None, None),
    (-7, "▁😀 İß\x00é  中文\r\n" + generate_text(5, 60), None, None, 1),
    (2**62, generate_text(9, 30_000), "north", "a", 1),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and very long texts, duplicate rows and IDs, and column name collisions."""
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return make_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA).select("*", *extra_columns)
