"""Benchmark contamination detection using spaced seeds, tolerant of word substitutions.

Uses only built-in Spark functions, so no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    prefilter_by_keys,
    salted_join,
)
from hydrolake.sources.storage import materialized, stored

_WORD = r"[\p{L}\p{N}]+"
# The match bitmask for all positions around a hit must fit in a single long.
_MAX_WINDOW = 32


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks guaranteed to hit any `window` of words with at most `max_substitutions`.

    The window is split into `max_substitutions + 2` blocks, so at least two match exactly. There
    is one mask per possible distance between those blocks, and it skips the positions in between.

    An item too short for such a window must match in full, and must have at least `min_item_words`
    words and span two blocks. Shorter phrases occur in clean texts by chance.
    """

    window: int = 13
    max_substitutions: int = 2
    min_item_words: int = 8

    def __post_init__(self) -> None:
        if not 2 <= self._blocks <= self.window <= _MAX_WINDOW:
            raise ValueError(
                f"a window has up to {_MAX_WINDOW} words, of which two must agree"
            )

    @property
    def masks(self) -> list[list[int]]:
        """The word offsets hashed by each mask."""
        first_block = range(self._block_words)
        gaps = (distance * self._block_words for distance in range(1, self._blocks))
        return [
            [*first_block, *(gap + position for position in first_block)]
            for gap in gaps
        ]

    @property
    def surroundings(self) -> range:
        """The word offsets, relative to a hit, covered by the windows that can contain it."""
        return range(2 * self._block_words - self.window, self.window)

    def words_to_agree(self, item_length: Column) -> Column:
        """Return the number of matches required per window for an item of `item_length` words."""
        full_match_length = F.greatest(item_length, F.lit(self.min_item_words))
        return F.least(full_match_length, F.lit(self.window - self.max_substitutions))

    @property
    def _blocks(self) -> int:
        return self.max_substitutions + 2

    @property
    def _block_words(self) -> int:
        return self.window // self._blocks


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (`item_id`, `text`).

    A pair overlaps if some alignment has at most `max_substitutions` mismatches in `window`
    consecutive words, or matches every word of a short item. Positions outside either text count
    as mismatches. Words are case-insensitive runs of letters and digits. Each row has `doc_id`,
    `item_id`, `first_word` and `last_word` (the first and last verified hits in the document), and
    `agreeing_words` (the match count of the best window).

    Null texts and texts too short to reach the match threshold never overlap. Rows with the same
    id, including null, are reported as one. Other columns are ignored.
    """
    index = _build_seed_index(benchmark, seeds)
    if is_broadcastable(index):
        probes = _with_seeds(documents.select("doc_id", _word_hashes()), seeds)
        hits = probes.join(F.broadcast(index), "seed")
    else:
        hits = _with_words(_shuffle_join_hits(documents, index, seeds), documents)

    windows = hits.withColumn("agreement", _agreement_bits(seeds))
    windows = windows.withColumn("window", F.explode(_window_bits(seeds)))
    match_count = F.bit_count(F.col("agreement").bitwiseAND(F.col("window")))
    verified = windows.filter(match_count >= F.col("needed"))
    return verified.groupBy("doc_id", "item_id").agg(
        F.min("position").alias("first_word"),
        F.max("position").alias("last_word"),
        F.max(match_count).alias("agreeing_words"),
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop rows whose `doc_id` is reported by `find_overlaps`, leaving other rows unchanged."""
    overlap_ids = find_overlaps(documents, benchmark, seeds).select("doc_id")
    contaminated = broadcast_if_small(stored(overlap_ids, "contaminated"))
    return documents.join(
        contaminated, documents["doc_id"].eqNullSafe(contaminated["doc_id"]), "anti"
    )


def _shuffle_join_hits(
    documents: DataFrame, index: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Find seed hits in an index too large to broadcast. The result omits the `words` column.

    The scan is prefiltered by seed, so only candidate hits are shuffled. Skewed seeds are salted.
    """
    probes = _with_seeds(documents.select("doc_id", _version(), _word_hashes()), seeds)
    with materialized(index) as index:
        prefiltered = prefilter_by_keys(
            probes.drop("words"), index, "seed", index.count()
        )
        with materialized(prefiltered.distinct()) as candidates:
            return stored(
                salted_join(candidates, index, ["seed"], "inner"), "seed-hits"
            )


def _with_words(hits: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each hit to its document's `words`, deduplicating repeated document rows first."""
    hit_ids = hits.select("doc_id").distinct()
    join_keys = ["doc_id", "version"]
    texts = prefilter_by_keys(
        documents.select("doc_id", "text"), hit_ids, "doc_id", hit_ids.count()
    )
    words = texts.select("doc_id", _version(), _word_hashes()).dropDuplicates(join_keys)
    return salted_join(hits, words, join_keys, "inner")


def _version() -> Column:
    """Return a content hash that distinguishes different texts with the same id."""
    return F.xxhash64("text").alias("version")


def _word_hashes() -> Column:
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)
    return F.transform(words, lambda word: F.xxhash64(word)).alias("words")


def _word_at(offset: int) -> Column:
    return F.get("words", F.col("position") + offset)


def _with_seeds(texts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Explode to one row per `position` and mask, hashing the selected words into `seed`."""
    positions = F.sequence(F.lit(0), F.array_size("words"))
    hashes = (
        F.when(
            _word_at(mask[-1]).isNotNull(),
            F.xxhash64(F.lit(mask_id), *map(_word_at, mask)),
        )
        for mask_id, mask in enumerate(seeds.masks)
    )
    exploded = texts.withColumn("position", F.explode(positions))
    return exploded.withColumn("seed", F.explode(F.array(*hashes))).filter(
        F.col("seed").isNotNull()
    )


def _build_seed_index(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    items = _with_seeds(benchmark.select("item_id", _word_hashes()), seeds)
    context = F.array(*map(_word_at, seeds.surroundings))
    min_matches = seeds.words_to_agree(F.array_size("words")).alias("needed")
    return items.select(
        "seed", "item_id", context.alias("item_words"), min_matches
    ).distinct()


def _agreement_bits(seeds: SpacedSeeds) -> Column:
    """Build a bitmask of the positions around a hit where the document and item words match."""
    return sum(
        F.when(_word_at(offset) == F.col("item_words")[bit], 1 << bit)
        .otherwise(0)
        .cast("long")
        for bit, offset in enumerate(seeds.surroundings)
    )


def _window_bits(seeds: SpacedSeeds) -> Column:
    starts = range(len(seeds.surroundings) - seeds.window + 1)
    return F.array(
        *(F.lit((2**seeds.window - 1) << start).cast("long") for start in starts)
    )
