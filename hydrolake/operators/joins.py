"""Null-safe joins that handle key skew."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.operators.skew import KeySpread

# Maximum in-memory size of a broadcast table, including per-row hash table overhead.
MAX_BROADCAST_BYTES = 128 * 2**20
_BYTES_ADDED_PER_ROW = 48

# With fewer bits per key, a Bloom filter has too many false positives to be worth broadcasting.
_MIN_FILTER_BITS = 2
_MAX_FILTER_PROBES = 8

# Number of salt buckets per hot key in a salted join.
_SALTS = 256


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on null-safe equality of `keys`, keeping the left side's key columns.

    `how` is `inner`, `left`, `semi` or `anti`, and `right` should have few rows per key.

    A null-safe join shuffles on derived expressions, so it does not share partitioning with
    adjacent aggregations. This lets adaptive query execution (AQE) split a hot key on the left
    across tasks, which it will not do for a plain join next to a `groupBy` on the same key.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run `null_safe_join`, salting any hot keys on the left side.

    AQE detects skew by compressed size, so it underestimates skew from duplicate rows. Here,
    hot-key rows are salted by position, and the few matching right rows are replicated for each
    salt. Detecting hot keys takes one quick pass over the left side.
    """
    is_hot_key = KeySpread.of(left, keys).is_busy
    if is_hot_key is None:
        return null_safe_join(left, right, keys, how)
    num_salts = F.when(is_hot_key, _SALTS).otherwise(1)
    # Sort hot-key rows deterministically so they get the same salts if a task is retried.
    row = F.struct(*left.columns)
    order_by = (
        F.when(is_hot_key, value).asc_nulls_last() for value in (F.xxhash64(row), row)
    )
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), num_salts)
    salted_left = left.sortWithinPartitions(*order_by).withColumn("_salt", salt)
    replicated_right = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(salted_left, replicated_right, [*keys, "_salt"], how).drop(
        "_salt"
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` fits the broadcast limit, using its JSON size as an estimate.

    This triggers a scan, so `df` should be cheap to recompute.
    """
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    return _fits_broadcast(
        *df.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of `df` is within the broadcast limit."""
    return F.broadcast(df) if is_broadcastable(df) else df


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key, sized once for reuse in joins with large tables.

    Uses a broadcast join if the table is small, and a salted shuffle join otherwise.
    """

    table: DataFrame
    keys: Sequence[str]
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame, *keys: str) -> "Lookup":
        """Create a lookup. Scans `table` to measure it, so it should be cheap to recompute."""
        return cls(table, keys, is_broadcastable(table))

    def join(self, left: DataFrame, how: str) -> DataFrame:
        """Run a null-safe join with this table on the right."""
        if self.is_small:
            return null_safe_join(left, F.broadcast(self.table), self.keys, how)
        return salted_join(left, self.table, self.keys, how)


def prefilter_by_keys(
    stored: DataFrame, batch: DataFrame, key: str, batch_rows: int
) -> DataFrame:
    """Cheaply filter out stored rows that cannot match `batch` on `key`.

    Filtering during the scan reduces the data shuffled by the subsequent join. `batch_rows` is an
    upper bound on the batch's row count. If the key hashes fit the broadcast limit, they are used
    in a semi join. Batches up to 28 times that size use a Bloom filter within the same limit, which
    allows false positives. For larger batches, `stored` is returned unfiltered.
    """
    if fits_exact_key_filter(batch_rows):
        hashes = batch.select(F.xxhash64(key).alias("_key_hash"))
        return stored.join(
            F.broadcast(hashes), F.xxhash64(key) == F.col("_key_hash"), "semi"
        )

    num_words = MAX_BROADCAST_BYTES // (16 + _BYTES_ADDED_PER_ROW)
    bits_per_key = 64 * num_words / batch_rows
    if bits_per_key < _MIN_FILTER_BITS:
        return stored
    # Blocked Bloom filter: a key's bits share one 64-bit word, so it can be probed with a join.
    word = F.pmod(F.xxhash64(key), F.lit(num_words))
    mask = _bit_mask(key, min(round(bits_per_key * math.log(2)), _MAX_FILTER_PROBES))
    bloom_filter = batch.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    may_match = (word == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return stored.join(F.broadcast(bloom_filter), may_match, "semi")


def fits_exact_key_filter(batch_rows: int) -> bool:
    """Return whether `prefilter_by_keys` is exact at this batch size, barring hash collisions."""
    return _fits_broadcast(batch_rows, 8 * batch_rows)


def _bit_mask(key: str, num_bits: int) -> Column:
    """Build a 64-bit mask with up to `num_bits` bits set at positions taken from the key's hash."""
    positions = (
        f"int(shiftright(xxhash64({key}, 1), {6 * bit}) & 63)"
        for bit in range(num_bits)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))


def _fits_broadcast(rows: int, data_bytes: int) -> bool:
    return data_bytes + rows * _BYTES_ADDED_PER_ROW <= MAX_BROADCAST_BYTES
