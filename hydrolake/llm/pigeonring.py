"""Cluster 64-bit fingerprints by Hamming distance using the pigeonring principle.

Split the bits into a ring of m segments. If two fingerprints differ in at most d bits, there is a
segment from which every chain of l consecutive segments differs in at most l * d / m bits (Qin and
Xiao, 2018). The chain's prefix is the blocking key on which Spark groups candidates. The rest of
the chain prunes pairs within each group before the full Hamming distance check.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.batches import group_count, offsets_to_parent_indices, run_offsets
from hydrolake.llm.components import connected_components
from hydrolake.operators.joins import Lookup
from hydrolake.sources.storage import materialized

BITS = 64
MAX_DISTANCE = 15
_EXPECTED_BUCKET_ROWS = 256
_MAX_KEY_SEGMENTS = 5
_ROWS_PER_GROUP = 250_000


@dataclass(frozen=True)
class Ring:
    """A ring of `max_distance + 1` segments, so a chain's first segment must match exactly."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= MAX_DISTANCE:
            raise ValueError(f"the distance must lie between 0 and {MAX_DISTANCE}")

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of `length` segments."""
        return length * self.max_distance // self.segments

    def halves(self, segment: int) -> tuple[int, int]:
        """Return the bit masks for both halves of a segment. The index wraps around the ring."""
        first = 2 * (segment % self.segments)
        low, middle, high = (
            1 << (first + i) * BITS // (2 * self.segments) for i in range(3)
        )
        return middle - low, high - middle

    def chain(self, start: int, length: int) -> int:
        """Return the bit mask covering `length` consecutive segments from `start`."""
        return sum(sum(self.halves(start + step)) for step in range(length))

    def key_masks(self, start: int, length: int) -> Iterator[int]:
        """Yield blocking key masks. Pairs within the chain's budgets match on at least one."""
        halves = [
            (step, half) for step in range(length) for half in self.halves(start + step)
        ]
        for ignored in combinations(halves, self.budget(length)):
            if all(
                errors <= self.budget(step + 1)
                for errors, (step, _) in enumerate(ignored, 1)
            ):
                yield self.chain(start, length) - sum(half for _, half in ignored)

    def key_length(self, num_rows: int) -> int:
        """Return the shortest chain length that keeps buckets small. Affects performance only."""
        max_length = min(self.segments, _MAX_KEY_SEGMENTS)
        for length in range(1, max_length):
            if (
                num_rows >> next(self.key_masks(0, length)).bit_count()
                <= _EXPECTED_BUCKET_ROWS
            ):
                return length
        return max_length

    def linked(self, xors: np.ndarray, start: int) -> np.ndarray:
        """Return indices of the XORs within `max_distance` and all chain budgets from `start`."""
        candidates = np.arange(len(xors))
        for length in range(2, self.segments):
            distances = np.bitwise_count(
                xors[candidates] & np.uint64(self.chain(start, length))
            )
            candidates = candidates[distances <= self.budget(length)]
        return candidates[np.bitwise_count(xors[candidates]) <= self.max_distance]


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int,
    key_length: int | None = None,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return the `connected_components` of distinct `fingerprint` values within `max_distance`.

    To handle skew, buckets larger than `tile_rows` are split into parts, and each pair of parts is
    compared in a separate tile. Tasks emit a spanning forest rather than all matching pairs.
    """
    ring = Ring(max_distance)
    num_rows = fingerprints.count()
    key_length = key_length or ring.key_length(num_rows)
    bucketed = _with_buckets(fingerprints, ring, key_length)
    part_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_rows).alias("parts")
    )
    keys_per_start = len(list(ring.key_masks(0, key_length)))
    num_groups = group_count(
        fingerprints.sparkSession, num_rows * keys_per_start, _ROWS_PER_GROUP
    )

    def build_forest(rows: pa.Table) -> pa.Table:
        return _spanning_forest(rows.sort_by("tile"), ring)

    with materialized(part_counts.filter("parts > 1")) as skewed_buckets:
        tiled = _with_tiles(Lookup.of(skewed_buckets, "bucket").join(bucketed, "left"))
        grouped = tiled.withColumn("group", F.pmod("tile", F.lit(num_groups))).groupBy(
            "start", "group"
        )
        return connected_components(
            grouped.applyInArrow(build_forest, "node long, parent long")
        )


def _with_buckets(fingerprints: DataFrame, ring: Ring, key_length: int) -> DataFrame:
    blocking_keys = (
        F.struct(
            F.lit(start).alias("start"),
            F.lit(_to_signed_long(mask)).cast("long").alias("mask"),
        )
        for start in range(ring.segments)
        for mask in ring.key_masks(start, key_length)
    )
    keyed = fingerprints.select("fingerprint", F.inline(F.array(*blocking_keys)))
    bucket = F.xxhash64("start", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return keyed.select("fingerprint", "start", bucket.alias("bucket"))


def _to_signed_long(mask: int) -> int:
    return mask - 2**BITS if mask >> (BITS - 1) else mask


def _with_tiles(bucketed: DataFrame) -> DataFrame:
    num_parts = F.coalesce("parts", F.lit(1))
    salt = F.pmod(F.xxhash64("fingerprint"), num_parts)
    other_salt = F.col("other")
    paired = bucketed.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_parts - 1))
    )
    tile = F.xxhash64(
        "bucket", F.least(salt, other_salt), F.greatest(salt, other_salt)
    ).alias("tile")
    return paired.filter((salt != other_salt) | (num_parts == 1)).select(
        "fingerprint", "start", tile
    )


def _spanning_forest(rows: pa.Table, ring: Ring) -> pa.Table:
    """Compare all row pairs within each tile and return a spanning forest of the matches."""
    fingerprints = rows["fingerprint"].to_numpy()
    start = rows["start"][0].as_py()
    bits = fingerprints.view(np.uint64)
    tile_offsets = run_offsets(rows["tile"].to_numpy())
    tile_ends = tile_offsets[offsets_to_parent_indices(tile_offsets) + 1]
    nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))

    left = np.arange(len(bits))
    for offset in range(1, np.diff(tile_offsets).max()):
        left = left[left + offset < tile_ends[left]]
        matches = left[ring.linked(bits[left] ^ bits[left + offset], start)]
        roots = _union_components(
            roots, row_to_node[matches], row_to_node[matches + offset]
        )
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"node": nodes[children], "parent": nodes[roots[children]]})


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Apply union-find to the edges from `src` to `dst` and return each node's root."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
