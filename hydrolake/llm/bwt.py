"""Per-shard Burrows-Wheeler transforms (BWT), merged by iterative interleave refinement.

The merge follows Holt and McMillan (2014) and also produces the longest common prefix (LCP) array,
as in Egidi and Manzini (2017): the LCP of two adjacent rows is the number of passes that left them
in the same block.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hydrolake.llm.batches import lengths_to_offsets

_POSITION_BITS = 16
MAX_SHARD_BYTES = 2**_POSITION_BITS


@dataclass(frozen=True)
class ShardTransform:
    """The BWT (`preceding`) and suffix array (`positions`) of a cyclic shard."""

    preceding: np.ndarray
    positions: np.ndarray


@dataclass(frozen=True)
class MergedSuffixes:
    """The merged suffix array of several shards, as positions in the concatenated shards.

    `common_prefixes` holds each suffix's LCP length with its predecessor, up to the merge depth.
    """

    positions: np.ndarray
    common_prefixes: np.ndarray

    def intervals(self, length: int) -> np.ndarray:
        """Return the offsets of the suffix intervals that share a prefix of `length` bytes."""
        return np.append(
            np.flatnonzero(self.common_prefixes < length), len(self.positions)
        )


def transform_shard(shard: np.ndarray, depth: int) -> ShardTransform:
    """Compute the BWT of a shard of 1 to `MAX_SHARD_BYTES` bytes, sorted by at least `depth` bytes.

    Each iteration packs as many consecutive ranks from the previous one as fit into a sort key.
    """
    if not 0 < len(shard) <= MAX_SHARD_BYTES:
        raise ValueError(f"a shard has 1 to {MAX_SHARD_BYTES} bytes")
    indices = np.arange(len(shard), dtype=np.uint64)
    ranks = shard.astype(np.uint64)
    rank_bits = 8
    sorted_depth = 1
    while True:
        ranks_per_key = (64 - _POSITION_BITS) // rank_bits
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -i * sorted_depth)
        keys = np.sort(keys << _POSITION_BITS | indices)
        positions = (keys & (MAX_SHARD_BYTES - 1)).astype(np.intp)
        sorted_depth *= ranks_per_key
        if sorted_depth >= depth:
            return ShardTransform(shard[positions - 1], positions)
        keys >>= _POSITION_BITS
        ranks[positions] = lengths_to_offsets(keys[1:] != keys[:-1])
        rank_bits = _POSITION_BITS


def merge_shards(shards: Sequence[ShardTransform], depth: int) -> MergedSuffixes:
    """Merge shard BWTs to `depth` bytes without reading the source text or comparing suffixes.

    The interleave lists the rows of all shards, preserving the order within each shard. A stable
    sort by preceding byte refines an interleave sorted by h-byte prefixes into one sorted by
    h + 1 bytes. Rows with equal prefixes form a block.
    """
    offsets = lengths_to_offsets([len(shard.preceding) for shard in shards])
    bwt = np.concatenate([shard.preceding for shard in shards])
    positions = np.concatenate(
        [shard.positions + start for shard, start in zip(shards, offsets)]
    )
    # Per-shard last-to-first (LF) mapping: from a row to the row of the suffix one byte longer.
    lf_mapping = np.empty(len(bwt), np.intp)
    for shard, start, stop in zip(shards, offsets, offsets[1:]):
        lf_mapping[start + _argsort_labels(shard.preceding)] = np.arange(start, stop)
    counts = np.bincount(bwt)
    bucket_starts = lengths_to_offsets(counts[counts > 0])[:-1]

    interleave = np.arange(len(bwt))
    block_ids = np.zeros(len(bwt), np.int32)
    is_block_start = np.empty(len(bwt), bool)
    common_prefixes = np.full(len(bwt), depth, np.min_scalar_type(depth))
    for _ in range(depth):
        order = _argsort_labels(bwt.take(interleave))
        interleave = lf_mapping.take(interleave).take(order)
        block_ids = block_ids.take(order)
        np.not_equal(block_ids[1:], block_ids[:-1], out=is_block_start[1:])
        is_block_start[bucket_starts] = True
        common_prefixes -= is_block_start.view(np.uint8)
        block_ids[:] = is_block_start
        np.cumsum(block_ids, out=block_ids)
    return MergedSuffixes(positions[interleave], common_prefixes)


def _argsort_labels(labels: np.ndarray) -> np.ndarray:
    """Return a stable argsort of `labels`. NumPy uses radix sort for small integer types."""
    return np.argsort(labels, kind="stable")
