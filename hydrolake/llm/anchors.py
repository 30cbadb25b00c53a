"""Partition corpus passages so that all duplicate substrings are co-located for comparison.

A window is a substring of the minimum duplicate length. Its anchor is its minimizer, the smallest
hash of its shorter substrings (Roberts et al., 2004), so equal windows have equal anchors and
adjacent windows usually share one. Windows whose anchor occurs in no other document cannot be
duplicates and are skipped. The rest are routed by a partition key, `home`, derived from the
anchor's first occurrence, so a copied passage is shuffled intact to its original's partition.

A skewed anchor is split across several partitions and flagged *open* (`is_open`). Each of these
partitions is deduplicated locally, and its first occurrences must be compared in another pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrolake.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    flatten_binary,
    lengths_to_offsets,
    offsets_to_parent_indices,
    expand_ranges,
    run_offsets,
    split_ranges,
    iter_text_chunks,
)
from hydrolake.llm.hashing import mix64

ANCHOR_SCHEMA = "bucket long, anchors binary"
MARK_SCHEMA = "bucket long, marks binary"
PASSAGE_SCHEMA = "home long, doc_id long, version long, start long, text binary"

# Anchors and marks are shuffled as packed records, since there is about one per 12 bytes of
# text. Bytes that rarely change between records are adjacent to improve compression.
_LOCATION_FIELDS = [("start", "<u4"), ("doc_id", "<i8"), ("piece", "<u4")]
_ANCHOR_DTYPE = np.dtype(
    [("hash", "<u4"), *_LOCATION_FIELDS, ("is_open", "?"), ("windows", ">u4")]
)
# The lowest bit of `home` stores the `is_open` flag.
_MARK_DTYPE = np.dtype([*_LOCATION_FIELDS, ("home", "<i8"), ("windows", ">u4")])

_PARTITION_BYTES = 1024
_WINDOWS_PER_OCCURRENCE = 32
_MAX_PASSAGE_WINDOWS = 8192
_HASH_MULTIPLIER = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class AnchorRouter:
    """Finds anchors, assigns partition keys and extracts passages.

    All tasks in a pass use the same settings. `home_capacity` is the number of occurrences of one
    anchor per partition. A scan covers `scan_bytes` of text and salts any anchor that occurs in
    more than `scan_capacity` of its documents.
    """

    window: int
    anchor_length: int
    buckets: int
    home_capacity: int
    scan_bytes: int
    scan_capacity: int
    seed: int

    def text_bucket(self) -> Column:
        """Return the `bucket` that groups a text, keyed by `doc_id` and `piece`, with its marks."""
        return F.pmod(F.col("doc_id").bitwiseXOR(F.col("piece")), F.lit(self.buckets))

    def find_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the anchors of `doc_id`, `piece` and `text` rows as `ANCHOR_SCHEMA` batches."""
        for scan in iter_text_chunks(batches, self.scan_bytes):
            results = [
                self._anchors(chunk) for chunk in iter_text_chunks([scan], CHUNK_BYTES)
            ]
            hashes = np.concatenate([hashes for hashes, _ in results])
            anchors = np.concatenate(
                [anchors.view(np.uint8) for _, anchors in results]
            ).view(_ANCHOR_DTYPE)
            self._spread_frequent(hashes, anchors)
            anchors["hash"] = hashes
            buckets = (hashes >> 32) * np.uint64(self.buckets) >> 32
            yield pa.record_batch(
                _pack_by_bucket(anchors, buckets), ["bucket", "anchors"]
            )

    def assign_homes(self, bucket: pa.Table) -> pa.Table:
        """Assign partition keys to one bucket of `ANCHOR_SCHEMA` rows.

        Returns `MARK_SCHEMA` rows, in which each mark maps a run of windows to its partition.
        """
        anchors = _repeated(flatten_binary(bucket["anchors"])[0].view(_ANCHOR_DTYPE))
        groups = run_offsets(anchors["hash"])
        group_ids = offsets_to_parent_indices(groups)
        shard_ids = self._teams(anchors, groups[group_ids])
        is_open = np.logical_or.reduceat(
            anchors["is_open"] | (shard_ids > 0), groups[:-1]
        )
        is_shared = anchors["doc_id"][groups[:-1]] != anchors["doc_id"][groups[1:] - 1]

        shard_offsets = run_offsets(group_ids, shard_ids)
        heads = anchors.take(shard_offsets[:-1])
        locations = (
            heads["piece"].astype(np.uint64) << 32 | heads["start"] // _PARTITION_BYTES
        )
        partition_keys = mix64(
            mix64(heads["doc_id"].astype(np.uint64)) + locations
        ).view(np.int64)

        marks = np.empty(len(anchors), _MARK_DTYPE)
        for name in ("start", "doc_id", "piece", "windows"):
            marks[name] = anchors[name]
        marks["home"] = (
            partition_keys[offsets_to_parent_indices(shard_offsets)] << 1
            | is_open[group_ids]
        )
        marks = marks.take(np.flatnonzero((is_open | is_shared)[group_ids]))
        text_keys = marks["doc_id"] ^ marks["piece"]
        order = _stable_argsort(text_keys)
        buckets = text_keys[order] % self.buckets
        return pa.table(
            _pack_by_bucket(marks.take(order), buckets), ["bucket", "marks"]
        )

    def cut_passages(self, texts: pa.Table, marks: pa.Table) -> pa.Table:
        """Extract `PASSAGE_SCHEMA` rows from one bucket's texts and `MARK_SCHEMA` rows."""
        data, offsets = flatten_binary(texts["text"])
        records = flatten_binary(marks["marks"])[0].view(_MARK_DTYPE)
        starts, stops, partition_keys = _find_marked_runs(
            records, offsets[_find_text_rows(records, texts)]
        )
        starts, stops, split_offsets = split_ranges(starts, stops, _MAX_PASSAGE_WINDOWS)
        lengths = stops - starts + self.window - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        return pa.table(
            {
                "home": partition_keys[offsets_to_parent_indices(split_offsets)],
                "doc_id": texts["doc_id"].take(rows),
                "version": texts["version"].take(rows),
                "start": texts["start"].to_numpy()[rows] + starts - offsets[rows],
                "text": to_binary_array(
                    data[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)
                ),
            }
        )

    def _anchors(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and record of each run of windows that share an anchor.

        Every text must be at least one window long.
        """
        data, offsets = flatten_binary(chunk["text"])
        hashes = _substring_hashes(data, self.anchor_length, self.seed)
        minimizers = _sliding_minima(hashes | 1, self.window - self.anchor_length + 1)
        # Zero is never a valid hash, so it is the sentinel for windows that cross a text boundary.
        minimizers[offsets[1:-1, None] - np.arange(1, self.window)] = 0
        runs = run_offsets(minimizers)
        valid_runs = np.flatnonzero(minimizers[runs[:-1]])
        starts = runs[valid_runs]
        rows = offsets_to_parent_indices(np.searchsorted(starts, offsets))
        anchors = np.zeros(len(starts), _ANCHOR_DTYPE)
        anchors["start"], anchors["windows"] = (
            starts - offsets[rows],
            runs[valid_runs + 1] - starts,
        )
        for name in ("doc_id", "piece"):
            anchors[name] = chunk[name].to_numpy()[rows]
        return mix64(minimizers[starts]), anchors

    def _spread_frequent(self, hashes: np.ndarray, anchors: np.ndarray) -> None:
        """Salt the hashes of anchors shared by many documents in this scan and set `is_open`.

        One occurrence keeps the unsalted hash, which propagates the flag to all other scans.
        """
        order = _stable_argsort(hashes >> 24)
        sorted_hashes = hashes[order]
        groups = run_offsets(sorted_hashes)
        for group in np.flatnonzero(np.diff(groups) > self.scan_capacity):
            indices = order[groups[group] : groups[group + 1]]
            doc_ids = np.unique(anchors["doc_id"][indices])
            if len(doc_ids) > self.scan_capacity:
                anchors["is_open"][indices] = True
                hashes[indices[1:]] = mix64(
                    hashes[indices[:1]] + doc_ids[:1].view(np.uint64)
                )

    def _teams(self, anchors: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
        """Return each occurrence's shard index within its anchor group.

        The first shard holds at least two documents, so every pass makes progress.
        """
        doc_offsets = run_offsets(anchors["hash"], anchors["doc_id"])
        doc_runs = offsets_to_parent_indices(doc_offsets)
        load = lengths_to_offsets(1 + anchors["windows"] // _WINDOWS_PER_OCCURRENCE)
        shard_by_load = (
            load[doc_offsets[doc_runs]] - load[group_starts]
        ) // self.home_capacity
        return np.minimum(shard_by_load, (doc_runs - doc_runs[group_starts]) // 2)


def _substring_hashes(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    padded = np.append(data, np.zeros(7, np.uint8))
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,)) << 8 * max(
        8 - length, 0
    )
    blocks = mix64(blocks + np.uint64(seed))
    count = len(data) - length + 1
    hashes = np.zeros(count, np.uint64)
    for offset in [*range(0, length - 8, 8), max(length - 8, 0)]:
        hashes += blocks[offset : offset + count]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a fast stable `argsort` using only the low key bits that fit beside a row index."""
    index_bits = len(keys).bit_length()
    packed = np.sort(
        keys.astype(np.uint64) << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    return (packed & (2**index_bits - 1)).astype(np.intp)


def _repeated(anchors: np.ndarray) -> np.ndarray:
    """Return anchors that have a duplicate hash or `is_open` set, sorted by hash and location."""
    order = _stable_argsort(anchors["hash"])
    group_sizes = np.diff(run_offsets(anchors["hash"][order]))
    is_candidate = anchors["is_open"].copy()
    is_candidate[order[np.repeat(group_sizes > 1, group_sizes)]] = True
    anchors = anchors.take(np.flatnonzero(is_candidate))
    sort_keys = [anchors[name] for name in ("start", "piece", "doc_id", "hash")]
    return anchors.take(np.lexsort(sort_keys))


def _pack_by_bucket(records: np.ndarray, buckets: np.ndarray) -> list[pa.Array]:
    """Return the id of each non-empty bucket and its records packed into one binary value."""
    order = _stable_argsort(buckets)
    runs = run_offsets(buckets[order])
    bucket_ids = pa.array(buckets[order[runs[:-1]]], pa.int64())
    return [bucket_ids, to_binary_array(records.take(order), runs * records.itemsize)]


def _find_text_rows(marks: np.ndarray, texts: pa.Table) -> np.ndarray:
    """Return the row index in `texts` for each mark. Duplicate rows resolve to a single index."""
    text_keys = zip(texts["doc_id"].to_pylist(), texts["piece"].to_pylist())
    row_by_key = {key: row for row, key in enumerate(text_keys)}
    runs = run_offsets(marks["doc_id"], marks["piece"])
    mark_keys = zip(
        marks["doc_id"][runs[:-1]].tolist(), marks["piece"][runs[:-1]].tolist()
    )
    return np.repeat(
        np.array([row_by_key[key] for key in mark_keys], np.intp), np.diff(runs)
    )


def _find_marked_runs(
    marks: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, stop and key of each run of consecutive windows in the same partition."""
    starts = text_starts + marks["start"]
    order = np.lexsort((marks["home"], starts))
    unique_indices = order[run_offsets(starts[order])[:-1]]
    marks = marks.take(unique_indices)
    starts = starts[unique_indices]
    stops = starts + marks["windows"]
    runs = run_offsets(
        marks["home"], starts - lengths_to_offsets(marks["windows"])[:-1]
    )
    return starts[runs[:-1]], stops[runs[1:] - 1], marks["home"][runs[:-1]]
