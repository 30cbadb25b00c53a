"""Exact substring deduplication against earlier documents (based on Lee et al., 2022).

Spark shuffles candidate duplicate passages to the same logical partition, identified by the `home`
column (`anchors`). The passages are then sharded, and the shards' Burrows-Wheeler transforms are
computed independently and merged (`bwt`). Only the merge identifies duplicates: hashes are used
just for partitioning, so a hash collision cannot cause a false removal.
"""

from contextlib import ExitStack
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.llm import anchors, bwt
from hydrolake.llm.batches import (
    to_binary_array,
    iter_chunk_bounds,
    flatten_binary,
    group_count,
    lengths_to_offsets,
    offsets_to_parent_indices,
    expand_ranges,
    run_offsets,
    to_utf8,
)
from hydrolake.llm.spans import span_gaps, merge_spans, span
from hydrolake.operators.joins import broadcast_if_small
from hydrolake.sources.storage import materialized, stored

MAX_MIN_LENGTH = 4096
# Maximum difference between window and anchor length, in bytes. Shorter anchors reduce the anchor
# count but produce more chance matches.
_MAX_ANCHOR_SLACK = 40
_ANCHORS_PER_BUCKET = 2**20
_MAX_SCAN_BYTES = 8 * 2**20
_MIN_SCAN_CAPACITY = 8
# Merging is the expensive step. Hash partitioning many small groups balances load across tasks.
_MERGE_GROUPS_PER_BUCKET = 16
_SHARD_BYTES = 2**14
# Small partitions are batched up to this size, at which a merge still fits in the CPU cache.
_MERGE_BYTES = 2**16
_FINDINGS_SCHEMA = "doc_id long, version long, start long, end long, text binary"


def remove_repeated_spans(
    documents: DataFrame, min_length: int = 50, partition_capacity: int = 4096
) -> DataFrame:
    """Remove substrings that also occur in a document with a smaller `doc_id`.

    Texts are compared as UTF-8 bytes against the original input, and a match must be at least
    `min_length` bytes long. Returns `doc_id`, `n_bytes`, the maximal `removed` spans and the `kept`
    bytes, which may split a multi-byte character. `partition_capacity` limits how many occurrences
    of a substring a task compares at once; any excess takes extra passes, with the same result.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. Other columns are ignored. The input is
    scanned several times, so it should be a materialized table.
    """
    if not 2 <= min_length <= MAX_MIN_LENGTH:
        raise ValueError(
            f"the minimum length must lie between 2 and {MAX_MIN_LENGTH} bytes"
        )
    texts = documents.select(F.col("doc_id").cast("long"), to_utf8("text"))
    texts = texts.withColumn("version", F.crc32("text"))

    removals = _find_removals(texts, min_length, partition_capacity)
    joined = texts.join(broadcast_if_small(removals), ["doc_id", "version"], "left")
    return joined.withColumn("removed", F.coalesce("removed", F.array())).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "removed",
        _remove_spans(F.col("text"), F.col("removed")).alias("kept"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def slice_text(gap: Column) -> Column:
        return F.substring(text, gap["start"] + 1, gap["end"] - gap["start"]).cast(
            "string"
        )

    return F.array_join(
        F.transform(span_gaps(spans, F.length(text)), slice_text), ""
    ).cast("binary")


def _find_removals(texts: DataFrame, window: int, partition_capacity: int) -> DataFrame:
    """Return a stored table of `removed` spans for each `doc_id` and `version` with duplicates."""
    fragments = texts.filter(F.col("doc_id").isNotNull() & (F.length("text") >= window))
    fragments = fragments.withColumn("start", F.lit(0).cast("long"))
    repeats = []
    with ExitStack() as stack:
        for pass_idx in count():
            # Only frequent substrings reach later passes; full-window anchors distinguish them.
            anchor_length = (
                window if pass_idx else window - min(2 * window // 5, _MAX_ANCHOR_SLACK)
            )
            router = _plan_pass(
                fragments, window, anchor_length, partition_capacity, pass_idx
            )
            findings = _run_pass(fragments, router, stack)
            repeats.append(findings.filter(F.col("text").isNull()))
            fragments = findings.filter(F.col("text").isNotNull())
            if fragments.isEmpty():
                break
        span_col = span(F.col("start").cast("int"), F.col("end").cast("int"))
        by_doc = reduce(DataFrame.union, repeats).groupBy("doc_id", "version")
        return stored(
            by_doc.agg(merge_spans(F.collect_set(span_col)).alias("removed")),
            "removals",
        )


def _plan_pass(
    fragments: DataFrame,
    window: int,
    anchor_length: int,
    partition_capacity: int,
    seed: int,
) -> anchors.AnchorRouter:
    (total_bytes,) = fragments.agg(F.zeroifnull(F.sum(F.length("text")))).first()
    bytes_per_anchor = (window - anchor_length + 2) / 2
    num_buckets = group_count(
        fragments.sparkSession, total_bytes / bytes_per_anchor, _ANCHORS_PER_BUCKET
    )
    scan_bytes = min(int(_ANCHORS_PER_BUCKET * bytes_per_anchor), _MAX_SCAN_BYTES)
    # The occurrences of one anchor emitted across all scans must fit in a single bucket.
    scan_quota = _ANCHORS_PER_BUCKET // (total_bytes // scan_bytes + 1)
    scan_capacity = max(min(scan_quota, partition_capacity), _MIN_SCAN_CAPACITY)
    return anchors.AnchorRouter(
        window,
        anchor_length,
        num_buckets,
        partition_capacity,
        scan_bytes,
        scan_capacity,
        seed,
    )


def _run_pass(
    fragments: DataFrame, router: anchors.AnchorRouter, stack: ExitStack
) -> DataFrame:
    """Run one pass, returning duplicate spans (null `text`) and unresolved spans (with `text`)."""
    fragment_id = ((F.col("version") + F.col("start")) % 2**32).alias("piece")
    fragments = fragments.select("doc_id", "version", "start", "text", fragment_id)
    anchors_df = fragments.mapInArrow(router.find_anchors, anchors.ANCHOR_SCHEMA)

    def assign_partitions(bucket: pa.Table) -> pa.Table:
        return router.assign_homes(bucket)

    def extract_passages(texts: pa.Table, assignments: pa.Table) -> pa.Table:
        return router.cut_passages(texts, assignments)

    def find_repeats(passages: pa.Table) -> pa.Table:
        return _find_repeats_by_partition(passages, router.window)

    assignments = anchors_df.groupBy("bucket").applyInArrow(
        assign_partitions, anchors.MARK_SCHEMA
    )
    with materialized(assignments) as assignment_table:
        texts = fragments.withColumn("bucket", router.text_bucket()).groupBy("bucket")
        cogrouped = texts.cogroup(assignment_table.groupBy("bucket"))
        passages = cogrouped.applyInArrow(extract_passages, anchors.PASSAGE_SCHEMA)
        bucket = F.pmod(
            F.shiftright("home", 1), F.lit(_MERGE_GROUPS_PER_BUCKET * router.buckets)
        )
        by_bucket = passages.withColumn("bucket", bucket).groupBy("bucket")
        return stack.enter_context(
            materialized(by_bucket.applyInArrow(find_repeats, _FINDINGS_SCHEMA))
        )


def _find_repeats_by_partition(passages: pa.Table, window: int) -> pa.Table:
    passages = passages.sort_by("home")
    offsets = run_offsets(passages["home"].to_numpy())
    batch_bounds = iter_chunk_bounds(
        flatten_binary(passages["text"])[1][offsets], _MERGE_BYTES
    )
    return pa.concat_tables(
        _find_repeats(
            passages[offsets[start] : offsets[stop]].sort_by("doc_id"), window
        )
        for start, stop in batch_bounds
    ).combine_chunks()


def _find_repeats(passages: pa.Table, window: int) -> pa.Table:
    """Return duplicate spans, plus the remaining spans of passages in unresolved partitions."""
    data, offsets = flatten_binary(passages["text"])
    byte_to_passage = offsets_to_parent_indices(offsets)
    is_window_start = np.arange(len(data)) + window <= offsets[1:][byte_to_passage]
    shards = (
        data[offsets[a] : offsets[b]]
        for a, b in iter_chunk_bounds(offsets, _SHARD_BYTES)
    )
    suffixes = bwt.merge_shards(
        [bwt.transform_shard(shard, window) for shard in shards], window
    )

    # A window that crosses the end of its passage belongs to no document, so it gets a sentinel id.
    sentinel_id = np.iinfo(np.int64).max
    doc_ids = np.where(
        is_window_start, passages["doc_id"].to_numpy()[byte_to_passage], sentinel_id
    )
    doc_ids = doc_ids[suffixes.positions]
    intervals = suffixes.intervals(window)
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, intervals[:-1]), np.diff(intervals)
    )
    is_repeat = np.empty(len(data), bool)
    is_repeat[suffixes.positions] = doc_ids > min_doc_ids

    def to_spans(mask: np.ndarray, with_text: bool) -> pa.Table:
        edges = np.flatnonzero(
            np.diff(mask & is_window_start, prepend=False, append=False)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + window - 1
        rows = byte_to_passage[starts]
        text = pa.nulls(len(starts), pa.binary())
        if with_text:
            text = to_binary_array(
                data[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)
            )
        starts = passages["start"].to_numpy()[rows] + starts - offsets[rows]
        keys = {name: passages[name].to_numpy()[rows] for name in ("doc_id", "version")}
        return pa.table(keys | {"start": starts, "end": starts + lengths, "text": text})

    is_unresolved = (passages["home"].to_numpy() & 1 == 1)[byte_to_passage]
    return pa.concat_tables(
        [
            to_spans(is_repeat, with_text=False),
            to_spans(is_unresolved & ~is_repeat, with_text=True),
        ]
    )
