"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar, 2002)."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.batches import apply_text_udf
from hydrolake.llm.pigeonring import BITS, hamming_components
from hydrolake.operators.joins import broadcast_if_small, salted_join
from hydrolake.sources.storage import materialized, stored

_HASH_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash as a long, setting each bit set in over half the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    counts. Text with fewer than `shingle_words` words is a single shingle. Null text or text with
    no words has fingerprint zero.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(partial(_compute_simhash, shingle_words), texts.to_pylist()), pa.int64()
        )

    return apply_text_udf(hash_batch, "long", text)


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row.

    Rows are connected if their fingerprints are within Hamming distance `max_distance`, and
    `component_id` is the smallest id in the connected component. Texts with no words are matched
    like any others. Duplicate rows are preserved, and `component_id` is null if all ids in the
    component are null.
    """
    with (
        materialized(_fingerprint_documents(documents, shingle_words)) as members,
        _group_representatives(members, max_distance) as representatives,
    ):
        components = representatives.selectExpr(
            "fingerprint", "leader.doc_id AS component_id"
        )
        rows = members.select("member.doc_id", "fingerprint")
        return stored(
            salted_join(rows, components, ["fingerprint"], "inner"), "duplicate-groups"
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one unmodified row with the smallest id from each of the `near_duplicate_groups`.

    Document text is shuffled at most once, and not at all when few rows are dropped.
    """
    with (
        materialized(_fingerprint_documents(documents, shingle_words)) as members,
        _group_representatives(members, max_distance) as representatives,
    ):
        keep_flags = representatives.selectExpr("member", "member = leader AS stays")
        flagged = members.groupBy("member").count().join(keep_flags, "member", "left")
        # Select the rows to drop, plus any representatives that have exact duplicates.
        duplicates = stored(
            flagged.filter("NOT (stays <=> true AND count = 1)"), "near-duplicates"
        )

    rows = documents.select(_member_key(), F.struct("*").alias("row"))
    deduplicated = rows.join(
        broadcast_if_small(duplicates.select("member")), "member", "anti"
    )
    repeated_keys = duplicates.filter("stays").select("member")
    if not repeated_keys.isEmpty():
        exact_duplicates = rows.join(
            broadcast_if_small(repeated_keys), "member", "semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(["member"]))
    return deduplicated.select("row.*")


def _compute_simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _member_key() -> Column:
    """Build a key that distinguishes texts sharing an id and sorts by id, nulls last."""
    fields = (
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("version"),
    )
    return F.struct(*fields).alias("member")


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    return documents.select(
        _member_key(), fingerprint("text", shingle_words).alias("fingerprint")
    )


@contextmanager
def _group_representatives(
    members: DataFrame, max_distance: int
) -> Iterator[DataFrame]:
    """Yield a table of each `fingerprint`, its minimum `member` and the group minimum, `leader`."""
    min_members = members.groupBy("fingerprint").agg(F.min("member").alias("member"))
    with materialized(min_members) as fingerprints:
        roots = hamming_components(fingerprints, max_distance).toDF(
            "fingerprint", "root"
        )
        joined = fingerprints.join(roots, "fingerprint", "left")
        with materialized(
            joined.withColumn("root", F.coalesce("root", "fingerprint"))
        ) as components:
            representatives = components.groupBy("root").agg(
                F.min("member").alias("leader")
            )
            yield salted_join(components, representatives, ["root"], "inner").drop(
                "root"
            )
