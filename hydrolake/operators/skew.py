"""Data skew detection: find hot keys with too many rows for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot if its hash bucket has more rows than this and is well above the average bucket
# size: either by a factor of `_SKEW_FACTOR` or by `MAX_TASK_ROWS` rows.
BUSY_KEY_ROWS = 100_000
MAX_TASK_ROWS = 5_000_000
_SKEW_FACTOR = 8
_BUCKETS = 2**16


@dataclass(frozen=True)
class KeySpread:
    """The total row count and a predicate matching hot keys, or None if there are none."""

    row_count: int
    is_busy: Column | None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "KeySpread":
        """Count rows per key hash bucket and treat every key in an oversized bucket as hot.

        The pass shuffles and collects a bounded number of counts regardless of key cardinality. It
        detects large keys that have 0.02% of the rows or well over `MAX_TASK_ROWS`.
        """
        bucket_sql = f"pmod(xxhash64({', '.join(keys)}), {_BUCKETS})"
        counts_df = rows.groupBy(F.expr(bucket_sql).alias("bucket")).count()
        counts = counts_df.toArrow().to_pandas().set_index("bucket")["count"]
        average = counts.sum() / _BUCKETS
        threshold = max(
            BUSY_KEY_ROWS, min(_SKEW_FACTOR * average, average + MAX_TASK_ROWS)
        )
        hot_ids = ", ".join(map(str, sorted(counts.index[counts > threshold])))
        return cls(
            int(counts.sum()),
            F.expr(f"{bucket_sql} IN ({hot_ids})") if hot_ids else None,
        )
