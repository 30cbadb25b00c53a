"""Tests for hot key detection, salted joins and join prefiltering."""

import pytest
from pyspark.sql import functions as F

from hydrolake.operators import joins, skew
from hydrolake.operators.joins import null_safe_join, prefilter_by_keys, salted_join
from hydrolake.operators.skew import KeySpread
from hydrolake.session import temporary_settings
from tests.compare import assert_tables_equal

FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.fixture
def rows(spark):
    """Return 30,000 rows in 12 partitions, with a null key in a third of the rows."""
    return spark.range(0, 30_000, 1, 12).selectExpr("if(id % 3 = 0, NULL, id) AS key")


def test_small_table_has_no_hot_keys(rows):
    assert KeySpread.of(rows, ["key"]) == KeySpread(30_000, is_busy=None)


@pytest.mark.parametrize("busy_key_rows", [1000, 15, 0])
def test_detects_hot_key_with_few_false_positives(spark, monkeypatch, busy_key_rows):
    monkeypatch.setattr(skew, "BUSY_KEY_ROWS", busy_key_rows)
    df = spark.range(900_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    hot_df = df.filter(KeySpread.of(df, ["key"]).is_busy)
    assert hot_df.filter("key = -1").count() == 300_000
    assert hot_df.filter("key != -1").count() < 100


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("matched", ["key IS NULL OR key % 2 = 0", "key % 2 = 0"])
def test_salted_join_matches_unsalted_join(rows, monkeypatch, how, matched):
    monkeypatch.setattr(skew, "BUSY_KEY_ROWS", 1000)
    right_df = rows.filter(matched).groupBy("key").count()
    assert_tables_equal(
        salted_join(rows, right_df, ["key"], how),
        null_safe_join(rows, right_df, ["key"], how),
    )


@pytest.mark.parametrize("sources", [12, 1])
def test_salting_distributes_duplicate_rows_across_tasks(
    spark, rows, monkeypatch, sources
):
    monkeypatch.setattr(skew, "BUSY_KEY_ROWS", 1000)
    with temporary_settings(spark, FORCE_SHUFFLE_CONF):
        joined_df = salted_join(
            rows.coalesce(sources), rows.groupBy("key").count(), ["key"], "inner"
        )
        task_counts_df = (
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        assert task_counts_df.agg(F.max("count")).first()[0] < 3000


def test_salted_partition_assignment_is_independent_of_input_order(spark, monkeypatch):
    monkeypatch.setattr(skew, "BUSY_KEY_ROWS", 100)

    def get_partition_assignments(*range_args):
        df = spark.range(*range_args, numPartitions=1).selectExpr(
            "id", "if(id % 3 = 0, 0, id) key"
        )
        joined_df = salted_join(df, spark.range(900).toDF("key"), ["key"], "inner")
        return joined_df.select("id", F.spark_partition_id().alias("task"))

    with temporary_settings(spark, FORCE_SHUFFLE_CONF):
        assert_tables_equal(
            get_partition_assignments(0, 900, 1), get_partition_assignments(899, -1, -1)
        )


def test_key_exceeding_max_task_rows_is_hot_regardless_of_row_share(spark, monkeypatch):
    monkeypatch.setattr(skew, "BUSY_KEY_ROWS", 10)
    monkeypatch.setattr(skew, "MAX_TASK_ROWS", 60)
    df = spark.range(3_000_000).selectExpr("if(id < 100, -1, id) AS key")
    hot_df = df.filter(KeySpread.of(df, ["key"]).is_busy)
    assert hot_df.filter("key = -1").count() == 100 and hot_df.count() < 200


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_others"),
    [(10**6, 0), (20_000, 0.01), (5_000, 0.2), (1_000, 1)],
)
def test_prefilter_keeps_all_matches_with_bounded_false_positives(
    rows, monkeypatch, broadcast_bytes, most_others
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    is_match = F.expr("key IS NULL OR key < 1500")
    filtered_df = prefilter_by_keys(
        rows, rows.filter(is_match).distinct(), "key", batch_rows=1001
    )
    match_count, false_positive_count = filtered_df.agg(
        F.count_if(is_match), F.count_if(~is_match)
    ).first()
    assert filtered_df.columns == ["key"]
    assert match_count == 11_000 and false_positive_count <= most_others * 19_000
