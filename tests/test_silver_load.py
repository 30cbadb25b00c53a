"""Tests for loading Bronze files into Silver. Malformed lines are synthetic."""

import os

import pytest
from hydrolake.operators.events import deduplicate_events
from tests.builders import event_time, make_silver_df, make_silver_row
from tests.compare import assert_rows_equal


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_is_independent_of_partitioning(spark, partitions):
    versions = [
        make_silver_row("e1", None, hidrometro_id="z"),
        make_silver_row("e1", event_time(), hidrometro_id=None, vazao_lps=9.0),
        make_silver_row("e1", event_time(), hidrometro_id="a", vazao_lps=1.0),
        make_silver_row("e1", event_time(), hidrometro_id="a", vazao_lps=2.0),
        make_silver_row("e1", event_time(), hidrometro_id="B", vazao_lps=3.0),
        make_silver_row("e1", event_time(seconds=-1), hidrometro_id="z"),
    ]
    deduplicated_df = deduplicate_events(
        make_silver_df(spark, versions).repartition(partitions)
    )
    assert_rows_equal(
        deduplicated_df.select("hidrometro_id", "vazao_lps"), [("a", 2.0)]
    )
