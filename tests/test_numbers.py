"""Tests for exact arithmetic in published metrics, using Python's Decimal as the reference."""

import math
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hydrolake.functions.numbers import (
    exact_difference,
    rounded_max,
    rounded_mean,
    rounded_percent_sql,
)
from hydrolake.schema import DOUBLE, LONG, build_schema
from hydrolake.sources.frames import create_small_df
from tests.compare import assert_rows_equal

READINGS = st.decimals(-(10**6), 10**6, places=6) | st.decimals(-3, 3, places=3)


def round_half_up(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def aggregate_mean_and_max(spark, groups):
    rows = (
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    )
    values_df = create_small_df(
        spark, rows, build_schema(number=LONG, value=DOUBLE)
    ).repartition(3)
    agg_exprs = (
        F.expr(agg_func("value").sql).alias(agg_func.__name__)
        for agg_func in (rounded_mean, rounded_max)
    )
    return values_df.groupBy("number").agg(*agg_exprs)


def assert_group_aggregates(spark, groups):
    expected = [
        (group_id, round_half_up(sum(values) / len(values)), round_half_up(max(values)))
        for group_id, values in enumerate(groups)
    ]
    float_groups = [[float(value) for value in values] for values in groups]
    assert_rows_equal(
        aggregate_mean_and_max(spark, float_groups), expected, tolerance=0
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    groups=st.lists(
        st.lists(READINGS, min_size=1, max_size=6), min_size=20, max_size=40
    )
)
def test_mean_and_max_are_exact(spark, groups):
    assert_group_aggregates(spark, groups)


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    rng = Random(1)
    base_values = [Decimal(rng.randrange(-20_000, 20_000)) / 100 for _ in range(500)]
    assert_group_aggregates(
        spark, [[value, value + Decimal("0.01")] for value in base_values]
    )
    assert_group_aggregates(
        spark, [[value + Decimal("0.005")] for value in base_values]
    )


def test_aggregates_ignore_non_finite_values_and_do_not_overflow(spark):
    groups = [[math.nan, math.inf, 1.0, None], [math.nan, -math.inf], [3.4e38, 3.4e38]]
    expected = [(0, 1.0, 1.0), (1, None, None), (2, 3.4e38, 3.4e38)]
    assert_rows_equal(aggregate_mean_and_max(spark, groups), expected)


def test_difference_is_exact_at_threshold(spark):
    assert 40.3 - 25.3 < 15
    input_df = create_small_df(spark, [(40.3, 25.3)], build_schema(a=DOUBLE, b=DOUBLE))
    assert input_df.select(exact_difference("a", "b")).first()[0] == 15


def test_percentages_are_exact_and_null_for_zero_denominator(spark):
    expected = [
        (1, 3, 33.33),
        (1, 800, 0.13),
        (23, 160, 14.38),
        (3, 2, 150.0),
        (1, 0, None),
    ]
    counts_df = create_small_df(
        spark, (row[:2] for row in expected), build_schema(part=LONG, total=LONG)
    )
    assert_rows_equal(
        counts_df.selectExpr("*", rounded_percent_sql("part", "total")),
        expected,
        tolerance=0,
    )
