"""Tests for risk scoring and classification with a fixed model."""

import math

import numpy as np
import pytest

from hydrolake.risk.model import MAX_CENTROIDS, RiskModel
from hydrolake.risk.scaling import Scaling
from hydrolake.risk.scoring import score_risk
from tests import odd_data
from tests.builders import make_silver_df, make_silver_row
from tests.compare import assert_rows_equal

# Only flow has a nonzero standard deviation, so distance is the absolute difference in flow.
FLOW_ONLY_SCALING = Scaling(means=(99.0, 0, 0, 0, 0), stds=(1.0, 0, 0, 0, 0))
MODEL = RiskModel.from_centers(
    np.array([[100.0, 0, 0, 0, 0], [0, 0, 0, 0, 0]]), FLOW_ONLY_SCALING
)


def assert_scores(spark, expected):
    df = make_silver_df(
        spark, [make_silver_row(vazao_lps=flow) for flow, *_ in expected]
    )
    scores_df = score_risk(df, MODEL)
    assert_rows_equal(
        scores_df.select("vazao_lps", *scores_df.columns[-3:]), expected, tolerance=0
    )


def test_risk_class_thresholds_are_exclusive_and_apply_before_rounding(spark):
    assert_scores(
        spark,
        [
            (1.5, 2, 1.5, "OPERACAO_NORMAL"),
            (1.501, 2, 1.5, "RISCO_MODERADO"),
            (-2.5, 2, 2.5, "RISCO_MODERADO"),
            (2.504, 2, 2.5, "RISCO_CRITICO_ANOMALIA"),
            (0.125, 2, 0.13, "OPERACAO_NORMAL"),
        ],
    )


def test_tie_resolves_to_lowest_cluster_id(spark):
    assert_scores(spark, [(50.0, 1, 50.0, "RISCO_CRITICO_ANOMALIA")])


def test_missing_readings_are_mean_imputed_for_scoring_only(spark):
    assert_scores(
        spark,
        [(flow, 1, 1.0, "OPERACAO_NORMAL") for flow in (None, math.nan, -math.inf)],
    )


@pytest.mark.parametrize("centroids", [0, MAX_CENTROIDS + 1])
def test_model_rejects_invalid_centroid_count(centroids):
    with pytest.raises(ValueError, match="centroids"):
        RiskModel.from_rows(odd_data.RISK_MODEL[:1] * centroids)
