"""Tests for exact and approximate evaluation metrics."""

import math

import numpy as np
import pandas as pd
import pytest
from latebird.operators.metrics import (
    approx_roc_auc,
    regression_errors,
    roc_auc,
    roc_points,
)
from latebird.operators.reshape import create_small_df
from latebird.plans.forecasts import approx_monthly_auc
from latebird.plans.preparation import approx_scaling_statistics
from latebird.plans.quality import approx_distinct_counts
from latebird.plans.reports import approx_delay_quartiles
from tests.support import pairwise_auc, sorted_rows

SCORES = [
    (0.9, 1),
    (0.7, 1),
    (0.7, 0),
    (0.4, 0),
    (0.3, 1),
    (0.1, 0),
    (None, 1),
    (0.5, None),
]


def test_auc_counts_tied_scores_as_half(spark):
    auc_df = roc_auc(
        create_small_df(spark, SCORES, "score double, label int"), "label", "score"
    )
    assert auc_df.first() == pytest.approx((3, 3, 13 / 18))


def test_roc_curve_includes_every_threshold(spark):
    points_df = roc_points(
        create_small_df(spark, SCORES, "score double, label int"), "label", "score"
    )
    assert [tuple(row) for row in points_df.orderBy("point_number").collect()] == [
        (0, None, 0, 0),
        (1, 0.9, 0, 1 / 3),
        (2, 0.7, 1 / 3, 2 / 3),
        (3, 0.4, 2 / 3, 2 / 3),
        (4, 0.3, 2 / 3, 1),
        (5, 0.1, 1, 1),
    ]


def test_regression_errors_skip_null_predictions(spark):
    varying_rows = [
        ("v", 10.0, 12.0),
        ("v", -5.0, -5.0),
        ("v", 20.0, 16.0),
        ("v", 15.0, 13.0),
    ]
    rows = [*varying_rows, ("v", 500.0, None), *[("c", 0.1, 1.1)] * 9]
    df = create_small_df(spark, rows, "g string, y double, p double").repartition(3)
    errors = {
        row[0]: row[1:] for row in sorted_rows(regression_errors(df, "y", "p", ["g"]))
    }
    assert errors["v"] == pytest.approx((5, 2, math.sqrt(6), 1 - 6 / 87.5))
    assert errors["c"] == pytest.approx((9, 1, 1, None))


def test_auc_is_accurate_across_score_distributions(spark, as_if_large):
    rng = np.random.default_rng(4)
    labels = (rng.random(20_000) < 0.2).astype("int32")
    signal = rng.normal(size=labels.size) + labels
    group_scores = {
        "crowded": 0.5 + 1e-12 * signal,
        "tied": np.round(signal),
        "huge": np.exp(20 * signal),
        "mostly equal": np.where(signal > 1.5, signal, 0.0),
    }
    pdfs = (
        pd.DataFrame({"g": g, "label": labels, "score": s})
        for g, s in group_scores.items()
    )
    df = spark.createDataFrame(pd.concat(pdfs))
    for metric, tolerance in ((roc_auc, 1e-12), (approx_roc_auc, 0.003)):
        actual = dict(
            sorted_rows(metric(df, "label", "score", ["g"]).select("g", "auc"))
        )
        expected = {
            name: pairwise_auc(labels, scores) for name, scores in group_scores.items()
        }
        assert actual == pytest.approx(expected, abs=tolerance)


@pytest.fixture(params=["awkward_data", "medium_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quartiles_near(estimate, values, rank_error):
    sorted_values = np.sort(values)
    rank_tolerance = rank_error * len(values) + 1
    for quantile, value in zip(
        (0.25, 0.5, 0.75), (estimate.q1, estimate.median, estimate.q3)
    ):
        ranks = np.flatnonzero(np.isclose(sorted_values, value, rtol=1e-9)) + 1
        assert np.abs(ranks - quantile * len(values)).min() <= rank_tolerance
