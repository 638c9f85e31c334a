"""Test per-round validation scoring and early stopping for gradient boosting."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor

from latebird.models import boosting, trees
from latebird.models.feature_set import FeatureSet
from latebird.models.growth import MAX_DEPTH, BoostingRun
from latebird.models.settings import BoostingSettings
from latebird.models.staged import auc_by_round, squared_error_by_round
from latebird.models.training import TrainingSet
from latebird.operators.splits import random_split

FEATURES = FeatureSet(categorical=("gate",), numeric=("load",))
LOW_PATIENCE_SETTINGS = BoostingSettings(depth=2, learning_rate=0.3, patience=2)


@pytest.fixture(scope="module")
def rows(spark):
    """Build a dataset in which some rare gate categories appear only in held-out rows."""
    rng, size = np.random.default_rng(5), 30_000
    pdf = pd.DataFrame({"gate": rng.zipf(1.8, size), "load": rng.random(size)})
    pdf["late"] = (rng.random(size) < 0.2 + 0.5 * (pdf.load > 0.5)).astype(int)
    return random_split(
        spark.createDataFrame(pdf.reset_index(names="key")), "key"
    ).cache()


def test_no_tree_is_grown_after_early_stopping(rows):
    grow_tree = BoostingRun._grow_tree
    settings = replace(LOW_PATIENCE_SETTINGS, learning_rate=0.1)
    with mock.patch.object(
        BoostingRun, "_grow_tree", autospec=True, side_effect=grow_tree
    ) as grow_spy:
        model = trees.fit_boosted_regressor(rows, FEATURES, "late", "key", settings)
    assert grow_spy.call_count == model.stages[-1].getNumTrees + settings.patience


@pytest.mark.parametrize("learner", [GBTClassifier, GBTRegressor])
def test_validation_scores_during_training_match_final_model(rows, learner):
    training = TrainingSet.of(rows, FEATURES, "late", "key")
    with (
        mock.patch("latebird.models.growth._MIN_ROWS_PER_TASK", 10_000),
        mock.patch.object(
            boosting, "stopping_point", wraps=boosting.stopping_point
        ) as stop_spy,
    ):
        model, best_round = boosting.boost(training, learner, LOW_PATIENCE_SETTINGS)
    if learner is GBTClassifier:
        auc_rows = sorted(auc_by_round(model, training.validation).collect())
        expected = [row.validation_auc for row in auc_rows]
    else:
        expected = [
            -error for error in squared_error_by_round(model, training.validation)
        ]
    assert stop_spy.call_args.args[0] == pytest.approx(expected, rel=1e-12)
    assert (best_round, model.getNumTrees) == boosting.stopping_point(
        expected, LOW_PATIENCE_SETTINGS.patience
    )


def test_single_class_validation_set_selects_first_round(rows):
    training = TrainingSet.of(
        rows.filter("split = 'train' OR late = 0"), FEATURES, "late", "key"
    )
    model, best_round = boosting.boost(training, GBTClassifier, LOW_PATIENCE_SETTINGS)
    assert (best_round, model.getNumTrees) == (1, 1 + LOW_PATIENCE_SETTINGS.patience)


def test_building_and_truncating_model_does_not_fetch_trees(rows):
    result = boosting.boost(
        TrainingSet.of(rows, FEATURES, "late", "key"),
        GBTRegressor,
        LOW_PATIENCE_SETTINGS,
    )
    best_model = result.best()
    assert "trees" not in {*vars(result.trees), *vars(best_model)}
    assert (len(best_model.trees), best_model.getStepSize()) == (
        result.best_round,
        LOW_PATIENCE_SETTINGS.learning_rate,
    )


def test_trees_exceeding_max_depth_are_scored_after_training(rows):
    training = TrainingSet.of(rows, FEATURES, "late", "key")
    deep_settings = replace(LOW_PATIENCE_SETTINGS, depth=MAX_DEPTH + 1, max_rounds=2)
    model, best_round = boosting.boost(training, GBTRegressor, deep_settings)
    assert best_round == 1 + np.argmin(
        squared_error_by_round(model, training.validation)
    )
