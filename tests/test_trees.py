"""Tests for tree models, using synthetic data with a known signal."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from latebird.models import trees
from latebird.models.boosting import boost, stopping_point
from latebird.models.feature_set import FeatureSet
from latebird.models.settings import CLASSIFIER_SETTINGS
from latebird.models.staged import auc_by_round, first_rounds
from latebird.models.training import TrainingSet, is_trained
from latebird.operators.splits import random_split
from latebird.sources.store import Store
from tests.support import assert_same_rows, pairwise_auc

FEATURES = FeatureSet(categorical=("gate", "serial"), numeric=("load", "constant"))
FAST_SETTINGS = replace(CLASSIFIER_SETTINGS, depth=3, max_rounds=4)


@pytest.fixture(scope="module")
def rows(spark):
    """Return data where odd gates and high loads predict delays; a gate threshold cannot."""
    rng = np.random.default_rng(6)
    gate = rng.integers(0, 40, 4000)
    load = rng.random(4000)
    is_late = rng.random(4000) < 0.05 + 0.6 * (gate % 2) + 0.3 * load
    pdf = pd.DataFrame(
        {"gate": gate, "load": load, "late": is_late.astype(int), "constant": 1.0}
    )
    pdf["serial"] = [f"s{index % 1500}" for index in pdf.index]
    return random_split(
        spark.createDataFrame(pdf.reset_index(names="key")), "key"
    ).cache()


@pytest.fixture(scope="module")
def classifier(rows):
    return trees.fit_boosted_classifier(rows, FEATURES, "late", "key", FAST_SETTINGS)


def predict_scores(model, rows):
    return trees.score_probability(model, rows, "score").select(
        "key", "split", "late", "score"
    )


def test_learns_every_level_of_high_cardinality_feature(spark):
    code = col("id") % 600
    df = spark.range(6000).select(
        "id", code.alias("code"), pmod(F.hash(code), 2).alias("late")
    )
    df = random_split(df.withColumnRenamed("id", "key"), "key")
    model = trees.fit_boosted_classifier(
        df, FeatureSet(("code",), ()), "late", "key", FAST_SETTINGS
    )
    test_pdf = predict_scores(model, df).filter("split = 'test'").toPandas()
    assert pairwise_auc(test_pdf.late, test_pdf.score) == 1


def test_indexes_all_training_categories_and_scores_unseen_values(rows, classifier):
    num_serials = rows.filter("split = 'train'").select("serial").distinct().count()
    assert max(map(len, classifier.stages[0].labelsArray)) == num_serials
    unseen_df = rows.withColumns({"gate": lit(999), "serial": lit(None).cast("string")})
    assert (
        predict_scores(classifier, unseen_df).filter("score BETWEEN 0 AND 1").count()
        == rows.count()
    )


def test_model_is_independent_of_test_rows_partitioning_and_cluster_size(
    rows, classifier
):
    flipped_label = when(col("split") == "test", 1 - col("late")).otherwise(col("late"))
    modified_df = rows.withColumn("late", flipped_label).filter(
        "split <> 'test' OR key % 2 = 0"
    )
    with mock.patch.object(SparkContext, "defaultParallelism", property(pytest.fail)):
        refit_model = trees.fit_boosted_classifier(
            modified_df.repartition(5), FEATURES, "late", "key", FAST_SETTINGS
        )
    assert_same_rows(
        predict_scores(refit_model, rows), predict_scores(classifier, rows)
    )


def test_load_model_loads_trees_lazily(spark, classifier, tmp_path):
    store = Store(spark, tmp_path)
    store.save_model("model", classifier)
    loaded = store.load_model("model")
    expected = PipelineModel.load(store.current("model"))

    # PySpark generates a new default for the indexer's unused outputCol on every load.
    for model in (loaded, expected):
        model.stages[0].setOutputCol("unused")

    def describe_stages(model):
        return [
            (type(stage), stage.uid, stage.extractParamMap()) for stage in model.stages
        ]

    assert (loaded.uid, describe_stages(loaded)) == (
        expected.uid,
        describe_stages(expected),
    )
    assert "trees" not in vars(loaded.stages[-1])
    assert len(loaded.stages[-1].trees) == expected.stages[-1].getNumTrees
    assert loaded.stages[-1].toDebugString == expected.stages[-1].toDebugString


def test_auc_by_round_matches_truncated_models(rows):
    training_set = TrainingSet.of(rows, FEATURES, "late", "key")
    full_model = training_set.fit(GBTClassifier, 20, maxIter=4, maxDepth=3)
    points = sorted(
        auc_by_round(
            full_model, training_set.train.union(training_set.validation)
        ).collect()
    )
    assert [point.round_number for point in points] == list(
        range(1, full_model.getNumTrees + 1)
    )
    assert len(points) > 1
    for point in points:
        truncated_model = training_set.with_encoder(
            first_rounds(full_model, point.round_number)
        )
        for split, scored_pdf in (
            predict_scores(truncated_model, rows).toPandas().groupby("split")
        ):
            if split != "test":
                expected_auc = pairwise_auc(scored_pdf.late, scored_pdf.score)
                assert point[f"{split}_auc"] == pytest.approx(expected_auc, abs=0.001)


def test_early_stopping_tolerates_temporary_drop_and_stops_on_plateau():
    assert stopping_point([1, 3, 2, 2, 4, 4, 4, 4, 9], patience=3) == (5, 8)
    assert stopping_point([1, 3, 2, 2, 4], patience=3) == (5, None)
    assert stopping_point([None] * 5, patience=3) == (1, 4)


def test_boosting_increases_max_iter_until_early_stopping(rows):
    training_set = TrainingSet.of(rows, FEATURES.without("serial"), "late", "key")
    settings = replace(
        FAST_SETTINGS, depth=1, learning_rate=1.0, max_rounds=400, patience=3
    )
    first_trees = []

    def fake_evaluate(model, _):
        first_trees.append(
            [tree.toDebugString.splitlines()[1:] for tree in model.trees[:4]]
        )
        return [1, 3, 2, 2, 4, 0, 0, 0][: model.getNumTrees]

    result = boost(training_set, GBTClassifier, settings, fake_evaluate)
    assert (result.best().getNumTrees, result.trees.getNumTrees) == (5, 8)
    assert len(first_trees) == 2 and first_trees[0] == first_trees[1]


@pytest.mark.parametrize(
    ("record_rounds", "budgets"),
    [
        ([15, 30], [60]),
        ([15, 30, 45], [60, 85]),
        ([15, 30, 45, 59], [60, 120]),
        ([15, 30, 45, 62, 75], [60, 85, 170]),
        (range(10, 401, 10), [60, 120, 240, 400]),
    ],
)
def test_max_iter_adapts_to_scores_without_changing_best_round(record_rounds, budgets):
    training_set = mock.Mock(train_rows=13_500, validation_rows=1000)
    training_set.fit.side_effect = lambda *_, **params: params["maxIter"]

    def fake_evaluate(num_rounds, _):
        return [
            round_num * (round_num in record_rounds)
            for round_num in range(1, num_rounds + 1)
        ]

    with mock.patch("latebird.models.boosting.first_rounds"):
        result = boost(training_set, GBTClassifier, CLASSIFIER_SETTINGS, fake_evaluate)
    assert result.best_round == record_rounds[-1]
    assert [
        call.kwargs["maxIter"] for call in training_set.fit.call_args_list
    ] == budgets


def test_validation_labels_do_not_leak_into_tree_fitting(rows):
    def fit_first_tree(held_out_label):
        label = when(col("split") == "train", col("late")).otherwise(held_out_label)
        modified_df = rows.withColumn("late", label)
        settings = replace(FAST_SETTINGS, max_rounds=2)
        model = trees.fit_boosted_regressor(
            modified_df, FEATURES, "late", "key", settings
        )
        return model.stages[-1].trees[0].toDebugString.splitlines()[1:]

    assert fit_first_tree(col("late")) == fit_first_tree(1 - col("late"))


@pytest.mark.parametrize("train_rows", [0, 1, 3])
def test_fit_handles_empty_and_tiny_training_sets(rows, train_rows):
    train_df = rows.filter("split = 'train'").orderBy("key").limit(train_rows)
    for model in (
        trees.fit_boosted_classifier(
            train_df, FEATURES, "late", "key", replace(FAST_SETTINGS, max_rounds=2)
        ),
        trees.fit_forest(train_df, FEATURES, "late", "key"),
    ):
        assert (
            predict_scores(model, rows).filter("score BETWEEN 0 AND 1").count()
            == rows.count()
        )
        assert is_trained(model) == (train_rows > 0)
