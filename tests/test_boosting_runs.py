"""Test that incremental boosting and batch scoring match Spark ML with less computation."""

from collections import Counter
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from latebird.models import trees
from latebird.models.feature_set import FeatureSet
from latebird.models.growth import tasks_for
from latebird.models.settings import REGRESSOR_SETTINGS
from latebird.models.spark_trees import read_node_table, spark_bins
from latebird.models.staged import squared_error_by_round
from latebird.models.training import TrainingSet
from latebird.operators.splits import SEED, random_split
from latebird.runtime import run_concurrently

FEATURES = FeatureSet(
    categorical=("gate", "shift"), numeric=("load", "wind", "constant")
)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(11)
    size = 14_000
    pdf = pd.DataFrame(
        {
            "gate": rng.integers(0, 39, size),
            "shift": rng.integers(0, 3, size),
            "load": rng.random(size),
            "wind": np.where(rng.random(size) < 0.1, np.nan, rng.normal(size=size)),
            "constant": 1.0,
        }
    )
    signal = 9 * (pdf.gate % 2) + 8 * pdf.load * pdf["shift"] + 3 * pdf.wind.fillna(2)
    pdf["minutes"] = signal + rng.normal(0, 6, size)
    pdf["late"] = (pdf.minutes > 15).astype(int)
    return random_split(
        spark.createDataFrame(pdf.reset_index(names="key")), "key"
    ).cache()


@pytest.mark.parametrize(
    ("learner", "label", "depth"),
    [(GBTClassifier, "late", 3), (GBTRegressor, "minutes", 6)],
)
def test_trees_and_scores_match_spark_ml(spark, rows, learner, label, depth):
    training = TrainingSet.of(rows, FEATURES, label, "key")
    params = {"maxIter": 3, "maxDepth": depth, "stepSize": 0.2}
    with mock.patch("latebird.models.growth._MIN_ROWS_PER_TASK", 4000):
        repartitioned = replace(
            training, train=training.train.repartition(3).checkpoint()
        )
        actual = repartitioned.fit(learner, 20, **params)
    expected = learner(seed=SEED, maxBins=40, minInstancesPerNode=20, **params).fit(
        repartitioned.train
    )

    def collect_nodes(model):
        table = read_node_table(spark, model).orderBy(
            "treeID", "rawCount", "prediction"
        )
        # Spark saves -1 as the impurity of a leaf that it could not split.
        impurity = when(col("leftChild") >= 0, col("impurity"))
        stats = (col("impurityStats")[n] for n in range(3))
        return table.select(
            "treeID", "rawCount", "prediction", "gain", impurity, *stats
        ).toPandas()

    np.testing.assert_allclose(
        collect_nodes(actual), collect_nodes(expected), atol=1e-9
    )
    if learner is GBTClassifier:
        score_fn = trees.score_probability
        spark_score = vector_to_array("probability")[1]
    else:
        score_fn = trees.score_value
        spark_score = col("prediction")
        errors = actual.evaluateEachIteration(training.validation, "squared")
        assert squared_error_by_round(actual, training.validation) == pytest.approx(
            list(errors)
        )
    with_unseen_gates = rows.withColumn(
        "gate", when(col("key") % 9 > 0, col("gate") + 1)
    )
    model = training.with_encoder(actual)
    with mock.patch.object(type(actual), "transform", side_effect=AssertionError):
        scored = score_fn(model, with_unseen_gates, "ours")
    assert (
        model.transform(scored).agg(F.max(F.abs(col("ours") - spark_score))).first()[0]
        < 1e-12
    )


def test_incremental_fit_runs_one_stage_per_new_tree_level(spark, rows):
    sc = spark.sparkContext
    training = TrainingSet.of(rows, FEATURES, "late", "key")

    def fit_and_count_stages(rounds, group):
        sc.setLocalProperty("spark.jobGroup.id", group)
        try:
            assert (
                training.fit(GBTClassifier, 20, maxIter=rounds, maxDepth=3).getNumTrees
                == rounds
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        status = sc.statusTracker()
        return sum(
            len(status.getJobInfo(job).stageIds)
            for job in status.getJobIdsForGroup(group)
        )

    fit_and_count_stages(4, "first four trees")
    single_tree_stages = fit_and_count_stages(5, "one more tree")
    assert fit_and_count_stages(7, "two more trees") - single_tree_stages == 3


def test_all_levels_of_a_tree_reuse_one_aggregation_rdd(rows):
    training = TrainingSet.of(rows, FEATURES, "late", "key")
    with mock.patch.object(
        RDD, "collect", autospec=True, side_effect=RDD.collect
    ) as collect_spy:
        training.fit(GBTClassifier, 20, maxIter=2, maxDepth=3)
    calls_by_rdd = Counter(call.args[0].id() for call in collect_spy.call_args_list)
    assert list(calls_by_rdd.values()) == [3, 3, 1]


def test_boosting_does_not_leak_cached_rdds_or_checkpoints(spark, rows):
    sc = spark.sparkContext
    training = TrainingSet.of(rows, FEATURES, "minutes", "key")

    def get_persisted_resources():
        checkpoint_dir = Path(urlparse(sc.getCheckpointDir()).path)
        return {*sc._jsc.getPersistentRDDs(), *checkpoint_dir.glob("rdd-*")}

    before = get_persisted_resources()
    trees.boost_regressor(training, replace(REGRESSOR_SETTINGS, depth=1, max_rounds=12))
    assert get_persisted_resources() <= before


def test_concurrent_fits_on_same_training_set_compute_bins_once(spark, rows):
    training = TrainingSet.of(rows, FEATURES, "minutes", "key")
    grid = [
        replace(REGRESSOR_SETTINGS, depth=depth, max_rounds=1) for depth in (1, 2, 3)
    ]
    with mock.patch(
        "latebird.models.training.spark_bins", wraps=spark_bins
    ) as bins_spy:
        models = run_concurrently(
            spark, *(partial(trees.boost_regressor, training, s) for s in grid)
        )
    assert bins_spy.call_count == 1
    assert [model.stages[-1].trees[0].depth for model in models] == [1, 2, 3]


def test_classifier_rejects_non_binary_labels(rows):
    training = TrainingSet.of(rows, FEATURES.without("shift"), "shift", "key")
    with pytest.raises(Exception, match="Labels must be 0 or 1"):
        training.fit(GBTClassifier, 20, maxIter=1)


def test_forest_batch_scoring_matches_spark_ml(rows):
    banded = rows.withColumn("band", col("late") + (col("minutes") > 25).cast("int"))
    model = trees.fit_forest(banded, FEATURES, "band", "key", trees=4)
    with mock.patch.object(
        type(model.stages[-1]), "transform", side_effect=AssertionError
    ):
        scored = trees.score_classes(model, banded, {n: f"band_{n}" for n in range(4)})
    comparison = model.transform(scored).select(
        *(f"band_{n}" for n in range(4)), vector_to_array("probability").alias("theirs")
    )
    comparison = comparison.toPandas()
    assert model.stages[-1].totalNumNodes > 4 * 128
    np.testing.assert_allclose(
        comparison.iloc[:, :3], np.stack(comparison.theirs), atol=1e-12
    )
    assert (comparison.band_3 == 0).all()


def test_medium_sized_tables_use_multiple_tasks():
    row_counts = [0, 20_000, 200_000, 450_000, 2_000_000, 20_000_000, 120_000_000]
    assert list(map(tasks_for, row_counts)) == [1, 1, 3, 6, 6, 24, 30]
