"""Random forests trained on row blocks match those that Spark ML trains row by row."""

from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array

from latebird.models import trees
from latebird.models.feature_set import FeatureSet
from latebird.models.training import TrainingSet
from latebird.operators.splits import SEED, random_split

FEATURES = FeatureSet(
    categorical=("gate", "shift"), numeric=("load", "wind", "constant")
)


@pytest.fixture(scope="module")
def rows(spark):
    rng, num_rows = np.random.default_rng(8), 12_000
    pdf = pd.DataFrame(
        {
            "gate": rng.integers(0, 39, num_rows),
            "shift": rng.integers(0, 4, num_rows),
            "load": rng.random(num_rows),
            "wind": np.where(
                rng.random(num_rows) < 0.1, np.nan, rng.normal(size=num_rows)
            ),
            "constant": 1.0,
            "importance": rng.random(num_rows),
        }
    )
    signal = 9 * (pdf.gate % 2) + 8 * pdf.load * pdf["shift"] + 3 * pdf.wind.fillna(2)
    pdf["band"] = np.digitize(signal + rng.normal(0, 6, num_rows), [8, 17])
    pdf["late"] = pdf.band // 2
    return random_split(
        spark.createDataFrame(pdf.reset_index(names="key")), "key"
    ).cache()


@pytest.mark.parametrize(
    ("label", "weight", "count", "depth"),
    [("late", "importance", 12, 5), ("band", None, 40, 8), ("band", None, 3, 2)],
)
def test_forest_matches_spark_ml_without_calling_its_fit(
    rows, label, weight, count, depth
):
    training_set = TrainingSet.of(rows, FEATURES, label, "key", weight, count)
    params = {"numTrees": count, "maxDepth": depth, "weightCol": "weight"}
    with (
        mock.patch("latebird.models.growth._MIN_ROWS_PER_TASK", 8000),
        mock.patch.object(RandomForestClassifier, "fit", side_effect=AssertionError),
    ):
        model = training_set.fit(RandomForestClassifier, 20, **params)
    estimator = RandomForestClassifier(
        seed=SEED, maxBins=40, minInstancesPerNode=20, **params
    )
    reference_model = estimator.fit(training_set.train)
    assert model.totalNumNodes == reference_model.totalNumNodes

    output_cols = {n: f"class_{n}" for n in range(reference_model.numClasses)}
    scored_df = trees.score_classes(training_set.with_encoder(model), rows, output_cols)
    reference_col = vector_to_array("probability").alias("theirs")
    probs = (
        training_set.with_encoder(reference_model)
        .transform(scored_df)
        .select(reference_col, *output_cols.values())
    )
    probs = probs.toPandas()
    np.testing.assert_allclose(
        probs.iloc[:, 1:], np.stack(probs.theirs), rtol=0, atol=1e-12
    )
