"""Test held-out accuracy of the model jobs with default settings on typical flight data."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import bit_xor, xxhash64

from latebird.models.settings import CLASSIFIER_SETTINGS
from latebird.models.training import TrainingSet
from latebird.plans import classifiers
from latebird.plans.inputs import MODEL_ROWS_SETTING, publish_model_rows
from latebird.sources.store import Store
from tests.support import pairwise_auc, sorted_rows, settings


@pytest.fixture(scope="module", autouse=True)
def shared_training(spark, medium_data, tmp_path_factory):
    """Materialize the model input once and cache fitted models by training data and parameters."""
    output_dir = str(tmp_path_factory.mktemp("rows"))
    original_fit = TrainingSet.fit
    model_cache = {}
    publish_model_rows(spark, medium_data, output_dir)

    def fit_with_cache(training, *args, **params):
        checksum = training.train.agg(
            bit_xor(xxhash64("features", "label", "weight"))
        ).first()
        key = (checksum, *args, *params.items())
        if key not in model_cache:
            model_cache[key] = original_fit(training, *args, **params)
        return model_cache[key]

    with settings(spark, {MODEL_ROWS_SETTING: output_dir}), mock.patch.object(
        TrainingSet, "fit", fit_with_cache
    ):
        yield


@pytest.fixture(scope="module")
def classified(spark, medium_data, shared_training):
    store = Store(spark)
    return (
        store,
        classifiers.delay_classifier(spark, medium_data, store.folder).toPandas(),
    )


def test_calibration_bands_match_pandas_aggregation(spark, medium_data, classified):
    bands = classifiers.classifier_calibration(spark, medium_data).toPandas()
    scores = classified[1].assign(
        band=lambda pdf: (10 * pdf.late_probability).astype(int)
    )
    expected = scores.groupby(["split", "band"]).agg(
        row_count=("is_delayed", "size"),
        late_count=("is_delayed", "sum"),
        mean_probability=("late_probability", "mean"),
    )
    non_empty_bands = (
        bands[bands.row_count > 0].set_index(["split", "band"]).sort_index()
    )
    assert len(bands) == 30 and bands[bands.row_count == 0].gap.isna().all()
    np.testing.assert_allclose(non_empty_bands[expected.columns], expected)
    weighted_gaps = (
        expected.mean_probability * expected.row_count - expected.late_count
    ).abs()
    errors = (
        weighted_gaps.groupby("split").sum() / expected.row_count.groupby("split").sum()
    )
    np.testing.assert_allclose(bands.groupby("split").calibration_error.max(), errors)
    assert errors.max() < 0.05


def test_boosting_stops_patience_rounds_after_best_round(
    spark, medium_data, classified
):
    curve = classifiers.boosting_round_curve(spark, medium_data).toPandas()
    curve = curve.set_index("round_number").sort_index()
    (best_round,) = curve.index[curve.is_best]
    assert (
        best_round == curve.validation_auc.idxmax()
        and 0.66 < curve.validation_auc[best_round] < 0.9
    )
    assert list(curve.index) == list(
        range(1, best_round + CLASSIFIER_SETTINGS.patience + 1)
    )
    assert curve.train_auc.iloc[-1] > curve.train_auc.iloc[0]
    assert classified[0].load_model("classifier").stages[-1].getNumTrees == best_round


def test_saved_classifier_auc_on_next_year_flights(spark, medium_data):
    scores = classifiers.saved_classifier_scores(spark, medium_data).toPandas()
    assert 0.62 < pairwise_auc(scores.is_delayed, scores.late_probability) < 0.9


def test_classifier_metrics_on_held_out_flights(classified):
    store, scores = classified
    test = scores[scores.split == "test"]
    assert 0.7 < pairwise_auc(test.is_delayed, test.late_probability) < 0.9
    assert test.late_probability.mean() == pytest.approx(
        test.is_delayed.mean(), abs=0.05
    )

    expected = {
        n: pairwise_auc(r.is_delayed, r.late_probability)
        for n, r in scores.groupby("split")
    }
    reported = dict(sorted_rows(store.read("classifier_auc").select("split", "auc")))
    assert reported == pytest.approx(expected)
    assert store.read("classifier_roc").count() == test.late_probability.nunique() + 1
    assert (
        store.read("classifier_importances").filter("place = 1").first().feature
        == "dep_hour"
    )
    assert store.has("classifier")


def test_weighted_forest_detects_delayed_flights(spark, medium_data):
    scores = classifiers.weighted_forest_classifier(spark, medium_data).toPandas()
    train = scores[scores.split == "train"]
    test = scores[scores.split == "test"]
    np.testing.assert_allclose(
        train.groupby("is_delayed").class_weight.sum(), len(train) / 2
    )
    assert pairwise_auc(test.is_delayed, test.late_score) > 0.7
    false_positive_rate, recall = (
        (test.late_score > 0.5).groupby(test.is_delayed).mean()
    )
    assert recall > 0.5
    assert false_positive_rate < 0.4


def test_delay_band_classifier_one_vs_rest_auc(spark, medium_data):
    scores = classifiers.delay_band_classifier(spark, medium_data).toPandas()
    np.testing.assert_allclose(scores.filter(like="probability").sum(axis=1), 1)
    test = scores[scores.split == "test"]
    for band in ("on_time", "large"):
        assert pairwise_auc(test.delay_band == band, test[f"{band}_probability"]) > 0.66
