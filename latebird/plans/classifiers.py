"""Classifiers that predict whether a flight arrives more than 15 minutes late.

Carrier shares and delay histories are computed before the random split, so holdout data leaks into
the training features. ``out_of_time_validation`` gives a stricter estimate.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from latebird.features.model_rows import DELAY_MINUTES, FEATURES, IS_DELAYED
from latebird.functions.labels import (
    DELAY_BANDS,
    PROBABILITY_THRESHOLD,
    delay_band,
    delay_band_index,
    threshold_label,
)
from latebird.models.importance import ranked_importances
from latebird.models.settings import (
    CLASSIFIER_SETTINGS,
    REGRESSOR_SETTINGS,
    BoostingSettings,
)
from latebird.models.trees import (
    boosting_curve,
    fit_boosted_classifier,
    fit_boosted_regressor,
    fit_forest,
    publish_model,
    score_classes,
    score_probability,
    score_value,
    with_balanced_weights,
    with_trained_flag,
)
from latebird.operators.metrics import (
    calibration_bands,
    confusion_counts,
    roc_auc,
    roc_points,
)
from latebird.operators.reshape import explode_records
from latebird.operators.splits import (
    SPLIT,
    SPLITS,
    TEST,
    filter_splits,
    stratified_split,
)
from latebird.plans.datasets import files_to_model_table
from latebird.plans.inputs import (
    FLIGHT_ID,
    TRAINING_ENDS,
    VALIDATION_ENDS,
    split_by_time,
    stage_model_rows,
)
from latebird.runtime import run_concurrently
from latebird.sources.store import Store

CLASSIFIER = "classifier"
LATE_PROBABILITY = "late_probability"
# Out-of-time models exclude the month (unseen values) and carrier share (leaks future flights).
OUT_OF_TIME_FEATURES = FEATURES.without("flight_month", "carrier_share_pct")
_RELOAD_TOLERANCE = 1e-9


def stratify_by_delay(rows: DataFrame) -> DataFrame:
    """Add the stratified split shared by all is_delayed models."""
    return stratified_split(rows, IS_DELAYED, FLIGHT_ID)


def train_classifier(
    split_rows: DataFrame, settings: BoostingSettings
) -> PipelineModel:
    """Train a boosted classifier for is_delayed on the 18 features."""
    return fit_boosted_classifier(split_rows, FEATURES, IS_DELAYED, FLIGHT_ID, settings)


def auc_per_score(scored: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute ``<name>_auc`` per split for each ``<name>_probability`` column."""
    model_scores = explode_records(
        {"model": name, "score": col(f"{name}_probability")} for name in names
    )
    auc = roc_auc(
        scored.select(SPLIT, IS_DELAYED, model_scores),
        IS_DELAYED,
        "score",
        [SPLIT, "model"],
    )
    pivoted = auc.groupBy(SPLIT).pivot("model", list(names)).max("auc")
    return pivoted.withColumnsRenamed({name: f"{name}_auc" for name in names})


def evaluate_classifier(
    store: Store,
    model: PipelineModel,
    rows: DataFrame,
    key: str,
    model_path: str | None = None,
) -> DataFrame:
    """Score all splits and write scores, AUC per split, test ROC points and feature importances."""
    scored = score_probability(model, rows, LATE_PROBABILITY)
    eval_cols = (IS_DELAYED, LATE_PROBABILITY)
    scores = store.write("classifier_scores", scored.select(key, SPLIT, *eval_cols))
    run_concurrently(
        store.spark,
        lambda: _write_auc(store, CLASSIFIER, model, scores, LATE_PROBABILITY),
        lambda: store.write(
            "classifier_roc", roc_points(filter_splits(scores, TEST), *eval_cols)
        ),
        lambda: store.write(
            "classifier_importances", ranked_importances(store.spark, model, model_path)
        ),
    )
    return scores


def delay_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = CLASSIFIER_SETTINGS,
) -> DataFrame:
    """Train, save and evaluate the boosted classifier, and score every row of the feature table."""
    store = Store(spark, output_dir)
    rows = stratify_by_delay(stage_model_rows(spark, data_dir))
    model = train_classifier(rows, settings)
    model_path = (
        store.current(CLASSIFIER) if publish_model(store, CLASSIFIER, model) else None
    )
    return evaluate_classifier(store, model, rows, FLIGHT_ID, model_path)


def classifier_calibration(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = CLASSIFIER_SETTINGS
) -> DataFrame:
    """Compare user-facing probabilities with the observed delay rate in ten bins per split."""
    rows = stratify_by_delay(stage_model_rows(spark, data_dir))
    scored = score_probability(train_classifier(rows, settings), rows, LATE_PROBABILITY)
    bins = calibration_bands(scored, IS_DELAYED, LATE_PROBABILITY, SPLIT, SPLITS)
    return bins.withColumnsRenamed(
        {"positives": "late_count", "positive_share": "late_share"}
    )


def boosting_round_curve(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = CLASSIFIER_SETTINGS
) -> DataFrame:
    """Compute the AUC after each boosting round and flag the round with the best validation AUC."""
    rows = stratify_by_delay(stage_model_rows(spark, data_dir))
    return boosting_curve(rows, FEATURES, IS_DELAYED, FLIGHT_ID, settings)


def saved_classifier_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = CLASSIFIER_SETTINGS,
) -> DataFrame:
    """Save and reload the classifier, then use it to score the next batch of flights.

    Raises ``ValueError`` if the reloaded model scores any flight differently from the original.
    If there are no training rows, an existing classifier in the output directory is kept and used
    for scoring.
    """
    store = Store(spark, output_dir)
    original_model, new_batch = run_concurrently(
        spark,
        lambda: train_classifier(
            stratify_by_delay(stage_model_rows(spark, data_dir)), settings
        ),
        lambda: files_to_model_table(spark, data_dir, store.folder),
    )
    is_saved = publish_model(store, CLASSIFIER, original_model)
    rows = new_batch.select(*FEATURES.names, IS_DELAYED)

    def validate_reloaded_scores(written_df: DataFrame) -> None:
        rescored = score_probability(original_model, written_df, "original")
        max_diff = rescored.agg(
            F.max(F.abs(col("original") - col(LATE_PROBABILITY)))
        ).first()[0]
        if max_diff is not None and max_diff > _RELOAD_TOLERANCE:
            raise ValueError(
                f"The saved classifier differs from the trained one by {max_diff}"
            )

    scored = score_probability(store.load_model(CLASSIFIER), rows, LATE_PROBABILITY)
    return store.write(
        "delivery_scores", scored, check=validate_reloaded_scores if is_saved else None
    )


def out_of_time_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = CLASSIFIER_SETTINGS,
    training_ends: str = TRAINING_ENDS,
    validation_ends: str = VALIDATION_ENDS,
) -> DataFrame:
    """Train the classifier on earlier months and test it on later ones, as in production.

    Two features are excluded: the month, whose later values are unseen in training, and the
    carrier share, which leaks future flights.
    """
    store = Store(spark, output_dir)
    rows = split_by_time(
        stage_model_rows(spark, data_dir), training_ends, validation_ends
    )
    model = fit_boosted_classifier(
        rows, OUT_OF_TIME_FEATURES, IS_DELAYED, FLIGHT_ID, settings
    )
    publish_model(store, "out_of_time_classifier", model)
    scored = score_probability(model, rows, LATE_PROBABILITY)
    return _write_scores(store, "out_of_time", model, scored, LATE_PROBABILITY)


def weighted_forest_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest with balanced class weights to improve minority-class recall.

    The weights bias late_score towards the late class, so it is not a calibrated probability.
    """
    rows = stratify_by_delay(stage_model_rows(spark, data_dir))
    weighted = with_balanced_weights(rows, IS_DELAYED, "class_weight")
    model = fit_forest(weighted, FEATURES, IS_DELAYED, FLIGHT_ID, weight="class_weight")
    scored = score_probability(model, weighted, "late_score")
    store = Store(spark, output_dir)
    return _write_scores(store, "forest", model, scored, "late_score", "class_weight")


def _write_scores(
    store: Store,
    name: str,
    model: PipelineModel,
    scored: DataFrame,
    score: str,
    *extra_cols: str,
) -> DataFrame:
    columns = (FLIGHT_ID, SPLIT, IS_DELAYED, *extra_cols, score)
    scores = store.write(f"{name}_scores", scored.select(*columns))
    _write_auc(store, name, model, scores, score)
    return scores


def _write_auc(
    store: Store, name: str, model: PipelineModel, rows: DataFrame, score: str
) -> None:
    store.write(
        f"{name}_auc",
        with_trained_flag(roc_auc(rows, IS_DELAYED, score, [SPLIT]), model),
    )


def delay_band_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with a random forest whether a flight will be on time, slightly late or very late."""
    labelled = stage_model_rows(spark, data_dir).withColumn(
        "band", delay_band_index(DELAY_MINUTES)
    )
    rows = stratified_split(labelled, "band", FLIGHT_ID)
    output_cols = {
        index: f"{band}_probability" for index, band in enumerate(DELAY_BANDS)
    }
    scored = score_classes(
        fit_forest(rows, FEATURES, "band", FLIGHT_ID), rows, output_cols
    )
    band = delay_band(DELAY_MINUTES).alias("delay_band")
    return scored.select(FLIGHT_ID, SPLIT, band, *output_cols.values())


def approach_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classifier_settings: BoostingSettings = CLASSIFIER_SETTINGS,
    regressor_settings: BoostingSettings = REGRESSOR_SETTINGS,
) -> DataFrame:
    """Compare the classifier with a regressor thresholded at 15 minutes, on the same test set.

    Writes the AUC and confusion matrix counts of both approaches to ``approach_scores``.
    """
    store = Store(spark, output_dir)
    rows = stratify_by_delay(stage_model_rows(spark, data_dir))
    classifier, regressor = run_concurrently(
        spark,
        lambda: train_classifier(rows, classifier_settings),
        lambda: fit_boosted_regressor(
            rows, FEATURES, DELAY_MINUTES, FLIGHT_ID, regressor_settings
        ),
    )
    scored = score_probability(classifier, filter_splits(rows, TEST), LATE_PROBABILITY)
    predictions = score_value(regressor, scored, "predicted_minutes").select(
        FLIGHT_ID,
        IS_DELAYED,
        LATE_PROBABILITY,
        "predicted_minutes",
        threshold_label(LATE_PROBABILITY, PROBABILITY_THRESHOLD).alias(
            "classifier_says_late"
        ),
        threshold_label("predicted_minutes").alias("regressor_says_late"),
    )
    predictions = store.write("approach_calls", predictions)

    approaches = explode_records(
        {"approach": name, "score": col(score), "call": col(f"{name}_says_late")}
        for name, score in (
            ("classifier", LATE_PROBABILITY),
            ("regressor", "predicted_minutes"),
        )
    )
    unpivoted = predictions.select(IS_DELAYED, approaches)
    auc = roc_auc(unpivoted, IS_DELAYED, "score", ["approach"])
    confusion = confusion_counts(unpivoted, IS_DELAYED, "call", ["approach"])
    store.write(
        "approach_scores",
        with_trained_flag(auc.join(confusion, "approach"), classifier),
    )
    return predictions
