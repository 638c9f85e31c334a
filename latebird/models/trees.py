"""Gradient-boosted trees and random forests on Spark ML.

The fit functions take a DataFrame with a ``split`` column and a unique key, and never use test
rows. They return a ``PipelineModel`` of standard stages that includes the categorical encoding, so
a saved model can score raw feature rows without the training data or this library.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    exp,
    get,
    lit,
    try_divide,
    zeroifnull,
)

from latebird.models.boosting import boost
from latebird.models.feature_set import FeatureSet
from latebird.models.growth import tasks_for
from latebird.models.settings import (
    CLASSIFIER_SETTINGS,
    MIN_LEAF_ROWS,
    REGRESSOR_SETTINGS,
    BoostingSettings,
)
from latebird.models.spark_trees import get_leaf_index
from latebird.models.staged import auc_by_round
from latebird.models.training import TrainingSet, is_trained
from latebird.operators.joins import attach_aggregate
from latebird.operators.profiling import value_shares
from latebird.operators.splits import TRAIN, filter_splits
from latebird.sources.store import Store

_LEAF_TOTALS_COLUMN = "_leaf_totals"


def fit_boosted_classifier(
    df: DataFrame,
    features: FeatureSet,
    label: str,
    key: str,
    settings: BoostingSettings = CLASSIFIER_SETTINGS,
) -> PipelineModel:
    """Fit a GBT classifier on a 0/1 label with log loss, truncated at the best validation AUC."""
    training = TrainingSet.of(df, features, label, key)
    return training.with_encoder(boost(training, GBTClassifier, settings).best())


def boosting_curve(
    df: DataFrame,
    features: FeatureSet,
    label: str,
    key: str,
    settings: BoostingSettings = CLASSIFIER_SETTINGS,
) -> DataFrame:
    """Return the training AUC, validation AUC and is_best flag for each boosting round.

    The model is trained as in ``fit_boosted_classifier``.
    """
    training = TrainingSet.of(df, features, label, key)
    tree_model, best_round = boost(training, GBTClassifier, settings)
    num_tasks = tasks_for(training.train_rows + training.validation_rows)
    curve = auc_by_round(
        tree_model, training.train.union(training.validation).coalesce(num_tasks)
    )
    if not training.train_rows:
        curve = curve.withColumn("train_auc", lit(None).cast("double"))
    return curve.withColumn("is_best", col("round_number") == best_round)


def fit_boosted_regressor(
    df: DataFrame,
    features: FeatureSet,
    label: str,
    key: str,
    settings: BoostingSettings = REGRESSOR_SETTINGS,
) -> PipelineModel:
    """Fit a GBT regressor on a numeric label with squared error loss."""
    return boost_regressor(TrainingSet.of(df, features, label, key), settings)


def boost_regressor(training: TrainingSet, settings: BoostingSettings) -> PipelineModel:
    """Fit a GBT regressor on a ``TrainingSet``, truncated at the lowest validation error."""
    return training.with_encoder(boost(training, GBTRegressor, settings).best())


def fit_forest(
    df: DataFrame,
    features: FeatureSet,
    label: str,
    key: str,
    weight: str | None = None,
    trees: int = 40,
    max_depth: int = 8,
) -> PipelineModel:
    """Fit a random forest on the training split. Labels must be zero-based class indices."""
    training = TrainingSet.of(
        filter_splits(df, TRAIN), features, label, key, weight, trees
    )
    forest = training.fit(
        RandomForestClassifier,
        MIN_LEAF_ROWS,
        numTrees=trees,
        maxDepth=max_depth,
        weightCol="weight",
    )
    return training.with_encoder(forest)


def with_balanced_weights(df: DataFrame, label: str, output: str) -> DataFrame:
    """Add class weights for a 0/1 label so that each class has half the total training weight."""
    class_shares = value_shares(filter_splits(df, TRAIN), label)
    class_weights = class_shares.select(label, (0.5 / col("share")).alias(output))
    return attach_aggregate(df, class_weights, [label])


def score_classes(
    model: PipelineModel, df: DataFrame, outputs: dict[int, str]
) -> DataFrame:
    """Add a probability column per class index in ``outputs``; 0 for classes unseen in training."""
    if isinstance(model.stages[-1], GBTClassificationModel):
        negative_prob = 1 / (1 + exp(2 * col(_LEAF_TOTALS_COLUMN)[0]))
        probabilities = array(negative_prob, 1 - negative_prob)
    else:
        votes = [
            col(_LEAF_TOTALS_COLUMN)[i] for i in range(model.stages[-1].numClasses)
        ]
        probabilities = array(*(try_divide(vote, sum(votes)) for vote in votes))
    scores = (
        zeroifnull(get(probabilities, i)).alias(name) for i, name in outputs.items()
    )
    return _with_leaf_totals(model, df).select(*df.columns, *scores)


def score_probability(model: PipelineModel, df: DataFrame, output: str) -> DataFrame:
    """Add a classifier's predicted probability of the positive class (label 1)."""
    return score_classes(model, df, {1: output})


def score_value(model: PipelineModel, df: DataFrame, output: str) -> DataFrame:
    """Add a regressor's prediction."""
    return _with_leaf_totals(model, df).select(
        *df.columns, col(_LEAF_TOTALS_COLUMN)[0].alias(output)
    )


def _with_leaf_totals(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Encode raw rows and sum their leaf values in a vectorized Arrow UDF.

    This avoids the model's ``transform``, which traverses each tree one row at a time.
    """
    *encoder_stages, assembler, tree_model = model.stages
    leaf_index = get_leaf_index(df.sparkSession, tree_model)

    @arrow_udf("array<double>")
    def leaf_totals(features: pa.Array) -> pa.Array:
        return leaf_index.totals(features)

    feature_array = array(*(f"`{name}`" for name in assembler.getInputCols()))
    return (
        PipelineModel(encoder_stages)
        .transform(df)
        .withColumn(_LEAF_TOTALS_COLUMN, leaf_totals(feature_array))
    )


def publish_model(
    store: Store, name: str, model: PipelineModel, **tables: DataFrame
) -> bool:
    """Save a model and return whether it was saved. A placeholder never overwrites a model."""
    if is_published := is_trained(model) or not store.has(name):
        store.save_model(name, model, **tables)
    return is_published


def load_or_train_model(
    store: Store, name: str, fit: Callable[[], PipelineModel]
) -> PipelineModel:
    """Load the saved model, first fitting and saving one if it is missing or a placeholder."""
    if store.has(name) and is_trained(saved_model := store.load_model(name)):
        return saved_model
    publish_model(store, name, fit())
    return store.load_model(name)


def with_trained_flag(report_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add is_trained so that a placeholder model's metrics are not mistaken for real results."""
    return report_df.withColumn("is_trained", lit(is_trained(model)))
