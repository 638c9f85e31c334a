"""Feature encoding and model fitting for Spark ML tree estimators."""

import logging
import math
import threading
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, count_if, lit

from latebird.models.feature_set import FeatureSet
from latebird.models.forest import grow_forest
from latebird.models.growth import MAX_DEPTH, BoostingRun, Scores
from latebird.models.histograms import Bins
from latebird.models.spark_trees import spark_bins
from latebird.operators.splits import SEED, SPLIT, TRAIN, VALIDATION, filter_splits
from latebird.runtime import checkpoint, run_concurrently

logger = logging.getLogger(__name__)

INPUT_SUFFIX = "_input"

_MISSING_SENTINEL = -1e30
_MIN_BINS = 32
# Training makes one pass per tree level: use few partitions for small inputs, and keep
# partitions small enough to cache for large ones.
_MIN_ROWS_PER_PARTITION = 30_000
_MAX_ROWS_PER_PARTITION = 1_000_000
_MAX_SMALL_PARTITIONS = 256
# Label column name that marks a model fitted without training data. It is saved with the model.
_PLACEHOLDER_LABEL = "no_train_rows"
_RUN_PARAMS = {"maxIter", "maxDepth", "stepSize"}
_FOREST_PARAMS = {"numTrees", "maxDepth", "weightCol"}


@dataclass(frozen=True)
class TrainingSet:
    """Training and validation data, encoded and checkpointed once for reuse across fits.

    Spark samples rows by position to choose its bins, so training rows are partitioned and sorted
    by key, with a partition count derived from the row count. This makes the model independent of
    the storage layout and the cluster size.
    """

    encoder: PipelineModel
    train: DataFrame
    validation: DataFrame
    train_rows: int
    validation_rows: int
    _runs: dict[tuple, BoostingRun] = field(
        default_factory=dict, init=False, compare=False
    )
    _bins: dict[int, Bins] = field(default_factory=dict, init=False, compare=False)
    _bins_lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, compare=False
    )

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: FeatureSet,
        label: str,
        key: str,
        weight: str | None = None,
        trees_per_pass: int = 1,
    ) -> Self:
        """Encode ``df`` into the columns features, label, weight and is_validation."""
        spark = df.sparkSession
        split_counts = df.agg(
            *(count_if(col(SPLIT) == name) for name in (TRAIN, VALIDATION))
        )
        encoder, (train_rows, validation_rows) = run_concurrently(
            spark,
            lambda: _fit_encoder(filter_splits(df, TRAIN), features),
            split_counts.first,
        )
        if not train_rows:
            logger.warning(
                "There are no train rows for %s; the model is a placeholder", label
            )
            placeholder_df = _create_placeholder_rows(spark, features)
            return cls(encoder, placeholder_df, placeholder_df.limit(0), 0, 0)

        def encode(split_df: DataFrame) -> DataFrame:
            encoded_df = encoder.transform(split_df).select(
                "features",
                col(label).cast("double").alias("label"),
                (col(weight) if weight else lit(1.0)).alias("weight"),
                (col(SPLIT) == VALIDATION).alias("is_validation"),
            )
            return checkpoint(encoded_df)

        partitioned_df = filter_splits(df, TRAIN).repartition(
            _choose_num_partitions(train_rows, trees_per_pass), key
        )
        train_df, validation_df = run_concurrently(
            spark,
            lambda: encode(partitioned_df.sortWithinPartitions(key)),
            lambda: encode(filter_splits(df, VALIDATION)),
        )
        return cls(encoder, train_df, validation_df, train_rows, validation_rows)

    def with_encoder(self, tree_model: Model) -> PipelineModel:
        """Prepend the encoding stages to a fitted tree model so that it can score raw rows."""
        return PipelineModel([*self.encoder.stages, tree_model])

    def fit(
        self,
        estimator_cls: type[Estimator],
        min_leaf_rows: int,
        should_stop: Callable[[Scores], bool] | None = None,
        **params: Any,
    ) -> Model:
        """Fit a Spark tree estimator on the training rows, with a bin for every category level.

        Boosting resumes from an earlier fit that differs only in ``maxIter``, and keeps its rows
        cached for that purpose until ``release`` is called. With ``should_stop``, boosting at
        depths up to ``MAX_DEPTH`` starts from scratch instead, and stops early once the callback
        returns True for the validation scores.
        """
        run_key = _run_key(estimator_cls, min_leaf_rows, params)
        max_levels = max(
            len(labels) + 1 for labels in self.encoder.stages[0].labelsArray
        )
        df, label = self.train, "label"
        if not self.train_rows:
            df = df.withColumnRenamed(label, _PLACEHOLDER_LABEL)
            label = _PLACEHOLDER_LABEL
        elif self.train_rows < max_levels:
            # Spark requires at least as many rows as bins. Doubling both the rows and the minimum
            # leaf size leaves the splits unchanged.
            df = df.union(df)
            min_leaf_rows = 2 * min_leaf_rows
        tree_params = {
            "maxBins": max(_MIN_BINS, max_levels),
            "minInstancesPerNode": min_leaf_rows,
        }
        estimator = estimator_cls(labelCol=label, seed=SEED, **tree_params, **params)
        is_forest = (
            estimator_cls is RandomForestClassifier and params.keys() <= _FOREST_PARAMS
        )
        if is_forest and self.train_rows:
            return grow_forest(df, self.train_rows, estimator)
        is_boosting = (
            estimator_cls in (GBTClassifier, GBTRegressor)
            and params.keys() <= _RUN_PARAMS
        )
        if not (
            is_boosting and self.train_rows and estimator.getMaxDepth() <= MAX_DEPTH
        ):
            return estimator.fit(df)
        bins = self._shared_bins(df, estimator)
        if should_stop:
            run = BoostingRun(df, self.train_rows, estimator, bins, self.validation)
            with closing(run):
                return run.model(estimator.getMaxIter(), should_stop)
        run = self._runs.pop(run_key, None) or BoostingRun(
            df, self.train_rows, estimator, bins
        )
        model = run.model(estimator.getMaxIter())
        self._runs[run_key] = run
        return model

    def release(
        self, estimator_cls: type[Estimator], min_leaf_rows: int, **params: Any
    ) -> None:
        """Release the boosting run that ``fit`` cached for these settings."""
        if run := self._runs.pop(_run_key(estimator_cls, min_leaf_rows, params), None):
            run.close()

    def _shared_bins(self, df: DataFrame, estimator: Estimator) -> Bins:
        """Return the bins for the estimator's ``maxBins``, computing them on first use.

        Bins take two passes to compute and do not depend on loss, depth or learning rate.
        """
        with self._bins_lock:
            if (max_bins := estimator.getMaxBins()) not in self._bins:
                self._bins[max_bins] = spark_bins(df, estimator)
            return self._bins[max_bins]


def _run_key(
    estimator_cls: type[Estimator], min_leaf_rows: int, params: dict[str, Any]
) -> tuple:
    return estimator_cls, min_leaf_rows, params.get("maxDepth"), params.get("stepSize")


def is_trained(model: PipelineModel) -> bool:
    """Return False if the model is the constant placeholder fitted without training rows."""
    return model.stages[-1].getLabelCol() != _PLACEHOLDER_LABEL


def _fit_encoder(train_df: DataFrame, features: FeatureSet) -> PipelineModel:
    """Fit a pipeline that indexes categories, imputes missing numbers and assembles features.

    Each training category gets its own unordered level; null and unseen values share one. Missing
    numbers become a sentinel below any real value, so that trees can split those rows off.
    """
    categorical_cols = list(features.categorical)
    encoded_cols = [name + INPUT_SUFFIX for name in features.names]
    indexer = StringIndexer(
        inputCols=categorical_cols,
        outputCols=encoded_cols[: len(categorical_cols)],
        handleInvalid="keep",
    )
    numeric_exprs = (
        f"nanvl(coalesce(double(`{name}`), {_MISSING_SENTINEL}), {_MISSING_SENTINEL}) AS `{name}{INPUT_SUFFIX}`"
        for name in features.numeric
    )
    imputer = SQLTransformer(
        statement=f"SELECT {', '.join(['*', *numeric_exprs])} FROM __THIS__"
    )
    assembler = VectorAssembler(inputCols=encoded_cols, outputCol="features")
    return PipelineModel([indexer.fit(train_df), imputer, assembler])


def _choose_num_partitions(row_count: int, trees_per_pass: int) -> int:
    parallelism = min(
        row_count * trees_per_pass / _MIN_ROWS_PER_PARTITION, _MAX_SMALL_PARTITIONS
    )
    return math.ceil(max(parallelism, row_count / _MAX_ROWS_PER_PARTITION))


def _create_placeholder_rows(spark: SparkSession, features: FeatureSet) -> DataFrame:
    """Create one row of all-zero features per class, since Spark estimators reject empty input.

    A model fitted on these rows favors neither class.
    """
    return spark.range(2, numPartitions=1).select(
        array_to_vector(array_repeat(lit(0.0), len(features.names))).alias("features"),
        col("id").cast("double").alias("label"),
        lit(1.0).alias("weight"),
        lit(False).alias("is_validation"),
    )
