"""Staged evaluation of GBT models: metrics per boosting round, and truncation to a given round."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from latebird.models.histograms import SCORE_BINS
from latebird.models.spark_trees import get_leaf_index
from latebird.operators.metrics import histogram_auc
from latebird.sources.ensembles import from_jvm

BoostedTrees = GBTClassificationModel | GBTRegressionModel


def auc_by_round(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    """Return round_number, train_auc and validation_auc for the rows of a ``TrainingSet``.

    All boosting rounds are scored in one pass, since a row's margins are the cumulative sum of its
    leaf values. Each task builds a 4,096-bin histogram per round, and only the counts are shuffled.
    """
    leaf_index = get_leaf_index(df.sparkSession, model)
    min_margins = leaf_index.lowest.cumsum()
    span = leaf_index.highest.cumsum() - min_margins
    bins_per_unit = (SCORE_BINS - 1) / np.where(span > 0, span, 1)
    shape = (2, 2, len(span), SCORE_BINS)
    offsets = SCORE_BINS * np.arange(4 * len(span)).reshape(shape[:3])

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            label, held_out = (
                np.asarray(batch[name]) for name in ("label", "held_out")
            )
            for row_slice, margins in leaf_index.margins(batch["features"]):
                bin_ids = np.rint((margins - min_margins) * bins_per_unit).astype(
                    np.intp
                )
                bin_ids += offsets[label[row_slice], held_out[row_slice]]
                np.add.at(counts.reshape(-1), bin_ids.ravel(), 1)
        nonempty = np.nonzero(counts.sum(axis=0))
        names = ["held_out", "index", "bin", "negatives", "positives"]
        yield pa.record_batch(
            [*nonempty, counts[0][nonempty], counts[1][nonempty]], names=names
        )

    histogram_df = df.select(
        col("label").cast("int"),
        col("is_validation").cast("int").alias("held_out"),
        vector_to_array("features").alias("features"),
    ).mapInArrow(
        build_histograms,
        "held_out long, index long, bin long, negatives long, positives long",
    )
    return (
        histogram_auc(histogram_df, "bin", ["held_out", "index"])
        .groupBy((col("index") + 1).cast("int").alias("round_number"))
        .agg(
            F.max(when(col("held_out") == 0, col("auc"))).alias("train_auc"),
            F.max(when(col("held_out") == 1, col("auc"))).alias("validation_auc"),
        )
    )


def squared_error_by_round(model: GBTRegressionModel, df: DataFrame) -> list[float]:
    """Compute the mean squared error on ``TrainingSet`` rows after each round, in one pass."""
    leaf_index = get_leaf_index(df.sparkSession, model)
    rounds = np.arange(len(leaf_index.lowest))

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sum_squares, count = np.zeros((2, len(rounds)))
        for batch in batches:
            labels = np.asarray(batch["label"])[:, None]
            count += len(labels)
            for row_slice, margins in leaf_index.margins(batch["features"]):
                sum_squares += ((margins - labels[row_slice]) ** 2).sum(axis=0)
        yield pa.record_batch({"index": rounds, "squares": sum_squares, "count": count})

    mse_df = (
        df.select("label", vector_to_array("features").alias("features"))
        .mapInArrow(sum_squared_errors, "index long, squares double, count double")
        .groupBy("index")
        .agg(F.sum("squares") / F.sum("count"))
    )
    return [mse for _, mse in sorted(mse_df.collect())]


def first_rounds(model: BoostedTrees, num_trees: int) -> BoostedTrees:
    """Return a model of the first ``num_trees`` trees. Only the JVM exposes this constructor."""
    if num_trees == model.getNumTrees:
        return model
    java_model = model._java_obj
    java_class = getattr(SparkSession.active()._jvm, java_model.getClass().getName())
    truncated = java_class(
        model.uid, java_model.trees()[:num_trees], java_model.treeWeights()[:num_trees]
    )
    return from_jvm(truncated).copy(model.extractParamMap())
