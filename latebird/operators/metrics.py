"""Classification and regression metrics, computed for all groups in one job.

Class labels are 0 or 1. Rows with a null label or prediction are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from latebird.functions.columns import all_present
from latebird.operators.ordering import running_totals
from latebird.operators.reshape import create_small_df

_SKETCH_POINTS = 500
_SKETCH_ACCURACY = 4_000


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the positive count, negative count and exact ROC AUC per group.

    Tied scores count as half. The AUC is null for a group that contains only one class.
    """
    counts = _class_counts(df, label, score, by)
    return _auc_from_running_totals(
        running_totals(counts, by, [score], ["negatives"]), by
    )


def histogram_auc(histogram: DataFrame, score: str, by: Sequence[str]) -> DataFrame:
    """Compute ``roc_auc`` from positive and negative counts in a bounded number of score bins."""
    bins = histogram.groupBy(*by, score).agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )
    running_negatives = F.sum("negatives").over(Window.partitionBy(*by).orderBy(score))
    return _auc_from_running_totals(
        bins.withColumn("negatives_running", running_negatives), by
    )


def approx_roc_auc(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Approximate ``roc_auc`` to within 0.003 in one pass, without sorting the input.

    A quantile sketch reduces each class to 500 evenly spaced quantiles. The error in each class's
    CDF is at most 1/1000 plus the sketch's rank error, regardless of the scale of the scores. The
    AUC error is at most the sum of the errors for both classes.
    """
    midpoints = (
        f"{(point + 0.5) / _SKETCH_POINTS}D" for point in range(_SKETCH_POINTS)
    )
    percentiles = expr(f"array({', '.join(midpoints)})")
    is_positive = col(label) == 1

    def build_sketch(in_class: Column) -> Column:
        scores = percentile_approx(
            when(in_class, col(score)), percentiles, _SKETCH_ACCURACY
        )
        return coalesce(scores, array())

    sketches = (
        df.filter(all_present(label, score))
        .groupBy(*by)
        .agg(
            count_if(is_positive).alias("_positives"),
            count_if(~is_positive).alias("_negatives"),
            array(build_sketch(~is_positive), build_sketch(is_positive)).alias(
                "_scores_by_label"
            ),
        )
    )
    group_cols = [*by, "_positives", "_negatives"]
    points = (
        sketches.select(
            *group_cols, posexplode("_scores_by_label").alias("positives", "_scores")
        )
        .withColumn("negatives", 1 - col("positives"))
        .withColumn(score, explode("_scores"))
    )
    return histogram_auc(points, score, group_cols).select(
        *by,
        col("_positives").alias("positives"),
        col("_negatives").alias("negatives"),
        "auc",
    )


def roc_points(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ROC curve: one point per distinct score, plus point 0 at the origin.

    A rate is null at every point if the group has no rows of the corresponding class.
    """
    counts = _class_counts(df, label, score, by).withColumn("points", lit(1))
    cumulative_df = running_totals(
        counts, by, [desc(score)], ["points", "positives", "negatives"]
    )
    rank = col("points_running")
    point_numbers = when(rank == 1, array(rank - 1, rank)).otherwise(array(rank))
    is_origin = col("point_number") == 0

    def compute_rate(count_col: str) -> Column:
        running_count = when(is_origin, 0).otherwise(col(f"{count_col}_running"))
        return try_divide(running_count, f"{count_col}_total")

    return cumulative_df.withColumn("point_number", explode(point_numbers)).select(
        *by,
        "point_number",
        when(~is_origin, col(score)).alias("threshold"),
        compute_rate("negatives").alias("false_positive_rate"),
        compute_rate("positives").alias("true_positive_rate"),
    )


def _class_counts(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    is_positive = col(label) == 1
    return (
        df.filter(all_present(label, score))
        .groupBy(*by, score)
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
        )
    )


def _auc_from_running_totals(cumulative_df: DataFrame, by: Sequence[str]) -> DataFrame:
    negatives_below = col("negatives_running") - col("negatives") / 2
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return cumulative_df.groupBy(*by).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        try_divide(F.sum(col("positives") * negatives_below), pair_count).alias("auc"),
    )


def calibration_bands(
    df: DataFrame,
    label: str,
    probability: str,
    by: str,
    groups: Sequence[str],
    num_bands: int = 10,
) -> DataFrame:
    """Compare predicted and observed positive rates in equal-width bands for each of ``groups``.

    Empty bands are included. calibration_error is a group's row-weighted mean absolute gap.
    """
    band = least(floor(col(probability) * num_bands), lit(num_bands - 1)).cast("int")
    band_stats = (
        df.filter(all_present(label, probability))
        .groupBy(by, band.alias("band"))
        .agg(
            count("*").alias("row_count"),
            count_if(col(label) == 1).alias("positives"),
            avg(probability).alias("mean_probability"),
        )
    )
    group_band_pairs = [(group, i) for group in groups for i in range(num_bands)]
    window = Window.partitionBy(by)
    weighted_gap_sum = F.sum(F.abs("gap") * col("row_count")).over(window)
    return (
        create_small_df(df.sparkSession, group_band_pairs, f"{by} string, band int")
        .join(band_stats, [by, "band"], "left")
        .fillna(0, ["row_count", "positives"])
        .withColumn("positive_share", try_divide("positives", "row_count"))
        .withColumn("gap", col("mean_probability") - col("positive_share"))
        .withColumn(
            "calibration_error",
            try_divide(weighted_gap_sum, F.sum("row_count").over(window)),
        )
    )


def confusion_counts(
    df: DataFrame, label: str, prediction: str, by: Sequence[str]
) -> DataFrame:
    """Compute the binary confusion matrix per group, with precision and recall for class 1."""
    is_positive = col(label) == 1
    predicted_positive = col(prediction) == 1
    true_positives = count_if(predicted_positive & is_positive)
    return (
        df.filter(all_present(label, prediction))
        .groupBy(*by)
        .agg(
            true_positives.alias("true_positives"),
            count_if(predicted_positive & ~is_positive).alias("false_positives"),
            count_if(~predicted_positive & ~is_positive).alias("true_negatives"),
            count_if(~predicted_positive & is_positive).alias("false_negatives"),
            try_divide(true_positives, count_if(predicted_positive)).alias("precision"),
            try_divide(true_positives, count_if(is_positive)).alias("recall"),
        )
    )


def mae(label: str, prediction: str) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return avg(F.abs(col(prediction) - col(label)))


def rmse(label: str, prediction: str) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(_mean_squared_error(label, prediction))


def r2(label: str, prediction: str) -> Column:
    """Return an aggregate expression for R squared, using the group mean as the baseline.

    The result is null if all labels in the group are equal.
    """
    scored_label = when(isnotnull(prediction), col(label))
    unexplained_ratio = try_divide(
        _mean_squared_error(label, prediction), var_pop(scored_label)
    )
    # Merging partial variances can give a value slightly above 0 even when all labels are equal.
    return when(F.min(scored_label) < F.max(scored_label), 1 - unexplained_ratio)


def _mean_squared_error(label: str, prediction: str) -> Column:
    return avg(F.pow(col(prediction) - col(label), 2))


def regression_errors(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute row_count, mae, rmse and r2 per group. Null predictions only affect row_count."""
    return df.groupBy(*by).agg(
        count("*").alias("row_count"),
        mae(label, prediction).alias("mae"),
        rmse(label, prediction).alias("rmse"),
        r2(label, prediction).alias("r2"),
    )
