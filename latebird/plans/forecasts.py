"""Evaluation metrics for third-party delay forecasts against actual flight outcomes.

Includes every forecast with a non-null forecaster and arrival delay, without deduplication.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from latebird.functions.columns import all_present
from latebird.functions.labels import PROBABILITY_THRESHOLD, threshold_label
from latebird.operators.joins import LookupTable
from latebird.operators.metrics import (
    approx_roc_auc,
    confusion_counts,
    regression_errors,
    roc_auc,
    roc_points,
)
from latebird.plans.inputs import FLIGHT_ID
from latebird.sources.tables import read_table

_CLASS_NAMES = {"positives": "late_count", "negatives": "on_time_count"}
_CONFUSION_NAMES = {
    "true_positives": "true_late",
    "false_positives": "false_late",
    "true_negatives": "true_on_time",
    "false_negatives": "false_on_time",
    "precision": "late_precision",
    "recall": "late_recall",
}


def forecast_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's exact area under the ROC curve."""
    auc = roc_auc(
        _read_labelled_forecasts(spark, data_dir),
        "is_late",
        "quoted_chance",
        ["forecaster"],
    )
    return auc.withColumnsRenamed(_CLASS_NAMES)


def approx_monthly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's approximate monthly AUC for low-cost drift monitoring."""
    month_cols = ["flight_year", "flight_month"]
    forecasts = _read_labelled_forecasts(spark, data_dir, *month_cols)
    auc = approx_roc_auc(
        forecasts, "is_late", "quoted_chance", ["forecaster", *month_cols]
    )
    return auc.withColumnsRenamed(_CLASS_NAMES)


def forecast_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point of each forecaster's ROC curve."""
    return roc_points(
        _read_labelled_forecasts(spark, data_dir),
        "is_late",
        "quoted_chance",
        ["forecaster"],
    )


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE, RMSE and R squared of each forecaster's predicted delay in minutes."""
    forecasts = _read_labelled_forecasts(spark, data_dir).filter(
        isnotnull("quoted_minutes")
    )
    errors = regression_errors(forecasts, "arr_delay", "quoted_minutes", ["forecaster"])
    return errors.withColumnRenamed("row_count", "forecast_count")


def forecast_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's confusion matrices for thresholded probabilities and minutes."""
    predictions = (
        _read_labelled_forecasts(spark, data_dir)
        .filter(all_present("quoted_chance", "quoted_minutes"))
        .withColumn("chance", threshold_label("quoted_chance", PROBABILITY_THRESHOLD))
        .withColumn("minutes", threshold_label("quoted_minutes"))
        .unpivot(
            ["forecaster", "is_late"], ["chance", "minutes"], "approach", "says_late"
        )
    )
    counts = confusion_counts(
        predictions, "is_late", "says_late", ["forecaster", "approach"]
    )
    return counts.withColumnsRenamed(_CONFUSION_NAMES)


def _read_labelled_forecasts(
    spark: SparkSession, data_dir: str, *needed: str
) -> DataFrame:
    """Join forecasts to their flight's arr_delay and ``needed`` columns, and add the is_late label.

    Rows with a null in forecaster, arr_delay or any ``needed`` column are dropped.
    """
    forecasts = read_table(spark, data_dir, "forecast_log").filter(
        isnotnull("forecaster")
    )
    actuals = (
        read_table(spark, data_dir, "flights")
        .select(FLIGHT_ID, "arr_delay", *needed)
        .filter(all_present("arr_delay", *needed))
    )
    joined = LookupTable.of_scan(actuals, [FLIGHT_ID]).attach(forecasts, "inner")
    return joined.withColumn("is_late", threshold_label("arr_delay"))
