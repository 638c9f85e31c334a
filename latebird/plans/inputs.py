"""Input datasets and helpers shared across jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from latebird.features.model_rows import build_feature_table
from latebird.features.schedule import with_schedule
from latebird.operators.splits import SPLIT, TEST, TRAIN, VALIDATION
from latebird.sources.store import Store
from latebird.sources.tables import read_table, read_tables

FLIGHT_ID = "flight_id"
# Surrogate key used instead of flight_id for rows loaded from files.
ROW_KEY = "row_key"

# Exclusive end dates of the training and validation periods in time-based splits.
TRAINING_ENDS = "2004-11-01"
VALIDATION_ENDS = "2004-12-01"

MODEL_ROWS_SETTING = "spark.latebird.modelRowsFolder"
_MODEL_ROWS = "model_rows"


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all flights and add their date and scheduled hours."""
    return with_schedule(read_table(spark, data_dir, "flights"))


def derive_model_rows(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Build the feature table, keeping flight_id, flight_date and ``extra_cols`` from flights."""
    flights, airports = read_tables(spark, data_dir, "flights", "airports")
    return build_feature_table(
        flights, airports, [FLIGHT_ID, "flight_date", *extra_cols]
    )


def publish_model_rows(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write the feature table for reuse by jobs whose ``MODEL_ROWS_SETTING`` is ``output_dir``."""
    return Store(spark, output_dir).write(
        _MODEL_ROWS, derive_model_rows(spark, data_dir)
    )


def stage_model_rows(
    spark: SparkSession, data_dir: str, *extra_cols: str, where: Column | str = "true"
) -> DataFrame:
    """Materialise the feature table, or reuse a published one if no ``extra_cols`` are needed.

    ``where`` filters the rows to join and write. Features are still computed from all flights.
    """
    published_dir = spark.conf.get(MODEL_ROWS_SETTING, None)
    if published_dir and not extra_cols:
        return Store(spark, published_dir).read(_MODEL_ROWS).filter(where)
    return Store(spark).write(
        _MODEL_ROWS, derive_model_rows(spark, data_dir, *extra_cols).filter(where)
    )


def flown_before(cutoff_date: str) -> Column:
    """Return true if flight_date is before ``cutoff_date``. A null date gives false."""
    return isnotnull("flight_date") & (
        col("flight_date") < lit(cutoff_date).cast("date")
    )


def split_by_time(
    df: DataFrame,
    training_ends: str = TRAINING_ENDS,
    validation_ends: str = VALIDATION_ENDS,
) -> DataFrame:
    """Split rows by flight date into consecutive train, validation and test periods."""
    split = (
        when(flown_before(training_ends), TRAIN)
        .when(flown_before(validation_ends), VALIDATION)
        .otherwise(TEST)
    )
    return df.withColumn(SPLIT, split)
