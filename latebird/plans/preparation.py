"""Samples, splits and encodings that prepare flights for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from latebird.features.extras import STATE_RATE_WEIGHT, with_state_rates
from latebird.features.model_rows import DELAY_MINUTES, FEATURES, IS_DELAYED
from latebird.functions.labels import threshold_label
from latebird.operators import splits
from latebird.operators.encoding import (
    code_column,
    label_encode,
    iqr_divisor,
    robust_scale,
    count_unseen_values,
)
from latebird.operators.quantiles import approx_quartiles
from latebird.operators.reshape import summarise
from latebird.plans.inputs import (
    FLIGHT_ID,
    TRAINING_ENDS,
    derive_model_rows,
    flown_before,
    read_flights,
    stage_model_rows,
)
from latebird.sources.store import Store
from latebird.sources.tables import read_table


def sample_flights(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = splits.SEED
) -> DataFrame:
    """Draw a reproducible random sample of the flights."""
    return splits.sample_rows(
        read_table(spark, data_dir, "flights"), fraction, FLIGHT_ID, seed
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split flights with a known delay into train, validation and test, stratified by label."""
    labelled = _read_arrived_flights(spark, data_dir).select(
        FLIGHT_ID, threshold_label("arr_delay").alias(IS_DELAYED)
    )
    return splits.stratified_split(labelled, IS_DELAYED, FLIGHT_ID)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split flights with a known delay into train, validation and test, without stratification."""
    labelled = _read_arrived_flights(spark, data_dir).select(
        FLIGHT_ID, col("arr_delay").alias(DELAY_MINUTES)
    )
    return splits.random_split(labelled, FLIGHT_ID)


def _read_arrived_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights").filter(isnotnull("arr_delay"))


def ordinal_codes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_ends: str = TRAINING_ENDS,
) -> DataFrame:
    """Ordinal-encode the categorical features of all flights, fitting on the training period.

    Values unseen in training are encoded as null and listed in the ``unseen_values`` table.
    """
    df = stage_model_rows(spark, data_dir).withColumn(
        "is_train", flown_before(training_ends)
    )
    encoded = label_encode(df.filter("is_train"), df, FEATURES.categorical)
    Store(spark, output_dir).write(
        "unseen_values", count_unseen_values(encoded, FEATURES.categorical)
    )
    return encoded.select(
        FLIGHT_ID, "is_train", *map(code_column, FEATURES.categorical)
    )


def robust_scaling(
    spark: SparkSession, data_dir: str, training_ends: str = TRAINING_ENDS
) -> DataFrame:
    """Centre and scale features using the median and interquartile range of the training period."""
    columns = [*FEATURES.numeric, "is_holiday"]
    df = derive_model_rows(spark, data_dir).withColumn(
        "is_train", flown_before(training_ends)
    )
    scaled = robust_scale(df.filter("is_train"), df, columns)
    return scaled.select(FLIGHT_ID, "is_train", *(f"{name}_scaled" for name in columns))


def approx_scaling_statistics(
    spark: SparkSession, data_dir: str, training_ends: str = TRAINING_ENDS
) -> DataFrame:
    """Estimate the quartiles for robust scaling with at most 0.1% rank error, without a sort."""
    train = derive_model_rows(spark, data_dir).filter(flown_before(training_ends))
    numeric_features = train.select(
        *(col(name).cast("double") for name in FEATURES.numeric)
    )
    records = (
        {
            "feature": name,
            "train_rows": count("*"),
            **approx_quartiles(name, rank_error=0.001),
        }
        for name in FEATURES.numeric
    )
    statistics = summarise(numeric_features, records)
    return statistics.withColumn("divisor", iqr_divisor(col("q1"), col("q3")))


def smoothed_mean_encoding(
    spark: SparkSession,
    data_dir: str,
    training_ends: str = TRAINING_ENDS,
    weight: float = STATE_RATE_WEIGHT,
) -> DataFrame:
    """Target-encode origin and destination states by their delay rate in the training period.

    Each rate is smoothed towards the global rate with a pseudo-count of ``weight``, which avoids
    extreme values for states with few flights. Unknown or unseen states get the global rate.
    """
    is_train = flown_before(training_ends) & isnotnull("arr_delay")
    flights = read_flights(spark, data_dir).withColumn("is_train", is_train)
    airports = read_table(spark, data_dir, "airports")
    encoded = with_state_rates(flights, flights.filter("is_train"), airports, weight)
    return encoded.select(FLIGHT_ID, "is_train", "origin_state_rate", "dest_state_rate")
