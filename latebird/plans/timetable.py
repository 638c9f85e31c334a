"""Features and labels derived from individual flight records and the flight schedule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    last_day,
    sequence,
    trunc,
    when,
)

from latebird.features.extras import with_time_of_day
from latebird.features.legs import link_legs
from latebird.features.schedule import (
    ORIGIN_DAY,
    count_departures_by_hour,
    with_adjacent_departures,
    with_calendar,
)
from latebird.functions.holidays import holiday_flag, is_observed_holiday
from latebird.functions.labels import delay_band, is_disrupted, threshold_label
from latebird.operators.encoding import frequency_encode
from latebird.operators.neighbours import adjacent_bucket_count
from latebird.operators.profiling import group_count
from latebird.plans.inputs import FLIGHT_ID, read_flights
from latebird.runtime import checkpoint


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each flight's date, scheduled hours, holiday and weekend flags and week of month."""
    return with_calendar(read_flights(spark, data_dir)).select(
        FLIGHT_ID,
        "flight_date",
        "dep_hour",
        "arr_hour",
        "is_holiday",
        "is_weekend",
        "is_extended_weekend",
        "week_of_month",
    )


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the US federal holidays for each year in the data, with their flight counts.

    ``is_observed`` marks the Friday or Monday on which a weekend holiday is observed.
    """
    flights = read_flights(spark, data_dir).withColumnRenamed(
        "flight_date", "holiday_date"
    )
    day_counts = checkpoint(
        group_count(flights, ["holiday_date"], "holiday_date", "flight_count")
    )
    year_start = col("new_year")
    year_dates = sequence(year_start, last_day(add_months(year_start, 11)))
    return (
        day_counts.select(trunc("holiday_date", "year").alias("new_year"))
        .distinct()
        .select(explode(year_dates).alias("holiday_date"))
        .filter(holiday_flag("holiday_date") == 1)
        .withColumn("is_observed", is_observed_holiday("holiday_date"))
        .join(day_counts, "holiday_date", "left")
        .fillna({"flight_count": 0})
    )


def time_of_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each flight's time-of-day band and cyclical encodings of its hour and weekday."""
    df = with_time_of_day(read_flights(spark, data_dir))
    return df.select(
        FLIGHT_ID, "day_band", "hour_sin", "hour_cos", "weekday_sin", "weekday_cos"
    )


def adjacent_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure congestion as departures from a flight's origin in the previous and next hour."""
    counts = adjacent_bucket_count(
        read_flights(spark, data_dir),
        ORIGIN_DAY,
        "dep_hour",
        "flight_num",
        "adjacent_hour_count",
    )
    return counts.select(FLIGHT_ID, "adjacent_hour_count")


def hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per airport, day and hour, and in the two adjacent hours."""
    return with_adjacent_departures(
        count_departures_by_hour(read_flights(spark, data_dir))
    )


def carrier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode each flight's carrier as a percentage of flights with a non-null carrier."""
    shares = frequency_encode(
        read_flights(spark, data_dir), "unique_carrier", "carrier_share_pct"
    )
    return shares.select(FLIGHT_ID, "unique_carrier", "carrier_share_pct")


def through_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify flights as direct or as legs sharing a flight number, and number the legs."""
    return link_legs(read_flights(spark, data_dir))


def delay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each flight with a delayed flag, a delay band and a delayed-or-disrupted flag."""
    is_delayed = threshold_label("arr_delay")
    return read_flights(spark, data_dir).select(
        FLIGHT_ID,
        is_delayed.alias("is_delayed"),
        delay_band("arr_delay").alias("delay_band"),
        when(is_disrupted(), 1).otherwise(is_delayed).alias("is_delayed_or_disrupted"),
    )
