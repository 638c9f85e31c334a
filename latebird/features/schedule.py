"""Schedule features: dates, hours, calendar flags and congestion."""

from pyspark.sql import DataFrame

from latebird.functions.holidays import holiday_flag
from latebird.functions.temporal import (
    date_from_parts,
    extended_weekend_flag,
    hhmm_to_hour,
    week_of_month,
    weekend_flag,
)
from latebird.operators.neighbours import AdjacentBucketCounts, adjacent_sum
from latebird.operators.profiling import group_count

ORIGIN_DAY = ("origin", "flight_date")
ORIGIN_HOUR = (*ORIGIN_DAY, "dep_hour")


def with_hours(df: DataFrame) -> DataFrame:
    """Add dep_hour and arr_hour from the scheduled departure and arrival times."""
    return df.withColumns(
        {
            "dep_hour": hhmm_to_hour("crs_dep_time"),
            "arr_hour": hhmm_to_hour("crs_arr_time"),
        }
    )


def with_flight_date(flights: DataFrame) -> DataFrame:
    """Add flight_date, which is null if the year, month and day do not form a valid date."""
    date = date_from_parts("flight_year", "flight_month", "day_of_month")
    return flights.withColumn("flight_date", date)


def with_schedule(flights: DataFrame) -> DataFrame:
    """Add flight_date and the scheduled hours."""
    return with_hours(with_flight_date(flights))


def with_calendar(df: DataFrame) -> DataFrame:
    """Add holiday and weekend flags and week_of_month. The input day_of_week is not validated."""
    return df.withColumns(
        {
            "is_holiday": holiday_flag("flight_date"),
            "is_weekend": weekend_flag("day_of_week"),
            "is_extended_weekend": extended_weekend_flag("day_of_week"),
            "week_of_month": week_of_month("day_of_month"),
        }
    )


def departure_traffic(flights: DataFrame) -> AdjacentBucketCounts:
    """Build a lookup of departure counts in the previous and next hour, by origin, day and hour.

    Only flights with a non-null flight_num are counted. Cancelled flights are included because
    they were scheduled. Adjacent hours do not cross midnight.
    """
    return AdjacentBucketCounts.of(flights, ORIGIN_DAY, "dep_hour", "flight_num")


def count_departures_by_hour(flights: DataFrame) -> DataFrame:
    """Count departures with a non-null flight_num per origin, day and hour.

    The counts are additive across inputs.
    """
    return group_count(flights, ORIGIN_HOUR, "flight_num", "departures")


def with_adjacent_departures(hourly_counts: DataFrame) -> DataFrame:
    """Add adjacent_hour_count to ``count_departures_by_hour`` output. Requires complete days."""
    count = adjacent_sum(ORIGIN_DAY, "dep_hour", "departures")
    return hourly_counts.withColumn("adjacent_hour_count", count)
