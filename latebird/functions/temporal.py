"""Date, ``hhmm`` time and weekday expressions. Invalid input yields null instead of an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    dayofmonth,
    floor,
    get,
    last_day,
    lit,
    make_date,
    when,
)

from latebird.functions.columns import ColumnOrName, as_column, flag

MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY, SUNDAY = range(1, 8)

# Time-of-day bands: (name, start hour, end hour), both inclusive.
DAY_BANDS = (
    ("night", 0, 3),
    ("early_morning", 4, 7),
    ("morning", 8, 11),
    ("afternoon", 12, 16),
    ("evening", 17, 20),
    ("night", 21, 23),
)


def _null_outside_range(column: ColumnOrName, low: int, high: int | Column) -> Column:
    value = as_column(column)
    return when(value.between(low, high), value)


def date_from_parts(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName
) -> Column:
    """Build a date from its parts, or return null if it is invalid or outside years 1 to 9999."""
    year = _null_outside_range(year, 1, 9999)
    month = _null_outside_range(month, 1, 12)
    days_in_month = dayofmonth(last_day(make_date(year, month, lit(1))))
    return make_date(year, month, _null_outside_range(day, 1, days_in_month))


def iso_weekday(date: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def raw_hour(hhmm: ColumnOrName) -> Column:
    """Extract the hour from an ``hhmm`` time without normalising midnight: 2400 returns 24."""
    return floor(as_column(hhmm) / 100).cast("int")


def month_number(date: ColumnOrName) -> Column:
    """Return the number of months since year 0. Valid dates map to about 120,000 values."""
    return F.year(date) * 12 + F.month(date) - 1


def hhmm_to_hour(hhmm: ColumnOrName) -> Column:
    """Extract the hour from an ``hhmm`` time. Both 0000 and 2400 (midnight) return 0."""
    time = as_column(hhmm)
    return raw_hour(when(time.between(2400, 2499), 0).otherwise(time))


def is_clock_time(hhmm: ColumnOrName) -> Column:
    """Return true for an ``hhmm`` time from 0000 to 2400 with at most 59 minutes, else false."""
    time = as_column(hhmm)
    return time.isNotNull() & time.between(0, 2400) & (time % 100 <= 59)


def weekend_flag(weekday: ColumnOrName) -> Column:
    """Return 1 on Saturday and Sunday, else 0."""
    return flag(as_column(weekday).isin(SATURDAY, SUNDAY))


def extended_weekend_flag(weekday: ColumnOrName) -> Column:
    """Return 1 on Monday and Friday, the days adjacent to the weekend, else 0."""
    return flag(as_column(weekday).isin(MONDAY, FRIDAY))


def week_of_month(day_of_month: ColumnOrName) -> Column:
    """Return 1 for days 1 to 7, 2 for days 8 to 14, and so on."""
    return ceil(as_column(day_of_month) / 7).cast("int")


def day_band(hour: ColumnOrName) -> Column:
    """Return the time-of-day band for an hour, or null outside 0 to 23."""
    hour = as_column(hour)
    return coalesce(
        *(when(hour.between(start, end), name) for name, start, end in DAY_BANDS)
    )


def cyclical_encoding(position: ColumnOrName, period: int) -> tuple[Column, Column]:
    """Encode a position from 0 to ``period - 1`` as sine and cosine, rounded to 6 decimals.

    This keeps the last position adjacent to the first, such as 23:00 and midnight.
    """
    angles = [math.tau * step / period for step in range(period)]
    # Adding 0.0 normalises -0.0 to 0.0.
    sines, cosines = (
        [round(f(angle), 6) + 0.0 for angle in angles] for f in (math.sin, math.cos)
    )
    return get(lit(sines), position), get(lit(cosines), position)
