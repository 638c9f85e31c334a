"""US federal holiday predicates that need no calendar table or join."""

import datetime
from collections.abc import Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, expr, try_element_at, year

from latebird.functions.columns import ColumnOrName, flag
from latebird.functions.temporal import FRIDAY, MONDAY, SUNDAY, THURSDAY, iso_weekday

NO_START_YEAR = datetime.MINYEAR

# Fixed-date holidays: (month, day, start year).
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1, NO_START_YEAR),
    "Juneteenth": (6, 19, 2021),
    "Independence Day": (7, 4, NO_START_YEAR),
    "Veterans Day": (11, 11, NO_START_YEAR),
    "Christmas Day": (12, 25, NO_START_YEAR),
}

# Floating holidays: (month, weekday, earliest day of month, start year).
# For example, the third Monday always falls on days 15 to 21.
FLOATING_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, MONDAY, 15, 1986),
    "Washington's Birthday": (2, MONDAY, 15, NO_START_YEAR),
    "Memorial Day": (5, MONDAY, 25, NO_START_YEAR),
    "Labor Day": (9, MONDAY, 1, NO_START_YEAR),
    "Columbus Day": (10, MONDAY, 8, NO_START_YEAR),
    "Thanksgiving Day": (11, THURSDAY, 22, NO_START_YEAR),
}

# Month, day, weekday and the first year in which that combination is a holiday.
_Pattern = tuple[int, int, int, int]


def holiday_flag(date: ColumnOrName) -> Column:
    """Return 1 on a federal holiday or its observed date, else 0."""
    return flag(
        _matches(date, [*_actual_holiday_patterns(), *_observed_holiday_patterns()])
    )


def is_observed_holiday(date: ColumnOrName) -> Column:
    """Return true on the Friday before a Saturday holiday or the Monday after a Sunday holiday."""
    return _matches(date, _observed_holiday_patterns()).eqNullSafe(True)


def _actual_holiday_patterns() -> Iterator[_Pattern]:
    for month, day, start_year in FIXED_HOLIDAYS.values():
        for weekday in range(MONDAY, SUNDAY + 1):
            yield month, day, weekday, start_year
    for month, weekday, earliest_day, start_year in FLOATING_HOLIDAYS.values():
        for day in range(earliest_day, earliest_day + 7):
            yield month, day, weekday, start_year


def _observed_holiday_patterns() -> Iterator[_Pattern]:
    for month, day, start_year in FIXED_HOLIDAYS.values():
        for offset, weekday in ((-1, FRIDAY), (1, MONDAY)):
            observed_date = datetime.date(2001, month, day) + datetime.timedelta(
                days=offset
            )
            yield observed_date.month, observed_date.day, weekday, start_year


def _matches(date: ColumnOrName, patterns: Iterable[_Pattern]) -> Column:
    """Match a date against all patterns in one map lookup, keyed by month, day and weekday."""
    entries = (
        f"{month}{day:02d}{weekday}, {start_year}"
        for month, day, weekday, start_year in patterns
    )
    start_years = expr(f"map({', '.join(entries)})")
    lookup_key = 1000 * F.month(date) + 10 * dayofmonth(date) + iso_weekday(date)
    return try_element_at(start_years, lookup_key) <= year(date)
