"""Thresholds and label expressions for delayed and disrupted flights."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit

from latebird.functions.columns import ColumnOrName, any_flag_set, as_column

LATE_MINUTES = 15
VERY_LATE_MINUTES = 60
PROBABILITY_THRESHOLD = 0.5
DELAY_BANDS = ("on_time", "small", "large")


def threshold_label(value: ColumnOrName, threshold: float = LATE_MINUTES) -> Column:
    """Return 1 if the value is strictly above the threshold, 0 if not, and null for null input."""
    return (as_column(value) > threshold).cast("int")


def delay_band_index(delay: ColumnOrName) -> Column:
    """Return the index of the delay's band in ``DELAY_BANDS``."""
    return threshold_label(delay) + threshold_label(delay, VERY_LATE_MINUTES)


def delay_band(delay: ColumnOrName) -> Column:
    """Bucket a delay as 'on_time' (up to 15 minutes), 'small' (up to 60) or 'large' (over 60)."""
    return get(lit(list(DELAY_BANDS)), delay_band_index(delay))


def is_disrupted() -> Column:
    """Return true if the flight was cancelled or diverted, else false."""
    return any_flag_set("cancelled", "diverted")
