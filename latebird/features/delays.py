"""Trailing mean arrival delay features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from latebird.operators.history import TrailingMean, daily_mean
from latebird.operators.joins import LookupTable

ORIGIN_HISTORY = TrailingMean(
    keys=("origin",),
    date="flight_date",
    value="arr_delay",
    days=90,
    output="origin_trailing_delay",
)

CARRIER_HISTORY = TrailingMean(
    keys=("unique_carrier",),
    date="flight_date",
    value="arr_delay",
    days=120,
    output="carrier_trailing_delay",
)


def delay_series(
    history: DataFrame, mean: TrailingMean, *extra_columns: str
) -> DataFrame:
    """Select the flight count, mean delay and trailing delay per key and day for reporting."""
    return history.select(
        *mean.grain,
        col("row_count").alias("flight_count"),
        daily_mean().alias("daily_mean_delay"),
        mean.output,
        *extra_columns,
    )


def trailing_delay_lookup(
    flights: DataFrame,
    prefix: str,
    keys: Sequence[str],
    window_days: Sequence[int],
    rounded: bool = True,
) -> LookupTable:
    """Build a lookup of ``<prefix>_delay_<days>`` for each trailing window, in one shuffle."""
    means = [
        TrailingMean(keys, "flight_date", "arr_delay", days, f"{prefix}_delay_{days}")
        for days in window_days
    ]
    grain = means[0].grain
    delay_columns = [
        (m.rounded() if rounded else m.unrounded()).alias(m.output) for m in means
    ]
    return LookupTable.of_aggregate(
        means[0].daily_totals(flights).select(*grain, *delay_columns), grain
    )
