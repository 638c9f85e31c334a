"""Trailing means of a daily time series.

Rows are aggregated by key and day before any window function runs. This avoids skew: even for a
hot key, a window partition has at most one row per calendar day.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    trunc,
    try_divide,
    unix_date,
    when,
)

from latebird.functions.columns import all_present, round_stable
from latebird.functions.temporal import month_number
from latebird.operators.joins import LookupTable
from latebird.runtime import checkpoint


def daily_mean() -> Column:
    """Compute the daily mean from daily totals; null if the day has no non-null values."""
    return try_divide("value_sum", "value_count")


@dataclass(frozen=True)
class TrailingMean:
    """The unweighted mean of a key's daily means over the preceding ``days`` calendar days.

    The current day is excluded to prevent target leakage. Days are weighted equally regardless of
    row count, and days with no non-null values are skipped.
    """

    keys: Sequence[str]
    date: str
    value: str
    days: int
    output: str

    @property
    def grain(self) -> list[str]:
        """The columns that uniquely identify a row in the daily tables."""
        return [*self.keys, self.date]

    def daily_totals(self, df: DataFrame) -> DataFrame:
        """Compute row_count, value_count and value_sum per key and day. All three are additive."""
        return (
            df.groupBy(*self.grain)
            .agg(
                count("*").alias("row_count"),
                count(self.value).alias("value_count"),
                F.sum(self.value).alias("value_sum"),
            )
            .filter(all_present(*self.grain))
        )

    def unrounded(self) -> Column:
        """Compute the trailing mean from daily totals."""
        return avg(daily_mean()).over(self._frame())

    def rounded(self) -> Column:
        """Compute the trailing mean from daily totals, rounded to 2 decimal places."""
        return round_stable(self.unrounded(), 2)

    def days_used(self) -> Column:
        """Count the days that contribute to the trailing mean."""
        return count(daily_mean()).over(self._frame()).cast("int")

    def history(self, totals_df: DataFrame) -> DataFrame:
        """Add the trailing mean column to daily totals."""
        return totals_df.withColumn(self.output, self.rounded())

    def lookup(self, totals_df: DataFrame) -> LookupTable:
        """Build a lookup table of trailing means by key and day."""
        means_df = self.history(totals_df).select(*self.grain, self.output)
        return LookupTable.of_aggregate(
            means_df.dropna(subset=[self.output]), self.grain
        )

    def with_idle_days(self, totals_df: DataFrame) -> DataFrame:
        """Add rows with null measures for missing dates up to ``days`` days after a key's rows."""
        date = col(self.date)
        gap = datediff(
            lead(date).over(Window.partitionBy(*self.keys).orderBy(date)), date
        )
        measures = [name for name in totals_df.columns if name not in self.grain]
        return (
            totals_df.withColumn("_idle", least(gap - 1, lit(self.days)))
            .withColumn("_ahead", explode(sequence(lit(0), "_idle")))
            .select(
                *self.keys,
                date_add(date, "_ahead").alias(self.date),
                *(when(col("_ahead") == 0, col(name)).alias(name) for name in measures),
            )
        )

    def months_reached(self, batch_df: DataFrame) -> tuple[list[int], list[int]]:
        """Return the months affected by new daily totals and those needed to recompute them."""
        month_start = trunc(self.date, "month")
        last_month = month_number(date_add(self.date, self.days))
        bounds = (
            month_number(date_sub(month_start, self.days)),
            month_number(month_start),
            last_month,
        )
        ranges = batch_df.select(*bounds).distinct().collect()
        affected_months = {
            month for _, start, end in ranges for month in range(start, end + 1)
        }
        required_months = {
            month for start, _, end in ranges for month in range(start, end + 1)
        }
        return sorted(affected_months), sorted(required_months)

    def refresh(
        self, history_df: DataFrame, batch_df: DataFrame, months: list[int]
    ) -> DataFrame:
        """Sum the measures of ``batch_df`` into the stored history and recompute ``months``."""
        measures = [name for name in batch_df.columns if name not in self.grain]
        totals_df = (
            history_df.select(*batch_df.columns)
            .unionByName(batch_df)
            .groupBy(*self.grain)
            .agg(*(F.sum(name).alias(name) for name in measures))
        )
        return self.history(totals_df).filter(month_number(self.date).isin(months))

    def merge(self, history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Merge new daily totals into a stored history, recomputing only the affected months."""
        batch_df = checkpoint(batch_df)
        affected_months, required_months = self.months_reached(batch_df)
        month = month_number(self.date)
        refreshed_df = self.refresh(
            history_df.filter(month.isin(required_months)), batch_df, affected_months
        )
        return history_df.filter(~month.isin(affected_months)).unionByName(refreshed_df)

    def _frame(self) -> WindowSpec:
        window = Window.partitionBy(*self.keys).orderBy(unix_date(self.date))
        return window.rangeBetween(-self.days, -1)


def trailing_daily_mean(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    value: str,
    days: int = 90,
    output: str = "trailing_mean",
) -> DataFrame:
    """Add the ``TrailingMean`` for each row's key and date; null if there is no history."""
    trailing_mean = TrailingMean(keys, date, value, days, output)
    return trailing_mean.lookup(trailing_mean.daily_totals(df)).attach(df)
