"""Row counts for the buckets just before and after each row's bucket, such as adjacent hours."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    get,
    lit,
    pmod,
    zeroifnull,
)

from latebird.operators.joins import LookupTable

_BUCKETS_PER_PAGE = 24


def _page(bucket: str) -> Column:
    return floor(col(bucket) / _BUCKETS_PER_PAGE)


def _slot(bucket: str) -> Column:
    return pmod(bucket, lit(_BUCKETS_PER_PAGE)).cast("int")


@dataclass(frozen=True)
class AdjacentBucketCounts:
    """Total row count of the two adjacent buckets for every key and bucket, including empty ones.

    Counts are packed into arrays of 24. For hourly buckets that is one row per key and day, which
    keeps the table small enough to broadcast at much larger volumes than one row per hour would.
    """

    pages: LookupTable
    bucket: str

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], bucket: str, column: str) -> Self:
        """Build the counts from the rows of ``df`` where ``column`` is not null."""
        bucket_index = col(bucket).cast("long")
        slot_sums = (
            expr(f"sum(if(_slot = {slot}, _rows, 0))")
            for slot in range(_BUCKETS_PER_PAGE)
        )
        pages = (
            df.groupBy(*keys, bucket)
            .agg(F.count(column).alias("_rows"))
            .withColumn("_beside", explode(array(bucket_index - 1, bucket_index + 1)))
            .withColumns({"_page": _page("_beside"), "_slot": _slot("_beside")})
            .groupBy(*keys, "_page")
            .agg(array(*slot_sums).alias("_counts"))
        )
        return cls(LookupTable.of_aggregate(pages, [*keys, "_page"]), bucket)

    def attach(self, df: DataFrame, output: str) -> DataFrame:
        """Add the adjacent count for each row's key and bucket; 0 if either is null or unknown."""
        count = zeroifnull(get("_counts", _slot(self.bucket)))
        joined_df = self.pages.attach(df.withColumn("_page", _page(self.bucket)))
        return joined_df.select(*df.columns, count.alias(output))


def adjacent_bucket_count(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    column: str,
    output: str = "adjacent_count",
) -> DataFrame:
    """Add the ``AdjacentBucketCounts`` computed from ``df``, excluding each row's own bucket."""
    return AdjacentBucketCounts.of(df, keys, bucket, column).attach(df, output)


def adjacent_sum(keys: Sequence[str], bucket: str, count_col: str) -> Column:
    """Sum ``count_col`` over the two adjacent buckets, given one row per key and bucket."""
    window = (
        Window.partitionBy(*keys).orderBy(col(bucket).cast("long")).rangeBetween(-1, 1)
    )
    return F.sum(count_col).over(window) - col(count_col)
