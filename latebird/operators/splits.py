"""Deterministic sampling and train/validation/test splits.

Randomness comes from a hash of the row's key. Unlike ``DataFrame.sample`` and ``randomSplit``, it
does not depend on row order or partitioning, so reruns and retried tasks select the same rows.
"""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from latebird.operators.joins import attach_aggregate

SPLIT = "split"
TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
SEED = 42
HOLDOUT_FRACTION = 0.07


def _uniform_hash(key: str, salt: str, seed: int) -> Column:
    """Hash the key to a uniform value in [0, 1). Different salts give independent values."""
    hashed = xxhash64(lit(salt), lit(seed), key)
    return shiftrightunsigned(hashed, 11) / float(2**53)


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given splits."""
    return df.filter(col(SPLIT).isin(*splits))


def sample_rows(
    df: DataFrame, fraction: float, key: str, seed: int = SEED
) -> DataFrame:
    """Keep each row with probability ``fraction``."""
    return df.filter(_uniform_hash(key, "sample", seed) < fraction)


def random_split(
    df: DataFrame,
    key: str,
    test_fraction: float = HOLDOUT_FRACTION,
    val_fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a random ``split`` column. ``val_fraction`` applies to the rows outside the test set."""
    hash_value = _uniform_hash(key, "random split", seed)
    holdout_fraction = test_fraction + val_fraction * (1 - test_fraction)
    return df.withColumn(
        SPLIT,
        when(hash_value < test_fraction, TEST)
        .when(hash_value < holdout_fraction, VALIDATION)
        .otherwise(TRAIN),
    )


def stratified_split(
    df: DataFrame,
    label_col: str,
    key: str,
    test_fraction: float = HOLDOUT_FRACTION,
    val_fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` like ``random_split``, but with exact per-class row counts, rounded up.

    ``key`` must be unique and ``label_col`` non-null. Each class is ordered by hash value, but only
    the last test row and the last validation row are needed, as cutoffs for all other rows. A
    histogram of about sqrt(n) buckets locates them, and only their buckets, of about sqrt(n) rows
    each, are sorted. The full table is never shuffled.
    """
    hash_value = _uniform_hash(key, "stratified split", seed)
    num_buckets = math.isqrt(df.count()) + 1
    bucketed = df.withColumns(
        {
            "_ticket": struct(hash_value.alias("_draw"), key),
            "_bucket": floor(hash_value * num_buckets),
        }
    )
    boundary_buckets = _find_boundary_buckets(
        bucketed, label_col, test_fraction, val_fraction
    )
    boundary_rows = attach_aggregate(
        bucketed, boundary_buckets, [label_col, "_bucket"], "inner"
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(label_col, "_bucket").orderBy("_ticket")
    )

    def get_sort_key_at(rank_col: str) -> Column:
        return F.max(when(col("_place") == col(rank_col), col("_ticket")))

    cutoffs = (
        boundary_rows.withColumn("_place", rank_in_bucket)
        .groupBy(label_col)
        .agg(
            get_sort_key_at("_test_end").alias("_last_test"),
            get_sort_key_at("_held_end").alias("_last_held"),
        )
    )
    split = (
        when(col("_ticket") <= col("_last_test"), TEST)
        .when(col("_ticket") <= col("_last_held"), VALIDATION)
        .otherwise(TRAIN)
    )
    return attach_aggregate(bucketed, cutoffs, [label_col]).select(
        *df.columns, split.alias(SPLIT)
    )


def _find_boundary_buckets(
    bucketed: DataFrame, label_col: str, test_fraction: float, val_fraction: float
) -> DataFrame:
    """Find the bucket and in-bucket rank of each class's last test row and last holdout row."""
    class_window = Window.partitionBy(label_col)
    bucket_size = col("_size")
    offset = F.sum(bucket_size).over(class_window.orderBy("_bucket")) - bucket_size
    class_size = F.sum(bucket_size).over(class_window)
    test_count = _ceil_row_count(class_size, test_fraction)
    holdout_count = test_count + _ceil_row_count(class_size - test_count, val_fraction)
    return (
        bucketed.groupBy(label_col, "_bucket")
        .agg(count("*").alias("_size"))
        .withColumns(
            {"_test_end": test_count - offset, "_held_end": holdout_count - offset}
        )
        .filter(
            col("_test_end").between(1, bucket_size)
            | col("_held_end").between(1, bucket_size)
        )
    )


def _ceil_row_count(row_count: Column, fraction: float) -> Column:
    # Use Decimal: in floating point, 0.07 * 100 exceeds 7 and would be rounded up to 8.
    return ceil(row_count * lit(Decimal(str(fraction)))).cast("long")
