"""Row numbers and running totals that avoid shuffling a whole group into a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc_nulls_first,
    explode,
    expr,
    least,
    lit,
    md5,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    zeroifnull,
)

from latebird.functions.columns import ColumnOrName
from latebird.runtime import checkpoint

_DUPLICATES_PER_BLOCK = 100_000


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add ``<count>_running`` (inclusive cumulative sum) and ``<count>_total`` per group.

    ``order_by`` must be unique within a group. Rows are range-partitioned and summed per partition;
    a group that spans partitions adds the subtotals of its other partitions. Only the first and
    last group of a partition can do so, which limits the broadcast to two rows per partition. The
    checkpoint freezes the partition boundaries, which Spark determines by sampling.
    """
    if not by:
        return running_totals(
            df.withColumn("_all", lit(0)), ["_all"], order_by, count_cols
        ).drop("_all")
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", spark_partition_id())
    )
    join_key = struct("_slice", *by)

    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cross_partition_totals = (
        partitioned.groupBy("_slice", *by)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            join_key.alias("_piece"),
            count("*").over(group_window).alias("_pieces"),
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in count_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"_all_{name}")
                for name in count_cols
            ),
        )
        .filter(col("_pieces") > 1)
    )

    partition_window = Window.partitionBy("_slice", *by).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name in count_cols:
        sums[f"{name}_running"] = zeroifnull(f"_before_{name}") + F.sum(name).over(
            running_window
        )
        sums[f"{name}_total"] = coalesce(f"_all_{name}", F.sum(name).over(total_window))
    # Repartition by id: the window's default hash partitioning would put several ranges in one task.
    repartitioned = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), "_slice"
    )
    joined = repartitioned.join(
        broadcast(cross_partition_totals), join_key == col("_piece"), "left"
    )
    return joined.withColumns(sums).select(*df.columns, *sums)


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based row number within groups of any size. ``order_by`` must be unique per group."""
    numbered = running_totals(df.withColumn("_row", lit(1)), by, order_by, ["_row"])
    return numbered.select(*df.columns, col("_row_running").alias(output_col))


def with_subset_row_number(
    subset_df: DataFrame,
    full_df: DataFrame,
    by: Sequence[str],
    key: str,
    output_col: str,
) -> DataFrame:
    """Add each subset row's 1-based position in its group of ``full_df``, ordered by integer key.

    To avoid ranking ``full_df``, it is aggregated to one bitmask per 64 keys before the shuffle. A
    position is the bit count of the preceding masks plus the set bits up to the row's own.
    """
    block = shiftright(key, 6).alias("_block")
    bit_index = f"int(`{key}` & 63)"
    masks = full_df.groupBy(*by, block).agg(
        expr(f"bit_or(shiftleft(1L, {bit_index})) AS _mask")
    )
    block_counts = running_totals(
        masks.withColumn("_n", bit_count("_mask")), by, ["_block"], ["_n"]
    )
    rank_in_block = bit_count(expr(f"shiftleft(_mask, 63 - {bit_index})"))
    position = col("_n_running") - col("_n") + rank_in_block
    joined = subset_df.select("*", block).join(block_counts, [*by, "_block"])
    return joined.select(*subset_df.columns, position.alias(output_col))


def with_content_key(
    df: DataFrame, output_col: str, block: int = _DUPLICATES_PER_BLOCK
) -> DataFrame:
    """Add a unique surrogate key that does not depend on row order or partitioning.

    The key is a hash of the row plus a sequence number that distinguishes duplicates. Duplicates
    are counted before the shuffle and expanded in blocks, so a very common row causes no skew.
    """
    block_start = col("_first")
    duplicate_count = col("_copies")
    row_hash = md5(to_json(struct(*df.columns)))
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_first", explode(sequence(lit(1), duplicate_count, lit(block))))
        .repartition(*df.columns, "_first")
        .withColumn(
            "_copy",
            explode(
                sequence(block_start, least(block_start + block - 1, duplicate_count))
            ),
        )
        .select(concat_ws("-", row_hash, "_copy").alias(output_col), *df.columns)
    )


def first_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows in ascending order, nulls last, without a full sort."""
    return df.orderBy(*(asc_nulls_last(name) for name in order_by)).limit(n)


def last_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the last ``n`` rows of the ``first_rows`` ordering, in descending order."""
    return df.orderBy(*(desc_nulls_first(name) for name in order_by)).limit(n)
