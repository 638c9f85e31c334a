"""Data profiling: table shape, null counts, distinct counts and value frequencies."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    raise_error,
    try_divide,
)

from latebird.functions.columns import all_present
from latebird.operators.joins import attach_aggregate
from latebird.operators.reshape import create_small_df, summarise, union_all
from latebird.runtime import checkpoint


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count, null count and null fraction."""
    records = (
        {
            "column_name": name,
            "column_position": position,
            "data_type": dtype,
            "row_count": count("*"),
            "null_count": count("*") - count(name),
        }
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    profile = summarise(df, records)
    return profile.withColumn("null_fraction", try_divide("null_count", "row_count"))


def require_no_nulls(df: DataFrame) -> DataFrame:
    """Add a lazy check that fails any job that reads a null from ``df``, without an extra pass.

    Counting with an ``Observation`` would also work, but afterwards Spark 4.1 cannot serialise the
    session, and every ML model with a training summary then fails to score.
    """
    checked_cols = (
        coalesce(name, raise_error(f"Nulls remain in {name}")) for name in df.columns
    )
    return df.select(*checked_cols).toDF(*df.columns)


def count_nulls_by_subset(
    df: DataFrame, columns: Sequence[str], condition: Column
) -> DataFrame:
    """Count each column's nulls inside and outside a row subset, and flag if all are inside."""
    in_subset = col("_inside")
    records = (
        {
            "column_name": name,
            "null_count": count_if(isnull(name)),
            "subset_null_count": count_if(isnull(name) & in_subset),
            "subset_rows": count_if(in_subset),
        }
        for name in columns
    )
    other_null_count = col("null_count") - col("subset_null_count")
    return summarise(df.withColumn("_inside", condition), records).select(
        "column_name",
        "null_count",
        "subset_null_count",
        other_null_count.alias("other_null_count"),
        "subset_rows",
        ((col("null_count") > 0) & (other_null_count == 0)).alias("fully_explained"),
    )


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's distinct non-null values exactly: column_name, distinct_count.

    Columns of the same type are unpivoted and deduplicated together. This avoids casting and keeps
    rows far narrower than one ``count_distinct`` per column would.
    """
    columns_by_type = defaultdict(list)
    for name, dtype in df.select(*columns).dtypes:
        columns_by_type[dtype].append(name)
    distinct_dfs = [
        df.unpivot([], names, "column_name", "value")
        .distinct()
        .select("column_name", isnotnull("value").alias("known"))
        for names in columns_by_type.values()
    ]
    placeholders = create_small_df(
        df.sparkSession,
        [(name, False) for name in columns],
        "column_name string, known boolean",
    )
    combined = union_all([*distinct_dfs, placeholders])
    return combined.groupBy("column_name").agg(
        count_if("known").alias("distinct_count")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values of several columns, including nulls: column_name, value_text, row_count."""
    string_df = df.select(*(col(name).cast("string") for name in columns))
    unpivoted = string_df.unpivot([], list(columns), "column_name", "value_text")
    return unpivoted.groupBy("column_name", "value_text").agg(
        count("*").alias("row_count")
    )


def level_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return non-null ``value_counts`` with each value's share and its column's cardinality."""
    counts = checkpoint(value_counts(df, columns).dropna())
    totals = counts.groupBy("column_name").agg(
        F.sum("row_count").alias("total"), count("*").alias("level_count")
    )
    return attach_aggregate(counts, totals, ["column_name"]).select(
        *counts.columns, (col("row_count") / col("total")).alias("share"), "level_count"
    )


def group_count(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Count the non-null values of ``value_col`` per group, excluding rows with a null key."""
    return (
        df.filter(all_present(*keys))
        .groupBy(*keys)
        .agg(count(value_col).alias(output_col))
    )


def value_shares(
    df: DataFrame, column: str, scale: float = 1, output_col: str = "share"
) -> DataFrame:
    """Return the relative frequency of each non-null value, multiplied by ``scale``."""
    return normalise_counts(
        group_count(df, [column], column, "_rows"), "_rows", scale, output_col
    )


def normalise_counts(
    counts: DataFrame, count_col: str, scale: float, output_col: str
) -> DataFrame:
    """Replace ``count_col`` with each row's share of the total, multiplied by ``scale``."""
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn(output_col, col(count_col) * float(scale) / total).drop(
        count_col
    )
