"""Upserts and change detection for tables with one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when


def upsert(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Insert rows with new keys and fully overwrite matching rows, even with null values."""
    joined_df = _pack_non_key_columns(target_df, key, "_old").join(
        _pack_non_key_columns(updates_df, key, "_new"), key, "full"
    )
    return joined_df.select(key, coalesce("_new", "_old").alias("_row")).select(
        key, "_row.*"
    )


def with_upsert_outcome(
    after_df: DataFrame, before_df: DataFrame, key: str
) -> DataFrame:
    """Add ``outcome``: 'inserted', 'updated' or 'unchanged' relative to ``before_df``.

    The comparison is null-safe.
    """
    old, new = col("_old"), col("_new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    joined_df = _pack_non_key_columns(after_df, key, "_new").join(
        _pack_non_key_columns(before_df, key, "_old"), key, "left"
    )
    return joined_df.select(key, "_new.*", outcome.alias("outcome"))


def _pack_non_key_columns(df: DataFrame, key: str, struct_name: str) -> DataFrame:
    return df.select(key, struct(*df.drop(key).columns).alias(struct_name))
