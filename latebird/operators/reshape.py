"""Helpers for unpivoting columns and building DataFrames from model parameters."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column that yields one row per record. Values are columns or literals.

    Reports use it to compute all their metrics in one wide aggregation and then unpivot them.
    """
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return inline(array(*structs))


def summarise(df: DataFrame, records: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Aggregate ``df`` in a single pass and return one row per record, even if ``df`` is empty."""
    return df.agg(explode_records(records))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
