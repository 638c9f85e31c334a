"""Many-to-one joins that handle large tables and data skew.

The join strategy depends on the measured size of the lookup table. Small tables are broadcast to
avoid shuffling the fact table. Larger ones use a salted shuffle join, which spreads each hot key
across several tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from latebird.runtime import checkpoint, estimate_size_in_bytes

BROADCAST_LIMIT_SETTING = "spark.latebird.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_OVERSIZE_FACTOR = 4
_BUCKETS_PER_TASK = 32
# Several salts may hash to the same task, so keep each well below the average rows per task.
_SALTS_PER_TASK_SHARE = 4
_WORD_BYTES = 8
_NESTED_TYPES = (ArrayType, MapType, StructType)
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, *_NESTED_TYPES)


@dataclass(frozen=True)
class LookupTable:
    """A table with at most one row per key, measured once and reusable across joins."""

    rows: DataFrame
    keys: tuple[str, ...]
    fits_broadcast: bool

    @classmethod
    def of_table(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Create a lookup from a table that is cheap to re-read, scanning it to get its size."""
        return cls(df, tuple(keys), size_in_bytes(df) <= _broadcast_limit(df))

    @classmethod
    def of_scan(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Like ``of_table``, but skip the scan for files far above the broadcast limit."""
        if estimate_size_in_bytes(df) > _OVERSIZE_FACTOR * _broadcast_limit(df):
            return cls(df, tuple(keys), False)
        return cls.of_table(df, keys)

    @classmethod
    def of_aggregate(cls, stats_df: DataFrame, keys: Sequence[str]) -> Self:
        """Create a lookup from a derived table, checkpointed once for both sizing and joining."""
        return cls.of_table(checkpoint(stats_df), keys)

    def where(self, condition: Column) -> Self:
        """Return the lookup filtered by ``condition``."""
        return replace(self, rows=self.rows.filter(condition))

    def renamed(self, aliases: Mapping[str, str]) -> Self:
        """Return a lookup with only the columns in ``aliases``, renamed accordingly."""
        df = self.rows.select(*(col(old).alias(new) for old, new in aliases.items()))
        return replace(
            self,
            rows=df,
            keys=tuple(aliases[key] for key in self.keys if key in aliases),
        )

    def attach(self, fact_df: DataFrame, how: str = "left") -> DataFrame:
        """Join to ``fact_df`` on the keys; ``how`` is left, inner, left_semi or left_anti."""
        if self.fits_broadcast:
            return fact_df.join(broadcast(self.rows), list(self.keys), how)
        return salted_join(fact_df, self.rows, self.keys, how)


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def size_in_bytes(df: DataFrame) -> int:
    """Return the uncompressed size of all rows, computed from the data rather than estimated."""
    row_bytes = sum(
        (_value_bytes(df[field.name], field.dataType) for field in df.schema),
        lit(_WORD_BYTES),
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, _VARIABLE_WIDTH_TYPES):
        return lit(_WORD_BYTES)
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, MapType):
        payload_bytes = _array_bytes(map_keys(value), data_type.keyType)
        payload_bytes += _array_bytes(map_values(value), data_type.valueType)
    elif isinstance(data_type, ArrayType):
        payload_bytes = _array_bytes(value, data_type.elementType)
    else:
        payload_bytes = octet_length(value)
    return coalesce(payload_bytes, lit(0)) + 2 * _WORD_BYTES


def _array_bytes(items: Column, element_type: DataType) -> Column:
    if not isinstance(element_type, _VARIABLE_WIDTH_TYPES):
        return array_size(items) * _WORD_BYTES
    return aggregate(
        items, lit(0), lambda acc, item: acc + _value_bytes(item, element_type)
    )


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting every key that has more fact rows than an average task.

    Fact rows are first counted by join key, nulls included, in a fixed number of hash buckets,
    which shuffles very little data. Buckets above the average rows per task are salted, and their
    lookup rows are replicated for each salt. There are fewer hot buckets than tasks, which bounds
    the broadcast size. The salt combines a hash of the row's identifying columns with the input
    partition ID, which spreads out duplicate rows. Both are stable across task retries.
    """
    num_tasks = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cast_keys = (col(key).try_cast(fact_df.schema[key].dataType) for key in keys)
    bucket = pmod(xxhash64(*cast_keys), lit(_BUCKETS_PER_TASK * num_tasks))
    bucket_counts = checkpoint(
        fact_df.groupBy(bucket.alias("_hot")).agg(count("*").alias("_rows"))
    )
    rows_per_task = bucket_counts.agg(ceil(F.sum("_rows") / num_tasks)).scalar()
    num_salts = ceil(_SALTS_PER_TASK_SHARE * col("_rows") / rows_per_task).cast("int")
    hot_buckets = bucket_counts.select("_hot", num_salts.alias("_ways")).filter(
        col("_ways") > _SALTS_PER_TASK_SHARE
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(broadcast(hot_buckets), bucket == col("_hot"), "left")
        return (
            joined_df.fillna({"_ways": 1})
            .withColumn("_salt", salt)
            .drop("_hot", "_ways")
        )

    salted_fact_df = add_salt(
        fact_df, pmod(_row_hash(fact_df.drop(*keys)) + spark_partition_id(), "_ways")
    )
    replicated_lookup_df = add_salt(
        lookup_df, explode(sequence(lit(0), col("_ways") - 1))
    )
    return salted_fact_df.join(replicated_lookup_df, [*keys, "_salt"], how).drop(
        "_salt"
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash the scalar ``*_id`` columns, or all scalar columns if there are none."""
    scalar_cols = [
        f"`{field.name}`"
        for field in df.schema
        if not isinstance(field.dataType, _NESTED_TYPES)
    ]
    hash_cols = [name for name in scalar_cols if name.endswith("_id`")] or scalar_cols
    return F.hash(*hash_cols).cast("long") if hash_cols else lit(0)


def attach_aggregate(
    fact_df: DataFrame, stats_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join group statistics, one row per key, back to the rows of each group."""
    return LookupTable.of_aggregate(stats_df, keys).attach(fact_df, how)


def attach_group_count(
    df: DataFrame, group_key: str, column: str, output: str
) -> DataFrame:
    """Add the per-group count of non-null ``column`` values. Rows with a null key are dropped."""
    counts = df.groupBy(group_key).agg(count(column).alias(output))
    return attach_aggregate(df, counts, [group_key], "inner")


def enrich_lookup(
    fact_df: DataFrame, dim_df: DataFrame, on: Mapping[str, str], columns: Sequence[str]
) -> DataFrame:
    """Left join ``columns`` from a dimension; ``on`` maps fact columns to its key columns."""
    lookup_df = dim_df.select(
        *(col(key).alias(name) for name, key in on.items()), *columns
    )
    return LookupTable.of_table(lookup_df, list(on)).attach(fact_df)


def enrich_endpoints(
    fact_df: DataFrame, dim: LookupTable, roles: Sequence[str]
) -> DataFrame:
    """Join a role-playing dimension once per role, such as origin and destination.

    Each role names a foreign key column in the fact table and prefixes the columns added for it.
    """
    for role in roles:
        aliases = {
            name: role if name in dim.keys else f"{role}_{name}"
            for name in dim.rows.columns
        }
        fact_df = dim.renamed(aliases).attach(fact_df)
    return fact_df


def find_missing_keys(
    fact_df: DataFrame, column: str, dim_df: DataFrame, key: str
) -> DataFrame:
    """Return key_value and row_count for each non-null ``column`` value missing from ``dim_df``."""
    key_counts = fact_df.groupBy(col(column).alias("key_value")).agg(
        count("*").alias("row_count")
    )
    dim_keys = dim_df.select(col(key).alias("key_value"))
    return key_counts.filter(col("key_value").isNotNull()).join(
        dim_keys, "key_value", "left_anti"
    )
