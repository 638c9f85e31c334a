"""Feature encoders and scalers that are fitted on training data and applied to any DataFrame."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, NumericType

from latebird.operators.joins import LookupTable, attach_aggregate
from latebird.operators.ordering import with_row_number
from latebird.operators.profiling import value_counts, value_shares
from latebird.operators.quantiles import exact_quartiles
from latebird.runtime import checkpoint

_INLINE_LIMIT = 500


def code_column(feature: str) -> str:
    """Return the name of a feature's label-encoded column."""
    return f"{feature}_code"


@dataclass(frozen=True)
class CategoryCodes:
    """Label encoder mapping each value to its zero-based index in the sorted training values.

    Numeric columns sort numerically, whereas ``StringIndexer`` would put 10 before 2. Mappings of
    up to ``inline_limit`` values in total are inlined as literals in the query plan; larger ones
    are joined as a lookup table.
    """

    columns: tuple[str, ...]
    # Columns: column_name, value_text, row_count and code
    table: DataFrame
    inline_limit: int = _INLINE_LIMIT

    @classmethod
    def learn(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        inline_limit: int = _INLINE_LIMIT,
    ) -> Self:
        """Fit the codes for all columns in one pass over ``train_df``."""
        numeric_sort_keys = [
            when(col("column_name") == field.name, col("value_text")).cast(
                field.dataType
            )
            for field in train_df.select(*columns).schema
            if isinstance(field.dataType, NumericType)
        ]
        sort_keys = [*numeric_sort_keys, "value_text"]
        levels = checkpoint(value_counts(train_df, columns).dropna())
        if levels.count() > inline_limit:
            ranked_df = with_row_number(levels, ["column_name"], sort_keys, "code")
        else:
            row_number = F.row_number().over(
                Window.partitionBy("column_name").orderBy(*sort_keys)
            )
            ranked_df = levels.coalesce(1).withColumn("code", row_number)
        codes_df = ranked_df.withColumn("code", (col("code") - 1).cast("int"))
        return cls(tuple(columns), codes_df, inline_limit)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_code``, which is null for values unseen in training."""
        code_rows = self.table.take(self.inline_limit + 1)
        if len(code_rows) > self.inline_limit:
            return self._join(df)
        code_rows.sort(key=lambda row: row.code)

        def encode(column: str) -> Column:
            categories = [
                row.value_text for row in code_rows if row.column_name == column
            ]
            values = lit(categories).cast(ArrayType(df.schema[column].dataType))
            codes = F.slice(sequence(lit(0), lit(len(categories))), 1, len(categories))
            return try_element_at(map_from_arrays(values, codes), column)

        return df.withColumns(
            {code_column(column): encode(column) for column in self.columns}
        )

    def _join(self, df: DataFrame) -> DataFrame:
        lookup = LookupTable.of_aggregate(self.table, ["column_name", "value_text"])
        for column in self.columns:
            col_lookup = lookup.where(col("column_name") == column)
            col_lookup = col_lookup.renamed(
                {"value_text": "_text", "code": code_column(column)}
            )
            keyed_df = df.drop(code_column(column)).withColumn(
                "_text", col(column).cast("string")
            )
            df = col_lookup.attach(keyed_df).drop("_text")
        return df


def label_encode(
    train_df: DataFrame,
    df: DataFrame,
    columns: Sequence[str],
    inline_limit: int = _INLINE_LIMIT,
) -> DataFrame:
    """Add ``<column>_code`` using ``CategoryCodes`` fitted on ``train_df``."""
    return CategoryCodes.learn(train_df, columns, inline_limit).apply(df)


def count_unseen_values(encoded_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values ``label_encode`` had no code for, as column_name, value_text, row_count."""
    unseen_values = {
        name: when(isnull(code_column(name)), col(name)) for name in columns
    }
    return value_counts(encoded_df.withColumns(unseen_values), columns).dropna()


def frequency_encode(df: DataFrame, column: str, output: str) -> DataFrame:
    """Add each row's category frequency, as a percentage of the rows with a non-null category."""
    return attach_aggregate(df, value_shares(df, column, 100, output), [column])


def smoothed_mean(
    total: Column, row_count: Column, prior: Column, prior_weight: float
) -> Column:
    """Return a group mean shrunk towards ``prior``, with ``prior_weight`` as the pseudo-count."""
    return (total + prior_weight * prior) / (row_count + prior_weight)


def iqr_divisor(q1: Column, q3: Column) -> Column:
    """Return the interquartile range, or 1 if it is 0, so that sparse flags keep their signal."""
    return when(q3 == q1, 1.0).otherwise(q3 - q1)


@dataclass(frozen=True)
class RobustScale:
    """Robust scaler based on each column's exact median and interquartile range (IQR).

    Spark's ``RobustScaler`` uses approximate quartiles and zeroes out columns whose IQR is 0.
    """

    medians: Mapping[str, float]
    divisors: Mapping[str, float]

    @classmethod
    def learn(cls, train_df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute the statistics for all columns in one pass over ``train_df``."""
        values = array(*(col(name).cast("double") for name in columns))
        unpivoted_df = train_df.select(posexplode(values).alias("place", "value"))
        quartiles = exact_quartiles(unpivoted_df, ["place"], "value")
        divisor = iqr_divisor(col("q1"), col("q3"))
        column_stats = quartiles.withColumn("divisor", divisor).collect()
        return cls(
            medians={columns[row.place]: row.median for row in column_stats},
            divisors={columns[row.place]: row.divisor for row in column_stats},
        )

    def scaled(self, column: str) -> Column:
        """Return ``(column - median) / divisor``, or null if the column had no training values."""
        if column not in self.medians:
            return lit(None).cast("double")
        return (col(column) - self.medians[column]) / self.divisors[column]


def robust_scale(
    train_df: DataFrame, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_scaled`` using a ``RobustScale`` fitted on ``train_df``."""
    scaler = RobustScale.learn(train_df, columns)
    return df.withColumns({f"{name}_scaled": scaler.scaled(name) for name in columns})
