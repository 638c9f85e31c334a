"""General-purpose column expressions."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def same_value_flag(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return 1 if both values are non-null and equal, else 0."""
    return flag(as_column(a) == as_column(b))


def all_present(*columns: ColumnOrName) -> Column:
    """Return true if all columns are non-null."""
    return reduce(operator.and_, (as_column(column).isNotNull() for column in columns))


def any_flag_set(*flags: ColumnOrName) -> Column:
    """Return true if any flag equals 1. Null flags are treated as unset."""
    return reduce(operator.or_, (as_column(column).eqNullSafe(1) for column in flags))


def round_stable(value: Column, decimals: int) -> Column:
    """Round half away from zero, independently of the summation order that produced the value.

    Rounding to 8 decimals first removes floating-point error that would otherwise break ties.
    """
    return F.round(F.round(value, 8), decimals)
