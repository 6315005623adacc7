"""Row-level transformations that apply to multiple columns."""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this filter is pushed down to the Parquet scan."""
    return df.filter(reduce(and_, (col(name).isNotNull() for name in columns)))


def map_floating_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to every float and double column, preserving names, types and order."""
    return df.withColumns(
        {
            name: transform(column_named(name)).cast(sql_type)
            for name, sql_type in df.dtypes
            if sql_type in ("float", "double")
        }
    )


def column_named(name: str) -> Column:
    """Return the column with this exact name, quoted so that it may contain dots or backticks."""
    escaped = name.replace("`", "``")
    return col(f"`{escaped}`")
