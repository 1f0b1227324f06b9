"""Row-level filters, unions and related DataFrame helpers."""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from nightmart.functions.dates import is_on_date


def filter_by_day(df: DataFrame, timestamp_col: str, day: date) -> DataFrame:
    """Keep rows whose timestamp falls on ``day``. Null timestamps are excluded."""
    return df.filter(is_on_date(col(timestamp_col), day))


def exclude_day(df: DataFrame, timestamp_col: str, day: date) -> DataFrame:
    """Return the complement of `filter_by_day`, including rows with a null timestamp."""
    return df.filter(col(timestamp_col).isNull() | ~is_on_date(col(timestamp_col), day))


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(reduce(and_, (col(name).isNotNull() for name in columns)))


def order_string_keys_last(df: DataFrame, keys: Iterable[str]) -> list[str]:
    """Move string keys to the end for faster grouping and joining.

    Spark's sort has a fast path for the first key only, which a low-cardinality string would waste.
    """
    dtypes = dict(df.dtypes)
    return sorted(keys, key=lambda name: dtypes[name] == "string")


def make_unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not used in any of ``dfs``, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep one row per ``id``, assuming that rows with the same ``id`` are identical."""
    return df.dropDuplicates(["id"])


def create_literal_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Create a small DataFrame of literals, such as table names, without using a Python worker."""
    return spark.createDataFrame(pa.Table.from_pylist(records))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )
