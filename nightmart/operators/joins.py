"""Join strategies that tolerate skewed join keys."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    ceil,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from nightmart.functions.dates import time_bucket
from nightmart.operators.rows import (
    order_string_keys_last,
    make_unique_column_name,
    filter_not_null,
)
from nightmart.workspace import cached, materialize

# At eight bytes per key, this limits a broadcast to 32 MB of data.
MOST_BROADCAST_KEYS = 4_000_000


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner", "semi", "anti"] = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with one or a few rows per join key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    splits a skewed key across tasks, but only if no other operator reuses the join's shuffles. An
    adjacent aggregation on the same key silently disables this. To keep the partitioning distinct,
    integer keys are compared by bitwise complement, which preserves Spark's fast integer join, and
    other keys by null-safe equality.
    """
    dtypes_by_side = [dict(side.dtypes) for side in (rows, lookup_df)]
    key_aliases = {
        key: make_unique_column_name(f"_key_{index}", rows, lookup_df)
        for index, key in enumerate(keys)
    }

    def build_join_condition(key: str) -> Column:
        left_key = col(key)
        right_key = col(key_aliases[key])
        if not match_nulls and all(
            dtypes[key] == "bigint" for dtypes in dtypes_by_side
        ):
            return bitwise_not(left_key) == bitwise_not(right_key)
        return left_key.eqNullSafe(right_key)

    right_df = lookup_df if match_nulls else filter_not_null(lookup_df, keys)
    conditions = [
        build_join_condition(key) for key in order_string_keys_last(rows, keys)
    ]
    joined = rows.join(right_df.withColumnsRenamed(key_aliases), conditions, how)
    return joined.drop(*key_aliases.values())


def prefilter_by_keys(
    rows: DataFrame, keys: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Drop rows whose ``keys`` have no match in ``keys_df``, where possible without a shuffle.

    Use before joining a large table to a potentially small batch. If the row count of ``keys_df``
    is small enough, its key hashes are broadcast, and range filters on integer keys let the scan
    skip row groups; otherwise all rows are kept. Matching rows are never dropped, so the subsequent
    join result is unaffected. ``keys_df`` must have only the key columns, in the order of ``keys``.
    """
    key_types = [data_type for _, data_type in keys_df.dtypes]
    if key_types != [data_type for _, data_type in rows.select(*keys).dtypes]:
        return rows
    keys_df = keys_df.toDF(*keys)
    integer_keys = [
        key for key, data_type in zip(keys, key_types) if data_type == "bigint"
    ]
    key_stats = (struct(count(key), F.min(key), F.max(key)) for key in integer_keys)
    key_count, *key_stats = keys_df.agg(count("*"), *key_stats).first()
    if key_count > MOST_BROADCAST_KEYS:
        return rows
    for key, (non_null_count, min_value, max_value) in zip(integer_keys, key_stats):
        if non_null_count == key_count:
            rows = rows.filter(col(key).between(min_value, max_value))
    key_hashes = keys_df.select(xxhash64(*keys).alias("_wanted"))
    return rows.join(broadcast(key_hashes), xxhash64(*keys) == col("_wanted"), "semi")


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str, rows_per_salt: int = 250_000
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Repartition materialized rows once for repeated inner joins, as in an iterative algorithm.

    Yields a function that joins the rows to a lookup table with one row per ``key``, shuffling only
    that table. Skewed keys are salted, and their lookup rows are replicated for each salt. The rows
    stay cached until the context exits; lost partitions are recomputed from storage.
    """
    num_salts = ceil(count("*") / rows_per_salt).alias("_salts")
    skewed_keys = materialize(rows.groupBy(key).agg(num_salts).filter("_salts > 1"))
    num_partitions = max(1, math.ceil(rows.count() / rows_per_salt))
    has_skewed_keys = not skewed_keys.isEmpty()

    def with_salt_count(df: DataFrame) -> DataFrame:
        if has_skewed_keys:
            return lookup_join(df, skewed_keys, [key]).fillna(1, ["_salts"])
        return df.withColumn("_salts", lit(1).cast("bigint"))

    salted_df = with_salt_count(rows).withColumn(
        "_salt", pmod(xxhash64(*rows.columns), "_salts")
    )
    with cached(
        salted_df.drop("_salts").repartition(num_partitions, key, "_salt")
    ) as partitioned_df:
        partitioned_df.count()

        def join(lookup_df: DataFrame) -> DataFrame:
            salt_values = explode(sequence(lit(0), col("_salts") - 1))
            replicated_df = (
                with_salt_count(lookup_df)
                .withColumn("_salt", salt_values)
                .drop("_salts")
            )
            return partitioned_df.join(
                replicated_df.hint("shuffle_hash"), [key, "_salt"]
            ).drop("_salt")

        yield join


def build_asof_lookup(
    entries: DataFrame,
    key: str,
    date_col: str,
    direction: Literal["before", "after"],
    tolerance_days: int,
) -> DataFrame:
    """Build a lookup table that reduces an as-of join to `lookup_join` on ``key`` and ``date_col``.

    ``entries`` must have at most one row per key and day, so the date range bounds the rows per
    key. For each key and day, the result holds the nearest entry 1 to ``tolerance_days`` days away
    in the given ``direction``, if one exists.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    offset_fn, step = (lead, 1) if direction == "before" else (lag, -1)
    days_covered = least(
        F.abs(datediff(offset_fn(date_col).over(window), date_col)), lit(tolerance_days)
    )
    return (
        entries.withColumn("_days_served", days_covered)
        .withColumn("_distance", explode(sequence(lit(1), "_days_served")))
        .withColumn(date_col, date_add(date_col, col("_distance") * step))
        .drop("_days_served", "_distance")
    )


def interval_join(
    earlier_df: DataFrame,
    later_df: DataFrame,
    keys: Sequence[str],
    earlier_time_col: str,
    later_time_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Join on ``keys`` where the later row follows the earlier by 0 to ``max_gap``, inclusive.

    Time buckets are part of the join key, so a skewed key is distributed across its buckets and
    each earlier row is compared only with rows in the same or the next bucket.
    """
    start = col(earlier_time_col)
    end = col(later_time_col)
    end_bucket = time_bucket(end, max_gap)
    bucketed_later_df = later_df.withColumn(
        "_slot", explode(array(end_bucket - 1, end_bucket))
    )
    return (
        earlier_df.withColumn("_slot", time_bucket(start, max_gap))
        .join(bucketed_later_df, [*keys, "_slot"])
        .filter(end.between(start, start + lit(max_gap)))
        .drop("_slot")
    )
