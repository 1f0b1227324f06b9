"""Time-ordered operations on events grouped by key.

A window partitioned only by key would send all rows of a hot key, such as a crawler account, to one
task. To limit skew, these operators bucket by time first, so each window partition is bounded by
the rows in one bucket or by the number of buckets.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    sequence,
    unix_date,
)

from nightmart.functions.dates import time_bucket

_GAPS_PER_BUCKET = 4


def merge_intervals(
    df: DataFrame,
    key: str,
    start: str,
    end: str,
    count_cols: Sequence[str],
    gap: timedelta,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart, summing ``count_cols``.

    A single event is a zero-length interval. The output has the same structure as the input, so
    intervals can be merged incrementally as new events arrive, in any order.
    """
    agg_exprs = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *(F.sum(name).alias(name) for name in count_cols),
    ]
    # Intervals that start in the same gap-sized bucket always merge, so pre-aggregate them.
    bucketed_df = df.groupBy(key, time_bucket(col(start), gap).alias("_slot")).agg(
        *agg_exprs
    )

    window = Window.partitionBy(key).orderBy("_slot")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    interval_id = count_if("_after_gap").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.withColumn("_after_gap", col(start) > prev_max_end + lit(gap))
        .withColumn("_span", interval_id)
        .groupBy(key, "_span")
        .agg(*agg_exprs)
        .drop("_span")
    )


def pair_consecutive_events(
    df: DataFrame, key: str, time_col: str, value_cols: Sequence[str], gap: timedelta
) -> DataFrame:
    """Pair each event's values with the previous event's, if they are at most ``gap`` apart.

    Events must be distinct and contain no nulls. Within a key, they are ordered by time and then
    by values. Returns ``key``, the lagged values prefixed ``previous_``, and the current values.
    """
    ts = col(time_col)
    width = _GAPS_PER_BUCKET * gap
    # An event near the end of a bucket is replicated to the next one, only as input to lag().
    bucketed_df = df.select(
        key, time_col, *value_cols, time_bucket(ts, width).alias("_own_slot")
    )
    bucket_ids = sequence("_own_slot", time_bucket(ts + lit(gap), width))
    window = Window.partitionBy(key, "_slot").orderBy(time_col, *value_cols)
    lag_cols = {f"previous_{name}": lag(name).over(window) for name in value_cols}
    return (
        bucketed_df.withColumn("_slot", explode(bucket_ids))
        .withColumns({"_previous_time": lag(time_col).over(window), **lag_cols})
        .filter(col("_slot") == col("_own_slot"))
        .filter(ts <= col("_previous_time") + lit(gap))
        .select(key, *lag_cols, *value_cols)
    )


def find_daily_streaks(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Return streaks of consecutive days as ``key``, ``first_day``, ``last_day`` and ``length``."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(date_col))
    return (
        df.select(key, date_col)
        .distinct()
        .withColumn("_run", unix_date(date_col) - row_number)
        .groupBy(key, "_run")
        .agg(
            F.min(date_col).alias("first_day"),
            F.max(date_col).alias("last_day"),
            count("*").alias("length"),
        )
        .drop("_run")
    )
