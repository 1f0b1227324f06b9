"""Row numbering and ranking without moving a whole table or group to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from nightmart.operators.joins import lookup_join
from nightmart.operators.rows import order_string_keys_last
from nightmart.workspace import materialize


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(name) for name in columns]


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a gapless global row number starting at 1; tied rows get consecutive numbers.

    Each task sorts and numbers one range partition, and only per-partition statistics are collected
    to compute the global offsets. The partitions are materialized first, because their boundaries
    are sampled and could change on recomputation.
    """
    partitioned_df = materialize(
        # Including the source partition id lets many tied rows span several range partitions.
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_position"),
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_position"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_position
        next_row_number += row_count
    offset = get(lit(offsets), "_range")
    return partitioned_df.select(
        (col("_position") + offset).alias(output_col), *df.columns
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows with the same keys and a greater value.

    Equivalent to the ``rank`` window function, but avoids sorting each group in a single task.
    """
    numbered_df = add_global_row_number(
        df, [*ascending(*keys), desc(value_col)], "_number"
    )
    tie_starts = numbered_df.groupBy(*keys, value_col).agg(
        F.min("_number").alias("_tie_start")
    )
    group_starts = tie_starts.groupBy(*keys).agg(
        F.min("_tie_start").alias("_group_start")
    )
    ranks = lookup_join(tie_starts, group_starts, keys, match_nulls=True).select(
        *keys,
        value_col,
        (col("_tie_start") - col("_group_start") + 1).alias(output_col),
    )
    return lookup_join(
        numbered_df.drop("_number"), ranks, [*keys, value_col], match_nulls=True
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so a large group adds no more shuffle
    cost than a small one.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*order_string_keys_last(df, keys)).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(col("place") <= n)
