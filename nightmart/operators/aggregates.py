"""Single-shuffle aggregations that use map-side partial aggregation.

Even a heavily skewed key contributes only one row per input partition to the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by, min_by, struct

from nightmart.operators.rows import stack, order_string_keys_last, filter_not_null


def alias_columns(measures: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [measure.alias(name) for name, measure in measures.items()]


def aggregate_per_entity(
    entities: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate ``events`` into one row per distinct key of ``entities``.

    Entities without events are kept, and unmatched events are dropped. This is equivalent to a left
    join from the distinct keys to the aggregated events, but uses a union and one aggregation.
    Entity rows have null event columns, so measures must ignore nulls; ``count(*)`` does not.
    """
    return (
        stack([entities.withColumn("_known", lit(True)), events])
        .groupBy(*keys)
        .agg(bool_or("_known").alias("_known"), *alias_columns(measures))
        .filter("_known")
        .drop("_known")
    )


def aggregate_with_latest(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    timestamp_col: str = "updated_at",
    tiebreak: str = "id",
) -> DataFrame:
    """Aggregate ``measures`` per key, taking the remaining columns from the key's latest row.

    The latest row has the greatest ``timestamp_col``, with nulls treated as most recent, and then
    the highest ``tiebreak``. Rows with a null key are dropped. A measure with the same name as an
    input column replaces that column, so sums can be merged incrementally with new rows.
    """
    passthrough_columns = [
        name for name in df.columns if name not in keys and name not in measures
    ]
    recency = struct(col(timestamp_col).isNull(), timestamp_col, tiebreak)
    aggregated = (
        filter_not_null(df, keys)
        .groupBy(*order_string_keys_last(df, keys))
        .agg(
            max_by(struct(*passthrough_columns), recency).alias("_newest"),
            *alias_columns(measures)
        )
        .select(*keys, *measures, "_newest.*")
    )
    return aggregated.select(
        *df.columns, *(name for name in measures if name not in df.columns)
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str = "updated_at",
    tiebreak: str = "id",
) -> DataFrame:
    """Return the latest row per non-null key, using the ordering of `aggregate_with_latest`."""
    return aggregate_with_latest(df, keys, {}, timestamp_col, tiebreak)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, with the size of its group as ``row_count``.

    Rows are ordered by the ``order_by`` columns, ascending with nulls last. Null keys are kept.
    """
    passthrough_columns = [name for name in df.columns if name not in keys]
    sort_key = struct(
        *(field for name in order_by for field in (col(name).isNull(), name))
    )
    first_row = min_by(struct(*passthrough_columns), sort_key)
    return (
        df.groupBy(*order_string_keys_last(df, keys))
        .agg(first_row.alias("_first"), count("*").alias("row_count"))
        .select(*keys, "_first.*", "row_count")
    )


def share_of_group_total(count_col: str, *keys: str) -> Column:
    """Return ``count_col`` as a fraction of its group total. Intended for pre-aggregated rows."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys))
