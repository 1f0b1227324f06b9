"""Partial aggregates of doctor ratings: counts and exact sums that can be merged in any order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from nightmart.functions.dates import parse_timestamp
from nightmart.functions.numbers import get_sum_type
from nightmart.operators.aggregates import aggregate_with_latest


def build_rating_aggregates(ratings: DataFrame) -> DataFrame:
    """Convert each rating row to a partial aggregate.

    A row with a null ``rate`` does not affect the count or sum, but can still be the latest record.
    """
    return ratings.select(
        "doctor_id",
        col("rate").isNotNull().cast("bigint").alias("rating_count"),
        col("rate").cast(get_sum_type(ratings, "rate")).alias("rating_sum"),
        "id",
        "user_id",
        parse_timestamp(col("updated_at")).alias("updated_at"),
    )


def combine_rating_tallies(
    tallies: DataFrame, keys: Sequence[str] = ("doctor_id",)
) -> DataFrame:
    """Merge aggregates per key, keeping the latest rating. The result can be merged again."""
    rating_sum = F.sum("rating_sum").cast(get_sum_type(tallies, "rating_sum"))
    measures = {"rating_count": F.sum("rating_count"), "rating_sum": rating_sum}
    return aggregate_with_latest(tallies, keys, measures)


def mean_rating() -> Column:
    """Return the unrounded mean rating as ``avg_rating``, or null if ``rating_count`` is zero."""
    return try_divide(col("rating_sum").cast("double"), "rating_count").alias(
        "avg_rating"
    )
