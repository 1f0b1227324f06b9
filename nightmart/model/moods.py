"""Transformations for mood diary entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nightmart.functions.dates import strict_day
from nightmart.operators.joins import lookup_join


def get_mood_labels(mood_types: DataFrame) -> DataFrame:
    """Return ``mood_type_id`` and ``moods_name`` for each source row, without deduplicating."""
    return mood_types.select(
        col("id").alias("mood_type_id"), col("name").alias("moods_name")
    )


def join_mood_labels(moods: DataFrame, mood_types: DataFrame) -> DataFrame:
    """Add mood labels with a null-safe left join. Duplicate mood types fan out the entries."""
    return lookup_join(
        moods, get_mood_labels(mood_types), ["mood_type_id"], match_nulls=True
    )


def with_mood_day(moods: DataFrame) -> DataFrame:
    """Add ``mood_day``, parsed strictly from the entry's ``date``, or null if it is invalid."""
    return moods.withColumn("mood_day", strict_day(col("date")))


def get_dated_moods(moods: DataFrame) -> DataFrame:
    """Return the diary entries with a non-null ``mood_day``."""
    return with_mood_day(moods).filter(col("mood_day").isNotNull())
