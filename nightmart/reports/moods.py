"""Reports on the mood diary. Only entries with a valid date are included."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    max_by,
    min_by,
    struct,
    when,
)

from nightmart.clock import current_run_time, report_day
from nightmart.functions.dates import date_literal, to_calendar_date
from nightmart.functions.numbers import fill_zero
from nightmart.model.consultations import is_finished
from nightmart.model.moods import get_dated_moods, get_mood_labels
from nightmart.operators.aggregates import share_of_group_total
from nightmart.operators.joins import lookup_join, build_asof_lookup
from nightmart.operators.rows import deduplicate_by_id, filter_not_null
from nightmart.operators.timelines import find_daily_streaks
from nightmart.sources import Source, open_tables


def mood_daily_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the entry count, distinct users and share of daily entries per day and mood."""
    tables = open_tables(spark, source)
    entries = deduplicate_by_id(get_dated_moods(tables["moods"]))
    return (
        lookup_join(
            entries, get_mood_labels(tables["mood_types"]).distinct(), ["mood_type_id"]
        )
        .groupBy("mood_day", "moods_name")
        .agg(
            count("*").alias("entry_count"),
            count_distinct("user_id").alias("user_count"),
        )
        .withColumn("day_share", share_of_group_total("entry_count", "mood_day"))
    )


def mood_diary_streaks(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return each user's longest daily diary streak and current streak as of the report day.

    Ties for the longest streak are broken by the earliest start date.
    """
    run_time = run_time or current_run_time()
    entries = filter_not_null(
        get_dated_moods(open_tables(spark, source)["moods"]), ["user_id"]
    )
    as_of = date_literal(report_day(run_time))
    first_day = col("first_day")
    current_streak = when(
        as_of.between(first_day, col("last_day")), datediff(as_of, first_day) + 1
    )
    return (
        find_daily_streaks(entries, "user_id", "mood_day")
        .groupBy("user_id")
        .agg(
            F.sum("length").alias("diary_days"),
            count("*").alias("streak_count"),
            F.max("length").alias("longest_streak"),
            min_by(first_day, struct(-col("length"), first_day)).alias("longest_start"),
            fill_zero(F.max(current_streak)).cast("bigint").alias("current_streak"),
        )
    )


def mood_around_consultations(
    spark: SparkSession, source: Source, reach_days: int = 7
) -> DataFrame:
    """As-of join each finished consultation to the user's nearest moods before and after it.

    Matches entries 1 to ``reach_days`` days before the booking date or after the last update date.
    If a user has several entries on one day, the one with the highest id is used.
    """
    tables = open_tables(spark, source)
    latest_per_day = (
        filter_not_null(get_dated_moods(tables["moods"]), ["user_id"])
        .groupBy("user_id", "mood_day")
        .agg(
            F.max("id").alias("id"), max_by("mood_type_id", "id").alias("mood_type_id")
        )
    )
    daily_moods = lookup_join(
        latest_per_day,
        get_mood_labels(tables["mood_types"]).distinct(),
        ["mood_type_id"],
    )
    consultations = deduplicate_by_id(
        tables["consultations"].filter(is_finished())
    ).select(
        col("id").alias("consultation_id"),
        "user_id",
        "doctor_id",
        to_calendar_date("created_at").alias("booked_on"),
        to_calendar_date("updated_at").alias("finished_on"),
    )
    for direction, day_column in (("before", "booked_on"), ("after", "finished_on")):
        mood_lookup = build_asof_lookup(
            daily_moods, "user_id", "mood_day", direction, reach_days
        ).select(
            "user_id",
            col("mood_day").alias(day_column),
            col("id").alias(f"{direction}_id"),
            col("moods_name").alias(f"mood_{direction}"),
        )
        consultations = lookup_join(
            consultations, mood_lookup, ["user_id", day_column]
        ).drop(day_column)
    return consultations
