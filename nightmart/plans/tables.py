"""Load a single dimension or fact, for schedulers that run one task per table.

Each job returns the contents of the target table after the load.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nightmart.clock import current_run_time
from nightmart.model.star import build_table, validate_inputs
from nightmart.sinks import AnyTarget, open_target
from nightmart.sinks.routing import load_tables
from nightmart.sources import Source, open_tables


def refresh_table(
    spark: SparkSession,
    name: str,
    source: Source,
    target: AnyTarget = None,
    run_time: datetime | None = None,
    by_run_date: bool = False,
) -> DataFrame:
    """Build and load one star schema table, overwriting or appending based on its name.

    With ``by_run_date``, reloading a fact table does not duplicate that run date's rows.
    """
    run_time = run_time or current_run_time()
    tables = open_tables(spark, source)
    validate_inputs(tables, [name])
    outputs = {name: build_table(name, tables, run_time)}
    loaded = load_tables(
        open_target(spark, target), outputs, run_time.date(), by_run_date
    )
    return loaded[name].read()


def dim_users(
    spark: SparkSession, source: Source, target: AnyTarget = None
) -> DataFrame:
    """Overwrite the user dimension, cleaning names and addresses."""
    return refresh_table(spark, "dim_users", source, target)


def dim_doctors(
    spark: SparkSession, source: Source, target: AnyTarget = None
) -> DataFrame:
    """Overwrite the doctor dimension, cleaning five text columns."""
    return refresh_table(spark, "dim_doctors", source, target)


def dim_articles(
    spark: SparkSession, source: Source, target: AnyTarget = None
) -> DataFrame:
    """Overwrite the article dimension."""
    return refresh_table(spark, "dim_articles", source, target)


def dim_inspirational_stories(
    spark: SparkSession, source: Source, target: AnyTarget = None
) -> DataFrame:
    """Overwrite the inspirational story dimension."""
    return refresh_table(spark, "dim_inspirational_stories", source, target)


def dim_music(
    spark: SparkSession, source: Source, target: AnyTarget = None
) -> DataFrame:
    """Overwrite the music dimension, cleaning titles."""
    return refresh_table(spark, "dim_music", source, target)


def dim_forum(
    spark: SparkSession, source: Source, target: AnyTarget = None
) -> DataFrame:
    """Overwrite the forum dimension."""
    return refresh_table(spark, "dim_forum", source, target)


def dim_post(
    spark: SparkSession, source: Source, target: AnyTarget = None
) -> DataFrame:
    """Overwrite the forum post dimension."""
    return refresh_table(spark, "dim_post", source, target)


def dim_user_moods(
    spark: SparkSession, source: Source, target: AnyTarget = None
) -> DataFrame:
    """Overwrite the mood diary dimension; an unparseable date leaves the table unchanged."""
    return refresh_table(spark, "dim_user_moods", source, target)


def dim_complaints(
    spark: SparkSession, source: Source, target: AnyTarget = None
) -> DataFrame:
    """Overwrite the complaint form dimension."""
    return refresh_table(spark, "dim_complaints", source, target)


def dim_consultations(
    spark: SparkSession, source: Source, target: AnyTarget = None
) -> DataFrame:
    """Overwrite the consultation dimension."""
    return refresh_table(spark, "dim_consultations", source, target)


def dim_transactions(
    spark: SparkSession, source: Source, target: AnyTarget = None
) -> DataFrame:
    """Overwrite the payment attempt dimension."""
    return refresh_table(spark, "dim_transactions", source, target)


def dim_ratings(
    spark: SparkSession, source: Source, target: AnyTarget = None
) -> DataFrame:
    """Overwrite the rating dimension."""
    return refresh_table(spark, "dim_ratings", source, target)


def fact_article_fix(
    spark: SparkSession,
    source: Source,
    target: AnyTarget = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append the report day's likes and views per article."""
    return refresh_table(spark, "fact_article_fix", source, target, run_time)


def fact_music_fix(
    spark: SparkSession,
    source: Source,
    target: AnyTarget = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append the report day's likes and views per music track."""
    return refresh_table(spark, "fact_music_fix", source, target, run_time)


def fact_story_fix(
    spark: SparkSession,
    source: Source,
    target: AnyTarget = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append the report day's likes and views per inspirational story."""
    return refresh_table(spark, "fact_story_fix", source, target, run_time)


def fact_post_fix(
    spark: SparkSession,
    source: Source,
    target: AnyTarget = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append the report day's likes per forum post."""
    return refresh_table(spark, "fact_post_fix", source, target, run_time)


def fact_consultation_doctor_fix(
    spark: SparkSession,
    source: Source,
    target: AnyTarget = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append the report day's valid consultations per doctor."""
    return refresh_table(
        spark, "fact_consultation_doctor_fix", source, target, run_time
    )


def fact_consultation_user_fix(
    spark: SparkSession,
    source: Source,
    target: AnyTarget = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append the report day's valid consultations per user."""
    return refresh_table(spark, "fact_consultation_user_fix", source, target, run_time)


def fact_transaction_fix(
    spark: SparkSession,
    source: Source,
    target: AnyTarget = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append every user's all-time payment total for settled consultations."""
    return refresh_table(spark, "fact_transaction_fix", source, target, run_time)


def fact_rating_fix(
    spark: SparkSession,
    source: Source,
    target: AnyTarget = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append every doctor's all-time mean rating."""
    return refresh_table(spark, "fact_rating_fix", source, target, run_time)
