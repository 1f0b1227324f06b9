"""Steps that filter, union, deduplicate and sort rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nightmart.clock import current_run_time, report_day
from nightmart.functions.dates import to_calendar_date
from nightmart.model.consultations import is_settled, is_valid
from nightmart.model.content import (
    CONTENT_KEY,
    union_content,
    get_content_keys,
    filter_engagements_between,
    is_like,
)
from nightmart.operators.aggregates import first_per_key, latest_per_key
from nightmart.operators.ordering import ascending, add_global_row_number
from nightmart.operators.rows import exclude_day
from nightmart.sources import Source, open_tables

_AUDIT_COLUMNS = ("created_at", "updated_at", "deleted_at")


def filter_report_day_engagements(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return the likes and views that occurred on the report day."""
    run_time = run_time or current_run_time()
    report_date = report_day(run_time)
    return filter_engagements_between(
        open_tables(spark, source)["engagements"], report_date, report_date
    )


def filter_valid_consultations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the consultations whose status qualifies them for the fact tables."""
    return open_tables(spark, source)["consultations"].filter(is_valid())


def filter_settled_consultations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the consultations marked as paid, regardless of consultation status."""
    return open_tables(spark, source)["consultations"].filter(is_settled())


def exclude_run_day_consultations(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Exclude consultations last updated on the incomplete run day. Null timestamps are kept."""
    run_time = run_time or current_run_time()
    filtered_df = exclude_day(
        open_tables(spark, source)["consultations"], "updated_at", run_time.date()
    )
    return filtered_df.select("id", "user_id", "doctor_id", "status", "updated_at")


def build_content_catalogue(spark: SparkSession, source: Source) -> DataFrame:
    """Union publications and posts, filling missing columns with nulls."""
    return union_content(open_tables(spark, source)).select(
        "id",
        "kind",
        "doctor_id",
        "user_id",
        "forum_id",
        "title",
        "content",
        "updated_at",
    )


def get_distinct_content(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct content keys, which match the rows across the daily snapshots."""
    return get_content_keys(open_tables(spark, source)).distinct()


def get_first_likes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first like and the number of like rows for each user and content item."""
    likes = open_tables(spark, source)["engagements"].filter(is_like())
    keys = [*CONTENT_KEY, "user_id"]
    return first_per_key(likes.select(*keys, *_AUDIT_COLUMNS), keys, _AUDIT_COLUMNS)


def get_latest_moods(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest mood entry for each user."""
    moods = open_tables(spark, source)["moods"]
    entries = moods.select("id", "user_id", "mood_type_id", "date", *_AUDIT_COLUMNS)
    return latest_per_key(entries, ["user_id"])


def get_latest_moods_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest mood entry for each user and ``updated_at`` date."""
    moods = open_tables(spark, source)["moods"].withColumn(
        "update_day", to_calendar_date("updated_at")
    )
    keys = ["user_id", "update_day"]
    return latest_per_key(
        moods.select(*keys, "id", "mood_type_id", "date", *_AUDIT_COLUMNS), keys
    )


def build_payment_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Assign row numbers to all payments, ordered by ``updated_at`` (nulls last) and then id."""
    payments = open_tables(spark, source)["payments"]
    entries = payments.select("id", "consultation_id", "price", "updated_at")
    return add_global_row_number(entries, ascending("updated_at", "id"), "row_no")
