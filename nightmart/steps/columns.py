"""Steps that select, clean, cast and add columns. Conversions also keep the raw value."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from nightmart.clock import current_run_time, report_day
from nightmart.functions.dates import (
    date_literal,
    to_calendar_date,
    format_iso_date,
    is_on_date,
    parse_timestamp,
)
from nightmart.functions.numbers import coerce_integer, fill_zero
from nightmart.functions.text import clean_address, clean_alphanumeric, clean_letters
from nightmart.model.content import (
    MUSIC,
    CONTENT_KEY,
    get_content_keys,
    get_content_by_kind,
)
from nightmart.model.dimensions import PAYMENT_COLUMN_NAMES
from nightmart.model.facts import load_timestamp_column, snapshot_date_columns
from nightmart.sources import Source, open_tables


def select_consultation_parties(spark: SparkSession, source: Source) -> DataFrame:
    """Select each consultation row's user and doctor, which the consultation dimension omits."""
    return open_tables(spark, source)["consultations"].select(
        col("id").alias("consultation_id"),
        "user_id",
        "doctor_id",
        col("created_at").alias("start_date"),
    )


def drop_mood_audit_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return mood entries without their audit timestamp columns."""
    return open_tables(spark, source)["moods"].drop(
        "created_at", "updated_at", "deleted_at"
    )


def rename_payment_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return all payment columns, renamed to their warehouse names."""
    return open_tables(spark, source)["payments"].withColumnsRenamed(
        PAYMENT_COLUMN_NAMES
    )


def clean_user_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's raw name and its cleaned, alphabetic version."""
    users = open_tables(spark, source)["users"]
    return users.select("id", "name", clean_letters("name").alias("scrubbed_name"))


def clean_music_titles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each track's raw title and its cleaned, alphanumeric version."""
    tracks = get_content_by_kind(open_tables(spark, source), MUSIC)
    return tracks.select(
        "id", "title", clean_alphanumeric("title").alias("scrubbed_title")
    )


def clean_user_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's address before and after removing special characters."""
    users = open_tables(spark, source)["users"]
    return users.select(
        "id", "address", clean_address("address").alias("scrubbed_address")
    )


def parse_mood_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each mood entry's raw date and parsed timestamp. An unparseable date fails the job."""
    moods = open_tables(spark, source)["moods"]
    return moods.select("id", "date", parse_timestamp(col("date")).alias("parsed_date"))


def parse_virtual_account_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each payment link as an integer account number, or null if it is not one."""
    payments = open_tables(spark, source)["payments"]
    va_number = coerce_integer(col("payment_link"))
    return payments.select("id", "payment_link", va_number.alias("va_number"))


def fill_loyalty_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's raw points and a balance with missing values filled with 0."""
    users = open_tables(spark, source)["users"]
    return users.select("id", "points", fill_zero("points").alias("balance"))


def add_engagement_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return each like and view with its event date."""
    return open_tables(spark, source)["engagements"].select(
        *CONTENT_KEY,
        "activity",
        "updated_at",
        to_calendar_date("updated_at").alias("event_day"),
    )


def add_engagement_snapshot_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each like and view with the two date columns of the snapshot row it rolls up to."""
    return open_tables(spark, source)["engagements"].select(
        *CONTENT_KEY,
        "activity",
        format_iso_date(date_add(to_calendar_date("updated_at"), 1)).alias("upload_at"),
        format_iso_date("updated_at").alias("updated_at"),
    )


def flag_report_day_consultations(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Add the run day and report day to consultations, flagging rows updated on the report day."""
    run_time = run_time or current_run_time()
    report_date = report_day(run_time)
    return open_tables(spark, source)["consultations"].select(
        "id",
        "updated_at",
        date_literal(run_time.date()).alias("run_day"),
        date_literal(report_date).alias("report_day"),
        is_on_date(col("updated_at"), report_date).alias("is_reported"),
    )


def add_content_snapshot_dates(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return each content row's key with the run day and report day of its snapshot."""
    run_time = run_time or current_run_time()
    return get_content_keys(open_tables(spark, source)).withColumns(
        snapshot_date_columns(run_time)
    )


def add_rating_load_timestamp(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return each rating row with the run's load timestamp."""
    run_time = run_time or current_run_time()
    ratings = open_tables(spark, source)["ratings"]
    return ratings.select(
        "id", "doctor_id", "updated_at", load_timestamp_column(run_time)
    )
