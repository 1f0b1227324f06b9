"""Builders for the twelve dimension tables.

Each dimension preserves all source rows, including duplicates, soft-deleted rows and rows with
orphaned foreign keys. All except the mood dimension are built in a single pass without a shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from nightmart.functions.dates import parse_timestamp
from nightmart.functions.numbers import coerce_integer
from nightmart.functions.text import clean_address, clean_alphanumeric, clean_letters
from nightmart.model.content import ARTICLE, MUSIC, STORY, get_content_by_kind
from nightmart.model.moods import join_mood_labels
from nightmart.sources import Tables

CleaningRules = dict[str, Callable[[str], Column]]

# Text columns to clean, mapped to their cleaning functions.
USER_CLEANING_RULES: CleaningRules = {"name": clean_letters, "address": clean_address}
DOCTOR_CLEANING_RULES: CleaningRules = {
    "name": clean_letters,
    "address": clean_address,
    "practice_location": clean_alphanumeric,
    "practice_city": clean_letters,
    "specialist": clean_letters,
}
MUSIC_CLEANING_RULES: CleaningRules = {"title": clean_alphanumeric}

# Source-to-warehouse column name mapping for payments.
PAYMENT_COLUMN_NAMES = {
    "id": "transaction_id",
    "payment_link": "va_numbers",
    "updated_at": "transaction_time",
    "status": "transaction_status",
}

_ACCOUNT_COLUMNS = ("username", "email", "name", "address", "phone_number", "gender")


def user_dimension(tables: Tables) -> DataFrame:
    """Build the user dimension with cleaned names and addresses."""
    users = _apply_cleaning_rules(tables["users"], USER_CLEANING_RULES)
    return users.select(_alias_id("user_id"), *_ACCOUNT_COLUMNS, "age", "points")


def doctor_dimension(tables: Tables) -> DataFrame:
    """Build the doctor dimension with cleaned names, locations and specialties."""
    return _apply_cleaning_rules(tables["doctors"], DOCTOR_CLEANING_RULES).select(
        _alias_id("doctor_id"),
        *_ACCOUNT_COLUMNS,
        "is_available",
        "balance",
        "experience",
        "practice_location",
        "practice_city",
        "fee",
        "specialist",
    )


def article_dimension(tables: Tables) -> DataFrame:
    """Build the article dimension, including author and full text."""
    return _build_text_content_dimension(tables, ARTICLE)


def story_dimension(tables: Tables) -> DataFrame:
    """Build the inspirational story dimension, including author and full text."""
    return _build_text_content_dimension(tables, STORY)


def music_dimension(tables: Tables) -> DataFrame:
    """Build the music dimension with cleaned track titles."""
    tracks = _apply_cleaning_rules(
        get_content_by_kind(tables, MUSIC), MUSIC_CLEANING_RULES
    )
    return tracks.select(_alias_id("music_id"), "doctor_id", "title", "singer")


def forum_dimension(tables: Tables) -> DataFrame:
    """Build the forum dimension, including the hosting doctor."""
    return tables["forums"].select(
        _alias_id("forum_id"),
        "doctor_id",
        "name",
        "description",
        "created_at",
        "updated_at",
    )


def post_dimension(tables: Tables) -> DataFrame:
    """Build the forum post dimension, including author, forum and full text."""
    return tables["posts"].select(
        _alias_id("post_id"),
        "user_id",
        "forum_id",
        "content",
        "created_at",
        "updated_at",
    )


def mood_dimension(tables: Tables) -> DataFrame:
    """Build the mood dimension, with one row per diary entry and matching mood type row.

    An unparseable date fails the job.
    """
    labelled_moods = join_mood_labels(tables["moods"], tables["mood_types"])
    return labelled_moods.select(
        _alias_id("user_mood_id"),
        "user_id",
        "moods_name",
        parse_timestamp(col("date")).alias("date"),
    )


def complaint_dimension(tables: Tables) -> DataFrame:
    """Build the complaint dimension, leaving patient input unmodified."""
    return tables["complaints"].select(
        _alias_id("complaint_id"), "name", "age", "gender", "message", "medical_history"
    )


def consultation_dimension(tables: Tables) -> DataFrame:
    """Build the consultation dimension for all statuses, coercing ``complaint_id`` to integer."""
    consultations = tables["consultations"]
    source_type = consultations.schema["complaint_id"].dataType
    return consultations.select(
        _alias_id("consultation_id"),
        coerce_integer(col("complaint_id"), source_type).alias("complaint_id"),
        "payment_status",
        "is_accepted",
        "is_active",
        col("status").alias("consultation_status"),
        col("created_at").alias("start_date"),
        col("updated_at").alias("finish_date"),
    )


def transaction_dimension(tables: Tables) -> DataFrame:
    """Build the transaction dimension from all payment attempts, with method and account number."""
    payments = tables["payments"].select(
        "id",
        "consultation_id",
        "price",
        "payment_type",
        "bank",
        "payment_link",
        "updated_at",
        "status",
    )
    return payments.withColumnsRenamed(PAYMENT_COLUMN_NAMES)


def rating_dimension(tables: Tables) -> DataFrame:
    """Build the rating dimension, including star rating and comment."""
    return tables["ratings"].select(
        _alias_id("rating_id"), col("rate").alias("rating"), "message"
    )


def _build_text_content_dimension(tables: Tables, kind: str) -> DataFrame:
    content = get_content_by_kind(tables, kind)
    return content.select(
        _alias_id(f"{kind}_id"), "doctor_id", "title", "content", "date"
    )


def _apply_cleaning_rules(df: DataFrame, rules: CleaningRules) -> DataFrame:
    return df.withColumns({column: clean(column) for column, clean in rules.items()})


def _alias_id(name: str) -> Column:
    return col("id").alias(name)


DIMENSIONS: dict[str, Callable[[Tables], DataFrame]] = {
    "dim_users": user_dimension,
    "dim_doctors": doctor_dimension,
    "dim_articles": article_dimension,
    "dim_inspirational_stories": story_dimension,
    "dim_music": music_dimension,
    "dim_forum": forum_dimension,
    "dim_post": post_dimension,
    "dim_user_moods": mood_dimension,
    "dim_complaints": complaint_dimension,
    "dim_consultations": consultation_dimension,
    "dim_transactions": transaction_dimension,
    "dim_ratings": rating_dimension,
}
