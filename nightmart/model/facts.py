"""Builders for the eight fact tables.

Six cover the report day (the day before the run), and two cover the full history. Duplicate and
soft-deleted source rows are included in the aggregates.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from nightmart.clock import report_day
from nightmart.functions.dates import timestamp_literal
from nightmart.model.consultations import (
    merge_consultation_aggregates,
    build_consultation_aggregates,
)
from nightmart.model.content import (
    ARTICLE,
    MUSIC,
    POST,
    STORY,
    get_content_by_kind,
    filter_engagements_between,
    like_and_view_counts,
)
from nightmart.model.payments import compute_payment_totals
from nightmart.model.ratings import (
    combine_rating_tallies,
    mean_rating,
    build_rating_aggregates,
)
from nightmart.operators.aggregates import aggregate_per_entity
from nightmart.operators.rows import filter_by_day
from nightmart.sources import Tables

# Every fact table has exactly one of these columns as its primary measure.
MEASURES = ("total_like", "total_consultation", "total_amount", "avg_rating")

PAYMENT_FACT_COLUMNS = (
    "consultation_id",
    "doctor_id",
    "user_id",
    "total_amount",
    "updated_at",
)


def snapshot_date_columns(run_time: datetime) -> dict[str, Column]:
    """Return the run day and report day as string columns to add to every snapshot row."""
    return {
        "upload_at": lit(run_time.date().isoformat()),
        "updated_at": lit(report_day(run_time).isoformat()),
    }


def load_timestamp_column(run_time: datetime) -> Column:
    """Return the run time as ``uploaded_at``, identifying each load appended to a fact table."""
    return timestamp_literal(run_time).alias("uploaded_at")


def engagement_snapshot(tables: Tables, run_time: datetime, kind: str) -> DataFrame:
    """Count the report day's likes and views per content item of ``kind``, including zero counts.

    Posts can only be liked, so their snapshot has no view count.
    """
    day, key = report_day(run_time), f"{kind}_id"
    content_ids = get_content_by_kind(tables, kind).select(col("id").alias(key))
    events = (
        filter_engagements_between(tables["engagements"], day, day)
        .filter(col("kind") == kind)
        .select(col("content_id").alias(key), "activity")
    )
    counts = aggregate_per_entity(content_ids, events, [key], like_and_view_counts())
    if kind == POST:
        counts = counts.drop("view_count")
    return counts.withColumns(snapshot_date_columns(run_time))


def consultation_fact(tables: Tables, run_time: datetime, party: str) -> DataFrame:
    """Count the report day's valid consultations per doctor or user, with the latest record."""
    aggregates = build_consultation_aggregates(tables["consultations"])
    report_day_aggregates = filter_by_day(
        aggregates, "updated_at", report_day(run_time)
    )
    return merge_consultation_aggregates(report_day_aggregates, [party]).select(
        "id",
        "doctor_id",
        "user_id",
        "total_consultation",
        "updated_at",
        load_timestamp_column(run_time),
    )


def payment_fact(tables: Tables, run_time: datetime) -> DataFrame:
    """Return each user's all-time payment total and latest payment, without a load timestamp."""
    return compute_payment_totals(tables["payments"], tables["consultations"]).select(
        *PAYMENT_FACT_COLUMNS
    )


def rating_fact(tables: Tables, run_time: datetime) -> DataFrame:
    """Return each doctor's all-time mean rating, with columns from the latest rating."""
    return combine_rating_tallies(build_rating_aggregates(tables["ratings"])).select(
        "id",
        "user_id",
        "doctor_id",
        mean_rating(),
        "updated_at",
        load_timestamp_column(run_time),
    )


FACTS: dict[str, Callable[[Tables, datetime], DataFrame]] = {
    "fact_article_fix": partial(engagement_snapshot, kind=ARTICLE),
    "fact_music_fix": partial(engagement_snapshot, kind=MUSIC),
    "fact_story_fix": partial(engagement_snapshot, kind=STORY),
    "fact_post_fix": partial(engagement_snapshot, kind=POST),
    "fact_consultation_doctor_fix": partial(consultation_fact, party="doctor_id"),
    "fact_consultation_user_fix": partial(consultation_fact, party="user_id"),
    "fact_transaction_fix": payment_fact,
    "fact_rating_fix": rating_fact,
}
