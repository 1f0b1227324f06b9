"""Content items and their engagements (likes and views).

Content is identified by the composite key (``kind``, ``content_id``), since ids are only unique
within a kind. An engagement's event time is ``updated_at`` and its arrival time is ``created_at``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from nightmart.functions.dates import date_literal, to_calendar_date, is_in_date_range
from nightmart.operators.aggregates import alias_columns
from nightmart.operators.rows import stack, filter_not_null
from nightmart.sources import Tables

ARTICLE = "article"
STORY = "story"
MUSIC = "music"
POST = "post"
LIKE, VIEW = "like", "view"

CONTENT_KEY = ["kind", "content_id"]

# Partition column of the staged engagement log: the date of updated_at.
EVENT_DAY = "event_day"


def is_like() -> Column:
    return col("activity") == LIKE


def is_view() -> Column:
    return col("activity") == VIEW


def like_and_view_counts() -> dict[str, Column]:
    """Return like and view aggregates that count engagement rows, not distinct users."""
    return {"total_like": count_if(is_like()), "view_count": count_if(is_view())}


def get_content_by_kind(tables: Tables, kind: str) -> DataFrame:
    """Return the source rows for one kind of content."""
    if kind == POST:
        return tables["posts"].withColumn("kind", lit(POST))
    return tables["publications"].filter(col("kind") == kind)


def union_content(tables: Tables) -> DataFrame:
    """Union publications and posts, keeping the columns of both."""
    return stack([tables["publications"], get_content_by_kind(tables, POST)])


def get_content_keys(tables: Tables) -> DataFrame:
    """Return ``kind`` and ``content_id`` for all known content, without deduplicating."""
    return union_content(tables).select("kind", col("id").alias("content_id"))


def get_distinct_publications(tables: Tables, *columns: str) -> DataFrame:
    """Return distinct ``kind``, ``content_id`` and ``columns`` for articles, stories and tracks."""
    publications = tables["publications"].withColumnRenamed("id", "content_id")
    return publications.select(*CONTENT_KEY, *columns).distinct()


def filter_engagements_between(
    engagements: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter engagements to an inclusive date range, pruning partitions if partitioned by day."""
    if EVENT_DAY in engagements.columns:
        partition_filter = col(EVENT_DAY).between(
            date_literal(start_date), date_literal(end_date)
        )
        engagements = engagements.filter(partition_filter)
    return engagements.filter(is_in_date_range(col("updated_at"), start_date, end_date))


def aggregate_engagements_by_day(
    engagements: DataFrame, measures: dict[str, Column] | None = None
) -> DataFrame:
    """Aggregate ``measures`` (likes and views by default) per content item and ``report_day``.

    Days without engagements produce no row.
    """
    return (
        filter_not_null(engagements, ["content_id", "updated_at"])
        .groupBy(*CONTENT_KEY, to_calendar_date("updated_at").alias("report_day"))
        .agg(*alias_columns(measures or like_and_view_counts()))
    )


def aggregate_known_content_by_day(
    engagements: DataFrame,
    known_content: DataFrame,
    measures: dict[str, Column] | None = None,
) -> DataFrame:
    """Return the result of `aggregate_engagements_by_day` for known content only.

    Aggregating before the join avoids skew: even the hottest key has only one row per day.
    """
    return aggregate_engagements_by_day(engagements, measures).join(
        known_content.select(*CONTENT_KEY).distinct(), CONTENT_KEY, "semi"
    )
