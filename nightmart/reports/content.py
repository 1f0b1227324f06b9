"""Reports on articles, stories, music and forums."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    min_by,
    struct,
    try_divide,
    when,
)

from nightmart.clock import current_run_time, report_day
from nightmart.functions.dates import is_in_date_range
from nightmart.functions.numbers import fill_zero
from nightmart.model.content import (
    CONTENT_KEY,
    POST,
    get_content_keys,
    aggregate_known_content_by_day,
    is_like,
    like_and_view_counts,
    get_distinct_publications,
)
from nightmart.operators.aggregates import aggregate_per_entity, alias_columns
from nightmart.operators.joins import lookup_join
from nightmart.operators.ordering import top_n_per_group
from nightmart.operators.rows import stack, filter_not_null
from nightmart.operators.similarity import find_most_similar_sets
from nightmart.sources import Source, open_tables
from nightmart.workspace import materialize


def top_content_daily(spark: SparkSession, source: Source, size: int = 10) -> DataFrame:
    """Return the most liked content per kind and day, breaking ties by views, then lowest id."""
    tables = open_tables(spark, source)
    counts = aggregate_known_content_by_day(
        tables["engagements"], get_content_keys(tables)
    )
    sort_order = [desc("total_like"), desc("view_count"), asc("content_id")]
    return (
        top_n_per_group(counts, ["report_day", "kind"], sort_order, size)
        .join(get_distinct_publications(tables, "title"), CONTENT_KEY, "left")
        .select(
            "kind",
            "report_day",
            "place",
            "content_id",
            "title",
            "total_like",
            "view_count",
        )
    )


def content_engagement_trend(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return lifetime likes and views and week-over-week engagement for each content item.

    ``last_week`` covers the seven days ending on the report day.
    """
    run_time = run_time or current_run_time()

    def count_events_in_week(weeks_back: int) -> Column:
        week_end = report_day(run_time) - timedelta(weeks=weeks_back)
        return count_if(
            is_in_date_range(col("updated_at"), week_end - timedelta(days=6), week_end)
        )

    tables = open_tables(spark, source)
    events = tables["engagements"].select(*CONTENT_KEY, "activity", "updated_at")
    weekly_counts = {
        "last_week": count_events_in_week(0),
        "prior_week": count_events_in_week(1),
    }
    return (
        aggregate_per_entity(
            get_content_keys(tables),
            events,
            CONTENT_KEY,
            like_and_view_counts() | weekly_counts,
        )
        .withColumn("like_rate", try_divide("total_like", "view_count"))
        .withColumn("growth", try_divide("last_week", "prior_week"))
    )


def author_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Count items, items with no engagement, likes, views and exact distinct users per author and kind."""
    tables = open_tables(spark, source)
    publications = filter_not_null(
        get_distinct_publications(tables, "doctor_id"), ["doctor_id"]
    )
    user_engagement = materialize(
        lookup_join(
            filter_not_null(tables["engagements"], ["content_id"])
            .filter(col("kind") != POST)
            .groupBy("content_id", "user_id", "kind")
            .agg(*alias_columns(like_and_view_counts())),
            publications,
            CONTENT_KEY,
            "inner",
        )
    )
    group_keys = ["doctor_id", "kind"]
    sums = [fill_zero(F.sum(name)).alias(name) for name in like_and_view_counts()]
    per_content = (
        stack([publications, user_engagement])
        .groupBy("content_id", *group_keys)
        .agg(*sums)
    )
    has_no_engagement = col("total_like") + col("view_count") == 0
    totals = per_content.groupBy(*group_keys).agg(
        count("*").alias("piece_count"),
        count_if(has_no_engagement).alias("idle_count"),
        *sums
    )
    audiences = user_engagement.groupBy(*group_keys).agg(
        count_distinct("user_id").alias("audience")
    )
    return totals.join(audiences, group_keys, "left").fillna(0, ["audience"])


def forum_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each forum's post, author and like counts and its top author (lowest id on ties)."""
    tables = open_tables(spark, source)
    post_columns = ("forum_id", "user_id", "created_at")
    likes = tables["engagements"].filter((col("kind") == POST) & is_like())
    posts = aggregate_per_entity(
        tables["posts"].select(col("id").alias("content_id"), *post_columns),
        likes.select("content_id", "activity"),
        ["content_id"],
        {
            "total_like": count("activity"),
            **{name: F.max(name) for name in post_columns},
        },
    )
    per_author = posts.groupBy("forum_id", "user_id").agg(
        count("*").alias("posts"),
        F.sum("total_like").alias("likes"),
        F.max("created_at").alias("last_post_at"),
    )
    author_sort_key = when(col("user_id").isNotNull(), struct(-col("posts"), "user_id"))
    per_forum = per_author.groupBy("forum_id").agg(
        F.sum("posts").alias("post_count"),
        count("user_id").alias("author_count"),
        F.sum("likes").alias("total_like"),
        F.max("last_post_at").alias("last_post_at"),
        min_by("user_id", author_sort_key).alias("top_author_id"),
    )
    forums = (
        tables["forums"]
        .select(col("id").alias("forum_id"), "doctor_id", "name")
        .distinct()
    )
    return forums.join(per_forum, "forum_id", "left").fillna(
        0, ["post_count", "author_count", "total_like"]
    )


def co_liked_content(
    spark: SparkSession, source: Source, size: int = 5, min_shared_users: int = 2
) -> DataFrame:
    """For each publication, find the most similar ones of the same kind based on shared likes.

    ``similarity`` is the Jaccard index: users who liked both divided by users who liked either.
    """
    tables = open_tables(spark, source)
    likes = filter_not_null(
        tables["engagements"].filter(is_like()), ["content_id", "user_id"]
    )
    user_likes = (
        likes.filter(col("kind") != POST).select(*CONTENT_KEY, "user_id").distinct()
    )
    memberships = lookup_join(
        user_likes, get_distinct_publications(tables), CONTENT_KEY, "semi"
    ).select(
        col("kind").alias("family"),
        col("content_id").alias("set_id"),
        col("user_id").alias("member"),
    )
    return find_most_similar_sets(memberships, size, min_shared_users).toDF(
        "kind", "content_id", "place", "other_id", "shared_users", "similarity"
    )
