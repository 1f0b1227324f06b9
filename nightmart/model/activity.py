"""Per-user aggregates across all activity logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from nightmart.functions.numbers import fill_zero
from nightmart.model.content import like_and_view_counts
from nightmart.operators.aggregates import aggregate_per_entity, alias_columns
from nightmart.operators.rows import deduplicate_by_id, stack
from nightmart.sources import Tables

ACTIVITY_COUNTS = (
    "total_like",
    "view_count",
    "post_count",
    "mood_count",
    "consultation_count",
)


def activity_per_user(
    tables: Tables, consultations: DataFrame, **extra_measures: Column
) -> DataFrame:
    """Count likes, views, posts, mood entries and the given ``consultations`` for each known user.

    The logs are unioned and aggregated together rather than joined one by one. Engagements
    outnumber all other events, so they are pre-aggregated to one row per user, with that user's
    latest ``updated_at``.
    """
    engagement_counts = (
        tables["engagements"]
        .groupBy("user_id")
        .agg(
            *alias_columns(like_and_view_counts()),
            F.max("updated_at").alias("updated_at")
        )
    )
    logs = [
        engagement_counts,
        deduplicate_by_id(tables["posts"]).withColumn("post_count", lit(1)),
        deduplicate_by_id(tables["moods"]).withColumn("mood_count", lit(1)),
        consultations.withColumn("consultation_count", lit(1)),
    ]
    counts = {name: fill_zero(F.sum(name)) for name in ACTIVITY_COUNTS}
    users = tables["users"].select(col("id").alias("user_id"))
    return aggregate_per_entity(
        users, stack(logs), ["user_id"], counts | extra_measures
    )
