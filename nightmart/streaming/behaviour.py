"""Streaming jobs for user behaviour: sessionization and view-to-like matching."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, explode, lit, sequence

from nightmart.functions.dates import to_calendar_date
from nightmart.model.content import EVENT_DAY, CONTENT_KEY, is_like, is_view
from nightmart.operators.joins import interval_join, prefilter_by_keys
from nightmart.operators.rows import stack, filter_not_null
from nightmart.operators.timelines import merge_intervals
from nightmart.sinks.folder import FolderTable, Target, open_warehouse
from nightmart.sinks.merge import append_and_compact, collect_distinct_days
from nightmart.streaming.runner import (
    MicroBatch,
    TriggerConfig,
    SourceFolder,
    read_stream,
    run_stream,
)

SESSION_GAP = timedelta(minutes=30)
LIKE_WINDOW = timedelta(minutes=30)

SESSIONS_TABLE = "user_sessions"

_USER_CONTENT_KEY = ["user_id", *CONTENT_KEY]
_EVENT_KEY = [*_USER_CONTENT_KEY, "activity", "updated_at"]


def stream_user_sessions(
    spark: SparkSession,
    source: SourceFolder,
    target: Target = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally sessionize user events. A session ends after over 30 minutes of inactivity.

    A late event can extend a session or merge two. Each micro-batch is sessionized and stored
    independently, and `read_live_user_sessions` merges the results on read.
    """
    warehouse = open_warehouse(spark, target)
    table = warehouse.table(SESSIONS_TABLE)

    def process_batch(batch: MicroBatch) -> None:
        append_and_compact(table, _sessionize(batch.rows), batch.marks, _sessionize)

    events = filter_not_null(
        read_stream(spark, source, "engagements", pace), ["user_id", "updated_at"]
    )
    spans = events.select(
        "user_id",
        col("updated_at").alias("session_start"),
        col("updated_at").alias("session_end"),
        is_like().cast("bigint").alias("total_like"),
        is_view().cast("bigint").alias("view_count"),
    )
    run_stream(spans, table, process_batch, pace)
    return read_live_user_sessions(spark, warehouse)


def read_live_user_sessions(spark: SparkSession, target: Target) -> DataFrame:
    """Return each user's sessions for the events processed so far."""
    return _sessionize(open_warehouse(spark, target)[SESSIONS_TABLE])


def stream_view_to_like(
    spark: SparkSession,
    source: SourceFolder,
    target: Target = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Match each view to likes for the same user and content item within 30 minutes.

    Either event may arrive first, so all events are retained, partitioned by day and sorted by
    user. Each match is written by the first micro-batch in which both events are available.
    """
    warehouse = open_warehouse(spark, target)
    matches_table = warehouse.table("views_to_likes")
    events_table = warehouse.table("views_to_likes_events", EVENT_DAY)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(matches_table):
            append_and_compact(
                matches_table,
                _find_new_matches(_with_earlier_events(batch.rows, events_table)),
                batch.marks,
            )
        events = batch.rows.withColumn(
            EVENT_DAY, to_calendar_date("updated_at")
        ).distinct()
        append_and_compact(
            events_table, events, batch.marks, DataFrame.distinct, order=_EVENT_KEY
        )

    views, likes = (
        filter_not_null(
            read_stream(spark, source, "engagements", pace), _EVENT_KEY
        ).filter(activity_filter)
        for activity_filter in (is_view(), is_like())
    )
    run_stream(
        views.union(likes).select(*_EVENT_KEY), events_table, process_batch, pace
    )
    return matches_table.read()


def _sessionize(spans: DataFrame) -> DataFrame:
    return merge_intervals(
        spans,
        "user_id",
        "session_start",
        "session_end",
        ["total_like", "view_count"],
        SESSION_GAP,
    )


def _with_earlier_events(batch_df: DataFrame, events_table: FolderTable) -> DataFrame:
    """Union the batch with stored events it could match, flagging batch rows with ``is_new``."""
    new_events = batch_df.withColumn("is_new", lit(True))
    if not events_table.exists:
        return new_events
    event_time = col("updated_at")
    window = lit(LIKE_WINDOW)
    window_days = explode(
        sequence(
            to_calendar_date(event_time - window), to_calendar_date(event_time + window)
        )
    )
    stored_events = events_table.read(
        collect_distinct_days(batch_df.select(window_days.alias(EVENT_DAY)), EVENT_DAY)
    )
    candidates = prefilter_by_keys(
        stored_events, _USER_CONTENT_KEY, batch_df.select(*_USER_CONTENT_KEY)
    )
    return stack(
        [new_events, candidates.select(*_EVENT_KEY, lit(False).alias("is_new"))]
    )


def _find_new_matches(events: DataFrame) -> DataFrame:
    """Return distinct view-like pairs in which at least one event was not already stored."""

    def deduplicate_events(
        activity_filter: Column, time_col: str, is_new_col: str
    ) -> DataFrame:
        grouped = events.filter(activity_filter).groupBy(
            *_USER_CONTENT_KEY, col("updated_at").alias(time_col)
        )
        return grouped.agg(bool_and("is_new").alias(is_new_col))

    views = deduplicate_events(is_view(), "viewed_at", "is_new_view")
    likes = deduplicate_events(is_like(), "liked_at", "is_new_like")
    return (
        interval_join(
            views, likes, _USER_CONTENT_KEY, "viewed_at", "liked_at", LIKE_WINDOW
        )
        .filter(col("is_new_view") | col("is_new_like"))
        .select(*_USER_CONTENT_KEY, "viewed_at", "liked_at")
    )
