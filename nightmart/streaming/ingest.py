"""Streaming ingestion jobs that append cleaned rows to log tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from nightmart.functions.dates import to_calendar_date
from nightmart.model.content import EVENT_DAY
from nightmart.model.moods import get_mood_labels, with_mood_day
from nightmart.operators.joins import lookup_join, prefilter_by_keys
from nightmart.operators.rows import stack
from nightmart.sinks.folder import Target, open_warehouse
from nightmart.sinks.merge import append_and_compact, collect_distinct_days
from nightmart.sources import open_tables
from nightmart.sources.schemas import SCHEMAS
from nightmart.streaming.runner import (
    MicroBatch,
    TriggerConfig,
    SourceFolder,
    read_stream,
    run_stream,
)
from nightmart.workspace import cached

LOADED = "loaded"
ENGAGEMENT_LOG_TABLE = "engagement_log"
MOOD_ENTRIES_TABLE = "mood_entries"
QUARANTINED_MOODS_TABLE = "quarantined_moods"

_ENTRY_COLUMNS = ("user_mood_id", "user_id", "moods_name", "mood_day")


def stream_mood_ingest(
    spark: SparkSession,
    source: SourceFolder,
    target: Target = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Label and validate incoming mood entries, and return every entry with its outcome.

    Valid entries go to ``mood_entries``. Invalid entries go to ``quarantined_moods`` with their raw
    values and the rejection reason, so a bad record is never lost and never fails the stream.
    """
    warehouse = open_warehouse(spark, target)
    entries_table = warehouse.table(MOOD_ENTRIES_TABLE)
    quarantine_table = warehouse.table(QUARANTINED_MOODS_TABLE)
    is_valid = col("outcome") == LOADED

    def process_batch(batch: MicroBatch) -> None:
        with cached(
            validate_mood_entries(batch.rows, open_tables(spark, source)["mood_types"])
        ) as validated_df:
            if not batch.is_in(quarantine_table):
                append_and_compact(
                    quarantine_table, validated_df.filter(~is_valid), batch.marks
                )
            append_and_compact(
                entries_table,
                validated_df.filter(is_valid).select(*_ENTRY_COLUMNS),
                batch.marks,
            )

    run_stream(
        read_stream(spark, source, "moods", pace), entries_table, process_batch, pace
    )
    loaded_df = entries_table.read().withColumn("outcome", lit(LOADED))
    return stack([loaded_df, quarantine_table.read().select(*loaded_df.columns)])


def validate_mood_entries(moods: DataFrame, mood_types: DataFrame) -> DataFrame:
    """Add each entry's label, date and ``outcome``: its first failed check, or ``loaded``."""
    labels = get_mood_labels(mood_types).distinct().withColumn("has_type", lit(True))
    outcome = (
        when(col("mood_day").isNull(), "bad_date")
        .when(col("user_id").isNull(), "no_user")
        .when(col("has_type").isNull(), "unknown_type")
        .otherwise(LOADED)
    )
    return (
        lookup_join(with_mood_day(moods), labels, ["mood_type_id"])
        .withColumn("outcome", outcome)
        .withColumnRenamed("id", "user_mood_id")
        .drop("has_type")
    )


def stream_engagement_dedupe(
    spark: SparkSession,
    source: SourceFolder,
    target: Target = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate and store like and view events, no matter how late a duplicate arrives.

    Duplicates match on every column. The log is partitioned by ``created_at`` date, so each batch
    checks for duplicates only in the partitions it touches, which are usually the most recent.
    """
    log_table = open_warehouse(spark, target).table(
        "distinct_engagements", "arrival_day"
    )
    columns = SCHEMAS["engagements"].names

    def process_batch(batch: MicroBatch) -> None:
        if not log_table.exists:
            append_and_compact(log_table, batch.rows.distinct(), batch.marks)
            return
        with cached(batch.rows.distinct()) as events:
            stored_events = log_table.read(collect_distinct_days(events, "arrival_day"))
            candidates = prefilter_by_keys(
                stored_events, columns, events.select(*columns)
            ).select(*columns)
            append_and_compact(
                log_table,
                lookup_join(events, candidates, columns, "anti", match_nulls=True),
                batch.marks,
            )

    stream_df = read_stream(spark, source, "engagements", pace)
    run_stream(
        stream_df.withColumn("arrival_day", to_calendar_date("created_at")),
        log_table,
        process_batch,
        pace,
    )
    return log_table.read().select(*columns)


def stream_engagement_log(
    spark: SparkSession,
    source: SourceFolder,
    target: Target = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append raw like and view events to a log table partitioned by event date."""
    log_table = open_warehouse(spark, target).table(ENGAGEMENT_LOG_TABLE, EVENT_DAY)
    events = read_stream(spark, source, "engagements", pace).withColumn(
        EVENT_DAY, to_calendar_date("updated_at")
    )
    run_stream(
        events,
        log_table,
        lambda batch: append_and_compact(log_table, batch.rows, batch.marks),
        pace,
    )
    return log_table.read()
