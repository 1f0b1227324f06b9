"""Streaming versions of the fact tables.

Each micro-batch is aggregated by the same code that builds the daily fact, and stored as partial
aggregates. Sums and latest-record selection are order-independent, so partial aggregates can be
merged at any time: permanently during compaction, and on read by the ``read_live_*`` and ``live_*``
jobs, which return one current row per key. Static tables are re-read on each use.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightmart.model.consultations import (
    merge_consultation_aggregates,
    build_consultation_aggregates,
)
from nightmart.model.content import (
    CONTENT_KEY,
    get_content_keys,
    aggregate_engagements_by_day,
)
from nightmart.model.facts import PAYMENT_FACT_COLUMNS
from nightmart.model.payments import (
    compute_batch_payment_totals,
    combine_payment_totals,
)
from nightmart.model.ratings import (
    combine_rating_tallies,
    mean_rating,
    build_rating_aggregates,
)
from nightmart.sinks.folder import Target, open_warehouse
from nightmart.sinks.merge import append_and_compact
from nightmart.sources import Source, open_tables
from nightmart.streaming.runner import (
    MicroBatch,
    TriggerConfig,
    SourceFolder,
    read_stream,
    run_stream,
)

ENGAGEMENT_DAILY_TABLE = "live_engagement_days"
CONSULTATION_DAILY_TABLE = "live_consultation_days"
PAYMENT_TOTALS_TABLE = "live_payment_totals"
DOCTOR_RATINGS_TABLE = "live_doctor_ratings"

_DOCTOR_DAY_KEY = ["doctor_id", "report_day"]


def stream_engagement_daily(
    spark: SparkSession,
    source: SourceFolder,
    target: Target = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain daily like and view counts per known content item.

    Late events update the counts for their event date.
    """
    warehouse = open_warehouse(spark, target)
    table = warehouse.table(ENGAGEMENT_DAILY_TABLE, "report_day")

    def process_batch(batch: MicroBatch) -> None:
        append_and_compact(
            table,
            aggregate_engagements_by_day(batch.rows),
            batch.marks,
            _merge_engagement_counts,
        )

    events = read_stream(spark, source, "engagements", pace).select(
        *CONTENT_KEY, "activity", "updated_at"
    )
    run_stream(events, table, process_batch, pace)
    return read_live_engagement_daily(spark, source, warehouse)


def read_live_engagement_daily(
    spark: SparkSession, source: Source, target: Target
) -> DataFrame:
    """Return daily counts of the likes and views processed so far, for currently known content."""
    counts = _merge_engagement_counts(
        open_warehouse(spark, target)[ENGAGEMENT_DAILY_TABLE]
    )
    return counts.join(
        get_content_keys(open_tables(spark, source)).distinct(), CONTENT_KEY, "semi"
    )


def stream_consultation_daily(
    spark: SparkSession,
    source: SourceFolder,
    target: Target = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the count of valid consultations and the latest one, per doctor and day."""
    warehouse = open_warehouse(spark, target)
    table = warehouse.table(CONSULTATION_DAILY_TABLE, "report_day")

    def process_batch(batch: MicroBatch) -> None:
        append_and_compact(
            table,
            _merge_doctor_daily_aggregates(batch.rows),
            batch.marks,
            _merge_doctor_daily_aggregates,
        )

    aggregates = build_consultation_aggregates(
        read_stream(spark, source, "consultations", pace)
    )
    run_stream(aggregates, table, process_batch, pace)
    return read_live_consultation_daily(spark, warehouse)


def read_live_consultation_daily(spark: SparkSession, target: Target) -> DataFrame:
    """Return each doctor's daily count of the valid consultations processed so far."""
    aggregates = _merge_doctor_daily_aggregates(
        open_warehouse(spark, target)[CONSULTATION_DAILY_TABLE]
    )
    return aggregates.select(
        *_DOCTOR_DAY_KEY, "total_consultation", "id", "user_id", "updated_at"
    )


def stream_payment_totals(
    spark: SparkSession,
    source: SourceFolder,
    target: Target = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each user's all-time payment total and latest payment.

    Each payment is evaluated against the state of its consultation at processing time.
    """
    warehouse = open_warehouse(spark, target)
    table = warehouse.table(PAYMENT_TOTALS_TABLE)

    def process_batch(batch: MicroBatch) -> None:
        totals = compute_batch_payment_totals(
            batch.rows, open_tables(spark, source)["consultations"]
        )
        append_and_compact(table, totals, batch.marks, combine_payment_totals)

    payments = read_stream(spark, source, "payments", pace)
    run_stream(
        payments.select("id", "consultation_id", "price", "updated_at"),
        table,
        process_batch,
        pace,
    )
    return live_payment_totals(spark, warehouse)


def live_payment_totals(spark: SparkSession, target: Target) -> DataFrame:
    """Return each user's all-time total for the payments processed so far."""
    totals = combine_payment_totals(open_warehouse(spark, target)[PAYMENT_TOTALS_TABLE])
    return totals.select(*PAYMENT_FACT_COLUMNS)


def stream_doctor_ratings(
    spark: SparkSession,
    source: SourceFolder,
    target: Target = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each doctor's mean rating and latest rating."""
    warehouse = open_warehouse(spark, target)
    table = warehouse.table(DOCTOR_RATINGS_TABLE)

    def process_batch(batch: MicroBatch) -> None:
        append_and_compact(
            table,
            combine_rating_tallies(batch.rows),
            batch.marks,
            combine_rating_tallies,
        )

    run_stream(
        build_rating_aggregates(read_stream(spark, source, "ratings", pace)),
        table,
        process_batch,
        pace,
    )
    return live_doctor_ratings(spark, warehouse)


def live_doctor_ratings(spark: SparkSession, target: Target) -> DataFrame:
    """Return each doctor's mean rating for the ratings processed so far."""
    aggregates = combine_rating_tallies(
        open_warehouse(spark, target)[DOCTOR_RATINGS_TABLE]
    )
    return aggregates.select(
        "doctor_id", "rating_count", mean_rating(), "id", "user_id", "updated_at"
    )


def _merge_engagement_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*CONTENT_KEY, "report_day").agg(
        F.sum("total_like").alias("total_like"), F.sum("view_count").alias("view_count")
    )


def _merge_doctor_daily_aggregates(tallies: DataFrame) -> DataFrame:
    return merge_consultation_aggregates(tallies, _DOCTOR_DAY_KEY)
