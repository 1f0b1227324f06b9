"""Steps that join two tables, or combine an aggregate with its group's latest record."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from nightmart.clock import current_run_time, report_day
from nightmart.model.consultations import (
    merge_consultation_aggregates,
    build_consultation_aggregates,
)
from nightmart.model.content import (
    CONTENT_KEY,
    get_content_keys,
    filter_engagements_between,
    like_and_view_counts,
)
from nightmart.model.moods import join_mood_labels
from nightmart.model.payments import compute_payment_totals
from nightmart.model.ratings import (
    combine_rating_tallies,
    mean_rating,
    build_rating_aggregates,
)
from nightmart.operators.aggregates import aggregate_per_entity
from nightmart.operators.joins import lookup_join
from nightmart.sources import Source, open_tables


def join_moods_with_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Left join mood entries to their labels. Unknown types get null; duplicate types fan out."""
    tables = open_tables(spark, source)
    labelled_moods = join_mood_labels(tables["moods"], tables["mood_types"])
    return labelled_moods.select("id", "user_id", "mood_type_id", "moods_name")


def join_content_with_daily_counts(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return each content item's report day like and view counts, excluding unknown content."""
    run_time = run_time or current_run_time()
    tables = open_tables(spark, source)
    report_date = report_day(run_time)
    events = filter_engagements_between(
        tables["engagements"], report_date, report_date
    ).select(*CONTENT_KEY, "activity")
    return aggregate_per_entity(
        get_content_keys(tables), events, CONTENT_KEY, like_and_view_counts()
    )


def join_payments_with_consultations(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join payments to consultations, adding the user, doctor and status columns.

    ``consultation_copies`` is the number of times the consultation occurs in the source, and so
    the number of times the payment fact would count the payment.
    """
    tables = open_tables(spark, source)
    payments = tables["payments"].select(
        col("id").alias("payment_id"), "consultation_id", "price", "updated_at"
    )
    consultations = (
        tables["consultations"]
        .withColumnRenamed("id", "consultation_id")
        .groupBy("consultation_id", "user_id", "doctor_id", "status", "payment_status")
        .agg(count("*").alias("consultation_copies"))
    )
    return lookup_join(payments, consultations, ["consultation_id"], "inner")


def join_doctor_daily_counts_with_latest(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return the count of valid consultation rows and the latest one, per doctor and day."""
    aggregates = build_consultation_aggregates(
        open_tables(spark, source)["consultations"]
    )
    return merge_consultation_aggregates(aggregates, ["doctor_id", "report_day"])


def join_user_totals_with_latest(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's total and latest payment, including the id that the payment fact omits."""
    tables = open_tables(spark, source)
    return compute_payment_totals(tables["payments"], tables["consultations"])


def join_doctor_mean_ratings_with_latest(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return each doctor's mean and latest rating, plus the count that the rating fact omits."""
    aggregates = combine_rating_tallies(
        build_rating_aggregates(open_tables(spark, source)["ratings"])
    )
    return aggregates.select(
        "doctor_id", "rating_count", mean_rating(), "id", "user_id", "updated_at"
    )
