"""Aggregation steps: counts, sums and averages."""

from pyspark.sql import DataFrame, SparkSession

from nightmart.model.consultations import (
    merge_consultation_aggregates,
    build_consultation_aggregates,
)
from nightmart.model.content import CONTENT_KEY, like_and_view_counts
from nightmart.model.payments import compute_payment_totals
from nightmart.model.ratings import (
    combine_rating_tallies,
    mean_rating,
    build_rating_aggregates,
)
from nightmart.operators.aggregates import alias_columns
from nightmart.operators.rows import filter_not_null
from nightmart.sources import Source, open_tables


def count_engagements(spark: SparkSession, source: Source) -> DataFrame:
    """Count all-time likes and views per content item in the log, including unknown content."""
    engagements = filter_not_null(
        open_tables(spark, source)["engagements"], ["content_id"]
    )
    return engagements.groupBy(*CONTENT_KEY).agg(*alias_columns(like_and_view_counts()))


def count_consultations_per_user_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count valid consultation rows per user and ``updated_at`` date."""
    keys = ["user_id", "report_day"]
    aggregates = build_consultation_aggregates(
        open_tables(spark, source)["consultations"]
    )
    return merge_consultation_aggregates(aggregates, keys).select(
        *keys, "total_consultation"
    )


def sum_payments_per_user(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's total as used by the payment fact, or 0 if all prices are missing."""
    tables = open_tables(spark, source)
    totals = compute_payment_totals(tables["payments"], tables["consultations"])
    return totals.select("user_id", "total_amount")


def compute_mean_rating_per_doctor(spark: SparkSession, source: Source) -> DataFrame:
    """Return each doctor's mean as used by the rating fact, or null if all rates are missing."""
    aggregates = combine_rating_tallies(
        build_rating_aggregates(open_tables(spark, source)["ratings"])
    )
    return aggregates.select("doctor_id", mean_rating())
